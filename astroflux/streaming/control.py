"""Running streaming jobs: triggers, per-batch outputs and restartable state folders.

Every stateful route keeps its checkpoint and its output under one *state
folder*.  A reset does not delete anything: it starts a new generation
(``gen-<n>``) beside the old ones, so the route sees an empty table and an
empty checkpoint while earlier generations stay available until an operator
removes them.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from astroflux.session import hadoop_fs

# The default trigger: a micro-batch every two seconds.
DEFAULT_TRIGGER = {"processingTime": "2 seconds"}
# Process everything available now, in as many batches as the intake bounds need, then stop.
AVAILABLE_NOW = {"availableNow": True}


def _fs(spark: SparkSession, path: str):
    return hadoop_fs(spark, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def generation(spark: SparkSession, root: str, reset: bool = False) -> str:
    """The state folder of a route: the latest generation, or a new one on reset."""
    fs, p = _fs(spark, root)
    numbers = []
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("gen-") and name[4:].isdigit():
                numbers.append(int(name[4:]))
    if reset or not numbers:
        n = (max(numbers) + 1) if numbers else 0
        path = f"{root.rstrip('/')}/gen-{n}"
        fs.mkdirs(_fs(spark, path)[1])
        return path
    return f"{root.rstrip('/')}/gen-{max(numbers)}"


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` (memory, spilling to disk) while a micro-batch writes several outputs from it.

    Without it each output would read the batch from the source again (for a
    topic source, fetch it from the brokers again).  A lost executor's blocks
    are recomputed from the batch's fixed source offsets.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output to its own folder, replacing it if the batch is replayed."""
    df.write.mode("overwrite").format(fmt).save(f"{base.rstrip('/')}/batch_id={batch_id}")


def numbered_children(spark: SparkSession, base: str, prefix: str) -> list[int]:
    """Numbers N of the sub-folders (or files) named ``<prefix>N`` directly under ``base``."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append(int(name[len(prefix):]))
    return sorted(out)


def committed_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """Ids of the micro-batches a streaming query has committed, from its checkpoint."""
    return numbered_children(spark, f"{checkpoint.rstrip('/')}/commits", "")


def read_batches(
    spark: SparkSession, base: str, schema: T.StructType, after: int | None = None, upto: int | None = None
) -> DataFrame:
    """Micro-batch outputs under ``base``, optionally only batch ids in (after, upto].

    Empty (with ``schema``) when none exist yet.  The batch-id bounds prune
    folders at planning time.
    """
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    with_id = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(with_id).option("basePath", base).parquet(f"{base.rstrip('/')}/batch_id=*")
    if after is not None:
        df = df.where(F.col("batch_id") > F.lit(after))
    if upto is not None:
        df = df.where(F.col("batch_id") <= F.lit(upto))
    return df.select(*schema.fieldNames())


def read_committed_batches(spark: SparkSession, base: str, schema: T.StructType, checkpoint: str) -> DataFrame:
    """Micro-batch outputs under ``base`` of the batches the query has committed (per its checkpoint)."""
    committed = committed_batches(spark, checkpoint)
    return read_batches(spark, base, schema, upto=committed[-1] if committed else -1)


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger and surface its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {failure}")
    return query
