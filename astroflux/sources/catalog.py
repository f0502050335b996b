"""Access to the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from astroflux.schemas import TOPIC_RECORD_SCHEMA
from astroflux.session import is_directory


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` of a data folder as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema=None, max_files: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Read the table ``name`` of a data folder as a stream of its files.

    The file source replays a captured dataset as a stream: files present now
    and files added later are each read once, tracked by the checkpoint.  A
    table stored as a folder of part files is streamed from that folder; one
    stored as a single file is picked out of the data folder by name.  A
    trigger takes at most ``max_files`` files or, whatever their number, about
    ``max_bytes``.
    """
    path = table_path(data_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def topic_dump_stream(spark: SparkSession, path: str, max_files: int | None = None, glob: str | None = None) -> DataFrame:
    """Stream topic records captured as Parquet files with the Kafka source's columns."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
