"""Keyed tables fed by streams: last-write-wins cells and first-write-wins rows.

Plain Parquet has no in-place update, so the two keyed behaviours are built
from appends:

* Upsert (last write wins): every put is appended with its arrival order;
  the current state is the put with the greatest order per cell, resolved on
  read (or materialized into a snapshot table).
* Insert-only (first write wins): each micro-batch appends its first row per
  key together with the row's place in the arrival order, and readers take the
  earliest row per key.  No batch reads the table, and neither the order of
  batches nor a replayed one changes what readers see.  The table is bucketed
  by its key, so reading it shuffles nothing and a key lookup reads one bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from astroflux.operators.cells import current_cells
from astroflux.schemas import TOPIC_RECORD_SCHEMA
from astroflux.sources.tables import checked_name
from astroflux.session import hadoop_fs
from astroflux.streaming.control import (
    DEFAULT_TRIGGER,
    committed_batches,
    generation,
    numbered_children,
    path_exists,
    read_batches,
)

# Columns that give the arrival order of topic records.
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]
ARRIVAL_SCHEMA = T.StructType([TOPIC_RECORD_SCHEMA[c] for c in ARRIVAL_ORDER])


def append_cells(cells: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of cell puts (with their ``seq``) to a Parquet folder, exactly once."""
    return (
        cells.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def keyed_upsert(
    spark: SparkSession, puts: DataFrame, state_root: str, reset: bool = False, trigger: dict | None = None
) -> tuple[StreamingQuery, str]:
    """Apply a stream of cell puts under ``state_root``; return the query and the cells folder.

    The puts and the checkpoint live in the route's current state generation;
    ``reset`` starts a new, empty generation.  Read the current state with
    :func:`cell_state` on the returned folder.
    """
    state = generation(spark, state_root, reset=reset)
    query = append_cells(puts, f"{state}/cells", f"{state}/checkpoint", trigger)
    return query, f"{state}/cells"


def cell_state(spark: SparkSession, path: str) -> DataFrame:
    """Current value of every cell appended under ``path``: the put with the largest seq."""
    return current_cells(spark.read.parquet(path))


def hash_bucketed_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    key: str,
    buckets: int = 3,
    reset: bool = False,
    location: str | None = None,
    order: T.StructType = ARRIVAL_SCHEMA,
) -> str:
    """Create a Parquet table of ``schema`` and the arrival columns, bucketed by a hash of ``key``.

    With ``location`` the table is external and lives there: a new session
    registers the rows it already holds, and a ``reset`` re-registers the name
    over a new, empty location (such as a new state generation) and leaves the
    earlier files untouched.
    """
    checked_name(name)
    if reset:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    known = spark.catalog.tableExists(name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schema.fields, *order.fields])
    place = " LOCATION '{}'".format(location.replace("\\", "\\\\").replace("'", "\\'")) if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {int(buckets)} BUCKETS{place}"
    )
    if known and place:
        spark.sql(f"ALTER TABLE {name} SET{place}")  # a compaction may have moved the rows
    return name


def append_first_rows(rows: DataFrame, table: str, key: str, order=ARRIVAL_ORDER) -> None:
    """Append the earliest of ``rows`` per key, with its arrival columns, to a table of :func:`hash_bucketed_table`."""
    columns = rows.sparkSession.table(table).columns
    best = rows.groupBy(key).agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("r"))
    best.select("r.*").write.insertInto(table)


def _first_rows_sql(spark: SparkSession, table: str, key: str, order) -> str:
    columns = [c for c in spark.table(checked_name(table)).columns if c not in order]
    values = ", ".join(f"`{c}`" for c in columns)
    arrival = ", ".join(f"`{c}`" for c in order)
    fields = ", ".join(f"`{key}`" if c == key else f"r.`{c}` AS `{c}`" for c in columns)
    return (
        f"SELECT {fields} FROM (SELECT `{key}`, min_by(struct({values}), struct({arrival})) AS r "
        f"FROM {table} GROUP BY `{key}`)"
    )


def first_rows(spark: SparkSession, table: str, key: str = "measurement_id", order=ARRIVAL_ORDER) -> DataFrame:
    """The rows of an insert-only table as they stand: the earliest arrival per key, without arrival columns."""
    spark.catalog.refreshTable(checked_name(table))
    return spark.sql(_first_rows_sql(spark, table, key, order))


def keyed_insert(
    rows: DataFrame,
    table: str,
    key: str,
    checkpoint: str,
    order=ARRIVAL_ORDER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Insert a stream of rows (with arrival columns) into ``table``: the first row per key wins."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_first_rows(batch, table, key, order)

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def keyed_table_view(
    spark: SparkSession, alias: str, table: str, key: str = "measurement_id", order=ARRIVAL_ORDER
) -> DataFrame:
    """Expose the current rows of an insert-only ``table`` under ``alias``, resolved on every read."""
    checked_name(alias)
    spark.sql(f"CREATE OR REPLACE VIEW {alias} AS {_first_rows_sql(spark, table, key, order)}")
    return read_alias(spark, alias, table)


def read_alias(spark: SparkSession, alias: str, table: str) -> DataFrame:
    """Read an alias after refreshing the table's file listing, so no stale copy shows."""
    spark.catalog.refreshTable(table)
    return spark.table(alias)


def measurement_lookup(
    spark: SparkSession, table: str, ids, key: str = "measurement_id", order=ARRIVAL_ORDER
) -> DataFrame:
    """Current rows of an insert-only table for the given ids (exact match; repeats collapse).

    The filter on the bucket column reaches the scan, which reads only the
    buckets that can hold the ids.  ``ids`` is a list of key texts or a
    DataFrame with a ``key`` column (for long lists, joined instead).
    """
    df = first_rows(spark, table, key, order)
    if isinstance(ids, DataFrame):
        return df.join(ids.select(key).distinct(), on=key, how="left_semi")
    wanted = sorted({i for i in ids if i is not None})
    return df.where(F.col(key).isin(wanted))


# --- compaction of insert-only tables -----------------------------------------------


def table_folder(spark: SparkSession, state: str) -> str:
    """Where the rows of the insert-only table of a state folder lie: in its last complete compaction, if any."""
    complete = [n for n in numbered_children(spark, state, "table-") if path_exists(spark, f"{state}/table-{n}/_SUCCESS")]
    return f"{state}/table-{complete[-1]}" if complete else f"{state}/table"


def compact_rows(spark: SparkSession, table: str, state: str, key: str = "measurement_id", order=ARRIVAL_ORDER) -> bool:
    """Rewrite an insert-only table with one row per key: its first arrival, which keeps its arrival columns.

    So a row that arrives later, but was sent earlier, still wins.  The rows go
    to a new folder under ``state`` and the table moves there once all are
    written; the earlier files stay as they are.  No batch may be inserted
    meanwhile: compact between runs of the stream.  Returns False, and writes
    nothing, if every key has one row already.
    """
    spark.catalog.refreshTable(checked_name(table))
    rows = spark.table(table)
    if rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return False
    folder = f"{state}/table-{max(numbered_children(spark, state, 'table-'), default=0) + 1}"
    place = "LOCATION '{}'".format(folder.replace("\\", "\\\\").replace("'", "\\'"))
    copy = f"{table}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {copy} LIKE {table} {place}")
    try:
        append_first_rows(rows, copy, key, order)
    finally:
        spark.sql(f"DROP TABLE {copy}")  # an external table: its files stay
    spark.sql(f"ALTER TABLE {table} SET {place}")
    spark.catalog.refreshTable(table)
    return True


# --- compaction of appended cells ---------------------------------------------------


def latest_puts(cells: DataFrame) -> DataFrame:
    """The put with the largest ``seq`` per cell, keeping its ``seq`` so results can be merged again."""
    best = cells.groupBy("row_key", "family", "qualifier").agg(F.max(F.struct("seq", "value")).alias("m"))
    return best.select("row_key", "family", "qualifier", F.col("m.value").alias("value"), F.col("m.seq").alias("seq"))


def snapshots(spark: SparkSession, snapshot_root: str) -> list[tuple[int, str]]:
    """Complete snapshots under ``snapshot_root`` as (last batch folded, folder), oldest first.

    A snapshot counts only once its write committed (Spark's ``_SUCCESS``
    marker); the folder of an attempt that failed is ignored.
    """
    fs, root = hadoop_fs(spark, snapshot_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("upto=")):
            continue
        number = name[len("upto="):].split("_", 1)[0]
        path = f"{snapshot_root.rstrip('/')}/{name}"
        if number.isdigit() and path_exists(spark, f"{path}/_SUCCESS"):
            found.append((int(number), path))
    return sorted(found)


def compact_cells(
    spark: SparkSession, cells_path: str, checkpoint: str, snapshot_root: str, schema: T.StructType
) -> int | None:
    """Fold the committed micro-batches of a cell stream into a new snapshot of current cells.

    The snapshot ``snapshot_root/upto=N_<attempt>`` holds the last put per cell
    over all batches up to N, merged from the previous snapshot and the batches
    after it.  Only batches the streaming query has committed are folded, so a
    batch being written or replayed is never included.  Each attempt writes a
    new folder and readers only use committed ones.  Returns N, or None when
    nothing was committed yet.
    """
    committed = committed_batches(spark, checkpoint)
    if not committed:
        return None
    upto = committed[-1]
    previous = snapshots(spark, snapshot_root)
    done, done_path = previous[-1] if previous else (None, None)
    if done is not None and done >= upto:
        return done
    new = read_batches(spark, cells_path, schema, after=done, upto=upto)
    if done_path is not None:
        new = spark.read.schema(schema).parquet(done_path).unionByName(new)
    target = f"{snapshot_root.rstrip('/')}/upto={upto}_{uuid.uuid4().hex[:8]}"
    latest_puts(new).select(*schema.fieldNames()).write.parquet(target)
    return upto


def cells_with_snapshot(
    spark: SparkSession, cells_path: str, snapshot_root: str, schema: T.StructType, checkpoint: str | None = None
) -> DataFrame:
    """The latest snapshot plus the cells of every batch after it: all a reader needs to resolve.

    With the stream's ``checkpoint`` only committed batches are read, so a
    batch still being written (or waiting to be replayed) never shows.
    """
    upto = None
    if checkpoint is not None:
        committed = committed_batches(spark, checkpoint)
        upto = committed[-1] if committed else -1
    previous = snapshots(spark, snapshot_root)
    if not previous:
        return read_batches(spark, cells_path, schema, upto=upto)
    done, done_path = previous[-1]
    base = spark.read.schema(schema).parquet(done_path)
    return base.unionByName(read_batches(spark, cells_path, schema, after=done, upto=upto))
