"""Streaming routes over topic records (Kafka source columns).

Each route takes a streaming DataFrame of topic records, so the same code runs
on a live Kafka subscription or on captured records replayed from files.
Routes with two outputs (the result and the rejected lines) write both from
one ``foreachBatch`` call, each batch into its own folder, so a replayed batch
replaces rather than repeats its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from astroflux.functions.text import is_finite
from astroflux.functions.time import timestamp_of
from astroflux.operators import cells as cell_ops
from astroflux.operators import records as rec
from astroflux.operators.detect import anomaly_flag
from astroflux.operators.joins import bounded_broadcast
from astroflux.operators.reports import time_bucket_summary
from astroflux.schemas import CELL_FAMILY, FACT_WIRE_COLUMNS, FLAGGED_COLUMNS, FLAGGED_SCHEMA
from astroflux.streaming import keyed
from astroflux.streaming.archive import keyed_cells
from astroflux.streaming.control import DEFAULT_TRIGGER, persisted, write_batch

ARRIVAL = keyed.ARRIVAL_ORDER

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def record_lines(records: DataFrame) -> DataFrame:
    """Decoded lines of non-NULL record values, with their arrival columns."""
    return records.where(F.col("value").isNotNull()).select(rec.decode_utf8("value").alias("line"), *ARRIVAL)


def raw_lines(records: DataFrame) -> DataFrame:
    """Decoded lines only (column ``value``), NULL values skipped."""
    return records.where(F.col("value").isNotNull()).select(rec.decode_utf8("value").alias("value"))


def raw_record_cells(records: DataFrame, family: str = CELL_FAMILY, qualifier: str = "payload") -> DataFrame:
    """Each record's line as one cell keyed by its topic position, which no other record shares."""
    key = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    lines = records.where(F.col("value").isNotNull()).select(key.alias("k"), rec.decode_utf8("value").alias("value"))
    return keyed_cells(lines, F.col("k"), family, qualifier)


def _rejects(rejected: DataFrame) -> DataFrame:
    return rejected.select(*REJECT_SCHEMA.fieldNames())


def malformed_quarantine(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record whose line fails the typed parse, with its position and reason."""
    return (
        rec.malformed_records(records)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# --- flagged upsert -------------------------------------------------------------


def flagged_cells(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, rejects) of a batch of lines: text parse, flag, 8 cells with arrival order as seq."""
    accepted, rejected = rec.parse_text(lines, on_error="reject", keep=ARRIVAL)
    flagged = rec.text_anomaly_flag(accepted).withColumn("seq", F.struct(*ARRIVAL))
    cells = cell_ops.rows_to_cells(flagged, keep=["seq"])
    return cells, _rejects(rejected)


def flagged_upsert(
    records: DataFrame,
    cells_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    snapshot_root: str | None = None,
    compact_every: int | None = None,
    cell_schema: T.StructType | None = None,
) -> StreamingQuery:
    """Parse lines as text, flag them and append 8 cells per reading (last write wins on read).

    With ``snapshot_root`` and ``compact_every`` every ``compact_every``-th
    batch also folds the batches committed so far into a new snapshot of
    current cells (see :func:`astroflux.streaming.keyed.compact_cells`), so
    serving reads stay small as puts accumulate.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with persisted(record_lines(batch)) as lines:
            cells, rejects = flagged_cells(lines)
            write_batch(rejects, rejects_path, batch_id)
            write_batch(cells, cells_path, batch_id)
        if snapshot_root and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            schema = cell_schema or cells.schema
            keyed.compact_cells(batch.sparkSession, cells_path, checkpoint, snapshot_root, schema)

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# --- flagged insert -------------------------------------------------------------


def flagged_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed flagged rows with arrival columns, rejects) of a batch of lines."""
    accepted, rejected = rec.parse_typed(lines, on_error="reject", keep=ARRIVAL)
    return anomaly_flag(accepted), _rejects(rejected)


def flagged_insert(
    records: DataFrame, table: str, rejects_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse lines into typed rows, flag them and insert them first-write-wins into ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with persisted(record_lines(batch)) as lines:
            rows, rejects = flagged_rows(lines)
            write_batch(rejects, rejects_path, batch_id)
            keyed.append_first_rows(rows, table, "measurement_id")

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# --- alerts and counts ----------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [f for f in FLAGGED_SCHEMA.fields if f.name != "anomaly"] + [T.StructField("alert_time", T.TimestampType())]
)

FIRST_READING_SCHEMA = T.StructType(
    [FLAGGED_SCHEMA[c] for c in ("measurement_id", "galaxy_id", "measurement_time", "anomaly")]
)


def anomaly_alerts(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raise one alert per reading id: its earliest anomalous row by arrival, with the broker time.

    The alerts table is keyed and insert-only (read it with
    :func:`astroflux.streaming.keyed.first_rows`), so a later anomalous row for
    an id, a replayed batch or a restart adds no alert.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, _ = flagged_rows(record_lines(batch))
        hits = rows.where(F.col("anomaly") == "Y").withColumn("alert_time", F.col("timestamp"))
        keyed.append_first_rows(hits, table, "measurement_id")

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def minute_counts(first: DataFrame, window_ms: int = 60_000) -> DataFrame:
    """Readings and anomalies per (galaxy_id, event-time minute) over first rows per id.

    Finite times that no timestamp holds share the window NULL.
    """
    t = F.col("measurement_time")
    return (
        first.where(is_finite(t))
        .groupBy("galaxy_id", timestamp_of(t, window_ms).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("anomaly") == "Y", True)).alias("anomalies"),
        )
    )


def first_readings(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep what :func:`minute_counts` needs of the first row per id in an insert-only table.

    Counting on read lets a late row, a correction or a replayed batch settle
    in whichever window its id's first arrival belongs to.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, _ = flagged_rows(record_lines(batch))
        keyed.append_first_rows(rows, table, "measurement_id")

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


TIME_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("detector_id", T.IntegerType()),
        T.StructField("bucket", T.DoubleType()),
        T.StructField("t_min", T.DoubleType()),
        T.StructField("t_max", T.DoubleType()),
    ]
)


def detector_time_summaries(
    records: DataFrame, path: str, checkpoint: str, gap_ms: float = 3_600_000.0, trigger: dict | None = None
) -> StreamingQuery:
    """Write, per micro-batch, the per-(detector, bucket) time range of its typed readings.

    Merging the summaries of all batches gives the same gaps whatever the batch
    boundaries; a replayed batch replaces its own summary.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, _ = flagged_rows(record_lines(batch))
        write_batch(time_bucket_summary(rows, gap_ms), path, batch_id)

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# --- enrichment -----------------------------------------------------------------

ENRICHED_COLUMNS = FLAGGED_COLUMNS + ["galaxy_name", "detector_name", "country", "astrophysicist_name", "event_time"]


def enrich(rows: DataFrame, galaxies: DataFrame, detectors: DataFrame, astrophysicists: DataFrame) -> DataFrame:
    """Flagged rows joined to every dimension row with equal ids (stream-static, broadcast)."""
    g = bounded_broadcast(galaxies.select("galaxy_id", "galaxy_name"))
    d = bounded_broadcast(detectors.select("detector_id", "detector_name", "country"))
    a = bounded_broadcast(astrophysicists.select("astrophysicist_id", "astrophysicist_name"))
    t = F.col("measurement_time")
    event_time = F.when(is_finite(t) & (F.abs(t) < F.lit(9.0e15)), F.timestamp_micros((t * F.lit(1000.0)).cast("long")))
    return (
        rows.join(g, "galaxy_id").join(d, "detector_id").join(a, "astrophysicist_id")
        .withColumn("event_time", event_time)
        .select(*ENRICHED_COLUMNS)
    )


def enriched_readings(
    records: DataFrame,
    galaxies: DataFrame,
    detectors: DataFrame,
    astrophysicists: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each parsed, flagged reading enriched with its dimension names, exactly once."""
    accepted, _ = rec.parse_typed(record_lines(records), on_error="reject")
    rows = anomaly_flag(accepted.select(*FACT_WIRE_COLUMNS))
    return (
        enrich(rows, galaxies, detectors, astrophysicists)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def serve_cells(spark: SparkSession, cells: DataFrame, view: str) -> DataFrame:
    """Typed view (last write per cell) over appended cells."""
    cell_ops.cell_rows(cells).createOrReplaceTempView(view)
    return spark.table(view)
