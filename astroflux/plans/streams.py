"""Streaming jobs run end to end over captured topic records and cell puts.

Each job replays a captured table of the data folder through the streaming
file source, runs the route with an available-now trigger into a fresh state
folder under the session's checkpoint root, and returns what the route's
sink holds afterwards.  On a live system the same route functions take a
Kafka subscription and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from astroflux import session
from astroflux.operators import history
from astroflux.operators import records as rec
from astroflux.operators.reports import gaps_from_summary
from astroflux.plans.detection import conformed_dimensions
from astroflux.plans.expected_sql import CONFORMED_CTES, double_sql, hit_sql, int_sql
from astroflux.plans.records import TEXT_REASON_SQL, TYPED_REASON_SQL
from astroflux.schemas import CELL_SCHEMA, FACT_COLUMNS, FLAGGED_SCHEMA, TOPIC_RECORD_SCHEMA, UPSERT_CELL_SCHEMA
from astroflux.sources import tables, topics
from astroflux.sources.catalog import read_table, stream_table
from astroflux.streaming import archive, keyed, routes
from astroflux.streaming.control import AVAILABLE_NOW, finish, generation, read_committed_batches

READING_TOPIC = "detector_readings"

# Bytes of captured files taken per trigger: bounds the intake of each micro-batch.
MAX_BYTES_PER_TRIGGER = 1 << 30

def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured reading feed as a stream of topic records."""
    return stream_table(spark, data_dir, "reading_feed", TOPIC_RECORD_SCHEMA, max_bytes=MAX_BYTES_PER_TRIGGER)


def _state(spark: SparkSession, purpose: str, reset: bool = True) -> str:
    return generation(spark, session.scratch_dir(spark, purpose), reset=reset)


def _insert_only_table(spark: SparkSession, purpose: str, schema: T.StructType, buckets: int) -> tuple[str, str]:
    """(state folder, table name) of a fresh insert-only table keyed by measurement_id."""
    state = _state(spark, purpose)
    name = f"{session.scratch_database(spark, purpose)}.readings"
    return state, keyed.hash_bucketed_table(spark, name, schema, "measurement_id", buckets, location=f"{state}/table")


def topic_stream(spark: SparkSession, data_dir: str, topic_names: str = READING_TOPIC) -> DataFrame:
    """Records of the subscribed topics, key and value decoded, each exactly once."""
    state = _state(spark, "topic-stream")
    decoded = topics.topic_stream(feed_records(spark, data_dir), topic_names)
    q = (
        decoded.writeStream.format("parquet")
        .option("path", f"{state}/records")
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    finish(q)
    return spark.read.parquet(f"{state}/records")


def archive_feed_lines(spark: SparkSession, data_dir: str, max_records: int | None = 100_000) -> str:
    """Archive every feed line unparsed as text files; return the archive folder."""
    state = _state(spark, "raw-files")
    lines = routes.raw_lines(feed_records(spark, data_dir))
    q = archive.raw_file_archive(lines, f"{state}/archive", f"{state}/checkpoint", max_records, trigger=AVAILABLE_NOW)
    finish(q)
    return f"{state}/archive"


def stream_raw_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming line, unparsed, archived as text and read back."""
    path = archive_feed_lines(spark, data_dir)
    return spark.read.text(path).select(F.col("value").alias("line"))


def stream_raw_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming line stored as one cell under its topic position, read back."""
    state = _state(spark, "raw-cells")
    cells = routes.raw_record_cells(feed_records(spark, data_dir))
    q = (
        cells.writeStream.format("parquet")
        .option("path", f"{state}/raw_cells")
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    finish(q)
    return spark.read.parquet(f"{state}/raw_cells")


def archived_lines_to_fact(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load archived feed lines into the galaxy-partitioned fact table (rejects set aside)."""
    path = archive_feed_lines(spark, data_dir)
    db = session.scratch_database(spark, "archived-fact")
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    accepted, rejected = rec.parse_typed(lines, on_error="reject")
    tables.write_table(rejected, f"{db}.rejected_lines")
    return tables.partitioned_load(spark, accepted.select(*FACT_COLUMNS), table or f"{db}.measurements")


# --- upsert route ---------------------------------------------------------------


def run_flagged_upsert(spark: SparkSession, data_dir: str) -> str:
    """Run the upsert route into a fresh state folder; return the folder."""
    state = _state(spark, "flagged-upsert")
    q = routes.flagged_upsert(
        feed_records(spark, data_dir), f"{state}/cells", f"{state}/rejects", f"{state}/checkpoint", AVAILABLE_NOW
    )
    finish(q)
    return state


def stream_flagged_upsert(spark: SparkSession, data_dir: str, view: str = "flagged_readings") -> DataFrame:
    """Topic lines parsed as text, flagged, put as cells (last write wins), served as a typed view."""
    state = run_flagged_upsert(spark, data_dir)
    cells = read_committed_batches(spark, f"{state}/cells", UPSERT_CELL_SCHEMA, f"{state}/checkpoint")
    return routes.serve_cells(spark, cells, view)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell puts applied as a stream; the current value of every cell (last write wins)."""
    puts = stream_table(spark, data_dir, "cell_puts", max_bytes=MAX_BYTES_PER_TRIGGER).select(*CELL_SCHEMA.fieldNames())
    query, cells = keyed.keyed_upsert(spark, puts, session.scratch_dir(spark, "keyed-upsert"), reset=True, trigger=AVAILABLE_NOW)
    finish(query)
    return keyed.cell_state(spark, cells)


# --- insert route ---------------------------------------------------------------


def fill_flagged_insert(spark: SparkSession, data_dir: str, buckets: int = 3) -> tuple[str, str]:
    """Run the insert route into a fresh bucketed table; return its state folder and name."""
    state, table = _insert_only_table(spark, "flagged-insert", FLAGGED_SCHEMA, buckets)
    q = routes.flagged_insert(feed_records(spark, data_dir), table, f"{state}/rejects", f"{state}/checkpoint", AVAILABLE_NOW)
    finish(q)
    return state, table


def run_flagged_insert(spark: SparkSession, data_dir: str, buckets: int = 3) -> str:
    """Run the insert route into a fresh bucketed table; return the table name."""
    return fill_flagged_insert(spark, data_dir, buckets)[1]


def stream_flagged_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flagged readings inserted first-write-wins into a bucketed table, read via its alias."""
    table = run_flagged_insert(spark, data_dir)
    return keyed.keyed_table_view(spark, f"{table}_alias", table)


def keyed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insert-only keyed table after the feed is consumed: first row per id."""
    return keyed.first_rows(spark, run_flagged_insert(spark, data_dir))


def keyed_table_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table exposed under an alias defined after it exists, read fresh."""
    table = run_flagged_insert(spark, data_dir)
    return keyed.keyed_table_view(spark, f"{table}_view", table)


# Ids looked up per run: the first ones in binary order, a bounded list.
LOOKUP_SAMPLE = 20


def measurement_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a bounded list of ids (the smallest stored ids plus absent ones) in the keyed table."""
    table = run_flagged_insert(spark, data_dir)
    first = [r[0] for r in spark.table(table).select("measurement_id").distinct().orderBy("measurement_id").limit(LOOKUP_SAMPLE).collect()]
    wanted = first + first[:3] + ["no-such-reading", ""] + [i.upper() for i in first[:2]]
    return keyed.measurement_lookup(spark, table, wanted)


def upsert_insert_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids where the last-write-wins and first-write-wins stream tables disagree."""
    upsert = stream_flagged_upsert(spark, data_dir, view="upsert_readings")
    insert = keyed_insert(spark, data_dir)
    return compare_served(upsert, insert)


def compare_served(upsert: DataFrame, insert: DataFrame) -> DataFrame:
    """Per id: presence on each side and the anomaly and amplitude_1 of each, where rows differ."""
    u = upsert.select(*[F.col(c).alias(f"u_{c}") for c in upsert.columns])
    i = insert.select(*[F.col(c).alias(f"i_{c}") for c in insert.columns])
    joined = u.join(i, F.col("u_measurement_id") == F.col("i_measurement_id"), "full_outer")
    same = None
    for c in upsert.columns[1:]:
        eq = F.col(f"u_{c}").eqNullSafe(F.col(f"i_{c}"))
        same = eq if same is None else same & eq
    present_u = F.col("u_measurement_id").isNotNull()
    present_i = F.col("i_measurement_id").isNotNull()
    return joined.where(~(present_u & present_i & same)).select(
        F.coalesce("u_measurement_id", "i_measurement_id").alias("measurement_id"),
        present_u.alias("in_upsert"),
        present_i.alias("in_insert"),
        F.col("u_anomaly").alias("upsert_anomaly"),
        F.col("i_anomaly").alias("insert_anomaly"),
        F.col("u_amplitude_1").alias("upsert_amplitude_1"),
        F.col("i_amplitude_1").alias("insert_amplitude_1"),
    )


def compact_stores(spark: SparkSession, cells_state: str, rows_state: str, table: str) -> DataFrame:
    """Reduce the cells of one state folder and the insert-only table of another to their current rows.

    Returns the rows that readers of each had to resolve before and after.
    Both streams go on from their checkpoints, and what they serve stays the same.
    """

    def stored_cells() -> int:
        paths = [f"{cells_state}/{x}" for x in ("cells", "snapshots")]
        return keyed.cells_with_snapshot(spark, *paths, UPSERT_CELL_SCHEMA, f"{cells_state}/checkpoint").count()

    before = stored_cells(), spark.table(table).count()
    keyed.compact_cells(spark, f"{cells_state}/cells", f"{cells_state}/checkpoint", f"{cells_state}/snapshots", UPSERT_CELL_SCHEMA)
    keyed.compact_rows(spark, table, rows_state)
    counts = [("cells", before[0], stored_cells()), ("readings", before[1], spark.table(table).count())]
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_after long")


def compact_served_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both served stream tables filled from the feed, then compacted: stored rows before and after."""
    return compact_stores(spark, run_flagged_upsert(spark, data_dir), *fill_flagged_insert(spark, data_dir))


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each reading on the topics, with the period it was current."""
    lines = routes.record_lines(read_table(spark, data_dir, "reading_feed"))
    accepted, _ = rec.parse_typed(lines, on_error="reject", keep=routes.ARRIVAL)
    return history.reading_history(accepted, routes.ARRIVAL)


# --- alerts, counts, enrichment, preview ----------------------------------------


def stream_anomaly_alerts(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """One alert per reading id: its first anomalous line by arrival, with broker time."""
    state, table = _insert_only_table(spark, "alerts", routes.ALERT_SCHEMA, buckets)
    finish(routes.anomaly_alerts(feed_records(spark, data_dir), table, f"{state}/checkpoint", AVAILABLE_NOW))
    return keyed.first_rows(spark, table)


def stream_anomaly_minute_counts(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """Readings and anomalies per galaxy per event-time minute, over the first row per id."""
    state, table = _insert_only_table(spark, "minute-counts", routes.FIRST_READING_SCHEMA, buckets)
    finish(routes.first_readings(feed_records(spark, data_dir), table, f"{state}/checkpoint", AVAILABLE_NOW))
    return routes.minute_counts(keyed.first_rows(spark, table))


def stream_detector_gaps(spark: SparkSession, data_dir: str, gap_ms: float = 3_600_000.0) -> DataFrame:
    """Silences over one hour per detector on the topic stream, from per-batch time summaries."""
    state = _state(spark, "detector-gaps")
    finish(
        routes.detector_time_summaries(
            feed_records(spark, data_dir), f"{state}/summaries", f"{state}/checkpoint", gap_ms, AVAILABLE_NOW
        )
    )
    summaries = read_committed_batches(spark, f"{state}/summaries", routes.TIME_SUMMARY_SCHEMA, f"{state}/checkpoint")
    return gaps_from_summary(summaries, gap_ms)


def stream_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed, flagged reading enriched with dimension names as it arrives."""
    state = _state(spark, "enriched")
    dims = conformed_dimensions(spark, data_dir)
    finish(
        routes.enriched_readings(
            feed_records(spark, data_dir), *dims, f"{state}/enriched", f"{state}/checkpoint", AVAILABLE_NOW
        )
    )
    return spark.read.parquet(f"{state}/enriched")


def stream_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records of each micro-batch of the topic stream (printed and kept)."""
    state = _state(spark, "preview")
    decoded = topics.topic_stream(feed_records(spark, data_dir), READING_TOPIC)
    finish(archive.preview_batches(decoded, n, f"{state}/preview", f"{state}/checkpoint", AVAILABLE_NOW))
    return read_committed_batches(spark, f"{state}/preview", decoded.schema, f"{state}/checkpoint")


# --- expected results as SQL -------------------------------------------------------


_ARRIVAL_ASC = 'timestamp ASC, topic ASC, "partition" ASC, "offset" ASC'
_ARRIVAL_DESC = 'timestamp DESC, topic DESC, "partition" DESC, "offset" DESC'

_FEED_SPLIT = """
l AS (SELECT decode(value) AS line, timestamp, topic, "partition", "offset" FROM reading_feed WHERE value IS NOT NULL),
s AS (SELECT *, string_split(line, ',') AS f FROM l)"""

_TYPED_FEED = f"""
typed AS (
  SELECT f[1] AS measurement_id, TRY_CAST(f[2] AS INTEGER) AS detector_id, TRY_CAST(f[3] AS INTEGER) AS galaxy_id,
         TRY_CAST(f[4] AS INTEGER) AS astrophysicist_id, {double_sql('f[5]')} AS measurement_time,
         {double_sql('f[6]')} AS amplitude_1, {double_sql('f[7]')} AS amplitude_2, {double_sql('f[8]')} AS amplitude_3,
         timestamp, topic, "partition", "offset"
  FROM s WHERE ({TYPED_REASON_SQL}) IS NULL),
flagged AS (SELECT *, CASE WHEN {hit_sql()} THEN 'Y' ELSE 'N' END AS anomaly FROM typed),
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY {_ARRIVAL_ASC}) AS rn FROM flagged)
  WHERE rn = 1)"""

_FLAGGED_COLS = (
    "measurement_id, detector_id, galaxy_id, astrophysicist_id, measurement_time, "
    "amplitude_1, amplitude_2, amplitude_3, anomaly"
)

TOPIC_STREAM_SQL = f"""
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", timestamp
FROM reading_feed WHERE topic IN ('{READING_TOPIC}')"""

STREAM_RAW_TO_FILES_SQL = """
SELECT regexp_replace(decode(value), '\\r$', '') AS line FROM reading_feed WHERE value IS NOT NULL"""

STREAM_RAW_TO_CELLS_SQL = """
SELECT topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS row_key,
       'cf1' AS family, 'payload' AS qualifier, decode(value) AS value
FROM reading_feed WHERE value IS NOT NULL"""

ARCHIVED_LINES_TO_FACT_SQL = f"""
WITH {_FEED_SPLIT}, {_TYPED_FEED}
SELECT measurement_id, detector_id, astrophysicist_id, measurement_time, amplitude_1, amplitude_2, amplitude_3, galaxy_id
FROM typed"""

STREAM_FLAGGED_INSERT_SQL = f"WITH {_FEED_SPLIT}, {_TYPED_FEED} SELECT {_FLAGGED_COLS} FROM first_rows"
KEYED_INSERT_SQL = STREAM_FLAGGED_INSERT_SQL
KEYED_TABLE_VIEW_SQL = STREAM_FLAGGED_INSERT_SQL

MEASUREMENT_LOOKUP_SQL = f"""
WITH {_FEED_SPLIT}, {_TYPED_FEED},
smallest AS (SELECT measurement_id FROM first_rows ORDER BY measurement_id LIMIT {LOOKUP_SAMPLE}),
wanted AS (SELECT measurement_id FROM smallest
           UNION SELECT upper(measurement_id) FROM (SELECT measurement_id FROM smallest ORDER BY measurement_id LIMIT 2))
SELECT {_FLAGGED_COLS} FROM first_rows WHERE measurement_id IN (SELECT measurement_id FROM wanted)"""

_TEXT_FEED_LAST = f"""
text_rows AS (
  SELECT f[1] AS measurement_id, f[2] AS d, f[3] AS g, f[4] AS a, f[5] AS t, f[6] AS a1, f[7] AS a2, f[8] AS a3,
         timestamp, topic, "partition", "offset"
  FROM s WHERE ({TEXT_REASON_SQL}) IS NULL),
last_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY {_ARRIVAL_DESC}) AS rn FROM text_rows)
  WHERE rn = 1),
upserted AS (
  SELECT measurement_id, {int_sql('d')} AS detector_id, {int_sql('g')} AS galaxy_id, {int_sql('a')} AS astrophysicist_id,
         {double_sql('t')} AS measurement_time, {double_sql('a1')} AS amplitude_1, {double_sql('a2')} AS amplitude_2,
         {double_sql('a3')} AS amplitude_3
  FROM last_rows),
upserted_flagged AS (SELECT *, CASE WHEN {hit_sql()} THEN 'Y' ELSE 'N' END AS anomaly FROM upserted)"""

STREAM_FLAGGED_UPSERT_SQL = f"WITH {_FEED_SPLIT}, {_TEXT_FEED_LAST} SELECT {_FLAGGED_COLS} FROM upserted_flagged"

_DIFF_COLS = ["detector_id", "galaxy_id", "astrophysicist_id", "measurement_time", "amplitude_1", "amplitude_2", "amplitude_3", "anomaly"]
UPSERT_INSERT_DIFF_SQL = f"""
WITH {_FEED_SPLIT}, {_TYPED_FEED}, {_TEXT_FEED_LAST}
SELECT coalesce(u.measurement_id, i.measurement_id) AS measurement_id,
       u.measurement_id IS NOT NULL AS in_upsert, i.measurement_id IS NOT NULL AS in_insert,
       u.anomaly AS upsert_anomaly, i.anomaly AS insert_anomaly,
       u.amplitude_1 AS upsert_amplitude_1, i.amplitude_1 AS insert_amplitude_1
FROM upserted_flagged u FULL OUTER JOIN first_rows i ON u.measurement_id = i.measurement_id
WHERE u.measurement_id IS NULL OR i.measurement_id IS NULL
   OR NOT ({' AND '.join(f'u.{c} IS NOT DISTINCT FROM i.{c}' for c in _DIFF_COLS)})"""

READING_HISTORY_SQL = f"""
WITH {_FEED_SPLIT}, {_TYPED_FEED},
v AS (SELECT *, {{'d': detector_id, 'g': galaxy_id, 'a': astrophysicist_id, 't': measurement_time,
                 'a1': amplitude_1, 'a2': amplitude_2, 'a3': amplitude_3}} AS v FROM flagged),
p AS (SELECT *, v IS NOT DISTINCT FROM lag(v) OVER (PARTITION BY measurement_id ORDER BY {_ARRIVAL_ASC}) AS replay FROM v)
SELECT measurement_id, row_number() OVER (PARTITION BY measurement_id ORDER BY {_ARRIVAL_ASC}) AS version,
       detector_id, galaxy_id, astrophysicist_id, measurement_time, amplitude_1, amplitude_2, amplitude_3, anomaly,
       timestamp AS valid_from, lead(timestamp) OVER (PARTITION BY measurement_id ORDER BY {_ARRIVAL_ASC}) AS valid_to
FROM p WHERE NOT replay"""

COMPACT_SERVED_TABLES_SQL = f"""
WITH {_FEED_SPLIT}, {_TYPED_FEED}, {_TEXT_FEED_LAST}
SELECT 'cells' AS table_name, 8 * count(*) AS rows_after FROM last_rows
UNION ALL SELECT 'readings', count(*) FROM first_rows"""

KEYED_UPSERT_SQL = """
SELECT row_key, family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn FROM cell_puts)
WHERE rn = 1"""

STREAM_ANOMALY_ALERTS_SQL = f"""
WITH {_FEED_SPLIT}, {_TYPED_FEED},
first_hits AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY {_ARRIVAL_ASC}) AS rn2
                 FROM flagged WHERE anomaly = 'Y')
  WHERE rn2 = 1)
SELECT measurement_id, detector_id, galaxy_id, astrophysicist_id, measurement_time,
       amplitude_1, amplitude_2, amplitude_3, timestamp AS alert_time
FROM first_hits"""

STREAM_ANOMALY_MINUTE_COUNTS_SQL = f"""
WITH {_FEED_SPLIT}, {_TYPED_FEED}
SELECT galaxy_id, epoch_ms(CAST(floor(measurement_time / 60000) * 60000 AS BIGINT)) AS window_start,
       count(*) AS readings, count(*) FILTER (WHERE anomaly = 'Y') AS anomalies
FROM first_rows WHERE isfinite(measurement_time) GROUP BY ALL"""

STREAM_ENRICHED_READINGS_SQL = f"""
WITH {CONFORMED_CTES}, {_FEED_SPLIT}, {_TYPED_FEED}
SELECT r.measurement_id, r.detector_id, r.galaxy_id, r.astrophysicist_id, r.measurement_time,
       r.amplitude_1, r.amplitude_2, r.amplitude_3, r.anomaly,
       g.galaxy_name, d.detector_name, d.country, a.astrophysicist_name,
       CASE WHEN isfinite(r.measurement_time) THEN make_timestamp(CAST(trunc(r.measurement_time * 1000) AS BIGINT)) END
         AS event_time
FROM flagged r
JOIN gal g ON r.galaxy_id = g.galaxy_id
JOIN det d ON r.detector_id = d.detector_id
JOIN ast a ON r.astrophysicist_id = a.astrophysicist_id"""

STREAM_DETECTOR_GAPS_SQL = f"""
WITH {_FEED_SPLIT}, {_TYPED_FEED},
t AS (SELECT DISTINCT detector_id, measurement_time FROM typed
      WHERE detector_id IS NOT NULL AND isfinite(measurement_time)),
n AS (SELECT detector_id, measurement_time AS t1,
             lead(measurement_time) OVER (PARTITION BY detector_id ORDER BY measurement_time) AS t2
      FROM t)
SELECT detector_id, t1 AS gap_start, t2 AS gap_end, t2 - t1 AS gap_ms FROM n WHERE t2 - t1 > 3600000"""
