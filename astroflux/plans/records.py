"""Jobs over reading lines, topic records and wide-column cells (batch form).

The streaming jobs in :mod:`astroflux.streaming` apply the same operators to
micro-batches.  ``*_SQL`` constants restate the exact results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux import session
from astroflux.functions.text import INT_PATTERN, NUMBER_PATTERN, is_finite, parse_double
from astroflux.operators import cells as cell_ops
from astroflux.operators import records
from astroflux.plans.expected_sql import double_sql, int_sql, strip_sql
from astroflux.schemas import FACT_WIRE_COLUMNS
from astroflux.sources import tables
from astroflux.sources.catalog import read_table


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded lines of the captured topic feed, with their record positions (NULL values skipped)."""
    feed = read_table(spark, data_dir, "reading_feed")
    return feed.where(F.col("value").isNotNull()).select(
        records.decode_utf8("value").alias("line"), "topic", "partition", "offset", "timestamp"
    )


def parse_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the feed's lines; malformed lines are set aside."""
    accepted, _ = records.parse_typed(feed_lines(spark, data_dir), on_error="reject")
    return accepted


def parse_typed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of :func:`parse_typed`: malformed lines with their reason."""
    _, rejected = records.parse_typed(feed_lines(spark, data_dir), on_error="reject")
    return rejected


def parse_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight text fields per feed line; only the amplitudes must be numeric."""
    accepted, _ = records.parse_text(feed_lines(spark, data_dir), on_error="reject")
    return accepted


def format_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rendered as comma-separated reading lines."""
    fact = read_table(spark, data_dir, "measurements").select(*FACT_WIRE_COLUMNS)
    return records.format_lines(fact)


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight text cells per text-parsed, flagged feed line."""
    accepted, _ = records.parse_text(feed_lines(spark, data_dir), on_error="reject")
    return cell_ops.rows_to_cells(records.text_anomaly_flag(accepted))


def cell_table_view(spark: SparkSession, data_dir: str, view: str = "measurement_cells") -> DataFrame:
    """The captured cell puts served as a typed SQL view (last write per cell)."""
    cells = read_table(spark, data_dir, "cell_puts")
    cell_ops.cell_rows(cells, cell_ops.PLURAL_CELL_QUALIFIERS).createOrReplaceTempView(view)
    return spark.table(view)


def cell_state_snapshot(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replace a Parquet table with the resolved typed state of the cells, and read it back."""
    name = table or f"{session.scratch_database(spark, 'cells')}.cell_state"
    cells = read_table(spark, data_dir, "cell_puts")
    tables.write_table(cell_ops.cell_rows(cells, cell_ops.PLURAL_CELL_QUALIFIERS), name)
    return spark.table(name)


def malformed_line_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the feed's malformed records to their own quarantine table and read it back."""
    name = table or f"{session.scratch_database(spark, 'quarantine')}.quarantine"
    tables.write_table(records.malformed_records(read_table(spark, data_dir, "reading_feed")), name)
    return spark.table(name)


def arrival_lag(records_df: DataFrame, late_ms: float = 60_000.0) -> DataFrame:
    """Per (topic, partition): records, records with a usable time, late ones, and the largest lag.

    The lag is broker time (epoch ms) minus the line's 5th field read as a
    number; a missing, non-numeric or non-finite field leaves a record untimed.
    """
    fields = records.split_line(records.decode_utf8("value"))
    t = parse_double(F.get(fields, 4))
    lag = F.when(is_finite(t), F.unix_micros("timestamp") / F.lit(1000.0) - t)
    return (
        records_df.select("topic", "partition", lag.alias("lag_ms"))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("lag_ms").alias("timed"),
            F.count(F.when(F.col("lag_ms") > F.lit(late_ms), True)).alias("late"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def arrival_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the feed's readings reach the broker, per topic partition."""
    return arrival_lag(read_table(spark, data_dir, "reading_feed"))


def replay_audit(records_df: DataFrame) -> DataFrame:
    """Per topic: records, distinct lines, replays (repeats of an earlier line), ids and corrected ids.

    The id is a line's first field; an id is corrected when it arrives with
    two or more different lines.  Lines are counted per (topic, id, line) and
    then per (topic, id), both map-side, so a hot id never gathers its raw
    records in one task.
    """
    lines = records_df.where(F.col("value").isNotNull()).select(
        "topic", records.decode_utf8("value").alias("line")
    )
    lines = lines.withColumn("id", F.get(records.split_line(F.col("line")), 0))
    per_line = lines.groupBy("topic", "id", "line").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_line.groupBy("topic", "id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    return per_id.groupBy("topic").agg(
        F.sum("n").alias("records"),
        F.sum("versions").alias("distinct_lines"),
        (F.sum("n") - F.sum("versions")).alias("replays"),
        F.count(F.lit(1)).alias("ids"),
        F.count(F.when(F.col("versions") > 1, True)).alias("corrected_ids"),
    )


def feed_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many replayed lines and corrected ids each topic of the feed carries."""
    return replay_audit(read_table(spark, data_dir, "reading_feed"))


# --- expected results as SQL -------------------------------------------------------


def _num_ok(x: str) -> str:
    return f"coalesce(regexp_matches({strip_sql(x)}, '{NUMBER_PATTERN}'), false)"


def _int_ok(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{INT_PATTERN}') AND TRY_CAST({x} AS INTEGER) IS NOT NULL, false)"


_SPLIT_LINES = """
l AS (SELECT decode(value) AS line, topic, "partition", "offset" FROM reading_feed WHERE value IS NOT NULL),
s AS (SELECT *, string_split(line, ',') AS f FROM l)"""

TYPED_REASON_SQL = (
    "CASE WHEN len(f) < 8 THEN 'too_few_fields' "
    f"WHEN NOT ({_int_ok('f[2]')} AND {_int_ok('f[3]')} AND {_int_ok('f[4]')}) THEN 'bad_integer' "
    f"WHEN NOT ({_num_ok('f[5]')} AND {_num_ok('f[6]')} AND {_num_ok('f[7]')} AND {_num_ok('f[8]')}) THEN 'bad_number' END"
)

TEXT_REASON_SQL = (
    "CASE WHEN len(f) < 8 THEN 'too_few_fields' "
    f"WHEN NOT ({_num_ok('f[6]')} AND {_num_ok('f[7]')} AND {_num_ok('f[8]')}) THEN 'bad_number' END"
)

PARSE_TYPED_SQL = f"""
WITH {_SPLIT_LINES}
SELECT f[1] AS measurement_id, TRY_CAST(f[2] AS INTEGER) AS detector_id, TRY_CAST(f[3] AS INTEGER) AS galaxy_id,
       TRY_CAST(f[4] AS INTEGER) AS astrophysicist_id, {double_sql('f[5]')} AS measurement_time,
       {double_sql('f[6]')} AS amplitude_1, {double_sql('f[7]')} AS amplitude_2, {double_sql('f[8]')} AS amplitude_3
FROM s WHERE ({TYPED_REASON_SQL}) IS NULL"""

PARSE_TEXT_SQL = f"""
WITH {_SPLIT_LINES}
SELECT f[1] AS measurement_id, f[2] AS detector_id, f[3] AS galaxy_id, f[4] AS astrophysicist_id,
       f[5] AS measurement_time, f[6] AS amplitude_1, f[7] AS amplitude_2, f[8] AS amplitude_3
FROM s WHERE ({TEXT_REASON_SQL}) IS NULL"""

MALFORMED_LINE_QUARANTINE_SQL = f"""
WITH {_SPLIT_LINES}
SELECT topic, "partition", "offset", line, {TYPED_REASON_SQL} AS reason
FROM s WHERE ({TYPED_REASON_SQL}) IS NOT NULL"""

_TEXT_ROWS = f"""
t AS (SELECT f[1] AS measurement_id, f[2] AS detector_id, f[3] AS galaxy_id, f[4] AS astrophysicist_id,
             f[5] AS measurement_time, f[6] AS amplitude_1, f[7] AS amplitude_2, f[8] AS amplitude_3
      FROM s WHERE ({TEXT_REASON_SQL}) IS NULL),
ft AS (SELECT *, CASE WHEN coalesce({double_sql('amplitude_1')} > 0.995 AND {double_sql('amplitude_3')} > 0.995
                        AND {double_sql('amplitude_2')} < 0.005 AND NOT isnan({double_sql('amplitude_1')})
                        AND NOT isnan({double_sql('amplitude_3')}), false) THEN 'Y' ELSE 'N' END AS anomaly
       FROM t)"""

ROWS_TO_CELLS_SQL = f"""
WITH {_SPLIT_LINES}, {_TEXT_ROWS}
""" + "\nUNION ALL\n".join(
    f"SELECT measurement_id AS row_key, 'cf1' AS family, '{q}' AS qualifier, {q} AS value FROM ft"
    for q in ["detector_id", "galaxy_id", "astrophysicist_id", "measurement_time",
              "amplitude_1", "amplitude_2", "amplitude_3", "anomaly"]
)


def _cell_sql(spelling: dict) -> str:
    quals = ", ".join(f"'{q}'" for q in spelling.values())

    def pick(c):
        return f"max(value) FILTER (WHERE qualifier = '{spelling[c]}')"

    return f"""
WITH c AS (SELECT row_key, qualifier, value,
                  row_number() OVER (PARTITION BY row_key, qualifier ORDER BY seq DESC) AS rn
           FROM cell_puts WHERE family = 'cf1' AND qualifier IN ({quals})),
l AS (SELECT * FROM c WHERE rn = 1)
SELECT row_key AS measurement_id,
       {int_sql(pick('detector_id'))} AS detector_id, {int_sql(pick('galaxy_id'))} AS galaxy_id,
       {int_sql(pick('astrophysicist_id'))} AS astrophysicist_id,
       {double_sql(pick('measurement_time'))} AS measurement_time,
       {double_sql(pick('amplitude_1'))} AS amplitude_1, {double_sql(pick('amplitude_2'))} AS amplitude_2,
       {double_sql(pick('amplitude_3'))} AS amplitude_3, {pick('anomaly')} AS anomaly
FROM l GROUP BY row_key"""


CELL_TABLE_VIEW_SQL = _cell_sql(cell_ops.PLURAL_CELL_QUALIFIERS)
CELL_STATE_SNAPSHOT_SQL = CELL_TABLE_VIEW_SQL

ARRIVAL_LAG_BY_PARTITION_SQL = f"""
WITH r AS (SELECT topic, "partition", epoch_us("timestamp") / 1000.0 AS ts_ms,
                  string_split(decode(value), ',') AS f FROM reading_feed),
t AS (SELECT topic, "partition", ts_ms,
             CASE WHEN len(f) >= 5 THEN {double_sql('f[5]')} END AS tm FROM r),
u AS (SELECT topic, "partition", CASE WHEN isfinite(tm) THEN ts_ms - tm END AS lag FROM t)
SELECT topic, "partition", count(*) AS records, count(lag) AS timed,
       count(*) FILTER (WHERE lag > 60000) AS late, max(lag) AS max_lag_ms
FROM u GROUP BY ALL"""

FEED_REPLAY_AUDIT_SQL = """
WITH l AS (SELECT topic, decode(value) AS line FROM reading_feed WHERE value IS NOT NULL),
i AS (SELECT topic, string_split(line, ',')[1] AS id, line FROM l),
per_id AS (SELECT topic, id, count(*) AS n, count(DISTINCT line) AS versions FROM i GROUP BY topic, id)
SELECT topic, sum(n) AS records, sum(versions) AS distinct_lines, sum(n) - sum(versions) AS replays,
       count(*) AS ids, count(*) FILTER (WHERE versions > 1) AS corrected_ids
FROM per_id GROUP BY topic"""
