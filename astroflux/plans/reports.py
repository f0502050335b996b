"""Report and audit jobs over the fact and its dimensions.

Each job reads the input tables of a data folder.  The ``*_SQL`` constants
state the exact results in DuckDB SQL (brute force where the job is clever);
the approximate reports have none and are checked against their error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.operators import audits, events, reports
from astroflux.plans.detection import conformed_dimensions, conformed_fact, wide_rows
from astroflux.plans.expected_sql import CONFORMED_CTES, JOINED_CTE, WIDE_CTE, double_sql, hit_sql, int_sql, strip_sql
from astroflux.schemas import ASTROPHYSICIST_SCHEMA, DETECTOR_SCHEMA, FACT_WIRE_COLUMNS, FACT_WIRE_SCHEMA
from astroflux.sources.catalog import read_table
from astroflux.operators.conform import conform_measurements

_HIT = f"CAST({hit_sql()} AS INTEGER)"


def anomalies_by_galaxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, anomalies and anomaly rate per galaxy over the whole fact."""
    return reports.anomalies_by_galaxy(conformed_fact(spark, data_dir))


ANOMALIES_BY_GALAXY_SQL = f"""
WITH {CONFORMED_CTES}
SELECT galaxy_id, count(*) AS readings, sum({_HIT}) AS anomalies,
       sum({_HIT}) / count(*) AS anomaly_rate
FROM fact GROUP BY galaxy_id"""


def anomalies_by_detector_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and anomalies per detector per UTC day."""
    return reports.anomalies_by_detector_day(conformed_fact(spark, data_dir))


ANOMALIES_BY_DETECTOR_DAY_SQL = f"""
WITH {CONFORMED_CTES}
SELECT detector_id,
       CASE WHEN isfinite(measurement_time) AND abs(measurement_time) <= {reports.MAX_DAY_MS}
            THEN DATE '1970-01-01' + CAST(floor(measurement_time / {reports.DAY_MS}) AS INTEGER) END AS day,
       count(*) AS readings, sum({_HIT}) AS anomalies
FROM fact GROUP BY ALL"""


def anomaly_rate_by_detector_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly anomaly share per detector, for spotting a drifting detector."""
    return reports.anomaly_rate_by_detector_hour(conformed_fact(spark, data_dir))


ANOMALY_RATE_BY_DETECTOR_HOUR_SQL = f"""
WITH {CONFORMED_CTES}
SELECT detector_id,
       CASE WHEN isfinite(measurement_time) AND abs(measurement_time) <= {reports.MAX_DAY_MS}
            THEN epoch_ms(CAST(floor(measurement_time / {reports.HOUR_MS}) * {reports.HOUR_MS} AS BIGINT)) END AS hour,
       count(*) AS readings, sum({_HIT}) AS anomalies, sum({_HIT}) / count(*) AS anomaly_rate
FROM fact GROUP BY ALL"""


def anomalies_by_astrophysicist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined readings and anomalies per astrophysicist, with name and nationality."""
    return reports.anomalies_by_astrophysicist(conformed_fact(spark, data_dir), *conformed_dimensions(spark, data_dir))


ANOMALIES_BY_ASTROPHYSICIST_SQL = f"""
WITH {CONFORMED_CTES}, {JOINED_CTE}
SELECT astrophysicist_id, astrophysicist_name, nationality,
       count(*) AS readings, sum({_HIT}) AS anomalies
FROM joined GROUP BY ALL"""


def anomalies_by_galaxy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined readings and anomalies per galaxy type, spellings merged."""
    return reports.anomalies_by_galaxy_type(conformed_fact(spark, data_dir), *conformed_dimensions(spark, data_dir))


ANOMALIES_BY_GALAXY_TYPE_SQL = f"""
WITH {CONFORMED_CTES}, {JOINED_CTE}
SELECT lower(regexp_replace(galaxy_type, '^\\s+|\\s+$', '', 'g')) AS galaxy_type,
       count(*) AS readings, sum({_HIT}) AS anomalies
FROM joined GROUP BY ALL"""


def coincident_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies another detector of the same galaxy also saw within one second."""
    return reports.coincident_anomalies(conformed_fact(spark, data_dir), window_ms=1000.0)


COINCIDENT_ANOMALIES_SQL = f"""
WITH {CONFORMED_CTES},
cand AS (
  SELECT DISTINCT measurement_id, galaxy_id, detector_id, measurement_time FROM fact
  WHERE {hit_sql()} AND measurement_id IS NOT NULL AND galaxy_id IS NOT NULL
    AND detector_id IS NOT NULL AND isfinite(measurement_time))
SELECT c.measurement_id, c.galaxy_id, c.detector_id, c.measurement_time,
       count(DISTINCT p.detector_id) AS partner_detectors
FROM cand c JOIN cand p
  ON c.galaxy_id = p.galaxy_id AND c.detector_id <> p.detector_id
 AND abs(c.measurement_time - p.measurement_time) <= 1000
GROUP BY ALL"""


def coincidence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each detector's anomalies are confirmed by each other detector within one second."""
    return reports.coincidence_matrix(conformed_fact(spark, data_dir), window_ms=1000.0)


COINCIDENCE_MATRIX_SQL = f"""
WITH {CONFORMED_CTES},
cand AS (
  SELECT DISTINCT measurement_id, galaxy_id, detector_id, measurement_time FROM fact
  WHERE {hit_sql()} AND measurement_id IS NOT NULL AND galaxy_id IS NOT NULL
    AND detector_id IS NOT NULL AND isfinite(measurement_time)),
pairs AS (
  SELECT DISTINCT c.measurement_id, c.galaxy_id, c.detector_id, c.measurement_time, p.detector_id AS partner_detector
  FROM cand c JOIN cand p
    ON c.galaxy_id = p.galaxy_id AND c.detector_id <> p.detector_id
   AND abs(c.measurement_time - p.measurement_time) <= 1000)
SELECT detector_id, partner_detector, count(*) AS anomalies FROM pairs GROUP BY ALL"""


def detector_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than one hour between consecutive readings of a detector."""
    return reports.detector_gaps(conformed_fact(spark, data_dir), gap_ms=3_600_000.0)


DETECTOR_GAPS_SQL = f"""
WITH {CONFORMED_CTES},
t AS (SELECT DISTINCT detector_id, measurement_time FROM fact
      WHERE detector_id IS NOT NULL AND isfinite(measurement_time)),
n AS (SELECT detector_id, measurement_time AS t1,
             lead(measurement_time) OVER (PARTITION BY detector_id ORDER BY measurement_time) AS t2
      FROM t)
SELECT detector_id, t1 AS gap_start, t2 AS gap_end, t2 - t1 AS gap_ms FROM n WHERE t2 - t1 > 3600000"""


def latest_reading_per_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector's most recent reading by measurement time."""
    fact = conform_measurements(read_table(spark, data_dir, "measurements")).select(*FACT_WIRE_COLUMNS)
    return reports.latest_reading_per_detector(fact)


LATEST_READING_PER_DETECTOR_SQL = """
SELECT measurement_id, detector_id, galaxy_id, astrophysicist_id, measurement_time,
       amplitude_1, amplitude_2, amplitude_3
FROM (SELECT *, row_number() OVER (PARTITION BY detector_id
                                   ORDER BY measurement_time DESC, measurement_id ASC NULLS LAST) AS rn
      FROM measurements WHERE detector_id IS NOT NULL AND isfinite(measurement_time))
WHERE rn = 1"""


def approx_distinct_by_galaxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reading ids per galaxy (within 5%)."""
    return reports.approx_distinct_by_galaxy(conformed_fact(spark, data_dir))


# Exact counts the estimates are checked against.
EXACT_DISTINCT_BY_GALAXY_SQL = """
SELECT galaxy_id, CAST(count(DISTINCT measurement_id) AS DOUBLE) AS distinct_ids
FROM measurements GROUP BY galaxy_id"""


def approx_amplitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of each amplitude per detector."""
    return reports.approx_amplitude_quantiles(conformed_fact(spark, data_dir))


# --- audits ---------------------------------------------------------------------


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows the star join drops, per dimension and key value, with the reason."""
    return audits.orphan_key_audit(conformed_fact(spark, data_dir), *conformed_dimensions(spark, data_dir))


ORPHAN_KEY_AUDIT_SQL = f"""
WITH {CONFORMED_CTES},
k AS (SELECT 'galaxy' AS dimension, galaxy_id AS key_value FROM fact
      UNION ALL SELECT 'detector', detector_id FROM fact
      UNION ALL SELECT 'astrophysicist', astrophysicist_id FROM fact),
known AS (SELECT 'galaxy' AS dimension, galaxy_id AS key_value FROM gal WHERE galaxy_id IS NOT NULL
          UNION SELECT 'detector', detector_id FROM det WHERE detector_id IS NOT NULL
          UNION SELECT 'astrophysicist', astrophysicist_id FROM ast WHERE astrophysicist_id IS NOT NULL)
SELECT k.dimension, k.key_value,
       CASE WHEN k.key_value IS NULL THEN 'null_key' ELSE 'no_match' END AS reason, count(*) AS rows
FROM k
WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.dimension = k.dimension AND known.key_value = k.key_value)
GROUP BY ALL"""


def duplicate_measurement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids present more than once, and whether their copies disagree."""
    return audits.duplicate_measurement_audit(read_table(spark, data_dir, "measurements").select(*FACT_WIRE_COLUMNS))


DUPLICATE_MEASUREMENT_AUDIT_SQL = """
WITH v AS (
  SELECT measurement_id, detector_id, galaxy_id, astrophysicist_id, measurement_time,
         amplitude_1, amplitude_2, amplitude_3, count(*) AS n
  FROM measurements WHERE measurement_id IS NOT NULL GROUP BY ALL)
SELECT measurement_id, sum(n) AS rows, count(*) AS versions, count(*) > 1 AS conflict
FROM v GROUP BY measurement_id HAVING sum(n) >= 2"""


def dimension_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed dimension keys present more than once."""
    return audits.dimension_key_duplicates(*conformed_dimensions(spark, data_dir))


DIMENSION_KEY_DUPLICATES_SQL = f"""
WITH {CONFORMED_CTES},
vg AS (SELECT galaxy_id AS k, count(*) AS n FROM gal WHERE galaxy_id IS NOT NULL
       GROUP BY galaxy_id, galaxy_name, galaxy_type, distance_ly, absolute_magnitude, apparent_magnitude, galaxy_group),
vd AS (SELECT detector_id AS k, count(*) AS n FROM det WHERE detector_id IS NOT NULL
       GROUP BY detector_id, detector_name, country, latitude, longitude),
va AS (SELECT astrophysicist_id AS k, count(*) AS n FROM ast WHERE astrophysicist_id IS NOT NULL
       GROUP BY astrophysicist_id, astrophysicist_name, year_of_birth, nationality)
SELECT 'galaxy' AS dimension, k AS key_value, sum(n) AS rows, count(*) AS versions FROM vg GROUP BY k HAVING sum(n) >= 2
UNION ALL
SELECT 'detector', k, sum(n), count(*) FROM vd GROUP BY k HAVING sum(n) >= 2
UNION ALL
SELECT 'astrophysicist', k, sum(n), count(*) FROM va GROUP BY k HAVING sum(n) >= 2"""


def flag_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows where the id-match flag and the per-row flag disagree."""
    return audits.flag_reconcile(wide_rows(spark, data_dir))


FLAG_RECONCILE_SQL = f"""
WITH {CONFORMED_CTES}, {JOINED_CTE}, {WIDE_CTE}
SELECT measurement_id, detected, anomaly, count(*) AS rows
FROM (SELECT measurement_id, detected, CASE WHEN {hit_sql()} THEN 'Y' ELSE 'N' END AS anomaly FROM wide)
WHERE detected <> anomaly GROUP BY ALL"""


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values that typing turns into NULL, per table and column, to notice data a refresh would lose."""
    fields = F.split("line", r"\|", -1)
    extract = read_table(spark, data_dir, "extract_lines").select(
        *[F.get(fields, F.lit(i)).alias(c) for i, c in enumerate(FACT_WIRE_COLUMNS)]
    )
    dimensions = audits.conversion_losses(
        {
            "detectors": (read_table(spark, data_dir, "detectors"), DETECTOR_SCHEMA),
            "astrophysicists": (read_table(spark, data_dir, "astrophysicists"), ASTROPHYSICIST_SCHEMA),
        }
    )
    return dimensions.unionByName(audits.conversion_losses({"measurements": (extract, FACT_WIRE_SCHEMA)}, "null"))


def _losses_sql(table: str, column: str, text: str, typed, source: str) -> str:
    value = strip_sql(text)
    none = "('', 'null')" if table == "measurements" else "('')"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {value} AS value, count(*) AS rows "
        f"FROM {source} WHERE {value} NOT IN {none} AND {typed(text)} IS NULL GROUP BY ALL"
    )


CONVERSION_LOSSES_SQL = "WITH landed AS (SELECT string_split(line, '|') AS f FROM extract_lines)\n" + "\nUNION ALL ".join(
    [
        _losses_sql("detectors", "detector_id", "detector_id", int_sql, "detectors"),
        _losses_sql("detectors", "latitude", "latitude", double_sql, "detectors"),
        _losses_sql("detectors", "longitude", "longitude", double_sql, "detectors"),
        _losses_sql("astrophysicists", "astrophysicist_id", "astrophysicist_id", int_sql, "astrophysicists"),
        _losses_sql("astrophysicists", "year_of_birth", "year_of_birth", int_sql, "astrophysicists"),
    ]
    + [
        _losses_sql("measurements", column, f"f[{i}]", int_sql if i < 5 else double_sql, "landed")
        for i, column in enumerate(FACT_WIRE_COLUMNS, 1)
        if i > 1
    ]
)


def anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of signals: anomalous readings of a galaxy that follow one another within a second."""
    return events.anomaly_events(conformed_fact(spark, data_dir))


ANOMALY_EVENTS_SQL = f"""
WITH {CONFORMED_CTES},
c AS (SELECT DISTINCT measurement_id, galaxy_id, detector_id, measurement_time FROM fact
      WHERE {hit_sql()} AND measurement_id IS NOT NULL AND galaxy_id IS NOT NULL AND detector_id IS NOT NULL
        AND isfinite(measurement_time)),
g AS (SELECT *, CASE WHEN measurement_time - lag(measurement_time) OVER (PARTITION BY galaxy_id ORDER BY measurement_time) <= 1000
                     THEN 0 ELSE 1 END AS starts FROM c),
e AS (SELECT *, sum(starts) OVER (PARTITION BY galaxy_id ORDER BY measurement_time RANGE UNBOUNDED PRECEDING) AS event FROM g)
SELECT galaxy_id, min(measurement_time) AS event_start, max(measurement_time) AS event_end,
       count(*) AS readings, count(DISTINCT detector_id) AS detectors
FROM e GROUP BY galaxy_id, event"""
