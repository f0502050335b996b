"""Batch detection jobs: conform, detect, join, flag and the wide table.

Each job reads the input tables of a data folder, so its work grows with
them.  The ``*_SQL`` constants state the same results in DuckDB SQL over the
raw tables; tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astroflux import session
from astroflux.operators import conform, detect, joins
from astroflux.plans.expected_sql import CONFORMED_CTES, JOINED_CTE, WIDE_CTE, hit_sql
from astroflux.schemas import FACT_COLUMNS, FACT_WIRE_COLUMNS
from astroflux.sources import tables
from astroflux.sources.catalog import read_table


def conformed_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_measurements(read_table(spark, data_dir, "measurements"))


def conformed_dimensions(spark: SparkSession, data_dir: str):
    """(galaxies, detectors, astrophysicists), each conformed."""
    return (
        conform.conform_galaxies(read_table(spark, data_dir, "galaxies")),
        conform.conform_detectors(read_table(spark, data_dir, "detectors")),
        conform.conform_astrophysicists(read_table(spark, data_dir, "astrophysicists")),
    )


# --- conforming -----------------------------------------------------------------


def conform_galaxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged galaxies typed: key int, distance and magnitudes double."""
    return conform.conform_galaxies(read_table(spark, data_dir, "galaxies"))


def conform_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged detectors typed: key int, latitude and longitude double."""
    return conform.conform_detectors(read_table(spark, data_dir, "detectors"))


def conform_astrophysicists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged astrophysicists typed: key and birth year int."""
    return conform.conform_astrophysicists(read_table(spark, data_dir, "astrophysicists"))


def conform_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged fact typed, galaxy_id last."""
    return conformed_fact(spark, data_dir)


CONFORM_GALAXIES_SQL = f"WITH {CONFORMED_CTES} SELECT * FROM gal"
CONFORM_DETECTORS_SQL = f"WITH {CONFORMED_CTES} SELECT * FROM det"
CONFORM_ASTROPHYSICISTS_SQL = f"WITH {CONFORMED_CTES} SELECT * FROM ast"
CONFORM_MEASUREMENTS_SQL = f"WITH {CONFORMED_CTES} SELECT * FROM fact"

# --- detection ------------------------------------------------------------------


def detect_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous fact rows, orphans and repeats kept."""
    return detect.detect_filter(conformed_fact(spark, data_dir))


DETECT_FILTER_SQL = f"WITH {CONFORMED_CTES} SELECT * FROM fact WHERE {hit_sql()}"


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading in wire order with its own Y/N anomaly flag."""
    fact = read_table(spark, data_dir, "measurements").select(*FACT_WIRE_COLUMNS)
    return detect.anomaly_flag(fact)


ANOMALY_FLAG_SQL = f"""
SELECT measurement_id, detector_id, galaxy_id, astrophysicist_id, measurement_time,
       amplitude_1, amplitude_2, amplitude_3,
       CASE WHEN {hit_sql()} THEN 'Y' ELSE 'N' END AS anomaly
FROM measurements"""

# --- joins ----------------------------------------------------------------------


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column inner join of the fact to its three dimensions."""
    return joins.star_join(conformed_fact(spark, data_dir), *conformed_dimensions(spark, data_dir))


STAR_JOIN_SQL = f"WITH {CONFORMED_CTES}, {JOINED_CTE} SELECT * FROM joined"


def detected_flag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star join marked Y/N by matching ids against anomalous fact rows; only narrow fact rows are shuffled."""
    return wide_rows(spark, data_dir)


DETECTED_FLAG_JOIN_SQL = f"WITH {CONFORMED_CTES}, {JOINED_CTE}, {WIDE_CTE} SELECT * FROM wide"


def wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-column wide rows, computed narrow-first (not stored)."""
    return joins.wide_detection_rows(conformed_fact(spark, data_dir), *conformed_dimensions(spark, data_dir))


def detection_wide_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Compute the wide detection table, replace the stored table with it, and read it back.

    Without ``table`` the table goes to a fresh database under the session's
    checkpoint folder.
    """
    name = table or f"{session.scratch_database(spark, 'detection')}.detection_wide"
    return tables.publish_table(wide_rows(spark, data_dir), name)


DETECTION_WIDE_TABLE_SQL = DETECTED_FLAG_JOIN_SQL


# Rows per id bucket of the curated fact (about a hundred megabytes of readings).
ROWS_PER_ID_BUCKET = 1_000_000


def id_buckets(rows: int) -> int:
    """Bucket count for a fact of ``rows`` readings."""
    return max(1, -(-rows // ROWS_PER_ID_BUCKET))


def curated_fact(spark: SparkSession, data_dir: str, table: str, buckets: int | None = None) -> DataFrame:
    """Store the conformed fact partitioned by galaxy and bucketed by its id key.

    The id key is the measurement_id, or a salt for rows without one, so that
    NULL ids spread over buckets.  Without ``buckets`` the count follows the
    fact's size (a row count that reads only Parquet footers).
    """
    fact = conformed_fact(spark, data_dir)
    n = buckets or id_buckets(fact.count())
    keyed = fact.withColumn(joins.ID_KEY, joins.salted_id_key(FACT_COLUMNS))
    return tables.partitioned_load(spark, keyed, table, bucket_by=joins.ID_KEY, buckets=n)


def detection_wide_table_colocated(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The wide detection table rebuilt from a curated fact bucketed by id, without shuffling the fact.

    The curated fact (partitioned by galaxy for pruning, bucketed by
    measurement_id) is written once; every rebuild of the wide table then
    aggregates hits and joins them bucket by bucket.
    """
    db = session.scratch_database(spark, "colocated")
    fact = curated_fact(spark, data_dir, f"{db}.measurements").select(*FACT_COLUMNS, joins.ID_KEY)
    wide = joins.wide_detection_rows(fact, *conformed_dimensions(spark, data_dir), colocated=True)
    name = table or f"{db}.detection_wide"
    return tables.publish_table(wide, name)


DETECTION_WIDE_TABLE_COLOCATED_SQL = DETECTION_WIDE_TABLE_SQL
