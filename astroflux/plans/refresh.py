"""Keeping the fact and its wide detection table up to date, extract by extract.

A new extract changes more than its own rows: a new anomalous reading marks
every stored row of its id as detected, and stored anomalous readings mark new
rows.  Both are found by joining the few anomalous ids of one side to the rows
of the other, so the stored fact is neither shuffled nor written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from astroflux import session
from astroflux.operators import cleaning, joins
from astroflux.operators.detect import detect_filter
from astroflux.plans.detection import conformed_dimensions, conformed_fact
from astroflux.plans.expected_sql import CONFORMED_CTES
from astroflux.schemas import FACT_COLUMNS, FACT_SCHEMA, JOINED_COLUMNS, WIDE_SCHEMA
from astroflux.sources.table_sets import TableSet

# measurements: the fact.  hits: anomalous rows per id, counted run by run.  detection_wide: rows of the
# wide table.  turned: ids whose rows were stored as 'N' before their first anomalous reading came.
DETECTION_TABLES = {
    "measurements": FACT_SCHEMA,
    "hits": T.StructType([FACT_SCHEMA["measurement_id"], T.StructField("_hits", T.LongType())]),
    "detection_wide": WIDE_SCHEMA,
    "turned": T.StructType([FACT_SCHEMA["measurement_id"]]),
}


def detection_tables(spark: SparkSession, root: str) -> TableSet:
    """The maintained fact and wide table stored under ``root``."""
    return TableSet(spark, root, DETECTION_TABLES)


def _total_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("measurement_id").agg(F.sum("_hits").alias("_hits"))


def add_extract(store: TableSet, name: str, rows: DataFrame, galaxies: DataFrame, detectors: DataFrame, astrophysicists: DataFrame) -> bool:
    """Add the conformed rows of an extract to the fact and bring the wide table up to date.

    ``name`` tells extracts apart: one that was added before changes nothing,
    and the result is False.  Fact and wide table change together, or neither
    does if the run fails.
    """
    if name in store.sources():
        return False
    run = store.begin()
    new = run.write("measurements", rows)
    hits = run.write("hits", joins.hit_counts(detect_filter(new)))

    # stored rows whose id has anomalous readings in the extract: one more copy for each
    fresh = joins.bounded_broadcast(hits.select(F.col("measurement_id").alias("_id"), F.col("_hits").alias("_new")))
    met = store.read("measurements").join(fresh, F.col("measurement_id") == F.col("_id")).checkpoint(eager=True)
    run.write("turned", met.select("measurement_id").distinct().join(store.read("hits"), "measurement_id", "left_anti"))
    copies = met.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_new").cast("int"))))
    copies = copies.select(*FACT_COLUMNS, F.lit("Y").alias("detected"))

    flagged = joins.flag_by_hits(new, _total_hits(store.read("hits").unionByName(hits)))
    wide = joins.join_dimensions(flagged.unionByName(copies), galaxies, detectors, astrophysicists)
    run.write("detection_wide", wide.select(*JOINED_COLUMNS, "detected"))
    run.commit([name])
    return True


def maintained_wide_table(store: TableSet) -> DataFrame:
    """The wide detection table as it stands: stored rows but for the 'N' rows of ids detected later."""
    wide = store.read("detection_wide")
    turned = store.read("turned").select(F.col("measurement_id").alias("_turned"))
    keyed = wide.withColumn(joins.ID_KEY, joins.salted_id_key(["galaxy_id", "measurement_time", "amplitude_1"]))
    outdated = (F.col(joins.ID_KEY) == F.col("_turned")) & (F.col("detected") == "N")
    return keyed.join(joins.bounded_broadcast(turned), outdated, "left_anti").drop(joins.ID_KEY)


def fold_runs(store: TableSet) -> None:
    """Write the tables of many small runs as one, without outdated rows; what readers see stays the same."""
    run = store.begin()
    run.write("measurements", store.read("measurements"))
    run.write("hits", _total_hits(store.read("hits")))
    run.write("detection_wide", maintained_wide_table(store))
    run.write("turned", store.read("turned").limit(0))
    run.commit(replaces=True)


# --- clean fact -------------------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("reason", T.StringType())])


def clean_tables(spark: SparkSession, root: str) -> TableSet:
    """The clean fact and the quarantined rows stored under ``root``."""
    return TableSet(spark, root, {"measurements": FACT_SCHEMA, "quarantine": QUARANTINE_SCHEMA})


def load_clean_fact(store: TableSet, fact: DataFrame, galaxies: DataFrame, detectors: DataFrame, astrophysicists: DataFrame) -> DataFrame:
    """Replace the clean fact, and the quarantined rows with their reasons, by those of ``fact``."""
    checked = cleaning.checked_fact(fact, galaxies, detectors, astrophysicists)
    run = store.begin()
    run.write("measurements", checked.where("reason IS NULL"))
    run.write("quarantine", checked.where("reason IS NOT NULL"))
    run.commit(replaces=True)
    return store.read("measurements")


def clean_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings that are complete, match all dimensions and have an id of their own; the others are quarantined."""
    store = clean_tables(spark, root or session.scratch_dir(spark, "clean-fact"))
    return load_clean_fact(store, conformed_fact(spark, data_dir), *conformed_dimensions(spark, data_dir))


CHECKED_FACT_SQL = f"""
WITH {CONFORMED_CTES},
d AS (SELECT DISTINCT * FROM fact),
r AS (
  SELECT *, CASE
    WHEN measurement_id IS NULL THEN 'null_id'
    WHEN NOT coalesce(isfinite(measurement_time) AND isfinite(amplitude_1) AND isfinite(amplitude_2) AND isfinite(amplitude_3), false)
      THEN 'bad_value'
    WHEN NOT coalesce(galaxy_id IN (SELECT galaxy_id FROM gal WHERE galaxy_id IS NOT NULL)
      AND detector_id IN (SELECT detector_id FROM det WHERE detector_id IS NOT NULL)
      AND astrophysicist_id IN (SELECT astrophysicist_id FROM ast WHERE astrophysicist_id IS NOT NULL), false)
      THEN 'no_match' END AS first_reason
  FROM d)
SELECT * EXCLUDE (first_reason),
       CASE WHEN first_reason IS NULL AND count(*) FILTER (WHERE first_reason IS NULL) OVER (PARTITION BY measurement_id) > 1
            THEN 'conflict' ELSE first_reason END AS reason
FROM r"""
CLEAN_FACT_SQL = f"SELECT * EXCLUDE (reason) FROM ({CHECKED_FACT_SQL}) WHERE reason IS NULL"
