"""Telling clean fact rows from those that cannot be trusted, each with its reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astroflux.functions.text import is_finite
from astroflux.operators.joins import bounded_broadcast
from astroflux.schemas import AMPLITUDES, FACT_COLUMNS

# Why a row is set aside, in the order in which reasons are looked for.
NULL_ID = "null_id"
BAD_VALUE = "bad_value"
NO_MATCH = "no_match"
CONFLICT = "conflict"


def checked_fact(fact: DataFrame, galaxies: DataFrame, detectors: DataFrame, astrophysicists: DataFrame) -> DataFrame:
    """The distinct fact rows with ``reason``: NULL for clean ones, else the first that applies.

    ``null_id``: no id.  ``bad_value``: the time or an amplitude is NULL, NaN or
    infinite.  ``no_match``: a key is NULL or in no dimension.  ``conflict``:
    another row that passes these checks has the same id, and nothing says
    which is right.
    """
    rows = fact.select(*FACT_COLUMNS).distinct()
    known = F.lit(True)
    for dimension, key in ((galaxies, "galaxy_id"), (detectors, "detector_id"), (astrophysicists, "astrophysicist_id")):
        keys = dimension.where(F.col(key).isNotNull()).select(F.col(key).alias(f"_{key}")).distinct()
        rows = rows.join(bounded_broadcast(keys), F.col(key) == F.col(f"_{key}"), "left")
        known = known & F.col(f"_{key}").isNotNull()
    finite = F.lit(True)
    for column in ["measurement_time", *AMPLITUDES]:
        finite = finite & is_finite(column)
    reason = F.when(F.col("measurement_id").isNull(), NULL_ID).when(~finite, BAD_VALUE).when(~known, NO_MATCH)
    rows = rows.select(*FACT_COLUMNS, reason.alias("reason")).checkpoint(eager=True)

    passed = rows.where("reason IS NULL")
    repeated = passed.groupBy("measurement_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = repeated.select(F.col("measurement_id").alias("_repeated")).checkpoint(eager=True)
    told = passed.join(bounded_broadcast(repeated), F.col("measurement_id") == F.col("_repeated"), "left")
    told = told.withColumn("reason", F.when(F.col("_repeated").isNotNull(), CONFLICT)).select(*FACT_COLUMNS, "reason")
    return told.unionByName(rows.where("reason IS NOT NULL"))
