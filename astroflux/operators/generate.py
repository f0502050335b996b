"""Distributed generator of synthetic readings, for load tests and demos.

Values derive from ``xxhash64(id, seed, field)``, so the same ``n`` and
``seed`` give the same rows whatever the partitioning.  Ids are UUID-shaped
text; detectors are 1-8, galaxies 1-128, astrophysicists 1-106, times epoch
milliseconds and amplitudes uniform in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.schemas import FACT_WIRE_COLUMNS

# Key ranges of the generated readings.
DETECTORS = 8
GALAXIES = 128
ASTROPHYSICISTS = 106

_MANTISSA = 2**53


def _hash(seed: int, field: str):
    return F.xxhash64(F.col("id"), F.lit(seed), F.lit(field))


def _uniform(seed: int, field: str):
    return F.pmod(_hash(seed, field), F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def _key(seed: int, field: str, size: int):
    return (F.pmod(_hash(seed, field), F.lit(size)) + 1).cast("int")


def generate_measurements(
    spark: SparkSession,
    n: int,
    seed: int = 0,
    start_ms: int = 1_769_904_000_000,
    span_ms: int = 28 * 86_400_000,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic readings in wire order."""
    ids = spark.range(0, n, numPartitions=partitions)
    hex32 = F.lower(F.concat(F.lpad(F.hex(_hash(seed, "u1")), 16, "0"), F.lpad(F.hex(_hash(seed, "u2")), 16, "0")))
    uuid = F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )
    t = F.lit(start_ms) + F.pmod(_hash(seed, "t"), F.lit(span_ms))
    return ids.select(
        uuid.alias("measurement_id"),
        _key(seed, "d", DETECTORS).alias("detector_id"),
        _key(seed, "g", GALAXIES).alias("galaxy_id"),
        _key(seed, "a", ASTROPHYSICISTS).alias("astrophysicist_id"),
        t.cast("double").alias("measurement_time"),
        _uniform(seed, "a1").alias("amplitude_1"),
        _uniform(seed, "a2").alias("amplitude_2"),
        _uniform(seed, "a3").alias("amplitude_3"),
    ).select(*FACT_WIRE_COLUMNS)
