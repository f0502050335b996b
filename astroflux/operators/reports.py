"""Anomaly reports over the fact and the star join.

Every report pre-aggregates the fact before anything crosses the network:
counts are taken per key combination (a few thousand rows at any scale)
and only then joined to the broadcast dimensions.  Reports that look at
neighbouring readings in time bucket the time axis so that no task ever has
to sort one detector's or one galaxy's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astroflux.functions.rule import HIGH, LOW, anomaly_condition, is_anomalous
from astroflux.functions.text import is_finite, strip_spaces
from astroflux.functions.time import time_bucket, timestamp_of
from astroflux.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, join_dimensions
from astroflux.schemas import AMPLITUDES, FACT_WIRE_COLUMNS

DAY_MS = 86_400_000
# Largest |epoch ms| that lies in a day that a date holds.
MAX_DAY_MS = DAY_MS * (2**31 - 1)


def _counts(high: float, low: float):
    return [
        F.count(F.lit(1)).alias("readings"),
        F.sum(is_anomalous(high=high, low=low).cast("long")).alias("anomalies"),
    ]


def anomalies_by_galaxy(fact: DataFrame, high: float = HIGH, low: float = LOW) -> DataFrame:
    """Readings, anomalies and their ratio per galaxy_id (NULL its own group, orphans kept)."""
    return (
        fact.groupBy("galaxy_id")
        .agg(*_counts(high, low))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("readings"))
    )


def epoch_ms_to_day(c) -> F.Column:
    """UTC calendar day of an epoch-millisecond double; NULL when not finite or beyond what a date holds."""
    t = F.col(c) if isinstance(c, str) else c
    ok = is_finite(t) & (F.abs(t) <= F.lit(float(MAX_DAY_MS)))
    return F.when(ok, F.date_from_unix_date(F.floor(t / F.lit(float(DAY_MS))).cast("int")))


def anomalies_by_detector_day(fact: DataFrame, high: float = HIGH, low: float = LOW) -> DataFrame:
    """Readings and anomalies per (detector_id, UTC day of measurement_time)."""
    return fact.groupBy("detector_id", epoch_ms_to_day("measurement_time").alias("day")).agg(*_counts(high, low))


def key_combination_counts(fact: DataFrame, high: float = HIGH, low: float = LOW) -> DataFrame:
    """Readings and anomalies per (galaxy_id, detector_id, astrophysicist_id).

    The combination count is bounded by the product of the dimension sizes,
    so this is the narrow form of the fact that joins to dimensions cheaply.
    """
    return fact.groupBy("galaxy_id", "detector_id", "astrophysicist_id").agg(*_counts(high, low))


def _joined_counts(fact, galaxies, detectors, astrophysicists, high, low, max_broadcast_rows):
    combos = key_combination_counts(fact, high, low)
    return join_dimensions(combos, galaxies, detectors, astrophysicists, max_broadcast_rows)


def anomalies_by_astrophysicist(
    fact, galaxies, detectors, astrophysicists, high=HIGH, low=LOW, max_broadcast_rows=BROADCAST_MAX_ROWS
) -> DataFrame:
    """Joined readings and anomalies per (astrophysicist_id, name, nationality).

    Equal to grouping the star join, since summing per-combination counts over
    the joined combinations counts every joined row once.
    """
    joined = _joined_counts(fact, galaxies, detectors, astrophysicists, high, low, max_broadcast_rows)
    return joined.groupBy("astrophysicist_id", "astrophysicist_name", "nationality").agg(
        F.sum("readings").alias("readings"), F.sum("anomalies").alias("anomalies")
    )


def normalized_type(c) -> F.Column:
    """A galaxy type compared without outer white space and case."""
    return F.lower(strip_spaces(c))


def anomalies_by_galaxy_type(
    fact, galaxies, detectors, astrophysicists, high=HIGH, low=LOW, max_broadcast_rows=BROADCAST_MAX_ROWS
) -> DataFrame:
    """Joined readings and anomalies per galaxy type, case and outer spaces ignored."""
    joined = _joined_counts(fact, galaxies, detectors, astrophysicists, high, low, max_broadcast_rows)
    return joined.groupBy(normalized_type("galaxy_type").alias("galaxy_type")).agg(
        F.sum("readings").alias("readings"), F.sum("anomalies").alias("anomalies")
    )


def coincident_partners(
    fact: DataFrame, window_ms: float = 1000.0, high: float = HIGH, low: float = LOW
) -> DataFrame:
    """(candidate, partner detector) pairs: anomalous readings and the other detectors that saw one nearby.

    A candidate is an anomalous reading with id, galaxy, detector and a finite
    time.  A partner detector is another detector with an anomalous reading
    of the same galaxy within ``window_ms``.  Time is cut into buckets of width ``window_ms``.  Any two times in one
    bucket are within the window; a partner in the previous bucket exists iff
    that bucket's latest time is within the window, and in the next bucket iff
    its earliest time is.  So each candidate probes a per-(galaxy, detector,
    bucket) min/max summary in three buckets instead of being paired with
    every other reading: the work stays linear even when one galaxy and one
    second hold a large share of the readings.
    """
    w = float(window_ms)
    cand = fact.where(
        anomaly_condition(high=high, low=low)
        & F.col("measurement_id").isNotNull()
        & F.col("galaxy_id").isNotNull()
        & F.col("detector_id").isNotNull()
        & is_finite("measurement_time")
    ).select(
        "measurement_id",
        "galaxy_id",
        "detector_id",
        "measurement_time",
        time_bucket(F.col("measurement_time"), w).alias("bucket"),
    )
    summary = cand.groupBy("galaxy_id", "detector_id", "bucket").agg(
        F.min("measurement_time").alias("t_min"), F.max("measurement_time").alias("t_max")
    )
    # Each summary row answers probes from its own bucket and the two next to
    # it; exploding the (smaller) summary keeps the candidates unreplicated.
    offered = summary.select(
        F.col("galaxy_id").alias("s_galaxy"),
        F.col("detector_id").alias("s_detector"),
        F.col("bucket").alias("s_bucket"),
        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("probe_bucket"),
        "t_min",
        "t_max",
    )
    t = F.col("measurement_time")
    near = (
        (F.col("s_bucket") == F.col("bucket"))
        | ((F.col("s_bucket") < F.col("bucket")) & (F.col("t_max") >= t - F.lit(w)))
        | ((F.col("s_bucket") > F.col("bucket")) & (F.col("t_min") <= t + F.lit(w)))
    )
    pairs = cand.join(
        offered,
        (F.col("galaxy_id") == F.col("s_galaxy")) & (F.col("bucket") == F.col("probe_bucket")),
        "inner",
    ).where((F.col("s_detector") != F.col("detector_id")) & near)
    return pairs.select(
        "measurement_id", "galaxy_id", "detector_id", "measurement_time", F.col("s_detector").alias("partner_detector")
    )


CANDIDATE_KEY = ["measurement_id", "galaxy_id", "detector_id", "measurement_time"]


def coincident_anomalies(
    fact: DataFrame, window_ms: float = 1000.0, high: float = HIGH, low: float = LOW
) -> DataFrame:
    """Anomalous readings that another detector of the same galaxy also flagged within ``window_ms``,
    with the number of distinct partner detectors (see :func:`coincident_partners`)."""
    pairs = coincident_partners(fact, window_ms, high, low)
    return pairs.groupBy(*CANDIDATE_KEY).agg(F.count_distinct("partner_detector").alias("partner_detectors"))


def coincidence_matrix(
    fact: DataFrame, window_ms: float = 1000.0, high: float = HIGH, low: float = LOW
) -> DataFrame:
    """Per ordered detector pair (a, b): distinct anomalous readings of a that b also saw nearby.

    A detector that rarely agrees with the others flags noise; pairs that
    agree often are the ones to trust.  Built from the same bounded partner
    search as :func:`coincident_anomalies`, never from all pairs of readings.
    """
    pairs = coincident_partners(fact, window_ms, high, low).distinct()
    return pairs.groupBy("detector_id", "partner_detector").agg(F.count(F.lit(1)).alias("anomalies"))


def time_bucket_summary(fact: DataFrame, gap_ms: float = 3_600_000.0) -> DataFrame:
    """Earliest and latest finite time per (detector_id, bucket of width ``gap_ms``).

    Summaries of different parts of the data merge by taking the min of the
    minima and the max of the maxima, so they can be built per batch.
    """
    g = float(gap_ms)
    valid = fact.where(F.col("detector_id").isNotNull() & is_finite("measurement_time"))
    return valid.groupBy("detector_id", time_bucket(F.col("measurement_time"), g).alias("bucket")).agg(
        F.min("measurement_time").alias("t_min"), F.max("measurement_time").alias("t_max")
    )


def gaps_from_summary(summary: DataFrame, gap_ms: float = 3_600_000.0) -> DataFrame:
    """Gaps longer than ``gap_ms`` from (possibly partial, repeated) bucket summaries."""
    g = float(gap_ms)
    merged = summary.groupBy("detector_id", "bucket").agg(F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max"))
    following = F.lead("t_min").over(Window.partitionBy("detector_id").orderBy("bucket"))
    return (
        merged.withColumn("next_min", following)
        .where(F.col("next_min") - F.col("t_max") > F.lit(g))
        .select(
            "detector_id",
            F.col("t_max").alias("gap_start"),
            F.col("next_min").alias("gap_end"),
            (F.col("next_min") - F.col("t_max")).alias("gap_ms"),
        )
    )


def detector_gaps(fact: DataFrame, gap_ms: float = 3_600_000.0) -> DataFrame:
    """Periods longer than ``gap_ms`` in which a detector recorded no reading.

    With time cut into buckets of width ``gap_ms``, two consecutive readings
    more than ``gap_ms`` apart can never share a bucket, so every such gap runs
    from the latest time of one non-empty bucket to the earliest time of the
    detector's next non-empty bucket.  Only the per-bucket min/max summary is
    ordered, never the readings: its size is detectors times the time span
    over ``gap_ms``, which does not grow with the number of readings.
    """
    return gaps_from_summary(time_bucket_summary(fact, gap_ms), gap_ms)


def latest_reading_per_detector(fact: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Each detector's reading with the greatest measurement_time (ties: smallest id, NULL last).

    The latest time per detector is a hash aggregate, checkpointed to the
    shared checkpoint folder so that its size check and the join read it
    rather than recompute it; only the readings at that time are then kept (a
    broadcast join against one row per detector) and the tie is broken among
    those few rows.
    """
    cols = FACT_WIRE_COLUMNS
    valid = fact.where(F.col("detector_id").isNotNull() & is_finite("measurement_time")).select(*cols)
    latest = (
        valid.groupBy("detector_id")
        .agg(F.max("measurement_time").alias("t_latest"))
        .select(F.col("detector_id").alias("l_detector"), "t_latest")
        .checkpoint(eager=True)
    )
    at_latest = valid.join(
        bounded_broadcast(latest, max_broadcast_rows),
        on=(F.col("detector_id") == F.col("l_detector")) & (F.col("measurement_time") == F.col("t_latest")),
        how="left_semi",
    )
    order = F.struct(F.col("measurement_id").isNull(), F.col("measurement_id"))
    best = at_latest.groupBy("detector_id").agg(F.min_by(F.struct(*cols), order).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])


def approx_distinct_by_galaxy(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL measurement ids per galaxy.

    The sketch's standard error is ``relative_error``; with 0.01 an estimate
    strays past 5% only at five standard errors.  Sketches merge map-side, so
    a hot galaxy costs no more than a cold one.
    """
    return fact.groupBy("galaxy_id").agg(
        F.approx_count_distinct("measurement_id", rsd=relative_error).cast("double").alias("distinct_ids_est")
    )


def approx_amplitude_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of each amplitude per detector.

    NaN and NULL values are left out; a (detector, amplitude) group without
    values gives no row.  Ranks are within n / ``accuracy`` of exact.
    """
    valid = fact.where(F.col("detector_id").isNotNull())
    aggs = []
    for a in AMPLITUDES:
        v = F.when(~F.isnan(F.col(a)), F.col(a))
        aggs.append(F.percentile_approx(v, [0.5, 0.99], accuracy).alias(f"{a}_q"))
        aggs.append(F.count(v).alias(f"{a}_n"))
    per_detector = valid.groupBy("detector_id").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("amplitude"),
                    F.col(f"{a}_q")[0].alias("p50"),
                    F.col(f"{a}_q")[1].alias("p99"),
                    F.col(f"{a}_n").alias("n"),
                )
                for a in AMPLITUDES
            ]
        )
    )
    return (
        per_detector.select("detector_id", rows.alias("q"))
        .where(F.col("q.n") > 0)
        .select("detector_id", "q.amplitude", "q.p50", "q.p99")
    )


HOUR_MS = 3_600_000


def anomaly_rate_by_detector_hour(fact: DataFrame, high: float = HIGH, low: float = LOW) -> DataFrame:
    """Readings, anomalies and their share per detector per UTC hour of measurement time.

    A detector whose hourly share climbs while others stay flat is drifting
    into false positives.  The hour is NULL when the time is not finite or beyond
    what a timestamp holds.
    """
    t = F.col("measurement_time")
    hour = F.when(is_finite(t), timestamp_of(t, HOUR_MS))
    return (
        fact.groupBy("detector_id", hour.alias("hour"))
        .agg(*_counts(high, low))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("readings"))
    )
