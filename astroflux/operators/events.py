"""Anomalous readings grouped into events: a catalogue of detected signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astroflux.functions.rule import HIGH, LOW, anomaly_condition
from astroflux.functions.text import is_finite
from astroflux.functions.time import time_bucket

# Width of the time buckets in which events are built first, in gaps.
BUCKET_GAPS = 3600


def _numbered(rows: DataFrame, keys, start: str, end: str, gap_ms: float) -> DataFrame:
    """Append ``event``, counted up wherever a row begins more than ``gap_ms`` after the one before it ended."""
    order = Window.partitionBy(*keys).orderBy(start)
    later = F.coalesce(F.col(start) - F.lag(end).over(order) > F.lit(float(gap_ms)), F.lit(False))
    return rows.withColumn("_later", later.cast("long")).withColumn("event", F.sum("_later").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def anomaly_events(fact: DataFrame, gap_ms: float = 1000.0, high: float = HIGH, low: float = LOW) -> DataFrame:
    """Runs of anomalous readings of a galaxy that follow one another within ``gap_ms``.

    Candidates are anomalous readings with an id, galaxy, detector and finite
    time; those equal in all four count once.  Events are built within time
    buckets first, and only the first and the last event of a bucket can go on
    in the next one: these few are then joined per galaxy.  So no task sorts
    all readings of a galaxy, however many it has.
    """
    candidates = fact.where(
        anomaly_condition(high=high, low=low)
        & F.col("measurement_id").isNotNull()
        & F.col("galaxy_id").isNotNull()
        & F.col("detector_id").isNotNull()
        & is_finite("measurement_time")
    )
    candidates = candidates.select("galaxy_id", "detector_id", "measurement_time", "measurement_id").distinct()
    t = F.col("measurement_time")
    # readings of one detector at one time are alike from here on
    times = candidates.groupBy("galaxy_id", time_bucket(t, gap_ms * BUCKET_GAPS).alias("bucket"), "measurement_time").agg(
        F.count(F.lit(1)).alias("readings"), F.collect_set("detector_id").alias("detectors")
    )
    numbered = _numbered(times, ["galaxy_id", "bucket"], "measurement_time", "measurement_time", gap_ms)
    parts = numbered.groupBy("galaxy_id", "bucket", "event").agg(
        F.min("measurement_time").alias("event_start"),
        F.max("measurement_time").alias("event_end"),
        F.sum("readings").alias("readings"),
        F.array_distinct(F.flatten(F.collect_set("detectors"))).alias("detectors"),
    )
    last = F.max("event").over(Window.partitionBy("galaxy_id", "bucket"))
    parts = parts.withColumn("_edge", (F.col("event") == 0) | (F.col("event") == last)).checkpoint(eager=True)
    edges = _numbered(parts.where("_edge").drop("event", "_later"), ["galaxy_id"], "event_start", "event_end", gap_ms)
    joined = edges.groupBy("galaxy_id", "event").agg(
        F.min("event_start").alias("event_start"),
        F.max("event_end").alias("event_end"),
        F.sum("readings").alias("readings"),
        F.array_distinct(F.flatten(F.collect_set("detectors"))).alias("detectors"),
    )
    columns = ["galaxy_id", "event_start", "event_end", "readings", F.size("detectors").cast("long").alias("detectors")]
    return parts.where("NOT _edge").select(*columns).unionByName(joined.select(*columns))
