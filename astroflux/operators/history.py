"""Versions of readings: what was known of each reading at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astroflux.functions.rule import anomaly_flag_column
from astroflux.schemas import FACT_WIRE_COLUMNS

HISTORY_COLUMNS = ["measurement_id", "version", *FACT_WIRE_COLUMNS[1:], "anomaly", "valid_from", "valid_to"]


def reading_history(rows: DataFrame, arrival, period: str = "DAY") -> DataFrame:
    """One row per version of each reading, with the time from and until which it was current.

    ``rows`` are typed readings with their ``arrival`` columns, the first of
    them a timestamp.  A row starts a version if it differs in any field from
    the row of its id that arrived before it (NaN equals NaN); replays add
    nothing, and a return to earlier values is a new version.  Versions are
    chained within each ``period`` first and the periods of an id then joined
    end to end, so an id that never stops arriving is spread over many tasks.
    Rows without an id or an arrival time have no history.
    """
    key, time = "measurement_id", arrival[0]
    read = rows.select(key, F.struct(*FACT_WIRE_COLUMNS[1:]).alias("v"), F.struct(*arrival).alias("a"), F.date_trunc(period, F.col(time)).alias("p"))
    # both uses of the starts below need this filter; with it they share one shuffle of the rows
    read = read.where(F.col(key).isNotNull() & F.col("p").isNotNull())
    within, across = Window.partitionBy(key, "p").orderBy("a", "v"), Window.partitionBy(key).orderBy("p")

    starts = read.withColumn("previous", F.lag("v").over(within)).where(~F.col("v").eqNullSafe(F.col("previous")))
    starts = starts.select(key, "p", "v", F.col(f"a.{time}").alias("valid_from"), F.row_number().over(within).alias("at"), F.lead(f"a.{time}").over(within).alias("next"))

    # the first row of a period starts nothing if it repeats what the period before ended with
    periods = starts.groupBy(key, "p").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("v", "at").alias("head"),
        F.max_by("v", "at").alias("end"),
        F.min("valid_from").alias("first"),
        F.min("next").alias("second"),
    )
    periods = periods.withColumn("repeated", F.col("head").eqNullSafe(F.lag("end").over(across)).cast("int")).where("n > repeated")
    # versions before each period, and when the first one after it starts
    periods = periods.select(
        key,
        "p",
        "repeated",
        F.coalesce(F.sum(F.col("n") - F.col("repeated")).over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead(F.when(F.col("repeated") == 1, F.col("second")).otherwise(F.col("first"))).over(across).alias("next_period"),
    )
    return starts.join(periods, [key, "p"]).where("at > repeated").select(
        key,
        (F.col("earlier") + F.col("at") - F.col("repeated")).alias("version"),
        "v.*",
        anomaly_flag_column("v.amplitude_1", "v.amplitude_2", "v.amplitude_3").alias("anomaly"),
        "valid_from",
        F.coalesce("next", "next_period").alias("valid_to"),
    ).select(*HISTORY_COLUMNS)
