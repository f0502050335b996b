"""Anomaly detection on the fact, without joining to the dimensions."""

from pyspark.sql import DataFrame

from astroflux.functions.rule import HIGH, LOW, anomaly_condition, anomaly_flag_column


def detect_filter(fact: DataFrame, high: float = HIGH, low: float = LOW) -> DataFrame:
    """Keep the rows that meet the anomaly rule.

    Keys are not checked, so rows with NULL or orphan keys stay; repeated rows
    stay as often as they occur.  The comparisons reach the Parquet scan as
    pushed filters.
    """
    return fact.where(anomaly_condition(high=high, low=low))


def anomaly_flag(df: DataFrame, high: float = HIGH, low: float = LOW) -> DataFrame:
    """Append ``anomaly`` ('Y'/'N'), computed from the row's own amplitudes."""
    return df.withColumn("anomaly", anomaly_flag_column(high=high, low=low))
