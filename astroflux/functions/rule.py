"""The anomaly rule.

A reading is anomalous when amplitudes 1 and 3 are both above ``high`` and
amplitude 2 is below ``low``, all comparisons strict.  A NULL amplitude never
matches.  NaN never matches either: Spark orders NaN above every number, so
``NaN > high`` would be true without the explicit guard.  Values outside
[0, 1) are not range-checked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the rule: amplitude 1 and 3 above HIGH, amplitude 2 below LOW.
HIGH = 0.995
LOW = 0.005


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anomaly_condition(
    a1="amplitude_1", a2="amplitude_2", a3="amplitude_3", high: float = HIGH, low: float = LOW
) -> Column:
    """The rule as a filter condition: NULL when an amplitude is NULL, which a filter treats as false.

    Unlike :func:`is_anomalous` it is a bare conjunction of comparisons, so the
    comparisons reach the Parquet scan as pushed filters.
    """
    a1, a2, a3 = _col(a1), _col(a2), _col(a3)
    return (a1 > F.lit(high)) & (a3 > F.lit(high)) & (a2 < F.lit(low)) & ~F.isnan(a1) & ~F.isnan(a3)


def is_anomalous(
    a1="amplitude_1", a2="amplitude_2", a3="amplitude_3", high: float = HIGH, low: float = LOW
) -> Column:
    """Boolean column, never NULL: does the row meet the anomaly rule?"""
    return F.coalesce(anomaly_condition(a1, a2, a3, high, low), F.lit(False))


def anomaly_flag_column(
    a1="amplitude_1", a2="amplitude_2", a3="amplitude_3", high: float = HIGH, low: float = LOW
) -> Column:
    """'Y' when the row meets the anomaly rule, else 'N'."""
    return F.when(is_anomalous(a1, a2, a3, high, low), F.lit("Y")).otherwise(F.lit("N"))
