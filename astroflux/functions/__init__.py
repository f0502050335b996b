"""Column expressions shared by batch and streaming jobs."""

from astroflux.functions.rule import HIGH, LOW, anomaly_condition, anomaly_flag_column, is_anomalous
from astroflux.functions.text import (
    INT_PATTERN,
    NUMBER_PATTERN,
    is_finite,
    parse_double,
    parse_int,
    strip_spaces,
)

__all__ = [
    "HIGH",
    "LOW",
    "INT_PATTERN",
    "NUMBER_PATTERN",
    "anomaly_condition",
    "anomaly_flag_column",
    "is_anomalous",
    "is_finite",
    "parse_double",
    "parse_int",
    "strip_spaces",
]
