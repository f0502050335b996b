import math

import pytest
from pyspark.sql import functions as F

from astroflux.functions.rule import anomaly_flag_column, is_anomalous
from astroflux.functions.text import is_finite, parse_double, parse_int

INTS = [
    (" 12", 12),
    ("12 ", 12),
    ("+5", 5),
    ("-7", -7),
    ("007", 7),
    ("12.7", None),
    ("1961.0", None),
    ("unknown", None),
    ("", None),
    ("1e3", None),
    ("99999999999", None),
    ("2147483647", 2147483647),
    (None, None),
]

DOUBLES = [
    (" 46.5 ", 46.5),
    ("4.0E-4", 0.0004),
    ("1e3", 1000.0),
    (".5", 0.5),
    ("5.", 5.0),
    ("-0.25", -0.25),
    ("NaN", float("nan")),
    ("Infinity", float("inf")),
    ("-Infinity", float("-inf")),
    ("\t3\r\n", 3.0),
    ("1.0d", None),
    ("inf", None),
    ("x", None),
    ("", None),
    ("1,5", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", INTS)
def test_int_grammar(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_int("s").alias("v")).first().v
    assert got == want


@pytest.mark.parametrize("text,want", DOUBLES)
def test_number_grammar(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_double("s").alias("v")).first().v
    if isinstance(want, float) and math.isnan(want):
        assert got is not None and math.isnan(got)
    else:
        assert got == want


RULE = [
    ((0.996, 0.004, 0.996), "Y"),
    ((0.995, 0.004, 0.996), "N"),
    ((0.996, 0.005, 0.996), "N"),
    ((0.996, 0.004, 0.995), "N"),
    ((7.0, -1.0, 7.0), "Y"),
    ((None, 0.004, 0.996), "N"),
    ((float("nan"), 0.004, 0.996), "N"),
    ((0.996, 0.004, float("nan")), "N"),
    ((0.996, float("nan"), 0.996), "N"),
    ((float("inf"), float("-inf"), float("inf")), "Y"),
]


@pytest.mark.parametrize("amps,flag", RULE)
def test_anomaly_rule(spark, amps, flag):
    df = spark.createDataFrame([amps], "amplitude_1 double, amplitude_2 double, amplitude_3 double")
    row = df.select(anomaly_flag_column().alias("f"), is_anomalous().alias("b")).first()
    assert row.f == flag and row.b == (flag == "Y")


def test_is_finite(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r.f for r in df.select(is_finite(F.col("x")).alias("f")).collect()] == [True, False, False, False]
