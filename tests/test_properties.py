"""Laws between operators, checked on generated readings."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from astroflux.functions.text import parse_double, parse_int
from astroflux.operators import cells as cell_ops
from astroflux.operators import records
from astroflux.operators.audits import flag_reconcile
from astroflux.operators.joins import wide_detection_rows
from astroflux.schemas import (
    ASTROPHYSICIST_SCHEMA,
    DETECTOR_SCHEMA,
    FACT_SCHEMA,
    FACT_WIRE_SCHEMA,
    GALAXY_SCHEMA,
)
from tests.helpers import norm_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.text(alphabet="abcdefABCDEF0123456789-", min_size=1, max_size=12)
ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)
doubles = st.floats(allow_nan=True, allow_infinity=True)
amplitudes = st.one_of(st.floats(min_value=-2, max_value=8), st.sampled_from([0.995, 0.005, 0.996, 0.004, float("nan")]))
times = st.integers(min_value=-(2**52), max_value=2**52).map(float)


def wire_rows(draw_ids=ids):
    return st.lists(st.tuples(draw_ids, ints, ints, ints, times, amplitudes, amplitudes, doubles), min_size=1, max_size=25)


@SETTINGS
@given(rows=wire_rows())
def test_parsing_rendered_lines_gives_back_the_rows(spark, rows):
    df = spark.createDataFrame(rows, FACT_WIRE_SCHEMA)
    back, bad = records.parse_typed(records.format_lines(df), on_error="reject")
    assert bad.count() == 0
    assert norm_rows(back.collect()) == norm_rows(rows)


@SETTINGS
@given(rows=wire_rows(st.text(alphabet="abc", min_size=1, max_size=3)))
def test_cell_view_restores_the_last_row_per_id(spark, rows):
    df = spark.createDataFrame(rows, FACT_WIRE_SCHEMA)
    text, _ = records.parse_text(records.format_lines(df), on_error="reject")
    flagged = records.text_anomaly_flag(text).withColumn("seq", F.monotonically_increasing_id())
    cells = cell_ops.rows_to_cells(flagged, keep=["seq"])
    got = cell_ops.cell_rows(cells)
    last = {}
    for r in flagged.collect():
        if r.measurement_id not in last or r.seq > last[r.measurement_id].seq:
            last[r.measurement_id] = r
    want = spark.createDataFrame(list(last.values()), flagged.schema).select(
        "measurement_id",
        parse_int("detector_id").alias("detector_id"),
        parse_int("galaxy_id").alias("galaxy_id"),
        parse_int("astrophysicist_id").alias("astrophysicist_id"),
        parse_double("measurement_time").alias("measurement_time"),
        parse_double("amplitude_1").alias("amplitude_1"),
        parse_double("amplitude_2").alias("amplitude_2"),
        parse_double("amplitude_3").alias("amplitude_3"),
        "anomaly",
    )
    assert norm_rows(got.collect()) == norm_rows(want.collect())


@SETTINGS
@given(
    amps=st.lists(st.tuples(amplitudes, amplitudes, amplitudes), min_size=1, max_size=30),
)
def test_id_match_flag_equals_row_flag_for_unique_ids(spark, amps):
    fact = spark.createDataFrame(
        [(f"m{i}", 1 + i % 2, 1 + i % 3, 1.0e12 + i, a1, a2, a3, 1 + i % 2) for i, (a1, a2, a3) in enumerate(amps)],
        FACT_SCHEMA,
    )
    galaxies = spark.createDataFrame([(g, "g", "t", 1.0, 1.0, 1.0, "grp") for g in (1, 2)], GALAXY_SCHEMA)
    detectors = spark.createDataFrame([(d, "d", "c", 1.0, 1.0) for d in (1, 2)], DETECTOR_SCHEMA)
    astros = spark.createDataFrame([(a, "a", 1970, "n") for a in (1, 2, 3)], ASTROPHYSICIST_SCHEMA)
    wide = wide_detection_rows(fact, galaxies, detectors, astros)
    assert wide.count() == len(amps)
    assert flag_reconcile(wide).count() == 0
    for r in wide.collect():
        a1, a2, a3 = r.amplitude_1, r.amplitude_2, r.amplitude_3
        rule = a1 > 0.995 and a3 > 0.995 and a2 < 0.005 and not math.isnan(a1) and not math.isnan(a3)
        assert r.detected == ("Y" if rule else "N")
