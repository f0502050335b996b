import pytest
from pyspark.sql import functions as F

from astroflux.functions.text import parse_double, parse_int
from astroflux.operators import cells as cell_ops
from astroflux.operators import records
from astroflux.plans import records as jobs
from tests.helpers import assert_same_rows, norm_rows

CASES = [
    ("parse_typed", jobs.parse_typed, jobs.PARSE_TYPED_SQL),
    ("parse_text", jobs.parse_text, jobs.PARSE_TEXT_SQL),
    ("malformed_line_quarantine", jobs.malformed_line_quarantine, jobs.MALFORMED_LINE_QUARANTINE_SQL),
    ("rows_to_cells", jobs.rows_to_cells, jobs.ROWS_TO_CELLS_SQL),
    ("cell_table_view", jobs.cell_table_view, jobs.CELL_TABLE_VIEW_SQL),
    ("cell_state_snapshot", jobs.cell_state_snapshot, jobs.CELL_STATE_SNAPSHOT_SQL),
    ("arrival_lag_by_partition", jobs.arrival_lag_by_partition, jobs.ARRIVAL_LAG_BY_PARTITION_SQL),
    ("feed_replay_audit", jobs.feed_replay_audit, jobs.FEED_REPLAY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, small, odd, name, job, sql):
    for folder in (small, odd):
        assert_same_rows(job(spark, folder), sql, folder)


# made-up reading lines for the test: (line, typed-parse flag or None if rejected, text-parse flag)
LINES = [
    ("a,1,2,3,1700000000000,0.999,4.0E-4,0.999", "Y", "Y"),
    ("b,1,2,3,1700000000000,0.5,0.5,0.5,extra", "N", "N"),
    ("c,x,2,3,1700000000000,0.5,0.5,0.5", None, "N"),
    ("d,1,2,3,1700000000000,0.5,,0.5", None, None),
    ("e,1,2,3", None, None),
    ("", None, None),
    ("f, 1,2,3,1700000000000,0.5,0.5,0.5", None, "N"),
    ("g,1,2,3, 1700000000000 ,0.5,0.5,0.5\r", "N", "N"),
    ("h;1;2;3;1700000000000;0.5;0.5;0.5", None, None),
    ("i,1,2,3,1700000000000.5,NaN,0.001,0.999", "N", "N"),
    ("j,99999999999,2,3,1,0.5,0.5,0.5", None, "N"),
]


def test_line_grammar(spark):
    lines = spark.createDataFrame([(s,) for s, _, _ in LINES], "line string")
    typed, typed_bad = records.parse_typed(lines, on_error="reject")
    text, text_bad = records.parse_text(lines, on_error="reject")
    typed_ids = {r.measurement_id: r for r in records.parse_typed(lines, on_error="reject")[0].collect()}
    from astroflux.operators.detect import anomaly_flag

    typed_flags = {r.measurement_id: r.anomaly for r in anomaly_flag(typed).collect()}
    text_flags = {r.measurement_id: r.anomaly for r in records.text_anomaly_flag(text).collect()}
    for line, want_typed, want_text in LINES:
        key = line.split(",")[0] if "," in line else None
        if want_typed:
            assert typed_flags.get(key) == want_typed, line
        elif key in typed_flags:
            raise AssertionError(f"typed parse accepted {line!r}")
        if want_text:
            assert text_flags.get(key) == want_text, line
        elif key in text_flags:
            raise AssertionError(f"text parse accepted {line!r}")
    assert typed.count() + typed_bad.count() == len(LINES)
    assert text.count() + text_bad.count() == len(LINES)
    assert typed_ids["a"].amplitude_2 == 0.0004
    assert {r.measurement_id: r.amplitude_2 for r in text.collect()}["a"] == "4.0E-4"
    reasons = {r.line: r.reason for r in typed_bad.collect()}
    assert reasons["e,1,2,3"] == "too_few_fields"
    assert reasons["c,x,2,3,1700000000000,0.5,0.5,0.5"] == "bad_integer"
    assert reasons["d,1,2,3,1700000000000,0.5,,0.5"] == "bad_number"


def test_parse_fail_mode_stops(spark):
    lines = spark.createDataFrame([("a,1,2,3,1,0.5,0.5,0.5",), ("e,1,2,3",)], "line string")
    accepted, _ = records.parse_typed(lines, on_error="fail")
    with pytest.raises(Exception, match="malformed reading line"):
        accepted.collect()


def test_format_lines_round_trip(spark, small, odd):
    for folder in (small, odd):
        fact = spark.read.parquet(f"{folder}/measurements.parquet")
        lines = records.format_lines(fact)
        assert lines.count() == fact.count()
        assert lines.where(F.size(F.split("line", ",", -1)) != 8).count() == 0
        complete = fact.dropna()
        back, bad = records.parse_typed(records.format_lines(complete), on_error="reject")
        assert bad.count() == 0
        assert norm_rows(back.collect()) == norm_rows(complete.collect())


def test_cells_round_trip(spark, small):
    text, _ = records.parse_text(jobs.feed_lines(spark, small), on_error="reject")
    flagged = records.text_anomaly_flag(text)
    # keep one row per id so the round trip is well defined
    one = flagged.dropDuplicates(["measurement_id"])
    cells = cell_ops.rows_to_cells(one).withColumn("seq", F.monotonically_increasing_id())
    back = cell_ops.cell_rows(cells)
    want = one.select(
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
    assert norm_rows(back.collect()) == norm_rows(want.collect())
