import pytest
from pyspark.sql import functions as F

from astroflux.plans import reports
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    ("anomalies_by_galaxy", reports.anomalies_by_galaxy, reports.ANOMALIES_BY_GALAXY_SQL),
    ("anomalies_by_detector_day", reports.anomalies_by_detector_day, reports.ANOMALIES_BY_DETECTOR_DAY_SQL),
    ("anomaly_rate_by_detector_hour", reports.anomaly_rate_by_detector_hour, reports.ANOMALY_RATE_BY_DETECTOR_HOUR_SQL),
    ("anomalies_by_astrophysicist", reports.anomalies_by_astrophysicist, reports.ANOMALIES_BY_ASTROPHYSICIST_SQL),
    ("anomalies_by_galaxy_type", reports.anomalies_by_galaxy_type, reports.ANOMALIES_BY_GALAXY_TYPE_SQL),
    ("coincident_anomalies", reports.coincident_anomalies, reports.COINCIDENT_ANOMALIES_SQL),
    ("coincidence_matrix", reports.coincidence_matrix, reports.COINCIDENCE_MATRIX_SQL),
    ("detector_gaps", reports.detector_gaps, reports.DETECTOR_GAPS_SQL),
    ("latest_reading_per_detector", reports.latest_reading_per_detector, reports.LATEST_READING_PER_DETECTOR_SQL),
    ("orphan_key_audit", reports.orphan_key_audit, reports.ORPHAN_KEY_AUDIT_SQL),
    ("duplicate_measurement_audit", reports.duplicate_measurement_audit, reports.DUPLICATE_MEASUREMENT_AUDIT_SQL),
    ("dimension_key_duplicates", reports.dimension_key_duplicates, reports.DIMENSION_KEY_DUPLICATES_SQL),
    ("flag_reconcile", reports.flag_reconcile, reports.FLAG_RECONCILE_SQL),
    ("conversion_losses", reports.conversion_losses, reports.CONVERSION_LOSSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, small, odd, name, job, sql):
    for folder in (small, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_approx_distinct_within_five_percent(spark, small, odd):
    for folder in (small, odd):
        exact = {r[0]: r[1] for r in duck_rows(reports.EXACT_DISTINCT_BY_GALAXY_SQL, folder)}
        got = {r[0]: r[1] for r in reports.approx_distinct_by_galaxy(spark, folder).collect()}
        assert set(got) == set(exact)
        for g, n in exact.items():
            assert abs(got[g] - n) <= 0.05 * n, (g, got[g], n)


def test_quantiles_meet_rank_condition(spark, small):
    fact = spark.read.parquet(f"{small}/measurements.parquet")
    got = reports.approx_amplitude_quantiles(spark, small).collect()
    assert got
    for row in got:
        values = sorted(
            r[0]
            for r in fact.where(F.col("detector_id") == row.detector_id)
            .select(row.amplitude)
            .where(F.col(row.amplitude).isNotNull() & ~F.isnan(row.amplitude))
            .collect()
        )
        n = len(values)
        for q, v in ((0.5, row.p50), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (row, q)


def test_conversion_losses_of_known_values(spark):
    from pyspark.sql import types as T

    from astroflux.operators import audits

    # made-up staged values
    staged = spark.createDataFrame(
        [(" 4", "x"), ("1961.0", " x "), ("null", "1e3"), ("", None), ("3000000000", "null"), ("-7", "NaN")], "a string, b string"
    )
    schema = T.StructType().add("key", "integer").add("size", "double")
    got = audits.conversion_losses({"t": (staged, schema)}, "null").collect()
    assert sorted(map(tuple, got)) == [("t", "key", "1961.0", 1), ("t", "key", "3000000000", 1), ("t", "size", "x", 2)]


def test_every_finite_time_is_reported(spark):
    from astroflux.operators import reports as ops
    from astroflux.schemas import FACT_SCHEMA
    from astroflux.streaming.routes import minute_counts

    # Made-up readings: times before, within and far beyond all calendars; 1e300 is seen by two detectors.
    year_12000 = 316_516_550_400_000.0
    times = [(1, 1e300), (2, 1e300), (1, 2e300), (2, 1.0000000001e300), (1, -1e300), (1, year_12000), (3, year_12000 + 900), (1, 0.0), (1, float("nan"))]
    rows = [(f"r{n}", d, 1, t, 0.999, 0.001, 0.999, 1) for n, (d, t) in enumerate(times)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    days = ops.anomalies_by_detector_day(fact).where("detector_id = 1").select(F.unix_date("day"), "readings").collect()
    assert sorted(map(tuple, days), key=str) == [(0, 1), (3663386, 1), (None, 4)]
    hours = ops.anomaly_rate_by_detector_hour(fact).where("detector_id = 1").select(F.unix_millis("hour"), "readings").collect()
    assert sorted(map(tuple, hours), key=str) == [(0, 1), (int(year_12000), 1), (None, 4)]
    near = ops.coincident_anomalies(fact).select("measurement_id", "partner_detectors").collect()
    assert sorted(map(tuple, near)) == [("r0", 1), ("r1", 1), ("r5", 1), ("r6", 1)]
    gaps = ops.detector_gaps(fact).where("detector_id = 1").select("gap_start", "gap_end").collect()
    assert sorted(map(tuple, gaps)) == [(-1e300, 0.0), (0.0, year_12000), (year_12000, 1e300), (1e300, 2e300)]
    minutes = minute_counts(fact.withColumn("anomaly", F.lit("Y"))).select(F.unix_millis("window_start"), "readings").collect()
    assert sorted(map(tuple, minutes), key=str) == [(0, 1), (int(year_12000), 2), (None, 5)]
