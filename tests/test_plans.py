"""Plan shapes that matter at scale, and results on heavily skewed input."""

from collections import Counter

from pyspark.sql import functions as F

from astroflux.operators import joins, reports
from astroflux.plans import detection
from astroflux.plans import reports as report_jobs
from astroflux.plans import records as record_jobs
from astroflux.schemas import FACT_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_does_not_shuffle_the_fact(spark, small):
    plan = _plan(detection.star_join(spark, small))
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastExchange") == 3


def test_no_python_evaluation_in_batch_jobs(spark, small):
    jobs = [
        detection.detection_wide_table,
        report_jobs.coincident_anomalies,
        report_jobs.detector_gaps,
        report_jobs.duplicate_measurement_audit,
        record_jobs.parse_typed,
        record_jobs.cell_table_view,
    ]
    for job in jobs:
        plan = _plan(job(spark, small))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert marker not in plan, (job.__name__, marker)


def test_null_ids_do_not_share_one_join_key(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = detection.conformed_fact(spark, small)
        plan = _plan(joins.flag_by_id_match(fact, fact))
        assert "SortMergeJoin [_id_key" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _skewed_fact(spark):
    # made-up readings: a third with a NULL id, a third in galaxy 61 at one instant, the rest spread
    rows = []
    for i in range(900):
        hit = i % 5 == 0
        a1, a2, a3 = (0.999, 0.001, 0.999) if hit else (0.5, 0.5, 0.5)
        if i < 300:
            rows.append((None, 1 + i % 8, 1 + i % 7, 1.0e12 + i, a1, a2, a3, 1 + i % 120))
        elif i < 600:
            rows.append((f"m{i % 40}", 1 + i % 8, 1 + i % 7, 1.0e12, a1, a2, a3, 61))
        else:
            rows.append((f"m{i}", 1 + i % 8, 1 + i % 7, 1.0e12 + 997.0 * i, a1, a2, a3, 1 + i % 3))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_flag_join_correct_under_skew(spark):
    fact = _skewed_fact(spark)
    got = Counter((r.measurement_id, r.detected) for r in joins.flag_by_id_match(fact, fact.where("amplitude_1 > 0.995")).collect())
    rows = fact.collect()
    hits = Counter(r.measurement_id for r in rows if r.amplitude_1 > 0.995 and r.measurement_id is not None)
    want = Counter()
    for r in rows:
        k = hits.get(r.measurement_id, 0) if r.measurement_id is not None else 0
        want[(r.measurement_id, "Y" if k else "N")] += max(k, 1)
    assert got == want


def test_coincidences_match_brute_force_under_skew(spark):
    fact = _skewed_fact(spark)
    got = {
        (r.measurement_id, r.galaxy_id, r.detector_id, r.measurement_time): r.partner_detectors
        for r in reports.coincident_anomalies(fact, 1000.0).collect()
    }
    cand = {
        (r.measurement_id, r.galaxy_id, r.detector_id, r.measurement_time)
        for r in fact.where("amplitude_1 > 0.995 AND measurement_id IS NOT NULL").collect()
    }
    want = {}
    for c in cand:
        partners = {p[2] for p in cand if p[1] == c[1] and p[2] != c[2] and abs(p[3] - c[3]) <= 1000.0}
        if partners:
            want[c] = len(partners)
    assert got == want


def test_gaps_match_brute_force(spark):
    fact = _skewed_fact(spark).withColumn(
        "measurement_time", F.col("measurement_time") + F.pmod(F.xxhash64("amplitude_1", "galaxy_id"), F.lit(5)) * 3.6e6
    )
    got = {(r.detector_id, r.gap_start): r.gap_end for r in reports.detector_gaps(fact, 3.6e6).collect()}
    times = {}
    for r in fact.collect():
        times.setdefault(r.detector_id, set()).add(r.measurement_time)
    want = {}
    for d, ts in times.items():
        s = sorted(ts)
        for a, b in zip(s, s[1:]):
            if b - a > 3.6e6:
                want[(d, a)] = b
    assert got == want


def test_duplicate_audit_correct_with_a_hot_id(spark):
    from astroflux.operators.audits import duplicate_measurement_audit

    # made-up readings: one id holds a third of the rows in three versions, NaN copies compare equal
    rows = []
    for i in range(600):
        if i % 3 == 0:
            rows.append(("hot", 1, 2, 3, 1.0, float("nan") if i % 2 else 0.5, 0.1 * (i % 9 == 0), 0.2, ))
        elif i % 7 == 0:
            rows.append((f"twice{i % 5}", 1, 2, 3, 2.0, 0.5, 0.5, 0.5))
        else:
            rows.append((f"once{i}", 1, 2, 3, 3.0, 0.5, 0.5, 0.5))
    rows.append((None, 1, 2, 3, 3.0, 0.5, 0.5, 0.5))
    rows.append((None, 1, 2, 3, 3.0, 0.5, 0.5, 0.5))
    from astroflux.schemas import FACT_WIRE_SCHEMA

    df = spark.createDataFrame(rows, FACT_WIRE_SCHEMA)
    got = {r.measurement_id: (r.rows, r.versions, r.conflict) for r in duplicate_measurement_audit(df).collect()}
    from tests.helpers import norm_value

    per_id = {}
    for r in rows:
        if r[0] is not None:
            per_id.setdefault(r[0], []).append(tuple(norm_value(v) for v in r))
    want = {k: (len(v), len(set(v)), len(set(v)) > 1) for k, v in per_id.items() if len(v) >= 2}
    assert got == want


def test_colocated_flag_join_shuffles_nothing_but_dimensions(spark, small):
    from astroflux import session
    from astroflux.schemas import FACT_COLUMNS

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        db = session.scratch_database(spark, "colocated-plan")
        fact = detection.curated_fact(spark, small, f"{db}.m").select(*FACT_COLUMNS, joins.ID_KEY)
        plan = _plan(joins.wide_detection_rows(fact, *detection.conformed_dimensions(spark, small), colocated=True))
        assert "SortMergeJoin [_id_key" in plan
        assert "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_colocated_flag_correct_under_skew(spark):
    from astroflux.sources import tables

    fact = _skewed_fact(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS plan_tests")
    keyed = fact.withColumn(joins.ID_KEY, joins.salted_id_key(fact.columns))
    stored = tables.partitioned_load(spark, keyed, "plan_tests.bucketed_fact", bucket_by=joins.ID_KEY, buckets=8)
    got = Counter(
        (r.measurement_id, r.detected)
        for r in joins.flag_by_id_match_colocated(stored, stored.where("amplitude_1 > 0.995")).collect()
    )
    rows = fact.collect()
    hits = Counter(r.measurement_id for r in rows if r.amplitude_1 > 0.995 and r.measurement_id is not None)
    want = Counter()
    for r in rows:
        k = hits.get(r.measurement_id, 0) if r.measurement_id is not None else 0
        want[(r.measurement_id, "Y" if k else "N")] += max(k, 1)
    assert got == want
    # the NULL ids (a third of the rows) are spread over the buckets, not stored in one
    null_keys = stored.where("measurement_id IS NULL").select(joins.ID_KEY).distinct().count()
    assert null_keys > 8
