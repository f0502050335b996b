"""Jobs that keep stored tables up to date: extracts added in turn, the clean fact, compaction, histories and events."""

import random

import pytest
from pyspark.sql import functions as F

from astroflux.operators.events import anomaly_events
from astroflux.operators.history import reading_history
from astroflux.operators.joins import wide_detection_rows
from astroflux.plans import refresh, reports, streams
from astroflux.plans.detection import conformed_dimensions
from astroflux.schemas import FACT_COLUMNS, FACT_SCHEMA, TOPIC_RECORD_SCHEMA, UPSERT_CELL_SCHEMA
from astroflux.streaming import keyed, routes
from astroflux.streaming.control import AVAILABLE_NOW, finish
from tests.helpers import assert_same_rows, duck_rows, norm_rows

HIT, MISS = (0.999, 0.001, 0.999), (0.5, 0.5, 0.5)


def fact(spark, rows):
    """Made-up readings: (id, amplitudes) of detector 1, galaxy 1 and astrophysicist 1."""
    return spark.createDataFrame([(i, 1, 1, float(t), *a, 1) for t, (i, a) in enumerate(rows)], FACT_SCHEMA)


def rows_of(df):
    return norm_rows(tuple(r) for r in df.collect())


def test_extracts_in_turn_give_the_full_rebuild(spark, small, tmp_path):
    dims = conformed_dimensions(spark, small)
    parts = [
        [("a", MISS), ("a", MISS), ("b", HIT), ("c", MISS), (None, MISS), (None, HIT)],
        [("a", HIT), ("a", HIT), ("b", HIT), ("d", MISS), ("c", MISS), (None, HIT)],
        [("a", HIT), ("a", MISS), ("d", HIT), ("c", MISS)],
    ]
    store = refresh.detection_tables(spark, str(tmp_path))
    assert refresh.maintained_wide_table(store).count() == 0
    for n, part in enumerate(parts, 1):
        assert refresh.add_extract(store, f"extract {n}", fact(spark, part), *dims)
        assert not refresh.add_extract(store, f"extract {n}", fact(spark, part), *dims)
        everything = fact(spark, []).union(fact(spark, parts[0]))
        for more in parts[1:n]:
            everything = everything.union(fact(spark, more))
        want = rows_of(wide_detection_rows(everything, *dims))
        assert rows_of(refresh.maintained_wide_table(store)) == want
    refresh.fold_runs(store)
    assert rows_of(refresh.maintained_wide_table(store)) == want
    assert not refresh.add_extract(store, "extract 1", fact(spark, parts[0]), *dims)
    # a later extract meets the folded rows as it would have met the runs
    refresh.add_extract(store, "extract 4", fact(spark, [("c", HIT)]), *dims)
    assert rows_of(refresh.maintained_wide_table(store)) == rows_of(wide_detection_rows(everything.union(fact(spark, [("c", HIT)])), *dims))


def test_a_first_extract_joins_no_stored_rows(spark, tmp_path):
    store = refresh.detection_tables(spark, str(tmp_path))
    met = store.read("measurements").join(fact(spark, [("a", HIT)]).select("measurement_id"), "measurement_id")
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan <empty>" in plan and "Join" not in plan
    assert met.schema.fieldNames() == FACT_COLUMNS and met.count() == 0


def test_only_ids_without_earlier_anomalies_turn(spark, small, tmp_path):
    dims = conformed_dimensions(spark, small)
    store = refresh.detection_tables(spark, str(tmp_path))
    parts = [[("a", MISS), ("a", MISS), ("b", HIT), ("b", MISS), (None, MISS), ("", MISS)], [("a", HIT), ("a", HIT), ("b", HIT), (None, HIT), ("", HIT), ("new", HIT)], [("a", HIT), ("b", MISS)]]
    turned = []
    for n, part in enumerate(parts):
        refresh.add_extract(store, str(n), fact(spark, part), *dims)
        turned.append(sorted(r.measurement_id for r in store.read("turned").collect()))
    assert turned == [[], ["", "a"], ["", "a"]]
    everything = fact(spark, parts[0]).union(fact(spark, parts[1])).union(fact(spark, parts[2]))
    assert rows_of(refresh.maintained_wide_table(store)) == rows_of(wide_detection_rows(everything, *dims))


def test_a_failed_or_overtaken_run_changes_nothing(spark, small, tmp_path):
    dims = conformed_dimensions(spark, small)
    store = refresh.detection_tables(spark, str(tmp_path))
    refresh.add_extract(store, "first", fact(spark, [("a", MISS)]), *dims)
    before = rows_of(refresh.maintained_wide_table(store)), rows_of(store.read("measurements"))
    # the rows are stored before the broken dimension is read
    broken = dims[0].withColumn("galaxy_name", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        refresh.add_extract(store, "second", fact(spark, [("a", HIT)]), broken, *dims[1:])
    assert (rows_of(refresh.maintained_wide_table(store)), rows_of(store.read("measurements"))) == before
    slow, quick = store.begin(), store.begin()
    for run in (slow, quick):
        for table in store.schemas:
            run.write(table, store.read(table).limit(0))
    quick.commit(["quick"])
    with pytest.raises(Exception):
        slow.commit(["slow"])
    assert store.sources() == {"first", "quick"}
    assert refresh.add_extract(store, "second", fact(spark, [("a", HIT)]), *dims)
    assert {r.detected for r in refresh.maintained_wide_table(store).collect()} == {"Y"}


def test_clean_fact(spark, small, odd, tmp_path):
    for folder in (small, odd):
        store = refresh.clean_tables(spark, f"{tmp_path}/{folder.rsplit('/', 1)[-1]}")
        for _ in range(2):  # a second load replaces the first
            assert_same_rows(refresh.clean_fact(spark, folder, store.root), refresh.CLEAN_FACT_SQL, folder)
        both = store.read("measurements").withColumn("reason", F.lit(None).cast("string")).unionByName(store.read("quarantine"))
        assert_same_rows(both, refresh.CHECKED_FACT_SQL, folder)
        clean = store.read("measurements")
        again = refresh.clean_tables(spark, f"{store.root}-again")
        refresh.load_clean_fact(again, clean, *conformed_dimensions(spark, folder))
        assert again.read("quarantine").count() == 0 and rows_of(again.read("measurements")) == rows_of(clean)


def test_reading_history(spark, small, odd):
    for folder in (small, odd):
        assert_same_rows(streams.reading_history(spark, folder), streams.READING_HISTORY_SQL, folder)


@pytest.mark.parametrize("period", ["MINUTE", "YEAR"])
def test_history_of_known_arrivals(spark, period):
    # Made-up arrivals of one reading: a replay, a correction, a return to old values, NaN twice, two at one time.
    nan = float("nan")
    arrivals = [(0, 1.0), (10, 1.0), (70, 2.0), (75, 2.0), (200, 1.0), (300, nan), (400, nan), (400, 5.0), (400, 6.0), (900, 6.0)]
    rows = [("a", 1, 1, 1, 0.0, 0.999, 0.001, x, n, s) for n, (s, x) in enumerate(arrivals)]
    columns = "measurement_id string, detector_id int, galaxy_id int, astrophysicist_id int, measurement_time double, amplitude_1 double, amplitude_2 double, amplitude_3 double, offset int, s int"
    frame = spark.createDataFrame(rows, columns).withColumn("timestamp", F.timestamp_seconds("s"))
    got = reading_history(frame, ["timestamp", "offset"], period).orderBy("version")
    seconds = got.select("version", F.unix_timestamp("valid_from"), F.unix_timestamp("valid_to"), F.col("amplitude_3").cast("string"), "anomaly").collect()
    assert [tuple(r) for r in seconds] == [
        (1, 0, 70, "1.0", "Y"), (2, 70, 200, "2.0", "Y"), (3, 200, 300, "1.0", "Y"), (4, 300, 400, "NaN", "N"), (5, 400, 400, "5.0", "Y"), (6, 400, None, "6.0", "Y"),
    ]


def test_history_over_many_periods_of_odd_rows(spark):
    # Made-up arrivals: replays that cross periods, rows that came twice, one id with most rows, no id, an empty id and no arrival time.
    rng = random.Random(5)
    arrivals = [("hot" if n % 3 else rng.choice(["", "a", "b"]), rng.randrange(2), n * 20 + rng.randrange(20), n) for n in range(600)]
    arrivals += arrivals[::7] + [(None, 1, 5, 601), (None, 1, 500, 602), ("a", 7, None, 603), ("late", 1, None, 604)]
    columns = "measurement_id string, detector_id int, s int, offset int"
    frame = spark.createDataFrame(arrivals, columns).withColumn("timestamp", F.timestamp_seconds("s"))
    empty = {c: F.lit(None).cast(FACT_SCHEMA[c].dataType) for c in FACT_COLUMNS if c not in frame.columns}
    want = {}
    for key, value, at, _ in sorted({x for x in arrivals if x[0] is not None and x[2] is not None}, key=lambda x: x[2:]):
        versions = want.setdefault(key, [])
        if not versions or versions[-1][0] != value:
            versions.append((value, at))
    want = sorted((k, n, v, at, vs[n][1] if n < len(vs) else None) for k, vs in want.items() for n, (v, at) in enumerate(vs, 1))
    got = reading_history(frame.withColumns(empty), ["timestamp", "offset"], "MINUTE")
    got = got.select("measurement_id", "version", "detector_id", F.unix_timestamp("valid_from"), F.unix_timestamp("valid_to"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want


def test_history_reads_and_shuffles_its_rows_once(spark, small, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.read.parquet(f"{small}/measurements.parquet").withColumn("timestamp", F.timestamp_millis(F.lit(0)))
    rows.write.parquet(path)
    history = reading_history(spark.read.parquet(path), ["timestamp", "measurement_time"])
    history.collect()
    plan = history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 and plan.count("ReusedExchange") == 1


def test_anomaly_events(spark, small, odd):
    for folder in (small, odd):
        assert_same_rows(reports.anomaly_events(spark, folder), reports.ANOMALY_EVENTS_SQL, folder)


def test_events_span_buckets_of_a_hot_galaxy(spark):
    # Made-up readings: one signal that lasts over several hours, many short ones, and times beyond all calendars.
    rng = random.Random(3)
    times = [t * 900.0 for t in range(16_000)] + [1e9 + rng.randrange(10**8) for _ in range(3000)] + [1e300, 1e300, 2e300, -1e300, float("inf"), float("nan")]
    rows = [(f"r{n}", n % 5, 1, t, *HIT, 61 if n % 20 else 7) for n, t in enumerate(times)] + [("r0", 0, 1, 0.0, *HIT, 7)]
    rows = [r for r in rows if r[7] == 61 or r[3] < 2e9]
    want = []
    for galaxy in (7, 61):
        last = None
        candidates = {(r[3], r[1], r[0]) for r in rows if r[7] == galaxy and abs(r[3]) < float("inf")}
        for t, d, _ in sorted(candidates):
            if last is None or t - last > 1000:
                want.append([galaxy, t, t, 0, set()])
            last = t
            want[-1][2], want[-1][3] = t, want[-1][3] + 1
            want[-1][4].add(d)
    got = anomaly_events(spark.createDataFrame(rows, FACT_SCHEMA).select(*FACT_COLUMNS)).collect()
    assert sorted(map(tuple, got)) == sorted((g, a, b, n, len(d)) for g, a, b, n, d in want)


def test_compaction_keeps_what_is_served(spark, small, odd):
    for folder in (small, odd):
        got = {r.table_name: r for r in streams.compact_served_tables(spark, folder).collect()}
        want = dict(duck_rows(streams.COMPACT_SERVED_TABLES_SQL, folder))
        assert {k: r.rows_after for k, r in got.items()} == want and all(r.rows_before >= r.rows_after for r in got.values())


def test_streams_go_on_after_a_compaction(spark, small, tmp_path):
    # The feed in two halves whose rows arrived in turns, so the second half holds first and last arrivals as well.
    feed = spark.read.parquet(f"{small}/reading_feed.parquet")
    spark.sql("CREATE DATABASE IF NOT EXISTS route_tests")
    state, source = str(tmp_path / "state"), str(tmp_path / "feed")
    records = lambda: spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 2).parquet(source)
    register = lambda: keyed.hash_bucketed_table(spark, "route_tests.compacted", routes.FLAGGED_SCHEMA, "measurement_id", location=keyed.table_folder(spark, state))
    spark.sql("DROP TABLE IF EXISTS route_tests.compacted")
    for half in (1, 0):
        feed.where(F.col("offset") % 2 == half).repartition(4).write.mode("append").parquet(source)
        table = register()
        finish(routes.flagged_insert(records(), table, f"{state}/rejects", f"{state}/rows", AVAILABLE_NOW))
        finish(routes.flagged_upsert(records(), f"{state}/cells", f"{state}/rejected", f"{state}/checkpoint", AVAILABLE_NOW))
        served = rows_of(keyed.first_rows(spark, table))
        first = streams.compact_stores(spark, state, state, table).collect()
        assert all(r.rows_after < r.rows_before for r in first)
        assert rows_of(keyed.first_rows(spark, table)) == served
        again = streams.compact_stores(spark, state, state, table).collect()
        assert [(r.rows_before, r.rows_after) for r in again] == [(r.rows_after, r.rows_after) for r in first]
        spark.sql(f"DROP TABLE {table}")  # as a new session would, register the rows anew
    assert_same_rows(keyed.first_rows(spark, register()), streams.STREAM_FLAGGED_INSERT_SQL, small)
    cells = keyed.cells_with_snapshot(spark, f"{state}/cells", f"{state}/snapshots", UPSERT_CELL_SCHEMA, f"{state}/checkpoint")
    assert_same_rows(routes.serve_cells(spark, cells, "after_compaction"), streams.STREAM_FLAGGED_UPSERT_SQL, small)
