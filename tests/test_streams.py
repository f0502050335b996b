import os

import pytest
from pyspark.sql import types as T

from astroflux.operators import cells as cell_ops
from astroflux.plans import streams
from astroflux.schemas import CELL_SCHEMA, FLAGGED_SCHEMA, TOPIC_RECORD_SCHEMA
from astroflux.streaming import keyed, routes
from astroflux.streaming.control import AVAILABLE_NOW, finish, generation, read_batches
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    ("topic_stream", streams.topic_stream, streams.TOPIC_STREAM_SQL),
    ("stream_raw_to_files", streams.stream_raw_to_files, streams.STREAM_RAW_TO_FILES_SQL),
    ("stream_raw_to_cells", streams.stream_raw_to_cells, streams.STREAM_RAW_TO_CELLS_SQL),
    ("archived_lines_to_fact", streams.archived_lines_to_fact, streams.ARCHIVED_LINES_TO_FACT_SQL),
    ("stream_flagged_upsert", streams.stream_flagged_upsert, streams.STREAM_FLAGGED_UPSERT_SQL),
    ("stream_flagged_insert", streams.stream_flagged_insert, streams.STREAM_FLAGGED_INSERT_SQL),
    ("keyed_insert", streams.keyed_insert, streams.KEYED_INSERT_SQL),
    ("keyed_table_view", streams.keyed_table_view, streams.KEYED_TABLE_VIEW_SQL),
    ("measurement_lookup", streams.measurement_lookup, streams.MEASUREMENT_LOOKUP_SQL),
    ("upsert_insert_diff", streams.upsert_insert_diff, streams.UPSERT_INSERT_DIFF_SQL),
    ("keyed_upsert", streams.keyed_upsert, streams.KEYED_UPSERT_SQL),
    ("stream_anomaly_alerts", streams.stream_anomaly_alerts, streams.STREAM_ANOMALY_ALERTS_SQL),
    ("stream_anomaly_minute_counts", streams.stream_anomaly_minute_counts, streams.STREAM_ANOMALY_MINUTE_COUNTS_SQL),
    ("stream_enriched_readings", streams.stream_enriched_readings, streams.STREAM_ENRICHED_READINGS_SQL),
    ("stream_detector_gaps", streams.stream_detector_gaps, streams.STREAM_DETECTOR_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, small, odd, name, job, sql):
    for folder in (small, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_preview_keeps_at_most_n_per_batch(spark, tiny):
    rows = streams.stream_preview(spark, tiny, n=5).collect()
    assert 0 < len(rows) <= 5


@pytest.fixture(scope="module")
def split_feed(spark, small, tmp_path_factory):
    """The captured feed cut into 6 files in broker-time order, to run routes over several batches."""
    folder = str(tmp_path_factory.mktemp("feed") / "records")
    feed = spark.read.parquet(f"{small}/reading_feed.parquet")
    feed.repartitionByRange(6, "timestamp", "topic", "partition", "offset").sortWithinPartitions(
        "timestamp", "topic", "partition", "offset"
    ).write.parquet(folder)
    return folder


def _stop_after_first_batch(query, timeout=120):
    """Let a processing-time query run its first micro-batch, then stop it mid-stream."""
    import time

    deadline = time.time() + timeout
    while not any(p["numInputRows"] > 0 for p in query.recentProgress) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    return sum(p["numInputRows"] for p in query.recentProgress)


def _records(spark, folder):
    return spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_insert_route_over_batches_and_restart(spark, small, split_feed, tmp_path):
    state = str(tmp_path)
    spark.sql("CREATE DATABASE IF NOT EXISTS route_tests")
    table = keyed.hash_bucketed_table(spark, "route_tests.readings", FLAGGED_SCHEMA, "measurement_id", 3, reset=True)
    # stop after the first micro-batch, then resume from the checkpoint
    first = routes.flagged_insert(
        _records(spark, split_feed), table, f"{state}/rejects", f"{state}/ck", {"processingTime": "30 seconds"}
    )
    assert _stop_after_first_batch(first) > 0
    q = routes.flagged_insert(_records(spark, split_feed), table, f"{state}/rejects", f"{state}/ck", AVAILABLE_NOW)
    finish(q)
    assert len(q.recentProgress) >= 5
    assert_same_rows(keyed.first_rows(spark, table), streams.STREAM_FLAGGED_INSERT_SQL, small)
    # a restart from the checkpoint finds nothing new and changes nothing
    finish(routes.flagged_insert(_records(spark, split_feed), table, f"{state}/rejects", f"{state}/ck", AVAILABLE_NOW))
    assert_same_rows(keyed.first_rows(spark, table), streams.STREAM_FLAGGED_INSERT_SQL, small)
    # rejected lines were set aside with a reason: accepted + rejected = all non-NULL records
    rejects = read_batches(spark, f"{state}/rejects", routes.REJECT_SCHEMA)
    typed = duck_rows(
        "SELECT count(*) FROM reading_feed WHERE value IS NOT NULL", small
    )[0][0]
    accepted = duck_rows(f"SELECT count(*) FROM ({streams.ARCHIVED_LINES_TO_FACT_SQL})", small)[0][0]
    assert rejects.count() == typed - accepted


def test_upsert_route_over_batches(spark, small, split_feed, tmp_path):
    state = str(tmp_path)
    finish(routes.flagged_upsert(_records(spark, split_feed), f"{state}/cells", f"{state}/rej", f"{state}/ck", AVAILABLE_NOW))
    served = routes.serve_cells(spark, read_batches(spark, f"{state}/cells", streams.UPSERT_CELL_SCHEMA), "upsert_batches")
    assert_same_rows(served, streams.STREAM_FLAGGED_UPSERT_SQL, small)


def test_raw_archive_restart_loses_and_repeats_nothing(spark, small, split_feed, tmp_path):
    from astroflux.streaming import archive

    state = str(tmp_path)
    lines = routes.raw_lines(_records(spark, split_feed))
    first = archive.raw_file_archive(lines, f"{state}/a", f"{state}/ck", 50, trigger={"processingTime": "30 seconds"})
    assert _stop_after_first_batch(first) > 0
    finish(archive.raw_file_archive(routes.raw_lines(_records(spark, split_feed)), f"{state}/a", f"{state}/ck", 50, trigger=AVAILABLE_NOW))
    assert_same_rows(spark.read.text(f"{state}/a"), streams.STREAM_RAW_TO_FILES_SQL, small)
    for name in os.listdir(f"{state}/a"):
        if name.endswith(".txt"):
            with open(f"{state}/a/{name}") as fh:
                assert sum(1 for _ in fh) <= 50


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELL_SCHEMA)


KEY_VALUE = T.StructType().add("k", "string").add("v", "string")
SEQ = T.StructType().add("seq", "long")


def _arrivals(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, seq long")


def test_last_write_and_first_write_across_batches(spark, tmp_path):
    # made-up puts: batch 1 writes a=1, b=1, a=2; batch 2 writes b=2, c=1
    b1 = [("a", "cf1", "v", "1", 1), ("b", "cf1", "v", "1", 2), ("a", "cf1", "v", "2", 3)]
    b2 = [("b", "cf1", "v", "2", 4), ("c", "cf1", "v", "1", 5)]
    src = str(tmp_path / "puts")
    _cells(spark, b1).coalesce(1).write.parquet(f"{src}/1")
    _cells(spark, b2).coalesce(1).write.parquet(f"{src}/2")
    puts = spark.readStream.schema(CELL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    finish(keyed.append_cells(puts, str(tmp_path / "cells"), str(tmp_path / "ck"), AVAILABLE_NOW))
    state = {r.row_key: r.value for r in keyed.cell_state(spark, str(tmp_path / "cells")).collect()}
    assert state == {"a": "2", "b": "2", "c": "1"}

    spark.sql("CREATE DATABASE IF NOT EXISTS route_tests")
    table = keyed.hash_bucketed_table(spark, "route_tests.first_wins", KEY_VALUE, "k", reset=True, order=SEQ)
    for batch in (b2, b1, b2):  # the later batch comes first and is replayed
        keyed.append_first_rows(_arrivals(spark, [(r[0], r[3], r[4]) for r in batch]), table, "k", ["seq"])
    got = keyed.first_rows(spark, table, "k", ["seq"])
    assert sorted(tuple(r) for r in got.collect()) == [("a", "1"), ("b", "1"), ("c", "1")]


def test_reset_starts_a_new_generation(spark, tmp_path):
    root = str(tmp_path / "route")
    first = generation(spark, root)
    assert generation(spark, root) == first
    second = generation(spark, root, reset=True)
    assert second != first and generation(spark, root) == second


def test_cell_view_absent_qualifier_is_null(spark):
    cells = _cells(spark, [("r1", "cf1", "galaxy_id", " 7 ", 1), ("r2", "cf1", "payload", "x", 2)])
    rows = cell_ops.cell_rows(cells).collect()
    assert len(rows) == 1 and rows[0].galaxy_id == 7 and rows[0].detector_id is None


def test_lookup_reads_only_matching_buckets_and_shuffles_nothing(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS route_tests")
    table = keyed.hash_bucketed_table(spark, "route_tests.lookup", KEY_VALUE, "k", 3, reset=True, order=SEQ)
    keyed.append_first_rows(_arrivals(spark, [(f"id{i}", "x", i) for i in range(30)]), table, "k", ["seq"])
    one = keyed.measurement_lookup(spark, table, ["id3"], "k", ["seq"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 3" in plan and "Exchange" not in plan
    df = keyed.measurement_lookup(spark, table, ["id3", "id3", "ID3", "missing"], "k", ["seq"])
    assert [r.k for r in df.collect()] == ["id3"]


@pytest.fixture(scope="module")
def shuffled_feed(spark, small, tmp_path_factory):
    """The captured feed cut into 24 files by topic, partition and offset, so batches are far from arrival order."""
    folder = str(tmp_path_factory.mktemp("feed") / "by-partition")
    feed = spark.read.parquet(f"{small}/reading_feed.parquet")
    feed.repartitionByRange(24, "topic", "partition", "offset").write.parquet(folder)
    return folder


def test_first_arrival_wins_whatever_the_batches(spark, small, shuffled_feed, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS route_tests")

    def run(name, schema, route, *paths):
        table = keyed.hash_bucketed_table(spark, f"route_tests.{name}", schema, "measurement_id", reset=True)
        records = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 4).parquet(shuffled_feed)
        q = route(records, table, *[f"{tmp_path}/{name}/{p}" for p in paths], AVAILABLE_NOW)
        assert len(finish(q).recentProgress) >= 6
        return keyed.first_rows(spark, table)

    inserted = run("any_order", FLAGGED_SCHEMA, routes.flagged_insert, "rejects", "ck")
    assert_same_rows(inserted, streams.STREAM_FLAGGED_INSERT_SQL, small)
    alerts = run("alerts_any_order", routes.ALERT_SCHEMA, routes.anomaly_alerts, "ck")
    assert_same_rows(alerts, streams.STREAM_ANOMALY_ALERTS_SQL, small)
    first = run("minutes_any_order", routes.FIRST_READING_SCHEMA, routes.first_readings, "ck")
    assert_same_rows(routes.minute_counts(first), streams.STREAM_ANOMALY_MINUTE_COUNTS_SQL, small)


def test_a_new_session_registers_the_rows_a_table_holds(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS route_tests")
    place = str(tmp_path / "table")
    table = keyed.hash_bucketed_table(spark, "route_tests.reopened", KEY_VALUE, "k", location=place, order=SEQ)
    keyed.append_first_rows(_arrivals(spark, [("a", "1", 5), ("a", "0", 9)]), table, "k", ["seq"])
    spark.sql(f"DROP TABLE {table}")  # an external table: this forgets the name, as a new catalog would
    keyed.hash_bucketed_table(spark, table, KEY_VALUE, "k", location=place, order=SEQ)
    assert [tuple(r) for r in keyed.first_rows(spark, table, "k", ["seq"]).collect()] == [("a", "1")]


def test_reset_starts_an_empty_table_and_keeps_old_files(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS route_tests")
    root = str(tmp_path / "insert")
    gen0 = generation(spark, root)
    table = keyed.hash_bucketed_table(
        spark, "route_tests.resettable", KEY_VALUE, "k", 3, location=f"{gen0}/table", order=SEQ
    )
    keyed.append_first_rows(_arrivals(spark, [("a", "1", 1)]), table, "k", ["seq"])
    gen1 = generation(spark, root, reset=True)
    keyed.hash_bucketed_table(
        spark, "route_tests.resettable", KEY_VALUE, "k", 3, reset=True, location=f"{gen1}/table", order=SEQ
    )
    assert spark.table(table).count() == 0
    assert spark.read.parquet(f"{gen0}/table").count() == 1


def test_line_stream_reads_each_file_once_and_picks_up_new_files(spark, tmp_path):
    from astroflux.streaming import archive

    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up lines, including a blank line and a repeated line
    for i in range(3):
        (landing / f"f{i}.txt").write_text(f"x{i}\n\nsame\n")
    state = str(tmp_path / "state")

    def run():
        stream = archive.line_stream(spark, str(landing), max_files=1)
        q = (
            stream.writeStream.format("parquet")
            .option("path", f"{state}/out")
            .option("checkpointLocation", f"{state}/ck")
            .trigger(**AVAILABLE_NOW)
            .start()
        )
        finish(q)
        return q

    first = run()
    assert sum(1 for p in first.recentProgress if p["numInputRows"] > 0) == 3
    (landing / "f9.txt").write_text("late\n")
    run()
    got = sorted(r.value for r in spark.read.parquet(f"{state}/out").collect())
    assert got == sorted(["x0", "x1", "x2", "", "", "", "same", "same", "same", "late"])


def test_quarantine_stream_matches_batch(spark, small, split_feed, tmp_path):
    from astroflux.plans import records as record_jobs

    state = str(tmp_path)
    finish(routes.malformed_quarantine(_records(spark, split_feed), f"{state}/q", f"{state}/ck", AVAILABLE_NOW))
    assert_same_rows(spark.read.parquet(f"{state}/q"), record_jobs.MALFORMED_LINE_QUARANTINE_SQL, small)


def test_keyed_upsert_reset_starts_empty(spark, small, tmp_path):
    # made-up puts for one row key
    _cells(spark, [("a", "cf1", "v", "1", 1), ("a", "cf1", "v", "2", 2)]).write.parquet(str(tmp_path / "puts"))
    puts = spark.readStream.schema(CELL_SCHEMA).parquet(str(tmp_path / "puts"))
    q, first = keyed.keyed_upsert(spark, puts, str(tmp_path / "state"), trigger=AVAILABLE_NOW)
    finish(q)
    q, again = keyed.keyed_upsert(spark, puts, str(tmp_path / "state"), trigger=AVAILABLE_NOW)
    finish(q)
    assert again == first and spark.read.parquet(first).count() == 2
    q, second = keyed.keyed_upsert(spark, puts, str(tmp_path / "state"), reset=True, trigger=AVAILABLE_NOW)
    assert second != first
    finish(q)
    assert [tuple(r) for r in keyed.cell_state(spark, second).collect()] == [("a", "cf1", "v", "2")]
    assert spark.read.parquet(first).count() == 2


def test_compacted_cells_serve_the_same_rows(spark, small, split_feed, tmp_path):
    state = str(tmp_path)
    files = sorted(f for f in os.listdir(split_feed) if f.endswith(".parquet"))
    first_half = tmp_path / "feed"
    first_half.mkdir()
    # feed the first three files, compact, then the rest
    for name in files[:3]:
        os.symlink(os.path.join(split_feed, name), first_half / name)
    src = lambda: spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(first_half))
    finish(routes.flagged_upsert(src(), f"{state}/cells", f"{state}/rej", f"{state}/ck", AVAILABLE_NOW))
    upto = keyed.compact_cells(spark, f"{state}/cells", f"{state}/ck", f"{state}/snap", streams.UPSERT_CELL_SCHEMA)
    assert upto is not None
    for name in files[3:]:
        os.symlink(os.path.join(split_feed, name), first_half / name)
    finish(routes.flagged_upsert(src(), f"{state}/cells", f"{state}/rej", f"{state}/ck", AVAILABLE_NOW))
    cells = keyed.cells_with_snapshot(spark, f"{state}/cells", f"{state}/snap", streams.UPSERT_CELL_SCHEMA)
    assert_same_rows(routes.serve_cells(spark, cells, "compacted_view"), streams.STREAM_FLAGGED_UPSERT_SQL, small)
    again = keyed.compact_cells(spark, f"{state}/cells", f"{state}/ck", f"{state}/snap", streams.UPSERT_CELL_SCHEMA)
    assert again > upto
    cells = keyed.cells_with_snapshot(spark, f"{state}/cells", f"{state}/snap", streams.UPSERT_CELL_SCHEMA)
    assert_same_rows(routes.serve_cells(spark, cells, "compacted_view"), streams.STREAM_FLAGGED_UPSERT_SQL, small)


def test_detector_gaps_do_not_depend_on_batches(spark, small, split_feed, tmp_path):
    from astroflux.operators.reports import gaps_from_summary

    state = str(tmp_path)
    finish(routes.detector_time_summaries(_records(spark, split_feed), f"{state}/s", f"{state}/ck", trigger=AVAILABLE_NOW))
    gaps = gaps_from_summary(read_batches(spark, f"{state}/s", routes.TIME_SUMMARY_SCHEMA))
    assert_same_rows(gaps, streams.STREAM_DETECTOR_GAPS_SQL, small)


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    folder = str(tmp_path / "data")
    for name in ("reading_feed", "measurements", "galaxies", "detectors", "astrophysicists"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert_same_rows(streams.stream_raw_to_files(spark, folder), streams.STREAM_RAW_TO_FILES_SQL, small)


def test_topic_stream_restart_delivers_each_record_once(spark, small, split_feed, tmp_path):
    from astroflux.sources import topics

    state = str(tmp_path)

    def start(trigger):
        decoded = topics.topic_stream(_records(spark, split_feed), streams.READING_TOPIC)
        return (
            decoded.writeStream.format("parquet")
            .option("path", f"{state}/out")
            .option("checkpointLocation", f"{state}/ck")
            .trigger(**trigger)
            .start()
        )

    done_first = _stop_after_first_batch(start({"processingTime": "30 seconds"}))
    assert 0 < done_first < spark.read.parquet(split_feed).count()
    finish(start(AVAILABLE_NOW))
    assert_same_rows(spark.read.parquet(f"{state}/out"), streams.TOPIC_STREAM_SQL, small)


def test_upsert_route_compacts_as_it_goes(spark, small, split_feed, tmp_path):
    state = str(tmp_path)
    finish(
        routes.flagged_upsert(
            _records(spark, split_feed), f"{state}/cells", f"{state}/rej", f"{state}/ck", AVAILABLE_NOW,
            snapshot_root=f"{state}/snap", compact_every=2, cell_schema=streams.UPSERT_CELL_SCHEMA,
        )
    )
    assert keyed.snapshots(spark, f"{state}/snap")
    cells = keyed.cells_with_snapshot(
        spark, f"{state}/cells", f"{state}/snap", streams.UPSERT_CELL_SCHEMA, checkpoint=f"{state}/ck"
    )
    assert_same_rows(routes.serve_cells(spark, cells, "auto_compacted"), streams.STREAM_FLAGGED_UPSERT_SQL, small)
    # a batch folder the stream has not committed is not served
    spark.createDataFrame([("x", "cf1", "galaxy_id", "1", None)], streams.UPSERT_CELL_SCHEMA).write.parquet(
        f"{state}/cells/batch_id=999"
    )
    cells = keyed.cells_with_snapshot(
        spark, f"{state}/cells", f"{state}/snap", streams.UPSERT_CELL_SCHEMA, checkpoint=f"{state}/ck"
    )
    assert cells.where("row_key = 'x'").count() == 0


def test_an_unfinished_snapshot_is_ignored(spark, tmp_path):
    root = tmp_path / "snap"
    # a made-up snapshot folder left by an attempt that never committed
    (root / "upto=9_deadbeef").mkdir(parents=True)
    (root / "upto=9_deadbeef" / "part-0.parquet").write_bytes(b"not parquet")
    assert keyed.snapshots(spark, str(root)) == []


def test_many_small_files_make_few_batches(spark, tmp_path):
    from astroflux.streaming import archive

    spark.range(40).selectExpr("cast(id AS string) AS value").repartition(40).write.text(f"{tmp_path}/lines")
    files = [os.path.getsize(f"{tmp_path}/lines/{f}") for f in os.listdir(f"{tmp_path}/lines") if f.endswith(".txt")]
    batches = {}
    for limit in ({"max_bytes": 1 << 20}, {"max_bytes": sum(files) // 4}, {"max_files": 10}):
        name = "-".join(map(str, limit.items()))
        lines = archive.line_stream(spark, f"{tmp_path}/lines", **limit)
        q = finish(archive.raw_file_archive(lines, f"{tmp_path}/{name}", f"{tmp_path}/{name}-ck", trigger=AVAILABLE_NOW))
        batches[name] = sum(p["numInputRows"] > 0 for p in q.recentProgress)
        assert sorted(int(r[0]) for r in spark.read.text(f"{tmp_path}/{name}").collect()) == list(range(40))
    assert list(batches.values())[0] == 1 and 3 <= list(batches.values())[1] <= 8 and 3 <= list(batches.values())[2] <= 4
