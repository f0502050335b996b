import pytest

from astroflux import cli


def test_limit_to_table_from_the_command_line(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_tests")
    spark.sql("DROP TABLE IF EXISTS cli_tests.source")
    spark.read.parquet(f"{small}/measurements.parquet").write.saveAsTable("cli_tests.source")
    cli.main(["limit-to-table", "cli_tests.source", "--n", "7", "--target", "cli_tests.spark_output"])
    assert spark.table("cli_tests.spark_output").count() == 7


def test_wide_table_from_the_command_line(spark, tiny):
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_tests")
    cli.main(["detection-wide-table", tiny, "cli_tests.wide"])
    assert len(spark.table("cli_tests.wide").columns) == 22


def test_unknown_command_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["no-such-job"])


def test_raw_archive_command_resets_into_a_new_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up lines for the test
    (landing / "a.txt").write_text("one\ntwo\n")
    args = ["stream-raw-to-files", "--landing", str(landing), "--archive", str(tmp_path / "archive"),
            "--state", str(tmp_path / "state"), "--available-now"]
    cli.main(args)
    (landing / "b.txt").write_text("three\n")
    cli.main(args)
    cli.main(args + ["--reset"])
    first = spark.read.text(str(tmp_path / "archive" / "gen-0")).collect()
    second = spark.read.text(str(tmp_path / "archive" / "gen-1")).collect()
    assert sorted(r.value for r in first) == ["one", "three", "two"]
    assert sorted(r.value for r in second) == ["one", "three", "two"]


def test_insert_route_over_replayed_records(spark, small, tmp_path):
    from tests.helpers import assert_same_rows
    from astroflux.plans import streams

    spark.sql("CREATE DATABASE IF NOT EXISTS cli_tests")
    replay = str(tmp_path / "records")
    spark.read.parquet(f"{small}/reading_feed.parquet").repartition(3).write.parquet(replay)
    cli.main([
        "stream-flagged-insert", "--replay", replay, "--topics", "detector_readings,detector_readings_backfill",
        "--table", "cli_tests.readings", "--alias", "cli_tests.readings_alias",
        "--state", str(tmp_path / "state"), "--available-now",
    ])
    spark.catalog.refreshTable("cli_tests.readings")
    assert_same_rows(spark.table("cli_tests.readings_alias"), streams.STREAM_FLAGGED_INSERT_SQL, small)


def test_upsert_then_compact_from_the_command_line(spark, small, tmp_path):
    from tests.helpers import assert_same_rows
    from astroflux.plans import streams
    from astroflux.schemas import UPSERT_CELL_SCHEMA
    from astroflux.streaming import keyed, routes
    from astroflux.streaming.control import generation

    spark.sql("CREATE DATABASE IF NOT EXISTS cli_tests")
    replay = str(tmp_path / "records")
    spark.read.parquet(f"{small}/reading_feed.parquet").repartition(4).write.parquet(replay)
    state = str(tmp_path / "state")
    cli.main([
        "stream-flagged-upsert", "--replay", replay, "--topics", "detector_readings,detector_readings_backfill",
        "--state", state, "--available-now", "--max-files", "1",
    ])
    cli.main(["compact-cells", "--state", state, "--table", "cli_tests.current_readings"])
    assert_same_rows(spark.table("cli_tests.current_readings"), streams.STREAM_FLAGGED_UPSERT_SQL, small)
    gen = generation(spark, state)
    assert keyed.snapshots(spark, f"{gen}/snapshots")
    cells = keyed.cells_with_snapshot(spark, f"{gen}/cells", f"{gen}/snapshots", UPSERT_CELL_SCHEMA)
    assert_same_rows(routes.serve_cells(spark, cells, "cli_upsert"), streams.STREAM_FLAGGED_UPSERT_SQL, small)


def test_landed_lines_reach_a_topic_and_a_keyed_store_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    common = ["--landing", str(landing), "--available-now", "--state"]
    to_topic = ["stream-lines-to-topic", *common, str(tmp_path / "topic-state"), "--topic", "readings", "--capture", str(tmp_path / "topic")]
    to_cells = ["stream-lines-to-cells", *common, str(tmp_path / "keyed-state")]
    # made-up lines for the test
    for name, text in (("a.txt", "one\n\ntwo\n"), ("b.txt", "two\n")):
        (landing / name).write_text(text)
        cli.main(to_topic)
        cli.main(to_cells)
    records = spark.read.parquet(str(tmp_path / "topic" / "gen-0")).selectExpr("topic", "string(value) AS line").collect()
    cells = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "keyed-state" / "gen-0" / "cells")).collect()
    assert sorted(r.line for r in records) == sorted(c.value for c in cells) == ["", "one", "two", "two"]
    assert {r.topic for r in records} == {"readings"} and len({c.row_key for c in cells}) == 4


def test_publishing_needs_a_target(spark, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["stream-lines-to-topic", "--landing", str(tmp_path), "--state", str(tmp_path / "state"), "--topic", "readings"])
