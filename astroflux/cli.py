"""Command-line entry points for the production jobs.

Run with ``python -m astroflux.cli <command> ...`` or through spark-submit.
Connection settings and credentials always come from the command line or
the environment of the caller; none are built in.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from astroflux.operators.cells import cell_rows
from astroflux.plans import detection, ingest
from astroflux.schemas import FLAGGED_SCHEMA, UPSERT_CELL_SCHEMA
from astroflux.sources import catalog, tables, topics
from astroflux.sources.relational import JdbcSource
from astroflux.streaming import archive, keyed, routes
from astroflux.streaming.control import AVAILABLE_NOW, DEFAULT_TRIGGER, finish, generation


def _spark() -> SparkSession:
    return SparkSession.builder.appName("astroflux").config("spark.ui.enabled", "false").getOrCreate()


def _jdbc_properties(args) -> dict:
    props = {}
    if args.user:
        props["user"] = args.user
    if args.password_env:
        props["password"] = os.environ[args.password_env]
    if args.driver:
        props["driver"] = args.driver
    return props


def cmd_detection_wide_table(args) -> None:
    detection.detection_wide_table(_spark(), args.data_dir, table=args.table)


def cmd_load_and_transform(args) -> None:
    spark = _spark()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {tables.checked_name(args.database)}")
    source = JdbcSource(spark, args.jdbc_url, _jdbc_properties(args))
    args.max_rows = args.max_rows or None
    ingest.load_and_transform(
        spark, source, args.root, args.database, args.max_rows, split_by=args.split_by, partitions=args.partitions
    )


def cmd_ingest_dimensions(args) -> None:
    spark = _spark()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {tables.checked_name(args.database)}")
    source = JdbcSource(spark, args.jdbc_url, _jdbc_properties(args))
    ingest.ingest_dimensions(spark, source, args.root, args.database).show(truncate=False)


def cmd_limit_to_table(args) -> None:
    tables.limit_to_table(_spark(), args.source, args.n, args.target)


def _trigger(args) -> dict:
    return AVAILABLE_NOW if getattr(args, "available_now", False) else DEFAULT_TRIGGER


def _run(query) -> None:
    # an available-now run stops by itself once the input is consumed
    finish(query)


def _kafka(spark, args):
    """The topic records to consume: a live subscription, or captured records replayed from a folder."""
    if args.replay:
        records = catalog.topic_dump_stream(spark, args.replay, max_files=args.max_files)
        return topics.subscribed(records, args.topics)
    if not args.brokers:
        raise SystemExit("give --brokers, or --replay with a folder of captured topic records")
    return topics.kafka_records(spark, args.brokers, args.topics, max_offsets_per_trigger=args.max_offsets)


def cmd_stream_flagged_insert(args) -> None:
    spark = _spark()
    state = generation(spark, args.state, reset=args.reset)
    table = keyed.hash_bucketed_table(
        spark, args.table, FLAGGED_SCHEMA, "measurement_id", args.buckets, reset=args.reset, location=f"{state}/table"
    )
    keyed.keyed_table_view(spark, args.alias or f"{args.table}_view", table)
    q = routes.flagged_insert(_kafka(spark, args), table, f"{state}/rejects", f"{state}/checkpoint", _trigger(args))
    _run(q)


def cmd_stream_flagged_upsert(args) -> None:
    spark = _spark()
    state = generation(spark, args.state, reset=args.reset)
    q = routes.flagged_upsert(
        _kafka(spark, args),
        f"{state}/cells",
        f"{state}/rejects",
        f"{state}/checkpoint",
        _trigger(args),
        snapshot_root=f"{state}/snapshots",
        compact_every=args.compact_every,
        cell_schema=UPSERT_CELL_SCHEMA,
    )
    _run(q)
    if args.table:
        _publish_readings(spark, state, args.table)


def _publish_readings(spark, state: str, table: str) -> None:
    """Store the current typed readings of an upsert stream as a catalog table, replacing an earlier one."""
    cells = keyed.cells_with_snapshot(spark, f"{state}/cells", f"{state}/snapshots", UPSERT_CELL_SCHEMA, f"{state}/checkpoint")
    tables.write_table(cell_rows(cells), table)


def cmd_compact_cells(args) -> None:
    spark = _spark()
    state = generation(spark, args.state)
    keyed.compact_cells(spark, f"{state}/cells", f"{state}/checkpoint", f"{state}/snapshots", UPSERT_CELL_SCHEMA)
    if args.table:
        _publish_readings(spark, state, args.table)


def _landed_lines(spark, args):
    return archive.line_stream(spark, args.landing, max_bytes=args.max_bytes)


def cmd_stream_lines_to_topic(args) -> None:
    spark = _spark()
    if not args.brokers and not args.capture:
        raise SystemExit("give --brokers, or --capture with a folder to write the topic records to")
    state = generation(spark, args.state, reset=args.reset)
    lines, checkpoint = _landed_lines(spark, args), f"{state}/checkpoint"
    if args.brokers:
        _run(topics.publish_to_kafka(lines, args.brokers, args.topic, checkpoint, _trigger(args)))
    else:
        target = f"{args.capture.rstrip('/')}/{state.rstrip('/').rsplit('/', 1)[-1]}"
        _run(topics.publish_to_folder(lines, target, args.topic, checkpoint, _trigger(args)))


def cmd_stream_lines_to_cells(args) -> None:
    spark = _spark()
    state = generation(spark, args.state, reset=args.reset)
    _run(archive.raw_keyed_archive(_landed_lines(spark, args), f"{state}/cells", f"{state}/checkpoint", trigger=_trigger(args)))


def cmd_stream_raw_to_files(args) -> None:
    spark = _spark()
    state = generation(spark, args.state, reset=args.reset)
    # each state generation archives into its own folder: the file sink's log in an
    # archive folder belongs to one checkpoint
    target = f"{args.archive.rstrip('/')}/{state.rstrip('/').rsplit('/', 1)[-1]}"
    lines = archive.line_stream(spark, args.landing, max_files=args.max_files)
    q = archive.raw_file_archive(lines, target, f"{state}/checkpoint", args.max_records, trigger=_trigger(args))
    _run(q)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="astroflux")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("detection-wide-table", help="build the wide detection table from a data folder")
    p.add_argument("data_dir")
    p.add_argument("table")
    p.set_defaults(fn=cmd_detection_wide_table)

    for name, fn, text in (
        ("load-and-transform", cmd_load_and_transform, "full refresh from a relational database"),
        ("ingest-dimensions", cmd_ingest_dimensions, "land and register the dimension tables alone"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("--jdbc-url", required=True)
        p.add_argument("--user")
        p.add_argument("--password-env", help="name of the environment variable holding the password")
        p.add_argument("--driver")
        p.add_argument("--root", required=True, help="landing folder")
        p.add_argument("--database", required=True)
        if name == "load-and-transform":
            p.add_argument("--max-rows", type=int, default=0, help="0 for no cap")
            p.add_argument("--split-by", help="integer column to read the fact in parallel slices of")
            p.add_argument("--partitions", type=int, help="number of parallel slices")
        p.set_defaults(fn=fn)

    p = sub.add_parser("limit-to-table", help="copy any n rows of a table into an output table")
    p.add_argument("source")
    p.add_argument("--n", type=int, default=10)
    p.add_argument("--target", default="spark_output")
    p.set_defaults(fn=cmd_limit_to_table)

    for name, fn in (("stream-flagged-insert", cmd_stream_flagged_insert), ("stream-flagged-upsert", cmd_stream_flagged_upsert)):
        p = sub.add_parser(name)
        p.add_argument("--brokers")
        p.add_argument("--replay", help="folder of captured topic records (Parquet) to consume instead")
        p.add_argument("--max-files", type=int, default=100, help="captured files per trigger with --replay")
        p.add_argument("--topics", required=True, help="comma-separated topic list")
        p.add_argument("--state", required=True, help="folder for checkpoints and outputs")
        p.add_argument("--reset", action="store_true", help="start with an empty table and checkpoint")
        p.add_argument("--max-offsets", type=int, default=None)
        p.add_argument("--available-now", action="store_true", help="consume what is there now, then stop")
        if name == "stream-flagged-upsert":
            p.add_argument("--compact-every", type=int, help="fold committed batches into a snapshot every N batches")
            p.add_argument("--table", help="typed table to store the current readings in once the run has ended")
        if name == "stream-flagged-insert":
            p.add_argument("--table", required=True)
            p.add_argument("--alias")
            p.add_argument("--buckets", type=int, default=3)
        p.set_defaults(fn=fn)

    p = sub.add_parser("compact-cells", help="fold committed upsert batches into a new cell snapshot")
    p.add_argument("--state", required=True, help="state folder of the upsert stream")
    p.add_argument("--table", help="typed table to store the current readings in")
    p.set_defaults(fn=cmd_compact_cells)

    p = sub.add_parser("stream-raw-to-files", help="archive lines dropped in a landing folder")
    p.add_argument("--landing", required=True)
    p.add_argument("--archive", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--reset", action="store_true")
    p.add_argument("--max-files", type=int, default=100)
    p.add_argument("--max-records", type=int, default=100_000)
    p.add_argument("--available-now", action="store_true", help="archive what is there now, then stop")
    p.set_defaults(fn=cmd_stream_raw_to_files)

    for name, fn, text in (
        ("stream-lines-to-topic", cmd_stream_lines_to_topic, "publish lines dropped in a landing folder to a topic"),
        ("stream-lines-to-cells", cmd_stream_lines_to_cells, "store lines dropped in a landing folder as one keyed cell each"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("--landing", required=True)
        p.add_argument("--state", required=True, help="folder for checkpoints and outputs")
        p.add_argument("--reset", action="store_true", help="start again with the first file")
        p.add_argument("--max-bytes", type=int, default=1 << 30, help="about how much text one batch takes")
        p.add_argument("--available-now", action="store_true", help="forward what is there now, then stop")
        if name == "stream-lines-to-topic":
            p.add_argument("--topic", required=True)
            p.add_argument("--brokers")
            p.add_argument("--capture", help="folder to write the topic records to (Parquet) instead")
        p.set_defaults(fn=fn)

    args = parser.parse_args(argv)
    args.fn(args)


if __name__ == "__main__":
    main()
