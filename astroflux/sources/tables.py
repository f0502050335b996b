"""Catalog tables: loading, partitioned loads, views and previews.

All writes replace their target.  Managed tables live in the warehouse of the
database they are named in; names are always passed to the catalog API,
never spliced into query text, except for view definitions, where names are
validated identifiers.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from astroflux.operators.conform import conform_by_position

log = logging.getLogger(__name__)

# Most partitions a partitioned load may create (overall).
MAX_PARTITIONS = 150

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def checked_name(name: str) -> str:
    """Return ``name`` if it is a plain (optionally database-qualified) identifier."""
    if not _IDENT.match(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


class PartitionLimitExceeded(RuntimeError):
    """A partitioned load would create more partitions than allowed."""


def table_scan(spark: SparkSession, name: str, galaxy_ids=None, by: str = "galaxy_id") -> DataFrame:
    """Read a catalog table by name, optionally only the partitions of some galaxies.

    On a table partitioned by ``by`` the filter prunes partitions at planning
    time, so only the requested galaxies' folders are listed and read.
    """
    df = spark.table(name)
    if galaxy_ids is not None:
        df = df.where(F.col(by).isin(list(galaxy_ids)))
    return df


def write_table(
    df: DataFrame,
    name: str,
    codec: str = "snappy",
    partition_by=None,
    bucket_by: str | None = None,
    buckets: int | None = None,
) -> None:
    """Replace a managed Parquet table with the rows of ``df`` (optionally partitioned and bucketed)."""
    writer = df.write.mode("overwrite").format("parquet").option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if bucket_by:
        writer = writer.bucketBy(buckets or 64, bucket_by)
    writer.saveAsTable(name)


def publish_table(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Replace what ``name`` shows by the rows of ``df``, and read them back.

    Every build is a table of its own, ``<name>_<build>``, and ``name`` is a view
    that moves to it once all rows are written.  So a failed build leaves the
    earlier rows readable, a query that is reading them is not disturbed, and
    a process that does not know the earlier builds never meets their files.
    Earlier builds stay until someone drops them; so does a plain table that
    had the name before, renamed to ``<name>_before_<build>``.
    """
    spark, build = df.sparkSession, uuid.uuid4().hex[:12]
    write_table(df, f"{checked_name(name)}_{build}", partition_by=partition_by)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{build}")
    return define_view(spark, name, f"SELECT * FROM {name}_{build}")


def parquet_load(
    spark: SparkSession, stage: DataFrame, name: str, schema: T.StructType, codec: str = "snappy"
) -> DataFrame:
    """Drop and recreate a managed compressed Parquet table, filled by column position."""
    rows = conform_by_position(stage, schema)  # fails on a wrong width before the earlier table is dropped
    spark.sql(f"DROP TABLE IF EXISTS {checked_name(name)}")
    write_table(rows, name, codec)
    return spark.table(name)


def count_partitions(df: DataFrame, by: str, limit: int) -> int:
    """Distinct values of ``by`` (NULL counts as one), counted up to ``limit`` + 1."""
    return df.select(by).distinct().limit(limit + 1).count()


def partitioned_load(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    by: str = "galaxy_id",
    max_partitions: int = MAX_PARTITIONS,
    codec: str = "snappy",
    bucket_by: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rebuild a table with one storage partition per value of ``by``, NULL included.

    The distinct values are counted first (a bounded count); above
    ``max_partitions`` nothing is written, the earlier table stays as it was
    and :class:`PartitionLimitExceeded` is raised.  The partition column moves
    last.  The write is rebalanced so that a hot value is split over several
    tasks and files instead of one.  With ``bucket_by`` the rows of every
    partition are also bucketed by that column, so later joins and
    aggregations on it read co-located buckets instead of shuffling.
    """
    found = count_partitions(df, by, max_partitions)
    if found > max_partitions:
        raise PartitionLimitExceeded(
            f"{name}: {by} has more than {max_partitions} distinct values; table left unchanged"
        )
    others = [c for c in df.columns if c != by]
    ordered = df.select(*others, by)
    if bucket_by:
        # one task per bucket, so each task writes one file per partition value
        ordered = ordered.repartition(buckets or 64, bucket_by)
    else:
        ordered = ordered.hint("rebalance", by)
    write_table(ordered, name, codec, partition_by=by, bucket_by=bucket_by, buckets=buckets)
    return spark.table(name)


def partitioned_load_or_keep(spark: SparkSession, df: DataFrame, name: str, **kwargs) -> DataFrame:
    """Like :func:`partitioned_load`, but on refusal log it and return the earlier table."""
    try:
        return partitioned_load(spark, df, name, **kwargs)
    except PartitionLimitExceeded as refusal:
        log.warning("%s", refusal)
        return spark.table(name)


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a named view from SQL text; views may build on views."""
    spark.sql(f"CREATE OR REPLACE VIEW {checked_name(name)} AS {query}")
    return spark.table(name)


def materialize_view(spark: SparkSession, view: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Store a view's rows at this moment as a table, which replaces the earlier one once it is complete."""
    df = spark.table(view)
    if partition_by:
        df = df.select(*[c for c in df.columns if c != partition_by], partition_by).hint("rebalance", partition_by)
    return publish_table(df, name, partition_by)


def limit_to_table(spark: SparkSession, source: str, n: int = 10, target: str = "spark_output") -> DataFrame:
    """Replace ``target`` with any ``n`` rows of the table named ``source``."""
    rows = spark.table(source).limit(n)
    write_table(rows, target)
    return spark.table(target)


def table_preview(spark: SparkSession, name: str, n: int = 100, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows of a table, in binary order of ``order_by`` (NULL keys left out).

    Without ``order_by`` any ``n`` rows are returned.  The ordered form plans a
    per-partition top-n followed by a merge, never a global sort.
    """
    df = spark.table(name)
    if order_by is None:
        return df.limit(n)
    return df.where(F.col(order_by).isNotNull()).orderBy(F.col(order_by).asc()).limit(n)
