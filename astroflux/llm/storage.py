"""Intermediate results kept as tables, so that what follows never recomputes them."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from astroflux.session import hadoop_fs, scratch_dir

#: Lets Spark delete a job's shuffle files as soon as the job has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(rows: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """Writes the rows to a new folder under the shared checkpoint folder and reads them back.

    by: a column with few values; reading some of them later leaves out the files of the others.

    This cuts the lineage: losing an executor later costs no recomputation, and nothing depends on
    rows coming out alike twice. The shuffles behind the rows are deleted once they are written.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, purpose)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        (rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    table = spark.read.schema(rows.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables that `stored` wrote and that nothing will read again."""
    for table in tables:
        fs, path = hadoop_fs(table.sparkSession, _folders.pop(table))
        fs.delete(path, True)
