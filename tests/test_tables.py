import os

import pytest
from pyspark.sql import functions as F

from astroflux import session
from astroflux.functions import text
from astroflux.sources import tables
from tests.helpers import  norm_rows


def test_partitioned_load_one_partition_per_value_and_refusal(spark, small, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS table_tests")
    fact = spark.read.parquet(f"{small}/measurements.parquet")
    conformed = fact.select(*[c for c in fact.columns if c != "galaxy_id"], "galaxy_id")
    loaded = tables.partitioned_load(spark, conformed, "table_tests.fact")
    assert loaded.columns[-1] == "galaxy_id"
    parts = spark.sql("SHOW PARTITIONS table_tests.fact").count()
    distinct = conformed.select("galaxy_id").distinct().count()
    assert parts == distinct
    before = norm_rows(spark.table("table_tests.fact").collect())
    too_many = conformed.withColumn("galaxy_id", (F.col("galaxy_id") * 1000 + F.col("detector_id")).cast("int"))
    with pytest.raises(tables.PartitionLimitExceeded):
        tables.partitioned_load(spark, too_many, "table_tests.fact", max_partitions=150)
    assert norm_rows(spark.table("table_tests.fact").collect()) == before


def test_table_scan_prunes_partitions(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS table_tests")
    fact = spark.read.parquet(f"{small}/measurements.parquet")
    conformed = fact.select(*[c for c in fact.columns if c != "galaxy_id"], "galaxy_id")
    tables.partitioned_load(spark, conformed, "table_tests.scan")
    df = tables.table_scan(spark, "table_tests.scan", [61, 7])
    want = conformed.where(F.col("galaxy_id").isin(61, 7)).count()
    assert df.count() == want
    assert df.inputFiles() and all(("galaxy_id=61" in f) or ("galaxy_id=7" in f) for f in df.inputFiles())


class FailingSource:
    """A source whose astrophysicists table cannot be read (made up for the test)."""

    def __init__(self, inner):
        self.inner = inner

    def table(self, name):
        df = self.inner.table(name)
        if name == "astrophysicists":
            return df.select(F.raise_error(F.lit("source unavailable")).alias("x"), *df.columns)
        return df


class FailingFact:
    """A source whose fact table cannot be read (made up for the test)."""

    def __init__(self, inner):
        self.inner = inner

    def table(self, name):
        return self.inner.table(name)

    def filtered(self, name, where=None, max_rows=None):
        df = self.inner.filtered(name, where, max_rows)
        return df.select(F.raise_error(F.lit("extract failed")).alias("x"), *df.columns)


def test_refused_partitioned_load_returns_the_earlier_rows(spark):
    name = f"{session.scratch_database(spark, 'kept')}.rows"
    tables.partitioned_load(spark, spark.range(3).selectExpr("id AS a", "id AS galaxy_id"), name)
    kept = tables.partitioned_load_or_keep(spark, spark.range(9).selectExpr("id AS a", "id AS galaxy_id"), name, max_partitions=5)
    assert sorted(r.a for r in kept.collect()) == [0, 1, 2]


def test_integers_with_a_line_break_are_no_integers(spark):
    rows = spark.createDataFrame([("1\n",), ("1\r",), ("1",)], "x string")
    assert [r[0] for r in rows.select(text.parse_int("x", strip=False)).collect()] == [None, None, 1]


def test_a_failed_build_leaves_the_earlier_table(spark):
    from astroflux.sources import tables

    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    spark.range(3).write.mode("overwrite").saveAsTable("published.numbers")
    tables.publish_table(spark.range(5), "published.numbers")
    broken = spark.range(9).selectExpr("IF(id = 8, raise_error('unreadable'), id) AS id")
    with pytest.raises(Exception, match="unreadable"):
        tables.publish_table(broken, "published.numbers")
    assert spark.table("published.numbers").count() == 5
    # a session that knows nothing of the earlier builds, whose files are still there
    spark.sql("DROP VIEW published.numbers")
    assert tables.publish_table(spark.range(7), "published.numbers", partition_by=None).count() == 7
