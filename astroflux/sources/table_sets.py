"""Stored tables that change together, all or none.

A table set is a folder with a subfolder for each table and a log.  Every run
writes its rows to new folders; only when all are complete does it add one
numbered entry to the log.  Readers take the runs that the log names, so a
failed run is never seen, and nothing that others may be reading is changed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from astroflux.session import hadoop_fs


class TableSet:
    """The tables under ``root``; ``schemas`` names them and their columns."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def entries(self) -> list[dict]:
        """The log from the first entry on.  An entry that is still being written ends it."""
        out = []
        while True:
            fs, path = hadoop_fs(self.spark, f"{self.root}/log/{len(out)}.json")
            if not fs.exists(path):
                return out
            stream = fs.open(path)
            try:
                out.append(json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
            except ValueError:
                return out
            finally:
                stream.close()

    def sources(self) -> set[str]:
        """Names of everything that was ever added."""
        return {name for e in self.entries() for name in e["sources"]}

    def read(self, table: str) -> DataFrame:
        """The rows of a table as of the last complete run; none before the first."""
        runs: list[str] = []
        for entry in self.entries():
            runs = [*([] if entry["replaces"] else runs), entry["run"]]
        schema = self.schemas[table]
        if not runs:
            # the limit tells the optimizer that there is nothing to join or scan
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{run}" for run in runs])

    def begin(self) -> Run:
        """A new run on top of what the log holds now."""
        return Run(self, len(self.entries()))


class Run:
    """Rows written for a table set that nobody sees before :meth:`commit`."""

    def __init__(self, tables: TableSet, number: int):
        self.tables, self.number, self.name = tables, number, uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the rows that this run has for a table, and read them back."""
        schema = self.tables.schemas[table]
        path = f"{self.tables.root}/{table}/{self.name}"
        rows.select(*schema.fieldNames()).write.parquet(path)
        return self.tables.spark.read.schema(schema).parquet(path)

    def commit(self, sources=(), replaces: bool = False) -> None:
        """Make the run's rows visible in all tables, after or instead of the earlier ones.

        Fails, and changes nothing, if another run was committed since this one began.
        """
        for table in self.tables.schemas:
            fs, path = hadoop_fs(self.tables.spark, f"{self.tables.root}/{table}/{self.name}")
            if not fs.exists(path):
                raise ValueError(f"the run has written nothing for {table}")
        entry = json.dumps({"run": self.name, "sources": sorted(sources), "replaces": replaces})
        fs, path = hadoop_fs(self.tables.spark, f"{self.tables.root}/log/{self.number}.json")
        out = fs.create(path, False)  # never overwrites
        try:
            out.write(bytearray(entry.encode()))
        finally:
            out.close()
