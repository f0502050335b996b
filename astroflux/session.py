"""Where jobs keep their own state: checkpoints, scratch tables and archives.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when no such folder is configured and Spark
runs in local mode does the package pick a local temporary folder (and
register it as the checkpoint folder, so later jobs agree on it).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="astroflux-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/astroflux/{purpose}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a new database located under a fresh scratch folder and return its name.

    Managed tables of one run live there, so reruns never collide with the
    folders of earlier runs.
    """
    name = "af_" + re.sub(r"[^a-z0-9_]", "_", purpose.lower()) + "_" + uuid.uuid4().hex[:10]
    location = scratch_dir(spark, purpose) + "/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) of ``path`` through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())
