"""Session helpers: where jobs keep the tables and checkpoints they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which must be storage every executor can reach.  Only a local session may
leave it unset; its jobs then write under ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RUNS_FOLDER = "headwise-runs"


def work_root(spark: SparkSession) -> str:
    """Shared folder for the tables jobs write, taken from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def path_status(spark: SparkSession, path: str) -> str | None:
    """``folder`` or ``file`` for a path that exists in its store, else None."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(target):
        return None
    return "folder" if store.getFileStatus(target).isDirectory() else "file"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share output."""
    return f"{work_root(spark)}/{RUNS_FOLDER}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing a Parquet table to the shared work folder.

    Used for small intermediate tables (one row per stop) that several later
    jobs read, so a lost executor never forces a rescan of the departures.
    Writing once is cheaper than ``checkpoint()``, which computes its input
    a second time unless it is cached.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
