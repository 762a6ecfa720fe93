"""Shared working folders for checkpoints, stream sinks and written tables.

Jobs that cut lineage, keep streaming checkpoints or land intermediate tables
write below the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the SparkContext checkpoint directory).  When a
session has none, the folder ``_checkpoints`` below the SQL warehouse is set
as the checkpoint directory, so the same code runs on a laptop and a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder below which jobs keep their working data."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``; nothing else writes there."""
    return f"{shared_root(spark)}/cardsentry/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a folder was written to the end."""
    files, where = _file_system(spark, f"{path}/_SUCCESS")
    return files.exists(where)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    files, where = _file_system(spark, path)
    return files.getContentSummary(where).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    files, where = _file_system(spark, path)
    files.mkdirs(where)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the same run has made."""
    files, where = _file_system(spark, path)
    files.delete(where, True)
