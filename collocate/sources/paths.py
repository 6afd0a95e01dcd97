"""Paths on the cluster file system (HDFS, S3, local): existence checks and run folders.

Jobs write their step tables and reports into folders that every executor can reach. The
default root is the session's checkpoint folder (``spark.checkpoint.dir``), which a cluster
points at shared storage. Nothing here deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of its file system, which is the session's default one if it names none."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder is complete once its job committed, which writes ``_SUCCESS`` last."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, from ``spark.checkpoint.dir`` or ``setCheckpointDir``."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir to storage every executor reaches")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/collocate-runs/{name}-{uuid.uuid4().hex[:12]}"
