"""File-system helpers that go through Hadoop's FileSystem API.

Paths may live on any file system Spark can reach (HDFS, object stores, local
disk in tests). Scratch space for materialised intermediates comes from the
session's checkpoint directory, the shared folder a cluster names in
spark.checkpoint.dir.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise before any work when an output path is already taken."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads the directory set on the SparkContext, else the spark.checkpoint.dir
    setting. Raises when neither is set: intermediates must go to a folder every
    executor can read, never to a machine-local temporary folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def set_aside(spark: SparkSession, path: str) -> None:
    """Rename a folder so that Spark's readers pass over it; its files stay."""
    fs, hpath = _fs_and_path(spark, path)
    aside = f"_{hpath.getName()}-{uuid.uuid4().hex}"
    fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), aside))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/linkrank-{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the checkpoint folder and read it back.

    Unlike a checkpoint, the result carries no size estimates over from the plan
    behind it. In loops that join a state with itself those would grow with
    every round until planning never ends.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
