"""Tables and files that a job keeps between its steps, in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``.

    A cluster must name a shared folder there. Only a local session, whose
    tasks all run on this machine, may do without: it gets a fresh one.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
        base = "file://" + tempfile.mkdtemp(prefix="clickpulse-llm-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table and read again.

    Later steps start from files that every executor can read, so a lost
    executor costs only its running tasks, and nothing is computed twice.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_alone(df: DataFrame, name: str) -> DataFrame:
    """``stored``, after which Spark drops the shuffle files of this write; for a ``df`` that nothing else computes again."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return stored(df, name)
    finally:
        conf.set(key, before)


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of ``folder`` for tasks that write or read files of their own format."""
    if "://" in folder or folder.startswith("file:"):
        return pafs.FileSystem.from_uri(folder.replace("file:///", "file:/").replace("file:/", "file:///", 1))
    return pafs.LocalFileSystem(), folder
