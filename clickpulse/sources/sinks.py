"""Result sinks.

Results are Parquet tables partitioned by a key such as ``task_id`` or
``date``. Writes use dynamic partition overwrite: a rerun replaces exactly
the partitions it writes and leaves the others alone, so a repeated task
never duplicates rows and a run stopped midway is repaired by running again.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name shared storage; the session's own
    checkpoint folder is a new one each time, in which a restarted job would
    not find its earlier state. Only in local mode, where every task runs on
    this machine, does that folder do, or a fresh one if none is set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store results")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickpulse-"))
        base = spark.sparkContext.getCheckpointDir()
    return os.path.join(base, *parts) if parts else base


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def result_sink(df: DataFrame, out_dir: str, table: str, task_id: int) -> str:
    """Store a task's result in table ``<out_dir>/<table>``, partition ``task_id=<id>``.

    The write is Spark's overwrite of that one partition: the task's earlier
    rows are replaced (an empty result leaves the task with no rows) and other
    tasks' partitions are untouched. Reading ``<out_dir>/<table>`` gives every
    task's rows with the ``task_id`` column.
    """
    path = os.path.join(out_dir, table)
    df.write.mode("overwrite").parquet(os.path.join(path, f"task_id={int(task_id)}"))
    return path


def read_result(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """All tasks' rows of a stored result table, with ``task_id``."""
    rows = spark.read.parquet(os.path.join(out_dir, table))
    # the type of a partition column is inferred from the folder names
    return rows.withColumn("task_id", F.col("task_id").cast("long"))


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_size: int = 1000) -> None:
    """Append rows to a database table in batches of ``batch_size`` per task.

    A database table cannot replace one task's rows atomically, so a rerun
    appends again; prefer ``result_sink`` where reruns must replace.
    Credentials belong in ``properties``, taken from configuration.
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
