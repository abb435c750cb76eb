"""Keyed change tables written by micro-batches.

A micro-batch writes its rows into partition ``batch_id=<n>`` with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
earlier attempt instead of adding to it. Readers fold the partitions: the
latest row per key for state snapshots, or a sum for delta rows.

From time to time a batch also folds everything up to itself into one snapshot
(``<table>_folded/upto=<n>``), and readers then start from there: a read costs
one snapshot and the few batches behind it, however long the stream has run.
A snapshot counts once its row in ``<table>_snapshots`` is written, so one that
was stopped midway is never read. Partitions behind the newest snapshot are no
longer read; they may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.sources.sinks import write_partitioned

# Batches between two snapshots.
FOLD_EVERY = 50


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows as partition ``batch_id``, replacing an earlier attempt."""
    write_partitioned(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed only because no batch has written to the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], schema)


def newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch of the newest whole snapshot (of those ending before batch ``before``)."""
    whole = _read(spark, f"{path}_snapshots", "upto long")
    if before is not None:
        whole = whole.where(F.col("upto") < before)
    return whole.agg(F.max("upto")).first()[0]


def read_changes(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest snapshot and all changes behind it; an empty table of ``schema`` before the first batch."""
    changes = _read(spark, path, f"{schema}, batch_id long")
    upto = newest_snapshot(spark, path, before)
    if upto is None:
        return changes
    folded = spark.read.parquet(f"{path}_folded/upto={upto}")
    return folded.unionByName(changes.where(F.col("batch_id") > upto))


def fold_changes(spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                 batch_id: int) -> None:
    """Store a snapshot of all changes up to ``batch_id``.

    ``fold`` takes changes and returns fewer rows of the same columns (but for
    ``batch_id``) that readers fold to the same result. Folding again after a
    stop replaces the unfinished snapshot.
    """
    changes = read_changes(spark, path, schema, before=batch_id).where(F.col("batch_id") <= batch_id)
    fold(changes).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{path}_folded/upto={batch_id}")
    spark.createDataFrame([(batch_id,)], "upto long").write.mode("append").parquet(f"{path}_snapshots")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def summed(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Delta rows added up per key; keys that came out even are dropped."""
    return changes.groupBy(*keys).agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)
