"""Continuous typing of the action log, and merging of log batches into per-day metrics.

The typed log is stored partitioned by ``date`` and, within a day, by the
micro-batch that wrote the rows (``batch_id``). A micro-batch keeps only the
rows whose ``action_seq`` is not already stored by an earlier batch, and
overwrites exactly its own ``(date, batch_id)`` partitions. So:

* a copy of a row arriving in a later batch is dropped (copies are
  identical, so they share ``date`` and the lookup reads only that day's
  partitions);
* a batch replayed after a failure rewrites the same rows, never twice;
* the stream's checkpoint keeps which files were read, so a restart neither
  loses nor repeats files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickpulse.operators.categories import category_metrics
from clickpulse.operators.ingest import ACTION_COLUMNS, normalize_actions_for_storage, type_actions
from clickpulse.sources.sinks import write_partitioned
from clickpulse.sources.tables import USER_VISIT_ACTION
from clickpulse.streaming.changes import nothing_stored


def action_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw action rows as a stream of arriving Parquet files under ``path`` (a folder or a glob)."""
    return file_stream(spark, path, USER_VISIT_ACTION, max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``schema`` as a stream of arriving Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stored_seqs(spark: SparkSession, log_path: str, days: list, before_batch: int | None) -> DataFrame | None:
    """``(date, action_seq)`` already stored on the given days by batches before ``before_batch``.

    A ``None`` among the days stands for rows whose day text did not parse.
    """
    if not days:
        return None
    try:
        stored = spark.read.parquet(log_path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None
    known = [d for d in days if d is not None]
    on_days = F.col("date").isin(known) if known else F.lit(False)
    stored = stored.where(on_days | F.col("date").isNull() if None in days else on_days)
    if before_batch is not None:
        stored = stored.where(F.col("batch_id") < before_batch)
    return stored.select("date", "action_seq")


def rows_per_day(batch: DataFrame) -> dict:
    """Raw rows of each of a batch's days (a few dates); ``None`` stands for day text that did not parse."""
    return {r["date"]: r["count"] for r in type_actions(batch).groupBy("date").count().collect()}


def new_actions(batch: DataFrame, log_path: str, batch_id: int, per_day: dict | None = None) -> DataFrame:
    """Typed rows of a batch whose ``action_seq`` no earlier batch stored, one per key.

    ``per_day``, the batch's ``rows_per_day`` if the caller has them, saves reading the batch once more.
    """
    per_day = rows_per_day(batch) if per_day is None else per_day
    typed = normalize_actions_for_storage(batch, sum(per_day.values()))
    # the days prune the stored log
    seen = stored_seqs(batch.sparkSession, log_path, list(per_day), batch_id)
    if seen is not None:
        same = typed["date"].eqNullSafe(seen["date"]) & (typed["action_seq"] == seen["action_seq"])
        typed = typed.join(seen, same, "left_anti")
    return typed.select(*ACTION_COLUMNS)


def append_new_actions(batch: DataFrame, batch_id: int, log_path: str, per_day: dict | None = None) -> DataFrame:
    """Store a micro-batch's new rows under ``(date, batch_id)``; returns the stored rows (not computed again unless read)."""
    fresh = new_actions(batch, log_path, batch_id, per_day).withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_partitioned(fresh, log_path, ["date", "batch_id"])
    return fresh


def start_action_log_ingest(stream: DataFrame, log_path: str, checkpoint: str) -> StreamingQuery:
    """Run the continuous ingest: each micro-batch appends its new typed rows to ``log_path``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_actions(batch, batch_id, log_path).unpersist()

    return stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).start()


def read_typed_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The stored typed log, in the columns of the batch ingest."""
    return spark.read.parquet(log_path).select(*ACTION_COLUMNS)


def merge_daily_category_metrics(batch: DataFrame, batch_id: int, log_path: str, metrics_path: str) -> None:
    """Merge one batch of raw log rows into per-day category metrics.

    New rows are added to the typed log; then the metrics of every day the
    batch touches are recomputed from that day's stored rows and replace
    that day's partition. Merging a batch again, or a copy of a row, leaves
    the table unchanged; a merge stopped midway is repaired by merging again.
    """
    spark = batch.sparkSession
    per_day = rows_per_day(batch)
    append_new_actions(batch, batch_id, log_path, per_day)
    days = [day for day in per_day if day is not None]
    if not days:
        return
    log = spark.read.parquet(log_path).where(F.col("date").isin(days))
    per_day = category_metrics(log, "date")
    write_partitioned(per_day, metrics_path, ["date"])


def read_daily_category_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    return spark.read.parquet(metrics_path).select("date", "category_id", "click_count", "order_count", "pay_count")

