"""Running totals of visits and spend per user and day, kept current batch by batch.

Three tables are kept under one folder:

* ``log``: the activity rows that were counted, by day and batch. A batch looks
  only at its own days there to leave out rows that were counted before.
* ``days``: every user's figures of a day. Days that a batch touches are
  computed again from their rows in ``log``.
* ``totals``: the same with the sums up to that day. It is written again from the
  first day that a batch touches on, starting from each user's latest totals
  before it.

So new and late rows cost their own days and the totals after them, and a
period's figures are the difference of two totals: no log is read for them.
All writes replace whole partitions, so a batch that was stopped is repaired by
running it again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.numbers import money, round_money
from clickpulse.operators.ingest import ACTIVITY_CTE, normalize_activity
from clickpulse.operators.users import PURCHASE, VISIT
from clickpulse.sources.sinks import write_partitioned
from clickpulse.streaming.changes import nothing_stored

FIGURES = ["visits", "purchases", "spend"]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(30,10)")


def user_days(activity: DataFrame) -> DataFrame:
    """Visits, purchases and exact spend of every user on every ``day`` with at least one of either."""
    buy = F.col("action_type") == PURCHASE
    return activity.groupBy("user_id", "day").agg(
        F.count_if(F.col("action_type") == VISIT).alias("visits"),
        F.count_if(buy).alias("purchases"),
        F.coalesce(F.sum(F.when(buy, money("purchase_money"))), _zero()).cast("decimal(30,10)").alias("spend"),
    )


def latest_totals(totals: DataFrame, before: dt.date) -> DataFrame:
    """Each user's totals after the last day before ``before``; users without one have no row."""
    last = F.max_by(F.struct(*[f"total_{c}" for c in FIGURES]), "day")
    return totals.where(F.col("day") < F.lit(before)).groupBy("user_id").agg(last.alias("t")).select("user_id", "t.*")


def add_activity(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add a batch of raw activity rows to the tables under ``folder``.

    Rows without a valid time, or of another type than visit and purchase,
    don't count. Copies of a row count once, also across batches.
    """
    spark = batch.sparkSession
    log, days, totals = (os.path.join(folder, name) for name in ("log", "days", "totals"))
    typed = normalize_activity(batch).where(F.col("action_type").isin(VISIT, PURCHASE) & F.col("action_time").isNotNull())
    typed = typed.withColumn("day", F.to_date("action_time"))
    touched = [r["day"] for r in typed.select("day").distinct().collect()]
    if not touched:
        return
    seen = _read(spark, log)
    if seen is not None:
        # Copies are identical, so they share their day.
        seen = seen.where(F.col("day").isin(touched) & (F.col("batch_id") < batch_id)).select("day", "log_id")
        typed = typed.join(seen, ["day", "log_id"], "left_anti")
    write_partitioned(typed.drop("action_time").withColumn("batch_id", F.lit(batch_id).cast("long")), log, ["day", "batch_id"])

    counted = spark.read.parquet(log).where(F.col("day").isin(touched) & (F.col("batch_id") <= batch_id))
    write_partitioned(user_days(counted), days, ["day"])

    first = min(touched)
    later = spark.read.parquet(days).where(F.col("day") >= F.lit(first))
    so_far = Window.partitionBy("user_id").orderBy("day")
    sums = later.select("user_id", "day", *FIGURES, *[F.sum(c).over(so_far).alias(f"new_{c}") for c in FIGURES])
    known = _read(spark, totals)
    if known is not None:
        sums = sums.join(latest_totals(known, first), "user_id", "left")
    else:
        sums = sums.withColumns({f"total_{c}": F.lit(None).cast("decimal(30,10)" if c == "spend" else "long") for c in FIGURES})
    whole = {
        f"total_{c}": (F.coalesce(f"total_{c}", F.lit(0)) + F.col(f"new_{c}")).cast("decimal(30,10)" if c == "spend" else "long")
        for c in FIGURES
    }
    write_partitioned(sums.withColumns(whole).select("user_id", "day", *FIGURES, *whole), totals, ["day"])


def read_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and day with activity; sums are rounded here and not before."""
    rows = spark.read.parquet(os.path.join(folder, "totals"))
    return rows.select(
        "user_id", "day", "visits", "purchases", round_money("spend").alias("spend"),
        "total_visits", "total_purchases", round_money("total_spend").alias("total_spend"),
    )


def period_totals(spark: SparkSession, folder: str, start: dt.date, end: dt.date) -> DataFrame:
    """Visits, purchases and spend of every user from day ``start`` to ``end``, from the totals alone.

    Users without activity in the period are left out.
    """
    rows = spark.read.parquet(os.path.join(folder, "totals"))
    after = latest_totals(rows, end + dt.timedelta(days=1))
    before = latest_totals(rows, start).withColumnsRenamed({f"total_{c}": f"before_{c}" for c in FIGURES})
    both = after.join(before, "user_id", "left")
    change = {c: F.col(f"total_{c}") - F.coalesce(f"before_{c}", F.lit(0)) for c in FIGURES}
    found = both.select("user_id", *[x.alias(c) for c, x in change.items()]).where("visits + purchases > 0")
    return found.withColumn("spend", round_money("spend"))


# The same result as DuckDB SQL over the raw tables as views, for the tests.
RUNNING_TOTALS_SQL = ACTIVITY_CTE + """,
days AS (
  SELECT user_id, CAST(action_time AS DATE) AS day, count(*) FILTER (WHERE action_type = 0) AS visits,
    count(*) FILTER (WHERE action_type = 1) AS purchases,
    coalesce(sum(CAST(purchase_money AS DECIMAL(30,10))) FILTER (WHERE action_type = 1), 0) AS spend
  FROM activity WHERE action_type IN (0, 1) AND action_time IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, day, visits, purchases, CAST(round(spend, 2) AS DOUBLE) AS spend,
  CAST(sum(visits) OVER w AS BIGINT) AS total_visits, CAST(sum(purchases) OVER w AS BIGINT) AS total_purchases,
  CAST(round(sum(spend) OVER w, 2) AS DOUBLE) AS total_spend
FROM days WINDOW w AS (PARTITION BY user_id ORDER BY day)"""
