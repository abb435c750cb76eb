"""Hour-stratified session sampling.

A sample of ``budget`` sessions is split evenly over the days that have
sessions and, within a day, over its hours in proportion to their sessions:
``per_day = budget div days``, ``quota = least(n_hour, n_hour * per_day div
n_day)``. Remainders are not redistributed. Within an hour the sessions with
the smallest ``md5(seed:session_id)`` are taken: the same seed and data give
the same sample under any partitioning, and every session of an hour is
equally likely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.sessions import SESSIONS_CTE, sessions_per_hour


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def hourly_quota(per_hour: DataFrame, budget: int = 100) -> DataFrame:
    """Rows of ``sessions_per_hour`` with the number of sessions to sample from each hour.

    The windows run over the day-level table only (one row per day).
    """
    days = per_hour.groupBy("day").agg(F.sum("session_count").alias("n_day"))
    days = days.withColumn("days", F.count(F.lit(1)).over(Window.partitionBy()))
    per_day = _int_div(F.lit(budget).cast("long"), F.col("days").cast("long"))
    days = days.withColumn("per_day", per_day)
    joined = per_hour.join(F.broadcast(days), "day", "inner")
    share = _int_div(F.col("session_count") * F.col("per_day"), F.col("n_day"))
    return joined.select(
        "day",
        F.col("hour").cast("int").alias("hour"),
        F.col("session_count").cast("long").alias("session_count"),
        F.least(F.col("session_count"), share).cast("long").alias("quota"),
    )


def largest_quota(sessions: DataFrame, budget: int) -> int:
    """The most sessions that a sample takes from any hour; reads ``sessions`` at once."""
    return hourly_quota(sessions_per_hour(sessions), budget).agg(F.max("quota")).first()[0] or 0


def sample_sessions(sessions: DataFrame, budget: int = 100, seed: int | str = 0, most: int | None = None) -> DataFrame:
    """Exactly ``quota`` sessions from every ``(day, hour)``, without replacement.

    A quota never exceeds the budget, so every task first keeps at most
    ``budget`` candidates per hour (a partial window limit before the
    shuffle) and only those meet the quotas. ``most``, the ``largest_quota`` if
    the caller knows it, is a far smaller limit when there are many hours.
    """
    timed = sessions.where(F.col("start_time").isNotNull()).withColumns({
        "day": F.to_date("start_time"),
        "hour": F.hour("start_time"),
        "_order": F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("session_id"))),
    })
    w = Window.partitionBy("day", "hour").orderBy("_order", "session_id")
    candidates = timed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= (budget if most is None else most))
    quota = hourly_quota(sessions_per_hour(sessions), budget).select("day", "hour", "quota")
    chosen = candidates.join(F.broadcast(quota), ["day", "hour"], "inner").where(F.col("_rank") <= F.col("quota"))
    return chosen.select("session_id", "start_time", "search_keywords", "click_category_ids")


def _sql() -> str:
    return SESSIONS_CTE + """,
per_hour AS (
  SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
  FROM sessions WHERE start_time IS NOT NULL GROUP BY 1, 2
),
per_day AS (SELECT day, sum(session_count) AS n_day FROM per_hour GROUP BY 1)
SELECT h.day, h.hour, h.session_count,
  CAST(least(h.session_count, (h.session_count * (100 // (SELECT count(*) FROM per_day))) // d.n_day) AS BIGINT) AS quota
FROM per_hour h JOIN per_day d USING (day)"""


# The same result as DuckDB SQL over the raw tables as views, for the tests, budget 100.
HOURLY_QUOTA_SQL = _sql()
