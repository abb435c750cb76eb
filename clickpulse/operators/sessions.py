"""Session summaries and their distributions.

A session is all actions sharing a ``session_id``. ``session_summary`` is the
one shuffle on ``session_id``; every later step here works on the (much
smaller) session rows. Aggregates combine map-side, so a user or session with
a large share of the rows still sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.parsing import time_text
from clickpulse.functions.numbers import half_up_ratio
from clickpulse.operators.ingest import ACTIONS_CTE

SESSION_COLUMNS = [
    "session_id", "user_id", "start_time", "visit_length", "step_length", "search_keywords",
    "click_category_ids",
]

# Duration buckets in seconds, both ends inclusive; None means no upper end.
VISIT_BUCKETS = [
    ("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30), ("30s_60s", 31, 60),
    ("1m_3m", 61, 180), ("3m_10m", 181, 600), ("10m_30m", 601, 1800), ("30m", 1801, None),
]
# Step (action count) buckets, both ends inclusive.
STEP_BUCKETS = [
    ("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30), ("30_60", 31, 60), ("60", 61, None),
]
MEASURES = [("visit", "visit_length", VISIT_BUCKETS), ("step", "step_length", STEP_BUCKETS)]


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per non-null ``session_id``.

    ``user_id`` is the smallest user of the session, ``start_time`` its earliest
    time, ``visit_length`` the seconds from earliest to latest time (null
    without times), ``step_length`` the number of actions, and the keyword and
    category lists are distinct and sorted (empty, never null).
    Expects de-duplicated actions.
    """
    agg = (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
            F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
            F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        )
    )
    return agg.select(
        "session_id",
        "user_id",
        "start_time",
        F.timestamp_diff("SECOND", "start_time", "end_time").cast("long").alias("visit_length"),
        F.col("step_length").cast("long").alias("step_length"),
        "search_keywords",
        "click_category_ids",
    )


def _in_bucket(value: F.Column, lo: int, hi: int | None) -> F.Column:
    return (value >= lo) if hi is None else value.between(lo, hi)


def _bucket_counts(sessions: DataFrame, *keys: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("session_count")]
    for measure, column, buckets in MEASURES:
        for name, lo, hi in buckets:
            aggs.append(F.count_if(_in_bucket(F.col(column), lo, hi)).alias(f"{measure}__{name}"))
    grouped = sessions.groupBy(*keys) if keys else sessions
    return grouped.agg(*aggs)


def _stack_buckets(counts: DataFrame) -> DataFrame:
    parts = []
    for measure, _, buckets in MEASURES:
        for name, _, _ in buckets:
            parts.append(f"'{measure}', '{name}', `{measure}__{name}`")
    return counts.select(F.expr(f"stack({len(parts)}, {', '.join(parts)}) as (measure, bucket, session_count)"))


def session_buckets(sessions: DataFrame) -> DataFrame:
    """Fifteen rows ``(measure, bucket, session_count)``, zero counts included.

    Sessions of 0 seconds or without a time fall in no duration bucket.
    """
    return _stack_buckets(_bucket_counts(sessions)).select(
        "measure", "bucket", F.col("session_count").cast("long").alias("session_count")
    )


def ratio_columns() -> list[str]:
    """Result column names of the bucket shares, duration buckets first."""
    names = []
    for measure, column, buckets in MEASURES:
        for name, _, _ in buckets:
            names.append(f"{column}_{name}_ratio")
    return names


def session_stats(sessions: DataFrame) -> DataFrame:
    """One row: ``session_count`` and each bucket's share, rounded half up to 2 places.

    Shares are null when there are no sessions.
    """
    counts = _bucket_counts(sessions)
    cols = [F.col("session_count").cast("long").alias("session_count")]
    for measure, column, buckets in MEASURES:
        for name, _, _ in buckets:
            cols.append(half_up_ratio(f"{measure}__{name}", "session_count").alias(f"{column}_{name}_ratio"))
    return counts.select(*cols)


def session_time_columns(sessions: DataFrame) -> DataFrame:
    """Adds the ``yyyy-MM-dd_HH`` hour key and the start time as ``yyyy-MM-dd HH:mm:ss`` text."""
    return sessions.withColumns({
        "hour_key": F.replace(F.substring(time_text("start_time"), 1, 13), F.lit(" "), F.lit("_")),
        "start_time_text": time_text("start_time"),
    })


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Sessions starting in each ``(day, hour)`` of ``start_time``."""
    return (
        sessions.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("day"), F.hour("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Per day of ``start_time``: 16 rows, the day's total and every bucket's count and share."""
    timed = sessions.where(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    counts = _bucket_counts(timed, "day").withColumnRenamed("session_count", "session_count_all")
    parts = ["'all', 'all', `session_count_all`"]
    for measure, _, buckets in MEASURES:
        for name, _, _ in buckets:
            parts.append(f"'{measure}', '{name}', `{measure}__{name}`")
    stack = F.expr(f"stack({len(parts)}, {', '.join(parts)}) as (measure, bucket, session_count)")
    return counts.select("day", "session_count_all", stack).select(
        "day",
        "measure",
        "bucket",
        F.col("session_count").cast("long").alias("session_count"),
        half_up_ratio("session_count", "session_count_all").alias("ratio"),
    )


def session_with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their user's age, profession, city and sex; null or unknown users dropped.

    A plain equi-join: adaptive execution picks broadcast or sort-merge from
    the runtime sizes and splits a skewed user's partition when needed.
    """
    dims = users.select("user_id", "age", "professional", "city", "sex")
    return sessions.where(F.col("user_id").isNotNull()).join(dims, "user_id", "inner").select(
        *SESSION_COLUMNS, "age", "professional", "city", "sex"
    )


def segment_session_stats(sessions_with_users: DataFrame) -> DataFrame:
    """Session count and mean duration and depth per sex and ten-year age band."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (
        sessions_with_users.groupBy(F.col("sex"), band.alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("session_count"),
            F.avg("visit_length").alias("avg_visit_length"),
            F.avg("step_length").alias("avg_step_length"),
        )
    )


# The same result as DuckDB SQL over the raw tables as views, for the tests -------------------------

def _sql_sessions_cte() -> str:
    return ACTIONS_CTE + """,
sessions AS (
  SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
    CAST(date_diff('second', min(action_time), max(action_time)) AS BIGINT) AS visit_length,
    count(*) AS step_length,
    list_sort(list_distinct(list(search_keyword))) AS search_keywords,
    list_sort(list_distinct(list(click_category_id))) AS click_category_ids
  FROM actions WHERE session_id IS NOT NULL GROUP BY session_id
)"""


def _sql_bucket_rows(source: str, keys: str = "") -> str:
    rows = []
    for measure, column, buckets in MEASURES:
        for name, lo, hi in buckets:
            cond = f"{column} >= {lo}" if hi is None else f"{column} BETWEEN {lo} AND {hi}"
            rows.append(f"SELECT {keys}'{measure}' AS measure, '{name}' AS bucket, count(*) FILTER (WHERE {cond}) AS session_count FROM {source}")
    return "\nUNION ALL ".join(rows)


def _sql_ratio_select() -> str:
    cols = ["count(*) AS session_count"]
    for measure, column, buckets in MEASURES:
        for name, lo, hi in buckets:
            cond = f"{column} >= {lo}" if hi is None else f"{column} BETWEEN {lo} AND {hi}"
            n = f"count(*) FILTER (WHERE {cond})"
            cols.append(
                f"CASE WHEN count(*) > 0 THEN CAST((200 * {n} + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS {column}_{name}_ratio"
            )
    return ",\n  ".join(cols)


SESSIONS_CTE = _sql_sessions_cte()
SESSION_SUMMARY_SQL = SESSIONS_CTE + "\nSELECT * FROM sessions"
SESSION_BUCKETS_SQL = SESSIONS_CTE + "\n" + _sql_bucket_rows("sessions")
SESSION_STATS_SQL = SESSIONS_CTE + "\nSELECT " + _sql_ratio_select() + " FROM sessions"
SESSIONS_PER_HOUR_SQL = SESSIONS_CTE + """
SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
FROM sessions WHERE start_time IS NOT NULL GROUP BY 1, 2"""
SESSION_WITH_USERS_SQL = SESSIONS_CTE + """
SELECT s.*, u.age, u.professional, u.city, u.sex
FROM sessions s JOIN user_info u ON s.user_id = u.user_id"""
SEGMENT_SESSION_STATS_SQL = SESSIONS_CTE + """
SELECT u.sex, CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, count(*) AS session_count,
  avg(s.visit_length) AS avg_visit_length, avg(s.step_length) AS avg_step_length
FROM sessions s JOIN user_info u ON s.user_id = u.user_id GROUP BY 1, 2"""


def _sql_daily() -> str:
    parts = ["SELECT day, 'all' AS measure, 'all' AS bucket, count(*) AS n, count(*) AS total FROM timed GROUP BY day"]
    for measure, column, buckets in MEASURES:
        for name, lo, hi in buckets:
            cond = f"{column} >= {lo}" if hi is None else f"{column} BETWEEN {lo} AND {hi}"
            parts.append(
                f"SELECT day, '{measure}', '{name}', count(*) FILTER (WHERE {cond}), count(*) FROM timed GROUP BY day"
            )
    return SESSIONS_CTE + """,
timed AS (SELECT *, CAST(start_time AS DATE) AS day FROM sessions WHERE start_time IS NOT NULL),
rows_ AS (""" + "\nUNION ALL ".join(parts) + """)
SELECT day, measure, bucket, n AS session_count, CAST((200 * n + total) // (2 * total) AS DOUBLE) / 100 AS ratio FROM rows_"""


DAILY_SESSION_STATS_SQL = _sql_daily()
