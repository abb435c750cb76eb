"""Typing and cleaning of the raw logs.

The raw action log is delivered at least once: a row can arrive twice with
the same ``action_seq`` and identical values. Each ingest keeps one row per
key. Typing never raises: bad text becomes null and the row is kept, so
defects can be counted (``action_log_quality_report``) instead of failing a
run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.parsing import (
    blank_to_null,
    parse_date,
    parse_id_list,
    parse_time,
    WHOLE_NUMBER,
)
from clickpulse.sources.sinks import write_partitioned

ACTION_COLUMNS = [
    "action_seq", "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]
# Actions that one task gathers and sorts, a few hundred MB of memory.
ROWS_PER_TASK = 250_000
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def type_actions(raw: DataFrame) -> DataFrame:
    """Type raw action rows without removing copies (used per batch by the incremental jobs)."""
    return raw.select(
        F.col("action_seq").cast("long").alias("action_seq"),
        parse_date("date").alias("date"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("session_id"),
        F.col("page_id").cast("long").alias("page_id"),
        parse_time("action_time").alias("action_time"),
        blank_to_null("search_keyword").alias("search_keyword"),
        F.col("click_category_id").cast("long").alias("click_category_id"),
        F.col("click_product_id").cast("long").alias("click_product_id"),
        *[parse_id_list(c).alias(c) for c in LIST_COLUMNS],
        F.col("city_id").cast("long").alias("city_id"),
    )


def gathering_tasks(spark: SparkSession, rows: int) -> int:
    """Tasks over which to gather ``rows`` actions, so that each sorts a bounded number of them.

    Left to itself, Spark sizes a shuffle's tasks by compressed bytes; a
    compressed log takes many times that once a task sorts it.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def normalize_actions(raw: DataFrame) -> DataFrame:
    """One typed row per distinct ``action_seq`` of the raw action log.

    Copies of a row are identical, so which copy survives does not matter.
    The de-duplication is one shuffle on ``action_seq``, a near-unique key that
    spreads evenly whatever the skew of users or sessions. The rows are
    hash-partitioned first so that the de-duplication runs after the shuffle
    only: a map-side pre-aggregation on a near-unique key would build a hash
    table of every row and remove almost nothing. Typing then runs in the
    shuffled, evenly sized partitions.
    """
    return type_actions(raw.repartition("action_seq").dropDuplicates(["action_seq"]))


def normalize_session_actions(raw: DataFrame) -> DataFrame:
    """``normalize_actions`` for session jobs: the rows with a session, gathered by it.

    Copies share their session, so the one shuffle by ``session_id`` serves to
    drop them and for whatever groups or joins sessions next. Rows are typed
    first, as typed values are smaller than their text. They are counted at
    once, so that no task gathers more than it can sort in memory.
    """
    of_sessions = raw.where(F.col("session_id").isNotNull())
    tasks = gathering_tasks(raw.sparkSession, of_sessions.count())
    return type_actions(of_sessions).repartition(tasks, "session_id").dropDuplicates(["session_id", "action_seq"])


def normalize_actions_for_storage(raw: DataFrame, rows: int | None = None) -> DataFrame:
    """``normalize_actions`` laid out for a table partitioned by day.

    The one shuffle is a range partitioning on ``(date, action_seq)``: it
    de-duplicates (copies share their day) and leaves each task with a
    contiguous run of one or two days, so writing by ``date`` makes a few
    files per day instead of one per task and day. Range bounds come from a
    sample, so a day with many more rows is split over more tasks. ``rows`` is
    the number of raw rows, counted here unless the caller knows it.
    """
    tasks = gathering_tasks(raw.sparkSession, raw.count() if rows is None else rows)
    ranged = raw.repartitionByRange(tasks, "date", "action_seq")
    return type_actions(ranged.dropDuplicates(["date", "action_seq"]))


def actions_between(actions: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Actions filed on days ``start`` to ``end``, both inclusive; a missing bound is open.

    On a table stored partitioned by ``date`` this prunes partitions.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return actions.where(cond) if (start is not None or end is not None) else actions


def raw_day_filter(start=None, end=None) -> F.Column:
    """Raw rows filed on days ``start`` to ``end``, inclusive, on the raw ``date`` text.

    The text comparison lets Parquet skip row groups by their statistics; the
    parsed comparison keeps the result exact for malformed dates.
    """
    day = parse_date("date")
    cond = F.col("date").isNotNull()
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(str(start))) & (day >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(str(end))) & (day <= F.lit(end).cast("date"))
    return cond


def write_actions(actions: DataFrame, path: str) -> None:
    """Store typed actions partitioned by ``date``; a rerun replaces the days it writes."""
    write_partitioned(actions, path, ["date"])


def normalize_activity(raw: DataFrame) -> DataFrame:
    """One typed row per distinct ``log_id`` of the visit and purchase log.

    Times that are not ``yyyy-MM-dd H:mm:ss`` become null; user, type and
    amount are kept as logged, odd values included.
    """
    return raw.repartition("log_id").dropDuplicates(["log_id"]).select(
        F.col("log_id").cast("long").alias("log_id"),
        F.col("user_id").cast("long").alias("user_id"),
        parse_time("action_time").alias("action_time"),
        F.col("action_type").cast("long").alias("action_type"),
        F.col("purchase_money").cast("double").alias("purchase_money"),
    )


def registrations(raw: DataFrame) -> DataFrame:
    """One registration per user: the earliest parseable time and the user name on it.

    When no time parses the time is null and the smallest user name is kept.
    A single aggregation with map-side combining; copies change nothing.
    """
    t = parse_time("regist_time")
    # ordering key: rows with a time first, earliest time, then the smallest non-null name
    best = F.min(F.struct(
        t.isNull().alias("no_time"),
        t.alias("regist_time"),
        F.col("username").isNull().alias("no_name"),
        F.col("username").alias("username"),
    ))
    return (
        raw.groupBy(F.col("user_id").cast("long").alias("user_id"))
        .agg(best.alias("b"))
        .select("user_id", F.col("b.username").alias("username"), F.col("b.regist_time").alias("regist_time"))
    )


def _bad_list(text: str) -> F.Column:
    tokens = F.transform(F.split(F.col(text), ","), lambda s: F.trim(s))
    return F.exists(tokens, lambda s: (s != "") & ~s.rlike(WHOLE_NUMBER))


QUALITY_CHECKS = [
    "rows", "repeated_rows", "bad_action_time", "late_filed", "null_session", "null_user",
    "null_page", "unknown_user", "unknown_city", "unknown_product", "bad_list",
]


def action_log_quality_report(raw: DataFrame, cities: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Count the raw action log's defects, one row per check, every check present.

    ``rows`` counts stored rows and ``repeated_rows`` the copies beyond the
    first; the other checks count distinct ``action_seq``. The log is read once:
    an action adds to the checks it fails, and to the number of actions of its
    user, city and product. These are combined before they are shuffled, so a hot
    user costs one row per task, and known keys are left out at the end.
    Texts are judged where they are read: only numbers and flags are gathered
    by ``action_seq``, which takes no sorting.
    """
    t = parse_time("action_time")
    d = parse_date("date")
    flags = {
        "bad_action_time": t.isNull(),
        "late_filed": d > F.to_date(t),
        "null_session": F.col("session_id").isNull(),
        "null_user": F.col("user_id").isNull(),
        "null_page": F.col("page_id").isNull(),
        "bad_list": F.exists(F.array(*[_bad_list(c) for c in LIST_COLUMNS]), lambda b: b),
    }
    carried = ["user_id", "city_id", "click_product_id"]
    judged = raw.select("action_seq", *carried, *[flag.alias(name) for name, flag in flags.items()])
    per_seq = judged.repartition("action_seq").groupBy("action_seq").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in [*carried, *flags]])
    fails = {"rows": F.col("copies"), "repeated_rows": F.col("copies") - 1} | {name: F.col(name) for name in flags}
    keys = {"unknown_user": ("user_id", users), "unknown_city": ("city_id", cities), "unknown_product": ("click_product_id", products)}

    def entry(name: str, key: F.Column, n: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("check_name"), key.cast("long").alias("key"), F.coalesce(n.cast("long"), F.lit(0)).alias("n"))

    entries = [entry(name, F.lit(None), n) for name, n in fails.items()]
    entries += [entry(name, F.col(key), F.col(key).isNotNull()) for name, (key, _) in keys.items()]
    counted = per_seq.select(F.explode(F.filter(F.array(*entries), lambda e: e["n"] > 0)).alias("e")).groupBy("e.check_name", "e.key").agg(F.sum("e.n").alias("n"))
    known = reduce(DataFrame.unionByName, [
        dim.select(F.lit(name).alias("check_name"), F.col("product_id" if dim is products else key).cast("long").alias("key"))
        for name, (key, dim) in keys.items()
    ])
    every = raw.sparkSession.createDataFrame([(name, 0) for name in QUALITY_CHECKS], "check_name string, n long")
    found = counted.join(known.distinct(), ["check_name", "key"], "left_anti").select("check_name", "n").unionByName(every)
    return found.groupBy("check_name").agg(F.sum("n").alias("row_count"))


# The same result as DuckDB SQL over the raw tables as views, for the tests -------------------------

def _sql_id_list(column: str) -> str:
    tokens = f"list_transform(string_split({column}, ','), lambda t: trim(t))"
    ids = (
        f"list_filter(list_transform(list_filter({tokens}, lambda t: regexp_full_match(t, '[0-9]+')), "
        f"lambda t: try_cast(t AS BIGINT)), lambda v: v IS NOT NULL)"
    )
    return f"CASE WHEN len({ids}) > 0 THEN {ids} END"


SQL_TIME_PATTERN = r"\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}"


def sql_parse_time(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{SQL_TIME_PATTERN}') "
        f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"
    )


# Typed actions, one row per action_seq, as a WITH clause named "actions".
ACTIONS_CTE = f"""
WITH actions AS (
  SELECT action_seq,
    CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(date AS DATE) END AS date,
    user_id, session_id, page_id,
    {sql_parse_time('action_time')} AS action_time,
    CASE WHEN regexp_full_match(search_keyword, '\\s*') THEN NULL ELSE search_keyword END AS search_keyword,
    click_category_id, click_product_id,
    {_sql_id_list('order_category_ids')} AS order_category_ids,
    {_sql_id_list('order_product_ids')} AS order_product_ids,
    {_sql_id_list('pay_category_ids')} AS pay_category_ids,
    {_sql_id_list('pay_product_ids')} AS pay_product_ids,
    city_id
  FROM (SELECT DISTINCT ON (action_seq) * FROM user_visit_action)
)"""

ACTION_LOG_INGEST_SQL = ACTIONS_CTE + "\nSELECT * FROM actions"

# Typed activity, one row per log_id, and registrations, as WITH clauses.
ACTIVITY_CTE = f"""
WITH activity AS (
  SELECT log_id, user_id, {sql_parse_time('action_time')} AS action_time, action_type, purchase_money
  FROM (SELECT DISTINCT ON (log_id) * FROM user_action_log)
),
regs_raw AS (
  SELECT user_id, username, {sql_parse_time('regist_time')} AS t FROM user_base_info
),
regs_first AS (SELECT user_id, min(t) AS regist_time FROM regs_raw GROUP BY user_id),
registrations AS (
  SELECT f.user_id,
    coalesce(
      (SELECT min(r.username) FROM regs_raw r WHERE r.user_id = f.user_id AND r.t = f.regist_time),
      (SELECT min(r.username) FROM regs_raw r WHERE r.user_id = f.user_id AND f.regist_time IS NULL)
    ) AS username,
    f.regist_time
  FROM regs_first f
)"""

ACTIVITY_LOG_INGEST_SQL = ACTIVITY_CTE + "\nSELECT * FROM activity"
REGISTRATION_INGEST_SQL = ACTIVITY_CTE + "\nSELECT * FROM registrations"


def _sql_bad_list(column: str) -> str:
    tokens = f"list_transform(string_split({column}, ','), lambda t: trim(t))"
    return f"coalesce(len(list_filter({tokens}, lambda t: t <> '' AND NOT regexp_full_match(t, '[0-9]+'))) > 0, false)"


ACTION_LOG_QUALITY_REPORT_SQL = f"""
WITH once AS (SELECT DISTINCT ON (action_seq) * FROM user_visit_action),
typed AS (
  SELECT *, {sql_parse_time('action_time')} AS t,
    CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(date AS DATE) END AS d
  FROM once
)
SELECT 'rows' AS check_name, count(*) AS row_count FROM user_visit_action
UNION ALL SELECT 'repeated_rows', count(*) - count(DISTINCT action_seq) FROM user_visit_action
UNION ALL SELECT 'bad_action_time', count(*) FILTER (WHERE t IS NULL) FROM typed
UNION ALL SELECT 'late_filed', count(*) FILTER (WHERE d > CAST(t AS DATE)) FROM typed
UNION ALL SELECT 'null_session', count(*) FILTER (WHERE session_id IS NULL) FROM typed
UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM typed
UNION ALL SELECT 'null_page', count(*) FILTER (WHERE page_id IS NULL) FROM typed
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL)) FROM typed
UNION ALL SELECT 'unknown_city', count(*) FILTER (WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_info WHERE city_id IS NOT NULL)) FROM typed
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE click_product_id IS NOT NULL AND click_product_id NOT IN (SELECT product_id FROM product_info WHERE product_id IS NOT NULL)) FROM typed
UNION ALL SELECT 'bad_list', count(*) FILTER (WHERE {_sql_bad_list('order_category_ids')} OR {_sql_bad_list('order_product_ids')}
  OR {_sql_bad_list('pay_category_ids')} OR {_sql_bad_list('pay_product_ids')}) FROM typed"""
