"""User activity rankings over the visit and purchase log.

Every ranking aggregates per user first and joins user names afterwards, so
the join sees one row per user, whatever share of the log one user holds.
Money is summed as an exact decimal and rounded half up to 2 places.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.skew import salted_join
from clickpulse.functions.numbers import money, round_money
from clickpulse.operators.ingest import ACTIVITY_CTE

VISIT, PURCHASE = 0, 1

# Tasks that share one user's activity when it meets the registrations.
USER_SALTS = 16


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def in_period(column: str, start, end) -> Column:
    """``start 00:00:00 <= t < end + 1 day``; a null time is in no period."""
    lo = dt.datetime.combine(_day(start), dt.time())
    hi = dt.datetime.combine(_day(end) + dt.timedelta(days=1), dt.time())
    t = F.col(column)
    return (t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))


def period_actions(activity: DataFrame, start, end, action_type: int | None = None) -> DataFrame:
    """Activity rows in a period, optionally of one type (0 visit, 1 purchase)."""
    cond = in_period("action_time", start, end)
    if action_type is not None:
        cond = cond & (F.col("action_type") == action_type)
    return activity.where(cond)


def activity_with_users(activity: DataFrame, regs: DataFrame) -> DataFrame:
    """Activity of registered users with user name and registration time.

    Every user is spread over several tasks by ``log_id``: one may hold a
    large share of the log.
    """
    known = regs.select("user_id", "username", "regist_time")
    return salted_join(activity, known, "user_id", "log_id", USER_SALTS).select(
        "log_id", "user_id", "username", "regist_time", "action_time", "action_type", "purchase_money"
    )


def _ranked(df: DataFrame, metric: str, k: int, *cols: str) -> DataFrame:
    order = [F.desc(metric), F.asc("user_id")]
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_users_by_visits(activity: DataFrame, regs: DataFrame, start, end, k: int = 10) -> DataFrame:
    """Registered users with most visits in the period."""
    visits = period_actions(activity, start, end, VISIT).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visit_count")
    )
    named = visits.join(regs.select("user_id", "username"), "user_id", "inner")
    return _ranked(named, "visit_count", k, "user_id", "username", "visit_count")


def top_users_by_spend(activity: DataFrame, regs: DataFrame, start, end, k: int = 10) -> DataFrame:
    """Registered users with the highest purchase total in the period; users without amounts are left out."""
    spend = (
        period_actions(activity, start, end, PURCHASE)
        .where(F.col("purchase_money").isNotNull())
        .groupBy("user_id")
        .agg(round_money(F.sum(money("purchase_money"))).alias("spend"))
    )
    named = spend.join(regs.select("user_id", "username"), "user_id", "inner")
    return _ranked(named, "spend", k, "user_id", "username", "spend")


def period_delta(activity: DataFrame, current: tuple, previous: tuple) -> DataFrame:
    """Per user: visits and spend in this and the previous period, and the change.

    One scan and one aggregation instead of a union of two negated scans.
    """
    cur = in_period("action_time", *current)
    prev = in_period("action_time", *previous)
    visit = F.col("action_type") == VISIT
    buy = (F.col("action_type") == PURCHASE) & F.col("purchase_money").isNotNull()
    amount = money("purchase_money")
    zero = F.lit(0).cast("decimal(30,10)")
    rows = activity.where((cur | prev) & F.col("action_type").isin(VISIT, PURCHASE))
    agg = rows.groupBy("user_id").agg(
        F.count_if(cur & visit).cast("long").alias("visits_current"),
        F.count_if(prev & visit).cast("long").alias("visits_previous"),
        F.coalesce(F.sum(F.when(cur & buy, amount)), zero).alias("sc"),
        F.coalesce(F.sum(F.when(prev & buy, amount)), zero).alias("sp"),
    )
    return agg.select(
        "user_id", "visits_current", "visits_previous",
        (F.col("visits_current") - F.col("visits_previous")).alias("visit_growth"),
        round_money("sc").alias("spend_current"),
        round_money("sp").alias("spend_previous"),
        round_money(F.col("sc") - F.col("sp")).alias("spend_growth"),
    )


def top_visit_growth(delta: DataFrame, k: int = 10) -> DataFrame:
    """Users whose visits grew most."""
    return _ranked(delta, "visit_growth", k, "user_id", "visit_growth")


def top_spend_growth(delta: DataFrame, k: int = 10) -> DataFrame:
    """Users whose spend grew most."""
    return _ranked(delta, "spend_growth", k, "user_id", "spend_growth")


def cohort_first_week_actions(activity_users: DataFrame, regist_start, regist_end, days: int = 7) -> DataFrame:
    """Actions of users registered in the range, within their first ``days`` days.

    ``regist_time <= action_time < date(regist_time) + days``: an equi-join on
    the user with a range condition that is checked row by row.
    """
    first_days_end = F.date_add(F.to_date("regist_time"), days).cast("timestamp_ntz")
    return activity_users.where(
        in_period("regist_time", regist_start, regist_end)
        & (F.col("action_time") >= F.col("regist_time"))
        & (F.col("action_time") < first_days_end)
    )


def top_new_users_by_actions(cohort: DataFrame, k: int = 10) -> DataFrame:
    """New users with most first-week actions of any type."""
    # the user name depends on the user, so grouping by both keeps a hash aggregate (no string buffer)
    counts = cohort.groupBy("user_id", "username").agg(F.count(F.lit(1)).alias("action_count"))
    return _ranked(counts, "action_count", k, "user_id", "username", "action_count")


def top_new_users_by_spend(cohort: DataFrame, k: int = 10) -> DataFrame:
    """New users with the highest first-week purchase total."""
    spend = (
        cohort.where((F.col("action_type") == PURCHASE) & F.col("purchase_money").isNotNull())
        .groupBy("user_id", "username")
        .agg(round_money(F.sum(money("purchase_money"))).alias("spend"))
    )
    return _ranked(spend, "spend", k, "user_id", "username", "spend")


def cohort_first_week_summary(regs: DataFrame, cohort: DataFrame, regist_start, regist_end) -> DataFrame:
    """Per registration day: users registered, active and buying in the first week, and their spend."""
    registered = (
        regs.where(in_period("regist_time", regist_start, regist_end))
        .groupBy(F.to_date("regist_time").alias("regist_day"))
        .agg(F.count(F.lit(1)).alias("registered_users"))
    )
    buy = (F.col("action_type") == PURCHASE)
    per_user = cohort.groupBy("user_id").agg(
        F.to_date(F.first("regist_time")).alias("regist_day"),
        F.max(buy.cast("int")).alias("bought"),
        F.sum(F.when(buy & F.col("purchase_money").isNotNull(), money("purchase_money"))).alias("spend"),
    )
    active = per_user.groupBy("regist_day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum(F.coalesce("bought", F.lit(0))).alias("buying_users"),
        F.sum("spend").alias("spend"),
    )
    return registered.join(active, "regist_day", "left").select(
        "regist_day",
        F.col("registered_users").cast("long").alias("registered_users"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        F.coalesce("buying_users", F.lit(0)).cast("long").alias("buying_users"),
        F.coalesce(round_money("spend"), F.lit(0.0)).alias("first_week_spend"),
    )



def user_activity_metrics(activity: DataFrame, regs: DataFrame, current: tuple, previous: tuple,
                          regist: tuple, days: int = 7) -> DataFrame:
    """Every per-user figure the six user rankings need, in one scan, one join and one aggregation.

    Only rows in either period or in a registered user's first ``days`` days
    are read further; registrations are joined row by row because the
    first-week window depends on each user's registration time.
    """
    cur = in_period("action_time", *current)
    prev = in_period("action_time", *previous)
    visit = F.col("action_type") == VISIT
    buy = F.col("action_type") == PURCHASE
    paid = buy & F.col("purchase_money").isNotNull()
    amount = money("purchase_money")
    reg = regs.select("user_id", "username", "regist_time", F.lit(True).alias("registered"))
    rows = salted_join(activity, reg, "user_id", "log_id", USER_SALTS, "left")
    cohort = (
        F.coalesce(F.col("registered"), F.lit(False))
        & in_period("regist_time", *regist)
        & (F.col("action_time") >= F.col("regist_time"))
        & (F.col("action_time") < F.date_add(F.to_date("regist_time"), days).cast("timestamp_ntz"))
    )
    rows = rows.where(cur | prev | cohort)
    # the user name depends on the user: grouping by both keeps a hash aggregate
    return rows.groupBy("user_id", "username").agg(
        F.coalesce(F.max("registered"), F.lit(False)).alias("registered"),
        F.count_if(cur & visit).alias("visits_current"),
        F.count_if(prev & visit).alias("visits_previous"),
        F.count_if((cur | prev) & (visit | buy)).alias("period_rows"),
        F.count_if(cur & paid).alias("paid_current"),
        F.sum(F.when(cur & paid, amount)).alias("sc"),
        F.sum(F.when(prev & paid, amount)).alias("sp"),
        F.count_if(cohort).alias("cohort_actions"),
        F.count_if(cohort & paid).alias("cohort_paid"),
        F.sum(F.when(cohort & paid, amount)).alias("cohort_spend"),
    )


def rankings_from_metrics(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The six user rankings ``(ranking, rank, user_id, username, metric)`` from ``user_activity_metrics``."""
    zero = F.lit(0).cast("decimal(30,10)")
    sc, sp = F.coalesce("sc", zero), F.coalesce("sp", zero)
    registered = F.col("registered")
    parts = [
        ("visits", registered & (F.col("visits_current") > 0), F.col("visits_current"), True),
        ("spend", registered & (F.col("paid_current") > 0), round_money("sc"), True),
        ("visit_growth", F.col("period_rows") > 0, F.col("visits_current") - F.col("visits_previous"), False),
        ("spend_growth", F.col("period_rows") > 0, round_money(sc - sp), False),
        ("new_user_actions", registered & (F.col("cohort_actions") > 0), F.col("cohort_actions"), True),
        ("new_user_spend", registered & (F.col("cohort_paid") > 0), round_money("cohort_spend"), True),
    ]
    out = None
    for name, keep, metric, named in parts:
        ranked = _ranked(
            metrics.where(keep).select("user_id", "username", metric.alias("metric")), "metric", k,
            "user_id", "username", "metric",
        )
        part = ranked.select(
            F.lit(name).alias("ranking"), "rank", "user_id",
            (F.col("username") if named else F.lit(None).cast("string")).alias("username"),
            F.col("metric").cast("double").alias("metric"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# The same result as DuckDB SQL over the raw tables as views, for the tests; default periods -------

def _sql_with_activity(body: str) -> str:
    return ACTIVITY_CTE + body


_CUR = "action_time >= TIMESTAMP '2026-03-16 00:00:00' AND action_time < TIMESTAMP '2026-03-31 00:00:00'"
_PREV = "action_time >= TIMESTAMP '2026-03-01 00:00:00' AND action_time < TIMESTAMP '2026-03-16 00:00:00'"
_MONEY = "CAST(purchase_money AS DECIMAL(30,10))"

_USER_CTES = f""",
awu AS (
  SELECT a.log_id, a.user_id, r.username, r.regist_time, a.action_time, a.action_type, a.purchase_money
  FROM activity a JOIN registrations r USING (user_id)
),
delta AS (
  SELECT user_id,
    count(*) FILTER (WHERE {_CUR} AND action_type = 0) AS visits_current,
    count(*) FILTER (WHERE {_PREV} AND action_type = 0) AS visits_previous,
    coalesce(sum({_MONEY}) FILTER (WHERE {_CUR} AND action_type = 1), 0) AS sc,
    coalesce(sum({_MONEY}) FILTER (WHERE {_PREV} AND action_type = 1), 0) AS sp
  FROM activity WHERE (({_CUR}) OR ({_PREV})) AND action_type IN (0, 1) GROUP BY user_id
),
cohort AS (
  SELECT * FROM awu
  WHERE regist_time >= TIMESTAMP '2026-03-01 00:00:00' AND regist_time < TIMESTAMP '2026-03-16 00:00:00'
    AND action_time >= regist_time AND action_time < CAST(CAST(regist_time AS DATE) + 7 AS TIMESTAMP)
)"""

ACTIVITY_WITH_USERS_SQL = _sql_with_activity(_USER_CTES + "\nSELECT * FROM awu")
TOP_USERS_BY_VISITS_SQL = _sql_with_activity(_USER_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY visit_count DESC, user_id) AS INTEGER) AS rank, user_id, username, visit_count
FROM (SELECT user_id, min(username) AS username, count(*) AS visit_count FROM awu
      WHERE action_type = 0 AND {_CUR} GROUP BY user_id)
QUALIFY rank <= 10""")
TOP_USERS_BY_SPEND_SQL = _sql_with_activity(_USER_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank, user_id, username, spend
FROM (SELECT user_id, min(username) AS username, CAST(round(sum({_MONEY}), 2) AS DOUBLE) AS spend FROM awu
      WHERE action_type = 1 AND purchase_money IS NOT NULL AND {_CUR} GROUP BY user_id)
QUALIFY rank <= 10""")
PERIOD_DELTA_SQL = _sql_with_activity(_USER_CTES + """
SELECT user_id, visits_current, visits_previous, visits_current - visits_previous AS visit_growth,
  CAST(round(sc, 2) AS DOUBLE) AS spend_current, CAST(round(sp, 2) AS DOUBLE) AS spend_previous,
  CAST(round(sc - sp, 2) AS DOUBLE) AS spend_growth
FROM delta""")
TOP_VISIT_GROWTH_SQL = _sql_with_activity(_USER_CTES + """
SELECT CAST(row_number() OVER (ORDER BY visits_current - visits_previous DESC, user_id) AS INTEGER) AS rank, user_id,
  visits_current - visits_previous AS visit_growth
FROM delta QUALIFY rank <= 10""")
TOP_SPEND_GROWTH_SQL = _sql_with_activity(_USER_CTES + """
SELECT CAST(row_number() OVER (ORDER BY round(sc - sp, 2) DESC, user_id) AS INTEGER) AS rank, user_id,
  CAST(round(sc - sp, 2) AS DOUBLE) AS spend_growth
FROM delta QUALIFY rank <= 10""")
COHORT_FIRST_WEEK_ACTIONS_SQL = _sql_with_activity(_USER_CTES + "\nSELECT * FROM cohort")
TOP_NEW_USERS_BY_ACTIONS_SQL = _sql_with_activity(_USER_CTES + """
SELECT CAST(row_number() OVER (ORDER BY action_count DESC, user_id) AS INTEGER) AS rank, user_id, username, action_count
FROM (SELECT user_id, min(username) AS username, count(*) AS action_count FROM cohort GROUP BY user_id)
QUALIFY rank <= 10""")
TOP_NEW_USERS_BY_SPEND_SQL = _sql_with_activity(_USER_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank, user_id, username, spend
FROM (SELECT user_id, min(username) AS username, CAST(round(sum({_MONEY}), 2) AS DOUBLE) AS spend FROM cohort
      WHERE action_type = 1 AND purchase_money IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 10""")
COHORT_FIRST_WEEK_SUMMARY_SQL = _sql_with_activity(_USER_CTES + f""",
reg AS (
  SELECT CAST(regist_time AS DATE) AS regist_day, count(*) AS registered_users FROM registrations
  WHERE regist_time >= TIMESTAMP '2026-03-01 00:00:00' AND regist_time < TIMESTAMP '2026-03-16 00:00:00' GROUP BY 1
),
per_user AS (
  SELECT user_id, CAST(min(regist_time) AS DATE) AS regist_day, max(CASE WHEN action_type = 1 THEN 1 ELSE 0 END) AS bought,
    sum({_MONEY}) FILTER (WHERE action_type = 1) AS spend
  FROM cohort GROUP BY user_id
),
act AS (SELECT regist_day, count(*) AS active_users, sum(bought) AS buying_users, sum(spend) AS spend FROM per_user GROUP BY 1)
SELECT r.regist_day, r.registered_users, coalesce(a.active_users, 0) AS active_users,
  CAST(coalesce(a.buying_users, 0) AS BIGINT) AS buying_users,
  coalesce(CAST(round(a.spend, 2) AS DOUBLE), 0.0) AS first_week_spend
FROM reg r LEFT JOIN act a USING (regist_day)""")
