"""Advertising clicks: typing them, and crediting purchases to the advertisement clicked before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.numbers import MONEY_TYPE, money, round_money
from clickpulse.functions.parsing import parse_time, time_text
from clickpulse.operators.ingest import ACTIVITY_CTE, sql_parse_time

CLICK_TYPE = "struct<click_time:timestamp_ntz,click_id:bigint,ad_id:bigint>"


def type_ad_clicks(raw: DataFrame) -> DataFrame:
    """Clicks with a valid time and an advertisement; area and city without edge blanks and in one case.

    Copies stay: the caller removes them by ``click_id``.
    """
    def place(name: str):
        text = F.initcap(F.trim(name))
        return F.when(text != "", text).alias(name)

    return raw.where(F.col("ad_id").isNotNull()).select(
        "click_id", parse_time("click_time").alias("click_time"), "user_id", "ad_id", place("area"), place("city"),
    ).where(F.col("click_time").isNotNull())


def ad_clicks(raw: DataFrame) -> DataFrame:
    """Typed clicks, one row per ``click_id``."""
    return type_ad_clicks(raw.repartition("click_id").dropDuplicates(["click_id"]))


def ad_purchase_attribution(clicks: DataFrame, purchases: DataFrame, days: int = 7) -> DataFrame:
    """Clicks, credited purchases, their buyers and revenue of each clicked advertisement.

    A purchase belongs to its user's latest click of the ``days`` before it
    (the largest ``click_id`` within one second), or to none.

    A user's events are ordered an hour at a time, so a very active user is
    spread over many tasks. A small table with one row per user and hour
    carries the last click over to later hours.
    """
    click = F.struct("click_time", "click_id", "ad_id")
    events = clicks.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("click_time").alias("t"), click.alias("click"), F.lit(None).cast(MONEY_TYPE).alias("amount"),
        F.lit(True).alias("is_click"),
    ).unionByName(purchases.where(F.col("action_time").isNotNull()).select(
        "user_id", F.col("action_time").alias("t"), F.lit(None).cast(CLICK_TYPE).alias("click"),
        money("purchase_money").alias("amount"), F.lit(False).alias("is_click"),
    )).withColumn("hour", F.substring(time_text("t"), 1, 13))

    # the frame ends with the current second, so it holds every click of that second
    in_hour = F.max("click").over(Window.partitionBy("user_id", "hour").orderBy("t"))
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy("user_id", "hour").agg(F.max("click").alias("last")).select(
        "user_id", "hour", F.max("last").over(before).alias("earlier"))
    latest = events.withColumn("in_hour", in_hour).join(earlier, ["user_id", "hour"]).withColumn(
        "latest", F.coalesce("in_hour", "earlier"))
    recent = F.col("t") <= F.col("latest.click_time") + F.make_dt_interval(days=F.lit(days))
    credited = latest.select(
        F.when(F.col("is_click"), F.col("click.ad_id")).when(recent, F.col("latest.ad_id")).alias("ad_id"),
        "user_id", "is_click", "amount",
    ).where(F.col("ad_id").isNotNull())

    per_user = credited.groupBy("ad_id", "user_id").agg(
        F.count_if("is_click").alias("clicks"), F.count_if(~F.col("is_click")).alias("purchases"),
        F.sum("amount").alias("spent"))
    return per_user.groupBy("ad_id").agg(
        F.sum("clicks").alias("click_count"), F.sum("purchases").alias("purchase_count"),
        F.count_if(F.col("purchases") > 0).alias("buyer_count"),
        F.coalesce(round_money(F.sum("spent")), F.lit(0.0)).alias("revenue"))


# The same results as DuckDB SQL over the raw tables as views, for the tests.
AD_CLICKS_CTE = f"""
clicks AS (
  SELECT click_id, {sql_parse_time('click_time')} AS click_time, user_id, ad_id, area, city
  FROM (SELECT DISTINCT ON (click_id) * FROM ad_click_log)
  WHERE ad_id IS NOT NULL AND {sql_parse_time('click_time')} IS NOT NULL
)"""

AD_PURCHASE_ATTRIBUTION_SQL = ACTIVITY_CTE + "," + AD_CLICKS_CTE + """,
purchases AS (
  SELECT p.log_id, p.user_id, p.purchase_money,
    (SELECT arg_max(c.ad_id, (c.click_time, c.click_id)) FROM clicks c
     WHERE c.user_id = p.user_id AND c.click_time <= p.action_time
       AND p.action_time <= c.click_time + INTERVAL 168 HOUR) AS ad_id
  FROM activity p WHERE p.action_type = 1 AND p.action_time IS NOT NULL
),
credited AS (
  SELECT ad_id, count(*) AS purchase_count, count(DISTINCT user_id) AS buyer_count,
    sum(CAST(purchase_money AS DECIMAL(30, 10))) AS revenue
  FROM purchases GROUP BY ad_id
)
SELECT c.ad_id, c.click_count, coalesce(purchase_count, 0) AS purchase_count, coalesce(buyer_count, 0) AS buyer_count,
  coalesce(CAST(round(revenue, 2) AS DOUBLE), 0) AS revenue
FROM (SELECT ad_id, count(*) AS click_count FROM clicks WHERE user_id IS NOT NULL GROUP BY ad_id) c
LEFT JOIN credited USING (ad_id)"""

AD_CLICK_BLACKLIST_SQL = "WITH " + AD_CLICKS_CTE + """
SELECT user_id, min(day) AS first_day, max(n) AS most_clicks
FROM (SELECT user_id, ad_id, CAST(click_time AS DATE) AS day, count(*) AS n FROM clicks
      WHERE user_id IS NOT NULL GROUP BY 1, 2, 3)
WHERE n >= 100 GROUP BY user_id"""
