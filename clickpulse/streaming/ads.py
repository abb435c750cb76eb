"""Advertising clicks counted as they arrive, and the users who click too often.

Both jobs drop copies by ``click_id`` first and keep plain counts as state.
Counts only grow, so neither the order of arrival nor the split into batches
changes the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.ads import type_ad_clicks
from clickpulse.streaming.changes import FOLD_EVERY, latest_per_key, read_changes
from clickpulse.streaming.state import change_sink

CLICK_LIMIT = 100


def _counted(raw: DataFrame, *keys: str) -> DataFrame:
    """Streaming click counts per ``keys`` and day."""
    clicks = type_ad_clicks(raw.dropDuplicates(["click_id"]))
    return clicks.groupBy(*keys, F.col("click_time").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("click_count"))


# blacklist ---------------------------------------------------------------------

BLACKLIST_SCHEMA = "user_id long, first_day date, most_clicks long"


def _per_user(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.min("first_day").alias("first_day"), F.max("most_clicks").alias("most_clicks"))


def start_ad_click_blacklist(raw: DataFrame, path: str, checkpoint: str, limit: int = CLICK_LIMIT,
                             fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep a table of the users who clicked one advertisement at least ``limit`` times in a day."""
    counts = _counted(raw.where(F.col("user_id").isNotNull()), "user_id", "ad_id")
    over = counts.where(F.col("click_count") >= limit).select(
        "user_id", F.col("day").alias("first_day"), F.col("click_count").alias("most_clicks"))
    return change_sink(over, path, checkpoint, BLACKLIST_SCHEMA, _per_user, fold_every)


def current_ad_click_blacklist(spark: SparkSession, path: str) -> DataFrame:
    """One row per blacklisted user: the first day over the limit and the most clicks in one day."""
    return _per_user(read_changes(spark, path, BLACKLIST_SCHEMA))


# counts per place ----------------------------------------------------------------

PLACE_KEYS = ["day", "area", "city", "ad_id", "user_id"]
PLACE_SCHEMA = "day date, area string, city string, ad_id long, user_id long, click_count long"


def start_ad_click_counts(raw: DataFrame, path: str, checkpoint: str, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep click counts per day, place, advertisement and user."""
    counts = _counted(raw, "area", "city", "ad_id", "user_id").select(*PLACE_KEYS, "click_count")
    return change_sink(counts, path, checkpoint, PLACE_SCHEMA,
                       lambda changes: latest_per_key(changes, PLACE_KEYS), fold_every)


def current_ad_click_counts(spark: SparkSession, path: str, limit: int = CLICK_LIMIT) -> DataFrame:
    """Clicks per day, area, city and advertisement, those of blacklisted users counted apart.

    A user is blacklisted as in ``current_ad_click_blacklist``, for all days:
    ``click_count`` has the clicks of everybody else, anonymous users included.
    """
    counts = latest_per_key(read_changes(spark, path, PLACE_SCHEMA), PLACE_KEYS)
    blocked = counts.where(F.col("user_id").isNotNull()).groupBy("user_id", "ad_id", "day").agg(
        F.sum("click_count").alias("n")).where(F.col("n") >= limit).select("user_id", F.lit(True).alias("blocked"))
    marked = counts.join(blocked.distinct(), "user_id", "left")
    is_blocked = F.col("blocked").isNotNull()
    return marked.groupBy("day", "area", "city", "ad_id").agg(
        F.coalesce(F.sum(F.when(~is_blocked, F.col("click_count"))), F.lit(0)).alias("click_count"),
        F.coalesce(F.sum(F.when(is_blocked, F.col("click_count"))), F.lit(0)).alias("blocked_click_count"))
