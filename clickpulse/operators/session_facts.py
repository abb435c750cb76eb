"""The typed log as a catalog table organised by session, and one wide row per session built from it.

Session jobs on the raw log move it twice: once to drop copies, once to gather
sessions. Here it is moved once, when it is stored. Copies of a row share their
session, so they are dropped where sessions are gathered, and the table's
buckets keep the sessions together: whatever groups it by session, or joins it
with another table bucketed the same way, starts without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ingest import ACTIONS_CTE, type_actions


def save_by_session(rows: DataFrame, table: str, path: str, buckets: int) -> None:
    """Store ``rows``, already dealt by ``session_id`` over ``buckets`` partitions, as catalog table ``table``.

    Each partition holds exactly one bucket, so it writes one sorted file. A
    rerun replaces the table and its files under ``path``.
    """
    writer = rows.write.bucketBy(buckets, "session_id").sortBy("session_id").mode("overwrite")
    # The filter lets a look-up of a few sessions skip files and row groups within its buckets.
    writer = writer.option("parquet.bloom.filter.enabled#session_id", "true")
    writer.option("path", path).format("parquet").saveAsTable(table)


def store_actions_by_session(raw: DataFrame, table: str, path: str, buckets: int | None = None) -> None:
    """Type the raw log, drop copies and store it organised by session, in one shuffle.

    Actions without a session belong to none and are left out; the log stored
    by day has them. ``buckets`` follows the number of shuffle partitions
    unless given.
    """
    buckets = buckets or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = raw.where(F.col("session_id").isNotNull()).repartition(buckets, "session_id")
    save_by_session(type_actions(dealt.dropDuplicates(["session_id", "action_seq"])), table, path, buckets)


def actions_of_sessions(stored: DataFrame, session_ids: list[str]) -> DataFrame:
    """All actions of some sessions from a log stored by session: only the buckets that hold them are read."""
    return stored.where(F.col("session_id").isin(session_ids))


def session_facts(actions: DataFrame) -> DataFrame:
    """One row per session: its summary, entry and exit page, and how many actions of each kind it has.

    Entry and exit are the pages of the first and last action with a page and a
    time, by time and then by ``action_seq``; null if there is none.
    ``page_count`` counts different pages, timed or not.
    """
    paged = F.col("page_id").isNotNull() & F.col("action_time").isNotNull()
    view = F.when(paged, F.struct("action_time", "action_seq", "page_id"))
    counts = {"search_count": "search_keyword", "click_count": "click_product_id", "order_count": "order_product_ids", "pay_count": "pay_product_ids"}
    start, end = F.min("action_time"), F.max("action_time")
    return actions.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        start.alias("start_time"),
        F.timestamp_diff("SECOND", start, end).cast("long").alias("visit_length"),
        F.count("*").alias("step_length"),
        F.min(view)["page_id"].alias("entry_page"),
        F.max(view)["page_id"].alias("exit_page"),
        # Pages are few, so a session's set of them stays small however long it is.
        F.size(F.collect_set("page_id")).cast("long").alias("page_count"),
        *[F.count(column).alias(name) for name, column in counts.items()],
    )


def build_session_facts(spark: SparkSession, actions_table: str, facts_table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Build the session rows from catalog table ``actions_table`` and store them as ``facts_table``, bucketed alike."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    save_by_session(session_facts(spark.table(actions_table)), facts_table, path, buckets)
    return spark.table(facts_table)


# The same result as DuckDB SQL over the raw tables as views, for the tests.
SESSION_FACTS_SQL = ACTIONS_CTE + """
SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
  CAST(date_diff('second', min(action_time), max(action_time)) AS BIGINT) AS visit_length,
  count(*) AS step_length,
  first(page_id ORDER BY action_time, action_seq) FILTER (WHERE page_id IS NOT NULL AND action_time IS NOT NULL) AS entry_page,
  first(page_id ORDER BY action_time DESC, action_seq DESC) FILTER (WHERE page_id IS NOT NULL AND action_time IS NOT NULL) AS exit_page,
  count(DISTINCT page_id) AS page_count,
  count(search_keyword) AS search_count, count(click_product_id) AS click_count,
  count(order_product_ids) AS order_count, count(pay_product_ids) AS pay_count
FROM actions WHERE session_id IS NOT NULL GROUP BY session_id"""
