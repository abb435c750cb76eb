"""Category rankings: clicks, orders and payments per category, leaders and their sessions.

Order and payment lists are exploded into one row per id, so counting is a
plain grouped count with map-side combining; a hot category never gathers
its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.numbers import half_up_ratio
from clickpulse.operators.ingest import ACTIONS_CTE


def _kinds(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per (category, kind) occurrence: ``click``, each order id, each pay id."""
    empty = F.array().cast("array<bigint>")
    tagged = F.concat(
        F.when(F.col("click_category_id").isNotNull(),
               F.array(F.struct(F.col("click_category_id").alias("c"), F.lit(0).alias("k"))))
        .otherwise(F.array().cast("array<struct<c:bigint,k:int>>")),
        F.transform(F.coalesce("order_category_ids", empty), lambda c: F.struct(c.alias("c"), F.lit(1).alias("k"))),
        F.transform(F.coalesce("pay_category_ids", empty), lambda c: F.struct(c.alias("c"), F.lit(2).alias("k"))),
    )
    return actions.select(*keep, F.explode(tagged).alias("t")).select(
        *keep, F.col("t.c").alias("category_id"), F.col("t.k").alias("kind")
    ).where(F.col("category_id").isNotNull())


def touched_categories(actions: DataFrame) -> DataFrame:
    """Distinct categories that were clicked, ordered or paid for."""
    return _kinds(actions).select("category_id").distinct()


def category_click_counts(actions: DataFrame) -> DataFrame:
    """Actions per non-null ``click_category_id``."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def explode_id_lists(actions: DataFrame, column: str) -> DataFrame:
    """One row per id of a list column; a repeated id gives a row each time."""
    return actions.select(F.explode(column).alias("category_id")).where(F.col("category_id").isNotNull())


def category_order_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of each category in order lists."""
    return explode_id_lists(actions, "order_category_ids").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("order_count")
    )


def category_pay_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of each category in payment lists."""
    return explode_id_lists(actions, "pay_category_ids").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("pay_count")
    )


def category_metrics(actions: DataFrame, *keys: str) -> DataFrame:
    """Click, order and payment counts of every touched category, 0 where missing.

    One pass and one shuffle: the same rows as three outer joins of the
    separate counts, without the joins. ``keys`` adds grouping columns (a day, say).
    """
    return _kinds(actions, *keys).groupBy(*keys, "category_id").agg(
        F.count_if(F.col("kind") == 0).cast("long").alias("click_count"),
        F.count_if(F.col("kind") == 1).cast("long").alias("order_count"),
        F.count_if(F.col("kind") == 2).cast("long").alias("pay_count"),
    )


def category_conversion_rates(metrics: DataFrame) -> DataFrame:
    """Category metrics with ``order_rate`` = orders / clicks and ``pay_rate`` = payments / orders."""
    return metrics.select(
        "category_id", "click_count", "order_count", "pay_count",
        half_up_ratio("order_count", "click_count").alias("order_rate"),
        half_up_ratio("pay_count", "order_count").alias("pay_rate"),
    )


def top_categories(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading categories by clicks, orders, payments (descending), then id.

    Planned as a take-ordered: each task keeps its own ``k`` best rows.
    """
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]
    best = metrics.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category_id", "click_count", "order_count", "pay_count",
    )


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per ``(category_id, session_id)``."""
    return (
        actions.where(F.col("click_category_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_sessions_per_category(actions: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """For each given category, its ``k`` sessions with most clicks, ties by smaller session id.

    ``categories`` holds at most a top-k of ids, so it is broadcast; the
    per-category limit runs partially in every task before the shuffle.
    """
    chosen = F.broadcast(categories.select("category_id").distinct())
    clicks = (
        actions.where(F.col("click_category_id").isNotNull() & F.col("session_id").isNotNull())
        .join(chosen.withColumnRenamed("category_id", "click_category_id"), "click_category_id", "left_semi")
    )
    counts = category_session_clicks(clicks)
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("category_id", "rank", "session_id", "click_count")


def order_pay_id_lines(actions: DataFrame) -> DataFrame:
    """One row per list position of each order and payment: category and product side by side.

    When the two lists differ in length the missing side is null.
    """
    empty = F.array().cast("array<bigint>")

    def lines(kind: str, cats: str, prods: str) -> F.Column:
        zipped = F.arrays_zip(F.coalesce(cats, empty).alias("c"), F.coalesce(prods, empty).alias("p"))
        return F.transform(zipped, lambda z, i: F.struct(
            F.lit(kind).alias("kind"), (i + 1).cast("int").alias("position"), z["c"].alias("category_id"), z["p"].alias("product_id")))

    both = F.concat(lines("order", "order_category_ids", "order_product_ids"), lines("pay", "pay_category_ids", "pay_product_ids"))
    return actions.select("action_seq", "session_id", F.explode(both).alias("x")).select(
        "action_seq", "x.kind", "x.position", "session_id", "x.category_id", "x.product_id"
    )


# The same result as DuckDB SQL over the raw tables as views, for the tests -------------------------

def _sql_with_actions(body: str) -> str:
    return ACTIONS_CTE + body


_KINDS = """,
kinds AS (
  SELECT click_category_id AS category_id, 0 AS kind FROM actions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(order_category_ids), 1 FROM actions
  UNION ALL SELECT unnest(pay_category_ids), 2 FROM actions
),
metrics AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 0) AS click_count,
    count(*) FILTER (WHERE kind = 1) AS order_count, count(*) FILTER (WHERE kind = 2) AS pay_count
  FROM kinds WHERE category_id IS NOT NULL GROUP BY category_id
),
top_cats AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank, *
  FROM metrics QUALIFY rank <= 10
)"""

TOUCHED_CATEGORIES_SQL = _sql_with_actions(_KINDS + "\nSELECT DISTINCT category_id FROM kinds WHERE category_id IS NOT NULL")
CATEGORY_CLICK_COUNTS_SQL = _sql_with_actions("""
SELECT click_category_id AS category_id, count(*) AS click_count FROM actions
WHERE click_category_id IS NOT NULL GROUP BY 1""")
CATEGORY_ORDER_COUNTS_SQL = _sql_with_actions("""
SELECT category_id, count(*) AS order_count FROM (SELECT unnest(order_category_ids) AS category_id FROM actions)
WHERE category_id IS NOT NULL GROUP BY 1""")
CATEGORY_PAY_COUNTS_SQL = _sql_with_actions("""
SELECT category_id, count(*) AS pay_count FROM (SELECT unnest(pay_category_ids) AS category_id FROM actions)
WHERE category_id IS NOT NULL GROUP BY 1""")
CATEGORY_METRICS_SQL = _sql_with_actions(_KINDS + "\nSELECT * FROM metrics")
CATEGORY_CONVERSION_RATES_SQL = _sql_with_actions(_KINDS + """
SELECT *,
  CASE WHEN click_count > 0 THEN CAST((200 * order_count + click_count) // (2 * click_count) AS DOUBLE) / 100 END AS order_rate,
  CASE WHEN order_count > 0 THEN CAST((200 * pay_count + order_count) // (2 * order_count) AS DOUBLE) / 100 END AS pay_rate
FROM metrics""")
TOP_CATEGORIES_SQL = _sql_with_actions(_KINDS + "\nSELECT * FROM top_cats")
CATEGORY_SESSION_CLICKS_SQL = _sql_with_actions("""
SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM actions
WHERE click_category_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2""")
TOP_SESSIONS_PER_CATEGORY_SQL = _sql_with_actions(_KINDS + """,
csc AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM actions
  WHERE click_category_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2
)
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rank,
  session_id, click_count
FROM csc WHERE category_id IN (SELECT category_id FROM top_cats) QUALIFY rank <= 10""")
ORDER_PAY_ID_LINES_SQL = _sql_with_actions("""
, lines AS (
  SELECT action_seq, 'order' AS kind, session_id, coalesce(order_category_ids, []) AS c, coalesce(order_product_ids, []) AS p
  FROM actions WHERE order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL
  UNION ALL
  SELECT action_seq, 'pay', session_id, coalesce(pay_category_ids, []), coalesce(pay_product_ids, [])
  FROM actions WHERE pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL
)
SELECT action_seq, kind, CAST(i AS INTEGER) AS position, session_id, c[i] AS category_id, p[i] AS product_id
FROM lines, range(1, greatest(len(c), len(p)) + 1) AS r(i)""")
