"""What sessions pay for together, and what users order but never pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.numbers import half_up_ratio
from clickpulse.operators.ingest import ACTIONS_CTE


def baskets(actions: DataFrame) -> DataFrame:
    """Distinct ``(session_id, product_id)`` of all payments; actions without a session have no basket."""
    return (
        actions.where(F.col("session_id").isNotNull() & F.col("pay_product_ids").isNotNull())
        .select("session_id", F.explode(F.array_distinct("pay_product_ids")).alias("product_id"))
        .distinct()
    )


def products_bought_together(actions: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that share most baskets with it, ties by smaller id.

    ``share`` is the part of the product's baskets that also hold the
    companion. A pair is counted once, from its smaller id, and turned round
    after the count, so only half of the pairs are ever joined and shuffled.
    """
    items = baskets(actions)
    smaller, larger = items.alias("s"), items.alias("l")
    pairs = (
        smaller.join(larger, (F.col("s.session_id") == F.col("l.session_id"))
                     & (F.col("s.product_id") < F.col("l.product_id")))
        .groupBy(F.col("s.product_id").alias("a"), F.col("l.product_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("basket_count"))
    )
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))
    seen_from_each = pairs.select(F.inline(both), "basket_count")
    w = Window.partitionBy("product_id").orderBy(F.desc("basket_count"), F.asc("companion_id"))
    best = seen_from_each.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    totals = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    return best.join(totals, "product_id").select(
        "product_id", "rank", "companion_id", "basket_count", half_up_ratio("basket_count", "baskets").alias("share"))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per user and product, the orders that no payment of the same or a later action settles.

    One pass over the log: orders and payments become rows of one table, and
    the last payment is looked up and the rest counted under the same
    partitioning by user and product.
    """
    def items(column: str, is_payment: bool):
        ids = F.array_distinct(F.coalesce(column, F.array().cast("array<bigint>")))
        return F.transform(ids, lambda p: F.struct(p.alias("product_id"), F.lit(is_payment).alias("is_payment")))

    lines = actions.where(F.col("user_id").isNotNull() & F.col("action_time").isNotNull()).select(
        "user_id", F.struct("action_time", "action_seq").alias("step"),
        F.inline(F.concat(items("order_product_ids", False), items("pay_product_ids", True))))
    last_payment = F.max(F.when(F.col("is_payment"), F.col("step"))).over(Window.partitionBy("user_id", "product_id"))
    unsettled = lines.withColumn("last_payment", last_payment).where(
        ~F.col("is_payment") & (F.col("last_payment").isNull() | (F.col("step") > F.col("last_payment"))))
    return unsettled.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("step.action_time").alias("first_order_time"),
        F.max("step.action_time").alias("last_order_time"),
    )


# The same results as DuckDB SQL over the raw tables as views, for the tests.
PRODUCTS_BOUGHT_TOGETHER_SQL = ACTIONS_CTE + """,
items AS (
  SELECT DISTINCT session_id, unnest(pay_product_ids) AS product_id FROM actions WHERE session_id IS NOT NULL
),
totals AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS basket_count
  FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY basket_count DESC, companion_id) AS rank FROM pairs
)
SELECT product_id, rank, companion_id, basket_count, ((basket_count * 200 + baskets) // (2 * baskets)) / 100.0 AS share
FROM ranked JOIN totals USING (product_id) WHERE rank <= 5"""

UNPAID_ORDERS_SQL = ACTIONS_CTE + """,
timed AS (SELECT * FROM actions WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
ordered AS (
  SELECT DISTINCT user_id, action_time, action_seq, unnest(order_product_ids) AS product_id FROM timed
),
paid AS (SELECT DISTINCT user_id, action_time, action_seq, unnest(pay_product_ids) AS product_id FROM timed)
SELECT user_id, product_id, count(*) AS order_count, min(action_time) AS first_order_time,
  max(action_time) AS last_order_time
FROM ordered o
WHERE NOT EXISTS (
  SELECT 1 FROM paid p WHERE p.user_id = o.user_id AND p.product_id = o.product_id
    AND (p.action_time > o.action_time OR (p.action_time = o.action_time AND p.action_seq >= o.action_seq)))
GROUP BY user_id, product_id"""
