"""Approximate answers in one pass with bounded memory per task.

* quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna summaries that
  merge across tasks), with rank error ``1 / accuracy`` of the count;
* distinct counts: Spark's HyperLogLog++ ``approx_count_distinct``;
* heavy hitters: a Misra-Gries summary of ``capacity`` counters per task
  (``mapInPandas``), merged by summing. Each estimate undercounts by at most
  ``N / (capacity + 1)`` where ``N`` is the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def session_duration_quantiles(sessions: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``visit_length``; each value is one of the input's."""
    qs = [float(q) for q in quantiles]
    values = sessions.where(F.col("visit_length").isNotNull()).agg(
        F.percentile_approx("visit_length", qs, accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("visit_length"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.visit_length").cast("long").alias("visit_length")
    ).where(F.col("visit_length").isNotNull())


def approx_distinct(df: DataFrame, keys: list[str], column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``column`` values per group (relative standard error ``rsd``)."""
    return df.where(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).cast("long").alias(name)
    )


def heavy_hitters(df: DataFrame, column: str, capacity: int = 4096) -> DataFrame:
    """Misra-Gries counters of ``column`` per task, merged by key: ``(value, estimate)``.

    Memory per task is bounded by ``capacity`` counters plus one Arrow batch.
    """
    # defined here so that they are shipped to the workers with the plan
    def merge(values: np.ndarray, counts: dict) -> dict:
        uniq, freq = np.unique(values, return_counts=True)
        for v, n in zip(uniq.tolist(), freq.tolist()):
            counts[v] = counts.get(v, 0) + n
        if len(counts) > capacity:
            # subtract the (capacity+1)-th largest counter from all and keep the positive ones
            cut = np.partition(np.fromiter(counts.values(), dtype=np.int64), -(capacity + 1))[-(capacity + 1)]
            counts = {k: c - cut for k, c in counts.items() if c > cut}
        return counts

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for batch in batches:
            values = batch[column].dropna().to_numpy(dtype=np.int64)
            if len(values):
                counts = merge(values, counts)
        yield pd.DataFrame({column: list(counts.keys()), "estimate": list(counts.values())},
                           columns=[column, "estimate"]).astype({column: "int64", "estimate": "int64"})

    partial = df.select(column).where(F.col(column).isNotNull()).mapInPandas(
        summarize, f"{column} bigint, estimate bigint"
    )
    return partial.groupBy(column).agg(F.sum("estimate").cast("long").alias("estimate"))


def top_products_approx(actions: DataFrame, k: int = 20, capacity: int = 4096) -> DataFrame:
    """The ``k`` most clicked products by heavy-hitter estimate, ties by smaller id."""
    est = heavy_hitters(actions.select(F.col("click_product_id").alias("product_id")), "product_id", capacity)
    order = [F.desc("estimate"), F.asc("product_id")]
    best = est.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", F.col("estimate").alias("click_count"),
    )
