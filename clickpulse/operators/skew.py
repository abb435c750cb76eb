"""Joins and counts that stay balanced when one key holds a large share of rows.

* ``broadcast_join`` copies a dimension to every task in slices of bounded size.
* ``salted_join`` spreads every key over ``salts`` tasks: each fact row gets
  a salt from a hash of its own row key, each dimension row is copied once
  per salt.
* ``hot_keys`` counts the heavy keys.
* ``skew_split_join`` salts only the hot keys and joins the rest plainly, in one join.
* ``salted_count`` counts in two stages: per ``(key, salt)``, then per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.labels import salt_of

# Rows of a dimension that are copied to every task at once.
BROADCAST_ROWS = 1_000_000


def broadcast_join(fact: DataFrame, dim: DataFrame, key: str, slice_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Inner join that leaves ``fact`` where it is, whatever the size of ``dim``.

    The dimension is copied to every task in slices of about ``slice_rows``
    rows, cut by a hash of the key, so what a task holds does not grow with the
    table. Every fact row finds its match in one slice; a further slice costs
    one more pass over ``fact``.
    """
    slices = max(1, -(-dim.count() // slice_rows))
    part = F.pmod(F.xxhash64(F.col(key)), F.lit(slices))
    joined = [
        fact.where(part == i).join(F.broadcast(dim.where(part == i)), key, "inner") if slices > 1
        else fact.join(F.broadcast(dim), key, "inner")
        for i in range(slices)
    ]
    return reduce(DataFrame.unionByName, joined)


def salted_join(
    fact: DataFrame, dim: DataFrame, key: str, row_key: str, salts: int = 100, how: str = "inner"
) -> DataFrame:
    """Join (inner or left) on ``key`` with every key spread over ``salts`` tasks.

    Each dimension row appears exactly once under each salt, so every fact
    row meets its match exactly once whatever salt its row key hashes to. The
    copies are always shuffled: Spark estimates their size by the dimension's
    file, and would gather ``salts`` times as much to broadcast it.
    """
    salted_fact = fact.withColumn("_salt", salt_of(row_key, salts))
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(copies.hint("merge"), [key, "_salt"], how).drop("_salt")


def hot_keys(df: DataFrame, key: str, threshold: float = 0.05) -> DataFrame:
    """Keys that hold at least ``threshold`` of the rows with a key, and their exact share.

    Rows are counted per key before they are shuffled. At most
    ``1 / threshold`` keys can qualify, which bounds the result's size.
    """
    # One row per key, kept for the total and for the hot keys: the rows themselves are read once.
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("n")).first()[0] or 0
        rows = [(r[key], r["n"] / total) for r in counts.where(F.col("n") >= F.lit(threshold * total)).collect()]
    finally:
        counts.unpersist()
    return df.sparkSession.createDataFrame(rows, f"{key} {df.schema[key].dataType.simpleString()}, share double")


def skew_split_join(
    fact: DataFrame, dim: DataFrame, key: str, row_key: str, hot: DataFrame, salts: int = 100
) -> DataFrame:
    """Inner join on ``key`` that salts the hot keys only, in a single join.

    ``hot`` lists a few keys (a hot-key estimate), so it is broadcast to flag
    both sides. A hot key's fact rows get a salt from their row key and its
    dimension row is copied once per salt; every other key keeps salt 0 and
    one copy, so it is joined plainly. A hot key absent from ``dim`` simply
    matches nothing, and no row is lost or repeated whichever keys are hot.
    """
    flags = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    salted_fact = fact.join(flags, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), salt_of(row_key, salts)).otherwise(F.lit(0))
    ).drop("_hot")
    all_salts = F.sequence(F.lit(0), F.lit(salts - 1))
    copies = dim.join(flags, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), all_salts).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    return salted_fact.join(copies, [key, "_salt"], "inner").drop("_salt")


def salted_count(df: DataFrame, key: str, row_key: str, salts: int = 10, name: str = "count") -> DataFrame:
    """Rows per non-null ``key``, counted per ``(key, salt)`` first and then per key."""
    first = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, salt_of(row_key, salts).alias("_salt"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return first.groupBy(key).agg(F.sum("_n").cast("long").alias(name))
