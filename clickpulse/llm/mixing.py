"""Mixing sources to target weights under a token budget.

A source's weight is its share of all tokens raised to an exponent, normalised:
1 keeps the shares, 0 makes all sources equal. The exponent is found by
bisection: either the flattest mix that repeats no source more often than
allowed, or the mix with a given entropy.

The weights become whole passes over a source and a part of one more. Each
pass is a permutation of its own, by hash, and the last one ends where the
source's budget does. To find that place, the permutation is cut into blocks
of about a thousand documents, whose token sums show the block in which the
budget ends; only that block is ordered. A document that is too long for what is
left of the budget is skipped, and the search goes on behind it. So a source of
any size is spread over all tasks, and texts are not shuffled. All steps are
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

BLOCK_DOCS = 1000
HALVINGS = 50


def count_tokens(text: str = "text") -> Column:
    """Number of words between white space; 0 for null texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _source_key() -> Column:
    """The source as a join key: a missing source is one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _place(passage: Column) -> Column:
    """A document's place in one pass over its source, from 0 to 1."""
    return F.xxhash64(F.col("identity"), passage) / F.lit(2.0**64) + 0.5


def _weights(tokens: Column, exponent: Column) -> Column:
    """Each source's weight under ``exponent``."""
    powers = F.transform(tokens, lambda t: F.pow(t / F.array_max(tokens), exponent))
    total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    return F.transform(powers, lambda p: p / total)


def mixing_plan(sizes: DataFrame, budget: float, repetitions: float, entropy: float | None = None) -> DataFrame:
    """Exponent, weight and token quota of each source.

    ``sizes`` has ``key``, ``tokens`` and ``docs`` of every source with at
    least one token; the quotas add up to ``budget`` times all tokens. With
    ``entropy``, a share of the greatest possible one, the exponent (0 to 16)
    meets it. Otherwise it is the least from 0 to 1 at which no source is read more
    than ``repetitions`` times; if none is, it stays 1. There is one row per
    source, so that the bisection runs over one array.
    """
    one = sizes.agg(F.sort_array(F.collect_list(F.struct("key", F.col("tokens").cast("double").alias("tokens"), "docs"))).alias("s"))
    one = one.where(F.size("s") > 0).withColumn("tokens", F.col("s.tokens"))
    one = one.withColumn("all", F.aggregate("tokens", F.lit(0.0), lambda a, x: a + x))

    def fits(exponent: Column) -> Column:
        weights = _weights(F.col("tokens"), exponent)
        if entropy is None:
            passes = F.zip_with(weights, "tokens", lambda w, t: w * budget * F.col("all") / t)
            return F.array_max(passes) <= repetitions
        spread = F.aggregate(weights, F.lit(0.0), lambda a, w: a - F.when(w > 0, w * F.ln(w)).otherwise(0.0))
        return spread <= entropy * F.ln(F.size("tokens"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0 if entropy is None else 16.0).alias("high"))

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        good = fits(middle)
        return F.struct(
            F.when(good, range_["low"]).otherwise(middle).alias("low"), F.when(good, middle).otherwise(range_["high"]).alias("high")
        )

    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve)["high"]
    one = one.withColumn("exponent", found).withColumn("weight", _weights(F.col("tokens"), F.col("exponent")))
    rows = one.select("exponent", "all", F.explode(F.arrays_zip("s", "weight")).alias("x"))
    return rows.select(
        F.col("x.s.key").alias("key"),
        F.col("x.s.tokens").alias("tokens"),
        F.col("x.s.docs").alias("docs"),
        "exponent",
        F.col("x.weight").alias("weight"),
        (F.col("x.weight") * budget * F.col("all")).alias("quota"),
    )


def _last_passes(light: DataFrame, plan: DataFrame) -> DataFrame:
    """What each source's last pass reads: ``key`` and ``parts``, consecutive parts of the pass.

    A part ends before the place ``end`` of a document that no longer fits, and
    leaves out documents of more than ``most`` tokens, which did not fit when it
    began. ``light`` has ``key``, ``identity`` and tokens ``n`` of every document.
    """
    last = light.join(plan.select("key", "whole", "blocks"), "key").withColumn("place", _place(F.col("whole")))
    last = last.select("key", "place", "n", F.floor(F.col("place") * F.col("blocks")).alias("block"))
    parts = plan.select(
        "key", "rest", (F.col("tokens") / F.col("docs")).alias("mean"), F.lit(-1.0).alias("end"), F.lit(True).alias("open"),
        F.array().cast("array<struct<end:double,most:double>>").alias("parts"),
    )
    parts = stored(parts, "mix-parts")
    while not parts.where("open").isEmpty():
        ahead = last.join(parts.where("open").select("key", "rest", "end"), "key").where("place > end and n <= rest")
        blocks = ahead.groupBy("key", "block", "rest").agg(F.sum("n").alias("n"))
        through = F.sum("n").over(Window.partitionBy("key").orderBy("block"))
        ending = blocks.withColumn("before", through - F.col("n")).where("before <= rest and before + n > rest")
        inside = ahead.join(ending.select("key", "block", "before"), ["key", "block"])
        # Rows of one place are peers of one frame, so they are in or out together.
        so_far = F.sum("n").over(Window.partitionBy("key", "block").orderBy("place"))
        over = inside.withColumn("through", F.col("before") + so_far).where("through > rest")
        first = over.groupBy("key", "place").agg((F.first("through") - F.sum("n")).alias("used"))
        first = first.groupBy("key").agg(F.min(F.struct("place", "used")).alias("x")).select("key", F.col("x.place").alias("next"), "x.used")
        left = F.col("rest") - F.coalesce("used", F.lit(0))
        # It ends when less than a document of mean length is left, or all further documents fit.
        more = F.col("open") & F.col("next").isNotNull() & (left >= F.col("mean"))
        part = F.struct(F.coalesce("next", F.lit(2.0)).alias("end"), F.col("rest").alias("most"))
        parts = stored(parts.join(first, "key", "left").select(
            "key", left.alias("rest"), "mean", F.coalesce("next", "end").alias("end"), more.alias("open"),
            F.when(F.col("open"), F.concat("parts", F.array(part))).otherwise(F.col("parts")).alias("parts"),
        ), "mix-parts")
    return parts.select("key", "parts")


def _mix(docs: DataFrame, budget: float, repetitions: float, entropy: float | None, seed: int) -> DataFrame:
    """Every reading of a document: ``doc``, all its columns, with ``pass``, ``position``, ``weight`` and ``exponent``."""
    identity = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    light = stored(docs.select(_source_key().alias("key"), identity.alias("identity"), count_tokens().alias("n")), "mix-sizes")
    sizes = light.groupBy("key").agg(F.sum("n").alias("tokens"), F.count("*").alias("docs")).where("tokens > 0")
    # A stored table: its size is known, and Spark broadcasts it only below its threshold.
    plan = stored(
        mixing_plan(sizes, budget, repetitions, entropy)
        .withColumn("whole", F.floor(F.col("quota") / F.col("tokens") + 1e-12))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("quota") - F.col("whole") * F.col("tokens")))
        .withColumn("blocks", F.ceil(F.col("docs") / BLOCK_DOCS)),
        "mix-plan",
    )
    plan = stored(plan.join(_last_passes(light, plan), "key"), "mix-plan")

    rows = docs.select(F.struct("*").alias("doc"), _source_key().alias("key"), identity.alias("identity"))
    rows = rows.join(plan.select("key", "whole", "parts", "quota", "tokens", "weight", "exponent"), "key")
    place = _place(F.col("whole"))
    part = F.get(F.filter("parts", lambda p: p["end"] >= place), F.lit(0))
    more = (place < part["end"]) & (count_tokens("doc.text") <= part["most"])
    passes = F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")
    numbers = F.when(passes > 0, F.sequence(F.lit(0).cast("long"), passes - 1))
    read = rows.withColumn("pass", F.explode(numbers))
    position = (F.col("pass") + _place(F.col("pass"))) * F.col("tokens") / F.col("quota")
    return read.select("doc", "pass", F.least(F.lit(1.0), position).alias("position"), "weight", "exponent")


def mix_sources(
    docs: DataFrame, budget: float = 1.0, repetitions: float = 2.0, entropy: float | None = None, seed: int = 0
) -> DataFrame:
    """The rows of ``docs`` that make up the mix, once for each time they are read.

    Added columns: ``pass`` (0 for a source's first), ``position`` (0 to 1;
    ordering by it interleaves the sources in their weights), ``weight`` of the
    source and ``exponent``; columns of these names give way. ``budget`` is the
    mix's size as a multiple of all tokens. In a source's last pass, a document
    that would exceed its quota is skipped, so each source that has enough other
    documents is short of its quota by less than one of them.
    Documents without tokens take part at no cost, unless their whole source
    has none: it has no weight and is left out. Rows alike in ``doc_id`` and
    ``text`` are taken together, and count together. A null source is a source
    of its own; an empty table gives an empty mix.
    """
    added = ("pass", "position", "weight", "exponent")
    mix = _mix(docs, budget, repetitions, entropy, seed)
    return mix.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in added], *added)


def in_mixed_order(docs: DataFrame, budget: float = 1.0, repetitions: float = 2.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` as ``mix_sources`` reads them, ordered by position, with their own columns and no others."""
    mix = _mix(docs, budget, repetitions, entropy, seed)
    ordered = mix.select("doc", "position").repartitionByRange("position").sortWithinPartitions("position")
    return ordered.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents to read, and how often, when no source may be repeated more than twice."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mix = mix_sources(docs.select("doc_id", "source", "text"))
    return mix.select("doc_id", "source", count_tokens().alias("n_tokens"), "pass", "position", "weight", "exponent")
