"""License notices in whole documents, found by diagonal voting.

Every two consecutive words of a document, and of the known notices, are
hashed. Equal hashes are joined, and each match votes for a diagonal: the place
in the document at which the notice would begin. An unchanged notice puts all
its votes on one diagonal. Words that were added or left out move the rest of
a notice to a diagonal next to it, so neighbouring diagonals are merged. What
comes out are spans, verified word by word against the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.spelling import lower_ascii

# Words are ASCII letters and digits, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short names of licenses: they count only where their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of license texts and notices: they count also if a few words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this work is licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
}
COVERAGE = 0.8
SHIFT = 3


def words_of(text: Column) -> Column:
    """The words of a whole text in lower case; none for a null."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _pairs(words: Column) -> Column:
    """Each word with the one after it, and the hash of both; the last word has none after it."""
    after = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    return F.zip_with(words, after, lambda a, b: F.struct(a.alias("word"), b.alias("next"), F.xxhash64(a, b).alias("hash")))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every pair of consecutive words of all phrases and notices, with its place."""
    rows = [(i, label, i < len(phrases), text.split()) for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, words array<string>")
    table = table.select("template", "label", "exact", (F.size("words") - 1).alias("size"), F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
    return table.where("at < size").select(
        "template", "label", "exact", "size", "at", F.col("pair.hash").alias("hash"), F.col("pair.word").alias("first"), F.col("pair.next").alias("second")
    )


def license_scan(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, coverage: float = COVERAGE
) -> DataFrame:
    """The licenses that each document names or quotes.

    Returns a row for every row of ``docs``: ``doc_id``, ``n_words``, and
    ``found``, an array of spans with ``label``, ``exact`` (whether it is one of
    ``phrases``), ``first`` and ``last`` (its words in the document, counted
    from 0) and ``score``, the share of the template's word pairs that the span
    has. ``phrases`` and ``notices`` give the label of each text, which are two
    lower-case words at least. A phrase counts at every place where its words
    stand in a row, a notice from a score of ``coverage`` on. Null and empty
    texts have no words and no spans. Repeated rows give repeated rows; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    # Templates are part of the program: a few hundred word pairs at any size of the corpus.
    templates = F.broadcast(_templates(docs.sparkSession, phrases, notices))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    # A last pair without words stands for the document itself, so that none is lost in the join.
    own = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(None).cast("string").alias("next"), F.lit(0).cast("long").alias("hash")))
    placed = rows.select("row", "doc_id", F.posexplode(F.concat(_pairs(F.col("words")), own)).alias("place", "pair"))
    placed = placed.select("row", "doc_id", "place", F.col("pair.word").alias("word"), F.col("pair.next").alias("next"), F.col("pair.hash").alias("hash"))
    itself = docs.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in templates.schema if f.name != "hash"], F.lit(0).cast("long").alias("hash"))
    matches = placed.join(F.broadcast(templates.unionByName(itself)), "hash")

    # All that follows is dealt by document, once: a few matches for each.
    matches = matches.where("template is null or (word = first and next = second)").repartition("row")
    diagonals = matches.groupBy("row", "doc_id", "template", "label", "exact", "size", (F.col("place") - F.coalesce("at", F.lit(0))).alias("diagonal")).agg(
        F.collect_set("at").alias("ats"), F.min("place").alias("low"), (F.max("place") + 1).alias("high")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along)
    begins = F.when(~F.col("exact") & (apart <= SHIFT), 0).otherwise(1)
    spans = diagonals.withColumn("begins", begins).withColumn("span", F.sum("begins").over(along))
    spans = spans.groupBy("row", "doc_id", "template", "label", "exact", "size", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("votes"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    score = F.col("votes") / F.col("size")
    good = F.when(F.col("exact"), F.col("votes") == F.col("size")).otherwise((score >= coverage) & (F.col("high") - F.col("low") <= 2 * F.col("size")))
    span = F.struct("label", "exact", F.col("low").alias("first"), F.col("high").alias("last"), score.alias("score"))
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("low"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(good, span))).alias("found"),
    ).drop("row")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses of all documents: where they are named in so many words, and all labels with those of quoted notices."""
    found = license_scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    named = F.filter("found", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(named, lambda s: s["first"])).cast("long").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
