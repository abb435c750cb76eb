"""Fingerprints whose Hamming distance follows the edit distance of whole texts.

A walk shared by all texts reads a text from its first character on. At each
step, a random table says for every character whether the walk moves on or
reads the same character again. Walks that an edit has set apart soon meet
again, so two texts a few edits apart agree in most steps of their walks. A
second table turns each step's character into +1 or -1, these are summed in
1,024 counters, and the counters' signs are the fingerprint. Samples of its
bits are the keys by which similar texts are found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.columns import bounded_slices, code_points
from clickpulse.llm.components import connected_components
from clickpulse.llm.storage import stored_alone

BITS = 1024
PERIOD = 64 * BITS
CHARACTERS = 256
SHORTEST_WALK = 2048
MOST_WALKS = 4096
BANDS_AT_ONCE = 6
SLICES = 4


class SharedWalk:
    """The tables of moves and signs that all texts share; they repeat after ``PERIOD`` steps."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.move = random.integers(0, 2, (PERIOD, CHARACTERS), dtype=np.int64)
        self.sign = random.integers(0, 2, (PERIOD, CHARACTERS), dtype=np.int8) * 2 - 1
        # Character 0 ends each text: a walk that arrives there stays and adds nothing.
        self.move[:, 0], self.sign[:, 0] = 0, 0

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """Packed bits, one row per text; short texts are walked through several times, empty ones have no bits set."""
        out = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        # A power of two, so that texts of nearly the same length are walked over alike.
        passes = np.maximum(1, SHORTEST_WALK >> np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)) * (lengths > 0)
        groups = np.cumsum(passes) // MOST_WALKS
        for group in np.unique(groups[passes > 0]):
            who = np.flatnonzero((groups == group) & (passes > 0))
            out[who] = np.packbits(self._counters([texts[i] for i in who], passes[who]) > 0, axis=1)
        return out

    def _counters(self, texts: list[str], passes: np.ndarray) -> np.ndarray:
        """Sums of signs, text by counter, over ``passes`` independent walks through each text."""
        owner = np.repeat(np.arange(len(texts)), passes)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(passes) - passes, passes)
        codes, offsets = code_points([texts[i] + "\0" for i in owner.tolist()])
        salt = np.repeat(number.astype(np.uint32) * np.uint32(0x85EBCA6B), np.diff(offsets))
        codes = ((codes ^ salt) * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(CHARACTERS - 1) + np.uint32(1)
        codes = codes.astype(np.uint8)
        codes[offsets[1:] - 1] = 0
        counters = np.zeros((len(owner), BITS), dtype=np.int32)
        at, who, step = offsets[:-1].copy(), np.arange(len(owner)), 0
        sums = np.zeros((BITS, len(who)), dtype=np.int32)
        while len(who):
            for _ in range(64):
                row, here = step % PERIOD, codes[at]
                sums[step % BITS] += self.sign[row].take(here)
                at += self.move[row].take(here)
                step += 1
            walking = codes[at] != 0
            if walking.sum() < 0.8 * len(who) or not walking.any():
                counters[who] = sums.T
                at, who, sums = at[walking], who[walking], np.ascontiguousarray(sums[:, walking])
        total = np.zeros((len(texts), BITS), dtype=np.int32)
        for n in range(int(passes.max())):
            # Each further walk begins at another counter, so that short walks reach all of them.
            mine = number == n
            total[owner[mine]] += np.roll(counters[mine], int(n * 0.618034 * BITS) % BITS, axis=1)
        return total


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of equal steps of two walks, from 0 to 1: the cosine that the share of differing bits stands for."""
    apart = np.bitwise_count(a ^ b).sum(axis=1) / BITS
    return np.where(apart == 0, 1.0, np.clip(np.cos(np.pi * apart), 0, 1))


def with_follower(docs: DataFrame) -> DataFrame:
    """``docs`` cut into ranges of descending ``doc_id``, each with the first text of the next range behind it.

    Columns: ``doc_id``, ``text``, ``bucket``, and ``tail`` for the added rows.
    Rows without ``doc_id`` come last; equal ids are ordered by text. The last
    range is followed by the first. No task sees more than its ranges, and there
    are as many as shuffle partitions, which a cluster sets by its input's size.
    """
    buckets = max(256, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select("doc_id", "text").withColumn("_at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    cuts = docs.select(F.col("doc_id").cast("double").alias("_at")).where("_at is not null")
    cuts = cuts.approxQuantile("_at", [i / buckets for i in range(1, buckets)], 0.1 / buckets)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="_at", outputCol="_bucket", handleInvalid="keep").transform(rows)
    else:
        rows = rows.withColumn("_bucket", F.lit(0.0))
    rows = rows.select("doc_id", "text", (-F.col("_bucket")).cast("int").alias("bucket"))
    firsts = stored_alone(rows.groupBy("bucket").agg(F.max(F.struct("doc_id", "text")).alias("first")), "first-texts")
    # One row per range, without its text.
    order = firsts.select("bucket").withColumn("one", F.lit(1))
    whole = Window.partitionBy("one").orderBy("bucket")
    after = order.select("bucket", F.coalesce(F.lead("bucket").over(whole), F.first("bucket").over(whole)).alias("next"))
    texts = firsts.select(F.col("bucket").alias("next"), F.col("first.text").alias("text"))
    tails = after.join(texts, "next").select(F.lit(None).cast("long").alias("doc_id"), "text", "bucket", F.lit(True).alias("tail"))
    return rows.withColumn("tail", F.lit(False)).unionByName(tails)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def fingerprint_documents(docs: DataFrame, slices: int = 1) -> DataFrame:
    """Fingerprints of every whole text, of an edited one, and how alike they are.

    The edited text has its last third replaced by the beginning of the next
    document in descending ``doc_id`` (after the last, the first). Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next``
    (likeness to the edited text's and the next document's). Null texts count
    as empty; empty texts are like each other and like nothing else. A single
    document is followed by itself. Other columns are not read. With several
    ``slices``, the ranges of documents are worked off one part after another, so
    that only that part of the texts is on disk between tasks at once.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, held = SharedWalk(), None
        for batch in batches:
            for part in bounded_slices(batch, "text", 8_000_000):
                columns = [part.column(c).to_pylist() for c in ("doc_id", "text", "tail")]
                rows = [(i, t or "", tail) for i, t, tail in zip(*columns, strict=True)]
                rows = rows if held is None else [held, *rows]
                held = rows[-1]
                if len(rows) > 1:
                    yield compare(walk, rows)

    def compare(walk: SharedWalk, rows: list[tuple]) -> pa.RecordBatch:
        own = [i for i, row in enumerate(rows[:-1]) if not row[2]]
        texts = [row[1] for row in rows]
        changed = [edited(texts[i], texts[i + 1]) for i in own]
        found = walk.fingerprints(texts + changed)
        plain, following, other = found[own], found[[i + 1 for i in own]], found[len(texts) :]
        empty = np.array([not texts[i] for i in own], dtype=bool)
        empty_next = np.array([not texts[i + 1] for i in own], dtype=bool)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i][0] for i in own], pa.int64()),
                pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in changed], pa.string()),
                pa.array([x.tobytes().hex() for x in plain], pa.string()),
                pa.array([x.tobytes().hex() for x in other], pa.string()),
                pa.array(likeness(plain, other)),
                pa.array(np.where(empty != empty_next, 0.0, likeness(plain, following))),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    order = [F.col("bucket"), F.col("tail"), F.col("doc_id").desc_nulls_last(), F.col("text").desc_nulls_last()]
    ranged = with_follower(docs)

    def part(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions(*order).select("doc_id", "text", "tail").mapInArrow(
            pairs,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )

    if slices == 1:
        return part(ranged)
    parts = [stored_alone(part(ranged.where(F.pmod("bucket", F.lit(slices)) == i)), "fingerprints") for i in range(slices)]
    return reduce(DataFrame.unionByName, parts)


def packed(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Binary values of one length as rows of 64-bit words."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=np.uint64).reshape(len(values), -1)


def banding(texts: int, least: float) -> tuple[int, int]:
    """Bits of a band and number of bands for so many texts.

    A bucket has about 16 unrelated texts at every size: comparing these costs
    less than moving texts for the further bands that longer keys would need.
    There are enough bands for two texts just ``least`` alike to miss all of them
    once in 2,000 times.
    """
    bits = min(48, max(8, math.ceil(math.log2(max(texts, 2))) - 4))
    equal = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(1 / 2000) / math.log1p(-equal))


def band_rows(prints: DataFrame, bits: int, bands: range) -> DataFrame:
    """A row for each fingerprint and band: ``key``, the bucket, with ``node`` and ``bits``. Each band samples bits of its own."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [np.random.default_rng(band).choice(BITS, bits, replace=False) for band in bands]
        worth = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            ones = np.unpackbits(packed(batch.column("bits")).view(np.uint8), axis=1)
            for band, at in zip(bands, places, strict=True):
                key = pa.array((band << bits) + ones[:, at] @ worth)
                yield pa.RecordBatch.from_arrays([key, batch.column("node"), batch.column("bits")], ["key", "node", "bits"])

    return prints.select("node", "bits").mapInArrow(sampled, "key long, node long, bits binary")


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, nodes and fingerprints of rows ordered by ``key``, cut only between keys."""
    held = []
    for batch in batches:
        rows = [batch.column("key").to_numpy(), batch.column("node").to_numpy(), packed(batch.column("bits"))]
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if held and (cut or held[-1][0][-1] != rows[0][0]):
            yield tuple(np.concatenate(x) for x in zip(*held, [x[:cut] for x in rows], strict=True))
            held = []
        elif cut:
            yield tuple(x[:cut] for x in rows)
        held.append([x[cut:] for x in rows])
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def bucket_links(key: np.ndarray, node: np.ndarray, bits: np.ndarray, apart: int) -> np.ndarray:
    """Links that join all rows of a bucket at most ``apart`` bits from each other, directly or through others.

    A bucket's first row leads: all rows near it are linked to it, and are done.
    Of the rest, those up to twice as far away may be near a row that is done
    already; each is linked to the first one found. Then the first row left
    leads. So a row gets a link or two, however many rows are near it.
    """
    left, links = np.arange(len(key)), [np.zeros((2, 0), dtype=np.int64)]
    while len(left):
        begins = np.flatnonzero(np.diff(key[left], prepend=key[left[0]] - 1))
        sizes = np.diff(begins, append=len(left))
        leader = np.repeat(left[begins], sizes)
        distance = np.bitwise_count(bits[left] ^ bits[leader]).sum(axis=1, dtype=np.int64)
        near = distance <= apart
        linked = near & (left != leader)
        links.append(np.stack([node[left[linked]], node[leader[linked]]]))
        edge = ~near & (distance <= 2 * apart)
        for bucket in np.unique(np.repeat(np.arange(len(begins)), sizes)[edge]):
            rows = slice(begins[bucket], begins[bucket] + sizes[bucket])
            links.append(first_near(left[rows][edge[rows]], left[rows][linked[rows]], node, bits, apart))
        left = left[~near]
    return np.concatenate(links, axis=1)


def first_near(rows: np.ndarray, done: np.ndarray, node: np.ndarray, bits: np.ndarray, apart: int) -> np.ndarray:
    """A link from each of ``rows`` to one of ``done`` that is near it, if there is any."""
    links = [np.zeros((2, 0), dtype=np.int64)]
    for start in range(0, len(done), 256):
        some, open_ = done[start : start + 256], []
        for part in np.array_split(rows, len(rows) // 1024 + 1):
            near = np.bitwise_count(bits[part][:, None] ^ bits[some][None]).sum(axis=2, dtype=np.int64) <= apart
            found = near.any(axis=1)
            links.append(np.stack([node[part[found]], node[some[near.argmax(axis=1)[found]]]]))
            open_.append(part[~found])
        rows = np.concatenate(open_)
        if not len(rows):
            break
    return np.concatenate(links, axis=1)


def fingerprint_classes(prints: DataFrame, least: float = 0.9) -> DataFrame:
    """Classes of similar texts from their fingerprints (columns ``doc_id`` and ``fingerprint``).

    Returns a row for each different fingerprint: ``node``, its 64-bit hash,
    ``class_id``, the smallest ``doc_id`` of the class, and ``texts``, the
    number of rows in the class. Two fingerprints at least ``least`` alike are
    linked, and a class is all that links connect.

    Texts whose fingerprints agree in a band's sample of bits share a bucket,
    and there whole fingerprints are compared.
    """
    rows = prints.where("fingerprint is not null").select("doc_id", "fingerprint", _node())
    rows = rows.groupBy("node").agg(F.first("fingerprint").alias("fingerprint"), F.min("doc_id").alias("doc_id"), F.count("*").alias("texts"))
    different = stored_alone(rows.withColumn("bits", F.unhex("fingerprint")).drop("fingerprint"), "different-fingerprints")

    apart = int(math.acos(least) / math.pi * BITS)
    bits, bands = banding(different.count(), least)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in whole_buckets(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in bucket_links(*bucket, apart)], ["a", "b"])

    found = []
    # Some bands at a time, so that their buckets take little disk.
    for start in range(0, bands, BANDS_AT_ONCE):
        buckets = band_rows(different, bits, range(start, min(bands, start + BANDS_AT_ONCE)))
        ordered = buckets.repartition("key").sortWithinPartitions("key", "node")
        found.append(stored_alone(ordered.mapInArrow(links, "a long, b long"), "bucket-links"))

    members = different.select("node", "doc_id", "texts").join(connected_components(reduce(DataFrame.unionByName, found)), "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    classes = members.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.sum("texts").alias("texts"))
    return members.select("node", "component").join(classes, "component").select("node", "class_id", "texts")


def _node() -> Column:
    return F.xxhash64("fingerprint").alias("node")


def similar_fingerprints(prints: DataFrame, least: float = 0.9) -> DataFrame:
    """``doc_id`` and ``class_id`` of every text that is similar to another one, as ``fingerprint_classes`` finds them."""
    known = prints.where("doc_id is not null")
    classes = fingerprint_classes(known, least).where("texts > 1")
    return known.select("doc_id", _node()).join(classes, "node").select("doc_id", "class_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, how alike each is to an edited text and to the next document, and its class.

    ``class_id`` is the smallest ``doc_id`` among the documents that are similar, directly or through others.
    """
    prints = fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), SLICES)
    classes = fingerprint_classes(prints).select("node", "class_id")
    return prints.withColumn("node", _node()).join(classes, "node", "left").select(*prints.columns, "class_id")
