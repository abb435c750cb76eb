"""Near-duplicate classes of documents from weighted word shingles.

1. Equal texts fall together by digest; the rest of the work sees each
   different text once.
2. ProbMinHash turns a text's shingles, weighted by how often they occur, into
   a signature: shingles arrive as Poisson processes whose rates are the
   weights, each arrival hits one random register, and a register keeps the
   first. Arrivals later than the last register's are never drawn. Two
   signatures agree in a register with the texts' probability Jaccard.
3. Texts that agree in all registers of a band become candidates. Each is only
   linked to the first of its band, and connected components of these links
   are the groups of candidates.
4. Within such a group, texts are verified by their exact probability Jaccard
   similarity, in tasks of bounded size; large groups are split into blocks
   that meet pair by pair. Only the links that join texts are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import bounded_slices, words
from clickpulse.llm.components import connected_components
from clickpulse.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 6
BLOCK_TEXTS = 500
COMPARED_SHINGLES = 100_000
HASH_BITS = np.uint64(48)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of every text: text number, 48-bit hash, and how often it occurs, in this order.

    A shingle is ``size`` words in a row, in lower case; a shorter text is one
    shingle. Texts without words have none. At most 65,536 texts at once.
    """
    codes, different, offsets = words(pa.compute.utf8_lower(texts.cast(pa.string())))
    each = pd.util.hash_array(different.to_numpy(zero_copy_only=False).astype(object)) if len(different) else np.zeros(0, np.uint64)
    word = each[codes]
    counts = np.diff(offsets)
    firsts = np.maximum(counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), firsts)
    place = np.arange(len(text)) + np.repeat(offsets[:-1] - (np.cumsum(firsts) - firsts), firsts)
    last = offsets[1:][text]
    value = np.zeros(len(text), dtype=np.uint64)
    for k in range(size):
        at = place + k
        value = value * np.uint64(0x100000001B3) + np.where(at < last, word[np.minimum(at, max(len(word) - 1, 0))], np.uint64(k))
    keys = np.sort(text.astype(np.uint64) << HASH_BITS | mixed(value) >> (np.uint64(64) - HASH_BITS))
    begins = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1))) if len(keys) else np.zeros(0, np.int64)
    weights = np.diff(begins, append=len(keys))
    keys = keys[begins]
    return (keys >> HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), weights


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text; texts without shingles get zeros.

    Round ``i`` draws arrival ``i`` of every shingle that can still come first
    somewhere in its text, so a shingle leaves as soon as it is later than all
    of its text's registers.
    """
    first = np.full(n_texts * registers, np.inf)
    owner = np.zeros(n_texts * registers, dtype=np.uint64)
    time, draw = np.zeros(len(text)), np.zeros(1, dtype=np.uint64)
    while len(text):
        draw += np.uint64(0x9E3779B97F4A7C15)
        random = mixed(shingle + draw)
        time = time - np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        register = text * registers + (mixed(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        owner[register[won]] = shingle[won]
        early = time < first.reshape(n_texts, registers).max(axis=1)[text]
        text, shingle, weight, time = text[early], shingle[early], weight[early], time[early]
    return owner.reshape(n_texts, registers)


def band_keys(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``node`` and ``keys``, one 64-bit key per band, of every row with at least one word."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = np.arange(1, 2 * rows, 2, dtype=np.uint64)
        for batch in batches:
            for part in bounded_slices(batch, "text", 2_000_000):
                text, shingle, weight = weighted_shingles(part.column("text"))
                found = signatures(text, shingle, weight, part.num_rows, bands * rows).reshape(-1, bands, rows)
                band = mixed((mixed(found) * odd).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                some = np.zeros(part.num_rows, dtype=bool)
                some[text] = True
                flat = pa.array(band[some].astype(np.int64).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([part.column("node").filter(pa.array(some)), lists], ["node", "keys"])

    return texts.select("node", "text").mapInArrow(keys, "node binary, keys array<long>")


def probability_jaccard(one: tuple[np.ndarray, np.ndarray], text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """Exact probability Jaccard similarity of one text to each of ``n_texts`` others.

    ``one`` has sorted shingles and their weights; the others' are given in a
    row, with the text that each belongs to. It is the sum, over the shingles i
    of both texts, of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    """
    x_all = one[1] / one[1].sum()
    y_all = weight / np.bincount(text, weights=weight, minlength=n_texts)[text]
    at = np.minimum(np.searchsorted(one[0], shingle), len(one[0]) - 1)
    both = one[0][at] == shingle
    text, x, y = text[both], x_all[at[both]], y_all[both]
    # In the order of y / x, a shingle counts x_j / x_i up to its own place and y_j / y_i behind it.
    order = np.lexsort((y / x, text))
    text, x, y = text[order], x[order], y[order]
    sums = np.stack([np.bincount(text, weights=v, minlength=n_texts) for v in (x, y)])
    x_before, y_before = (np.cumsum(v) - v - (np.cumsum(s) - s)[text] for v, s in zip((x, y), sums, strict=True))
    total = (1 - sums[0][text] + x_before) / x + (1 - y_before) / y
    return np.bincount(text, weights=1 / total, minlength=n_texts)


def verified_links(group: pa.Table, threshold: float) -> pa.Table:
    """Links that join all texts of ``group`` whose exact similarity reaches ``threshold``, directly or through others.

    The first text leads: all texts near it are linked to it, and are done. One
    minus the similarity is a metric, so a text left may be near one that is
    done only if it is within twice the distance of the leader; it is linked to
    the first of these that it is near. Then the first text left leads.
    """
    nodes = group.column("node").to_pylist()
    sets = [
        tuple(np.frombuffer(x, dtype=np.uint32) for x in pair)
        for pair in zip(group.column("shingles").to_pylist(), group.column("weights").to_pylist(), strict=True)
    ]

    def near(one: int, others: np.ndarray) -> np.ndarray:
        found, start = np.zeros(len(others)), 0
        ends = np.cumsum([len(sets[i][0]) for i in others])
        # Some texts at a time: what a comparison needs does not grow with the group.
        while start < len(others):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + COMPARED_SHINGLES, side="right")))
            some = others[start:stop]
            text = np.repeat(np.arange(len(some)), [len(sets[i][0]) for i in some])
            joined = (np.concatenate([sets[i][k] for i in some]) for k in (0, 1))
            found[start:stop] = probability_jaccard(sets[one], text, *joined, len(some)) + 1e-9
            start = stop
        return found

    left, links = np.arange(len(sets)), []
    while len(left) > 1:
        leader, left = left[0], left[1:]
        alike = near(leader, left)
        done = left[alike >= threshold]
        links += [(i, leader) for i in done]
        # Those furthest from the leader are the likeliest to be near a text that is not.
        done = done[np.argsort(alike[alike >= threshold])]
        for i in left[(alike < threshold) & (alike >= 2 * threshold - 1)]:
            for start in range(0, len(done), 64):
                found = np.flatnonzero(near(i, done[start : start + 64]) >= threshold)
                if len(found):
                    links.append((i, done[start + found[0]]))
                    break
        left = left[alike < threshold]
    columns = [pa.array([nodes[link[k]] for link in links], pa.binary()) for k in (0, 1)]
    return pa.Table.from_arrays(columns, ["a", "b"])


def shingle_sets(texts: DataFrame) -> DataFrame:
    """Each text's different shingles as sorted 32-bit hashes, and how often each occurs."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text", 2_000_000):
                text, shingle, weight = weighted_shingles(part.column("text"))
                value = text.astype(np.uint64) << np.uint64(32) | mixed(shingle) >> np.uint64(32)
                value, where = np.unique(value, return_inverse=True)
                weight = np.bincount(where, weights=weight, minlength=len(value)).astype(np.uint32)
                ends = np.searchsorted(value, np.arange(1, part.num_rows, dtype=np.uint64) << np.uint64(32))
                packed = [[x.tobytes() for x in np.split(v, ends)] for v in (value.astype(np.uint32), weight)]
                others = [c for c in part.schema.names if c != "text"]
                columns = [*map(part.column, others), *(pa.array(x, pa.binary()) for x in packed)]
                yield pa.RecordBatch.from_arrays(columns, [*others, "shingles", "weights"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(sets, f"{kinds}, shingles binary, weights binary")


def near_copy_classes(docs: DataFrame, **parameters) -> DataFrame:
    """The class of equal and nearly equal documents that each document belongs to.

    Returns ``doc_id`` and ``class_id``, the smallest ``doc_id`` of the class,
    for every row. Two texts are linked if the probability Jaccard similarity of
    their shingles of five words is at least ``similarity``, and a class holds
    all documents that links connect. Equal texts are always in one class,
    also empty ones; a document without a text is a class of its own. Texts
    without words have no near copies but equal ones. Repeated rows give
    repeated rows. Other columns are not read. A pair of exactly 0.8 becomes
    a candidate with probability 0.998, a closer one more surely. Parameters:
    ``similarity``, and ``bands`` and ``band_rows`` of the signatures.
    """
    return _classes(docs, **parameters).select("doc_id", "class_id")


def _classes(
    docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, band_rows: int = BAND_ROWS
) -> DataFrame:
    """``near_copy_classes`` with ``node``, the digest of a text, and ``leads``, whether it is the one to keep of its class."""
    texts = docs.select("doc_id", "text").withColumn("node", F.unhex(F.md5("text")))
    members = stored(texts.select("doc_id", "node"), "document-keys")
    keys = stored(band_keys(texts, bands, band_rows).dropDuplicates(["node"]), "band-keys")

    in_band = keys.select("node", F.explode("keys").alias("key"))
    leaders = in_band.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    candidates = in_band.join(leaders, "key").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    groups = stored(connected_components(candidates), "candidate-groups")

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    placed = groups.join(sizes, "component").select(
        "node", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )
    firsts = members.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(placed, "node")
    asked = firsts.select("doc_id", F.col("node").alias("wanted"), "component", "blocks", "block")
    same = texts["doc_id"].eqNullSafe(asked["doc_id"]) & (F.col("node") == F.col("wanted"))
    rows = texts.join(asked.hint("shuffle_hash"), same)
    sets = shingle_sets(rows.select("node", "text", "component", "blocks", "block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meeting = sets.withColumn("other", other).select(
        "node", "shingles", "weights", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = meeting.groupBy("component", "low", "high").applyInArrow(
        lambda group: verified_links(group, similarity), "a binary, b binary"
    )
    classes = connected_components(links)

    found = members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "node"))).alias("least"))
    return found.join(least, "component", "left").select(
        "doc_id",
        "node",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("class_id"),
        (F.col("component").isNull() | (F.struct("doc_id", "node") == F.col("least"))).alias("leads"),
    )


def one_of_each_class(docs: DataFrame, **parameters) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the smallest ``doc_id``.

    All columns stay. Rows alike in ``doc_id`` and text count as copies, and one
    of them stays; different texts under one ``doc_id`` are judged each by
    itself. Documents without a ``doc_id`` or without a text stay.
    """
    classes = stored(_classes(docs, **parameters), "near-copy-classes")
    kept = classes.where("leads and doc_id is not null and node is not null").groupBy("doc_id", "node").agg((F.count("*") > 1).alias("repeated"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.unhex(F.md5("text")).alias("node"))
    # Kept ids grow with the documents: a shuffled join at every size, which needs no sorting of texts.
    chosen = rows.join(kept.hint("shuffle_hash"), ["doc_id", "node"])
    once = chosen.where("not repeated").unionByName(chosen.where("repeated").dropDuplicates(["doc_id", "node"]))
    own = [F.col("doc")[c].alias(c) for c in docs.columns]
    return once.select(*own).unionByName(docs.where("doc_id is null or text is null"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of near-duplicate documents of the whole table."""
    return near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
