"""A tamper-evident manifest of a corpus: a hash tree over its documents, and a proof for each of them.

Every document is a leaf, every language a binary tree over its leaves, and the
trees' tops are the leaves of one last tree, whose top is the corpus' root. A
document's proof is the list of hashes that lead from its leaf to that root.

Proofs are made for all documents at once. The leaves are dealt into blocks of
consecutive ones. A block works out which nodes it can't derive from its own
leaves, fetches each of these once, derives all others itself, and only then
writes out one proof per leaf. So what moves between tasks is a few nodes for
each block and not a proof for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

BLOCK_BITS = 14
PATH = "array<struct<before:boolean,hash:string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _part(value: Column) -> Column:
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def document_hash(**other: Column) -> Column:
    """SHA-256 of a document's fields; ``other`` gives values to take in place of a column's own.

    Each field is written with its length before it, and a null as ``-``, so
    different documents can't give the same bytes.
    """
    return F.sha2(F.concat(*[_part(other.get(c, F.col(c))) for c in FIELDS]), 256)


def proof_hash(path: Column) -> Column:
    """SHA-256 of the sibling hashes of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda s: s["hash"]), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs from the corpus' root if the leaf was changed."""
    join = lambda at, s: F.sha2(F.when(s["before"], F.concat(s["hash"], at)).otherwise(F.concat(at, s["hash"])), 256)
    return F.aggregate(path, leaf, join)


def missing_nodes(places: np.ndarray, total: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, give every one of their proofs.

    ``total`` is the number of leaves of the whole tree. A sibling that follows
    from known leaves is not asked for, nor is one that several leaves share
    asked for twice.
    """
    known, level, asked = np.unique(places), 0, []
    while total > 1:
        siblings = known ^ 1
        missing = np.setdiff1d(siblings[siblings < total], known)
        asked += [(level, int(p)) for p in missing]
        known, total, level = np.unique(known >> 1), (total + 1) // 2, level + 1
    return asked


def parents(level: dict[int, str], total: int) -> dict[int, str]:
    """Hashes one level up of all pairs in ``level``; a last node without a sibling is hashed alone."""
    return {
        p >> 1: sha256((h + level.get(p + 1, "")).encode()).hexdigest()
        for p, h in level.items()
        if not p & 1 and (p + 1 in level or p + 1 == total)
    }


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, the number of a row in its ``tree`` under ``order``, and ``total``, the tree's rows.

    Rows are cut into ranges, counted, and numbered within their range, so a
    tree that holds most of the rows is spread over all tasks.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, "tree", *order).withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "manifest-ranges")
    counts = ranged.groupBy("tree", "range").count()
    whole = Window.partitionBy("tree")
    before = F.sum("count").over(whole.orderBy("range")) - F.col("count")
    starts = counts.select("tree", "range", before.alias("before"), F.sum("count").over(whole).alias("total"))
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    numbered = ranged.withColumn("inside", inside).join(starts, ["tree", "range"])
    numbered = numbered.withColumn("place", F.col("before") + F.col("inside") - 1).drop("range", "inside", "before")
    return stored(numbered, "manifest-places")


def _upper_nodes(blocks: DataFrame, bits: int, first_level: int) -> DataFrame:
    """All nodes that follow from ``blocks`` (tree, total, place, hash) within ``bits`` levels above ``first_level``."""

    def climb(group: pa.Table) -> pa.Table:
        tree, total = group.column("tree")[0].as_py(), group.column("total")[0].as_py()
        level = dict(zip(group.column("place").to_pylist(), group.column("hash").to_pylist(), strict=True))
        found = []
        for step in range(1, bits + 1):
            if total == 1:
                break
            level, total = parents(level, total), (total + 1) // 2
            found += [(tree, first_level + step, p, h, total) for p, h in level.items()]
        return pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in found], schema)

    names = ["tree", "level", "place", "hash", "total"]
    schema = pa.schema(dict(zip(names, [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64()], strict=True)))
    above = blocks.withColumn("above", F.shiftright("place", bits))
    return above.groupBy("tree", "above").applyInArrow(climb, "tree string, level int, place long, hash string, total long")


def _tree_nodes(leaves: DataFrame, bits: int) -> DataFrame:
    """The nodes of every tree from the tops of its blocks upwards, with the number of nodes on their level."""

    def top(group: pa.Table) -> pa.Table:
        total, step = group.column("total")[0].as_py(), 0
        level = dict(zip(group.column("place").to_pylist(), group.column("leaf").to_pylist(), strict=True))
        while step < bits and total > 1:
            level, total, step = parents(level, total), (total + 1) // 2, step + 1
        (place, value), = level.items()
        return pa.table({
            "tree": group.column("tree").slice(0, 1), "level": pa.array([step], pa.int32()),
            "place": [place], "hash": [value], "total": [total],
        })

    kinds = "tree string, level int, place long, hash string, total long"
    rows = leaves.select("tree", "total", "place", "leaf", F.shiftright("place", bits).alias("block"))
    nodes = level = stored(rows.groupBy("tree", "block").applyInArrow(top, kinds), "manifest-nodes")
    at = bits
    while not level.where("total > 1").isEmpty():
        found = stored(_upper_nodes(level.where(f"level = {at} and total > 1"), bits, at), "manifest-nodes")
        nodes, level, at = nodes.unionByName(found), found.where(f"level = {at + bits}"), at + bits
    return nodes


def _proofs(leaves: DataFrame, nodes: DataFrame, bits: int, above: DataFrame | None) -> DataFrame:
    """``leaves`` with ``path``, the proof of each, and ``subroot`` and ``root``.

    ``above`` has the proof of every tree's top and the root (tree, path, root);
    without it, the tree's top is the root.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"tree": r["tree"], "block": r["block"], "level": level, "place": place}
                for r in batch.to_pylist()
                for level, place in missing_nodes(np.arange(r["first"], r["last"] + 1), r["total"])
            ]
            yield pa.RecordBatch.from_pylist(rows, asked)

    def expand(own: pa.Table, fetched: pa.Table) -> pa.Table:
        total, (fetched,) = own.column("total")[0].as_py(), fetched.to_pylist()
        places = own.column("place").to_numpy()
        level = dict(zip(places.tolist(), own.column("leaf").to_pylist(), strict=True))
        befores, hashes, at = [], [], 0
        while total > 1:
            level |= {n["place"]: n["hash"] for n in fetched["nodes"] if n["level"] == at}
            here = places >> at
            befores.append(here & 1 == 1)
            hashes.append([level.get(p, "") for p in (here ^ 1).tolist()])
            level, total, at = parents(level, total), (total + 1) // 2, at + 1
        (subroot,) = level.values()
        for step in fetched["path"]:
            befores.append(np.full(len(places), step["before"]))
            hashes.append([step["hash"]] * len(places))
        flat = pa.StructArray.from_arrays(
            [
                pa.array(np.stack(befores, axis=1).ravel() if befores else np.zeros(0, bool)),
                pa.array([h for row in zip(*hashes, strict=True) for h in row], pa.string()),
            ],
            ["before", "hash"],
        )
        path = pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * len(hashes), pa.int32()), flat)
        columns = [own.column("doc_id"), own.column("leaf"), own.column("claimed"), own.column("tree"), path]
        columns += [pa.array([x] * len(places), pa.string()) for x in (subroot, fetched["root"] or subroot)]
        return pa.table(dict(zip(["doc_id", "leaf", "claimed", "tree", "path", "subroot", "root"], columns, strict=True)))

    asked = pa.schema({"tree": pa.string(), "block": pa.int64(), "level": pa.int32(), "place": pa.int64()})
    rows = leaves.withColumn("block", F.shiftright("place", bits))
    blocks = rows.groupBy("tree", "block").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.first("total").alias("total"))
    blocks = stored(blocks, "manifest-blocks")
    wanted = blocks.mapInArrow(ask, "tree string, block long, level int, place long")
    found = wanted.join(nodes.select("tree", "level", "place", "hash"), ["tree", "level", "place"])
    found = found.groupBy("tree", "block").agg(F.collect_list(F.struct("level", "place", "hash")).alias("nodes"))
    # One row per block, also for blocks that know their whole tree.
    sent = blocks.select("tree", "block").join(found, ["tree", "block"], "left")
    sent = sent.withColumn("nodes", F.coalesce("nodes", F.array().cast("array<struct<level:int,place:bigint,hash:string>>")))
    if above is None:
        sent = sent.withColumns({"path": F.array().cast(PATH), "root": F.lit(None).cast("string")})
    else:
        sent = sent.join(above, "tree")
    kinds = f"doc_id long, leaf string, claimed string, tree string, path {PATH}, subroot string, root string"
    return rows.groupBy("tree", "block").cogroup(sent.groupBy("tree", "block")).applyInArrow(expand, kinds)


def document_proofs(docs: DataFrame, claimed: Column | None = None, block_bits: int = BLOCK_BITS) -> DataFrame:
    """The proof of every document of a corpus.

    Returns ``doc_id``, ``leaf`` (the document's hash), ``claimed``, ``path``
    (the proof: sibling hashes from the leaf upwards and whether each stands
    before the node it is joined with; an empty hash where there is no
    sibling), ``subroot`` (the top of its language's tree) and ``root``.
    ``claimed`` is a hash to check against the manifest and otherwise the leaf.

    Leaves are ordered by ``doc_id`` within their language, null first, and by
    hash if ids repeat; repeated rows are leaves of their own. Trees are ordered
    by language, a missing one first. An empty table has no proofs. Blocks have
    two to the power of ``block_bits`` leaves. Only the columns that a
    document's hash covers are read.
    """
    leaf = document_hash()
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed"))
    leaves = _numbered(rows, "doc_id", "leaf")
    nodes = _tree_nodes(leaves, block_bits)

    # A handful of languages usually, but a column may hold anything: the last tree is built like the others.
    tops = nodes.where("total = 1").select(
        F.lit("").alias("tree"), F.col("tree").alias("claimed"), F.col("hash").alias("leaf"), F.lit(None).cast("long").alias("doc_id")
    )
    tops = _numbered(tops, "claimed")
    above = _proofs(tops, _tree_nodes(tops, block_bits), block_bits, None)
    above = stored(above.select(F.col("claimed").alias("tree"), "path", "root"), "manifest-top-proofs")
    return _proofs(leaves, nodes, block_bits, above).drop("tree")
