"""Proofs of documents against a hash tree that plain code builds from the same rows. All rows are made up for the tests."""

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import manifest

SCHEMA = "root string, doc_id long, source string, lang string, n_chars long, text string, path int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row[1:6]]
    doc_id, source, lang, n_chars, text = values
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(leaves):
    """The root and every leaf's siblings."""
    proofs, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(places):
            if p ^ 1 < len(leaves):
                proofs[i].append(leaves[p ^ 1])
            places[i] = p // 2
        leaves = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], proofs


def expected(rows):
    languages = sorted({r[3] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = {
        lang: sorted((r for r in rows if r[3] == lang), key=lambda r: (r[1] is not None, r[1] or 0, leaf(r))) for lang in languages
    }
    trees = {lang: tree([leaf(r) for r in members[lang]]) for lang in languages}
    root, above = tree([trees[lang][0] for lang in languages])
    return sorted(
        (leaf(r), trees[lang][0], root, digest(*proof, *top))
        for lang, top in zip(languages, above)
        for r, proof in zip(members[lang], trees[lang][1])
    )


def test_proofs_equal_a_plain_hash_tree(spark):
    rows = [("x", i, f"s{i % 3}", "en", i, f"téxt {i} " * (i % 5), 1) for i in range(75)]
    rows += [("x", i, None, None, None, None, 1) for i in (90, 91, 92)] + [("x", None, "s", "de", 4, "", None)]
    rows += [("x", 80, "s", "", 4, "a" * 200_000, None), ("x", 7, "s0", "en", 1, "again", 1), ("x", None, None, "fr", None, "b", 1)] + [rows[3]] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    for bits in (2, 14):
        proofs = manifest.document_proofs(docs, block_bits=bits).withColumns(
            {"proof": manifest.proof_hash(F.col("path")), "folded": manifest.folded(F.col("claimed"), F.col("path"))}
        )
        found = proofs.collect()
        assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)
        assert all(r.folded == r.root for r in found)


def test_a_changed_document_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([("x", i, "s", "en", i, "t", 1) for i in range(9)], SCHEMA)
    changed = manifest.document_hash(n_chars=F.when(F.col("doc_id") == 4, 99).otherwise(F.col("n_chars")))
    proofs = manifest.document_proofs(docs, claimed=changed)
    wrong = proofs.where(manifest.folded(F.col("claimed"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([("x", 5, "s", "en", 1, "t", 1)], SCHEMA)
    (only,) = manifest.document_proofs(docs).collect()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert manifest.document_proofs(docs.limit(0)).count() == 0


def test_missing_nodes_are_just_enough():
    random = np.random.default_rng(1)
    for total in (1, 2, 3, 7, 16, 37):
        levels, size = [], total
        while size > 1:
            levels.append(size)
            size = (size + 1) // 2
        for _ in range(20):
            places = random.choice(total, random.integers(1, total + 1), replace=False)
            asked = set(manifest.missing_nodes(places, total))
            wanted = {(at, (p >> at) ^ 1) for p in places.tolist() for at, n in enumerate(levels) if (p >> at) ^ 1 < n}
            own = {(at, p >> at) for p in places.tolist() for at in range(len(levels))}
            assert asked == wanted - own
