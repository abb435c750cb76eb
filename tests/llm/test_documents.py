"""Near copies, fingerprints, archives, neighbours and mixing on small rows made up for the tests."""

import base64
import gzip
import hashlib
import io
import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm import fingerprints, mixing, near_copies, neighbours, warc
from clickpulse.llm.components import connected_components


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def similarity(a, b):
    """Probability Jaccard similarity of two lists of words, as it is defined."""
    x, y = (Counter(tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))) for t in (a, b))
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in every) for i in x.keys() & y.keys())


def test_near_copies_equal_brute_force(spark):
    rng, texts = random.Random(3), {}
    for group in range(12):
        base = words(group, 150)
        for copy in range(8):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
            texts[group * 100 + copy] = text
    expected = {i: i for i in texts}
    near = [(a, b) for a in texts for b in texts if a // 100 == b // 100 and a < b and similarity(texts[a], texts[b]) >= 0.8]
    for _ in texts:
        for a, b in near:
            expected[a] = expected[b] = min(expected[a], expected[b])
    rows = [(i, " ".join(t), "x") for i, t in texts.items()]
    # The same text twice over has the same shares of shingles; two texts may share an id.
    rows += [(6000, " ".join(texts[0] * 2), "x"), (6001, " ".join(words(77, 90)), "x"), (6001, " ".join(words(78, 90)), "x")]
    expected |= {6000: 0, 6001: 6001}
    rows += [(5000, "", "x"), (5001, "", "x"), (5002, None, "x"), (5003, None, "x"), (5004, "a b", "x"), (5005, "a b", "x"), (5005, "a b", "x")]
    expected |= {5000: 5000, 5001: 5000, 5002: 5002, 5003: 5003, 5004: 5004, 5005: 5004}
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    found = near_copies.near_copy_classes(docs).collect()
    assert len(found) == len(rows) and {r.doc_id: r.class_id for r in found} == expected
    kept = near_copies.one_of_each_class(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted([*set(expected.values()), 6001])
    assert near_copies.near_copy_classes(docs.limit(0)).count() == 0


def test_signatures_estimate_probability_jaccard():
    a, b = {1: 3.0, 2: 1.0, 3: 2.0}, {1: 1.0, 2: 1.0, 4: 4.0}
    common = a.keys() & b.keys()
    exact = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in a.keys() | b.keys()) for d in common)
    flat = [(i, e, w) for i, s in enumerate((a, b)) for e, w in s.items()]
    text, shingle, weight = (np.array(x) for x in zip(*flat))
    found = near_copies.signatures(text, shingle.astype(np.uint64), weight, 2, 20_000)
    assert abs((found[0] == found[1]).mean() - exact) < 0.02


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_fingerprints_follow_edits(spark):
    rows = [(i, " ".join(words(i, 20 + 40 * (i % 5)))) for i in range(40)] + [(50, None), (51, ""), (52, rows_text := "same text"), (53, rows_text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(rows, reverse=True)
    for at, (doc_id, text) in enumerate(order):
        text, following = text or "", order[(at + 1) % len(order)][1] or ""
        third = len(text) // 3
        changed = text[: len(text) - third] + following[:third]
        assert found[doc_id].n_chars == len(text) and found[doc_id].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert found[53].near_next == 1 and found[51].near_next == 1 and found[52].near_next == 0
    long = [found[i] for i in range(1, 40) if i % 5]
    assert min(r.near_edited for r in long) > max(r.near_next for r in long)
    classes = {r.doc_id: r.class_id for r in fingerprints.similar_fingerprints(docs.sparkSession.createDataFrame(list(found.values()))).collect()}
    assert classes[53] == 52 and 3 not in classes


def test_similar_fingerprints_at_the_threshold(spark):
    rng, rows = np.random.default_rng(5), []
    for group in range(60):
        bits = rng.integers(0, 2, fingerprints.BITS, dtype=np.uint8)
        for copy in range(2):
            rows.append((1000 + group * 2 + copy, np.packbits(bits).tobytes().hex()))
            bits[rng.choice(fingerprints.BITS, 146, replace=False)] ^= 1
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    classes = {r.doc_id: r.class_id for r in fingerprints.similar_fingerprints(prints).collect()}
    assert classes == {i: i - i % 2 for i in range(1000, 1120)}


def test_links_grow_with_the_texts_and_not_their_square():
    rng = np.random.default_rng(8)
    for texts in (300, 600, 1200):
        # Copies of copies: some are only joined through others.
        bits = rng.integers(0, 2, (texts, fingerprints.BITS), dtype=np.uint8)
        for i in range(texts // 10, texts):
            bits[i] = bits[rng.integers(i)]
            bits[i, rng.choice(fingerprints.BITS, rng.integers(1, 150), replace=False)] ^= 1
        words = np.packbits(bits, axis=1).view(np.uint64)
        key = np.sort(rng.integers(0, 2, texts))
        links = fingerprints.bucket_links(key, np.arange(texts), words, 147)
        signs = bits.astype(np.float32) * 2 - 1
        near = ((fingerprints.BITS - signs @ signs.T) / 2 <= 147) & (key[:, None] == key[None])
        assert near[links[0], links[1]].all() and links.shape[1] <= 2 * texts
        own = np.eye(texts, dtype=bool)
        own[links[0], links[1]] = own[links[1], links[0]] = True
        assert (labels(own) == labels(near)).all()


def labels(near):
    """The smallest row that each row is joined to, directly or through others."""
    least, before = np.arange(len(near)), None
    while before is None or (least != before).any():
        before, least = least, np.where(near, least[None, :], len(near)).min(axis=1)
    return least


def test_documents_have_the_class_of_similar_ones(spark, scratch):
    text = " ".join(words(1, 2000))
    rows = [(7, text), (3, text + " end"), (5, " ".join(words(2, 2000))), (None, text), (8, None), (9, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = fingerprints.document_fingerprints(spark, scratch).collect()
    assert {r.doc_id: r.class_id for r in found} == {7: 3, 3: 3, 5: 5, None: 3, 8: 8, 9: 8} and len(found) == len(rows)


def test_fingerprint_of_one_row(spark):
    one = fingerprints.fingerprint_documents(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")).collect()
    assert len(one) == 1 and one[0].near_next == 1 and one[0].edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()


def test_normalised_archive_reads_record_by_record():
    records = [warc.record(i, f"http://a/{i}\n", b"x" * size, None, "2026-01-01T00:00:00Z") for i, size in enumerate((0, 5, 3_000_000))]
    target, index = io.BytesIO(), io.BytesIO()
    assert warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target, index) == 3
    for entry, whole in zip(map(json.loads, index.getvalue().splitlines()), records, strict=True):
        assert gzip.decompress(target.getvalue()[entry["offset"] :][: entry["length"]]) == whole


@pytest.mark.parametrize("together", [1, 50_000])
def test_archives_keep_all_pages(spark, monkeypatch, together):
    monkeypatch.setattr(warc, "PAGES_TOGETHER", together)
    rows = [(3, "u", "same"), (1, None, "same"), (2, "u", "é"), (4, "u", None), (5, "u", ""), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = warc.new_folder(spark, "archives")
    found = {r.page_id: tuple(r)[1:] for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    digest = lambda x: base64.b32encode(hashlib.sha1(x).digest()).decode()
    same, empty = (4, digest(b"same")), (0, digest(b""))
    assert found == {
        1: (*same, "response", None), 3: (*same, "revisit", 1), None: (*same, "revisit", 1),
        2: (2, digest("é".encode()), "response", None), 4: (*empty, "response", None), 5: (*empty, "revisit", 4),
    }


def test_neighbours_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    # Halves, so that equal inner products are exactly equal.
    vectors = {i: (rng.integers(-6, 7, 6) / 2 + [0, 0, 0, 0, 0, 4]).tolist() for i in range(200)} | {i: [1.0, 0.0, 0.0, 0.0, 0.0, 2.0] for i in range(200, 300)}
    odd = [(300, None), (301, [0.0] * 6), (302, [math.nan] * 6), (303, [1.0]), (304, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (0, vectors[0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, "vec_id", "embedding", share=1.0).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    assert len(got) == len(found) == 15 * 20
    for query in range(0, 300, 20):
        exact = {i: float(np.dot(v, vectors[query])) for i, v in vectors.items() if i != query}
        best = sorted(exact, key=lambda i: (-round(exact[i], 9), i))[:20]
        assert [got[query, k][0] for k in range(1, 21)] == best
        assert all(abs(got[query, k][1] - exact[i]) < 1e-12 for k, i in enumerate(best, 1))


def test_mix_meets_weights_and_limits(spark):
    rows = [(i, "a b c d", "big", "x") for i in range(3000)] + [(9000 + i, "a b c d", "small", "x") for i in range(300)]
    rows += [(9500 + i, "a b c d", None, "x") for i in range(300)] + [(9900, None, None, "x"), (9901, "", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight string")
    mix = mixing.mix_sources(docs, repetitions=2.0).toPandas()
    times = mix[mix["source"] == "small"].groupby("doc_id").size()
    assert times.min() >= 1 and times.max() <= 2 and 598 <= times.sum() <= 600
    tokens = mix["text"].fillna("").str.split().str.len().groupby(mix["source"], dropna=False).sum()
    for source, weight in mix.groupby("source", dropna=False)["weight"].first().items():
        got = tokens[source] if isinstance(source, str) else tokens[tokens.index.isna()].iloc[0]
        assert 0 <= weight * 14400 - got + 1e-6 <= 4 + 1e-5
    assert "empty" not in set(mix["source"]) and mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_long_document_does_not_end_a_pass(spark):
    # In either source, one document is longer than what is left of the quota for the second pass.
    rows = [(i, "a b c d e", "a") for i in range(1000)] + [(5000 + i, "a b c d e " * (2000 if i == 7 else 1), "b") for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        mix = mixing.mix_sources(docs, budget=0.8, seed=seed).toPandas()
        for source, rows_read in mix.groupby("source"):
            quota = rows_read["weight"].iloc[0] * 0.8 * 27495
            read = rows_read["text"].str.split().str.len().sum()
            assert quota - 12 <= read <= quota + 1e-6, (source, quota, read)


def test_mixed_order_interleaves_sources(spark):
    rows = [(i, "a b", "ab"[i % 2], 1, 2, 3, 4, 5, 6.0, 7) for i in range(400)]
    kinds = "doc_id long, text string, source string, tokens int, quota int, whole int, weight int, identity int, position double, parts int"
    docs = spark.createDataFrame(rows, kinds)
    mix = mixing.in_mixed_order(docs)
    read = [tuple(r) for r in mix.collect()]
    assert mix.columns == docs.columns and sorted(read) == rows
    assert 60 < sum(r[2] == "a" for r in read[:200]) < 140 and read != rows


def test_mix_meets_entropy(spark):
    sizes = spark.createDataFrame([("=a", 900, 9), ("=b", 90, 9), ("=c", 10, 1)], "key string, tokens long, docs long")
    weights = [r.weight for r in mixing.mixing_plan(sizes, 1.0, 2.0, entropy=0.9).collect()]
    assert abs(-sum(w * math.log(w) for w in weights) / math.log(3) - 0.9) < 1e-6
