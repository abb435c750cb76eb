"""License scans against looking for every phrase at every word. All texts are made up for the tests."""

import random
import re

from clickpulse.llm import licenses


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(found, phrase):
    size = len(phrase.split())
    return [i for i in range(len(found) - size + 1) if found[i : i + size] == phrase.split()]


def test_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    pieces = ["GNU General", "Public License", "gnu general public license", "Apache", "License,", "CC BY-NC", "cc by", "MIT", "mit license.", "été", "\x00 7", "and"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(60)] + [None, "", " .. ", "mit"]
    texts += ["cc by " * 30_000, "MIT License"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, texts[0], 1, "x"), (None, "mit license", 1, "x"), (None, "mit license", 1, "x")]
    found = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string, row int, template string")).collect()
    got = sorted((str(r.doc_id), r.n_words, sorted((s.label, s.first) for s in r.found if s.exact)) for r in found)
    want = []
    for doc_id, text, *_ in rows:
        own = words(text)
        want.append((str(doc_id), len(own), sorted((label, i) for phrase, label in licenses.PHRASES.items() for i in places(own, phrase))))
    assert got == sorted(want)


def test_changed_notices_are_found(spark):
    notice = next(t for t, label in licenses.NOTICES.items() if label == "bsd").split()
    other = [f"w{i}" for i in range(40)]
    rows = [
        (1, " ".join(other + notice + other)),
        (2, " ".join(other + notice[:6] + ["new", "words"] + notice[6:] + other)),
        (3, " ".join(other + notice[:9] + notice[10:] + other)),
        (4, " ".join(other + notice[:9] + other)),
        (5, " ".join(notice[:9] + other + notice[9:])),
    ]
    found = {r.doc_id: r.found for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[s.label for s in found[i]] for i in range(1, 6)] == [["bsd"], ["bsd"], ["bsd"], [], []]
    assert (found[1][0].first, found[1][0].last, found[1][0].score) == (40, 40 + len(notice) - 1, 1.0)
    assert found[2][0].last == 42 + len(notice) - 1 and found[2][0].score < 1
    assert licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0
