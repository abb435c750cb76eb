"""Spelling variants against comparing all pairs of words. All words are made up for the tests."""

import random

from clickpulse.llm import spelling
from tests.test_plans import plan_of


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def expected(counts, letters):
    near = {w: {e for e in edits(w, letters) if e in counts and e != w} for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


def test_variants_equal_comparing_all_words(spark):
    rng, counts = random.Random(5), {}
    for length in [*range(7, 20), 63, 64, 65, 66, 90]:
        for _ in range(6):
            word = "".join(rng.choice("abé") for _ in range(length))
            counts[word] = rng.choice([5, 3000])
            for _ in range(12):
                word = rng.choice(list(edits(word, "abé")))
                counts.setdefault(word, rng.choice([2, 2, 30, 30, 400]))
    counts |= {"aaaaaaaa": 9, "aaaaaaa": 100, "aaaaaaaaa": 100}
    rows = [*counts.items(), (None, 4)]
    found = spelling.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in rows], "word string, n long, form string"))
    assert sorted(map(tuple, found.collect())) == expected(counts, "abé")
    assert any(r[2] not in (r[0], r[1]) for r in expected(counts, "abé"))


def test_words_of_documents(spark):
    docs = [(1, "Études, ÉTUDES études_2 short", "x"), (2, None, "x"), (None, "", "x"), (3, "longest1longest " * 2, "x")]
    words = spelling.document_words(spark.createDataFrame(docs, "doc_id long, text string, word string"), shortest=6)
    found = {r.word: r.n for r in spelling.word_counts(words, shortest=6).collect()}
    assert found == {"longest": 4, "Études": 2}
    assert spelling.spelling_variants(spelling.word_counts(words.limit(0))).count() == 0


def test_open_pieces_cover_a_word():
    for length in range(1, 65):
        pieces = spelling.open_pieces(length)
        assert [i for s, e in pieces for i in range(s, e)] == list(range(length))
        assert max(e - s for s, e in pieces) <= spelling.OPEN_CHARACTERS


def test_pieces_of_words_are_never_broadcast(spark):
    # a range, as Spark knows that it is small
    counts = spark.range(2).selectExpr("concat('letter', repeat('s', int(id) + 1)) AS word", "id + 2 AS n")
    assert "Broadcast" not in plan_of(spelling.near_words(counts))
