"""Grouping the spelling variants of a corpus' words, such as ``recieve`` with ``receive``.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Such an edit touches only one half of a word: cut into two
disjoint chunks, a word shares one of them with the other word, at most one
place away. Half a word is common to thousands of others, though, so the half
that was edited is cut again in the same way, until at most three characters
are left open. The other word offers all its pieces that lie within one place of
a chunk. Equal pieces join, and the pairs are verified.

A key thus leaves open three characters and no more. How many words can share
it depends on the alphabet and not on the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
OPEN_CHARACTERS = 3
LONGEST = 64


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word``, in lower case, for every run of at least ``shortest`` letters in every whole text."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS + "{" + str(shortest) + ",}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("word"))


def word_counts(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Every different ``word`` of at least ``shortest`` characters that occurs ``least`` times, and its count ``n``."""
    return words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def open_pieces(length: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of a word that an edit may lie in, the rest being equal."""

    def halves(start: int, end: int) -> list[tuple[int, int]]:
        if end - start <= OPEN_CHARACTERS:
            return [(start, end)]
        middle = (start + end) // 2
        return halves(start, middle) + halves(middle, end)

    middle = length // 2
    return halves(0, middle) + halves(middle, length)


def _keys(counts: DataFrame, longer: int) -> DataFrame:
    """A row for every open piece of every word, seen as ``longer`` characters longer than the word it is compared with.

    ``key`` stands for the characters before and after the piece. Words of more
    than ``LONGEST`` characters work out the pieces' number from their length.
    """
    size = F.char_length("word") - longer
    cuts = F.array(*[F.array(*[F.struct(F.lit(s).alias("s"), F.lit(e).alias("e")) for s, e in open_pieces(n)]) for n in range(LONGEST + 1)])
    # Beyond the table, consecutive pieces of three characters serve as well: any disjoint cover does.
    regular = F.transform(F.sequence(F.lit(0), size - 1, F.lit(OPEN_CHARACTERS)), lambda s: F.struct(s.alias("s"), F.least(s + OPEN_CHARACTERS, size).alias("e")))
    rows = counts.select("word", "n", size.alias("size"), F.explode(F.when(size <= LONGEST, F.get(cuts, size)).otherwise(regular)).alias("cut"))
    before = F.substring("word", F.lit(1), F.col("cut.s"))
    after = F.substring("word", F.col("cut.e") + longer + 1, F.col("size"))
    return rows.select("word", "n", F.col("cut.s").alias("start"), F.xxhash64("size", "cut.s", before, after).alias("key"))


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of near words, once each: ``a``, ``b`` and how often they occur, ``n_a`` and ``n_b``."""
    whole = _keys(counts, 0).select(F.col("word").alias("a"), F.col("n").alias("n_a"), "start", "key")

    def pairs(longer: int) -> DataFrame:
        other = _keys(counts, longer).select(F.col("word").alias("b"), F.col("n").alias("n_b"), "key")
        # Where an edit fits several pieces, the first one counts: the rest from that piece on differs.
        first = (F.col("start") == 0) | (F.substring("a", F.col("start") + 1, F.char_length("a")) != F.substring("b", F.col("start") + longer + 1, F.char_length("b")))
        near = F.levenshtein("a", "b", 1) == 1
        # Each word makes many rows of a small file; going by the file's size, Spark would gather them all to broadcast them.
        found = whole.join(other.hint("merge"), "key").where(first & near)
        return (found.where("a < b") if longer == 0 else found).select("a", "b", "n_a", "n_b")

    return pairs(0).unionByName(pairs(1))


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """The usual spelling of every word in ``counts`` (columns ``word``, each once, and ``n``).

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A
    word's form is the most frequent of its near words (the first in order of
    code points, if several are) if that occurs at least ``times`` as often as
    the word, otherwise null. Its root is where its forms lead in the end: the
    word itself if it has none. ``n_near`` counts its near words, and
    ``form_n`` is the form's count. Null words take no part, and an empty table
    gives an empty result.
    """
    counts = stored(counts.select("word", "n").where("word is not null"), "word-counts")
    pairs = near_words(counts)
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("m")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("m")),
    ))
    best = F.min(F.struct((-F.col("m")).alias("m"), "other")).alias("best")
    near = pairs.select(both.alias("x")).select("x.*").groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = F.col("best.m") * -1 >= times * F.col("n")
    words = counts.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.m")).alias("form_n"),
    )
    words = stored(words, "word-forms")

    # Each form is far more frequent than its word, so chains are short; every step doubles the part that is known.
    roots = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return words.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
