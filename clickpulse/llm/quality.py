"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. What speaks for either are coarse
features of the line and of the lines before and behind it, and the state of
its neighbours. Forward-backward sums give each line's probability of being
good, and a document's quality is their mean, weighted by the lines' lengths.
Labels exist for whole documents only; in learning, each line takes its document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import bounded_slices, code_points, kept_aside
from clickpulse.llm.language import held_out
from clickpulse.llm.sampling import labelled_sample

KINDS = 7
LOWER, UPPER, DIGIT, SPACE, STOP, MARK, OTHER = range(KINDS)
BINS = 12


class CharacterKinds:
    """Each code point's kind: letters (by case), digit, white space, sentence mark, symbol, other."""

    def __init__(self):
        self.kind = np.full(0x110000, 255, dtype=np.uint8)

    @staticmethod
    def _kind(c: str) -> int:
        if c.isalpha():
            return UPPER if c.isupper() else LOWER
        if c.isdigit():
            return DIGIT
        if c.isspace():
            return SPACE
        return STOP if c in ".,;:?'\"-()" else MARK if c.isprintable() else OTHER

    def of(self, codes: np.ndarray) -> np.ndarray:
        found = self.kind[codes]
        if (found == 255).any():
            for code in np.unique(codes[found == 255]).tolist():
                self.kind[code] = self._kind(chr(code))
            found = self.kind[codes]
        return found


CHARACTERS = CharacterKinds()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (line by feature), lengths and text offsets of all lines; every text has at least one line.

    Features are shares of the character kinds, the mean word length, the share
    of words that equal the word before or the one before that, the share of
    characters repeated at once, and the length.
    """
    codes, offsets = code_points([f"{t}\n" for t in texts])
    ends = np.flatnonzero(codes == 10) + 1
    starts = np.concatenate([[0], ends[:-1]])
    length = (ends - starts).astype(np.float64)
    kind = CHARACTERS.of(codes)
    of_lines = lambda x: np.add.reduceat(x, starts, dtype=np.float64)
    shares = [of_lines(kind == k) / length for k in (UPPER, DIGIT, SPACE, STOP, MARK, OTHER)]
    doubled = np.concatenate([[False], (codes[1:] == codes[:-1]) & (kind[1:] != SPACE)])
    inside = kind != SPACE
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    line = np.searchsorted(ends, first, side="right")
    n_words = np.maximum(np.bincount(line, minlength=len(ends)), 1)
    if len(first):
        place = np.arange(len(codes))
        begun = np.zeros(len(codes), dtype=np.int64)
        begun[first] = first
        in_word = (place - np.maximum.accumulate(begun) + 1).astype(np.uint64)
        value = (codes.astype(np.uint64) + np.uint64(7)) ** np.uint64(2) * in_word * inside
        word = np.add.reduceat(value, first)
        same = lambda k: np.bincount(line[k:][(word[k:] == word[:-k]) & (line[k:] == line[:-k])], minlength=len(ends)) / n_words
        again = [same(1), same(2)]
    else:
        again = [np.zeros(len(ends))] * 2
    columns = [*shares, of_lines(inside) / n_words / 20, *again, of_lines(doubled) / length, np.log(length) / 10]
    return np.stack(columns, axis=1), length, np.searchsorted(ends, offsets, side="right")


@dataclass
class LineModel:
    """Bin edges of each feature, weights of the bins for the line before, itself and the next, and transitions."""

    edges: np.ndarray
    weights: np.ndarray
    between: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Each feature's bin, numbered through all features."""
        found = [np.searchsorted(e, x, side="right") + i * BINS for i, (e, x) in enumerate(zip(self.edges, features.T, strict=True))]
        return np.stack(found, axis=1)

    def line_scores(self, bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """What the features say for good against bad; a text's first and last line lack a neighbour."""
        before, own, behind = (w[bins].sum(axis=1) for w in self.weights)
        score = own.copy()
        first = np.zeros(len(own), dtype=bool)
        first[offsets[:-1]] = True
        score[1:] += np.where(first[1:], 0, before[:-1])
        score[:-1] += np.where(first[1:], 0, behind[1:])
        return score


def marginals(score: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and expected counts of the four transitions.

    All texts advance together, one line at a time; the longest texts come
    first, so those that still run are always the first rows.
    """
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    starts, counts = offsets[:-1][order], counts[order]
    running = np.searchsorted(-counts, -np.arange(int(counts[0])), side="left") if len(counts) else np.zeros(0, int)
    local = np.exp(np.stack([np.zeros(len(score)), np.clip(score, -30, 30)], axis=1))
    local /= local.sum(axis=1, keepdims=True)
    move = np.exp(between)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = local[at] * (forward[at - 1] @ move if t else 1.0)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(running) - 1, 0, -1):
        at = starts[: running[t]] + t
        ahead = local[at] * backward[at]
        back = ahead @ move.T
        pair = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def document_scores(model: LineModel, texts: list[str]) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities of being good."""
    if not texts:
        return np.zeros(0)
    features, length, offsets = line_features(texts)
    good, _ = marginals(model.line_scores(model.bins(features), offsets), offsets, model.between)
    return np.clip(np.add.reduceat(good * length, offsets[:-1]) / np.add.reduceat(length, offsets[:-1]), 0, 1)


def fit(texts: list[str], good: np.ndarray, rounds: int = 120, penalty: float = 1e-3) -> LineModel:
    """Maximise the labels' likelihood by adaptive gradient steps; without texts all lines score one half."""
    n_features = len(line_features([""])[0][0])
    model = LineModel(np.zeros((n_features, BINS - 1)), np.zeros((3, n_features * BINS)), np.zeros((2, 2)))
    if not texts:
        return model
    features, length, offsets = line_features(texts)
    model.edges = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = model.bins(features)
    counts = np.diff(offsets)
    label = np.repeat(good.astype(np.float64), counts)
    seen = np.zeros((2, 2))
    for state in (0, 1):
        seen[state, state] = (counts[good == state] - 1).sum()
    first = np.zeros(len(label), dtype=bool)
    first[offsets[:-1]] = True
    mean, square = [np.zeros_like(model.weights), np.zeros((2, 2))], [np.zeros_like(model.weights), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        chance, expected = marginals(model.line_scores(bins, offsets), offsets, model.between)
        wrong = label - chance
        sources = (np.where(first[1:], 0, wrong[1:]), wrong, np.where(first[1:], 0, wrong[:-1]))
        spans = (bins[:-1], bins, bins[1:])
        size = model.weights.shape[1]
        slope = np.stack([
            np.bincount(b.ravel(), weights=np.repeat(s, n_features), minlength=size) for s, b in zip(sources, spans, strict=True)
        ])
        slopes = [slope / len(label) - penalty * model.weights, (seen - expected) / len(label) - penalty * model.between]
        for i, (value, g) in enumerate(zip((model.weights, model.between), slopes, strict=True)):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g**2
            value += 0.1 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return model


def quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 800) -> LineModel:
    """A model learnt from at most about ``per_label`` documents of either label.

    Documents whose ``doc_id`` leaves remainder 0 (checksum by 5) stay out for measuring accuracy.
    """
    marked = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & ~held_out("doc_id", 5, 0))
    chosen = labelled_sample(marked.distinct(), "quality", "doc_id", per_label)
    spark = docs.sparkSession
    # At most 2 x per_label ids: small enough for every task.
    wanted = spark.createDataFrame(chosen.to_pandas(), "doc_id long, quality int")
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(wanted), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(rows["text"].to_pylist(), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) of each whole text.

    Null texts count as empty. An empty text is one empty line and gets that line's score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text", 1_000_000):
                found = document_scores(shared.value, [t or "" for t in part.column("text").to_pylist()])
                columns = [*(part.column(c) for c in names), pa.array(found), pa.array((found >= threshold).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, [*names, "score", "predicted"])

    schema = docs.select(names).schema.add("score", "double").add("predicted", "integer")
    return docs.select(names).mapInArrow(score, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every whole document; ``held_out`` marks rows kept from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs.select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out")), model).drop("text")


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose quality is predicted to be bad.

    Null texts count as empty ones. Without labels every document scores one
    half and stays. Repeated rows and all columns stay as they are; an empty
    table stays empty.
    """
    inner, back = kept_aside(docs, ("score", "predicted"))
    found = score_quality(inner, quality_model(docs, labels))
    return found.where("predicted = 1").select(inner.columns).withColumnsRenamed(back)
