"""Language identification with a sparse linear model on character n-grams.

Features are the TF-IDF weights of hashed n-grams of letters. A multinomial
logistic regression is fitted by follow-the-regularised-leader steps under an
elastic-net penalty, which leaves most weights at exactly zero. The scores are
then divided by a temperature, chosen on rows that took no part in fitting, so
that they can be read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import bounded_slices, code_points, kept_aside
from clickpulse.llm.sampling import labelled_sample

ORDERS = (1, 2, 3)
BUCKET_BITS = 16
UNDETERMINED = "und"


class LetterNumbers:
    """The lower-case letter's number for each code point; anything but letters is 0.

    A code point is looked at when it first occurs.
    """

    def __init__(self):
        self.number = np.zeros(0x110000, dtype=np.uint32)
        self.seen = np.zeros(0x110000, dtype=bool)

    def of(self, codes: np.ndarray) -> np.ndarray:
        if not self.seen[codes].all():
            for code in np.unique(codes[~self.seen[codes]]).tolist():
                self.seen[code] = True
                self.number[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
        return self.number[codes]


LETTERS = LetterNumbers()


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every n-gram of every order, the text it stands in, and each text's number of letters.

    Runs of other characters count as one space, also at a text's ends, and
    n-grams do not reach from one text into another. Spaces alone are no n-gram.
    """
    codes, offsets = code_points([f" {t} " for t in texts])
    letters = LETTERS.of(codes)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    n_letters = np.bincount(text[letters > 0], minlength=len(texts))
    kept = (letters > 0) | np.concatenate([[True], (letters[:-1] > 0) | (text[1:] != text[:-1])])
    letters, text = letters[kept], text[kept]
    buckets, owners = [], []
    value = np.zeros(len(letters), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        length = len(letters) - order + 1
        if length <= 0:
            break
        value = value[:length] * np.uint32(0x01000193) + letters[order - 1 :] + np.uint32(order)
        if order in ORDERS:
            whole = text[:length] == text[order - 1 :]
            if order == 1:
                whole &= letters > 0
            buckets.append(((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))[whole])
            owners.append(text[:length][whole])
    return np.concatenate(buckets), np.concatenate(owners), n_letters


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Labels, weights per bucket and label (IDF included), biases and temperature."""

    labels: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest label of each text and its probability; ``und`` and 0 for texts without letters."""
        if not texts or not self.labels:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        bucket, text, n_letters = ngram_buckets(texts)
        number = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        scores = np.stack([np.bincount(text, weights=w[bucket], minlength=len(texts)) for w in self.weights.T], axis=1)
        chance = softmax((scores / number[:, None] + self.bias) / self.temperature)
        best = chance.argmax(axis=1)
        known = n_letters > 0
        return [self.labels[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], np.where(
            known, chance[np.arange(len(texts)), best], 0.0
        )


def fit(
    texts: list[str],
    labels: list[str],
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 2,
) -> LanguageModel:
    """Fit the model to labelled texts; every fifth one is kept for the temperature.

    ``alpha`` and ``beta`` set the step sizes, ``l1`` and ``l2`` the penalties.
    """
    names = sorted(set(labels))
    if not names:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0)
    target = np.array([names.index(x) for x in labels])
    rows = []
    for text in texts:
        bucket, _, _ = ngram_buckets([text])
        found, count = np.unique(bucket, return_counts=True)
        rows.append((found, count / max(len(bucket), 1)))
    frequency = np.zeros(1 << BUCKET_BITS)
    for found, _ in rows:
        frequency[found] += 1
    idf = (np.log((1 + len(rows)) / (1 + frequency)) + 1) * 20.0
    z, n = np.zeros((1 + len(idf), len(names))), np.zeros((1 + len(idf), len(names)))

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    held = np.arange(len(rows)) % 5 == 4 if len(rows) >= 10 else np.zeros(len(rows), dtype=bool)
    for _ in range(epochs):
        for i in np.flatnonzero(~held):
            at, x = np.append(rows[i][0], len(idf)), np.append(rows[i][1] * idf[rows[i][0]], 1.0)
            w = weights(at)
            wrong = softmax(x @ w)
            wrong[target[i]] -= 1
            step = x[:, None] * wrong
            root = np.sqrt(n[at] + step**2)
            z[at] += step - (root - np.sqrt(n[at])) / alpha * w
            n[at] += step**2
    w = weights(slice(None))
    model = LanguageModel(names, w[:-1] * idf[:, None], w[-1], 1.0)
    if held.any():
        scores = np.stack([(rows[i][1] @ model.weights[rows[i][0]]) + model.bias for i in np.flatnonzero(held)])
        right = target[held]
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row's key falls into the part kept from learning: by the checksum of its decimal text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from each whole text, in one pass.

    The text ``und`` with score 0 stands for null texts and texts without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text", 1_000_000):
                label, score = shared.value.predict([t or "" for t in part.column("text").to_pylist()])
                columns = [part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(label, pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    schema = docs.select(names).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(names).mapInArrow(predict, schema)


def language_model(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """A model learnt from ``text`` and ``lang`` of at most about ``per_language`` labelled rows of each language.

    Rows whose ``doc_id`` leaves remainder 1 (checksum by 3) stay out for measuring accuracy.
    """
    known = docs.select("doc_id", "text", "lang").where(~held_out("doc_id", 3, 1) & F.col("text").isNotNull())
    sample = labelled_sample(known, "lang", "doc_id", per_language)
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every whole document, with its probability; ``held_out`` marks rows kept from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    asked = docs.select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    return predict_languages(asked, language_model(docs)).drop("text")


def in_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without documents whose language cannot be told: no letters, or a probability below ``least``.

    Null and empty texts have no letters. Without any labelled row there is
    nothing to learn from, and only documents without letters go. Repeated rows
    and all columns stay as they are; an empty table stays empty.
    """
    model = language_model(docs)
    if not len(model.labels):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    inner, back = kept_aside(docs, ("lang_pred", "score"))
    found = predict_languages(inner, model)
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least))
    return known.select(inner.columns).withColumnsRenamed(back)
