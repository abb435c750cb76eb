"""Byte-pair encoding as a streaming transducer, and decoding as an incremental state machine.

The merge list of a tokenizer file bounds how far a later symbol can change an
earlier token (``sufficient_lookahead``). The encoder reads symbols one after
another and emits a token as soon as that many symbols follow it, so a word of
any length needs constant memory and gives the tokens of the whole word.

Words repeat, so ``WordCache`` remembers the tokens of a bounded number of
words, and whole columns are encoded by looking up their different words.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.columns import bounded_slices, ranges, words

WORD_FILE = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from code point 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], end: str = "") -> int | None:
    """How many symbols after a token settle it, whatever follows; None if this merge list has no such bound here.

    Let the tokens of a prefix, and of the prefix with more text behind it,
    agree up to some point. Applying the next merge (u, v) moves that point
    left by at most the length of u, and only if u ends there and v begins
    there. A later merge (u', v') moves it on only if v' begins with that u.
    The longest such chain of merges in their order is the bound. It needs
    every part of a merge to be complete before that merge's turn.
    """
    made = {}
    for rank, (u, v) in enumerate(merges):
        made[u + v] = rank
    if any(made.get(part, -1) >= rank for rank, pair in enumerate(merges) for part in pair):
        return None
    length = lambda part: len(part) - (len(end) if end and part.endswith(end) else 0)
    longest: dict[str, int] = {}
    for u, v in merges:
        chain = length(u) + max((longest.get(v[:k], 0) for k in range(1, len(v) + 1)), default=0)
        longest[u] = max(longest.get(u, 0), chain)
    return max(longest.values(), default=0)


class Vocabulary:
    """Merges, ids and text rules of a tokenizer file with the BPE model.

    Read are the parts that such files use here: NFC, white-space replacement
    and lower case; a split pattern whose matches are kept; byte-level
    symbols; an end-of-word suffix; special tokens. Others raise an error.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-level BPE files are supported")
        normalizer = spec.get("normalizer") or {"type": "Sequence", "normalizers": []}
        steps = [x["type"] for x in normalizer.get("normalizers", [normalizer])]
        if not set(steps) <= {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"unknown text normalisation {steps}")
        split = [x for x in spec["pre_tokenizer"].get("pretokenizers", []) if x["type"] == "Split"]
        if len(split) != 1 or split[0]["behavior"] != "Removed" or not split[0]["invert"]:
            raise ValueError("a split pattern whose matches are the words is needed")
        self.nfc, self.lower = "NFC" in steps, "Lowercase" in steps
        self.pattern = regex.compile(split[0]["pattern"]["Regex"])
        self.end = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ids: dict[str, int] = model["vocab"]
        # Both by number, so that a word's next merge is the least of its pairs' values.
        self.merges = {
            self.ids[u] << 20 | self.ids[v]: rank << 20 | self.ids[u + v] for rank, (u, v) in enumerate(merges)
        }
        self.lookahead = sufficient_lookahead(merges, self.end)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.bytes = byte_symbols()
        self.byte_level_text = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        self.symbols = [self.ids.get(c, 0) for c in self.bytes]
        self.last_symbol = {self.ids[c]: self.ids[c + self.end] for c in self.bytes if c + self.end in self.ids}
        self.size = max([*self.ids.values(), *self.special.values()], default=-1) + 1
        self.lengths = {i: len(t) - (len(self.end) if self.end and t.endswith(self.end) else 0) for t, i in self.ids.items()}

    def _normal(self, text: str) -> str:
        if self.nfc and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Each letter is lowered for itself: a final sigma has no form of its own.
        return text.replace("Σ", "σ").lower() if self.lower else text

    def pieces(self, text: str) -> list[str | int]:
        """The words of ``text`` after normalisation, and ids of special tokens that stand in it."""
        if not self.special_pattern.search(text):
            return self.pattern.findall(self._normal(text))
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += [*self.pattern.findall(self._normal(text[at : found.start()])), self.special[found[0]]]
            at = found.end()
        return out + self.pattern.findall(self._normal(text[at:]))

    def token_bytes(self) -> pa.Array:
        """What each id adds to decoded text: its bytes, or its own spelling in files without a decoder."""
        out: list[bytes] = [b""] * self.size
        back = {c: b for b, c in enumerate(self.bytes)}
        for token, i in [*self.ids.items(), *self.special.items()]:
            known = self.byte_level_text and token not in self.special and all(c in back for c in token)
            out[i] = bytes(back[c] for c in token) if known else token.encode()
        return pa.array(out, pa.binary())


class StreamingEncoder:
    """Tokens of one word from its characters, emitted as soon as nothing later can change them."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.held: list[int] = []
        self.most = max(64, 2 * vocabulary.lookahead) if vocabulary.lookahead is not None else None

    def feed(self, characters: str) -> list[int]:
        """Read more of the word; returns the tokens that became stable."""
        symbols = [self.v.symbols[b] for b in characters.encode("utf-8", "surrogatepass")]
        if self.most is None or len(self.held) + len(symbols) <= self.most:
            self.held += symbols
            return []
        out: list[int] = []
        for start in range(0, len(symbols), self.most):
            self.held += symbols[start : start + self.most]
            out += self._settled()
        return out

    def finish(self) -> list[int]:
        """The remaining tokens; the encoder is then ready for the next word."""
        held, self.held = self.held, []
        if held and self.v.end:
            held[-1] = self.v.last_symbol[held[-1]]
        return self._merged(held)

    def _settled(self) -> list[int]:
        """Tokens with enough symbols behind them. One more stays, as a word's last symbol is another one."""
        room, at, out = len(self.held) - self.v.lookahead - 1, 0, []
        for token in self._merged(self.held) if room > 0 else []:
            if at + self.v.lengths[token] > room:
                break
            at += self.v.lengths[token]
            out.append(token)
        self.held = self.held[at:]
        return out

    def _merged(self, symbols: list[int]) -> list[int]:
        """Apply the first merge of the list that fits, leftmost first, until none fits."""
        get, never, tokens = self.v.merges.get, 1 << 60, list(symbols)
        found = [get(u << 20 | v, never) for u, v in zip(tokens, tokens[1:], strict=False)]
        while found and (best := min(found)) != never:
            at, token = found.index(best), best & 0xFFFFF
            tokens[at] = token
            del tokens[at + 1], found[at]
            if at:
                found[at - 1] = get(tokens[at - 1] << 20 | token, never)
            if at < len(found):
                found[at] = get(token << 20 | tokens[at + 1], never)
        return tokens


class IncrementalDecoder:
    """Text from ids that arrive in parts: ids to bytes, and bytes to characters once these are complete.

    Files without a decoder give their tokens' spellings with a space between,
    as the tokenizers library does.
    """

    def __init__(self, token_bytes: pa.Array, between: bytes):
        self.token_bytes, self.between, self.begun = token_bytes, between, False
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        spelled = self.token_bytes.take(pa.array(ids))
        one = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), spelled)
        data = pc.binary_join(one, self.between)[0].as_py()
        data, self.begun = (self.between if self.begun else b"") + data, True
        return self.state.decode(data)

    def finish(self) -> str:
        return self.state.decode(b"", True)


class WordCache:
    """Token ids of whole text columns through a bounded memory of words.

    ``encode`` turns a list of different words into their ids' bytes; it is asked
    only for words that are not remembered. The first ``most`` words stay:
    frequent words come early, and later ones are encoded when they occur.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int = 400_000):
        self.encode, self.most, self.known = encode, most, {}

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offsets at which each text's ids begin (one more than texts)."""
        codes, different, offsets = words(texts)
        spelled = different.to_numpy(zero_copy_only=False).tolist()
        known = self.known
        new = [w for w in spelled if w not in known]
        fresh = dict(zip(new, self.encode(new), strict=True))
        each = [known.get(w) or fresh.get(w, b"") for w in spelled]
        if len(known) < self.most:
            known.update(fresh)
        lengths = np.fromiter(map(len, each), dtype=np.int64, count=len(each)) // ID_TYPE.itemsize
        flat = np.frombuffer(b"".join(each), dtype=ID_TYPE)
        starts, counts = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return flat[ranges(starts[codes], counts)], ends[offsets]


def cache_by_pieces(
    vocabulary: Vocabulary, encode: Callable[[list[str]], Iterable[bytes]], most: int = 400_000
) -> WordCache:
    """A word cache that asks ``encode`` only for new pieces of words.

    Without capitals and the marks around them, far fewer words are new.
    """
    known: dict[str | int, bytes] = {i: np.array([i], dtype=ID_TYPE).tobytes() for i in vocabulary.special.values()}

    def word_ids(new: list[str]) -> Iterator[bytes]:
        cut = [vocabulary.pieces(word) for word in new]
        unknown = list({piece: None for pieces in cut for piece in pieces if piece not in known})
        fresh = dict(zip(unknown, encode(unknown), strict=True))
        if len(known) < most:
            known.update(fresh)
            fresh = known
        for pieces in cut:
            yield b"".join([known.get(p) or fresh[p] for p in pieces])

    return WordCache(word_ids, most)


@functools.lru_cache(maxsize=1)
def transducer_cache(text: str) -> tuple[Vocabulary, WordCache]:
    """The vocabulary of a tokenizer file and a word cache over its streaming encoder, kept by a Python worker."""
    vocabulary = Vocabulary(text)
    encoder = StreamingEncoder(vocabulary)

    def ids(new: list[str]) -> Iterator[bytes]:
        for piece in new:
            yield np.array(encoder.feed(piece) + encoder.finish(), dtype=ID_TYPE).tobytes()

    return vocabulary, cache_by_pieces(vocabulary, ids)


def vocabulary_text(path: str | None) -> str:
    """The tokenizer file's text, read once; ``path`` defaults to the word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token count, ids and decoded text of every whole document, as digests.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the decimal ids joined by one space) and ``decoded_sha256`` (of the text
    that the ids decode to, in UTF-8). A null text counts as empty: no ids,
    and the digest of nothing. Repeated documents give repeated rows; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary_text(path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cache = transducer_cache(shared.value)
        token_bytes = vocabulary.token_bytes()
        between = b"" if vocabulary.byte_level_text else b" "
        decimals = pa.array([str(i) for i in range(vocabulary.size)])
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                ids, offsets = cache.column(part.column("text"))
                numbers = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), decimals.take(pa.array(ids)))
                joined = pc.binary_join(numbers, " ").to_pylist()
                decoded = []
                for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    decoder, digest = IncrementalDecoder(token_bytes, between), hashlib.sha256()
                    for at in range(start, stop, 65_536):
                        digest.update(decoder.feed(ids[at : min(stop, at + 65_536)]).encode())
                    digest.update(decoder.finish().encode())
                    decoded.append(digest.hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(offsets)),
                        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in joined]),
                        pa.array(decoded),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the word vocabulary, decode the ids again, and return digests of both."""
    return encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"))
