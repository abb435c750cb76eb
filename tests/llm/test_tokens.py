"""Encoding, decoding and token files against the tokenizers library and against themselves."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clickpulse.llm import bpe, token_files

# Made-up texts: empty, very long words, odd letters, special tokens, repeated rows.
TEXTS = [None, "", "Hello  World's naïve\n\ttext!!", "x" * 5000, "abcab" * 700, "ΑΣ İs ﬁ <|endoftext|>Q", "日本語" * 200, "the same", "the same"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_merge(word, merges):
    tokens = list(word)
    for u, v in merges:
        at = 0
        while at < len(tokens) - 1:
            if tokens[at] == u and tokens[at + 1] == v:
                tokens[at : at + 2] = [u + v]
            at += 1
    return tokens


def test_lookahead_settles_tokens():
    """Tokens further than the bound from a prefix's end are those of any longer word."""
    rng = random.Random(5)
    for _ in range(200):
        parts, merges = ["a", "b"], []
        for _ in range(rng.randint(1, 7)):
            pair = (rng.choice(parts), rng.choice(parts))
            if pair not in merges and pair[0] + pair[1] not in parts:
                merges.append(pair)
                parts.append(pair[0] + pair[1])
        bound = bpe.sufficient_lookahead(merges)
        word = "".join(rng.choices("ab", k=40))
        cut = rng.randint(1, 39)
        ends = [set(np.cumsum([len(t) for t in plain_merge(w, merges)])) for w in (word[:cut], word)]
        settled = range(1, cut - bound + 1)
        assert {e for e in ends[0] if e in settled} == {e for e in ends[1] if e in settled}


def test_encoder_emits_early_and_rightly(library):
    vocabulary = bpe.Vocabulary(bpe.vocabulary_text(None))
    encoder, word, out, most = bpe.StreamingEncoder(vocabulary), "thequickbrownfox" * 600, [], 0
    for start in range(0, len(word), 100):
        out += encoder.feed(word[start : start + 100])
        most = max(most, len(encoder.held))
    early = len(out)
    out += encoder.finish()
    assert out == library.encode(word, add_special_tokens=False).ids
    assert early > 0.7 * len(out) and most <= encoder.most + 100


def test_decoder_in_parts():
    decoder = bpe.IncrementalDecoder(pa.array([b"\xe2\x82", b"\xac", b"a"]), b"")
    assert decoder.feed(np.array([0])) == "" and decoder.feed(np.array([1, 2])) == "€a" and decoder.finish() == ""


def test_documents_match_library(spark, library):
    import hashlib

    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: r for r in bpe.encode_and_decode(docs).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids) and found[i].ids_sha256 == digest(" ".join(map(str, ids)))
        assert found[i].decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_token_files_hold_all_ids(spark, library):
    docs = spark.createDataFrame([(i * 7 % 9, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {r.doc_id: r for r in token_files.token_file_round_trip(docs).collect()}
    start = 0
    for doc_id, text in sorted((i * 7 % 9, t) for i, t in enumerate(TEXTS)):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_file_round_trip(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 1023, 1024, 5000, 300_000])
def test_blocks_decode_from_any_checkpoint(count):
    rng = np.random.default_rng(count)
    tokens = np.minimum(rng.geometric(0.01, count), 999).astype(np.uint32)
    table = token_files.FrequencyTable(np.bincount(tokens, minlength=1000))
    stream, marks = token_files.encode_block(tokens, table)
    for number, (step, _) in enumerate(marks):
        assert (token_files.decode_block(stream, count, marks, table, number) == tokens[step * token_files.LANES :]).all()
