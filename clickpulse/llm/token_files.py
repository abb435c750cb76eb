"""Token files under a static range asymmetric numeral system.

All files share one table of token frequencies. A file holds independent
blocks; within a block, token ``i`` belongs to lane ``i % LANES``, and every
lane is a coder of its own whose output words interleave in one stream, so
NumPy codes all lanes at once. Each block keeps checkpoints (the lanes' states
and the place in the stream), from which decoding can start in its middle, and
a checksum of its tokens. A footer lists the blocks with their offsets.

Layout, little-endian: ``RANS1\\0``; the blocks' bodies; the footer (compressed
JSON: document ids, document lengths, block entries); its length as 64-bit integer.
"""

from __future__ import annotations

import functools
import io
import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.bpe import ID_TYPE, Vocabulary, WordCache, cache_by_pieces, vocabulary_text
from clickpulse.llm.columns import bounded_slices
from clickpulse.llm.storage import new_folder, open_folder, stored

MAGIC = b"RANS1\0"
LANES = 1024
BLOCK_TOKENS = 1 << 19
CHECKPOINT_STEPS = 128
TABLE_BITS = 20
LOWEST = np.uint64(1 << 31)


class FrequencyTable:
    """Token counts scaled to a total of 2**20, with at least 1 for every id of the vocabulary."""

    def __init__(self, counts: np.ndarray):
        total = 1 << TABLE_BITS
        if len(counts) > total // 2:
            raise ValueError("the vocabulary is too large for the table")
        counts = np.asarray(counts, dtype=np.float64)
        share = counts / max(counts.sum(), 1.0)
        self.frequency = 1 + np.floor(share * (total - len(counts))).astype(np.int64)
        self.frequency[int(np.argmax(self.frequency))] += total - self.frequency.sum()
        self.first = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), self.frequency)


def encode_block(tokens: np.ndarray, table: FrequencyTable) -> tuple[bytes, list[tuple[int, int]]]:
    """The block's stream, and its checkpoints as (step, place of the states in the stream's 32-bit words).

    The coder runs from the last token to the first; the stream is stored in
    the order in which the decoder, which runs forwards, reads it.
    """
    steps = -(-len(tokens) // LANES)
    frequency, first = table.frequency.astype(np.uint64), table.first.astype(np.uint64)
    states, parts, marks = np.full(LANES, LOWEST), [], []
    for step in range(steps - 1, -1, -1):
        row = tokens[step * LANES : (step + 1) * LANES]
        f, c, x = frequency[row], first[row], states[: len(row)]
        full = x >= f << np.uint64(63 - TABLE_BITS)
        if full.any():
            parts.append(x[full].astype("<u4"))
            x = np.where(full, x >> np.uint64(32), x)
        turns = x // f
        states[: len(row)] = (turns << np.uint64(TABLE_BITS)) + (x - turns * f) + c
        if step % CHECKPOINT_STEPS == 0:
            parts.append(states.astype("<u8").view("<u4").copy())
            marks.append((step, len(parts) - 1))
    places = np.cumsum([0, *(len(p) for p in reversed(parts))])
    stream = np.concatenate(parts[::-1]).tobytes() if parts else b""
    return stream, [(step, int(places[len(parts) - 1 - at])) for step, at in reversed(marks)]


def decode_block(stream: bytes, count: int, marks: list[tuple[int, int]], table: FrequencyTable, mark: int = 0) -> np.ndarray:
    """The tokens from checkpoint number ``mark`` to the end of a block of ``count`` tokens."""
    if not count:
        return np.zeros(0, dtype=np.uint32)
    data = np.frombuffer(stream, dtype="<u4")
    begin, at = marks[mark]
    frequency, first, mask = table.frequency.astype(np.uint64), table.first.astype(np.uint64), np.uint64((1 << TABLE_BITS) - 1)
    skipped = {step: place for step, place in marks}
    states = data[at : at + 2 * LANES].copy().view("<u8").astype(np.uint64)
    at += 2 * LANES
    out = np.empty(count - begin * LANES, dtype=np.uint32)
    for step in range(begin, -(-count // LANES)):
        if step > begin and step in skipped:
            at += 2 * LANES
        row = out[(step - begin) * LANES : (step - begin + 1) * LANES]
        x = states[: len(row)]
        slot = x & mask
        row[:] = found = table.symbol[slot]
        x = frequency[found] * (x >> np.uint64(TABLE_BITS)) + slot - first[found]
        low = np.flatnonzero(x < LOWEST)
        x[low] = x[low] << np.uint64(32) | data[at : at + len(low)]
        at += len(low)
        states[: len(row)] = x
    return out


class TokenFileWriter:
    """Writes documents' ids, one after another, to an open binary file in blocks of bounded size."""

    def __init__(self, out: io.RawIOBase, table: FrequencyTable):
        self.out, self.table = out, table
        self.held, self.n_held, self.at = [], 0, len(MAGIC)
        self.doc_ids, self.lengths, self.blocks = [], [], []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= BLOCK_TOKENS:
            tokens = np.concatenate(self.held)
            whole = len(tokens) - len(tokens) % BLOCK_TOKENS
            for start in range(0, whole, BLOCK_TOKENS):
                self._block(tokens[start : start + BLOCK_TOKENS])
            self.held, self.n_held = [tokens[whole:]], len(tokens) - whole

    def close(self) -> int:
        """Write the rest and the footer; returns the number of tokens."""
        if self.n_held:
            self._block(np.concatenate(self.held))
        footer = zlib.compress(json.dumps([self.doc_ids, self.lengths, self.blocks]).encode())
        self.out.write(footer + struct.pack("<q", len(footer)))
        return sum(self.lengths)

    def _block(self, tokens: np.ndarray) -> None:
        stream, marks = encode_block(tokens, self.table)
        self.blocks.append((self.at, len(stream), len(tokens), zlib.crc32(tokens.astype("<u4").tobytes()), marks))
        self.out.write(stream)
        self.at += len(stream)


def read_footer(file) -> tuple[list[int | None], list[int], list[tuple]]:
    """Document ids, their lengths and the block entries of an open token file."""
    size = file.size()
    file.seek(size - 8)
    (length,) = struct.unpack("<q", file.read(8))
    file.seek(size - 8 - length)
    return json.loads(zlib.decompress(file.read(length)))


def read_blocks(file, blocks: list[tuple], table: FrequencyTable) -> Iterator[np.ndarray]:
    """The tokens of each block; a block that fails its checksum raises an error."""
    for at, size, count, checksum, marks in blocks:
        file.seek(at)
        tokens = decode_block(file.read(size), count, marks, table)
        if zlib.crc32(tokens.astype("<u4").tobytes()) != checksum:
            raise ValueError(f"the block at {at} is damaged")
        yield tokens


@functools.lru_cache(maxsize=1)
def library_cache(text: str) -> tuple[WordCache, int]:
    """Ids of text columns by the tokenizers library, and the vocabulary's size; kept by a Python worker.

    New pieces of words go to the library in one text, with a space between
    them; the suffix of a word's last token tells where each ends. Special
    tokens are told apart before, so what the library sees is plain text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    vocabulary = Vocabulary(text)
    is_last = np.zeros(vocabulary.size, dtype=bool)
    is_last[[i for token, i in vocabulary.ids.items() if vocabulary.end and token.endswith(vocabulary.end)]] = True

    def ids(new: list[str]) -> list[bytes]:
        if not vocabulary.end:
            return [np.array(e.ids, dtype=ID_TYPE).tobytes() for e in tokenizer.encode_batch(new, add_special_tokens=False)]
        found = np.array(tokenizer.encode(" ".join(new), add_special_tokens=False).ids, dtype=ID_TYPE)
        ends = ((np.flatnonzero(is_last[found]) + 1) * ID_TYPE.itemsize).tolist()
        data = found.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    return cache_by_pieces(vocabulary, ids), vocabulary.size


def tokenized(docs: DataFrame, path: str | None, end_id: int) -> DataFrame:
    """Every document's ids as 32-bit integers in one binary value, with ``end_id`` behind them."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, _ = library_cache(shared.value)
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                ids, offsets = cache.column(part.column("text"))
                ids = np.insert(ids, offsets[1:], end_id).astype("<u2" if max(end_id, int(ids.max(initial=0))) < 65536 else "<u4")
                offsets = (offsets + np.arange(len(offsets))) * ids.itemsize
                packed = pa.Array.from_buffers(
                    pa.binary(), part.num_rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
                )
                width = pa.array(np.full(part.num_rows, ids.itemsize, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed, width], ["doc_id", "ids", "width"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, width int")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    for doc_id, ids, width in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "width")), strict=True):
        yield doc_id, np.frombuffer(ids, dtype=f"<u{width}")


def token_counts(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.concatenate([ids for _, ids in _unpacked(batch)]), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = encoded.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, dtype=np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_token_files(encoded: DataFrame, counts: np.ndarray, folder: str) -> DataFrame:
    """Write all documents in ascending ``doc_id`` to files below ``folder``; returns one row per file.

    A file holds one range of ids. A task that runs twice writes two files,
    of which the returned table names only the one that counts.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(counts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        name, writer, first = f"{top}/{uuid.uuid4().hex}.rans", None, None
        for batch in batches:
            for doc_id, ids in _unpacked(batch):
                if writer is None:
                    store.create_dir(top, recursive=True)
                    out, first = store.open_output_stream(name), doc_id
                    writer = TokenFileWriter(out, FrequencyTable(shared.value))
                writer.add(doc_id, ids)
        if writer is not None:
            total = writer.close()
            out.close()
            columns = [[name.removeprefix(f"{top}/")], [first], [len(writer.lengths)], [total]]
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["file", "first_doc", "n_docs", "n_tokens"]
            )

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    return stored(ordered.mapInArrow(write, "file string, first_doc long, n_docs long, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame, counts: np.ndarray, folder: str) -> DataFrame:
    """One row per document from the files: place of its first id among all, number of ids, and their checksum."""
    shared = files.sparkSession.sparkContext.broadcast(counts)
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        table = FrequencyTable(shared.value)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(f"{top}/{name}") as file:
                    doc_ids, lengths, blocks = read_footer(file)
                    sums, doc, left, checksum = [], 0, lengths[0] if lengths else 0, 0
                    for tokens in read_blocks(file, blocks, table):
                        data, at = memoryview(tokens.astype("<u4")).cast("B"), 0
                        while at < len(tokens) or (doc < len(lengths) and not left):
                            take = min(left, len(tokens) - at)
                            checksum = zlib.crc32(data[4 * at : 4 * (at + take)], checksum)
                            at, left = at + take, left - take
                            if left:
                                break
                            sums.append(checksum)
                            doc, checksum = doc + 1, 0
                            left = lengths[doc] if doc < len(lengths) else 0
                ends = np.cumsum(lengths)
                columns = [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.select("file", "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, path: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode every whole document, write all ids to token files, and read these back.

    Returns one row per document, from the files: ``doc_id``, ``start`` (ids
    of all documents before it in ascending ``doc_id``), ``n_tokens`` (with
    ``end_id`` behind each document) and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers). A null text counts as empty and has the
    end id alone. Documents without an id come first; repeated ids stand side
    by side. An empty table gives no rows.
    """
    spark = docs.sparkSession
    encoded = stored(tokenized(docs, path, end_id), "token-ids")
    size = max(library_cache(vocabulary_text(path))[1], end_id + 1)
    counts = token_counts(encoded, size)
    folder = new_folder(spark, "token-files")
    return read_token_files(write_token_files(encoded, counts, folder), counts, folder)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to entropy-coded files in order of ``doc_id`` and return what the files hold."""
    return token_file_round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"))
