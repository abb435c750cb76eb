"""Arrow columns in tasks: slices of bounded size, code points, and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4_000_000


def bounded_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``most`` bytes of ``column`` each, one row at least.

    What a task derives from a slice then has a size that does not depend on
    the batch; a longer text makes a slice of its own and stays whole.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def kept_aside(df: DataFrame, added: tuple[str, ...]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns named like ``added`` ones renamed, and how to name them back."""
    clashing = {c: f"_own_{c}" for c in df.columns if c in added}
    return df.withColumnsRenamed(clashing), {new: old for old, new in clashing.items()}


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all ``texts`` in a row, and the offsets at which each begins (one more than texts)."""
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)), out=offsets[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32), offsets


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """White-space-separated words: number of each in the list of different words, that list, and text offsets.

    Only ASCII white space separates here. Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lists = pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    full = pc.not_equal(flat, "")
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    coded = flat.filter(full).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, kept[offsets]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[0] .. starts[0]+lengths[0]-1``, then the same of the next, in a row."""
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - firsts, lengths)
