"""Vectorised reading of text columns inside Arrow tasks.

Texts are handled as the UTF-8 bytes of a block of rows laid end to end. A
word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; 64-bit hashes stand for words and word sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about `size` bytes, or one longer text."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row begins and the last ends. Null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all else as it is."""
    return _LOWER[data]


def gaps(data: np.ndarray) -> np.ndarray:
    """Which bytes are white space."""
    return _GAP[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _GAP[data]
    inside = ~gap[1:-1]
    starts = np.flatnonzero(inside & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (gap[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every bit depends on all of them."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base to the powers 0 to n - 1, modulo 2 to the 64th."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which span_hashes() takes that of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from starts to ends; equal bytes have equal hashes wherever they stand."""
    inverse = pow(_BASE, -1, 1 << 64)
    return mixed((sums[ends] - sums[starts]) * _power(inverse, len(sums))[starts])


def row_starts(rows: np.ndarray, n: int) -> np.ndarray:
    """Where each of n rows begins in an ascending list of row numbers, and the list's length."""
    return np.searchsorted(rows, np.arange(n + 1))


def shingles(words: np.ndarray, rows: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every sequence of `size` words; a row with fewer words has its whole sequence as one."""
    first = row_starts(rows, n)
    at = np.arange(len(words))
    left = first[rows + 1] - at
    kept = np.flatnonzero((left >= size) | (at == first[rows]))
    left, total = left[kept], np.zeros(len(kept), dtype=np.uint64)
    for k in range(size):
        there = left > k
        step = mixed(words[np.minimum(kept + k, len(words) - 1)] + np.uint64(k + 1)) if len(words) else total
        total += np.where(there, step * np.uint64(2 * k + 3), np.uint64(0))
    return mixed(total), rows[kept]


def parcels(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each partition number present, with arrays of the values that go there."""
    order = np.argsort(part, kind="stable")
    numbers, begins = np.unique(part[order], return_index=True)
    ends = pa.array(np.append(begins, len(part)).astype(np.int32))
    arrays = [pa.ListArray.from_arrays(ends, pa.array(values[order])) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), *arrays], ["part", *columns])


def flat(batches: Iterable[pa.RecordBatch], column: str) -> np.ndarray:
    """All values of an array column."""
    values = [b.column(column).flatten().to_numpy(zero_copy_only=False) for b in batches]
    return np.concatenate(values) if values else np.empty(0, np.int64)


def load_tokenizer(definition: str) -> Tokenizer:
    """Tokenizer that takes the strings of special tokens as ordinary text and leaves other cores to other tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(definition)
    model.encode_special_tokens = True
    return model


def partitions(spark: SparkSession) -> int:
    """Number of partitions that the session shuffles into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(parcelled: DataFrame, n: int) -> DataFrame:
    """Bring the parcels of each partition number together."""
    return parcelled.repartitionById(n, "part")


def column_names(frame: DataFrame, **wanted: str) -> DataFrame:
    """Only the wanted columns, under the names that an operator uses inside."""
    return frame.select(*(frame[old].alias(new) for new, old in wanted.items()))
