"""Harmonic packing of tokenised documents into training sequences."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from replenix.llm import texts
from replenix.llm.byte_bpe import Numbers, gathered

#: Distinct words whose ids a task keeps before it starts anew.
KEPT_WORDS = 500_000
#: Text whose pieces are placed in sequences at a time.
PLACED_BYTES = 4 << 20
#: New words that are encoded as one text.
JOINED_WORDS = 1024

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of the pieces that fill a half, a quarter, ... of a sequence exactly, largest first.

    A document gives as many whole sequences as it can, then at most one
    piece for each set bit of what remains.
    """
    rows, starts, sizes = [], [], []
    whole = lengths // capacity
    row = np.repeat(np.arange(len(lengths)), whole)
    rows.append(row)
    starts.append((np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity)
    sizes.append(np.full(len(row), capacity))
    done, size = whole * capacity, capacity // 2
    while size:
        row = np.flatnonzero(lengths - done >= size)
        rows.append(row)
        starts.append(done[row])
        sizes.append(np.full(len(row), size))
        done[row] += size
        size //= 2
    row, start, size = map(np.concatenate, (rows, starts, sizes))
    order = np.lexsort((start, row))
    return row[order], start[order], size[order]


_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_OTHER_ASCII = ~_LETTER
_OTHER_ASCII[128:] = False


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of a block, the number of each word in it, and where each row's words begin.

    A word ends at white space, and after an ASCII letter that another ASCII character follows.
    """
    gap = texts.gaps(data)
    begins = np.ones(len(data) + 1, dtype=bool)
    begins[1:-1] = gap[:-1] | (_LETTER[data[:-1]] & _OTHER_ASCII[data[1:]])
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1] & ~gap)
    edges = np.append(np.flatnonzero((begins[:-1])[~gap]), np.count_nonzero(~gap))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[~gap])]
    ).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(starts, offsets)


class WordEncoder:
    """Ids of texts for tokenizers that split at white space and between letters and punctuation.

    Each distinct word is encoded once, apart from what follows its letters.
    """

    def __init__(self, definition: str) -> None:
        self.model = texts.load_tokenizer(definition)
        self.uncased = '"Lowercase"' in definition
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.model.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._start_anew()

    def _start_anew(self) -> None:
        self.numbers, self.ids = Numbers(), np.empty(0, "<u4")
        self.begins, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def _encoded(self, rows: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.model.encode_batch(rows, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, those of letters many at a time: each of them has one id that ends a word."""
        known = [w.decode() for w in words]
        letters = np.array([w.lower().isalpha() for w in known], dtype=bool)
        alone, ids, places, counts = [np.flatnonzero(~letters)], [], [], []
        for at in np.split(np.flatnonzero(letters), range(JOINED_WORDS, int(letters.sum()), JOINED_WORDS)):
            found = self._encoded([" ".join(known[i] for i in at)])[0]
            ends = np.flatnonzero(self.ends_word[found])
            if len(ends) == len(at):
                ids.append(found)
                places.append(at)
                counts.append(np.diff(ends, prepend=-1))
            else:
                alone.append(at)
        for at in np.array_split(rest := np.concatenate(alone), len(rest) // 8192 + 1):
            found = self._encoded([known[i] for i in at])
            ids += found
            places.append(at)
            counts.append(np.array([len(x) for x in found], dtype=np.int64))
        place, count = np.concatenate(places), np.concatenate(counts)
        begins, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        begins[place], sizes[place] = np.cumsum(count) - count + len(self.ids), count
        self.ids = np.concatenate([self.ids, *ids])
        self.begins, self.counts = np.append(self.begins, begins), np.append(self.counts, sizes)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null has none."""
        if len(self.numbers) > KEPT_WORDS:
            self._start_anew()
        known = len(self.numbers)
        data, offsets = texts.text_bytes(column)
        distinct, words, first = distinct_words(texts.lower_ascii(data) if self.uncased else data, offsets)
        words = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words]
        self._learn(list(islice(self.numbers, known, None)))
        counts = self.counts[words]
        ids = self.ids[gathered(self.begins[words], counts)]
        ends = np.append(0, np.cumsum(counts))[first]
        return [ids[a:b] for a, b in pairwise(ends.tolist())]


class Bins:
    """Open sequences of one worker. Class k takes pieces of capacity / k tokens, k to a sequence."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, pa.Table] = {}

    def _placed(self, rows: pa.Table, size: int, each: int) -> pa.Table:
        """rows with `each` of them to a sequence."""
        at = np.arange(rows.num_rows)
        sequences = self.next_id + at // each
        self.next_id += rows.num_rows // each
        return rows.append_column("sequence_id", pa.array(sequences)).append_column(
            "offset", pa.array(at % each * size)
        )

    def add(self, rows: pa.Table) -> Iterator[pa.Table]:
        """Rows of the sequences that are now full; fewer than k rows of each class stay."""
        lengths = rows["length"].to_numpy()
        for size in np.unique(lengths).tolist():
            own = rows.filter(pa.array(lengths == size))
            if size in self.waiting:
                own = pa.concat_tables([self.waiting[size], own])
            each = self.capacity // size
            full = own.num_rows // each * each
            self.waiting[size] = own.slice(full).combine_chunks()
            if full:
                yield self._placed(own.slice(0, full), size, each)

    def close(self) -> Iterator[pa.Table]:
        """The rest, in shorter sequences whose lengths are powers of two and need no padding either."""
        for size, rows in self.waiting.items():
            each = self.capacity // size
            while rows.num_rows:
                while each > rows.num_rows:
                    each //= 2
                yield self._placed(rows.slice(0, each), size, each)
                rows = rows.slice(each)


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most `capacity` tokens.

    Each document's ids, followed by `end_id`, are cut into pieces of
    capacity / k tokens for k = 1, 2, 4, ...; a sequence of class k takes k of
    them, so that none is padded. Every task fills its own sequences, without
    a shuffle; what its classes have left at the end forms shorter sequences
    with a power of two of tokens. `capacity` must be a power of two.
    Null and empty texts have `end_id` alone. Repeated rows and null ids are
    packed like any other; other columns are ignored. `tokenizer` is the path
    of a tokenizers file that WordEncoder can use. `with_ids` adds the
    pieces' ids as column `ids`. ids_crc32 is that of little-endian unsigned
    32-bit ids.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        bins = Bins(capacity, TaskContext.get().partitionId() << 40)
        names = [f.strip().split()[0] for f in SCHEMA.split(",")] + ["ids"] * with_ids
        for block in texts.blocks(batches, size=PLACED_BYTES):
            encoded = (x for part in texts.blocks([block]) for x in encoder.encode(part.column("text")))
            ids = [np.append(x, np.array(end_id, dtype="<u4")) for x in encoded]
            lengths = np.array([len(x) for x in ids], dtype=np.int64)
            row, start, size = pieces(lengths, capacity)
            cuts = [ids[r][s : s + n] for r, s, n in zip(row.tolist(), start.tolist(), size.tolist(), strict=True)]
            columns = {
                "doc_id": block.column("doc_id").take(pa.array(row)),
                "start": start,
                "length": size,
                "ids_crc32": np.array([zlib.crc32(x) for x in cuts], dtype=np.int64),
                "doc_tokens": lengths[row],
            }
            if with_ids:
                columns["ids"] = pa.array([x.astype(np.int32) for x in cuts], pa.list_(pa.int32()))
            for full in bins.add(pa.table(columns)):
                yield from full.select(names).combine_chunks().to_batches()
        for rest in bins.close():
            yield from rest.select(names).combine_chunks().to_batches()

    rows = texts.column_names(documents, doc_id=id_column, text=text_column)
    return rows.mapInArrow(place, SCHEMA + ", ids array<int>" * with_ids)
