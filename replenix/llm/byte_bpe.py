"""Byte-level BPE by merge ranks, with a queue of ranks over many pre-tokens at once."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from replenix.llm import texts

#: Published split pattern of the vocabularies that this module reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pre-tokens and text bytes after which a task merges what it has gathered.
GATHERED_WORDS, GATHERED_BYTES = 400_000, 48 << 20

NONE = np.int32(2**31 - 1)

SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class RankQueue:
    """Positions that wait for a merge, in one bucket per rank.

    A bitmap of two levels marks the ranks whose buckets hold something: bit r
    of word r // 64 for rank r, and one bit for each such word that isn't 0.
    The lowest set bits lead to the next rank. Entries aren't removed when a
    neighbour's merge makes them stale; who takes them must check.
    """

    def __init__(self, n_ranks: int) -> None:
        self.words, self.top = [0] * (n_ranks // 64 + 1), 0
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)

    def put(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        begins = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, begin, end in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)], strict=True):
            self.buckets[rank].append(positions[begin:end])
            self.words[rank >> 6] |= 1 << (rank & 63)
            self.top |= 1 << (rank >> 6)

    def take(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all positions in its bucket, ascending."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.top &= self.top - 1
        return rank, np.unique(np.concatenate(self.buckets.pop(rank)))

    def __bool__(self) -> bool:
        return bool(self.top)


class Vocabulary:
    """Tokens by rank, and the rank that each mergeable pair of tokens gives."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.size + 1) + right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()] + [NONE], dtype=np.int32)
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(self.tokens), np.uint8)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours form, or NONE."""
        key = left * (self.size + 1) + right
        at = np.searchsorted(self.pairs, key)
        known = self.pairs[np.minimum(at, len(self.pairs) - 1)] == key
        return self.merged[np.where(known, at, len(self.pairs))]

    def encode(self, words: list[bytes], one_at_a_time: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each.

        All words' bytes form one linked list, with an entry that merges with
        nothing after each word. The lowest rank anywhere is the lowest of its
        word, so all its merges can be made together. Only when a merge
        brings up a still lower rank could the order inside a word matter;
        such words are encoded again with one merge at a time.
        """
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        gaps = np.cumsum(lengths + 1) - 1
        n = int(gaps[-1]) + 1 if len(words) else 0
        ids = np.full(n, self.size, dtype=np.int64)
        inner = np.ones(n, dtype=bool)
        inner[gaps] = False
        ids[inner] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        alive, rank_at = inner.copy(), np.full(n, NONE, dtype=np.int32)
        if n:
            rank_at[:-1] = self.rank_of(ids[:-1], ids[1:])
        queue, again = RankQueue(self.size), []
        first = np.flatnonzero(rank_at != NONE)
        if len(first):
            queue.put(rank_at[first], first)
        while queue:
            rank, left = queue.take()
            left = left[alive[left] & (rank_at[left] == rank)]
            if not len(left):
                continue
            if one_at_a_time:
                if len(left) > 1:
                    queue.put(np.full(len(left) - 1, rank), left[1:])
                left = left[:1]
            elif len(left) > 1 and (chained := after[left[:-1]] == left[1:]).any():
                # in a row of equal tokens, every second pair from the left merges
                at = np.arange(len(left))
                run = np.maximum.accumulate(np.where(np.append(True, ~chained), at, 0))
                left = left[(at - run) % 2 == 0]
            right = after[left]
            ids[left], alive[right], rank_at[right] = rank, False, NONE
            after[left] = after[right]
            before[after[right]] = left
            previous = before[left]
            previous = previous[previous >= 0]
            changed = np.concatenate((previous, left))
            ranks = self.rank_of(ids[changed], ids[after[changed]])
            rank_at[changed] = ranks
            new = ranks != NONE
            if new.any():
                queue.put(ranks[new], changed[new])
                if not one_at_a_time and (low := ranks < rank).any():
                    again.append(np.searchsorted(gaps, changed[low]))
        kept = np.flatnonzero(alive)
        counts = np.bincount(np.searchsorted(gaps, kept), minlength=len(words))
        out = ids[kept]
        if again:
            redo = np.unique(np.concatenate(again)).tolist()
            parts = np.split(out, np.cumsum(counts)[:-1])
            for i in redo:
                parts[i] = self.encode([words[i]], one_at_a_time=True)[0]
                counts[i] = len(parts[i])
            out = np.concatenate(parts)
        return out, counts

    def decode(self, ids: np.ndarray) -> bytes:
        return self.data[gathered(self.begins[ids], self.lengths[ids])].tobytes()


def gathered(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices begins[0], begins[0] + 1, ... of all runs, end to end."""
    return np.arange(int(lengths.sum())) + np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: a token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines()) if token}


class Numbers(dict):
    """Numbers new keys in the order in which they come."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


def encode_and_decode(
    documents: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row per document: number of ids, digest of the ids, and digest of the bytes they decode to.

    Each match of PATTERN is encoded separately; a task merges the distinct
    ones of many documents together. `ranks` is the path of a .tiktoken file.
    ids_sha256 is that of little-endian unsigned 32-bit ids. Null counts as
    empty text, without ids. Repeated rows and null ids are kept; other
    columns are ignored. `with_ids` adds the ids themselves as column `ids`.
    """
    definition = Path(ranks).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        vocabulary, split = Vocabulary(read_ranks(definition)), regex.compile(PATTERN).findall
        numbers, rows, keys, size = Numbers(), [], [], 0

        def finished() -> pa.RecordBatch:
            ids, counts = vocabulary.encode([w.encode() for w in numbers])
            begins = np.cumsum(counts) - counts
            out = []
            for words in rows:
                own = ids[gathered(begins[words], counts[words])]
                digests = [hashlib.sha256(x).hexdigest() for x in (own.astype("<u4").tobytes(), vocabulary.decode(own))]
                out.append((len(own), *digests, own.astype(np.int32) if with_ids else None))
            columns = [pa.array(c) for c in list(zip(*out, strict=True))[:3]]
            if with_ids:
                columns.append(pa.array([x[3] for x in out], pa.list_(pa.int32())))
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
            return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), *columns], names)

        for block in texts.blocks(batches):
            keys.append(block.column("doc_id"))
            for text in block.column("text").to_pylist():
                words = split(text or "")
                rows.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(text or "")
            if len(numbers) >= GATHERED_WORDS or size >= GATHERED_BYTES:
                yield finished()
                numbers, rows, keys, size = Numbers(), [], [], 0
        if rows:
            yield finished()

    rows = texts.column_names(documents, doc_id=id_column, text=text_column)
    return rows.mapInArrow(encode, SCHEMA + ", ids array<int>" * with_ids)
