"""Token counts of the sections of a document, from one encoding of the whole."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from replenix.llm import texts

#: Encodings hold about a hundred bytes a token, so blocks are small.
ENCODED_BYTES = 1 << 19

#: How byte-level tokenizers split texts before they merge bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters of distinct matches after which a task forgets them.
KEPT_CHARACTERS = 4 << 20

SCHEMA = "doc_id bigint, section int, start bigint, end bigint, n_tokens bigint"


def line_starts(text: str) -> list[int]:
    """Sections are lines; each line feed ends its own."""
    starts, at = [0], text.find("\n") + 1
    while 0 < at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return starts


class OwnSpans:
    """Token spans as the tokenizer gives them."""

    def __init__(self, definition: str) -> None:
        self.model = texts.load_tokenizer(definition)

    def spans(self, rows: list[str], column: pa.Array) -> np.ndarray:
        """First and end character of every token, in the texts laid end to end."""
        encodings = self.model.encode_batch(rows, add_special_tokens=False)
        before = np.cumsum([0, *map(len, rows)])
        return np.concatenate(
            [np.array(e.offsets, dtype=np.int64).reshape(-1, 2) + b for e, b in zip(encodings, before, strict=False)]
        )


class ByteSpans(OwnSpans):
    """Token spans of a byte-level tokenizer, from the number of bytes that its ids stand for.

    A token's characters include the space it begins with. A character whose
    bytes are in several tokens belongs to each. Such tokenizers encode the
    matches of SPLIT one by one, so each distinct match is encoded once.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self.model.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.bytes[i] = len(token)  # the vocabulary has one character for each byte
        self._start_anew()

    def _start_anew(self) -> None:
        self.known: dict[str, int] = {}
        self.kept, self.sizes, self.counts = 0, np.empty(0, np.int64), np.empty(0, np.int64)

    @staticmethod
    def fits(definition: str) -> bool:
        """Whether the tokenizer takes texts as they are and splits them by SPLIT alone."""
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        return plain and not parts["normalizer"] and all(t["special"] for t in parts["added_tokens"])

    def _learn(self, matches: list[str]) -> None:
        found = [self.bytes[e.ids] for e in self.model.encode_batch(matches, add_special_tokens=False)]
        self.known.update(zip(matches, range(len(self.known), len(self.known) + len(matches)), strict=True))
        self.kept += sum(map(len, matches))
        self.sizes = np.concatenate((self.sizes, *found))
        self.counts = np.append(self.counts, [len(f) for f in found])

    def spans(self, rows: list[str], column: pa.Array) -> np.ndarray:
        if self.kept > KEPT_CHARACTERS:
            self._start_anew()
        matches = [m for row in rows for m in SPLIT.findall(row)]
        if new := list(set(matches) - self.known.keys()):
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, matches), np.int64, len(matches))
        count = self.counts[at]
        begin = (np.cumsum(self.counts) - self.counts)[at] - (np.cumsum(count) - count)
        size = self.sizes[np.repeat(begin, count) + np.arange(count.sum())]
        ends = np.cumsum(size)
        character = np.cumsum((texts.text_bytes(column)[0] & 0xC0) != 0x80) - 1
        return np.stack((character[ends - size], character[ends - 1] + 1), axis=1)


def allocated(spans: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token. spans: first and end character by token; starts: first character by section.

    A token that crosses a boundary belongs as a whole to the section of its
    first character ("first"), of its last ("last"), or to the section that
    holds most of its characters, the earliest of several ("most").
    """
    begin, end = spans[:, 0], np.maximum(spans[:, 1], spans[:, 0] + 1)
    first = np.searchsorted(starts, begin, side="right") - 1
    last = np.searchsorted(starts, end - 1, side="right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    chosen = first.copy()
    for i in np.flatnonzero(last > first):
        edges = np.concatenate(([begin[i]], starts[first[i] + 1 : last[i] + 1], [end[i]]))
        chosen[i] += int(np.argmax(np.diff(edges)))
    return chosen


def token_counts(
    documents: DataFrame,
    tokenizer: str,
    sections: Callable[[str], Sequence[int]] = line_starts,
    rule: str = "most",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document and section with the number of tokens allocated to it.

    The whole text is encoded once; the tokens' character spans are joined to
    the sections, which `sections` gives as ascending first characters,
    beginning with 0. To count a record's fields, join them into one text and
    give their starts. A document's counts add up to its tokens. Null and
    empty texts have one empty section. Repeated rows and null ids are kept;
    other columns are ignored. `tokenizer` is the path of a tokenizers file.
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (ByteSpans if ByteSpans.fits(definition) else OwnSpans)(definition)
        for block in texts.blocks(batches, size=ENCODED_BYTES):
            rows = [t or "" for t in block.column("text").to_pylist()]
            starts = [np.asarray(sections(t), dtype=np.int64) for t in rows]
            before = np.cumsum([0, *map(len, rows)])
            every = np.concatenate([s + b for s, b in zip(starts, before, strict=False)])
            spans = tokens.spans(rows, block.column("text"))
            counts = np.bincount(allocated(spans, every, rule), minlength=len(every))
            each = [len(s) for s in starts]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(pa.array(np.repeat(np.arange(len(rows)), each))),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in each])),
                    pa.array(np.concatenate(starts)),
                    pa.array(np.concatenate([np.append(s[1:], len(t)) for s, t in zip(starts, rows, strict=True)])),
                    pa.array(counts.astype(np.int64)),
                ],
                ["doc_id", "section", "start", "end", "n_tokens"],
            )

    return texts.column_names(documents, doc_id=id_column, text=text_column).mapInArrow(count, SCHEMA)
