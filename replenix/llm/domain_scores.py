"""Cross-entropy difference between language models of a target corpus and of all documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.llm import texts

#: Occurrences that each word has beyond those counted, and how many the words after any word have as to all words.
ADDED, FROM_ALL_WORDS = 0.1, 5.0

#: Counts as a word that stands before a document's first one.
START = np.uint64(1)

SCHEMA = "doc_id bigint, n_tokens bigint, in_target boolean, score double"


def word_keys(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words with the one before, then of all words with START at each text's beginning; the latter's rows; and
    which of the latter are not START.

    Keys are 64-bit hashes, even for pairs and odd for single words.
    """
    pairs, singles, rows, done = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int32)], 0
    for block in texts.blocks(batches):
        data, offsets = texts.text_bytes(block.column("text"))
        data = texts.lower_ascii(data)
        starts, ends, row = texts.word_spans(data, offsets)
        words = texts.span_hashes(texts.prefix_sums(data), starts, ends)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        words, row = np.insert(words, first, START), np.insert(row, first, row[first])
        later = np.flatnonzero(np.diff(row, prepend=-1) == 0)
        pairs.append(texts.mixed(words[later - 1] * np.uint64(3) + words[later]) & ~np.uint64(1))
        singles.append(texts.mixed(words) | np.uint64(1))
        rows.append(row.astype(np.int32) + np.int32(done))
        done += block.num_rows
    row = np.concatenate(rows)
    return np.concatenate(pairs + singles), row, np.flatnonzero(np.diff(row, prepend=-1) == 0)


def log_probability(pair: np.ndarray, before: np.ndarray, word: np.ndarray, words: np.ndarray, vocabulary: float) -> np.ndarray:
    """Of a word after another, by the occurrences of both together, of each, and of all words."""
    alone = (word + ADDED) / (words + ADDED * vocabulary)
    return np.log((pair + FROM_ALL_WORDS * alone) / (before + FROM_ALL_WORDS))


def split_keys(keys: np.ndarray) -> list[np.ndarray]:
    """First 16, next 16 and last 32 bits. In an ascending list the first ones repeat, so shuffles compress them."""
    return [
        (keys >> np.uint64(48)).astype(np.uint16).view(np.int16),
        (keys >> np.uint64(32)).astype(np.uint16).view(np.int16),
        keys.astype(np.uint32).view(np.int32),
    ]


def joined_keys(first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The keys that split_keys() took apart."""
    keys = first.view(np.uint16).astype(np.uint64) << np.uint64(48)
    keys |= middle.view(np.uint16).astype(np.uint64) << np.uint64(32)
    return keys | last.view(np.uint32)


def part_bounds(keys: np.ndarray, n: int) -> np.ndarray:
    """Where each of n equal ranges of keys begins in an ascending list, and the list's length."""
    part = (keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
    return np.searchsorted(part, np.arange(n + 1, dtype=np.uint64)).astype(np.int32)


def targets_among(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a part, and which of them its marks name."""
    marks = rows.filter(rows.column("mark")).column("doc_id")
    rows = rows.filter(pc.invert(rows.column("mark")))
    return rows, pc.is_in(rows.column("doc_id"), value_set=marks).to_numpy().astype(bool)


def score(
    documents: DataFrame,
    labels: DataFrame,
    is_target: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: n_tokens, in_target, and score, the mean loss difference of its words.

    The loss of a word under a model is its negative log-probability after the
    word before. The score is that of the target model less that of the
    background model, so documents that read like the target have the lowest.
    The target corpus is the documents whose row in `labels` (by `id_column`)
    meets the SQL condition `is_target`; the background is all documents. The
    two models match: order, smoothing and vocabulary are the same, and
    background counts are scaled to the target's size. Words that are rare
    after the one before are judged by how frequent they are at all. A
    document's own words are taken out of both models before it is scored.

    Documents are dealt into parts. A part sends each of its distinct word
    pairs once to where that pair is counted, gets the counts of both corpora
    back, and scores its documents. Null and empty texts have score null, as
    has every document if there is no target. Repeated rows and ids are kept
    and scored one by one; a null id is never in the target. Other columns are
    ignored.
    """
    n = texts.partitions(documents.sparkSession)
    rows = texts.column_names(documents, doc_id=id_column, text=text_column)
    rows = rows.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.lit(False).alias("mark"))
    marks = labels.filter(is_target).select(F.col(id_column).cast("bigint").alias("doc_id")).dropna().distinct()
    rows = rows.unionByName(marks.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("mark")))
    # documents without an id are spread by their text
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = texts.deal(rows.select(F.pmod(place, F.lit(n)).cast("int").alias("part"), "doc_id", "text", "mark"), n)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        part = held[0].column("part")[0].as_py()
        held, named = targets_among(pa.Table.from_batches(held))
        keys, row, later = word_keys(held.to_batches())
        row = np.append(row[later], row)
        wanted, wanted_counts = np.unique(keys[named[row]], return_counts=True)
        keys, counts = np.unique(keys, return_counts=True)
        in_target = np.zeros(len(keys), np.int32)
        in_target[np.searchsorted(keys, wanted)] = wanted_counts
        bounds = pa.array(part_bounds(keys, n))
        lists = (*split_keys(keys), counts.astype(np.int32), in_target)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(n, dtype=np.int32)),
                pa.array(np.full(n, part, np.int32)),
                *(pa.ListArray.from_arrays(bounds, pa.array(values)) for values in lists),
            ],
            ["part", "home", "first", "middle", "last", "counts", "in_target"],
        )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        home = np.concatenate([b.column("home").to_numpy() for b in held])
        part = held[0].column("part")[0].as_py()
        sizes = np.concatenate([pc.list_value_length(b.column("counts")).to_numpy() for b in held])
        keys = joined_keys(*(texts.flat(held, c) for c in ("first", "middle", "last")))
        counts, in_target = (texts.flat(held, c) for c in ("counts", "in_target"))
        del held
        known, at = np.unique(keys, return_inverse=True)
        totals = [np.bincount(at, values, len(known)) for values in (counts, in_target)]
        single = (known & np.uint64(1)).astype(bool)
        bounds = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        sums = [single.sum(), *(t[single].sum() for t in totals)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(home),
                pa.array(np.full(len(home), part, np.int32)),
                *(pa.ListArray.from_arrays(bounds, pa.array(t.astype(np.float32)[at])) for t in totals),
                *(pa.array(np.full(len(home), s, np.float64)) for s in sums),
            ],
            ["part", "asked", "background", "target", "vocabulary", "words", "target_words"],
        )

    def weigh(held: pa.Table, answers: pa.Table) -> pa.Table:
        held, named = targets_among(held)
        answers = answers.sort_by("asked")
        vocabulary, words, target_words = (pc.sum(answers.column(c)).as_py() or 0.0
                                         for c in ("vocabulary", "words", "target_words"))
        background, target = (texts.flat(answers.to_batches(), c) for c in ("background", "target"))
        keys, row, later = word_keys(held.to_batches())
        n_tokens = np.bincount(row[later], minlength=held.num_rows)
        total = np.zeros(held.num_rows)
        if target_words:
            of = np.append(row[later], row)
            _, at, own = np.unique(keys ^ (texts.mixed(of) << np.uint64(1)), return_inverse=True, return_counts=True)
            own = own[at]
            at = np.unique(keys, return_inverse=True)[1]
            ratio, size, word = target_words / words, np.bincount(row, minlength=held.num_rows), len(later) + later
            for sign, counts, taken, every, scale in (
                (1, background, own, words - size, ratio),
                (-1, target, own * named[of], target_words - size * named, 1.0),
            ):
                left = (counts[at] - taken) * scale
                known = log_probability(left[: len(later)], left[word - 1], left[word], every[row[later]] * scale, vocabulary)
                total += sign * np.bincount(row[later], known, held.num_rows)
        scored = (n_tokens > 0) & (target_words > 0)
        return pa.table({
            "doc_id": held.column("doc_id"),
            "n_tokens": pa.array(n_tokens.astype(np.int64)),
            "in_target": pa.array(named),
            "score": pa.array(total / np.maximum(n_tokens, 1), mask=~scored),
        })

    asked = dealt.mapInArrow(
        ask,
        "part int, home int, first array<smallint>, middle array<smallint>, last array<int>, counts array<int>, in_target array<int>",
    )
    answers = texts.deal(asked, n).mapInArrow(
        answer,
        "part int, asked int, background array<float>, target array<float>, vocabulary double, words double, target_words double",
    )
    return dealt.groupBy("part").cogroup(texts.deal(answers, n).groupBy("part")).applyInArrow(weigh, SCHEMA)
