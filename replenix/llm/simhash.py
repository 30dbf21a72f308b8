"""SimHash fingerprints, and the search for fingerprints within a Hamming radius."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replenix.llm import texts
from replenix.llm.byte_bpe import gathered

BITS = 128
SHINGLE = 5

#: For each byte, its bits in eight counters of a byte each.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()

SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of BITS / 8 bytes per text.

    Terms are sequences of five words, or all words of a shorter text, in
    lower case as far as ASCII goes. Each occurrence of a term votes for 1 or
    0 on every bit by the term's hash, so that a term weighs as much as it is
    frequent; a bit is 1 if more than half vote for it. Without words, all are 0.
    """
    data, offsets = texts.text_bytes(column)
    data = texts.lower_ascii(data)
    starts, ends, rows = texts.word_spans(data, offsets)
    terms, rows = texts.shingles(texts.span_hashes(texts.prefix_sums(data), starts, ends), rows, len(column), SHINGLE)
    out = np.zeros((len(column), BITS // 8), dtype=np.uint8)
    if not len(terms):
        return out
    first = texts.row_starts(rows, len(column))
    held = np.flatnonzero(np.diff(first))
    votes = np.diff(first)[held]
    # a counter of a byte holds 255 votes, so longer rows are summed in steps
    steps = -(-votes // 255)
    cuts = np.repeat(first[held], steps) + 255 * gathered(np.zeros(len(steps), dtype=np.int64), steps)
    for k in range(BITS // 64):
        hashes = texts.mixed(terms + np.uint64(k)).view(np.uint8)
        sums = np.add.reduceat(_SPREAD[hashes].reshape(-1, 8), cuts, axis=0).view(np.uint8)
        ones = np.add.reduceat(sums, np.cumsum(steps) - steps, axis=0, dtype=np.int64)
        out[held, 8 * k : 8 * k + 8] = np.packbits(2 * ones > votes[:, None], axis=1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the term vectors as the share of differing bits tells it, 0 if they are unlike."""
    differing = np.bitwise_count(a ^ b).sum(axis=1)
    return np.maximum(0.0, np.cos(np.pi * differing / BITS))


def compare_with_edited(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they and the next document's are.

    The edited text has the last half of its characters replaced by as many
    from the beginning of the next document by ascending id, or all it has;
    after the last comes the first. Null ids come first, rows with equal ids
    by text; null counts as empty text. Other columns are ignored.

    Documents are dealt by ranges of ids whose limits are ids that occur, so
    each range's first document is known and also goes to the range before.
    """
    spark = documents.sparkSession
    rows = texts.column_names(documents, doc_id=id_column, text=text_column)
    rows = rows.select(
        "doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("at"), F.coalesce("text", F.lit("")).alias("text")
    )
    n = texts.partitions(spark)
    shares = F.array(*(F.lit(i / n) for i in range(n)))
    lowest, cuts = rows.agg(F.min("at"), F.percentile_approx("at", shares, F.lit(100 * n))).first()
    firsts = np.unique(np.array([lowest, *(cuts or [])] if lowest is not None else [0], dtype=np.int64))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ranges(at: pd.Series) -> pd.Series:
        """The document's own range, and the one before if it's the first there."""
        own = np.searchsorted(firsts, at.to_numpy(), side="right") - 1
        begins = firsts[own] == at.to_numpy()
        return pd.Series([[i, (i - 1) % len(firsts)] if b else [i] for i, b in zip(own, begins, strict=True)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.RecordBatch | None = None
        for block in texts.blocks(batches):
            both = block if last is None else pa.Table.from_batches([last, block]).combine_chunks().to_batches()[0]
            yield from compared(both)
            last = both.slice(both.num_rows - 1)

    def compared(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """All rows but the last, which only follows, and those that belong to another range."""
        part, ahead = rows.column("part").to_numpy(), rows.column("ahead").to_numpy()
        own = np.flatnonzero((ahead[:-1] == 0) & (part[:-1] == part[1:]))
        if not len(own):
            return
        text = rows.column("text").to_pylist()
        edited = [text[i][: len(text[i]) - len(text[i]) // 2] + text[i + 1][: len(text[i]) // 2] for i in own.tolist()]
        prints, others = fingerprints(rows.column("text")), fingerprints(pa.array(edited, pa.string()))
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id").take(pa.array(own)),
                pa.array([len(text[i]) for i in own.tolist()], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array([p.tobytes().hex() for p in prints[own]]),
                pa.array([p.tobytes().hex() for p in others]),
                pa.array(likeness(prints[own], others)),
                pa.array(likeness(prints[own], prints[own + 1])),
            ],
            [c.strip().split()[0] for c in SCHEMA.split(",")],
        )

    dealt = rows.select("*", F.posexplode(ranges("at")).alias("ahead", "part")).repartitionById(n, "part")
    ordered = dealt.sortWithinPartitions("part", "ahead", "at", "text")
    return ordered.mapInArrow(compare, SCHEMA)


def within_radius(queries: DataFrame, known: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs of a query fingerprint and a different known one that differ in at most `radius` bits.

    Both frames have a column `fingerprint`, as hexadecimal text; equal ones
    count once and nulls are left out. The bits are cut into radius + 2 blocks,
    of which at least two agree in any pair. There is one table for each two
    blocks, keyed by their bits moved to the front.
    """
    edges = [BITS // 4 * i // (radius + 2) for i in range(radius + 3)]
    tables = list(combinations(range(radius + 2), 2))

    def keyed(frame: DataFrame, name: str) -> DataFrame:
        print_ = F.col("fingerprint")
        block = [F.substring(print_, a + 1, b - a) for a, b in zip(edges, edges[1:], strict=False)]
        keys = F.array(*(F.concat(F.lit(f"{i}:"), block[a], F.lit(":"), block[b]) for i, (a, b) in enumerate(tables)))
        return frame.select("fingerprint").dropna().distinct().select(print_.alias(name), F.explode(keys).alias("key"))

    words = [
        F.bit_count(
            F.conv(F.substring(F.col("a"), i, 8), 16, 10).cast("long").bitwiseXOR(
                F.conv(F.substring(F.col("b"), i, 8), 16, 10).cast("long")
            )
        )
        for i in range(1, BITS // 4, 8)
    ]
    pairs = keyed(queries, "a").join(keyed(known, "b"), "key").filter("a != b")
    return pairs.select("a", "b", sum(words[1:], words[0]).alias("distance")).filter(f"distance <= {radius}").distinct()
