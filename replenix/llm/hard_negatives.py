"""Hard negatives: rows of other labels that score just below an anchor's positives.

The best rows for an anchor are found by inner product. Anchors are clustered
by direction. For each cluster, the rows are sorted once by an upper bound of
what they can score with any member: with an angle of c between row and centre
and members within r of it, no member comes closer to the row than c - r. Each
member walks that shared list from the top and stops where the bound proves
that nothing further down can matter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenix.llm.store import stored

#: Centres come from this many anchors at most, whatever the number of anchors. They only decide how early walks end.
SAMPLED_ANCHORS = 20_000

#: Anchors for each centre, and centres at most.
CLUSTER, CENTRES = 128, 256

#: Anchors, and rows, that meet in one task.
ANCHORS_A_TASK, ROWS_A_TASK = 65_536, 16_384

#: Rows of the shared list that members look at before they compare with the bound again.
STEP = 2048

#: Ranges of scores that are looked at together.
RANGES = 1024

#: Components are multiplied by this and rounded down, which makes scores whole numbers.
SCALE = 256

#: Whole numbers up to this are exact in 64-bit floating point.
EXACT = 2.0**53


class Rows(NamedTuple):
    """Ids, labels and whole-numbered vectors of some rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Rows:
        return cls(table.column("id").to_numpy(), table.column("label").to_numpy(), matrix(table.column("vector"), width))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of `width` whole-numbered components for each vector; shorter vectors end in zeros."""
    vectors = column.combine_chunks()
    lengths, out = np.diff(vectors.offsets.to_numpy()), np.zeros((len(vectors), width))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < lengths[:, None]] = np.floor(values * SCALE)
    return out


def directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def centres_of(anchors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Directions around which the anchors lie, by k-means from evenly spread first ones."""
    unit = directions(anchors)
    centres = unit[np.linspace(0, len(unit) - 1, count).astype(int)] if len(unit) else unit
    for _ in range(rounds if len(unit) else 0):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, directions(sums), centres)
    return centres


def first_of_each(key: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the first `k` of their key: high scores first, then low row ids. In that order."""
    order = np.lexsort((row, -score, key))
    key = key[order]
    begins = np.flatnonzero(np.diff(key, prepend=-1))
    return order[np.arange(len(key)) - np.repeat(begins, np.diff(np.append(begins, len(key)))) < k]


def walk(
    anchors: Rows, rows: Rows, centres: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, alike: bool, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first `k` rows within each range of scores: number of the range, score, and place in `rows`.

    Range i is that of anchor number owner[i]. Rows count if they have the
    anchor's label (`alike`) or if they have another one.
    """
    ids, labels, vectors = rows
    sizes, row_sizes = np.linalg.norm(anchors.vectors, axis=1), np.linalg.norm(vectors, axis=1)
    if sizes.max(initial=0) * row_sizes.max(initial=0) > EXACT:
        raise ValueError("components are too large for exact scores")
    cosines = directions(anchors.vectors) @ centres.T
    cluster, found = np.argmax(cosines, axis=1), []
    for c in np.unique(cluster[owner]).tolist():
        members = np.flatnonzero(cluster == c)
        radius = np.arccos(np.clip(cosines[members, c].min(), -1, 1))
        angles = np.arccos(np.clip(directions(vectors) @ centres[c], -1, 1))
        # For a member of length 1. What rounding may have taken is added again.
        bound = row_sizes * np.cos(np.maximum(angles - radius, 0)) + 1e-6 * (1 + row_sizes)
        order = np.argsort(-bound, kind="stable")
        own = np.flatnonzero(cluster[owner] == c)
        for ranges in np.split(own, np.arange(RANGES, len(own), RANGES)):
            least = low[ranges].astype(float)  # lower scores can't be among the first k
            best = np.empty(0, int), np.empty(0), np.empty(0, int)
            for start in range(0, len(order), STEP):
                able = np.flatnonzero(sizes[owner[ranges]] * bound[order[start]] >= least)
                if not len(able):
                    break
                part = order[start : start + STEP]
                who, turn = np.unique(owner[ranges[able]], return_inverse=True)
                scores = anchors.vectors[who] @ vectors[part].T
                fits = ((anchors.labels[who, None] == labels[part]) == alike) & (anchors.ids[who, None] != ids[part])
                scores = np.where(fits, scores, np.nan)[turn]
                hit, at = np.nonzero((scores >= least[able, None]) & (scores <= high[ranges[able], None]))
                new = able[hit], scores[hit, at], part[at]
                key, score, place = (np.append(old, more) for old, more in zip(best, new, strict=True))
                first = first_of_each(key, score, ids[place], k)
                best = key, score, place = key[first], score[first], place[first]
                full = np.flatnonzero(np.bincount(key, minlength=len(ranges)) == k)
                least[full] = score[np.searchsorted(key, full, side="right") - 1]
            found.append((ranges[best[0]], *best[1:]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def mine(
    rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
    label_column: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """For each anchor and positive, the first `negatives` rows of other labels that score low to high per cent of it.

    An anchor's positives are its first `positives` other rows of the same
    label. Scores are inner products of the components times SCALE, rounded
    down; higher ones come first, then smaller ids. Rows without an id, label
    or vector, or with a component that is null or not finite, take no part.
    Of rows with the same id, only the first by label and components counts.
    Shorter vectors count as if they ended in zeros. Other columns are ignored,
    and an empty table gives no rows.

    Every anchor meets every row, as no other row can be left out unseen: a
    grid of tasks each takes a bounded number of both. Only the best rows of
    each task go on.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    named = rows.select(F.col(id_column).alias("id"), F.col(label_column).cast("bigint").alias("label"),
                        F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"))
    known = named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    valid = stored(known.groupBy("id").agg(F.min(F.struct("label", "vector", "chosen")).alias("r")).select("id", "r.*"))
    anchors = valid.filter("chosen").drop("chosen")
    total, n_anchors, width = valid.agg(F.count("*"), F.count_if("chosen"), F.max(F.size("vector"))).first()
    sample = anchors.orderBy(F.xxhash64("id")).limit(SAMPLED_ANCHORS).select("vector").toArrow()
    sampled = matrix(sample.column("vector"), width or 0)
    centres = centres_of(sampled, min(CENTRES, -(-len(sampled) // CLUSTER)))
    across, down = (max(1, -(-n // size)) for n, size in ((n_anchors, ANCHORS_A_TASK), (total, ROWS_A_TASK)))

    def placed(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """A copy of each row for every task of its line of the grid."""
        line = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own)
        columns = (F.col(c).alias(c) for c in frame.columns)  # new ones, as both sides come from the same rows
        return frame.select(*columns, line, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def best(wanted: DataFrame, alike: bool, k: int) -> DataFrame:
        """The first k rows for each of the `ranges` of every anchor."""

        def look(left: pa.Table, right: pa.Table) -> pa.Table:
            ranges = right.column("ranges").combine_chunks()
            owner = np.repeat(np.arange(len(ranges)), np.diff(ranges.offsets.to_numpy()))
            number, lowest, highest = (ranges.flatten().field(i).to_numpy() for i in range(3))
            near, far = Rows.of(right, width), Rows.of(left, width)
            at, score, place = walk(near, far, centres, owner, lowest, highest, alike, k)
            return pa.table({"anchor": near.ids[owner[at]], "number": number[at], "score": score.astype(np.int64),
                             "id": far.ids[place]})

        every = placed(valid.drop("chosen"), "down", down, "across", across).groupBy("down", "across")
        asking = placed(wanted, "across", across, "down", down).groupBy("down", "across")
        found = every.cogroup(asking).applyInArrow(look, "anchor bigint, number bigint, score bigint, id bigint")
        order = Window.partitionBy("anchor", "number").orderBy(F.col("score").desc(), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    def span(number: Column, lowest: Column, highest: Column) -> Column:
        return F.struct(number.cast("bigint").alias("number"), lowest.cast("double").alias("low"),
                        highest.cast("double").alias("high"))

    anything = F.array(span(F.lit(0), F.lit("-Infinity"), F.lit("Infinity")))
    similar = stored(best(anchors.withColumn("ranges", anything), True, positives))
    share = F.col("score") / 100
    wanted = similar.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(span(F.col("rank"), F.ceil(share * low), F.floor(share * high))).alias("ranges"))
    harder = best(anchors.join(wanted, "id"), False, negatives)
    return harder.alias("n").join(
        similar.select("anchor", F.col("rank").cast("bigint").alias("number"), F.col("id").alias("positive_id"),
                       F.col("score").alias("positive_score")), ["anchor", "number"]
    ).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("n.id").alias("negative_id"),
             "positive_score", F.col("n.score").alias("negative_score"))
