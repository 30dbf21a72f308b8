"""Join of documents whose word n-grams have a high Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.llm import texts
from replenix.llm.byte_bpe import gathered
from replenix.llm.components import components
from replenix.llm.membership import possibly_in
from replenix.llm.store import stored

SHINGLE = 5
#: Linked: 100 * intersection >= PERCENT * union.
PERCENT = 75

DEALT_BYTES = 4 << 20

#: Keys that get their sets' sketches at a time.
ATTACHED = 1 << 19

#: Chance at which a linked pair may have no equal segment among those of large sets.
MISSED = 1e-12
#: Sets below this size index whole segments and all their one-deletion neighbours instead.
SMALL = 86

SKETCH_BITS = 256
#: Deviations above the mean up to which the number of differing sketch bits may be that of a linked pair.
SKETCH_DEVIATIONS = 7

#: Up to this many sets with one key are compared with each other at once, more in blocks.
SMALL_GROUP = 32
#: Up to this many, those that no other is likely to be linked with are dropped at once.
SEARCHED_GROUP = 2048
#: Sets in each of the blocks that are compared with each other for large groups.
BLOCK_SETS = 512

PRINTS = [f"print_{i}" for i in range(SKETCH_BITS // 64)]


@cache
def bands() -> np.ndarray:
    """Smallest set size of each band; linked sets are in the same band or in neighbouring ones."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(-(-sizes[-1] * 100 // PERCENT))
    return np.array(sizes, dtype=np.int64)


@cache
def allocation() -> tuple[np.ndarray, np.ndarray]:
    """Number of segments that the universe has in each band, and how many of them are indexed.

    Small sets: two linked ones of up to x and x * 4 / 3 shingles differ in at
    most x / 3, so of one more than half as many segments at least one
    differs in no more than one shingle, and all are indexed. Larger ones:
    the more shingles a segment has, the fewer unrelated sets share it, but
    the more segments it takes until one is equal in all linked sets. The
    largest segments win that a band can afford.
    """
    segments, indexed = [], []
    for low, high in zip(bands(), np.append(bands()[1:], bands()[-1] * 2), strict=True):
        if low < SMALL:
            segments.append(int(high - 1) // 3 // 2 + 1)
            indexed.append(segments[-1])
            continue
        for each in (3.0, 2.0, 1.5, 1.25):
            differing = each * float(high) / low / 3
            equal = exp(-differing) * (1 - exp(-each * 6 / 7))
            needed = int(log(MISSED) / log(1 - equal)) + 1
            if needed <= low / each:
                break
        segments.append(int(low / each))
        indexed.append(min(needed, segments[-1]))
    return np.array(segments, dtype=np.uint64), np.array(indexed, dtype=np.uint64)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of the distinct shingles of each text, by row, then hash."""
    data, offsets = texts.text_bytes(column)
    data = texts.lower_ascii(data)
    starts, ends, rows = texts.word_spans(data, offsets)
    hashes, rows = texts.shingles(texts.span_hashes(texts.prefix_sums(data), starts, ends), rows, len(column), SHINGLE)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (np.diff(hashes) != 0) | (np.diff(rows) != 0)) if len(rows) else np.zeros(0, dtype=bool)
    return hashes[new], rows[new]


def set_ids(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """An id for each row's set, the same for equal sets, and its size."""
    first = texts.row_starts(rows, n)
    sums = np.append(np.uint64(0), np.cumsum(texts.mixed(hashes), dtype=np.uint64))
    return texts.mixed(sums[first[1:]] - sums[first[:-1]]).view(np.int64), np.diff(first)


def sketches(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """One bit of the smallest hash in each of SKETCH_BITS ranges. Every differing shingle changes one bit at most."""
    cell = rows * SKETCH_BITS + (hashes >> np.uint64(56)).astype(np.int64)
    lowest = np.flatnonzero(np.diff(cell, prepend=-1))
    bits = np.zeros(n * SKETCH_BITS, dtype=np.uint8)
    bits[cell[lowest]] = texts.mixed(hashes[lowest]) & np.uint64(1)
    return np.packbits(bits).view(np.int64).reshape(n, SKETCH_BITS // 64)


def segment_keys(hashes: np.ndarray, rows: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each row's set is indexed in the given band, and their rows."""
    segments, indexed = allocation()
    salt = texts.mixed(band + 1)[rows]
    own = texts.mixed(hashes ^ salt)
    segment = own % segments[band][rows]
    kept = np.flatnonzero(segment < indexed[band][rows])
    own, segment, rows, salt = texts.mixed(own[kept]), segment[kept], rows[kept], salt[kept]
    order = np.lexsort((segment, rows))
    own, segment, rows, salt = own[order], segment[order], rows[order], salt[order]
    new = np.flatnonzero(np.append(True, (np.diff(segment) != 0) | (np.diff(rows) != 0))) if len(rows) else order
    if not len(new):
        return own, rows
    sums, sizes = np.add.reduceat(own, new), np.diff(np.append(new, len(rows)))
    place = texts.mixed(segment[new] + salt[new])
    keys, of_row = [texts.mixed(sums + place)], [rows[new]]

    small = bands()[band][rows[new]] < SMALL
    group = np.repeat(np.arange(len(new)), np.where(small, sizes, 0))
    at = np.flatnonzero(np.repeat(small, sizes))
    several = sizes[group] > 1
    keys.append(texts.mixed(sums[group[several]] - own[at[several]] + place[group[several]]))
    of_row.append(rows[at[several]])
    # A segment with one shingle may be empty in a linked set, and then has no common key. Sets with
    # such segments, or empty ones, are also indexed by each shingle; if only one of a pair has them,
    # another segment is found.
    large = np.bincount(rows[new], small & (sizes > 1), len(band))
    thin = large < segments[band]
    lone = at[thin[rows[at]]]
    keys.append(texts.mixed(own[lone] ^ salt[lone]))
    of_row.append(rows[lone])
    return np.concatenate(keys), np.concatenate(of_row)


def likely(sizes: np.ndarray, prints: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sizes and sketches allow members a and b to be linked.

    Of the ranges that hold a shingle of either set, the share that the sets'
    likeness leaves has different lowest ones, and half of those differ in
    the bit.
    """
    x, y = sizes[a].astype(np.int64), sizes[b].astype(np.int64)
    differing = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)).sum(axis=1)
    union = (x + y) * 100 / (100 + PERCENT)
    mean = SKETCH_BITS * (1 - np.exp(-union / SKETCH_BITS)) * (100 - PERCENT) / 200
    most = np.minimum((100 - PERCENT) * union / 100, mean + SKETCH_DEVIATIONS * np.sqrt(mean))
    return (100 * np.minimum(x, y) >= PERCENT * np.maximum(x, y)) & (differing <= most)


def with_partners(sizes: np.ndarray, prints: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which members of a group may be linked with another one."""
    if len(members) > SEARCHED_GROUP:
        return np.ones(len(members), dtype=bool)
    found = []
    for part in np.array_split(members, len(members) // 64 + 1):
        ok = likely(sizes, prints, np.repeat(part, len(members)), np.tile(members, len(part)))
        found.append(ok.reshape(len(part), len(members)).sum(axis=1) > 1)  # each is like itself
    return np.concatenate(found)


def keyed_sets(documents: DataFrame, n: int) -> DataFrame:
    """Index keys of all sets, in parcels by partition."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches, size=DEALT_BYTES):
            hashes, rows = shingle_sets(block.column("text"))
            ids, sizes = set_ids(hashes, rows, block.num_rows)
            once = np.zeros(block.num_rows, dtype=bool)
            once[np.unique(ids, return_index=True)[1]] = True
            kept = once[rows]
            hashes, rows = hashes[kept], rows[kept]
            band = np.searchsorted(bands(), np.maximum(sizes, 1), side="right") - 1
            both = [segment_keys(hashes, rows, band)]
            lower = band[rows] > 0
            both.append(segment_keys(hashes[lower], rows[lower], np.maximum(band - 1, 0)))
            keys, rows = (np.concatenate(x) for x in zip(*both, strict=True))
            if not len(keys):
                continue
            order = np.argsort(rows, kind="stable")
            keys, rows = keys[order], rows[order]
            high = (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield texts.parcels((keys % np.uint64(n)).astype(np.int32), {"sets": ids[rows], "keys": high})

    return documents.select("text").mapInArrow(spread, "part int, sets array<bigint>, keys array<int>")


def shared_keys(keyed: DataFrame, described: DataFrame, n: int) -> DataFrame:
    """The keys that several sets have, with the sizes and sketches of those sets, in parcels by partition.

    Most keys belong to one set, so sketches, which are much larger than keys,
    only follow once those are gone. described: set, n_shingles and sketch of
    all documents.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        part = held[0].column("part")[0].as_py()
        sets, keys = texts.flat(held, "sets"), texts.flat(held, "keys")
        del held
        order = np.lexsort((sets, keys))
        sets, keys = sets[order], keys[order]
        new = np.append(True, (np.diff(keys) != 0) | (np.diff(sets) != 0))
        sets, keys = sets[new], keys[new]
        equal = keys[1:] == keys[:-1]
        several = np.append(equal, False) | np.append(False, equal)
        sets, keys = sets[several], keys[several].astype(np.int64) << 32 | part
        if len(sets):
            yield texts.parcels((sets % n).astype(np.int32), {"sets": sets, "keys": keys})

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column("set").to_numpy()
            prints = batch.column("sketch").flatten().to_numpy().reshape(len(sets), len(PRINTS))
            columns = {"known": sets, "sizes": batch.column("n_shingles").to_numpy().astype(np.int32)}
            yield texts.parcels((sets % n).astype(np.int32), columns | dict(zip(PRINTS, prints.T, strict=True)))

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        sets, keys, known, sizes = (texts.flat(held, c) for c in ("sets", "keys", "known", "sizes"))
        prints = [texts.flat(held, c) for c in PRINTS]
        del held
        known, first = np.unique(known, return_index=True)
        order = np.argsort(sets, kind="stable")
        for some in np.array_split(order, len(order) // ATTACHED + 1):
            if not len(some):
                continue
            place = first[np.searchsorted(known, sets[some])]
            columns = {"sets": sets[some], "sizes": sizes[place], **{c: x[place] for c, x in zip(PRINTS, prints, strict=True)}}
            high = (keys[some] >> 32).astype(np.int32)
            yield texts.parcels((keys[some] & 0xFFFFFFFF).astype(np.int32), columns | {"keys": high})

    of_sets = "sizes array<int>, " + ", ".join(f"{name} array<bigint>" for name in PRINTS)
    shared = texts.deal(keyed, n).mapInArrow(meet, "part int, sets array<bigint>, keys array<bigint>")
    described = described.select("set", "n_shingles", "sketch").mapInArrow(
        sketched, f"part int, known array<bigint>, {of_sets}"
    )
    both = texts.deal(shared.unionByName(described, allowMissingColumns=True), n)
    return both.mapInArrow(attach, f"part int, sets array<bigint>, {of_sets}, keys array<int>")


def candidates(parcelled: DataFrame, n: int) -> DataFrame:
    """Pairs of sets to compare in small groups with a common key, and the members of large ones.

    Pairs have columns a and b; members have `bucket` and the set a.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        part = held[0].column("part")[0].as_py()
        sets, first, member = np.unique(texts.flat(held, "sets"), return_index=True, return_inverse=True)
        sizes, keys = texts.flat(held, "sizes")[first], texts.flat(held, "keys")
        prints = np.stack([texts.flat(held, c)[first] for c in PRINTS], axis=1)
        del held
        order = np.lexsort((sets[member], keys))
        keys, member = keys[order], member[order]
        new = np.append(True, (np.diff(keys) != 0) | (np.diff(sets[member]) != 0))
        keys, member = keys[new], member[new]
        size = np.diff(np.append(np.flatnonzero(np.append(True, np.diff(keys) != 0)), len(keys)))
        in_small = np.repeat(size <= SMALL_GROUP, size)
        found = [np.empty((0, 2), dtype=np.int64)]
        for step in range(1, SMALL_GROUP):
            at = np.flatnonzero((keys[:-step] == keys[step:]) & in_small[:-step])
            if not len(at):
                break
            a, b = member[at], member[at + step]
            ok = likely(sizes, prints, a, b)
            found.append(np.stack((sets[a[ok]], sets[b[ok]]), axis=1))
        large = np.flatnonzero(~in_small)
        groups = np.split(member[large], np.flatnonzero(np.diff(keys[large])) + 1) if len(large) else []
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        yield from _rows(pairs[:, 0], b=pairs[:, 1])
        kept = np.concatenate([with_partners(sizes, prints, g) for g in groups]) if groups else large
        if len(groups) and kept.any():
            yield from _rows(sets[member[large[kept]]], bucket=keys[large[kept]].astype(np.int64) << 32 | part)

    return texts.deal(parcelled, n).mapInArrow(pair, FOUND)


FOUND = "a bigint, b bigint, bucket bigint"


def _rows(a: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    found = {"a": a, **columns}
    whole = pa.table({c: pa.array(found[c]) if c in found else pa.nulls(len(a), pa.int64()) for c in ("a", "b", "bucket")})
    yield from whole.to_batches(max_chunksize=1 << 16)


def texts_of(wanted: DataFrame, documents: DataFrame) -> DataFrame:
    """Texts of the documents whose doc_id is in `wanted`, which has each once.

    A semi join would be moved before the filter, and all texts would be dealt out for it.
    """
    return possibly_in(documents, wanted, "doc_id").join(wanted, "doc_id").select("text")


def whole_sets(wanted: DataFrame, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Columns set and shingles, ascending, for each set in `wanted`. One document that has it is read again."""
    chosen = nodes.groupBy("set").agg(F.min("doc_id").alias("doc_id")).join(wanted, "set", "left_semi")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            hashes, rows = shingle_sets(block.column("text"))
            ids = set_ids(hashes, rows, block.num_rows)[0]
            first = pa.array(texts.row_starts(rows, block.num_rows).astype(np.int32))
            shingles = pa.ListArray.from_arrays(first, pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids), shingles], ["set", "shingles"])

    # rows that share an id can have several texts, so the set tells which is meant
    chosen = stored(chosen.select("doc_id").distinct())
    return stored(texts_of(chosen, documents).mapInArrow(gather, "set bigint, shingles array<bigint>").dropDuplicates(["set"]))


def linked(pairs: DataFrame, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    sets = whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), documents, nodes)
    first, second = (sets.select(F.col("set").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("a", "b"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(first, "a").join(second, "b").filter(100 * common >= PERCENT * union).select("a", "b")


def linked_in_block(held: pa.Table) -> pa.Table:
    """Links between the sets of two blocks, x and y.

    Rows with b are links, only as many as it takes to connect what is linked.
    Rows without b have the number of all links that the set a has here.
    """
    held = held.combine_chunks()
    sets, block = (held[c].to_numpy() for c in ("set", "block"))
    lists = held["shingles"].combine_chunks()
    hashes, sizes = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    prints = sketches(hashes, np.repeat(np.arange(len(sets)), sizes), len(sets))
    distinct, number = np.unique(hashes, return_inverse=True)
    own = np.zeros(len(distinct), dtype=bool)
    x, y = held["x"][0].as_py(), held["y"][0].as_py()
    right = np.flatnonzero(block == y)
    group, n_links = np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
    found = [np.empty((0, 2), dtype=np.int64)]
    for i in np.flatnonzero(block == x):
        others = right[right > i] if x == y else right
        others = others[likely(sizes, prints, np.full(len(others), i), others)]
        if not len(others):
            continue
        mine = number[begins[i] : begins[i] + sizes[i]]
        own[mine] = True
        there = own[number[gathered(begins[others], sizes[others])]].astype(np.int64)
        common = np.add.reduceat(there, np.cumsum(sizes[others]) - sizes[others])
        own[mine] = False
        others = others[100 * common >= PERCENT * (sizes[i] + sizes[others] - common)]
        n_links[i] += len(others)
        n_links[others] += 1
        joined, first = np.unique(group[others], return_index=True)
        first = first[joined != group[i]]
        if len(first):
            found.append(np.stack((np.full(len(first), sets[i]), sets[others[first]]), axis=1))
            group[np.isin(group, joined)] = group[i]
    pairs, counted = np.concatenate(found), np.flatnonzero(n_links)
    return pa.table(
        {
            "a": np.append(pairs[:, 0], sets[counted]),
            "b": pa.chunked_array([pa.array(pairs[:, 1]), pa.nulls(len(counted), pa.int64())]),
            "n_links": pa.chunked_array([pa.nulls(len(pairs), pa.int64()), pa.array(n_links[counted])]),
        }
    )


def meetings(members: DataFrame) -> tuple[DataFrame, int]:
    """Which sets of large groups meet in which two blocks, as x, y and set, and the number of blocks.

    members: rows of candidates() with a bucket. All sets are dealt out to
    blocks by their ids. Two blocks meet once, however many groups their sets
    share, with only those sets that share one. So no task holds a whole group.
    """
    members = members.select("bucket", F.col("a").alias("set"))
    blocks = members.select("set").distinct().count() // BLOCK_SETS + 1
    slices = members.groupBy("bucket", F.pmod("set", F.lit(blocks)).alias("x")).agg(F.collect_set("set").alias("sets"))
    others = slices.select("bucket", F.col("x").alias("y"), F.col("sets").alias("others"))
    met = slices.join(others, "bucket").filter("x <= y").select("x", "y", F.array_union("sets", "others").alias("sets"))
    met = met.groupBy("x", "y").agg(F.array_distinct(F.flatten(F.collect_list("sets"))).alias("sets"))
    return stored(met.select("x", "y", F.explode("sets").alias("set"))), blocks


def linked_in_groups(met: DataFrame, blocks: int, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """What linked_in_block() finds in all meetings."""
    whole = whole_sets(met.select("set").distinct(), documents, nodes).withColumn("block", F.pmod("set", F.lit(blocks)))
    return met.join(whole, "set").groupBy("x", "y").applyInArrow(linked_in_block, "a bigint, b bigint, n_links bigint")


def not_met(pairs: DataFrame, met: DataFrame, blocks: int) -> DataFrame:
    """The pairs that no meeting compares, so that none is counted twice."""
    a, b = (F.pmod(c, F.lit(blocks)) for c in ("a", "b"))
    pairs = pairs.withColumns({"x": F.least(a, b), "y": F.greatest(a, b)})
    for c in ("a", "b"):
        there = met.select("x", "y", F.col("set").alias(c), F.lit(True).alias(f"met_{c}"))
        pairs = pairs.join(there, ["x", "y", c], "left")
    return pairs.filter("met_a is null or met_b is null").select("a", "b")


def described_sets(documents: DataFrame) -> DataFrame:
    """Columns doc_id, set, n_shingles and sketch: the id, size and sketch of each document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            hashes, rows = shingle_sets(block.column("text"))
            ids, sizes = set_ids(hashes, rows, block.num_rows)
            prints = sketches(hashes, rows, block.num_rows)
            first = pa.array(np.arange(len(prints) + 1, dtype=np.int32) * len(PRINTS))
            lists = pa.ListArray.from_arrays(first, pa.array(prints.ravel()))
            columns = [block.column("doc_id"), pa.array(ids), pa.array(sizes), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set", "n_shingles", "sketch"])

    return documents.mapInArrow(describe, "doc_id bigint, set bigint, n_shingles bigint, sketch array<bigint>")


def join_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and n_links.

    A document's set has its distinct sequences of five words, in lower case
    as far as ASCII goes, or all words if there are fewer. Two documents are
    linked if their sets' intersection has at least PERCENT percent of the
    union; component_id is the smallest id that links lead to. n_links counts
    the other sets that are linked with the document's own.
    Documents without words, null texts included, have n_shingles 0 and are
    linked with nothing. Repeated rows are kept. A set that only rows with null
    ids have is linked with nothing. Other columns are ignored.

    Equal sets count once. Every band of set sizes splits all shingles into
    segments by hash; sets that have an equal segment there, or small sets
    that have one with a single shingle more or less, are compared in full.
    """
    n = texts.partitions(documents.sparkSession)
    documents = texts.column_names(documents, doc_id=id_column, text=text_column)
    described = stored(described_sets(documents))
    nodes = described.drop("sketch")
    worded = nodes.filter("n_shingles > 0")
    found = stored(candidates(shared_keys(keyed_sets(documents, n), described.filter("n_shingles > 0"), n), n))
    pairs, members = found.filter("bucket is null").select("a", "b").distinct(), found.filter("bucket is not null")
    in_groups = None
    if not members.isEmpty():
        met, blocks = meetings(members)
        in_groups = stored(linked_in_groups(met, blocks, documents, worded))
        pairs = not_met(pairs, met, blocks)
    links = stored(linked(stored(pairs), documents, worded))
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).cast("long").alias("n_links"))
    if in_groups is not None:
        links = links.union(in_groups.filter("b is not null").select("a", "b"))
        ends = ends.union(in_groups.filter("b is null").select("a", "n_links"))
    groups = components(links)
    counts = ends.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = stored(groups.join(counts, "node"))
    placed = worded.groupBy("set").agg(F.min("doc_id").alias("first"))
    placed = placed.join(groups, placed["set"] == groups["node"], "left")
    placed = placed.select("set", "first", F.coalesce("component", "set").alias("component"), "n_links")
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(lowest, "component").select("set", "component_id", "n_links")
    alone = F.col("n_shingles") == 0
    return nodes.join(placed, "set", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.lit(0)).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
    )
