"""Removal of byte strings that earlier documents have, with suffixes sorted column by column."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from replenix.llm import texts
from replenix.llm.store import stored

#: Length of the strings that count as repeated.
LENGTH = 50
#: Every such string has one of its 24-byte grams as an anchor; up to SIDE bytes of it are on either side.
GRAM = 24
SIDE = LENGTH - GRAM

DEALT_BYTES = 8 << 20

#: Bytes whose grams, and anchors whose surroundings, are worked out at a time. Either takes about a hundred times its size.
GRAM_BYTES, SURROUNDED = 1 << 20, 20_000

#: Values in the lists that a task returns at a time.
GATHERED = 1 << 20

#: Stands for what lies outside of a document. It isn't a byte of any UTF-8 text.
OUTSIDE = 0xFF

SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each `size` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, row and gram hash of all anchors.

    A gram is an anchor if its hash is the lowest of all grams in some string
    of LENGTH bytes around it, so equal strings have the same ones.
    """
    width = SIDE + 1
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    sums = texts.prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = texts.span_hashes(sums, at, at + GRAM)
    order = np.maximum(grams >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    lowest = _sliding(order, width, np.minimum)
    # strings that reach into the next document don't count
    lengths = np.diff(offsets)
    inside = np.zeros(len(lowest) + LENGTH, dtype=np.int8)
    long_ = lengths >= LENGTH
    inside[offsets[:-1][long_]] += 1
    inside[offsets[1:][long_] - LENGTH + 1] -= 1
    lowest = np.where(np.cumsum(inside[: len(lowest)], dtype=np.int8) > 0, lowest, 0)
    padded = np.concatenate((np.zeros(SIDE, np.uint32), lowest, np.zeros(SIDE, np.uint32)))
    found = np.flatnonzero((_sliding(padded, width, np.maximum) == order))
    return found, np.searchsorted(offsets, found, side="right") - 1, grams[found]


def anchors_in_steps(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """anchors() of all rows, worked out for some of them at a time."""
    found, done = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))], 0
    while done < len(offsets) - 1:
        stop = max(done + 1, int(np.searchsorted(offsets[1:], offsets[done] + GRAM_BYTES, side="right")))
        start = offsets[done]
        at, row, grams = anchors(data[start : offsets[stop]], offsets[done : stop + 1] - start)
        found.append((at + start, row + done, grams))
        done = stop
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def surroundings(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, row: np.ndarray) -> np.ndarray:
    """SIDE bytes before and after each anchor."""
    steps, out = np.concatenate((np.arange(-SIDE, 0), np.arange(GRAM, GRAM + SIDE))), np.empty((len(at), 2 * SIDE), np.uint8)
    for first in range(0, len(at), SURROUNDED):
        part = slice(first, first + SURROUNDED)
        places, rows = at[part, None] + steps, row[part, None]
        found = data[np.clip(places, 0, len(data) - 1)]
        found[(places < offsets[rows]) | (places >= offsets[rows + 1])] = OUTSIDE
        out[part] = found
    return out


def context_ids(grams: np.ndarray, sides: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """A hash of an anchor, its surroundings and its document's id."""
    words = np.zeros((len(sides), -(-2 * SIDE // 8) * 8), dtype=np.uint8)
    words[:, : 2 * SIDE] = sides
    out = texts.mixed(grams) ^ texts.mixed(docs.view(np.uint64) + np.uint64(7))
    for k, column in enumerate(words.view(np.uint64).T):
        out = texts.mixed(out + column * np.uint64(2 * k + 3))
    return out.view(np.int64)


def _common_prefixes(common: np.ndarray, moved: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Common prefix of neighbours after a symbol was inserted before all suffixes.

    common: that of each suffix and the one above, until now; moved: former
    places in the new order; same: whether the new symbol equals the one above.
    """
    end = np.zeros(len(common) + 1, dtype=np.int64)
    end[moved[:-1][same[1:]] + 1] = moved[1:][same[1:]] + 1
    # reduceat() takes a single value wherever the next place isn't larger, so only the wanted ranges cost time
    begin = np.flatnonzero(end)[::-1]
    out = np.zeros(len(common), dtype=np.int16)
    if len(begin):
        ranges = np.stack((begin, end[begin]), axis=1).ravel()
        shortest = np.minimum.reduceat(np.append(common, np.int16(0)), ranges)[::2]
        place = np.empty(len(common), dtype=np.int64)
        place[moved] = np.arange(len(moved))
        out[place[end[begin] - 1]] = shortest + 1
    return out


def repeated(grams: np.ndarray, sides: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each anchor, bit i tells that the string from i bytes after its first surrounding byte is in a smaller document.

    The suffixes of all surroundings are sorted together, by inserting one
    column at a time from the right: a stable sort by the new symbol keeps the
    order of what follows it. The common prefix of two neighbours with the same
    symbol is one longer than the shortest between them before. The gram in
    the middle counts as GRAM equal bytes; as all strings of LENGTH bytes hold
    it, anchors with different ones are sorted apart. Strings are equal where
    neighbours have LENGTH bytes in common.
    """
    found = np.zeros(len(grams), dtype=np.int32)
    if not len(grams):
        return found
    numbers = np.unique(grams, return_inverse=True)[1].astype(np.int64) << 8
    order = np.argsort(numbers, kind="stable")
    together = np.append(False, np.diff(numbers[order]) == 0)
    common = np.zeros(len(grams), dtype=np.int16)

    def insert(column: int) -> None:
        nonlocal order, common
        symbols = (numbers + sides[:, column])[order]
        moved = np.argsort(symbols, kind="stable")
        common = _common_prefixes(common, moved, np.append(False, np.diff(symbols[moved]) == 0))
        order = order[moved]

    def mark(start: int) -> None:
        own, group = docs[order], np.flatnonzero(common < LENGTH)
        first = np.minimum.reduceat(own, group)
        found[order[own > np.repeat(first, np.diff(np.append(group, len(own))))]] |= 1 << start

    for column in reversed(range(SIDE, 2 * SIDE)):
        insert(column)
    common = np.where(together, common + GRAM, 0).astype(np.int16)
    mark(SIDE)
    for column in reversed(range(SIDE)):
        insert(column)
        mark(column)
    # strings that reach outside of the document
    left = (sides[:, :SIDE] == OUTSIDE).sum(axis=1)
    right = (sides[:, SIDE:] == OUTSIDE).sum(axis=1)
    return (found & ~((1 << left) - 1) & ((1 << (SIDE + 1 - right)) - 1)).astype(np.int32)


def short_keys(grams: np.ndarray, n: int) -> np.ndarray:
    """What is left of gram hashes once they were dealt out by their remainder: that and the upper half."""
    return ((grams >> np.uint64(32) << np.uint64(32)) | grams % np.uint64(n)).view(np.int64)


def gathered_lists(parcelled: DataFrame, n: int, key: str, **lists: str) -> DataFrame:
    """One row for each key with all that parcels have for it.

    Parcels have arrays of the same length: the keys, and a value of each list
    for them. `lists` gives the values' types.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        keys = texts.flat(held, key)
        values = [texts.flat(held, c) for c in lists]
        del held
        order = np.argsort(keys, kind="stable")
        begin = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
        for some in np.array_split(begin, len(keys) // GATHERED + 1):
            if not len(some):
                continue
            after = np.searchsorted(begin, some[-1], side="right")
            part = order[some[0] : begin[after] if after < len(begin) else len(order)]
            ends = pa.array(np.append(some - some[0], len(part)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(ends, pa.array(x[part])) for x in values]
            yield pa.RecordBatch.from_arrays([pa.array(keys[order[some]]), *columns], [key, *lists])

    schema = ", ".join([f"{key} bigint", *(f"{c} array<{kind}>" for c, kind in lists.items())])
    return texts.deal(parcelled, n).mapInArrow(gather, schema)


def shared_anchors(documents: DataFrame, n: int) -> DataFrame:
    """Columns text_id and grams: short keys of the anchors of each text that a different text has, too.

    A few more may share a key by chance.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches, size=DEALT_BYTES):
            data, offsets = texts.text_bytes(block.column("text"))
            _, row, grams = anchors_in_steps(data, offsets)
            if not len(row):
                continue
            part = (grams % np.uint64(n)).astype(np.int32)
            order = np.lexsort((grams, row, part))
            row, grams, part = row[order], grams[order], part[order]
            new = (np.diff(row, prepend=-1) != 0) | (np.diff(grams, prepend=~grams[:1]) != 0)
            row, grams, part = row[new], grams[new], part[new]
            run = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
            ids = block.column("text_id").to_numpy()[row[run]]
            sizes = np.diff(np.append(run, len(row))).astype(np.int32)
            runs = texts.parcels(part[run], {"ids": ids, "sizes": sizes})
            high = texts.parcels(part, {"grams": (grams >> np.uint64(32)).astype(np.uint32).view(np.int32)})
            yield pa.RecordBatch.from_arrays([*runs.columns, high.column("grams")], ["part", "ids", "sizes", "grams"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        own = held[0].column("part")[0].as_py()
        ids, sizes, grams = (texts.flat(held, c) for c in ("ids", "sizes", "grams"))
        del held
        text = np.repeat(np.unique(ids, return_inverse=True)[1], sizes)
        order = np.lexsort((text, grams))
        text, grams = text[order], grams[order]
        new = np.append(True, (np.diff(text) != 0) | (np.diff(grams) != 0))
        text, grams = text[new], grams[new]
        equal = np.diff(grams) == 0
        several = np.append(equal, False) | np.append(False, equal)
        text, grams = np.unique(ids)[text[several]], grams[several].astype(np.int64) << 32 | own
        order = np.argsort(text, kind="stable")
        if len(text):
            yield texts.parcels((text[order] % n).astype(np.int32), {"text_id": text[order], "grams": grams[order]})

    schema = "part int, ids array<bigint>, sizes array<int>, grams array<int>"
    dealt = texts.deal(documents.select("text_id", "text").mapInArrow(spread, schema), n)
    met = dealt.mapInArrow(meet, "part int, text_id array<bigint>, grams array<bigint>")
    return gathered_lists(met, n, "text_id", grams="bigint")


def marks(documents: DataFrame, shared: DataFrame, n: int) -> DataFrame:
    """Columns doc_id, contexts and found: the anchors around which a document repeats smaller ones.

    documents: doc_id, text and perhaps more; shared: doc_id and grams.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            data, offsets = texts.text_bytes(block.column("text"))
            at, row, grams = anchors_in_steps(data, offsets)
            known = np.unique(block.column("grams").flatten().flatten().to_numpy())
            kept = np.isin(short_keys(grams, n), known)
            at, row, grams = at[kept], row[kept], grams[kept]
            if not len(at):
                continue
            docs = block.column("doc_id").to_numpy()[row]
            sides = surroundings(data, offsets, at, row)
            once = np.unique(context_ids(grams, sides, docs), return_index=True)[1]
            part = (grams[once] % np.uint64(n)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            parcel = texts.parcels(part, {"docs": docs[once], "grams": grams[once].view(np.int64)})
            ends = np.asarray(parcel.column("docs").offsets) * 2 * SIDE
            raw = pa.py_buffer(sides[once][order].tobytes())
            bytes_ = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), raw])
            yield pa.RecordBatch.from_arrays([*parcel.columns, bytes_], ["part", "docs", "grams", "sides"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        docs, grams = (texts.flat(held, c) for c in ("docs", "grams"))
        sides = np.frombuffer(b"".join(x for b in held for x in b.column("sides").to_pylist()), np.uint8)
        del held
        sides = sides.reshape(-1, 2 * SIDE)
        found = repeated(grams, sides, docs)
        hit = np.flatnonzero(found)
        hit = hit[np.argsort(docs[hit], kind="stable")]
        ids = context_ids(grams[hit].view(np.uint64), sides[hit], docs[hit])
        if len(hit):
            columns = {"doc_id": docs[hit], "contexts": ids, "found": found[hit]}
            yield texts.parcels((docs[hit] % n).astype(np.int32), columns)

    schema = "part int, docs array<bigint>, grams array<bigint>, sides binary"
    dealt = texts.deal(documents.join(shared, "doc_id").mapInArrow(spread, schema), n)
    found = dealt.mapInArrow(compare, "part int, doc_id array<bigint>, contexts array<bigint>, found array<int>")
    return gathered_lists(found, n, "doc_id", contexts="bigint", found="int")


def remove_repeated(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_columns: bool = False
) -> DataFrame:
    """One row per document with what is left once strings of earlier documents are removed.

    Texts are UTF-8 bytes. Every byte goes that is covered by a string of
    LENGTH bytes which also begins in a document with a smaller id, whatever
    is removed there. n_removed counts bytes, n_spans the runs they form, and
    kept_sha256 is the digest of the rest. `with_columns` adds the rest as
    column `kept_text`, without characters that were cut in two, and all
    columns of `documents`, of which none may be called as those that this
    function makes. Null counts as empty text. Null ids are the smallest; rows
    with equal ids don't remove each other's strings.

    Copies of whole texts are set aside at first. Of the others, only anchors
    that different texts share are compared with their surroundings.
    """
    n = texts.partitions(documents.sparkSession)
    text = F.coalesce(documents[text_column], F.lit(""))
    smallest = F.lit(-(1 << 63))
    # the text goes along once; whether it was null is kept beside it
    others = [documents[c] for c in documents.columns if c != text_column]
    whole = F.struct(documents[text_column].isNull().alias("no_text"), F.struct(*others).alias("others"))
    whole = whole if with_columns else F.lit(None).cast("struct<none:int>")
    rows = documents.select(
        F.coalesce(documents[id_column], smallest).alias("doc_id"), text.alias("text"), whole.alias("whole")
    )
    named = rows.select("doc_id", "text", F.xxhash64("text").alias("text_id"))

    ids = stored(named.select("doc_id", "text_id"))
    firsts = ids.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    later = ids.join(firsts.withColumnRenamed("doc_id", "first"), "text_id").filter("doc_id > first")
    copies = later.groupBy("doc_id").agg(F.collect_set("text_id").alias("copies"))
    shared = shared_anchors(named, n).join(firsts, "text_id").groupBy("doc_id").agg(F.collect_list("grams").alias("grams"))
    # with the same columns as below, texts are dealt out by id once for both
    found = marks(rows if with_columns else named.select("doc_id", "text"), shared, n)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            data, offsets = texts.text_bytes(block.column("text"))
            at, row, grams = anchors_in_steps(data, offsets)
            docs = block.column("doc_id").to_numpy()
            removed = np.zeros(len(data) + 1, dtype=np.int32)
            known = block.column("contexts").flatten().to_numpy()
            if len(known):
                order = np.argsort(known)
                known, masks = known[order], block.column("found").flatten().to_numpy()[order]
                some = block.column("contexts").is_valid().to_numpy(zero_copy_only=False)[row]
                at, row, grams = at[some], row[some], grams[some]
                for part in np.array_split(np.arange(len(at)), len(at) // 100_000 + 1):
                    own = context_ids(grams[part], surroundings(data, offsets, at[part], row[part]), docs[row[part]])
                    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    mask = np.where(known[place] == own, masks[place], 0)
                    for i in range(SIDE + 1):
                        start = at[part][(mask >> i & 1) > 0] - SIDE + i
                        np.add.at(removed, start, 1)
                        np.add.at(removed, start + LENGTH, -1)
            gone = np.cumsum(removed[:-1]) > 0
            copied = block.column("copies").to_pylist()
            text_ids = block.column("text_id").to_pylist()
            out = []
            for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                own = gone[begin:end]
                if copied[i] and text_ids[i] in copied[i] and end - begin >= LENGTH:
                    own = np.ones(end - begin, dtype=bool)
                kept = data[begin:end][~own].tobytes()
                spans = int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1))
                row_ = (end - begin, end - begin - len(kept), spans, hashlib.sha256(kept).hexdigest())
                out.append((*row_, kept.decode("utf-8", "ignore")) if with_columns else row_)
            names = [c.strip().split()[0] for c in SCHEMA.split(",")] + ["kept_text", "text", "whole"] * with_columns
            own_ids = pa.array(docs, mask=docs == -(1 << 63))
            whole = [block.column("text"), block.column("whole")] * with_columns
            yield pa.RecordBatch.from_arrays([own_ids, *map(pa.array, zip(*out, strict=True)), *whole], names)

    marked = rows.join(found, "doc_id", "left").join(copies, "doc_id", "left").withColumn("text_id", F.xxhash64("text"))
    if not with_columns:
        return marked.mapInArrow(cut, SCHEMA)
    wide = StructType.fromDDL(SCHEMA + ", kept_text string, text string").add("whole", rows.schema["whole"].dataType)
    names = [f.name for f in wide.fields if f.name not in ("doc_id", "text", "whole")]
    original = F.when(~F.col("whole.no_text"), F.col("text")).alias(text_column)
    own = [original if c == text_column else F.col("whole.others")[c].alias(c) for c in documents.columns]
    return marked.mapInArrow(cut, wide).select(*names, *own)
