"""Spelling variants: words one letter apart, grouped under the more frequent form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenix.llm import texts
from replenix.llm.store import stored

#: A word is a run of these letters, of which A-Z are lower-cased.
LETTERS = "[A-Za-zÀ-ÿ]+"

#: Distinct words after which a task passes on what it has counted.
COUNTED_WORDS = 1_000_000

#: One changed letter takes one letter from a word's letters and adds another.
DISTANCE = 2

#: Parts of the alphabet. Letters that differ lie in DISTANCE of them at most.
PARTS = 4


def count_words(documents: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least `min_length` letters with their number of occurrences `n`, if that is `min_count` or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, found = re.compile(LETTERS).findall, Counter()

        def counted() -> pa.RecordBatch:
            rows = {word: n for word, n in found.items() if len(word) >= min_length}
            return pa.record_batch([pa.array(list(rows), pa.string()), pa.array(list(rows.values()), pa.int64())],
                                   ["word", "n"])

        for block in texts.blocks(batches):
            for text in block.column("text").to_pylist():
                # lower() of bytes leaves all but A-Z as they are
                found.update(find((text or "").encode().lower().decode()))
            if len(found) >= COUNTED_WORDS:
                yield counted()
                found.clear()
        yield counted()

    parts = texts.column_names(documents, text=text_column).mapInArrow(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _in_parts(chosen: set[int], letter: Column) -> Column:
    return (F.ascii(letter) % PARTS).isin(chosen)


def signatures(word: Column) -> Column:
    """Keys of which words one edit apart share one, each with the length of the longer of the two.

    A word's letters form a binary vector: the first a, the second a, the
    first b and so on. One edit changes it in DISTANCE places at most, so of
    PARTS parts of the alphabet, all but DISTANCE surely agree, and every
    choice of that many parts gives a signature. Few letters make large
    groups. As an edit also leaves the first or the last half of a word as it
    was, a signature is completed by one of them.
    """
    letters, length, keys = F.array_sort(F.split(word, "")), F.length(word), []
    for number, chosen in enumerate(map(set, combinations(range(PARTS), PARTS - DISTANCE))):
        same = F.array_join(F.filter(letters, partial(_in_parts, chosen)), "")
        for longer in (length, length + 1):
            half = (longer / 2).cast("int")
            for side, end in enumerate((F.left(word, half), F.right(word, half))):
                key = F.xxhash64(F.lit(2 * number + side), longer, same, end)
                keys.append(F.struct(key.alias("key"), (longer == length).alias("longest")))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter tells apart, in both directions."""
    signed = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("s")).select("word", "n", "s.*")
    a = signed.filter("longest").select("key", "word", "n")
    b = signed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), "longest")
    once = ~F.col("longest") | (F.col("word") < F.col("near"))
    pairs = a.join(b, "key").filter(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    ways = [F.struct(*(F.col(old).alias(new) for old, new in zip(order, pairs.columns, strict=True)))
            for order in (pairs.columns, ["near", "near_n", "word", "n"])]
    return pairs.select(F.explode(F.array(*ways)).alias("p")).select("p.*")


def roots(forms: DataFrame) -> DataFrame:
    """The last word that is reached from each by going from form to form.

    Every round lets all words skip to where their goal pointed, which doubles
    the steps taken. A form is at least twice as frequent as its word, so
    there are no circles and a few rounds are enough.
    """
    at = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(at.join(onward, "root", "left"))
        at = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter(F.col("next").isNotNull()).isEmpty():
            return at


def group_spellings(
    documents: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """One row per word: n, its number of near words, its form with that one's n, and its root.

    A word's form is the most frequent of the words one letter away, the first
    in the order of code points among equals, if that occurs at least `ratio`
    times as often; else null. The root is the last word on the way from form
    to form, or the word itself. Null counts as text without words, repeated
    documents count each time, and other columns are ignored. An empty table
    gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or words could be each other's form")
    words = stored(count_words(documents, text_column, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.rank") >= ratio * F.col("n"), F.struct("best.form", (-F.col("best.rank")).alias("n"))).alias("f")))
    known = known.select("word", F.col("f.form").alias("form"), "n", "n_near", F.col("f.n").alias("form_n"))
    ends = roots(known.filter(F.col("form").isNotNull()))
    return known.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
