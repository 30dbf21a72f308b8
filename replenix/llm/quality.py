"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.llm import texts
from replenix.llm.store import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Measures with adaptive limits: expression, and the least spread that counts, so that a group of
#: nearly equal documents doesn't reject slight differences. Three times that is what a few symbols, a
#: phrase that comes twice or one repeated line add to a document of MIN_WORDS words.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.02),
    "chars_per_word": ("word_chars / n_words", 0.1),
    "repeated_share": ("n_repeat_words / n_words", 0.05),
    "dup_lines_per_word": ("n_dup_lines / n_words", 0.01),
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _by_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked bytes in each row."""
    sums = np.append(0, np.cumsum(marks, dtype=np.int64))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def counts(column: pa.Array) -> dict[str, np.ndarray]:
    """COUNTS of every text."""
    data, offsets = texts.text_bytes(column)
    n = len(column)
    starts, ends, rows = texts.word_spans(data, offsets)
    sums = texts.prefix_sums(data)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    line_starts = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)))
    line_starts = line_starts[line_starts < len(data)]
    edges = np.append(line_starts, len(data))
    row = np.searchsorted(offsets, line_starts, side="right") - 1
    line_ends = edges[1:] - (data[edges[1:] - 1] == 10)
    worded = np.add.reduceat(inside, line_starts, dtype=np.int64) > 0 if len(line_starts) else np.zeros(0, dtype=bool)
    row = row[worded]
    lines = texts.span_hashes(sums, line_starts[worded], line_ends[worded]) ^ texts.mixed(row + 1)
    first = np.unique(lines, return_index=True)[1]

    words = texts.span_hashes(sums, starts, ends)
    repeated = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        at = np.flatnonzero(rows[:-2] == rows[2:])
        windows = words[at] + texts.mixed(words[at + 1] + np.uint64(1)) * np.uint64(3)
        windows = texts.mixed(windows + texts.mixed(words[at + 2] + np.uint64(2)) * np.uint64(5)) ^ texts.mixed(rows[at])
        order = np.argsort(windows)
        equal = np.diff(windows[order]) == 0
        again = at[order[np.append(equal, False) | np.append(False, equal)]] if len(order) else order
        for k in range(3):
            repeated[again + k] = True
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": _by_row(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _by_row(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
    }


def limits(measured: DataFrame, width: float, accuracy: int, shared_rows: int) -> DataFrame:
    """Lowest and highest value of each measure that is kept, by language and source.

    They lie `width` times the distance between the quartiles outside of them.
    The quartiles come from quantile sketches, one per group and measure, and
    one per language, merged from those of its groups. A group's own quartiles
    weigh as much as it has documents, and its language's as much as
    `shared_rows` documents, so that small groups follow their language and
    limits never jump as a group grows.
    """
    groups = measured.filter("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, F.lit(accuracy)).alias(m) for m in MEASURES)
    )
    langs = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    both = groups.join(langs, groups["lang"].eqNullSafe(langs["lang"])).drop(langs["lang"])
    out = [both["lang"].alias("of_lang"), both["source"].alias("of_source")]
    for name, (_, spread) in MEASURES.items():
        own, all_ = ([F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75)]
                     for sketch in (name, f"all_{name}"))
        low, high = ((a * F.col("n") + b * shared_rows) / (F.col("n") + shared_rows) for a, b in zip(own, all_, strict=True))
        slack = width * F.greatest(high - low, F.lit(spread))
        out += [(low - slack).alias(f"{name}_from"), (high + slack).alias(f"{name}_to")]
    return both.select(out)


def judge(
    documents: DataFrame,
    width: float = 3.0,
    accuracy: int = 200,
    shared_rows: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """One row per document with its counts, whether it fails the fixed rules, and whether it's kept.

    base_failed: under 50 words, or more than half of them in repeated
    three-word windows. Of the rest, a document is kept if each of MEASURES
    lies within the limits of its language and source. Null languages and
    sources are groups like any other. Null and empty texts have no words.
    Repeated rows and null ids are kept; other columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches):
            found = counts(block.column("text"))
            own = [block.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays(
                [*own, *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["doc_id", "lang", "source", *COUNTS]
            )

    rows = texts.column_names(documents, doc_id=id_column, lang=lang_column, source=source_column, text=text_column)
    schema = "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    measured = stored(rows.mapInArrow(measure, schema)).withColumn("base_failed", F.expr(failed))
    measured = measured.withColumns({m: F.expr(f"if(n_words > 0, {e}, 0D)") for m, (e, _) in MEASURES.items()})
    bounds = limits(measured, width, accuracy, shared_rows)
    same = measured["lang"].eqNullSafe(bounds["of_lang"]) & measured["source"].eqNullSafe(bounds["of_source"])
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.col(m).between(F.col(f"{m}_from"), F.col(f"{m}_to"))
    return measured.join(bounds, same, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept")
    )
