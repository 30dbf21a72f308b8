"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenix.llm import texts

UNDETERMINED = "und"

#: Letters fall into 63 symbols; 0 stands for anything between words.
SYMBOLS = 64
#: Components of a vector. Unrelated vectors have a cosine of about 1 / sqrt(DIMENSIONS).
DIMENSIONS = 1024

SCHEMA = "doc_id bigint, held_out boolean, lang_pred string, score double"

_symbols = np.zeros(0, dtype=np.uint8)


def _symbol(code: int) -> int:
    """a to z are 1 to 26; other letters share the rest; case doesn't matter."""
    letter = chr(code).lower()[0]
    if not letter.isalpha():
        return 0
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % (SYMBOLS - 27)


def symbols(codes: np.ndarray) -> np.ndarray:
    """Symbol of each code point."""
    global _symbols
    if not len(_symbols):
        surrogates = range(0xD800, 0xE000)
        _symbols = np.array([0 if c in surrogates else _symbol(c) for c in range(1 << 16)], dtype=np.uint8)
    out = _symbols[np.minimum(codes, (1 << 16) - 1)]
    for i in np.flatnonzero(codes >= 1 << 16).tolist():
        out[i] = _symbol(int(codes[i]))
    return out


def trigrams(rows: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and row of every trigram of symbols, and whether each row has a letter."""
    codes = np.frombuffer(("\n".join(rows) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    row = np.repeat(np.arange(len(rows)), [len(t) + 1 for t in rows])
    symbol = symbols(codes)
    has_letter = np.bincount(row[symbol > 0], minlength=len(rows)) > 0
    kept = np.flatnonzero((symbol > 0) | (np.append(0, symbol[:-1]) > 0))
    symbol, row = np.append(0, symbol[kept]).astype(np.int32), row[kept]
    row = np.append(row[:1], row)
    grams = (symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:]
    same = row[1:-1] == row[2:]
    return grams[same], row[2:][same], has_letter


def letter_vectors() -> np.ndarray:
    """A random vector of 1 and -1 for each symbol, the same in every process."""
    return np.random.default_rng(20).choice(np.array([-1, 1], dtype=np.float32), (SYMBOLS, DIMENSIONS))


def bound(grams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Vector of each trigram: its letters' vectors, rotated by their place and multiplied."""
    first, second, third = grams // SYMBOLS**2, grams // SYMBOLS % SYMBOLS, grams % SYMBOLS
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def prototypes(documents: DataFrame) -> dict[str, np.ndarray]:
    """Sum of the trigram vectors of each language's texts. documents: text, lang."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for block in texts.blocks(batches):
            langs = block.column("lang").to_pylist()
            known = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
            grams, row, _ = trigrams([t or "" for t in block.column("text").to_pylist()])
            of_row = np.array([known[lang] for lang in langs])[row]
            for lang, i in known.items():
                own = np.bincount(grams[of_row == i], minlength=SYMBOLS**3)
                counts[lang] = counts[lang] + own if lang in counts else own
        letters = letter_vectors()
        for lang, own in counts.items():
            total, found = np.zeros(DIMENSIONS), np.flatnonzero(own)
            for part in np.array_split(found, len(found) // 4096 + 1):
                total += own[part] @ bound(part, letters)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * DIMENSIONS, "i": np.arange(DIMENSIONS, dtype=np.int32), "value": total}
            )

    sums = documents.mapInArrow(bundle, "lang string, i int, value double").groupBy("lang", "i").agg(F.sum("value"))
    out: dict[str, np.ndarray] = {}
    for lang, i, value in sums.collect():  # DIMENSIONS rows for each language
        out.setdefault(lang, np.zeros(DIMENSIONS))[i] = value
    return {lang: out[lang] for lang in sorted(out) if out[lang].any()}


def identify(
    documents: DataFrame,
    learn_from: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """One row per document with its language and a score from 0 to 1.

    Prototypes are learned from the rows where `learn_from` is true and text
    and language aren't null; held_out tells the others. A document goes to the
    prototype with the largest cosine, after taking off what all prototypes
    share; the score is its part of all positive cosines. A vector's dot
    product with a prototype is the sum over its trigrams, so it's looked up
    by trigram. Text that is null or has no letter is `und` with score 0, as is
    everything if there was nothing to learn from. Repeated rows and null ids
    are kept; other columns are ignored.
    """
    rows = documents.select(
        documents[id_column].alias("doc_id"),
        documents[text_column].alias("text"),
        documents[lang_column].alias("lang"),
        (~F.coalesce(learn_from, F.lit(False))).alias("held_out"),
    )
    known = prototypes(rows.filter("not held_out and text is not null and lang is not null").select("text", "lang"))
    langs = list(known)
    if langs:
        units = np.stack([v / np.linalg.norm(v) for v in known.values()])
        if len(langs) > 1:
            units -= units.mean(axis=0)
            units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-12)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_vectors()
        every = np.arange(SYMBOLS**3)
        table = np.concatenate([bound(part, letters) @ units.T for part in np.split(every, 128)]) if langs else None
        for block in texts.blocks(batches):
            n = block.num_rows
            pred, score = np.full(n, UNDETERMINED, dtype=object), np.zeros(n)
            if langs:
                grams, row, has_letter = trigrams([t or "" for t in block.column("text").to_pylist()])
                cosines = np.stack([np.bincount(row, table[grams, i], n) for i in range(len(langs))], axis=1)
                best, total = cosines.argmax(axis=1), np.maximum(cosines, 0).sum(axis=1)
                share = np.where(total > 0, cosines.max(axis=1) / np.where(total > 0, total, 1), 1 / len(langs))
                pred[has_letter] = np.array(langs, dtype=object)[best[has_letter]]
                score[has_letter] = share[has_letter]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("held_out"), pa.array(pred, pa.string()), pa.array(score)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return rows.select("doc_id", "held_out", "text").mapInArrow(predict, SCHEMA)
