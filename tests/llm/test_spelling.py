"""Spelling variants against a plain search for words one edit apart."""

from __future__ import annotations

import random
import re
from collections import Counter

from replenix.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(texts: list[str | None]) -> dict[str, tuple]:
    """Word to form, root, n, number of near words, and the form's n."""
    found = Counter()
    for text in texts:
        ascii_lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        found.update(re.findall("[A-Za-zÀ-ÿ]+", ascii_lower))
    words = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            forms[w] = best

    def root(w: str) -> str:
        while w in forms:
            w = forms[w]
        return w

    return {w: (forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def made_up_texts() -> list[str | None]:
    """Few letters, so that most words have near ones, in chains of rising frequency."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abÉéß") for _ in range(rng.randint(4, 8))) for _ in range(300)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    chain = ["house", "housed", "housedd", "housedde", "houseddee", "oouseddee"]
    texts += [" ".join([w] * (3 * 2**i)) for i, w in enumerate(chain)]
    texts += [None, "", "ÀÉ×÷ÿ ÀÉ×÷ÿ ÀÉ×÷ÿ AÉ×÷ÿ", "tie-breaks", "Zebra1zebra zebra,", "zebrb zebrc " * 6]
    texts += ["x" * 200_000, " ".join(["y" * 1999] * 3 + ["y" * 2000] * 6)]
    return texts + texts[:2]


def test_groups_equal_a_plain_search(spark):
    """Columns word and n clash with names used inside, and some rows repeat."""
    texts = made_up_texts()
    rows = spark.createDataFrame([(None if i % 9 == 0 else i, t, "word", i) for i, t in enumerate(texts)], SCHEMA)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(rows).collect()}
    want = plain_groups(texts)
    assert got == want
    assert got["house"][1] == "oouseddee"
    assert got["y" * 1999][0] == "y" * 2000


def test_no_documents(spark):
    assert spelling.group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0
