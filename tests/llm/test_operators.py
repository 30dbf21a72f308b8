"""Each operator against a plain version of it, on small rows that hold nulls, repeats, ties and odd texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from replenix.llm import (
    byte_bpe,
    domain_scores,
    jaccard_join,
    language,
    packing,
    personal_data,
    quality,
    repeated_spans,
    simhash,
    texts as text_blocks,
    token_counts,
)
from replenix.llm.components import components
from replenix.llm.membership import possibly_in

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, part int"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Invented words in texts with shared passages, near copies and odd characters."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(40)]
    for i in range(12):
        own = texts[i].split(" ")
        own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    passage = " ".join(rng.choices(words, k=30))
    texts += [f"{texts[i]}\n{passage}\n{texts[i + 1]}" for i in range(5)]
    texts += [None, "", " \n\t", "a", "a", "one two three", "ONE two three", "x" * 3000, "ab " * 700, "\U0001f600  é"]
    return texts + [texts[3], texts[3]]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Columns n_tokens and part clash with names that operators use."""
    rows = [(i, t, "xx" if i % 3 else None, "s", "-", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_section_counts_add_up(documents, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    total = defaultdict(int)
    for row in token_counts.token_counts(documents, tokenizer("byte_bpe_50k.json")).collect():
        total[row.doc_id] += row.n_tokens
        assert row.end >= row.start
    assert total == {i: len(model.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def test_sections_against_single_tokens(documents, texts):
    """Each token goes to the line that holds most of its characters, its leading space included."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    wanted = defaultdict(int)
    for i, text in texts.items():
        place = [n for n, c in enumerate(text or "") for _ in c.encode()]  # character of each byte
        line = [(text or "")[:n].count("\n") for n in range(len(text or ""))]
        at = 0
        for token in model.encode(text or "", add_special_tokens=False).tokens:
            lines = [line[n] for n in sorted(set(place[at : at + len(token)]))]
            wanted[i, max(sorted(set(lines)), key=lines.count)] += 1
            at += len(token)
    found = token_counts.token_counts(documents, tokenizer("byte_bpe_50k.json")).filter("n_tokens > 0").collect()
    assert {(r.doc_id, r.section): r.n_tokens for r in found} == wanted


def test_boundary_rules():
    spans, starts = np.array([[0, 2], [2, 7], [7, 9]]), np.array([0, 3, 8])
    assert token_counts.allocated(spans, starts, "first").tolist() == [0, 0, 1]
    assert token_counts.allocated(spans, starts, "last").tolist() == [0, 1, 2]
    assert token_counts.allocated(spans, starts, "most").tolist() == [0, 1, 1]


def test_edited_fingerprints(documents, texts):
    rows = {r.doc_id: r for r in simhash.compare_with_edited(documents).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        own, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[3].fingerprint == rows[max(texts)].fingerprint


def test_fingerprints_within_radius(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(128) for _ in range(30)]
    prints = base + [b ^ sum(1 << k for k in rng.sample(range(128), n)) for n in range(1, 6) for b in base]
    frame = spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string")
    found = {(r.a, r.b) for r in simhash.within_radius(frame, frame, 3).collect()}
    assert found == {(f"{a:032x}", f"{b:032x}") for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 3}


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_jaccard_groups(documents, texts):
    sets, lowest = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    rows = jaccard_join.join_similar(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), lowest[i]) for i in texts}


def test_large_group_of_changed_copies(spark):
    """Copies of one text with different changes are all linked through it."""
    rng = random.Random(1)
    original = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(original))]
    for i in range(1, 90):
        own = list(original)
        for k in rng.sample(range(0, 300, 6), 6):
            own[k] = f"n{i}-{k}"
        rows.append((i, " ".join(own)))
    found = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_links_of_large_groups(spark, monkeypatch):
    """Every link counts once, in one block or across several. Invented words, changed in up to six places."""
    rng = random.Random(3)
    original = [f"w{i}" for i in range(300)]
    texts = {}
    for i in range(120):
        own = list(original)
        for k in rng.sample(range(0, 300, 6), i % 7):
            own[k] = f"n{i}-{k}"
        texts[i] = " ".join(own)
    sets = {i: shingles(t) for i, t in texts.items()}
    distinct = set(sets.values())
    links = {i: sum(s != o and 100 * len(s & o) >= 75 * len(s | o) for o in distinct) for i, s in sets.items()}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (512, 40):
        monkeypatch.setattr(jaccard_join, "BLOCK_SETS", size)
        found = jaccard_join.join_similar(frame).collect()
        assert {r.doc_id: r.n_links for r in found} == links


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60), (70, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 70: 50}


def test_byte_bpe_equals_tiktoken(documents, texts):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_and_decode(documents, path, with_ids=True).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packing_places_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    model, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in packing.pack(documents, path, 2, 64, with_ids=True).collect():
        assert zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for i, text in texts.items():
        own = sorted(by_doc[i], key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == [*model.encode(text or "", add_special_tokens=False).ids, 2]
    for rows in by_sequence.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 64 and not at & (at - 1)


def test_repeated_strings(documents, texts):
    first: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i, own in data.items():
        for k in range(len(own) - 49):
            first.setdefault(own[k : k + 50], i)
    rows = {r.doc_id: r for r in repeated_spans.remove_repeated(documents).collect()}
    for i, own in data.items():
        gone = np.zeros(len(own), dtype=bool)
        for k in range(len(own) - 49):
            if first[own[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = np.frombuffer(own, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        wanted = (len(own), len(own) - len(kept), spans, hashlib.sha256(kept).hexdigest())
        assert tuple(rows[i])[1:] == wanted


def test_personal_data(spark):
    """All values are made up for the test."""
    rng = random.Random(5)
    parts = ["a", "b.", "@", "1", "255", ".", "-", " ", "+", "(", "4539 1488 0343 6467", "_", "x@y.z", "10.0.0.1", "é"]
    parts += ["+1 (766) 555-2373", "\U0001f600"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)]

    def luhn(value: str) -> bool:
        digits = [int(c) for c in reversed(value) if c.isdigit()]
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    def spans(text: str) -> str:
        def size(m: re.Match) -> int:
            return sum(c.isdigit() for c in m[0])

        kinds = {
            "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= size(m) <= 19 and luhn(m[0])),
            "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= size(m) <= 15),
        }
        return ",".join(
            f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m)
        )

    frame = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    for row in personal_data.find(frame).collect():
        wanted = spans(texts[row.doc_id]) if row.doc_id < 900 else ""
        assert row.base_sha256 == hashlib.sha256(wanted.encode()).hexdigest()
    secret = "0123456789abcdef" * 3
    named = spark.createDataFrame([(f'token = "{secret}" and me@here.org.',)], "text string")
    assert personal_data.mask(named).first().text == 'token = "<secret>" and <email>.'


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "stuvwxyz"}
    rows = []
    for i in range(200):
        lang = rng.choice(list(letters))
        rows.append((i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(8)), lang))
    rows += [(1000, None, "aa"), (1001, "12 !", "bb"), (None, "abc abd", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(frame, F.col("doc_id") % 5 != 0).collect()
    known = {i: lang for i, _, lang in rows}
    assert all(r.lang_pred == known[r.doc_id] for r in found if r.held_out and r.doc_id not in (None, 1000, 1001))
    assert {(r.lang_pred, r.score) for r in found if r.doc_id in (1000, 1001)} == {("und", 0.0)}


def test_target_like_texts_score_lowest(spark):
    rng = random.Random(4)
    words = {True: [f"good{i}" for i in range(40)], False: [f"other{i}" for i in range(40)]}
    rows = [(i, " ".join(rng.choices(words[i % 2 == 0], k=60))) for i in range(60)] + [(100, None), (101, "")]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 30, 2)], "doc_id long, quality int")
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in domain_scores.score(frame, labels, "quality = 1").collect()}
    assert max(scores[i] for i in range(30, 60, 2)) < min(scores[i] for i in range(31, 60, 2))
    assert scores[100] is None and scores[101] is None


def test_scores_against_plain_models(spark, documents, texts):
    """Both models counted in dictionaries, without the scored document's own words."""
    labels = spark.createDataFrame([(i, i % 3) for i in texts] + [(None, 1), (4, 1), (9999, 1)], "doc_id long, quality int")
    extra = spark.createDataFrame([(7, texts[8]), (None, texts[5]), (None, None)], "doc_id long, text string")
    rows = [*texts.items(), (7, texts[8]), (None, texts[5]), (None, None)]
    counted = []
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        words = ["", *words] if words else []  # "" stands for the beginning
        named = i is not None and (i % 3 == 1 or i == 4)
        counted.append((i, named, Counter(words), Counter(zip(words, words[1:], strict=False))))
    every = [sum((c[k] for c in counted), Counter()) for k in (2, 3)]
    target = [sum((c[k] for c in counted if c[1]), Counter()) for k in (2, 3)]
    ratio = target[0].total() / every[0].total()

    def log_p(a: str, b: str, singles: Counter, pairs: Counter, scale: float) -> float:
        alone = (singles[b] * scale + 0.1) / (singles.total() * scale + 0.1 * len(every[0]))
        return math.log((pairs[a, b] * scale + 5 * alone) / (singles[a] * scale + 5))

    wanted = []
    for i, named, singles, pairs in counted:
        rest = [every[0] - singles, every[1] - pairs, ratio]
        good = [target[0] - singles, target[1] - pairs, 1.0] if named else [*target, 1.0]
        n = pairs.total()
        total = sum(m * (log_p(*p, *rest) - log_p(*p, *good)) for p, m in pairs.items())
        wanted.append((str(i), n, named, round(total / n, 6) if n else None))
    found = domain_scores.score(documents.select("doc_id", "text").union(extra), labels, "quality = 1").collect()
    found = [(str(r.doc_id), r.n_tokens, r.in_target, None if r.score is None else round(r.score, 6)) for r in found]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    none = domain_scores.score(documents, labels, "quality = 7")
    assert none.filter("score is null and not in_target").count() == len(texts)


def test_quality_counts(documents, texts):
    for row in quality.judge(documents).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_symbols_between_words_are_rejected(spark):
    """Invented words; every tenth clean text has one symbol, the last three texts have one after every other word."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    rows = [(i, " ".join(rng.sample(words, 80)) + " &" * (i % 10 == 0), "xx", "s") for i in range(120)]
    rows += [(i, " | ".join(" ".join(rng.sample(words, 2)) for _ in range(40)), "xx", "s") for i in range(120, 123)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {120, 121, 122}


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (
        token_counts.token_counts(nothing, tokenizer("byte_bpe_50k.json")),
        simhash.compare_with_edited(nothing),
        jaccard_join.join_similar(nothing),
        byte_bpe.encode_and_decode(nothing, tokenizer("byte_bpe_multi_50k.tiktoken")),
        packing.pack(nothing, tokenizer("word_bpe_49k.json"), 2),
        repeated_spans.remove_repeated(nothing),
        personal_data.find(nothing),
        language.identify(nothing, F.lit(True)),
        domain_scores.score(nothing, labels, "quality = 1"),
        quality.judge(nothing),
    ):
        assert found.count() == 0


def test_null_and_repeated_ids(spark):
    """Every row has a result, also where ids are null or repeated."""
    long_ = " ".join(f"w{i}" for i in range(80))
    rows = [(None, long_), (None, None), (1, long_), (1, "short"), (1, "short"), (2, long_)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for found in (
        simhash.compare_with_edited(frame),
        jaccard_join.join_similar(frame),
        repeated_spans.remove_repeated(frame),
        personal_data.find(frame),
        language.identify(frame.withColumn("lang", F.lit("xx")), F.lit(True)),
        quality.judge(frame.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})),
    ):
        assert sorted(str(r.doc_id) for r in found.select("doc_id").collect()) == ["1", "1", "1", "2", "None", "None"]


def test_personal_data_in_texts_of_any_length(spark):
    """Long runs of digits, and a made-up address 100,000 times in one text."""
    many, zeros = "ab@cd.ef, " * 100_000, "0" * 5000
    texts = ["9" * 50 + ".1.1.1", f"{zeros}7.{zeros}255.0.{zeros}", "1.2.3.256 1.2.3.4", "7" * 60_000, many]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find(documents).collect()}
    assert [got[i].n_ip for i in range(5)] == [0, 1, 1, 0, 0]
    assert got[4].n_email == 100_000 and got[4].spans.endswith(":999990:999998")
    hidden = {r.doc_id: r.text for r in personal_data.mask(documents).collect()}
    assert hidden[2] == "1.2.3.256 <ip>" and hidden[4] == "<email>, " * 100_000


def test_limits_do_not_jump_with_the_size_of_a_group(spark):
    """A group's quartiles move from its language's to its own by number of documents."""
    rows = [("en", "big", 1.0)] * 900 + [("en", "small", 5.0)] * 100 + [("en", "tiny", 5.0)]
    frame = spark.createDataFrame(rows, "lang string, source string, v double")
    frame = frame.select("lang", "source", F.lit(False).alias("base_failed"), *(F.col("v").alias(m) for m in quality.MEASURES))
    found = {r.of_source: r.chars_per_word_from + 3 * 0.1 for r in quality.limits(frame, 3.0, 200, 100).collect()}
    assert found["big"] == pytest.approx(1.0)
    assert found["small"] == pytest.approx(3.0)
    assert found["tiny"] == pytest.approx((5 + 100) / 101)


def test_possibly_in_leaves_out_no_wanted_row(spark):
    rows = spark.range(20_000).withColumn("text", F.lit("t"))
    wanted = spark.range(0, 20_000, 50).union(spark.createDataFrame([(None,)], "id long"))
    got = {r.id for r in possibly_in(rows, wanted, "id").collect()}
    assert set(range(0, 20_000, 50)) <= got and len(got) < 420
    assert possibly_in(rows, wanted.limit(0), "id").count() == 0


def test_wanted_texts_are_read_without_moving_the_others(spark):
    """Only documents that pass the filter are dealt out for the join with the wanted sets."""
    documents = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text")
    nodes = spark.createDataFrame([(5, 50), (6, 60)], "doc_id long, set long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wanted = nodes.select("doc_id").distinct()
        plan = jaccard_join.texts_of(wanted, documents)
        assert sorted(r.text for r in plan.collect()) == ["text 5", "text 6"]
        steps = plan._jdf.queryExecution().optimizedPlan().toString()
        assert steps.index("doc_id") >= 0 and "LeftSemi" not in steps
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keys_that_one_set_has_travel_without_sketches(spark):
    """The index sends a key and a set's id; only sets that share a key get their sketches."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(200))) for i in range(20)]
    rows.append((20, rows[0][1] + " more"))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    keyed = jaccard_join.keyed_sets(documents, 4)
    assert keyed.columns == ["part", "sets", "keys"]
    described = jaccard_join.described_sets(documents)
    shared = jaccard_join.shared_keys(keyed, described, 4).collect()
    first_and_last = {r.set for r in described.collect() if r.doc_id in (0, 20)}
    assert {s for r in shared for s in r.sets} == first_and_last


def test_repeated_strings_make_few_rows_between_steps(spark, documents):
    """What a document repeats is sent in parcels by partition, and arrives as one row for each document."""
    text_id = F.xxhash64("text")
    named = documents.filter("text is not null").select("doc_id", "text", text_id.alias("text_id"))
    found = repeated_spans.shared_anchors(named, 16).collect()
    assert len({r.text_id for r in found}) == len(found) > 0


def test_blocks_bound_the_memory_of_letter_trigrams():
    """Arrays with a number for each letter are many times larger than the text."""
    made_up = pa.RecordBatch.from_pydict({"text": ["some words made up here " * 50] * 6000})
    tracemalloc.start()
    for block in text_blocks.blocks([made_up]):
        language.trigrams(block.column("text").to_pylist())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6
