"""Piece encoding against the sentencepiece library, for several rules of normalisation."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pytest
import sentencepiece

from replenix.llm import piece_bpe, queries

ODD = ["", " ", "  ", "\n", "a ", "▁", "<s>", "</s>", "<0x0A>", "a" * 300, " " * 300, "漢字 x", "\u0000", "ab " * 90, " \n▁a"]


@pytest.fixture(scope="module")
def model() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(2)
    letters = " \n\t  ▁aábcdeÉthe<>0x😀漢字́\u0000�ſ’,.-ＡＢｱﾞﾊﾟ①㍿　​가"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(n)]


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trimmed", [False, True])
def test_normalisation_and_ids_equal_the_library(model, rule, trimmed):
    """The model file with another rule's character map behind it, and with spaces trimmed or not."""
    other = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    file = model.read_bytes() + other + bytes([0x1A, 2, 0x20, trimmed])
    library = sentencepiece.SentencePieceProcessor(model_proto=file)
    normalizer = sentencepiece.SentencePieceNormalizer(model_proto=file)
    own = piece_bpe.PieceModel(file)
    for text in made_up_texts(1500):
        normal, places = own.normalised(text)
        want, offsets = normalizer.normalize(text, with_offsets=True)
        assert normal == own.normalised_text(text) == want
        assert not want or places == [len(text[:i].encode()) for i in offsets]
        ids = [i for i, _, _ in own.encode(text)]
        assert ids == library.encode(text)
        assert own.decode(ids) == library.decode(ids)


def test_decoding_any_ids_equals_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_file=str(model))
    own, rng = piece_bpe.PieceModel(model.read_bytes()), random.Random(4)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(len(own.pieces)), rng.randrange(300)]) for _ in range(rng.randint(0, 8))]
        assert own.decode(ids) == library.decode(ids)


def test_spans_lead_back_to_the_text(model):
    """Pieces stand for the bytes that they name; together they cover the text."""
    own = piece_bpe.PieceModel(model.read_bytes())
    for text in made_up_texts(300):
        data, end = text.encode(), 0
        for i, start, stop in own.encode(text):
            assert start <= end <= stop
            if own.kinds[i] == piece_bpe.NORMAL and start:
                assert own.pieces[i] == data[start:stop].decode().replace(" ", piece_bpe.SPACE)
            end = stop
        assert end == len(data)


def test_documents(spark, model):
    """Nulls, repeats, a long word, a long text, and columns that clash with those of the result."""
    texts = [None, None, *ODD, *made_up_texts(50), "q" * 200_000, "long text " * 50_000]
    rows = [(None if i == 1 else i, t, "x", i) for i, t in enumerate(texts)]
    rows += rows[:5]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pieces string, n_tokens long")
    library = sentencepiece.SentencePieceProcessor(model_file=str(model))

    def digests(key, text):
        ids = library.encode(text or "")
        both = ",".join(map(str, ids)), library.decode(ids)
        return key, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in both)

    def order(row):
        return str(row)

    got = piece_bpe.encode_and_decode(documents, str(model)).collect()
    assert sorted(map(tuple, got), key=order) == sorted((digests(r[0], r[1]) for r in rows), key=order)
    one = piece_bpe.encode_and_decode(documents.filter("text = '漢字 x'"), str(model), with_pieces=True).first()
    assert [(p.start, p.end) for p in one.pieces][-1] == (6, 8)
    assert piece_bpe.encode_and_decode(documents.limit(0), str(model)).count() == 0


def test_query_leads_pieces_back_to_the_text(spark, model, tmp_path):
    """The query's rows come from pieces with places, so it can tell how much of the text they cover."""
    texts = [None, *ODD, *made_up_texts(50)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.n_covered_bytes for r in queries.piece_round_trip(spark, str(tmp_path)).collect()}
    assert found == {i: len((t or "").encode()) for i, t in enumerate(texts)}


def test_documents_have_the_same_pieces_as_single_texts(spark, model):
    own, texts = piece_bpe.PieceModel(model.read_bytes()), dict(enumerate(made_up_texts(100)))
    for r in piece_bpe.encode(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), str(model)).collect():
        assert [tuple(p) for p in r.pieces] == own.encode(texts[r.doc_id])
        assert r.decoded == own.decode([p.id for p in r.pieces])


def test_short_words_merge_like_long_ones(model, monkeypatch):
    """Words up to SHORT_WORD never take the queue, which finds the same pieces."""
    own, rng = piece_bpe.PieceModel(model.read_bytes()), random.Random(5)
    words = ["".join(rng.choices("aehinrstß漢▁", k=rng.randint(1, piece_bpe.SHORT_WORD))) for _ in range(2000)]
    want = [own._merged_by_queue(word) for word in words]
    monkeypatch.delattr(piece_bpe.PieceModel, "_merged_by_queue")
    assert [own.merged(word) for word in words] == want
