"""The corpus operators over the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenix.llm import (
    byte_bpe,
    domain_scores,
    jaccard_join,
    language,
    packing,
    personal_data,
    piece_bpe,
    quality,
    repeated_spans,
    simhash,
    token_counts,
)
from replenix.llm.shipping import ship_package

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole."""
    return token_counts.token_counts(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half was replaced."""
    return simhash.compare_with_edited(_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of high similarity connect."""
    return jaccard_join.join_similar(_documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and what they decode to."""
    return byte_bpe.encode_and_decode(_documents(spark, folder), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens, packed into training sequences."""
    return packing.pack(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), END_OF_TEXT, SEQUENCE_TOKENS)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that earlier documents have."""
    return repeated_spans.remove_repeated(_documents(spark, folder))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    return language.identify(_documents(spark, folder), learned)


def good_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled good than like all."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return domain_scores.score(_documents(spark, folder), labels, "quality = 1")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it's kept under its group's limits."""
    return quality.judge(_documents(spark, folder))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, what they decode to, and how many bytes of the text the pieces lead back to."""
    found = piece_bpe.encode_and_decode(_documents(spark, folder), _tokenizer("piece_bpe_32k.model"), with_pieces=True)
    covered = F.coalesce(F.try_element_at("pieces", F.lit(-1))["end"], F.lit(0))
    return found.withColumn("n_covered_bytes", covered).drop("pieces")
