"""From raw documents to packed training sequences, as stages that each store their result.

``run(spark, data_dir)`` applies the stages to the ``documents`` table.  Each
stage takes ``(spark, docs, data_dir)`` and works on everything the stage
before it kept: unidentifiable text goes, then exact copies, then near
duplicates, and the rest is packed into sequences.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from lendlens.llm.common import read_documents
from lendlens.llm.exact_dedup import drop_copies
from lendlens.llm.language import fit_language_model, keep_identified, training_fold
from lendlens.llm.packing import pack, token_pieces
from lendlens.llm.queries import MAX_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS, tokenizer_path
from lendlens.llm.simhash import drop_near_duplicates
from lendlens.session import shared_root

MIN_LANGUAGE_SCORE = 0.4  # a text of one short word in a known language still passes


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; without any labelled text to learn from, all that have a letter."""
    return keep_identified(docs, fit_language_model(docs.where(training_fold())), MIN_LANGUAGE_SCORE)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("identified_language", identified_language),
    ("without_copies", without_copies),
    ("without_near_duplicates", without_near_duplicates),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's rows are written once and read by the next."""
    folder = f"{shared_root(spark)}/corpus-pipeline-{secrets.token_hex(6)}"
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
