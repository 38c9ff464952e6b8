"""Each text operator over a whole folder of tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table_path
from ..session import shared_root
from .alignment import align_texts, rate_links
from .bpe import encode_and_decode
from .common import read_documents, settled
from .exact_dedup import copy_groups
from .licenses import license_report
from .language import fit_language_model, language_of, training_fold
from .packing import pack, token_pieces
from .repeats import without_repeats
from .sharding import plan_reshard, row_bytes, write_shards
from .simhash import near_duplicate_groups
from .token_files import read_token_files, write_token_files
from .vector_codes import encode_vectors

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_BITS = 4, 4
OLD_SHARDS, NEW_SHARDS = 16, 24
PASSAGE_WORDS = 35
VECTOR_PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024


def tokenizer_path(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return pack(token_pieces(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS),
                SEQUENCE_TOKENS)


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and calibrated score of every document; a fifth is held out of the fit."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.where(training_fold()))
    found = docs.select("doc_id", (~training_fold()).alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, its group's size and its digest."""
    return copy_groups(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BITS)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return coded.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def index_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards and find each again through the shard's index."""
    folder = f"{shared_root(spark)}/token-files-{secrets.token_hex(6)}"
    manifest = write_token_files(read_documents(spark, data_dir), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, manifest, folder).select(
        F.col("key").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move documents from 16 shards by source to 24 of near equal bytes, and read them from the written shards."""
    docs = read_documents(spark, data_dir)
    by_source = F.coalesce(F.crc32(F.col("source").cast("binary")) % OLD_SHARDS, F.lit(0))
    folder = f"{shared_root(spark)}/shards-{secrets.token_hex(6)}"
    written = write_shards(docs, by_source, plan_reshard(docs, by_source, NEW_SHARDS), folder)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", row_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_report(read_documents(spark, data_dir))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes of all usable embeddings, with the error that each label's codes make in sum."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "label", "embedding")
    coded, books = encode_vectors(vectors, VECTOR_PARTS, ENTRIES, ROUNDS, SCALE)
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    rows = settled(coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error"))
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer's tokens line up with a sentencepiece one's in every document."""
    aligned = align_texts(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that also stand elsewhere."""
    rest = without_repeats(read_documents(spark, data_dir), PASSAGE_WORDS)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
