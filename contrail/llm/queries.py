"""The corpus jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (alignment, byte_bpe, chat, languages, neighbours, packing, quality_rules, simhash, suffix_dedup, token_counts,
                          token_files, url_rules)
from contrail.llm.storage import small_batches
from contrail.session import run_folder
from contrail.sources.tables import read_table

WORD_BPE, BYTE_BPE, BYTE_RANKS = "word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"

ADDRESS_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
                 ("allow", "com/fr/"), ("block", "com/de/")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_BPE))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality counts and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' addresses may be used; those that a given rule decides teach the rules for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = url_rules.decided_addresses(pages, ADDRESS_RULES)
    return url_rules.judge_addresses(pages, labelled, ADDRESS_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations in chat markup, without snapshots of longer ones."""
    return chat.rendered(read_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and list what they hold."""
    path = run_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_BPE), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of what they decode to."""
    small_batches(spark)
    ranks = tokenizer_file(BYTE_RANKS)
    both = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("t"))
    return both.select("doc_id", "t.*").select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of byte-level tokens, and whether it exceeds a context of 1024."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer match in each document."""
    return alignment.align(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_BPE))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a fifth of them, drawn by id, teaches nothing and measures accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = languages.learned(docs.where(~F.col("held_out")))
    return languages.with_language(docs.select("doc_id", "text", "held_out"), model).drop("text")
