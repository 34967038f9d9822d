"""The operators applied to the stored tables, one function of (session, tables folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm import (alignment, decontamination, line_dedup, packing, page_text, quality, sharding, simhash,
                          token_counts, toxicity, word_trie)
from latewing.llm.storage import stored
from latewing.sources.tables import read_table

SHARDS = 8
GOOD_QUALITY = 0.7
TOKEN_LIMIT = 1024


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of eight equal ones, its place there, and its shard once there are nine."""
    key = F.col("doc_id")
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.rendezvous_shard(key, [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(key, [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return sharding.with_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def dedup_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's line count, lines lost to repetition elsewhere, and a digest of what stays."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, by a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity_model(docs, read_table(spark, tables, "labels"), _fold(F.col("id"), 5) != 0)
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                         toxicity.toxicity_scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, by a model that never saw the labels of the held-out quarter."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = quality.train_quality_model(docs, read_table(spark, tables, "labels"), _fold(F.col("id"), 4) != 2)
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                         quality.quality_scores(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of TOKEN_LIMIT."""
    counted = read_table(spark, tables, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_counts(F.col("text"), _tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))
    return packing.pack(stored(pieces, "pieces")).withColumnRenamed("id", "doc_id")


def encode_and_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of word-end tokens, a digest of their ids, and one of the text decoded from them."""
    both = read_table(spark, tables, "documents").select(
        "doc_id", word_trie.round_trip(F.col("text"), _tokenizer("word_bpe_49k.json")).alias("both"))
    return both.select("doc_id", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("both.ids", 256).alias("ids_sha256"), F.sha2("both.decoded", 256).alias("decoded_sha256"))


def align_vocabularies(spark: SparkSession, tables: str) -> DataFrame:
    """How the byte-level tokens of every document line up with those of the piece vocabulary."""
    docs = read_table(spark, tables, "documents")
    aligned = alignment.align_tokenizers(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          "groups_sha256")


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits between them."""
    matches = decontamination.benchmark_matches(F.col("text"), read_table(spark, tables, "benchmark"))
    return (read_table(spark, tables, "documents").select("doc_id", F.explode(matches).alias("match"))
            .select("doc_id", F.col("match.item_id").cast("long").alias("item_id"), "match.distance"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))
