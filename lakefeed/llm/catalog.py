"""Corpus queries over a folder of tables, one function per query, each ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm import (
    bpe, collocations, decontamination, exact_dedup, html_text, jaccard_join, license_scan, resampling, substring_dedup,
    suffix_index, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: which row stays for its exact text, and how many rows hold it."""
    return exact_dedup.text_copies(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its component under links of at least 85% of shared word 4-grams."""
    return jaccard_join.similar_texts(_table(spark, folder, "documents"), words=4, percent=85).drop("text_key", "component_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words removed as part of 50-word passages of earlier documents, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text they decode to."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), path)
    return bpe.decode_ids(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where well-known licence phrases stand, and every licence that rules find."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"), LICENSE_PHRASES)

    def joined(*labels: str):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined("phrases.label").alias("base_labels"), joined("phrases.label", "rules.label").alias("labels"),
        F.greatest(F.when(F.size("phrases") > 0, 0.5).otherwise(0.0),
                   F.coalesce(F.array_max("rules.confidence"), F.lit(0.0))).alias("score"), "rules")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a toxicity score learned from labelled documents outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item's word 5-grams, with the item."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes removed as part of 100-byte strings that occur earlier, and a digest of the rest."""
    return suffix_index.remove_repeated_bytes(_table(spark, folder, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much its words are like those of the benchmark, and its rank if it is among the tenth drawn."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10).select(
        "doc_id", "n_features", "weight", "score", "rank")


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of 2 to 4 words."""
    return collocations.mine_collocations(_table(spark, folder, "documents"), top=2000)
