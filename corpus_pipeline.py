"""A pipeline that turns a raw corpus into a clean, tokenised one.

``run`` applies the stages of ``STAGES`` in turn. Each reads what the one before it kept, from Parquet
in the shared folder, so that a lost executor costs no earlier stage. The last stage's table is the
result: the token ids of every document that stayed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm import bpe, decontamination, exact_dedup, jaccard_join, toxicity
from lakefeed.sources.tables import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on the labelled ones does not find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    into = f"toxicity {uuid.uuid4().hex}"  # no column of the documents has this name
    kept = toxicity.score(docs, toxicity.train(docs, labels), into).where(F.col(f"`{into}`") < 0.5)
    return kept.drop(into)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.unique_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest doc_id, for each group that shares most of its word 5-grams."""
    return jaccard_join.unique_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return (docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
            .join(found.select("text_key").distinct(), "text_key", "left_anti").select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to.

    The ids are written first: read in the same task, they would need a second Python worker for each core."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    bpe.encode_texts(docs, tokenizer).write.parquet(folder)
    return bpe.decode_ids(spark.read.parquet(folder), tokenizer)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("benchmark items", drop_contaminated), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's table."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
