"""Exact deduplication of texts through an extendible-hash index on shared files.

The directory of the index maps the first bits of a text's hash to a bucket. A bucket with more
texts than its capacity is split by one more bit, and the directory doubles when that bit is new to
it. The directory is bounded by ``MAX_DEPTH``; buckets that are overfull at that depth stay so.

Each bucket belongs to one task, which chains texts with equal hashes and tells them apart by
comparing their bytes. Copies are combined before they are sent to the owner, so a text that a third
of all rows hold reaches it as one row per slice read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm.words import pieces
from lakefeed.sources.tables import shared_folder

MAX_DEPTH = 20
HASH, BUCKET, COPIES = "__hash", "__bucket", "__copies"


def build_directory(prefixes: np.ndarray, counts: np.ndarray, capacity: int, max_depth: int = MAX_DEPTH) -> np.ndarray:
    """Bucket number for every value of the first bits of a hash; its length is a power of two.

    ``counts`` gives the number of texts for each of the ``prefixes`` of ``max_depth`` bits."""
    totals = np.zeros((1 << max_depth) + 1, np.int64)
    totals[prefixes + 1] = counts
    totals = np.cumsum(totals)
    directory, n_buckets = np.zeros(1, np.int32), 1
    for depth in range(max_depth):
        edges = totals[:: 1 << (max_depth - depth)]
        over = np.diff(edges) > capacity
        if not over.any():
            break
        directory = np.repeat(directory, 2)
        split = 2 * np.flatnonzero(over) + 1
        directory[split] = np.arange(n_buckets, n_buckets + len(split))
        n_buckets += len(split)
    return directory


def _combine(batches: Iterator[pa.RecordBatch], directory) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a slice of 8 MB: that with the largest doc_id, and the number of copies."""
    depth = len(directory.value).bit_length() - 1
    for batch in (part for whole in batches for part in pieces(whole, "text")):
        text = batch.column("text").dictionary_encode().indices.to_numpy()
        doc_id = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        order = np.lexsort((doc_id, text))
        last = np.flatnonzero(np.diff(text[order], append=-1))
        kept = batch.take(pa.array(order[last]))
        prefix = kept.column(HASH).to_numpy().view(np.uint64) >> np.uint64(64 - depth) if depth else np.zeros(len(last), int)
        yield (kept.append_column(BUCKET, pa.array(directory.value[prefix]))
               .append_column(COPIES, pa.array(np.diff(last, prepend=-1))))


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the rows of equal texts; rows come sorted by hash."""
    hashed, chain, done = None, {}, []
    for batch in (part for whole in batches for part in pieces(whole, "text", 1 << 21)):
        for row in batch.to_pylist():
            if row[HASH] != hashed:
                done += chain.values()
                hashed, chain = row[HASH], {}
            other = chain.get(row["text"])
            if other:
                row[COPIES] += other[COPIES]
                if row["doc_id"] is None or other["doc_id"] is not None and other["doc_id"] > row["doc_id"]:
                    row = other | {COPIES: row[COPIES]}
            chain[row["text"]] = row
        yield pa.RecordBatch.from_pylist(done, schema=batch.schema)
        done = []
    if chain:
        yield pa.RecordBatch.from_pylist([*chain.values()], schema=batch.schema)


def index_texts(docs: DataFrame, capacity: int = 1000) -> DataFrame:
    """The index of ``docs (doc_id, text, ...)``, as written to the shared folder.

    One row per distinct text: all columns of the row with the largest doc_id (null counts as the
    smallest; of repeated rows any one) with ``__hash``, ``__bucket`` and ``__copies``, the number of
    rows that hold the text. A null text counts as empty. Columns of the input with those three names
    are replaced."""
    spark = docs.sparkSession
    docs = (docs.drop(BUCKET, COPIES).withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("doc_id", F.col("doc_id").cast("long")).withColumn(HASH, F.xxhash64("text")))
    counted = (docs.select(HASH).distinct().groupBy(F.shiftrightunsigned(HASH, 64 - MAX_DEPTH).alias("prefix"))
               .count().toArrow())
    directory = spark.sparkContext.broadcast(
        build_directory(counted["prefix"].to_numpy(), counted["count"].to_numpy(), capacity))
    schema = docs.withColumn(BUCKET, F.lit(0)).withColumn(COPIES, F.lit(0).cast("long")).schema
    folder = f"{shared_folder(spark)}/text-index-{uuid.uuid4().hex}"
    (docs.mapInArrow(partial(_combine, directory=directory), schema)
     .repartition(BUCKET).sortWithinPartitions(HASH).mapInArrow(_own, schema).write.parquet(folder))
    return spark.read.schema(schema).parquet(folder)


def unique_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one for each distinct text, unchanged. A null text counts as empty."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    kept = index_texts(docs.select("doc_id", "text", F.struct(F.col("text").isNull().alias("no text"), *others).alias("others")))
    own = {"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
           "text": F.when(~F.col("others")["no text"], F.col("text")).alias("text")}
    return kept.select(*[own.get(c, F.col("others")[c].alias(c)) for c in docs.columns])


def text_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    ``keep_id`` is the doc_id of the row that stays for this text and ``group_size`` the number of
    rows that hold it. Of repeated rows (same doc_id and text) one is kept. A null text counts as
    empty. An empty table gives an empty result."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    groups = index_texts(docs.select("doc_id", "text")).select(
        digest, F.col("doc_id").alias("keep_id"), F.col(COPIES).alias("group_size"))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest).groupBy("doc_id", "text_sha256").count()
            .select("doc_id", "text_sha256", F.explode(F.sequence(F.lit(1), "count")).alias("copy")))
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256")
