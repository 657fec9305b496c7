"""Benchmark items inside documents, found by MinHash containment and verified exactly.

A short item inside a long document has a small Jaccard similarity with it, so the two are compared
by containment: the share of the item's word n-grams (shingles) that the document holds. Items are
partitioned by size, and each partition keeps as many of an item's smallest shingle hashes as its
largest size needs: a document with the asked share of an item then holds at least one of them. Only
documents that do are searched for all shingles of the items. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.sources.tables import shared_folder

BROADCAST_ROWS = 500_000
# Scripts that put no spaces between words: each of their letters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# Looking up a letter's script is slow. None of these has letters below U+0E00, so most letters need no look.
WORD = rf"[\p{{L}}\p{{N}}&&[\x{{0}}-\x{{DFF}}[^{UNSPACED}]]]+|[\x{{E00}}-\x{{10FFFF}}&&[{UNSPACED}]]"


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))


def _shingles(rows: DataFrame, words: int, *keys: str | Column) -> DataFrame:
    """``(keys..., w1, ...)``: every run of ``words`` words of ``text``, in lower case without punctuation."""
    split = rows.select(*keys, _words().alias("w"))
    names = [f"w{i}" for i in range(1, words + 1)]
    shifted = F.arrays_zip(*[F.slice("w", F.lit(i), F.greatest(F.size("w") - (words - 1), F.lit(0))).alias(n)
                             for i, n in enumerate(names, 1)])
    kept = [c for c in split.columns if c != "w"]
    # Shorter texts give empty slices. A filter on their number of words would split each text once more.
    return split.select(*kept, F.inline(shifted)).toDF(*kept, *names)


def _sketch_size(share: float) -> Column:
    """How many hashes an item's size partition keeps: sizes up to a power of two form one."""
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    return (largest - F.ceil(largest * share - 1e-9) + 1).cast("int")


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """``(doc_id, text_key, item_id, containment)`` for ``docs (doc_id, text)`` and ``items (item_id, text)``.

    One row for each document and item of which it holds at least ``share`` of the distinct shingles.
    ``text_key`` is xxhash64 of the document's text. Items of fewer than ``words`` words are one shingle of
    their own length. Null texts, and items without words, hold nothing and are found nowhere. Items that repeat an item_id count as one item with the
    shingles of all. Repeated rows give one result. Null ids stay null."""
    if not 0 < share <= 1 or not math.isfinite(share):
        raise ValueError("share must be above 0 and at most 1")
    shared_folder(docs.sparkSession)
    n_words = F.least(F.size(_words()), F.lit(words))
    sizes = [r[0] for r in items.where("text is not null").select(n_words.alias("n")).distinct().where("n > 0").orderBy("n").collect()]
    found = [_find_sized(docs, items.where(n_words == n), n, share) for n in sizes or [words]]
    return reduce(DataFrame.unionByName, found)


def _find_sized(docs: DataFrame, items: DataFrame, words: int, share: float) -> DataFrame:
    """The same for items whose shingles all have this many words."""
    names = [f"w{i}" for i in range(1, words + 1)]
    item_shingles = (_shingles(items, words, "item_id").distinct().withColumn("hash", F.xxhash64(*names)).checkpoint())
    sketches = (item_shingles.groupBy("item_id").agg(F.array_sort(F.collect_set("hash")).alias("hashes"))
                .withColumn("n_shingles", F.size("hashes"))
                .select("item_id", "n_shingles", F.explode(F.slice("hashes", F.lit(1), _sketch_size(share))).alias("hash"))
                .checkpoint())

    def sized(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    suspects = (_shingles(docs, words, "text_key").select("text_key", F.xxhash64(*names).alias("hash"))
                .join(sized(sketches.select("hash").distinct()), "hash", "left_semi").select("text_key").distinct())
    sizes = item_shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    held = (_shingles(docs.join(suspects, "text_key", "left_semi"), words, "doc_id", "text_key")
            .join(sized(item_shingles.drop("hash")), names).distinct()
            .groupBy("doc_id", "text_key", "item_id").agg(F.count("*").alias("n")))
    return (held.join(sizes, held["item_id"].eqNullSafe(sizes["item_id"])).where(F.col("n") >= share * F.col("n_shingles"))
            .select("doc_id", "text_key", held["item_id"], (F.col("n") / F.col("n_shingles")).alias("containment")))
