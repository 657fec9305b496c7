"""Draws documents so that their words are distributed like those of a target corpus.

Words are counted in a fixed number of hash buckets, over all documents and over all target texts. A
bucket's gain is the logarithm of how much more of the target than of the corpus falls into it. The mean
gain of a document's words, plus Gumbel noise that only depends on its id, is its score, and the documents
with the highest scores are drawn without replacement.

Which scores are the highest is found without sorting the corpus. Scores are stored once; counting jobs
over them narrow down the score, and among documents tied at it the doc_id, at which the asked number is
reached. Only the drawn documents are then sorted, over ranges of scores, to number them.
"""

from __future__ import annotations

import json
import math
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.sources.tables import shared_folder

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLICES = 256  # parts that one counting job splits the range of a threshold into: eight halvings at once
LAST_ID = 2**63 - 1


def _with_words(texts: DataFrame, *keep: str | Column) -> DataFrame:
    """``texts`` as ``words`` in order, a column of its own so that each text is split once."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    return texts.select(*keep, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))


def _features(buckets: int, longest: int) -> Column:
    """The bucket of every run of 1 to ``longest`` of the ``words``, repeats included."""
    def bucket(feature: Column) -> Column:
        return (F.crc32(feature) % buckets).cast("int")

    runs = [F.transform("words", bucket)]
    for n in range(2, longest + 1):
        later = [F.slice("words", F.lit(i), F.greatest(F.size("words") - n + 1, F.lit(0))) for i in range(1, n + 1)]
        joined = later[0]
        for more in later[1:]:
            joined = F.zip_with(joined, more, lambda a, b: F.concat(a, F.lit(" "), b))
        runs.append(F.transform(joined, bucket))
    return F.concat(*runs)


def _counts(texts: DataFrame, buckets: int, longest: int) -> dict[int, int]:
    """How many features fall into each bucket: at most ``buckets`` entries."""
    return dict(_with_words(texts).select(F.explode(_features(buckets, longest)).alias("bucket")).groupBy("bucket").count().collect())


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1) -> list[int]:
    """Per bucket, 1000 times the logarithm of its share of the target over its share of ``docs``, rounded down."""
    own, wanted = _counts(docs, buckets, longest), _counts(target, buckets, longest)
    n_own, n_wanted = float(sum(own.values()) + buckets), float(sum(wanted.values()) + buckets)
    return [math.floor(1000 * math.log((wanted.get(b, 0) + 1) * n_own / ((own.get(b, 0) + 1) * n_wanted))) for b in range(buckets)]


def score_documents(docs: DataFrame, gains: list[int], longest: int = 1, seed: int = 2024) -> DataFrame:
    """Per row of ``docs (doc_id, text, ...)``: ``(doc_id, n_words, n_features, weight, score)``."""
    table = F.from_json(F.lit(json.dumps(gains)), "array<bigint>")
    # Rounded down in whole numbers: a quotient of doubles could round up.
    total, n = F.aggregate("features", F.lit(0).cast("long"), lambda a, b: a + F.get(table, b)), F.size("features")
    weight = F.when(F.col("n_features") == 0, 0).otherwise(F.expr("(total - pmod(total, n_features)) div n_features"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    return (_with_words(docs, F.col("doc_id").cast("long").alias("doc_id"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), _features(len(gains), longest).alias("features"))
            .select("doc_id", "n_words", n.cast("long").alias("n_features"), total.alias("total"))
            .select("doc_id", "n_words", "n_features", weight.cast("long").alias("weight"))
            .withColumn("score", F.col("weight") + noise))


def _threshold(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The largest value with at least ``wanted`` rows at or above it, and how many are above it.

    Every job counts the rows in equal slices of the range that is left."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while True:
        width = -(-(high - low + 1) // SLICES)
        slice_of = F.call_function("div", value.cast("decimal(20,0)") - F.lit(Decimal(low)), F.lit(Decimal(width)))
        counts = dict(rows.where(value.between(low, high)).groupBy(slice_of.alias("slice")).count().collect())
        for i in sorted(counts, reverse=True):
            if above + counts[i] >= wanted:
                break
            above += counts[i]
        low, high = low + i * width, min(high, low + (i + 1) * width - 1)
        if width == 1:
            return low, above


def _numbered(drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``rank``: 1, 2, 3, ... by falling score, then rising doc_id, counted over sorted ranges."""
    order = F.col("score").desc(), F.coalesce("doc_id", F.lit(LAST_ID))
    placed = drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    before, starts = 0, [(-1, 0)]
    for i, n in sorted(placed.groupBy(part.alias("part")).count().collect()):
        starts.append((i, before))
        before += n
    offsets = F.from_json(F.lit(json.dumps({str(i): n for i, n in starts})), "map<string,bigint>")
    rank = F.element_at(offsets, part.cast("string")) + F.col("place").bitwiseAND(2**33 - 1) + 1
    return placed.withColumn("rank", rank).drop("place")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """Per row of ``docs (doc_id, text, ...)``: ``(doc_id, n_words, n_features, weight, score, rank)``.

    ``rank`` numbers the drawn documents from 1 and is null for all others. Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred are drawn, rounded down: those with the highest scores, ties
    to the smaller doc_id. ``target (text, ...)`` is the corpus whose words are wanted. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z in lower case. A null or empty text has no words and
    weighs 0. A null doc_id comes after all others. Rows that tie in score and doc_id at the end of the draw
    are all drawn. Empty tables give an empty result, or weights of a target without words."""
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/scores-{uuid.uuid4().hex}"
    gains = bucket_gains(docs, target, buckets, longest)
    score_documents(docs, gains, longest, seed).write.parquet(folder)
    scores = spark.read.parquet(folder)
    eligible = scores.where(F.col("n_words") >= min_words)
    wanted = percent * eligible.count() // 100
    if not wanted:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    backwards, score = -F.coalesce("doc_id", F.lit(LAST_ID)), F.col("score")
    last, above = _threshold(eligible, score, wanted)
    last_id, _ = _threshold(eligible.where(score == last), backwards, wanted - above)
    is_drawn = (F.col("n_words") >= min_words) & ((score > last) | (score == last) & (backwards >= last_id))
    return _numbered(scores.where(is_drawn)).unionByName(scores.where(~is_drawn).withColumn("rank", F.lit(None).cast("long")))
