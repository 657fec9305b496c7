"""Cheap estimates over landed responses: distinct keys, latency quantiles, hot keys, schemas.

Each estimate is one aggregation whose partial results are small sketches (HyperLogLog++ for
distinct counts, a quantile summary for percentiles), merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.functions.jsonfacts import last_value_text
from lakefeed.functions.outcomes import with_detail_outcome


def approx_distinct_keys(details: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys per details run (relative standard deviation ``rsd``).
    Landed copies repeat a key already counted, so no deduplication is needed."""
    return details.groupBy("run_id").agg(
        F.approx_count_distinct("req_key", rsd).cast("double").alias("approx_keys"))


def latency_quantiles(page_responses: DataFrame, detail_responses: DataFrame,
                      accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of ``elapsed_ms`` per stage, over distinct responses."""
    rows = (
        page_responses.select(F.lit("listing").alias("stage"), "response_id", "elapsed_ms")
        .dropDuplicates(["response_id"])
        .unionByName(
            detail_responses.select(F.lit("details").alias("stage"), "response_id", "elapsed_ms")
            .dropDuplicates(["response_id"]))
    )
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("stage").agg(q.alias("q")).select(
        "stage", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def with_total(per_group: DataFrame, column: str, into: str) -> DataFrame:
    """Attach the sum of ``column`` over all rows. The total is a one-row aggregate, the only
    side that is broadcast, joined on a constant key."""
    total = per_group.agg(F.sum(column).alias(into)).withColumn("_all", F.lit(0))
    return per_group.withColumn("_all", F.lit(0)).join(F.broadcast(total), "_all").drop("_all")


def approx_hot_keys(details: DataFrame, share: float = 0.05) -> DataFrame:
    """Keys holding at least ``share`` of all distinct requests, with their request counts.

    Copies are removed on a two-column projection (shuffled by response id, which spreads evenly),
    then requests are counted per key with map-side partial counts, so a key holding a third of
    all rows still ends as one small row per task. Counts are exact, which is within any error the
    estimate may have; the total is the sum over all keys, the null key included.
    """
    per_key = (
        details.select("response_id", "req_key").dropDuplicates(["response_id"])
        .groupBy("req_key").agg(F.count(F.lit(1)).cast("double").alias("approx_requests"))
    )
    return (
        with_total(per_key, "approx_requests", "n_total")
        .where(F.col("req_key").isNotNull() & (F.col("approx_requests") >= F.col("n_total") * share))
        .select("req_key", "approx_requests")
    )


def sampled_schema_inference(details: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Infer the type of each top-level member of ``ok`` documents from a random sample of them.

    One row per member: ``field``, ``inferred_type`` (merged over the sample, as a Spark type
    string), ``n_sampled`` (sampled documents holding it) and ``n_documents_sampled``. The sample is
    drawn by a hash of ``response_id`` before any body is read. A document with a number that JSON
    lacks (``NaN``) has no Spark type and is left out of both counts.
    """
    million = 1_000_000
    chosen = details.where(F.pmod(F.xxhash64("response_id", F.lit(seed)), F.lit(million)) < int(fraction * million))
    sample = (
        with_detail_outcome(chosen.select("response_id", "req_key", "status", "body"), check_key=False)
        .where((F.col("outcome") == "ok") & (F.col("facts.kind") == "object"))
        .select("response_id", "body")
        .dropDuplicates(["response_id"])
        .select(F.try_parse_json(last_value_text("body")).alias("v"))
        .where("v is not null")
    )
    members = sample.select(F.explode(F.expr("try_variant_get(v, '$', 'map<string,variant>')")))
    n_docs = sample.agg(F.count(F.lit(1)).alias("n_documents_sampled"))
    return (
        members.groupBy(F.col("key").alias("field"))
        .agg(F.expr("schema_of_variant_agg(value)").alias("inferred_type"),
             F.count(F.lit(1)).alias("n_sampled"))
        .withColumn("_all", F.lit(0))
        .join(F.broadcast(n_docs.withColumn("_all", F.lit(0))), "_all").drop("_all")
    )
