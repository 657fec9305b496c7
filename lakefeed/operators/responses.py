"""Operators over landed responses: classify, keep, report and profile them.

Every operator classifies bodies map-side (see ``lakefeed.functions.outcomes``) and deduplicates
landed copies (same ``response_id``) on a small projection, so response bodies are shuffled only
where an operator returns them. Groupings by key use algebraic aggregates (``count``, ``max_by``),
whose partial map-side aggregation keeps a hot key from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeed.functions.outcomes import with_detail_outcome, with_page_outcome

LATEST = ("received_at", "response_id")
FINAL = ("attempt", "received_at", "response_id")


def order_key(*columns: str):
    """Struct ordering rows by the given columns, for ``max_by`` / ``min_by``."""
    return F.struct(*[F.col(c) for c in columns])


def fetch_outcomes(details: DataFrame) -> DataFrame:
    """One row per distinct response: ``response_id, req_key, status, outcome``."""
    return (
        with_detail_outcome(details.select("response_id", "req_key", "status", "body"))
        .select("response_id", "req_key", "status", "outcome")
        .dropDuplicates(["response_id"])
    )


def drop_empty_payloads(details: DataFrame) -> DataFrame:
    """Responses that carry a real document: ``response_id, req_key, body`` of ``ok`` responses."""
    return (
        with_detail_outcome(details.select("response_id", "req_key", "status", "body"))
        .where(F.col("outcome") == "ok")
        .select("response_id", "req_key", "body")
        .dropDuplicates(["response_id"])
    )


def _page_rows(pages: DataFrame) -> DataFrame:
    return (
        with_page_outcome(pages.select(
            "response_id", "run_id", "request_url", "status", "body", "error"))
        .select("response_id", "run_id", "request_url", "outcome", "status", "error",
                F.col("facts.n_results").alias("n_results"))
        .dropDuplicates(["response_id"])
    )


def _detail_rows(details: DataFrame) -> DataFrame:
    return (
        with_detail_outcome(details.select(
            "response_id", "run_id", "req_key", "request_url", "status", "body", "error"))
        .select("response_id", "run_id", "request_url", "outcome", "status", "error")
        .dropDuplicates(["response_id"])
    )


def failed_requests(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Every request that gave no usable data, with its stage, outcome, status and error."""
    cols = ["stage", "response_id", "run_id", "request_url", "outcome", "status", "error"]
    listing = _page_rows(pages).withColumn("stage", F.lit("listing")).select(cols)
    fetched = _detail_rows(details).withColumn("stage", F.lit("details")).select(cols)
    return listing.unionByName(fetched).where(F.col("outcome") != "ok")


def stage_counts(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Responses and records per run and outcome, the figures each stage reports."""
    listing = _page_rows(pages).select(
        "run_id", "outcome",
        F.when(F.col("outcome") == "ok", F.col("n_results").cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("n_records"))
    fetched = _detail_rows(details).select(
        "run_id", "outcome",
        F.when(F.col("outcome") == "ok", F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n_records"))
    return (
        listing.unionByName(fetched)
        .groupBy("run_id", "outcome")
        .agg(F.count(F.lit(1)).alias("n_responses"), F.sum("n_records").alias("n_records"))
    )


def _attempts(details: DataFrame) -> DataFrame:
    return (
        with_detail_outcome(details.select(
            "response_id", "run_id", "req_key", "attempt", "received_at", "status", "body"))
        .select("response_id", "run_id", "req_key", "attempt", "received_at", "status", "outcome")
        .dropDuplicates(["response_id"])
    )


def settled_outcomes(details: DataFrame) -> DataFrame:
    """Per details run and key: attempts made and the outcome and status the key settled on."""
    final = F.max_by(F.struct("outcome", "status"), order_key(*FINAL))
    return (
        _attempts(details)
        .groupBy("run_id", "req_key")
        .agg(F.count(F.lit(1)).alias("n_attempts"), final.alias("final"))
        .select("run_id", "req_key", "n_attempts",
                F.col("final.outcome").alias("final_outcome"),
                F.col("final.status").alias("final_status"))
    )


def retry_recoveries(details: DataFrame) -> DataFrame:
    """Keys whose request failed in a run but was ``ok`` in the end, with the first failure."""
    failed = F.col("outcome").isin("network_error", "http_error")
    return (
        _attempts(details)
        .where(F.col("req_key").isNotNull() & (F.col("req_key") != ""))
        .groupBy("run_id", "req_key")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.max_by("outcome", order_key(*FINAL)).alias("final_outcome"),
            F.min_by(F.struct("outcome", "status"), order_key(*FINAL)).alias("first"),
            F.max(failed).alias("had_failure"),
        )
        .where((F.col("final_outcome") == "ok") & F.col("had_failure"))
        .select("run_id", "req_key", "n_attempts",
                F.col("first.outcome").alias("first_outcome"),
                F.col("first.status").alias("first_status"))
    )


def payload_size_stats(details: DataFrame) -> DataFrame:
    """Count, total, largest and mean UTF-8 size of landed bodies per fetch outcome."""
    sized = (
        with_detail_outcome(details.select("response_id", "req_key", "status", "body"))
        .select("response_id", "outcome", F.octet_length("body").cast("bigint").alias("n_bytes"))
        .dropDuplicates(["response_id"])
    )
    return sized.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count("n_bytes").alias("n_bodies"),
        F.sum("n_bytes").alias("total_bytes"),
        F.max("n_bytes").alias("max_bytes"),
        F.avg("n_bytes").alias("avg_bytes"),
    )


def largest_documents(details: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest ``ok`` bodies by UTF-8 size, ranked 1 to ``n``, ties by response id.
    A body counts by what was received, whatever key it was requested by."""
    sized = (
        with_detail_outcome(details.select("response_id", "req_key", "status", "body"), check_key=False)
        .where(F.col("outcome") == "ok")
        .select("response_id", "req_key", F.octet_length("body").cast("bigint").alias("body_bytes"))
        .dropDuplicates(["response_id"])
    )
    # A top-k: each partition keeps its n best, then n rows are ranked in one task.
    top = sized.orderBy(F.col("body_bytes").desc(), F.col("response_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("body_bytes").desc(), F.col("response_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "response_id", "req_key", "body_bytes")


def top_requested_keys(details: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most distinct requests, ranked, ties by key (UTF-8 byte order)."""
    counts = (
        details.select("response_id", "req_key")
        .where(F.col("req_key").isNotNull())
        .dropDuplicates(["response_id"])
        .groupBy("req_key").agg(F.count(F.lit(1)).alias("n_requests"))
    )
    order = (F.col("n_requests").desc(), F.col("req_key").asc())
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "req_key", "n_requests")
