"""Reports on harvest runs: their health, and stops with their restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.functions.outcomes import with_detail_outcome, with_page_outcome


def run_outcomes(runs: DataFrame, page_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Per run: distinct responses received, how many were usable, and its duration in seconds."""
    listing = (
        with_page_outcome(page_responses.select("response_id", "run_id", "status", "body"))
        .select("response_id", "run_id", (F.col("outcome") == "ok").alias("ok"))
        .dropDuplicates(["response_id"])
    )
    details = (
        with_detail_outcome(detail_responses.select("response_id", "run_id", "req_key", "status", "body"),
                            check_key=False)
        .select("response_id", "run_id", (F.col("outcome") == "ok").alias("ok"))
        .dropDuplicates(["response_id"])
    )
    per_run = (
        listing.unionByName(details)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_responses"), F.count_if("ok").alias("n_ok"))
    )
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return (
        runs.select("run_id", "job", "state", "started_at", "ended_at")
        .join(per_run, "run_id", "left")
        .select("run_id", "job", "state",
                F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
                F.coalesce("n_ok", F.lit(0)).cast("bigint").alias("n_ok"),
                seconds.cast("double").alias("duration_s"))
    )


def interrupted_runs(runs: DataFrame) -> DataFrame:
    """Stopped runs, how many restarts resumed them, and the first restart's id and state."""
    restarts = (
        runs.where(F.col("parent_run_id").isNotNull())
        .groupBy(F.col("parent_run_id").alias("run_id"))
        .agg(
            F.count(F.lit(1)).alias("n_restarts"),
            F.min_by(F.struct(F.col("run_id").alias("id"), "state"),
                     F.struct("started_at", "run_id")).alias("first"),
        )
    )
    return (
        runs.where(F.col("state") == "stopped")
        .select("run_id", "job", "started_at")
        .join(restarts, "run_id", "left")
        .select("run_id", "job", "started_at",
                F.coalesce("n_restarts", F.lit(0)).cast("bigint").alias("n_restarts"),
                F.col("first.id").alias("restart_run_id"),
                F.col("first.state").alias("restart_state"))
    )


def run_throughput(page_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Request rate per run and stage, from what landed: distinct responses and URLs, the first and
    last landing time, responses per second over that span (null for a span of zero), and the
    mean request duration."""
    def per_stage(df: DataFrame, stage: str) -> DataFrame:
        return (
            df.select("response_id", "run_id", "request_url", "received_at", "elapsed_ms")
            .dropDuplicates(["response_id"])
            .groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.count_distinct("request_url").alias("n_urls"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.avg("elapsed_ms").alias("mean_elapsed_ms"))
            .withColumn("stage", F.lit(stage))
        )
    both = per_stage(page_responses, "listing").unionByName(per_stage(detail_responses, "details"))
    span = (F.unix_micros("last_received_at") - F.unix_micros("first_received_at")) / F.lit(1_000_000.0)
    return both.select(
        "run_id", "stage", "n_responses", "n_urls", "first_received_at", "last_received_at",
        F.when(span > 0, F.col("n_responses") / span).alias("responses_per_s"),
        "mean_elapsed_ms")
