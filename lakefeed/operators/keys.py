"""Operators over the lookup keys: project, validate and encode them, and look each one up.

A key's *answer* is its latest landed detail response (latest ``received_at``, then highest
``response_id``). It is chosen before any body is read, so only answers are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.functions.jsonfacts import from_json_last, json_facts
from lakefeed.functions.outcomes import member_kind, with_detail_outcome
from lakefeed.functions.urls import DEFAULT_BASE, detail_url
from lakefeed.operators.responses import LATEST, order_key

BROADCAST_KEYS = 1_000_000  # ids of eight bytes


def _non_empty(column: str = "name"):
    return F.col(column).isNotNull() & (F.col(column) != "")


def select_keys(listing: DataFrame, key: str = "name") -> DataFrame:
    """The key column exactly as stored: repeats, nulls, empty strings and white space kept."""
    return listing.select(key)


def request_url(listing: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Detail request URL per listed row; null when no request is sent for the key."""
    return listing.select("name", detail_url(F.col("name"), base).alias("request_url"))


def key_validation(listing: DataFrame) -> DataFrame:
    """Per distinct name (null is one value): row count and flags for null, empty, padded,
    URL-unsafe and repeated names."""
    name = F.col("name")
    counted = listing.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    not_null = name.isNotNull()
    return counted.select(
        "name", "n_rows",
        name.isNull().alias("is_null"),
        F.coalesce(name == "", F.lit(False)).alias("is_empty"),
        F.coalesce(name.rlike(r"^[ \t\r\n]|[ \t\r\n]\z"), F.lit(False)).alias("has_outer_space"),
        F.coalesce(name.rlike(r"[^A-Za-z0-9._~-]"), F.lit(False)).alias("needs_encoding"),
        (not_null & (F.col("n_rows") > 1)).alias("repeated"),
    )


def distinct_keys(listing: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty names: the keys worth requesting."""
    return listing.where(_non_empty()).select("name").distinct()


def latest_responses(details: DataFrame) -> DataFrame:
    """Each requested key's latest response: ``req_key, response_id, received_at, status, body``.

    Small columns alone decide which response is the latest. Only its body is then shuffled, as long as
    the list of latest responses is small enough to be sent to every task. Beyond that, each task sends
    one body per key."""
    rows = details.select("response_id", "req_key", "received_at", "status", "body").where("req_key is not null")
    latest = rows.groupBy("req_key").agg(F.max_by("response_id", order_key(*LATEST)).alias("response_id")).select("response_id")
    if latest.count() <= BROADCAST_KEYS:
        rows = rows.join(F.broadcast(latest), "response_id", "left_semi")
    fields = ["response_id", "received_at", "status", "body"]
    return (rows.groupBy("req_key").agg(F.max_by(F.struct(*fields), order_key(*LATEST)).alias("a"))
            .select("req_key", *[F.col("a")[f].alias(f) for f in fields]))


def answers(details: DataFrame, with_body: bool = False) -> DataFrame:
    """Each requested key's answer: ``req_key, response_id, received_at, outcome, kind`` (and
    ``body``); ``kind`` is the JSON kind of the body when it was read."""
    return with_detail_outcome(latest_responses(details)).select(
        "req_key", "response_id", "received_at", "outcome", F.col("facts.kind").alias("kind"), *(["body"] if with_body else []))


def document_answers(details: DataFrame) -> DataFrame:
    """Each requested key's answer when it is a document: ``req_key, response_id, body`` of the
    latest response, kept only when its status is below 400 and its body a non-empty JSON object.
    Unlike ``answers``, any key string counts, the empty one included."""
    rows = latest_responses(details).where("status < 400").withColumn("facts", json_facts("body", members=False))
    return rows.where("facts.valid and facts.kind = 'object' and not facts.falsy").select("req_key", "response_id", "body")


def keyed_fetch(listing: DataFrame, details: DataFrame) -> DataFrame:
    """One row per listed row whose key's answer is ``ok``: ``name, response_id, body``.
    Misses vanish; a name listed n times gives n rows."""
    ok = answers(details, with_body=True).where(F.col("outcome") == "ok")
    return (
        listing.where(_non_empty()).select("name")
        .join(ok, F.col("name") == F.col("req_key"), "inner")
        .select("name", "response_id", "body")
    )


def listed_key_status(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Per listed key: distinct requests made, outcome of the latest one, and whether any was ok."""
    per_key = (
        with_detail_outcome(details.select("response_id", "req_key", "received_at", "status", "body"))
        .where(F.col("req_key").isNotNull() & (F.col("req_key") != ""))
        .select("response_id", "req_key", "received_at", "outcome")
        .dropDuplicates(["response_id"])
        .groupBy("req_key")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.max_by("outcome", order_key(*LATEST)).alias("latest_outcome"),
            F.max(F.col("outcome") == "ok").alias("has_ok"),
        )
    )
    return (
        distinct_keys(listing)
        .join(per_key, F.col("name") == F.col("req_key"), "left")
        .select("name",
                F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
                "latest_outcome",
                F.coalesce("has_ok", F.lit(False)).alias("has_ok"))
    )


def resume_detail_keys(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Listed keys with no ``ok`` document from any run: the work a restarted fetch still has."""
    ok_keys = (
        with_detail_outcome(details.select("req_key", "status", "body"))
        .where(F.col("outcome") == "ok")
        .select("req_key")
        .distinct()
    )
    return (
        distinct_keys(listing)
        .join(ok_keys, F.col("name") == F.col("req_key"), "left_anti")
        .select(F.col("name").alias("req_key"))
    )


def key_name_mismatches(details: DataFrame) -> DataFrame:
    """``ok`` documents whose own top-level ``name`` is not a string equal to the requested key."""
    classified = (
        with_detail_outcome(details.select("response_id", "req_key", "status", "body"),
                            check_key=False, members=True)
        .where((F.col("outcome") == "ok") & (F.col("facts.kind") == "object"))
    )
    doc_name = F.when(member_kind("name") == "string",
                      from_json_last("body", "name string")["name"])
    return (
        classified.select("response_id", "req_key", doc_name.alias("doc_name"))
        .where(F.col("doc_name").isNull() | ~F.col("doc_name").eqNullSafe(F.col("req_key")))
        .dropDuplicates(["response_id"])
    )
