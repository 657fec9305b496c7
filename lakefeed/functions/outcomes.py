"""Fetch outcomes of landed responses, as column expressions.

Detail outcome, first that applies: ``bad_request`` (null or empty key), ``network_error`` (no
status), ``http_error`` (status 400 or more), ``bad_json`` (no body or invalid JSON), ``empty``
(``{}``, ``[]``, ``null``, ``false``, ``0`` or ``""``), else ``ok``.

Page outcome: ``network_error``, ``http_error``, ``bad_json``, ``no_results`` (not an object holding
an array ``results``), else ``ok``; an ``ok`` page is *usable*.

Both classifiers parse the body once per landed row, map-side, and only for rows whose outcome
depends on the body. Copies of a response (same ``response_id``) classify the same, so callers
deduplicate small projections afterwards instead of shuffling bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.functions.jsonfacts import json_facts

DETAIL_OUTCOMES = ("bad_request", "network_error", "http_error", "bad_json", "empty", "ok")
PAGE_OUTCOMES = ("network_error", "http_error", "bad_json", "no_results", "ok")


def _key_missing(key: Column) -> Column:
    return key.isNull() | (key == F.lit(""))


def with_detail_outcome(df: DataFrame, key: str = "req_key", facts: str = "facts",
                        check_key: bool = True, members: bool = False) -> DataFrame:
    """Add ``facts`` (see ``json_facts``) and ``outcome`` to detail responses.

    With ``check_key`` a response to a null or empty key is ``bad_request`` whatever came back.
    Without it the outcome judges only what was received, so a document answered to a missing
    key still counts as ``ok``: reports about documents use it, reports about requests do not.
    ``members`` asks for the top-level member kinds in ``facts`` (see ``member_kind``).
    """
    k, status, body = F.col(key), F.col("status"), F.col("body")
    needs_body = status.isNotNull() & (status < 400)
    if check_key:
        needs_body = ~_key_missing(k) & needs_body
    df = df.withColumn(facts, json_facts(F.when(needs_body, body), members))
    f = F.col(facts)
    first = F.when(_key_missing(k), "bad_request") if check_key else None
    outcome = (
        (first.when(status.isNull(), "network_error") if first is not None
         else F.when(status.isNull(), "network_error"))
        .when(status >= 400, "http_error")
        .when(body.isNull() | ~F.coalesce(f["valid"], F.lit(False)), "bad_json")
        .when(f["falsy"], "empty")
        .otherwise("ok")
    )
    return df.withColumn("outcome", outcome)


def with_page_outcome(df: DataFrame, facts: str = "facts") -> DataFrame:
    """Add ``facts`` and ``outcome`` to page responses; ``n_results`` is in ``facts``."""
    status, body = F.col("status"), F.col("body")
    needs_body = status.isNotNull() & (status < 400)
    df = df.withColumn(facts, json_facts(F.when(needs_body, body)))
    f = F.col(facts)
    outcome = (
        F.when(status.isNull(), "network_error")
        .when(status >= 400, "http_error")
        .when(body.isNull() | ~F.coalesce(f["valid"], F.lit(False)), "bad_json")
        .when(f["n_results"].isNull(), "no_results")
        .otherwise("ok")
    )
    return df.withColumn("outcome", outcome)


def is_object(facts: str = "facts") -> Column:
    """Whether the classified body is a JSON object."""
    return F.col(facts)["kind"] == F.lit("object")


def member_kind(name: str, facts: str = "facts") -> Column:
    """Kind of the top-level member ``name`` (the last, if repeated); null when absent."""
    found = F.filter(F.col(facts)["members"], lambda m: m["name"] == F.lit(name))
    return F.get(found, 0)["kind"]
