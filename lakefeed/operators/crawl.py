"""Crawl the resources linked from creature documents, level by level, until no new link appears.

Level 0 is every distinct seed url, such as the typed ``{name, url}`` links of creature documents. Each
level is fetched by a *fetcher*, a function from a DataFrame of ``url`` to one answer per url
(``url, status, links``): ``landed_fetcher`` answers from landed responses with a join, and
``http_fetcher`` requests the catalogue on the executors. Links are taken from a body where it is read
(every string ``url`` member that points into the catalogue), so no body is shuffled or stored. Those not
seen before form the next level. Each level is checkpointed once, so the plan stays flat; the levels
stay distributed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.operators import documents
from lakefeed.operators.responses import LATEST, order_key
from lakefeed.sources.tables import shared_folder

Fetcher = Callable[[DataFrame], DataFrame]

# A JSON member "url" holding a catalogue address; captured without its quotes.
URL_MEMBER = r'"url"\s*:\s*"(https?:[^"]*/api/v2/[^"]*)"'


def links_in(body: Column) -> Column:
    """Distinct catalogue urls named by ``url`` members anywhere in a JSON body."""
    found = F.regexp_extract_all(body, F.lit(URL_MEMBER), 1)
    return F.array_distinct(F.transform(found, lambda url: F.replace(url, F.lit("\\/"), F.lit("/"))))


def _answers(responses: DataFrame, *latest: str) -> DataFrame:
    """One answer per url, with the links of its body when it was received with a status below 400.

    ``max_by`` aggregates where responses are read, so a url that was requested very often sends one row
    per task."""
    links = F.when(F.col("status") < 400, links_in(F.col("body")))
    return (responses.select(F.col("request_url").alias("url"), "status", links.alias("links"), *latest)
            .groupBy("url").agg(F.max_by(F.struct("status", "links"), order_key(*latest)).alias("a"))
            .select("url", "a.status", "a.links"))


def landed_fetcher(responses: DataFrame) -> Fetcher:
    """Answer each url with its latest landed response (by ``request_url``); unknown urls get no
    answer, which the crawl reports as ``not_fetched``."""
    shared_folder(responses.sparkSession)
    answers = _answers(responses, *LATEST).checkpoint()
    return lambda urls: answers.join(urls, "url", "left_semi")


def http_fetcher(endpoint) -> Fetcher:
    """Request each url on the executors; the last attempt is the answer."""
    from lakefeed.sources.http import fetch as http_fetch

    return lambda urls: _answers(http_fetch(urls.select(F.col("url").alias("request_url")), endpoint), "attempt")


def crawl_linked_resources(seed_urls: DataFrame, fetcher: Fetcher, max_levels: int | None = None) -> DataFrame:
    """Every resource reached from the seed urls: ``url, kind, level, status, outcome``.

    ``seed_urls`` has a ``url`` column; repeats and nulls are dropped. ``outcome`` is ``ok`` for a
    2xx/3xx answer, ``http_error`` or ``network_error`` for a failed one, ``not_fetched`` when the
    fetcher gave no answer. The crawl ends when a level brings no new url, or after ``max_levels``.
    """
    shared_folder(seed_urls.sparkSession)
    status = F.col("status")
    outcome = (
        F.when(F.col("answered").isNull(), "not_fetched")
        .when(status.isNull(), "network_error")
        .when(status >= 400, "http_error")
        .otherwise("ok")
    )
    frontier = seed_urls.select("url").where(F.col("url").isNotNull()).distinct().checkpoint()
    visited = None
    for level in itertools.count():
        answered = fetcher(frontier).withColumn("answered", F.lit(True))
        found = (
            frontier.join(answered, "url", "left")
            .select("url", documents.resource_kind(F.col("url")).alias("kind"),
                    F.lit(level).alias("level"), "status", outcome.alias("outcome"), "links")
            .checkpoint()
        )
        # A union of checkpointed levels: its plan grows by one scan per level, no deeper.
        rows = found.drop("links")
        visited = visited.unionByName(rows) if visited is not None else rows
        if level + 1 == max_levels or found.isEmpty():
            return visited
        frontier = found.select(F.explode("links").alias("url")).distinct().join(visited, "url", "left_anti")
