"""Live harvest runs: request the catalogue on the executors, land the answers, publish tables.

Landed response tables double as the progress log. A run lands its answers in slices, so a run that
is stopped keeps the slices before. Started again under the same ``run_id``, it requests only the
pages without a usable answer, or the keys without an ``ok`` document, of that run. A new ``run_id``
requests everything again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.functions.outcomes import with_detail_outcome
from lakefeed.functions.schemas import DETAIL_RESPONSES_DDL, PAGE_RESPONSES_DDL
from lakefeed.operators import pages
from lakefeed.plans import jobs
from lakefeed.sources import http
from lakefeed.sources.tables import table_exists, table_scan


def plan_pages(spark: SparkSession, start_offset: int, max_offset: int, page_size: int) -> DataFrame:
    """Offsets ``start_offset, start_offset + page_size, ...`` up to ``max_offset`` inclusive."""
    if page_size <= 0:
        raise ValueError("page_size must be positive")
    return spark.range(start_offset, max_offset + 1, page_size).select(
        F.col("id").cast("int").alias("req_offset"), F.lit(page_size).cast("int").alias("req_limit"))


def _landed(spark: SparkSession, path: str, schema: str, run_id: int) -> DataFrame | None:
    """What a run has landed so far, if anything."""
    return table_scan(spark, path, schema=schema).where(F.col("run_id") == run_id) if table_exists(spark, path) else None


def _land(plan: DataFrame, harvest: Callable[[DataFrame], DataFrame], landing: str, slices: int) -> None:
    """Request the rows of a plan and land the answers, one slice after another."""
    part = F.pmod(F.xxhash64(*plan.columns), F.lit(slices))
    for i in range(slices):
        http.land(harvest(plan.where(part == i)), landing)


def request_pages(plan: DataFrame, endpoint: http.Endpoint, run_id: int, landing: str, slices: int = 8) -> DataFrame:
    """Request the planned pages ``(req_offset, req_limit)`` of a run that have no usable answer yet.

    Returns all attempts that the run has landed."""
    spark = plan.sparkSession
    before = _landed(spark, landing, PAGE_RESPONSES_DDL, run_id)
    todo = plan if before is None else unanswered_pages(plan, before)
    _land(todo, lambda part: http.harvest_pages(part, endpoint, run_id), landing, slices)
    return _landed(spark, landing, PAGE_RESPONSES_DDL, run_id)


def unanswered_pages(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """The planned pages without a usable answer among what a run has landed."""
    return plan.join(pages.usable_pages(landed).select(*plan.columns).distinct(), plan.columns, "left_anti")


def _first_empty_page(spark: SparkSession, endpoint: http.Endpoint, run_id: int, landing: str, offset: int,
                      page_size: int, slices: int) -> int:
    """Request blocks of pages from ``offset`` on until a page is empty, and return that page's offset."""
    while True:
        last = offset + page_size * (slices * endpoint.parallelism - 1)
        landed = request_pages(plan_pages(spark, offset, last, page_size), endpoint, run_id, landing, slices=1)
        usable, different, empty = (pages.usable_pages(landed).where(F.col("req_offset").between(offset, last))
                                    .agg(F.count("*"), F.countDistinct(F.xxhash64("elements")),
                                         F.min(F.when(F.size("elements") == 0, F.col("req_offset")))).first())
        if empty is not None:
            return empty
        if not usable:
            raise ValueError(f"the listing gives no count, and no page from offset {offset} on has a usable answer: give max_offset")
        if usable > 1 and different == 1:
            raise ValueError(f"the listing gives no count and repeats one page from offset {offset} on: give max_offset")
        offset = last + page_size


def run_listing(spark: SparkSession, endpoint: http.Endpoint, run_id: int, landing: str, dest: str,
                start_offset: int = 0, max_offset: int | None = None, page_size: int = 60,
                max_failures: int | None = None, slices: int = 8, fmt: str = "parquet") -> jobs.JobResult:
    """Scan the listing for one run and publish the listing table from what landed.

    Without ``max_offset`` the first page is requested first, and its ``count`` says where the listing
    ends. Without a ``count``, blocks of pages are requested until a page is empty. If the first page
    has no usable answer, nothing else is requested."""

    def scan(last: int, slices: int) -> DataFrame:
        return request_pages(plan_pages(spark, start_offset, last, page_size), endpoint, run_id, landing, slices)

    if max_offset is None:
        first = pages.usable_pages(scan(start_offset, 1)).where(F.col("req_offset") == start_offset).select("response_id")
        answers, counted = (_landed(spark, landing, PAGE_RESPONSES_DDL, run_id).join(first, "response_id", "left_semi")
                            .agg(F.count("*"), F.max(F.get_json_object("body", "$.count").try_cast("int"))).first())
        if answers and (counted or 0) <= 0:
            max_offset = _first_empty_page(spark, endpoint, run_id, landing, start_offset, page_size, slices)
        else:
            max_offset = max(start_offset, (counted or 0) - 1)
    return jobs.ingest_listing(scan(max_offset, slices), dest, max_failures=max_failures, fmt=fmt)


def run_details(spark: SparkSession, endpoint: http.Endpoint, run_id: int, listing: DataFrame,
                landing: str, dest: str, max_failures: int | None = None, slices: int = 8,
                fmt: str = "parquet") -> jobs.JobResult:
    """Fetch every listed key, then publish the raw table from each key's latest answer in this run.

    A key that fails now is gone from the table, whatever earlier runs fetched. If all fail,
    ``NothingToPublish`` is raised and the table stays as it was."""
    keys = listing.select("name").distinct()
    before = _landed(spark, landing, DETAIL_RESPONSES_DDL, run_id)
    if before is not None:
        ok = (with_detail_outcome(before.select("req_key", "status", "body"))
              .where(F.col("outcome") == "ok").select(F.col("req_key").alias("name")).distinct())
        keys = keys.join(ok, "name", "left_anti")
    _land(keys, lambda part: http.harvest_details(part, endpoint, run_id), landing, slices)
    landed = _landed(spark, landing, DETAIL_RESPONSES_DDL, run_id)
    return jobs.ingest_details(listing, landed, dest, max_failures=max_failures, fmt=fmt)


def run_refine(spark: SparkSession, raw_path: str, dest: str, fmt: str = "parquet") -> jobs.JobResult:
    """Publish the typed table from the raw table."""
    return jobs.refine_details(table_scan(spark, raw_path, fmt), dest, fmt=fmt)
