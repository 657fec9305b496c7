"""Queries against their expected-result SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from lakefeed.operators import documents_sql, keys_sql, pages_sql, responses_sql
from lakefeed.plans import catalog, runs_sql

from compare import diff, duckdb_rows, rows_of_spark

CASES = {
    "fetch_json": (catalog.fetch_json, responses_sql.FETCH_OUTCOMES_SQL),
    "drop_empty_payloads": (catalog.drop_empty_payloads, responses_sql.OK_PAYLOADS_SQL),
    "failed_requests": (catalog.failed_requests, responses_sql.FAILED_REQUESTS_SQL),
    "stage_counts": (catalog.stage_counts, responses_sql.STAGE_COUNTS_SQL),
    "settled_outcomes": (catalog.settled_outcomes, responses_sql.SETTLED_OUTCOMES_SQL),
    "retry_recoveries": (catalog.retry_recoveries, responses_sql.RETRY_RECOVERIES_SQL),
    "payload_size_stats": (catalog.payload_size_stats, responses_sql.PAYLOAD_SIZE_STATS_SQL),
    "largest_documents": (catalog.largest_documents, responses_sql.LARGEST_DOCUMENTS_SQL),
    "top_requested_keys": (catalog.top_requested_keys, responses_sql.TOP_REQUESTED_KEYS_SQL),
    "select_keys": (catalog.select_keys, keys_sql.SELECT_KEYS_SQL),
    "key_validation": (catalog.key_validation, keys_sql.KEY_VALIDATION_SQL),
    "keyed_fetch": (catalog.keyed_fetch, keys_sql.KEYED_FETCH_SQL),
    "ingest_details": (catalog.ingest_details, keys_sql.RAW_TABLE_SQL),
    "listed_key_status": (catalog.listed_key_status, keys_sql.LISTED_KEY_STATUS_SQL),
    "resume_detail_keys": (catalog.resume_detail_keys, keys_sql.RESUME_DETAIL_KEYS_SQL),
    "page_plan": (catalog.page_plan, pages_sql.PAGE_PLAN_SQL),
    "resume_listing_pages": (catalog.resume_listing_pages, pages_sql.RESUME_LISTING_PAGES_SQL),
    "duplicate_raw_documents": (catalog.duplicate_raw_documents, documents_sql.DUPLICATE_RAW_DOCUMENTS_SQL),
    "run_outcomes": (catalog.run_outcomes, runs_sql.RUN_OUTCOMES_SQL),
    "interrupted_runs": (catalog.interrupted_runs, runs_sql.INTERRUPTED_RUNS_SQL),
    "run_throughput": (catalog.run_throughput, runs_sql.RUN_THROUGHPUT_SQL),
    "request_url": (catalog.request_url, keys_sql.REQUEST_URLS_SQL),
    "paged_scan": (catalog.paged_scan, pages_sql.PAGED_SCAN_SQL),
    "ingest_listing": (catalog.ingest_listing, pages_sql.LISTING_RECORDS_SQL),
    "listing_overlaps": (catalog.listing_overlaps, pages_sql.LISTING_OVERLAPS_SQL),
    "listing_changes": (catalog.listing_changes, pages_sql.LISTING_CHANGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, folder, name):
    query, sql = CASES[name]
    got = rows_of_spark(query(spark, folder))
    want = duckdb_rows(folder, sql)
    assert got == want, f"{name} at {folder}: {diff(got, want)}"
