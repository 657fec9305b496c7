"""Streaming jobs: the final tables equal the batch answers, also across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from lakefeed.plans import catalog
from lakefeed.streaming import details as streams

import model
from compare import diff, rows_of, rows_of_spark, utc


def test_stream_ingest_keeps_every_ok_response_once(spark, folder):
    got = rows_of_spark(catalog.stream_ingest_details(spark, folder))
    want = rows_of((r["response_id"], r["req_key"], utc(r["received_at"]), r["body"])
                   for r in model.distinct_by_id(model.read(folder, "detail_responses"))
                   if model.body_ok(r))
    assert got == want, diff(got, want)


def test_stream_latest_equals_batch(spark, folder):
    got = rows_of_spark(catalog.stream_latest_per_id(spark, folder))
    want = rows_of_spark(catalog.latest_document_per_id(spark, folder))
    assert got == want, diff(got, want)


def test_stream_outcome_counts(spark, folder):
    counts = {}
    for r in model.distinct_by_id(model.read(folder, "detail_responses")):
        start = utc(r["received_at"]).replace(minute=0, second=0, microsecond=0)
        key = (start, model.detail_outcome(r))
        counts[key] = counts.get(key, 0) + 1
    want = rows_of((w, o, n) for (w, o), n in counts.items())
    got = rows_of_spark(catalog.stream_outcome_counts(spark, folder))
    assert got == want, diff(got, want)


def test_restart_loses_and_repeats_nothing(spark, folder, scratch):
    """Land the responses in two files; stop after the first, restart from the checkpoint."""
    table = pq.read_table(f"{folder}/detail_responses.parquet")
    half = table.num_rows // 2
    landing = os.path.join(scratch, f"landing-{os.path.basename(folder)}")
    os.makedirs(landing)
    out = os.path.join(scratch, f"out-{os.path.basename(folder)}")
    # Copies of a response landing in both files must still count once.
    pq.write_table(table.slice(0, half + 5), f"{landing}/part-0.parquet")
    for job in ("counts", "raw", "latest"):
        stream = streams.read_detail_stream(spark, landing, max_files_per_trigger=1)
        run = {"counts": streams.stream_outcome_counts, "raw": streams.stream_ingest_details,
               "latest": streams.stream_latest_per_id}[job]
        run(stream, f"{out}/{job}", f"{out}/{job}-checkpoint")
    pq.write_table(table.slice(half), f"{landing}/part-1.parquet")
    results = {}
    for job in ("counts", "raw", "latest"):
        stream = streams.read_detail_stream(spark, landing, max_files_per_trigger=1)
        run = {"counts": streams.stream_outcome_counts, "raw": streams.stream_ingest_details,
               "latest": streams.stream_latest_per_id}[job]
        results[job] = rows_of_spark(run(stream, f"{out}/{job}", f"{out}/{job}-checkpoint"))
    assert results["raw"] == rows_of_spark(catalog.stream_ingest_details(spark, folder))
    assert results["latest"] == rows_of_spark(catalog.latest_document_per_id(spark, folder))
    assert results["counts"] == rows_of_spark(catalog.stream_outcome_counts(spark, folder))
