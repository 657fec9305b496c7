"""Fetching on the executors through an in-process transport: no server, no socket.

The catalogue answers below are made up for the test.
"""

from __future__ import annotations

import json
import sys
import time
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakefeed.operators import crawl, documents
from lakefeed.plans import jobs
from lakefeed.sources import http
from lakefeed.sources.tables import NothingToPublish, table_scan

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "https://catalog.example.test/api/v2/creature/"


def page(names, next_url=None):
    return json.dumps({"count": 3, "next": next_url, "previous": None,
                       "results": [{"name": n, "url": f"{BASE}{i}/"} for i, n in enumerate(names)]})


def creature(i, name, moves=2):
    return json.dumps({"id": i, "name": name, "moves": [
        {"move": {"name": f"m{j}", "url": f"https://catalog.example.test/api/v2/move/{j}/"},
         "version_group_details": []} for j in range(moves)]}, ensure_ascii=False)


@dataclass(frozen=True)
class ScriptedTransport:
    """Answers from a table of url -> list of (status, body), one entry per attempt."""

    answers: tuple

    def open(self):
        table = dict(self.answers)

        def get(url):
            # Each task opens its own transport, so the attempt counter is per task; the
            # fetch retries one url within one task, which is what these scripts model.
            script = table.get(url, [(404, "Not Found")])
            n = counts.get(url, 0)
            counts[url] = n + 1
            status, body = script[min(n, len(script) - 1)]
            if status is None:
                return None, None, "ConnectionError: made-up failure"
            return status, body, None if status < 400 else f"HTTPError: {status}"

        counts: dict = {}
        return get


def endpoint(answers):
    return http.Endpoint(BASE, ScriptedTransport(tuple(answers.items())), parallelism=3,
                         max_attempts=3, backoff_s=0.0)


def test_fetch_retries_and_records_every_attempt(spark):
    answers = {
        f"{BASE}a": [(200, creature(1, "a"))],
        f"{BASE}b": [(503, "busy"), (200, creature(2, "b"))],
        f"{BASE}c": [(None, None), (None, None), (None, None)],
        f"{BASE}d%20e": [(404, "Not Found")],
    }
    keys = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("d e",), (None,), ("",)], "name string")
    got = http.harvest_details(keys, endpoint(answers), run_id=7).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r["req_key"], []).append((r["attempt"], r["status"]))
    assert sorted(by_key["a"]) == [(1, 200)]
    assert sorted(by_key["b"]) == [(1, 503), (2, 200)]
    assert sorted(by_key["c"]) == [(1, None), (2, None), (3, None)]
    assert sorted(by_key["d e"]) == [(1, 404)]
    assert None not in by_key and "" not in by_key
    assert len({r["response_id"] for r in got}) == len(got)
    assert all(r["run_id"] == 7 and r["received_at"] is not None for r in got)


def test_harvest_pages_then_ingest_listing(spark, scratch):
    answers = {
        f"{BASE}?limit=2&offset=0": [(200, page(["x", "y"], f"{BASE}?offset=2&limit=2"))],
        f"{BASE}?limit=2&offset=2": [(500, "oops"), (200, page(["z"]))],
        f"{BASE}?limit=2&offset=4": [(200, '{"results": null}')],
    }
    plan = spark.createDataFrame([(0, 2), (2, 2), (4, 2)], "req_offset int, req_limit int")
    landed = http.land(http.harvest_pages(plan, endpoint(answers), run_id=1), f"{scratch}/pages-landed")
    result = jobs.ingest_listing(landed, f"{scratch}/listing")
    rows = sorted((r["req_offset"], r["position"], r["name"]) for r in result.table.collect())
    assert rows == [(0, 0, "x"), (0, 1, "y"), (2, 0, "z")]
    outcomes = {r["outcome"]: r["n_pages"] for r in result.counts["pages_per_outcome"].collect()}
    assert outcomes == {"ok": 2, "http_error": 1, "no_results": 1}


def test_details_job_refuses_empty_refresh_and_keeps_old_table(spark, scratch):
    listing = spark.createDataFrame([("a",), ("a",), ("b",)], "name string")
    answers = {f"{BASE}a": [(200, creature(1, "a"))], f"{BASE}b": [(200, "{}")]}
    landed = http.land(http.harvest_details(listing, endpoint(answers), run_id=2), f"{scratch}/details-landed")
    dest = f"{scratch}/raw"
    first = jobs.ingest_details(listing, landed, dest)
    assert sorted(r["name"] for r in first.table.collect()) == ["a", "a"]
    assert {r["outcome"] for r in first.counts["key_outcomes"].collect()} == {"ok", "empty"}
    failing = {f"{BASE}a": [(404, "gone")], f"{BASE}b": [(404, "gone")]}
    relanded = http.harvest_details(listing, endpoint(failing), run_id=3)
    try:
        jobs.ingest_details(listing, relanded, dest)
        raise AssertionError("an empty refresh must be refused")
    except NothingToPublish:
        pass
    assert sorted(r["name"] for r in table_scan(spark, dest).collect()) == ["a", "a"]


def test_crawl_follows_links_level_by_level(spark):
    move0 = "https://catalog.example.test/api/v2/move/0/"
    move1 = "https://catalog.example.test/api/v2/move/1/"
    target = "https://catalog.example.test/api/v2/move-target/9/"
    answers = {
        move0: [(200, json.dumps({"id": 0, "target": {"name": "t", "url": target}}))],
        move1: [(500, "down")],
        target: [(200, json.dumps({"id": 9, "back": {"name": "m", "url": move0}}))],
    }
    docs = documents.typed(spark.createDataFrame([(creature(1, "a"),)], "data string"))
    seeds = docs.select(F.explode(documents.link_urls()).alias("url"))
    fetcher = crawl.http_fetcher(http.Endpoint(BASE, ScriptedTransport(tuple(answers.items())),
                                               parallelism=2, max_attempts=1, backoff_s=0.0))
    rows = {(r["url"], r["level"], r["outcome"], r["kind"])
            for r in crawl.crawl_linked_resources(seeds, fetcher).collect()}
    assert rows == {(move0, 0, "ok", "move"), (move1, 0, "http_error", "move"),
                    (target, 1, "ok", "move-target")}


def test_request_urls_are_one_path_segment(spark):
    from lakefeed.functions.urls import detail_url
    # Made-up keys with characters that must not change the URL's structure.
    names = ["a b", "x/y", "q?r#s", "é", "t~_.-", "st*r", "p+q"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = dict(df.select("name", detail_url(F.col("name"))).collect())
    assert got == {
        "a b": BASE + "a%20b", "x/y": BASE + "x%2Fy", "q?r#s": BASE + "q%3Fr%23s",
        "é": BASE + "%C3%A9", "t~_.-": BASE + "t~_.-", "st*r": BASE + "st%2Ar", "p+q": BASE + "p%2Bq",
    }


def test_restarted_runs_skip_finished_work(spark, scratch):
    from lakefeed.plans import harvest

    first = {
        f"{BASE}?limit=2&offset=0": [(200, page(["x", "y"]))],
        f"{BASE}?limit=2&offset=2": [(503, "busy")],
    }
    landing, dest = f"{scratch}/resume-pages", f"{scratch}/resume-listing"
    harvest.run_listing(spark, endpoint(first), 5, landing, dest, 0, 2, 2)
    second = {
        f"{BASE}?limit=2&offset=0": [(200, page(["changed"]))],
        f"{BASE}?limit=2&offset=2": [(200, page(["z"]))],
    }
    result = harvest.run_listing(spark, endpoint(second), 5, landing, dest, 0, 2, 2)
    assert sorted(r["name"] for r in result.table.collect()) == ["x", "y", "z"]
    landed = table_scan(spark, landing)
    assert landed.where("req_offset = 0").count() == 1

    docs = {f"{BASE}x": [(200, creature(1, "x"))], f"{BASE}y": [(500, "down")],
            f"{BASE}z": [(200, creature(3, "z"))]}
    landing_d, raw = f"{scratch}/resume-details", f"{scratch}/resume-raw"
    harvest.run_details(spark, endpoint(docs), 6, result.table, landing_d, raw)
    docs[f"{BASE}y"] = [(200, creature(2, "y"))]
    docs[f"{BASE}x"] = [(200, creature(9, "x"))]
    again = harvest.run_details(spark, endpoint(docs), 6, result.table, landing_d, raw)
    assert sorted((r["name"], json.loads(r["data"])["id"]) for r in again.table.collect()) == [("x", 1), ("y", 2), ("z", 3)]
    assert table_scan(spark, landing_d).where("req_key = 'x'").count() == 1

    # A new run asks for every key again and publishes what is served now.
    new = harvest.run_details(spark, endpoint(docs), 7, result.table, landing_d, raw)
    assert sorted((r["name"], json.loads(r["data"])["id"]) for r in new.table.collect()) == [("x", 9), ("y", 2), ("z", 3)]


def test_listing_without_a_bound_reaches_the_last_page(spark, scratch):
    from lakefeed.plans import harvest

    answers = {f"{BASE}?limit=2&offset=0": [(200, page(["x", "y"]))], f"{BASE}?limit=2&offset=2": [(200, page(["z"]))]}
    result = harvest.run_listing(spark, endpoint(answers), 1, f"{scratch}/whole-pages", f"{scratch}/whole-listing", page_size=2)
    assert sorted(r["name"] for r in result.table.collect()) == ["x", "y", "z"]


@pytest.mark.parametrize("count", [None, "many"])
def test_listing_without_a_count_reaches_the_last_page(spark, scratch, count):
    from lakefeed.plans import harvest

    def answer(*names):
        return [(200, json.dumps({"count": count, "results": [{"name": n} for n in names]}))]

    answers = {f"{BASE}?limit=1&offset={i}": answer(f"n{i}") for i in range(5)} | {f"{BASE}?limit=1&offset=5": answer()}
    folder = f"{scratch}/uncounted-{count}"
    result = harvest.run_listing(spark, endpoint(answers), 1, f"{folder}/pages", f"{folder}/listing", page_size=1, slices=1)
    assert sorted(r["name"] for r in result.table.collect()) == [f"n{i}" for i in range(5)]
    del answers[f"{BASE}?limit=1&offset=5"]
    with pytest.raises(ValueError, match="give max_offset"):
        harvest.run_listing(spark, endpoint(answers), 2, f"{folder}/pages", f"{folder}/listing", page_size=1, slices=1)
    same = {f"{BASE}?limit=1&offset={i}": answer("n0") for i in range(3)}
    with pytest.raises(ValueError, match="repeats one page"):
        harvest.run_listing(spark, endpoint(same), 3, f"{folder}/pages", f"{folder}/listing", page_size=1, slices=1)


def test_restarted_run_gets_new_response_ids(spark):
    answers = {f"{BASE}a": [(200, creature(1, "a"))]}
    keys = spark.createDataFrame([("a",)], "name string")
    first = http.harvest_details(keys, endpoint(answers), run_id=9).collect()[0]["response_id"]
    again = http.harvest_details(keys, endpoint(answers), run_id=9).collect()[0]["response_id"]
    assert first != again


def test_failure_limit_refuses_to_publish(spark, scratch):
    from lakefeed.plans.jobs import TooManyFailures

    listing = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    answers = {f"{BASE}a": [(200, creature(1, "a"))], f"{BASE}b": [(404, "gone")], f"{BASE}c": [(200, "[]")]}
    landed = http.harvest_details(listing, endpoint(answers), run_id=4).cache()
    dest = f"{scratch}/raw-limited"
    jobs.ingest_details(listing, landed, dest, max_failures=2)
    try:
        jobs.ingest_details(listing, landed, f"{scratch}/raw-refused", max_failures=1)
        raise AssertionError("more failures than allowed must refuse the refresh")
    except TooManyFailures:
        pass
    assert not table_exists_at(spark, f"{scratch}/raw-refused")

    pages_answers = {f"{BASE}?limit=1&offset=0": [(200, page(["x"]))], f"{BASE}?limit=1&offset=1": [(500, "no")]}
    plan = spark.createDataFrame([(0, 1), (1, 1)], "req_offset int, req_limit int")
    pages_landed = http.harvest_pages(plan, endpoint(pages_answers), run_id=5).cache()
    jobs.ingest_listing(pages_landed, f"{scratch}/listing-limited", max_failures=1)
    try:
        jobs.ingest_listing(pages_landed, f"{scratch}/listing-refused", max_failures=0)
        raise AssertionError("a failed page beyond the limit must refuse the refresh")
    except TooManyFailures:
        pass


def table_exists_at(spark, path):
    from lakefeed.sources.tables import table_exists
    return table_exists(spark, path)


@dataclass(frozen=True)
class SlowTransport:
    """Answers after a while; one url takes much longer."""

    def open(self):
        def get(url):
            time.sleep(1.0 if url == "slow" else 0.03)
            return 200, "{}", None

        return get


def test_requests_in_flight(spark):
    urls = spark.createDataFrame([("slow",)] + [(f"u{i}",) for i in range(20)], "request_url string").coalesce(1)
    found = http.fetch(urls, http.Endpoint(BASE, SlowTransport(), parallelism=1, in_flight=3)).collect()
    ended = {r.request_url: r.received_at.timestamp() for r in found}
    begun = {r.request_url: r.received_at.timestamp() - r.elapsed_ms / 1000 for r in found}
    open_at = [sum(begun[u] <= t < ended[u] for u in ended) for t in (b + 0.01 for b in begun.values())]
    assert len(ended) == 21 and 2 <= max(open_at) <= 3
    assert max(ended, key=ended.get) == "slow"


def test_retries_wait_as_long_as_the_server_asks(monkeypatch):
    waits, answers = [], iter([(429, "", None, 7.0), (503, "", None, 0.0), (429, "", None, 9999.0), (200, "{}", None)])
    monkeypatch.setattr(http.time, "sleep", waits.append)
    assert len(http._attempts(http.Endpoint(BASE, None), lambda url: next(answers), "u")) == 4
    assert waits == [7.0, 1.0, 120.0]
    assert http.retry_after("12") == 12 and http.retry_after("soon") == http.retry_after(None) == 0
    assert http.retry_after("Fri, 01 Jan 2100 00:00:00 GMT") > 1e9


def test_answers_are_handed_over_in_small_lots():
    urls = [f"{BASE}{i}/" for i in range(6)]
    endpoint = http.Endpoint(BASE, ScriptedTransport(tuple((url, [(200, "x" * 1_500_000)]) for url in urls)))
    fetch = http._fetch_batches(endpoint, "request_url", StructType([StructField("request_url", StringType())]))
    lots = list(fetch(iter([pa.record_batch({"request_url": urls})])))
    assert sorted(url for lot in lots for url in lot.column("request_url").to_pylist()) == urls
    assert max(lot.num_rows for lot in lots) <= 4
