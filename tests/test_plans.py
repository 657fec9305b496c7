"""Plan shapes that matter at scale, and a hot key holding a third of all rows.

The responses built here are made up for the test.
"""

from __future__ import annotations

import json
import re
from collections import Counter


from lakefeed.functions.schemas import DETAIL_RESPONSES_DDL
from lakefeed.operators import documents, keys, responses
from lakefeed.plans import catalog

import model


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def wide(spark, df):
    """The input as a wide table has it: at least one partition per core."""
    return df.repartition(spark.sparkContext.defaultParallelism * 2)


def test_typing_has_no_shuffle_and_reads_only_rejected_texts_in_python(spark):
    df = wide(spark, spark.createDataFrame([('{"id": 1}',)], "data string"))
    plan = executed(documents.refine(df.select("data")))
    assert plan.count("Exchange") == 1  # only the repartition that made the test input wide
    # Only texts that the JVM's strict parser rejects, as it does for repeated members, are sent to Python.
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "_last_members_udf(CASE WHEN isnull(" in plan


def test_child_tables_do_not_shuffle_wide_input(spark, folder):
    raw = wide(spark, spark.read.parquet(f"{folder}/raw_documents.parquet").select("data"))
    plan = executed(documents.explode_moves(documents.typed(raw)))
    assert plan.count("Exchange") == 1  # only the repartition that made the test input wide


def test_child_tables_read_one_column_and_only_spread_small_input(spark, folder):
    plan = executed(catalog.explode_moves(spark, folder))
    assert re.search(r"ReadSchema: struct<data:string>", plan)
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges)


def test_json_parse_is_pruned_to_the_fields_read(spark, folder):
    plan = optimized(catalog.explode_forms(spark, folder))
    assert "from_json(" in plan and "forms" in plan
    assert all(other not in plan for other in ("moves", "sprites", "held_items", "base_experience"))


def wide_detail_responses(spark, rows, partitions=8):
    return spark.createDataFrame(rows, DETAIL_RESPONSES_DDL).repartition(partitions)


def hot_rows(n=600):
    """A third of all requests go to one key; every tenth row lands twice."""
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{i % 40}"
        status = 503 if i % 7 == 0 else 200
        body = json.dumps({"id": i % 50, "name": key}) if status == 200 else "busy"
        row = (i, 1 + i % 2, key, f"u/{key}", 1 + i % 3, status, body, None,
               model_time(i), 10 + i % 17)
        rows.append(row)
        if i % 10 == 0:
            rows.append(row)
    return rows


def model_time(i):
    import datetime as dt
    return dt.datetime(2026, 3, 1) + dt.timedelta(seconds=(i * 37) % 5000)


def test_bodies_never_reach_a_shuffle_on_wide_input(spark):
    df = wide_detail_responses(spark, hot_rows())
    lines = executed(responses.fetch_outcomes(df)).splitlines()
    at = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(response_id" in line)
    shuffled = lines[at + 1]
    assert "partial_first" in shuffled
    output = shuffled[shuffled.index("output=["):]
    assert "response_id" in output and "body" not in output


def test_answers_aggregate_partially_before_the_shuffle(spark):
    df = wide_detail_responses(spark, hot_rows())
    plan = executed(keys.answers(df))
    exchange_at = plan.index("Exchange hashpartitioning(req_key")
    assert "partial_max_by" in plan[exchange_at:]


def test_hot_key_results_are_whole(spark):
    rows = hot_rows()
    df = wide_detail_responses(spark, rows)
    distinct = model.distinct_by_id([dict(zip(
        ["response_id", "run_id", "req_key", "request_url", "attempt", "status", "body", "error",
         "received_at", "elapsed_ms"], r)) for r in rows])
    top = {r["req_key"]: r["n_requests"] for r in responses.top_requested_keys(df).collect()}
    assert top["hot"] == sum(1 for r in distinct if r["req_key"] == "hot") == 200
    settled = {(r["run_id"], r["req_key"]): r["n_attempts"]
               for r in responses.settled_outcomes(df).collect()}
    want = Counter((r["run_id"], r["req_key"]) for r in distinct)
    assert settled == dict(want)
    answer = {r["req_key"]: r["response_id"] for r in keys.answers(df).collect()}
    latest = max((r for r in distinct if r["req_key"] == "hot"),
                 key=lambda r: (r["received_at"], r["response_id"]))
    assert answer["hot"] == latest["response_id"]
