"""Edge cases of typing and of fetch outcomes, on small rows built here.

All bodies below are made up for the test, several of them deliberately broken.
"""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa
import pytest

from lakefeed.functions.jsonfacts import _facts_udf, content, describe
from lakefeed.functions.outcomes import with_detail_outcome, with_page_outcome
from lakefeed.operators import documents, pages, payload

SCHEMA = "k int, v string, b boolean, o struct<`a-b`:string,n:int>, xs array<struct<n:int,s:string>>"


def parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "data string")
    return [r["p"] for r in payload.parse_payload(df, SCHEMA, into="p").collect()]


def test_wrong_kinds_null_only_their_field(spark):
    rows = parse(spark, [
        '{"k":2}', '{"k":"3","v":"q"}', '{"k":1.0}', '{"k":2147483648}', '{"k":4,"v":7}',
        '{"k":4,"v":{"z": 1}}', '{"k":5,"b":"true"}', '{"k":6,"o":{"a-b":"x","n":"bad"},"v":"after"}',
        '{"k":7,"xs":[{"n":"bad","s":"p"},{"n":2,"s":"q"}],"v":"after"}',
        '{"k":8,"xs":[1,{"n":2}],"v":"after"}', '{"k":8,"xs":{"n":2},"v":"after"}',
    ])
    assert rows[0]["k"] == 2
    assert (rows[1]["k"], rows[1]["v"]) == (None, "q")
    assert rows[2]["k"] is None and rows[3]["k"] is None
    assert rows[4]["v"] == "7" and rows[5]["v"] == '{"z":1}'
    assert (rows[6]["k"], rows[6]["b"]) == (5, None)
    assert (rows[7]["o"]["a-b"], rows[7]["o"]["n"], rows[7]["v"]) == ("x", None, "after")
    assert [(x["n"], x["s"]) for x in rows[8]["xs"]] == [(None, "p"), (2, "q")]
    assert (rows[9]["xs"], rows[9]["k"], rows[9]["v"]) == (None, 8, "after")
    assert (rows[10]["xs"], rows[10]["v"]) == (None, "after")


def test_names_repeats_and_non_objects(spark):
    rows = parse(spark, ['{"k":9,"xs":[]}', '{"k":9,"xs":[null]}', '{"K":10}', '{"k":1,"k":2}',
                         '{"k":11,"v":', "nope", "null", "42", '[{"k":12}]', "{}", "", None])
    assert rows[0]["xs"] == [] and rows[1]["xs"] == [None]
    assert rows[2]["k"] is None
    assert rows[3]["k"] == 2
    for r in rows[4:10]:
        assert r is not None and all(v is None for v in r)
    assert rows[10] is None and rows[11] is None


def test_sample_document_types_as_declared(spark):
    # A made-up creature document with an accent, a missing and an undeclared member.
    doc = ('{"id": 1, "name": "mossé", "base_experience": null, "height": 7, "weight": 69, '
           '"order": -1, "is_default": true, "held_items": [], "undeclared": 1, '
           '"abilities": [{"is_hidden": false, "slot": 1, "ability": {"name": "root", "url": "u/1"}}], '
           '"moves": [{"move": {"name": "nudge", "url": "u/2"}, "version_group_details": '
           '[{"level_learned_at": 1, "order": null}, {"level_learned_at": 9}]}], '
           '"sprites": {"other": {"official-artwork": {"front_default": "a.png"}}}}')
    typed = documents.refine(spark.createDataFrame([(doc,)], "data string"))
    assert len(typed.columns) == 19 and "undeclared" not in typed.columns
    row = typed.collect()[0]
    assert row["name"] == "mossé" and row["base_experience"] is None and row["forms"] is None
    assert row["held_items"] == []
    assert [d["level_learned_at"] for d in row["moves"][0]["version_group_details"]] == [1, 9]
    assert row["sprites"]["other"]["official-artwork"]["front_default"] == "a.png"


def leaf_count(t):
    from pyspark.sql import types as T
    if isinstance(t, T.StructType):
        return sum(leaf_count(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return leaf_count(t.elementType)
    return 1


def test_schema_has_19_columns_and_70_leaves(spark):
    typed = documents.refine(spark.createDataFrame([("{}",)], "data string"))
    assert len(typed.schema.fields) == 19
    assert leaf_count(typed.schema) == 70


DETAIL_CASES = [
    # (req_key, status, body, outcome)
    ("a", 200, '{"a": null}', "ok"),
    ("a", 200, "{}", "empty"), ("a", 200, "[]", "empty"), ("a", 200, "null", "empty"),
    ("a", 200, "false", "empty"), ("a", 200, "0", "empty"), ("a", 200, '""', "empty"),
    ("a", 200, "0.0", "empty"), ("a", 200, "-0", "empty"), ("a", 200, " {} ", "empty"),
    ("a", 200, "NaN", "ok"), ("a", 200, "[0]", "ok"), ("a", 200, "true", "ok"), ("a", 200, '"x"', "ok"),
    ("a", 200, '{"k":1,"k":2}', "ok"), ("a", 200, '{"k": NaN}', "ok"),
    ("a", 200, '{"k":1} junk', "bad_json"), ("a", 200, "<html>oops</html>", "bad_json"),
    ("a", 200, '{"k":', "bad_json"), ("a", 200, "{'k': 1}", "bad_json"), ("a", 200, None, "bad_json"),
    ("a", 404, "Not Found", "http_error"), ("a", 503, None, "http_error"),
    ("a", None, None, "network_error"),
    (None, 200, '{"id": 1}', "bad_request"), ("", 200, '{"id": 1}', "bad_request"),
]


def test_detail_outcomes(spark):
    df = spark.createDataFrame(
        [(i, k, s, b) for i, (k, s, b, _) in enumerate(DETAIL_CASES)],
        "response_id bigint, req_key string, status int, body string")
    got = {r["response_id"]: r["outcome"] for r in with_detail_outcome(df).collect()}
    assert [got[i] for i in range(len(DETAIL_CASES))] == [c[3] for c in DETAIL_CASES]


def test_page_outcomes_and_elements(spark):
    bodies = [
        '{"results": [{"name": "a", "url": "u"}, {"name": 3}, null, 7, "s", {"id": 1}]}',
        '{"results": null}', '{"count": 1}', '[{"name": "a"}]', '{"results": []} tail',
        '{"results": [], "results": [{"name": "b"}]}',
    ]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)],
                               "response_id bigint, status int, body string")
    got = {r["response_id"]: r["outcome"] for r in with_page_outcome(df).collect()}
    assert got == {0: "ok", 1: "no_results", 2: "no_results", 3: "no_results", 4: "bad_json", 5: "ok"}
    first = content(bodies[0])["elements"]
    assert [e["kind"] for e in first] == ["object", "object", "null", "integer", "string", "object"]
    assert [e["name"] for e in first] == ["a", None, None, None, None, None]
    assert [json.loads(e["text"]) for e in first] == json.loads(bodies[0])["results"]
    assert [e["name"] for e in content(bodies[5])["elements"]] == ["b"]


def test_describe_members_last_wins():
    facts = describe('{"id": 1, "Name": "x", "id": "2"}')
    assert facts["valid"] and facts["kind"] == "object"
    assert {m["name"]: m["kind"] for m in facts["members"]} == {"id": "string", "Name": "string"}


@pytest.mark.parametrize("start,stop,size,want", [
    (0, 200, 60, [0, 60, 120, 180]), (5, 5, 10, [5]), (10, 5, 3, []), (0, 0, 0, []),
])
def test_page_plan(spark, start, stop, size, want):
    runs = spark.createDataFrame(
        [(1, "listing", size, start, stop), (2, "details", size, start, stop), (3, "listing", size, None, stop)],
        "run_id bigint, job string, page_size int, start_offset int, max_offset int")
    got = sorted(r["req_offset"] for r in pages.page_plan(runs).collect())
    assert got == want


def test_pack_then_parse_round_trip(spark):
    # Made-up listing rows: accents, CJK, a null url, quotes and a backslash.
    rows = [("mossé", "u/1"), ("竜", None), (None, "u/3"), ('q"uote\\', "u/4")]
    df = spark.createDataFrame(rows, "name string, url string")
    packed = payload.pack_payload(df)
    texts = [r["data"] for r in packed.collect()]
    assert all("\\u" not in t for t in texts)
    assert all(set(json.loads(t)) == {"name", "url"} for t in texts)
    back = payload.expand_struct(payload.parse_payload(packed, "name string, url string"), "parsed")
    assert sorted(back.collect(), key=str) == sorted([tuple(r) for r in rows], key=str)


def test_records_to_table_infers_columns_from_the_records(spark):
    # Made-up records with mixed member kinds, a missing member and exotic names.
    texts = ['{"b": 1, "a": "x", "n": 5}', '{"b": 2, "a": 3, "z": [1, {"k": true}]}',
             '{"b": null, "A": 1.5, "n": 7}', '{"c": {"x": 1}}']
    df = spark.createDataFrame([(t,) for t in texts], "record string")
    table = payload.records_to_table(df)
    assert table.columns == ["A", "a", "b", "c", "n", "z"]
    types = dict(table.dtypes)
    assert (types["b"], types["n"], types["a"], types["A"], types["c"]) == ("bigint", "bigint", "string", "string", "string")
    rows = sorted((tuple(r) for r in table.collect()), key=str)
    assert (None, "3", 2, None, None, '[1,{"k":true}]') in rows
    assert ("1.5", None, None, None, 7, None) in rows
    assert (None, None, None, '{"x":1}', None, None) in rows
    assert len(rows) == 4


def test_catalogue_refresh_keeps_any_listed_string_name(spark, scratch):
    from lakefeed.plans import jobs
    from lakefeed.functions.schemas import DETAIL_RESPONSES_DDL, PAGE_RESPONSES_DDL
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    # A made-up listing holding an empty name, and made-up answers for it and for "a".
    page = json.dumps({"results": [{"name": "", "url": "u/0"}, {"name": "a"}, {"name": "b"}, {"name": 5}]})
    pages_df = spark.createDataFrame(
        [(1, 1, 0, 3, "l", 1, 200, page, None, t, 5)], PAGE_RESPONSES_DDL)
    details_df = spark.createDataFrame([
        (10, 2, "", "l", 1, 200, '{"results": []}', None, t, 5),
        (11, 2, "a", "u/a", 1, 200, '{"id": 1, "moves": [{}, null]}', None, t, 5),
        (12, 2, "b", "u/b", 1, 200, '{"id": 2}', None, t, 5),
        (13, 2, "b", "u/b", 2, 200, "{}", None, t + dt.timedelta(seconds=1), 5),
    ], DETAIL_RESPONSES_DDL)
    got = sorted(tuple(r) for r in jobs.catalogue_refresh(pages_df, details_df, f"{scratch}/refresh").table.collect())
    assert got == [("", None, None), ("a", 1, 2)]


def test_next_link_walk_stops_at_cycles_gaps_and_bad_links(spark):
    from lakefeed.functions.schemas import HARVEST_RUNS_DDL, PAGE_RESPONSES_DDL
    import datetime as dt

    base = "https://catalog.example.test/api/v2/creature/"
    t = dt.datetime(2026, 3, 1)

    def body(n, next_url):
        # Made-up listing pages: n records and a next link.
        return json.dumps({"next": next_url, "results": [{"name": f"x{i}"} for i in range(n)]})

    pages_rows = [
        # run 1: 0 -> 10 -> 20 -> back to 10 (a cycle): walk 0, 10, 20
        (1, 1, 0, 10, "u", 1, 200, body(3, f"{base}?offset=10&limit=10"), None, t, 1),
        (2, 1, 10, 10, "u", 1, 200, body(2, f"{base}?offset=20&limit=10"), None, t, 1),
        (3, 1, 20, 10, "u", 1, 200, body(1, f"{base}?limit=10&offset=10"), None, t, 1),
        # run 2: 0 -> 5 (missing page): walk 0
        (4, 2, 0, 5, "u", 1, 200, body(5, f"{base}?offset=5&limit=5"), None, t, 1),
        # run 3: next is a number: walk 0
        (5, 3, 0, 4, "u", 1, 200, json.dumps({"next": 7, "results": []}), None, t, 1),
        # run 4: 0 -> (4, 8) limit changes -> null next; the retried page 4 wins by attempt
        (6, 4, 0, 4, "u", 1, 200, body(4, f"{base}?offset=4&limit=8"), None, t, 1),
        (7, 4, 4, 8, "u", 1, 500, "oops", "HTTPError", t, 1),
        (8, 4, 4, 8, "u", 2, 200, body(8, None), None, t, 1),
        # run 5: its first page failed: no walk
        (9, 5, 0, 3, "u", 1, 503, None, "HTTPError", t, 1),
    ]
    runs_rows = [(r, "listing", t, None, "succeeded", size, 0, 100, 1, None, None)
                 for r, size in ((1, 10), (2, 5), (3, 4), (4, 4), (5, 3))]
    runs_rows.append((6, "details", t, None, "succeeded", None, None, None, 1, None, None))
    pages_df = spark.createDataFrame(pages_rows, PAGE_RESPONSES_DDL)
    runs_df = spark.createDataFrame(runs_rows, HARVEST_RUNS_DDL)
    got = sorted(tuple(r) for r in pages.follow_next_links(runs_df, pages_df).collect())
    assert got == [(1, 0, 0, 3), (1, 1, 10, 2), (1, 2, 20, 1), (2, 0, 0, 5), (3, 0, 0, 0),
                   (4, 0, 0, 4), (4, 1, 4, 8)]


def test_a_batch_of_bodies_is_not_held_as_strings():
    bodies = pa.array([f'{{"id": {i}, "name": "{"x" * 1_000_000}"}}' for i in range(40)])
    tracemalloc.start()
    try:
        facts = _facts_udf.func(bodies)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(facts) == 40 and all(facts.field("valid").to_pylist())
    assert peak < 10_000_000
