"""Typed tables of linked resources, against a brute-force model and small documents made up for the tests."""

from __future__ import annotations

import uuid
from collections import defaultdict

import model
from compare import diff, rows_of, rows_of_spark

from lakefeed.functions.schemas import RESOURCE_RESPONSES_DDL
from lakefeed.operators.resource_tables import folder_name
from lakefeed.plans import catalog, jobs
from lakefeed.sources.landed import read_landed

MARK = "/api/v2/"


def column_type(values):
    found = {type(v) for v in values}
    if found and found <= {int, float}:
        return "bigint" if found == {int} and all(-2**63 <= v < 2**63 for v in values) else "double"
    names = {bool: "boolean", dict: "struct", list: "array"}
    return names.get(*found, "string") if len(found) == 1 else "string"


def expected_columns(folder):
    latest = {}
    for r in model.read(folder, "resource_responses"):
        valid, value = model.decode(r["body"]) if r["status"] is not None and r["status"] < 400 else (False, None)
        if valid and isinstance(value, dict) and value and MARK in (r["request_url"] or ""):
            at = (r["received_at"], r["response_id"])
            if r["request_url"] not in latest or at > latest[r["request_url"]][0]:
                latest[r["request_url"]] = at, value
    kinds = defaultdict(list)
    for url, (_, value) in latest.items():
        kinds[url.split(MARK, 1)[1].split("/")[0]].append(value)
    for kind, docs in kinds.items():
        for name in {n for d in docs for n in d}:
            values = [d[name] for d in docs if d.get(name) is not None]
            yield kind, name, column_type(values), len(docs), len(values)


def test_columns_of_all_kinds(spark, folder):
    got, want = rows_of_spark(catalog.refine_resources(spark, folder)), rows_of(expected_columns(folder))
    assert got == want and got, diff(got, want)


def test_each_resource_has_one_row_with_nested_values(spark, folder, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    columns = jobs.refine_resources(read_landed(spark, folder, "resource_responses"), root).table
    for kind, n in {(r["kind"], r["n_rows"]) for r in columns.collect()}:
        assert spark.read.parquet(f"{root}/tables/{folder_name(kind)}").count() == n
    moves = spark.read.parquet(f"{root}/tables/{folder_name('move')}")
    assert moves.where("type.name is not null").count() > 0


def published(spark, scratch, bodies, kind="thing"):
    """The table of one kind whose documents are the given texts."""
    rows = [(i, f"https://x.test/api/v2/{kind}/{i}/", 200, body) for i, body in enumerate(bodies)]
    answers = spark.createDataFrame(rows, "response_id long, request_url string, status int, body string")
    root = f"{scratch}/{uuid.uuid4().hex}"
    columns = jobs.refine_resources(answers.selectExpr("*", "timestamp'2026-01-01' received_at"), root).table
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{root}/tables/{folder_name(kind)}").collect()]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    return {r["column_name"]: r["column_type"] for r in columns.collect()}, rows


def test_types_at_every_depth(spark, scratch):
    columns, rows = published(spark, scratch, [
        '{"a": {"b": [{"c": 1}, {"c": 2.5, "d": null}]}, "mixed": {"x": [1]}, "Name": "upper", "name": "lower"}',
        ' {"a": {"b": []}, "mixed": "text", "big": 9223372036854775808, "none": {}, "n": 1, "n": 2, "a.b": true} '])
    assert columns == {"a": "struct", "mixed": "string", "Name": "string", "name": "string", "big": "double",
                       "none": "struct", "n": "bigint", "a.b": "boolean"}
    first, second = sorted(rows, key=lambda r: r["mixed"] == "text")
    assert first["a"] == {"b": [{"c": 1.0, "d": None}, {"c": 2.5, "d": None}]}
    assert (first["mixed"], first["Name"], first["name"]) == ('{"x":[1]}', "upper", "lower")
    assert (second["a"], second["big"], second["none"], second["n"], second["a.b"]) == ({"b": []}, 2.0**63, "{}", 2, True)


def test_very_deep_values_are_kept_as_text(spark, scratch):
    deep = '{"next":' * 6_000 + "1" + "}" * 6_000
    columns, (row,) = published(spark, scratch, [deep])
    assert columns == {"next": "struct"}
    levels = 0
    while isinstance(row, dict):
        row, levels = row["next"], levels + 1
    assert levels + row.count("next") == 6_000


def test_kinds_with_odd_names(spark, scratch):
    for kind in ("", "..", "a b*?", "_x"):
        assert published(spark, scratch, ['{"id": 1}'], kind) == ({"id": "bigint"}, [{"id": 1}])


def test_no_documents_give_no_tables(spark, scratch):
    nothing = spark.createDataFrame([], RESOURCE_RESPONSES_DDL)
    assert jobs.refine_resources(nothing, f"{scratch}/{uuid.uuid4().hex}").table.isEmpty()
