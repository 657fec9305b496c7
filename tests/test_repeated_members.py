"""Documents with repeated members, cut emoji and blank bodies. All bodies are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakefeed.functions.jsonfacts import from_json_last, json_facts, page_content
from lakefeed.operators import documents
from lakefeed.operators.payload import parse_payload
from lakefeed.streaming import details as streams


@pytest.mark.parametrize("text, want", [
    ('{"id":7,"id":"7"}', None), ('{"id":"7","id":7}', 7), ('{"id":7}', 7), ('{"id":7', None)])
def test_last_repeated_member_counts(spark, text, want):
    df = spark.createDataFrame([(text,)], "data string")
    assert df.select(from_json_last("data", "id int")["id"]).first()[0] == want
    assert documents.refine(df).first()["id"] == want


def test_last_repeated_member_counts_inside_arrays(spark):
    df = spark.createDataFrame([('{"types":[{"slot":1,"slot":"1"}]}',)], "data string")
    assert documents.refine(df).first()["types"][0]["slot"] is None


def test_cut_emoji_are_read(spark):
    df = spark.createDataFrame([('{"a\\ud83d":1,"results":[{"name":"x\\ud83d","url":"\\ud83d\\ude00"}]}',)], "body string")
    facts, page = df.select(json_facts("body"), page_content("body")).first()
    elements = page["elements"]
    assert facts["members"][0]["name"] == "a\ufffd"
    assert (elements[0]["name"], elements[0]["url"]) == ("x\ufffd", "\U0001f600")


def test_blank_payload_is_a_struct_of_nulls(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("x",)], "data string")
    parsed = [r["parsed"] for r in parse_payload(df, "id int").collect()]
    assert parsed[:2] == [None, None] and [p["id"] for p in parsed[2:]] == [None, None]


def test_streams_read_a_folder_of_parts(spark, folder, scratch):
    name = folder.rpartition("/")[2]
    whole = spark.read.parquet(f"{folder}/detail_responses.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/parts-{name}/detail_responses.parquet")
    counts = [streams.stream_outcome_counts(
        streams.read_detail_stream(spark, f"{at}/detail_responses.parque[t]"), f"{scratch}/{name}-{i}", f"{scratch}/{name}-{i}-log"
    ).agg(F.sum("n_responses")).first()[0] for i, at in enumerate((folder, f"{scratch}/parts-{name}"))]
    assert counts[0] == counts[1] == whole.select("response_id").distinct().count()
