"""Properties: round trips, independence from partitioning, and one request per distinct key.

Generated and built rows here are made up for the test.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from lakefeed.functions.jsonfacts import describe
from lakefeed.operators import keys, payload, responses
from lakefeed.plans import catalog
from lakefeed.sources import http
from lakefeed.sources.landed import read_landed

from compare import rows_of_spark

cloudpickle.register_pickle_by_value(sys.modules[__name__])

texts = st.one_of(st.none(), st.text(max_size=12))
ints = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
rows = st.lists(st.tuples(texts, ints, st.one_of(st.none(), st.booleans()),
                          st.one_of(st.none(), st.lists(st.one_of(st.none(), ints), max_size=3))),
                min_size=1, max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_pack_then_parse_returns_the_rows(spark, generated):
    schema = "s string, i int, b boolean, xs array<int>"
    df = spark.createDataFrame(generated, schema)
    back = payload.expand_struct(payload.parse_payload(payload.pack_payload(df), schema), "parsed")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(generated, key=repr)


@settings(max_examples=60, deadline=None)
@given(st.recursive(st.none() | st.booleans() | st.integers() | st.text(max_size=5),
                    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
                    max_leaves=8))
def test_facts_agree_with_a_decoder(value):
    text = json.dumps(value)
    facts = describe(text)
    assert facts["valid"] and facts["falsy"] == (not value)
    assert describe(text + " x")["valid"] is False
    if isinstance(value, dict):
        assert [m["name"] for m in facts["members"]] == list(value)


def test_results_do_not_depend_on_partitioning(spark, folder):
    details = read_landed(spark, folder, "detail_responses")
    listing = read_landed(spark, folder, "listing_snapshot")
    for parts in (1, 7):
        spread = details.repartition(parts)
        assert rows_of_spark(responses.settled_outcomes(spread)) == rows_of_spark(responses.settled_outcomes(details))
        assert rows_of_spark(keys.keyed_fetch(listing.repartition(parts), spread)) == \
            rows_of_spark(keys.keyed_fetch(listing, details))


def test_rerun_gives_the_same_table(spark, folder):
    first = rows_of_spark(catalog.ingest_details(spark, folder))
    assert rows_of_spark(catalog.ingest_details(spark, folder)) == first


@dataclass(frozen=True)
class CountingTransport:
    """Answers every URL with a small document and counts the calls in an accumulator."""

    calls: object

    def open(self):
        def get(url):
            self.calls.add(1)
            return 200, json.dumps({"id": 1, "name": url.rsplit("/", 1)[-1]}), None
        return get


def test_one_request_per_distinct_key(spark):
    calls = spark.sparkContext.accumulator(0)
    names = [("a",), ("a",), ("b",), ("c",), ("c",), ("c",), (None,), ("",)]
    listing = spark.createDataFrame(names, "name string")
    endpoint = http.Endpoint("https://catalog.example.test/api/v2/creature/", CountingTransport(calls),
                             parallelism=3, max_attempts=2, backoff_s=0.0)
    landed = http.harvest_details(listing, endpoint, run_id=1).collect()
    assert calls.value == 3 == len(landed)
