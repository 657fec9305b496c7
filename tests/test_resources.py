"""Linked resources and document versions, against brute-force models that share no code with the library."""

from __future__ import annotations

import math
from collections import defaultdict

import model
import pytest
from compare import diff, rows_of, rows_of_spark, utc

from lakefeed.functions.schemas import RESOURCE_RESPONSES_DDL
from lakefeed.operators import resources
from lakefeed.plans import catalog
from lakefeed.sources.landed import read_landed


def latest_objects(folder, wanted=lambda url, value: True, key=lambda url, value: url):
    """The latest JSON object received for each key."""
    best = {}
    for r in model.read(folder, "resource_responses"):
        valid, value = model.decode(r["body"]) if r["status"] is not None and r["status"] < 400 else (False, None)
        if valid and isinstance(value, dict) and r["request_url"] and wanted(r["request_url"], value):
            k, at = key(r["request_url"], value), (r["received_at"], r["response_id"])
            if k not in best or at > best[k][0]:
                best[k] = at, value
    return {k: v for k, (_, v) in best.items()}


def creatures(folder):
    moves, types = defaultdict(set), defaultdict(set)
    for r in model.read(folder, "raw_documents"):
        doc = model.type_document(r["data"])
        if doc["id"] is not None:
            moves[doc["id"]] |= {m["move"]["url"] for m in doc["moves"] or [] if m and m["move"]} - {None}
            types[doc["id"]] |= {t["type"]["name"] for t in doc["types"] or [] if t and t["type"]} - {None}
    return moves, types


def name_of(value):
    return value["name"] if isinstance(value, dict) and isinstance(value.get("name"), str) else None


def test_learnset_facts(spark, folder):
    documents = latest_objects(folder)
    moves, types = creatures(folder)
    want = []
    for i, urls in moves.items():
        for url in urls:
            doc = documents.get(url, {})
            kind = name_of(doc.get("type"))
            want.append((i, url, model.type_value(doc.get("power"), "int"), kind, name_of(doc.get("damage_class")),
                         None if kind is None else kind in types[i]))
    got = rows_of_spark(catalog.learnset_facts(spark, folder))
    assert got == rows_of(want) and got, diff(got, rows_of(want))


def test_type_matchups(spark, folder):
    documents = latest_objects(folder, lambda url, v: "/api/v2/type/" in url and name_of(v) is not None, lambda url, v: v["name"])

    def factor(defending, attacking):
        relations, product = documents[defending].get("damage_relations") or {}, 1.0
        for member, times in (("double_damage_from", 2), ("half_damage_from", 0.5), ("no_damage_from", 0)):
            product *= times if attacking in [name_of(x) for x in relations.get(member) or []] else 1
        return product

    want = [(i, a, math.prod(factor(t, a) for t in own) if own <= documents.keys() else None)
            for i, own in creatures(folder)[1].items() if own for a in documents]
    got = rows_of_spark(catalog.type_matchups(spark, folder))
    assert got == rows_of(want) and got, diff(got, rows_of(want))


def test_evolution_stages(spark, folder):
    want = []

    def walk(url, node, path, stage, before):
        at, species = len(want), name_of(node.get("species"))
        want.append(None)
        later = node.get("evolves_to")
        for i, e in enumerate(later if isinstance(later, list) else []):
            if isinstance(e, dict):
                walk(url, e, f"{path}/{i}", stage + 1, species)
        want[at] = (url, path, stage, species, before, len(want) - at - 1)

    for url, doc in latest_objects(folder, lambda url, v: "/api/v2/evolution-chain/" in url and isinstance(v.get("chain"), dict)).items():
        walk(url, doc["chain"], "", 0, None)
    got = rows_of_spark(catalog.evolution_stages(spark, folder))
    assert got == rows_of(want) and got, diff(got, rows_of(want))


def test_creature_dimension(spark, folder):
    documents, current, want = latest_objects(folder), {}, []
    for r in model.distinct_by_id(model.read(folder, "detail_responses")):
        doc = model.decode(r["body"])[1] if model.body_ok(r) else None
        i = model.type_value(doc.get("id"), "int") if isinstance(doc, dict) else None
        if i is not None and (i not in current or (r["received_at"], r["response_id"]) > current[i][0]):
            current[i] = (r["received_at"], r["response_id"]), doc

    def at(link):
        url = link.get("url") if isinstance(link, dict) else None
        return documents.get(url, {}) if isinstance(url, str) else {}

    for i, (_, doc) in current.items():
        species = at(doc.get("species"))
        legendary = species.get("is_legendary")
        want.append((i, name_of(doc), name_of(species), model.type_value(species.get("capture_rate"), "int"),
                     legendary if isinstance(legendary, bool) else None, name_of(species.get("habitat")),
                     name_of(species.get("evolves_from_species")), name_of(species.get("generation")),
                     name_of(at(species.get("generation")).get("main_region"))))
    got = rows_of_spark(catalog.creature_dimension(spark, folder))
    assert got == rows_of(want) and any(row[-1] for row in want), diff(got, rows_of(want))


def test_creatures_without_linked_documents_stay(spark, folder):
    details = read_landed(spark, folder, "detail_responses")
    found = resources.creature_dimension(details, spark.createDataFrame([], RESOURCE_RESPONSES_DDL))
    assert found.count() == found.where("species_name is null and main_region is null").count() > 0


def test_document_history(spark, folder):
    served = defaultdict(list)
    for r in model.distinct_by_id(model.read(folder, "detail_responses")):
        if model.body_ok(r) and isinstance(model.decode(r["body"])[1], dict):
            doc = model.type_document(r["body"])
            if doc["id"] is not None:
                served[doc["id"]].append((utc(r["received_at"]), r["response_id"], repr(doc)))
    want = []
    for i, rows in served.items():
        versions = []
        for at, response, doc in sorted(rows):
            if versions and versions[-1][2] == doc:
                versions[-1][3] += 1
            else:
                versions.append([at, response, doc, 1])
        ends = [v[0] for v in versions[1:]] + [None]
        want += [(i, n, v[0], end, v[1], v[3]) for n, (v, end) in enumerate(zip(versions, ends), 1)]
    got = rows_of_spark(catalog.document_history(spark, folder))
    assert got == rows_of(want) and got, diff(got, rows_of(want))


@pytest.mark.parametrize("query", [resources.evolution_stages])
def test_no_responses_give_no_rows(spark, query):
    assert query(spark.createDataFrame([], RESOURCE_RESPONSES_DDL)).isEmpty()


def test_crawl_follows_links_beyond_the_first_level(spark, folder):
    found = catalog.crawl_linked_resources(spark, folder).collect()
    assert len({r["url"] for r in found}) == len(found)
    assert {r["level"] for r in found if r["outcome"] == "ok"} > {0, 1}


def test_evolution_chains_of_any_depth(spark):
    depth = 6_000
    node = '{"species":{"name":"s%d"},"evolves_to":['
    body = '{"chain":' + "".join(node % i for i in range(depth)) + "]}" * depth + "}"
    answer = spark.createDataFrame([("https://x.test/api/v2/evolution-chain/1/", 1, 200, body)], "request_url string, response_id long, status int, body string")
    stages = resources.evolution_stages(answer.selectExpr("*", "timestamp'2026-01-01' received_at"))
    assert stages.agg({"stage": "max", "*": "count"}).first()["count(1)"] == depth
