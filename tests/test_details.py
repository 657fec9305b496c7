"""Detail-document queries and estimates against brute-force models over the landed tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from lakefeed.functions.schemas import CREATURE_FIELDS
from lakefeed.plans import catalog

import model
from compare import diff, rows_of, rows_of_spark, utc

SCALARS = {"id": "int", "name": "string", "base_experience": "int", "height": "int", "weight": "int",
           "order": "int", "is_default": "boolean", "location_area_encounters": "string"}


def details(folder):
    return model.distinct_by_id(model.read(folder, "detail_responses"))


def ok_objects(folder):
    out = []
    for r in details(folder):
        if model.body_ok(r):
            value = model.decode(r["body"])[1]
            if isinstance(value, dict):
                out.append((r, value))
    return out


def int32(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31


def test_key_name_mismatches(spark, folder):
    want = rows_of([(r["response_id"], r["req_key"], v.get("name") if isinstance(v.get("name"), str) else None)
                    for r, v in ok_objects(folder)
                    if not (isinstance(v.get("name"), str) and v["name"] == r["req_key"])])
    got = rows_of_spark(catalog.key_name_mismatches(spark, folder))
    assert got == want, diff(got, want)


def latest_per_id(folder):
    best = {}
    for r, v in ok_objects(folder):
        if int32(v.get("id")):
            k = (r["received_at"], r["response_id"])
            if v["id"] not in best or k > best[v["id"]][0]:
                best[v["id"]] = (k, r, v)
    return best


def test_latest_document_per_id(spark, folder):
    want = rows_of([(i, r["response_id"], utc(r["received_at"]), r["req_key"],
                     v.get("name") if isinstance(v.get("name"), str) else None)
                    for i, (_, r, v) in latest_per_id(folder).items()])
    got = rows_of_spark(catalog.latest_document_per_id(spark, folder))
    assert got == want, diff(got, want)


def test_undeclared_fields(spark, folder):
    counts = Counter(k for _, v in ok_objects(folder) for k in v if k not in CREATURE_FIELDS)
    got = rows_of_spark(catalog.undeclared_fields(spark, folder))
    assert got == rows_of(counts.items()), diff(got, rows_of(counts.items()))


def test_lost_scalar_values(spark, folder):
    sent, lost = Counter(), Counter()
    for _, v in ok_objects(folder):
        for f, t in SCALARS.items():
            if v.get(f) is not None:
                sent[f] += 1
                if model.type_value(v[f], t) is None:
                    lost[f] += 1
    want = rows_of([(f, sent[f], lost[f]) for f in SCALARS])
    got = rows_of_spark(catalog.lost_scalar_values(spark, folder))
    assert got == want, diff(got, want)


def test_quarantine_raw_documents(spark, folder):
    want = []
    for r in model.read(folder, "raw_documents"):
        valid, v = model.decode(r["data"])
        reason = ("not_json" if not valid else "not_object" if not isinstance(v, dict)
                  else "bad_id" if not int32(v.get("id")) else None)
        if reason:
            want.append((r["data"], reason))
    got = rows_of_spark(catalog.quarantine_raw_documents(spark, folder))
    assert got == rows_of(want), diff(got, rows_of(want))


def test_catalogue_refresh(spark, folder):
    names = set()
    for r in model.distinct_by_id(model.read(folder, "page_responses")):
        for e in model.page_results(r) or []:
            if isinstance(e, dict) and isinstance(e.get("name"), str):
                names.add(e["name"])
    answers = {}
    for r in details(folder):
        k = (r["received_at"], r["response_id"])
        if r["req_key"] is not None and (r["req_key"] not in answers or k > answers[r["req_key"]][0]):
            answers[r["req_key"]] = (k, r)
    want = []
    for n in names:
        if n not in answers:
            continue
        r = answers[n][1]
        if r["status"] is None or r["status"] >= 400:
            continue
        valid, v = model.decode(r["body"])
        if not valid or not isinstance(v, dict) or v == {}:
            continue
        moves = v.get("moves")
        n_moves = (len(moves) if isinstance(moves, list)
                   and all(m is None or isinstance(m, dict) for m in moves) else None)
        want.append((n, v["id"] if int32(v.get("id")) else None, n_moves))
    got = rows_of_spark(catalog.catalogue_refresh(spark, folder))
    assert got == rows_of(want), diff(got, rows_of(want))


def test_document_changes(spark, folder):
    old = defaultdict(list)
    for r in model.read(folder, "raw_documents"):
        d = model.type_document(r["data"])
        if d["id"] is not None:
            old[d["id"]].append(d)
    new = {}
    for i, (_, r, _) in latest_per_id(folder).items():
        new[i] = model.type_document(r["body"])
    want = []
    for i in set(old) | set(new):
        if i not in old:
            want.append((i, "added"))
        elif i not in new:
            want.append((i, "removed"))
        else:
            want.append((i, "same" if any(o == new[i] for o in old[i]) else "changed"))
    got = rows_of_spark(catalog.document_changes(spark, folder))
    assert got == rows_of(want), diff(got, rows_of(want))


def test_approx_distinct_keys(spark, folder):
    keys = defaultdict(set)
    runs = set()
    for r in model.read(folder, "detail_responses"):
        runs.add(r["run_id"])
        if r["req_key"] is not None:
            keys[r["run_id"]].add(r["req_key"])
    got = {r["run_id"]: r["approx_keys"] for r in catalog.approx_distinct_keys(spark, folder).collect()}
    assert set(got) == runs
    for run in runs:
        exact = len(keys[run])
        assert abs(got[run] - exact) <= 0.05 * exact


def nearest_rank(values, q):
    values = sorted(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q * len(values):
            return v


def test_latency_quantiles(spark, folder):
    stages = {
        "listing": [r["elapsed_ms"] for r in model.distinct_by_id(model.read(folder, "page_responses"))],
        "details": [r["elapsed_ms"] for r in details(folder)],
    }
    got = {r["stage"]: r for r in catalog.latency_quantiles(spark, folder).collect()}
    assert set(got) == set(stages)
    for stage, values in stages.items():
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            exact = nearest_rank(values, q)
            assert abs(got[stage][name] - exact) <= 0.05 * exact, (stage, name)


def test_approx_hot_keys(spark, folder):
    rows = details(folder)
    counts = Counter(r["req_key"] for r in rows if r["req_key"] is not None)
    n = len(rows)
    got = {r["req_key"]: r["approx_requests"] for r in catalog.approx_hot_keys(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.05 * n} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.04 * n
        assert abs(est - counts[k]) <= 0.1 * counts[k]


def test_sampled_schema_inference(spark, folder):
    rows = catalog.sampled_schema_inference(spark, folder).collect()
    fields = {r["field"] for r in rows}
    assert fields <= {k for _, v in ok_objects(folder) for k in v}
    for r in rows:
        assert 0 < r["n_sampled"] <= r["n_documents_sampled"]
        assert r["inferred_type"]


def test_document_revisions(spark, folder):
    import json as _json
    per_id = defaultdict(lambda: {"n": 0, "revs": set(), "times": []})
    for r, v in ok_objects(folder):
        if int32(v.get("id")):
            d = per_id[v["id"]]
            d["n"] += 1
            d["revs"].add(_json.dumps(model.type_document(r["body"]), sort_keys=True))
            d["times"].append(utc(r["received_at"]))
    want = rows_of([(i, d["n"], len(d["revs"]), min(d["times"]), max(d["times"])) for i, d in per_id.items()])
    got = rows_of_spark(catalog.document_revisions(spark, folder))
    assert got == want, diff(got, want)


def test_run_throughput(spark, folder):
    want = []
    for table, stage in (("page_responses", "listing"), ("detail_responses", "details")):
        runs = defaultdict(list)
        for r in model.distinct_by_id(model.read(folder, table)):
            runs[r["run_id"]].append(r)
        for run, rows in runs.items():
            first = min(utc(r["received_at"]) for r in rows)
            last = max(utc(r["received_at"]) for r in rows)
            span = (last - first).total_seconds()
            want.append((run, stage, len(rows), len({r["request_url"] for r in rows}), first, last,
                         len(rows) / span if span > 0 else None,
                         sum(r["elapsed_ms"] for r in rows) / len(rows)))
    got = rows_of_spark(catalog.run_throughput(spark, folder))
    assert got == rows_of(want), diff(got, rows_of(want))


def test_crawl_over_landed_answers(spark, folder):
    from test_documents import links_of

    seeds = {u for r, _ in ok_objects(folder) for u in links_of(model.type_document(r["body"]))}
    landed = {}
    for r in [*details(folder), *model.read(folder, "resource_responses")]:
        k = (r["received_at"], r["response_id"])
        if r["request_url"] not in landed or k > landed[r["request_url"]][0]:
            landed[r["request_url"]] = (k, r)
    rows = catalog.crawl_linked_resources(spark, folder).collect()
    level0 = {r["url"]: r for r in rows if r["level"] == 0}
    assert set(level0) == seeds
    for url, r in level0.items():
        if url not in landed:
            assert r["outcome"] == "not_fetched" and r["status"] is None
        else:
            assert r["status"] == landed[url][1]["status"]
    assert len({(r["url"]) for r in rows}) == len(rows)
