"""Listing queries against brute-force models over the same landed tables."""

from __future__ import annotations

import json
from collections import defaultdict
from urllib.parse import parse_qs, urlsplit

from lakefeed.plans import catalog

import model
from compare import diff, rows_of, rows_of_spark, utc


def usable(folder):
    return [(r, res) for r in model.distinct_by_id(model.read(folder, "page_responses"))
            if (res := model.page_results(r)) is not None]


def str_member(e, f):
    v = e.get(f)
    return v if isinstance(v, str) else None


def object_records(rows_with_results, keep):
    return [(*keep(r), i, str_member(e, "name"), str_member(e, "url"))
            for r, res in rows_with_results for i, e in enumerate(res) if isinstance(e, dict)]


def pick(rows_with_results, group, order):
    best = {}
    for r, res in rows_with_results:
        k = group(r)
        if k not in best or order(r) > order(best[k][0]):
            best[k] = (r, res)
    return list(best.values())


def FINAL(r):
    return (r["attempt"], r["received_at"], r["response_id"])


def LATEST(r):
    return (r["received_at"], r["response_id"])


def test_unwrap_pages(spark, folder):
    want = [(r["response_id"], r["req_offset"], i, e) for r, res in usable(folder) for i, e in enumerate(res)]
    got = [(a, b, c, json.loads(d)) for a, b, c, d in catalog.unwrap_pages(spark, folder).collect()]
    assert rows_of(got) == rows_of(want)


def test_paged_scan(spark, folder):
    chosen = pick(usable(folder), lambda r: (r["req_offset"], r["req_limit"]), LATEST)
    want = rows_of(object_records(chosen, lambda r: (r["req_offset"], r["req_limit"])))
    got = rows_of_spark(catalog.paged_scan(spark, folder))
    assert got == want, diff(got, want)


def test_ingest_listing(spark, folder):
    chosen = pick(usable(folder), lambda r: (r["run_id"], r["req_offset"]), FINAL)
    want = rows_of(object_records(chosen, lambda r: (r["run_id"], r["req_offset"])))
    got = rows_of_spark(catalog.ingest_listing(spark, folder))
    assert got == want, diff(got, want)


def test_records_to_table(spark, folder):
    records = [e for _, res in usable(folder) for e in res if isinstance(e, dict)]
    names = sorted({k for e in records for k in e}, key=lambda n: n.encode())
    def typed(v, ints):
        if v is None:
            return None
        if ints:
            return v
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    ints = {n: all(isinstance(e.get(n), int) and not isinstance(e.get(n), bool)
                   for e in records if e.get(n) is not None) for n in names}
    want = rows_of([tuple(typed(e.get(n), ints[n]) for n in names) for e in records])
    df = catalog.records_to_table(spark, folder)
    assert df.columns == names
    got = rows_of_spark(df)
    assert got == want, diff(got, want)


def test_listing_overlaps(spark, folder):
    chosen = pick(usable(folder), lambda r: (r["run_id"], r["req_offset"]), FINAL)
    offsets = defaultdict(set)
    for r, res in chosen:
        for e in res:
            if isinstance(e, dict) and isinstance(e.get("name"), str):
                offsets[(r["run_id"], e["name"])].add(r["req_offset"])
    want = rows_of([(run, n, len(o), min(o)) for (run, n), o in offsets.items() if len(o) >= 2])
    got = rows_of_spark(catalog.listing_overlaps(spark, folder))
    assert got == want, diff(got, want)


def new_names(folder):
    return [(r, i, e) for r, res in usable(folder) for i, e in enumerate(res)
            if isinstance(e, dict) and isinstance(e.get("name"), str) and e["name"] != ""]


def test_listing_changes(spark, folder):
    old = {r["name"] for r in model.read(folder, "listing_snapshot") if r["name"]}
    new = {e["name"] for _, _, e in new_names(folder)}
    want = rows_of([(n, "added") for n in new - old] + [(n, "removed") for n in old - new])
    got = rows_of_spark(catalog.listing_changes(spark, folder))
    assert got == want, diff(got, want)


def test_merge_listing(spark, folder):
    old = defaultdict(set)
    for r in model.read(folder, "listing_snapshot"):
        if r["name"]:
            old[r["name"]].add(r["url"])
    best = {}
    for r, i, e in new_names(folder):
        key = (r["received_at"], r["response_id"], -i)
        if e["name"] not in best or key > best[e["name"]][0]:
            best[e["name"]] = (key, str_member(e, "url"), utc(r["received_at"]))
    got = {r["name"]: r for r in catalog.merge_listing(spark, folder).collect()}
    assert set(got) == set(old) | set(best)
    for name, row in got.items():
        assert row["in_old"] == (name in old)
        if name in best:
            assert (row["url"], row["last_listed_at"]) == best[name][1:]
        else:
            assert row["last_listed_at"] is None and row["url"] in old[name]


def test_parse_payload(spark, folder):
    def typed(body):
        if body is None or body == "":
            return None
        try:
            v = json.loads(body)
        except ValueError:
            v = None
        spec = ("struct", {"count": "bigint", "next": "string", "previous": "string",
                           "results": ("array", ("struct", {"name": "string", "url": "string"}))})
        if not isinstance(v, dict):
            return {f: None for f in spec[1]}
        out = {}
        for f, t in spec[1].items():
            x = v.get(f)
            if t == "bigint":
                out[f] = x if isinstance(x, int) and not isinstance(x, bool) and -2**63 <= x < 2**63 else None
            else:
                out[f] = model.type_value(x, t)
        return out
    rows = model.distinct_by_id(model.read(folder, "page_responses"))
    want = rows_of([(r["response_id"], typed(r["body"])) for r in rows])
    got = rows_of_spark(catalog.parse_payload(spark, folder))
    assert got == want, diff(got, want)


def test_follow_next_links(spark, folder):
    chosen = pick(usable(folder), lambda r: (r["run_id"], r["req_offset"], r["req_limit"]), FINAL)
    pages = {(r["run_id"], r["req_offset"], r["req_limit"]): (r, res) for r, res in chosen}
    want = []
    for run in model.read(folder, "harvest_runs"):
        if run["job"] != "listing" or run["start_offset"] is None or run["page_size"] is None:
            continue
        at, hop, seen = (run["start_offset"], run["page_size"]), 0, set()
        while (run["run_id"], *at) in pages and at[0] not in seen:
            r, res = pages[(run["run_id"], *at)]
            want.append((run["run_id"], hop, at[0], len(res)))
            seen.add(at[0])
            nxt = json.loads(r["body"]).get("next")
            if not isinstance(nxt, str):
                break
            q = parse_qs(urlsplit(nxt).query)
            try:
                at, hop = (int(q["offset"][0]), int(q["limit"][0])), hop + 1
            except (KeyError, ValueError):
                break
    got = rows_of_spark(catalog.follow_next_links(spark, folder))
    assert got == rows_of(want), diff(got, rows_of(want))


def test_request_url(spark, folder):
    from urllib.parse import quote
    base = "https://catalog.example.test/api/v2/creature/"
    want = rows_of([(r["name"], base + quote(r["name"], safe="") if r["name"] else None)
                    for r in model.read(folder, "listing_snapshot")])
    got = rows_of_spark(catalog.request_url(spark, folder))
    assert got == want, diff(got, want)


def test_pack_payload(spark, folder):
    rows = model.read(folder, "listing_snapshot")
    got = [r["data"] for r in catalog.pack_payload(spark, folder).collect()]
    assert rows_of([tuple(sorted(json.loads(d).items())) for d in got]) == \
        rows_of([tuple(sorted(r.items())) for r in rows])
    for d in got:
        assert "\\u" not in d
