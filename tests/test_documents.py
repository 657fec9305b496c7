"""Document queries against brute-force models over the same landed tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from lakefeed.plans import catalog

import model
from compare import diff, rows_of, rows_of_spark


def typed_raw(folder):
    return [model.type_document(r["data"]) for r in model.read(folder, "raw_documents")]


def children(doc, field):
    for i, e in enumerate(doc[field] or []):
        if e is not None:
            yield i, e


def link(x, f="name"):
    return None if x is None else x[f]


def expect_explode_abilities(docs):
    return [(d["id"], i, link(e["ability"]), link(e["ability"], "url"), e["slot"], e["is_hidden"])
            for d in docs for i, e in children(d, "abilities")]


def expect_explode_forms(docs):
    return [(d["id"], i, e["name"], e["url"]) for d in docs for i, e in children(d, "forms")]


def expect_explode_game_indices(docs):
    return [(d["id"], i, e["game_index"], link(e["version"])) for d in docs for i, e in children(d, "game_indices")]


def expect_explode_stats(docs):
    return [(d["id"], i, link(e["stat"]), e["base_stat"], e["effort"]) for d in docs for i, e in children(d, "stats")]


def expect_explode_types(docs):
    return [(d["id"], i, e["slot"], link(e["type"])) for d in docs for i, e in children(d, "types")]


def expect_explode_held_items(docs):
    return [(d["id"], i, link(e["item"]), j, link(v["version"]), v["rarity"])
            for d in docs for i, e in children(d, "held_items") for j, v in children(e, "version_details")]


def expect_explode_moves(docs):
    return [(d["id"], i, link(e["move"]), j, link(v["move_learn_method"]), link(v["version_group"]),
             v["level_learned_at"], v["order"])
            for d in docs for i, e in children(d, "moves") for j, v in children(e, "version_group_details")]


def expect_explode_past_types(docs):
    return [(d["id"], i, link(e["generation"]), j, t["slot"], link(t["type"]))
            for d in docs for i, e in children(d, "past_types") for j, t in children(e, "types")]


def expect_flatten_sprites(docs):
    out = []
    for d in docs:
        s = d["sprites"]
        if s is None:
            continue
        out += [(d["id"], f, s[f]) for f in model.SPRITE_TOP if s[f] is not None]
        other = s["other"] or {}
        for g in model.SPRITE_GROUPS:
            for f, u in (other.get(g) or {}).items():
                if u is not None:
                    out.append((d["id"], f"other.{g}.{f}", u))
    return out


def links_of(d):
    out = [link(d["species"], "url")]
    out += [e["url"] for _, e in children(d, "forms")]
    out += [link(e["ability"], "url") for _, e in children(d, "abilities")]
    out += [link(e["version"], "url") for _, e in children(d, "game_indices")]
    for _, e in children(d, "held_items"):
        out.append(link(e["item"], "url"))
        out += [link(v["version"], "url") for _, v in children(e, "version_details")]
    for _, e in children(d, "moves"):
        out.append(link(e["move"], "url"))
        for _, v in children(e, "version_group_details"):
            out += [link(v["move_learn_method"], "url"), link(v["version_group"], "url")]
    out += [link(e["stat"], "url") for _, e in children(d, "stats")]
    out += [link(e["type"], "url") for _, e in children(d, "types")]
    for _, e in children(d, "past_types"):
        out.append(link(e["generation"], "url"))
        out += [link(t["type"], "url") for _, t in children(e, "types")]
    return [u for u in out if u is not None]


def expect_linked_resource_urls(docs):
    counts = Counter(u for d in docs for u in links_of(d))
    def kind(u):
        m = "/api/v2/"
        return u[u.index(m) + len(m):].split("/", 1)[0] if m in u else None
    return [(u, kind(u), n) for u, n in counts.items()]


def expect_typed_null_profile(docs):
    return [(c, len(docs), sum(1 for d in docs if d[c] is None)) for c in model.CREATURE[1]]


def expect_move_popularity(docs):
    ids = defaultdict(set)
    for d in docs:
        if d["id"] is None:
            continue
        for _, m in children(d, "moves"):
            if link(m["move"]) is not None:
                ids[link(m["move"])].add(d["id"])
    return [(k, len(v)) for k, v in ids.items()]


def expect_ability_popularity(docs):
    have, hidden = defaultdict(set), defaultdict(set)
    for d in docs:
        if d["id"] is None:
            continue
        for _, a in children(d, "abilities"):
            n = link(a["ability"])
            if n is not None:
                have[n].add(d["id"])
                if a["is_hidden"] is True:
                    hidden[n].add(d["id"])
    return [(n, len(ids), len(hidden[n])) for n, ids in have.items()]


EXPLODES = {
    "explode_abilities": expect_explode_abilities,
    "explode_forms": expect_explode_forms,
    "explode_game_indices": expect_explode_game_indices,
    "explode_stats": expect_explode_stats,
    "explode_types": expect_explode_types,
    "explode_held_items": expect_explode_held_items,
    "explode_moves": expect_explode_moves,
    "explode_past_types": expect_explode_past_types,
    "flatten_sprites": expect_flatten_sprites,
    "linked_resource_urls": expect_linked_resource_urls,
    "typed_null_profile": expect_typed_null_profile,
    "move_popularity": expect_move_popularity,
    "ability_popularity": expect_ability_popularity,
}


@pytest.mark.parametrize("name", sorted(EXPLODES))
def test_typed_document_queries(spark, folder, name):
    got = rows_of_spark(getattr(catalog, name)(spark, folder))
    want = rows_of(EXPLODES[name](typed_raw(folder)))
    assert got == want, f"{name} at {folder}: {diff(got, want)}"


def distinct_typed(folder):
    texts = {r["data"] for r in model.read(folder, "raw_documents")}
    return [d for d in (model.type_document(t) for t in texts) if d["id"] is not None]


def test_creature_summary(spark, folder):
    want = []
    for d in distinct_typed(folder):
        def count(f):
            return None if d[f] is None else sum(1 for e in d[f] if e is not None)
        stats = [e["base_stat"] for _, e in children(d, "stats") if e["base_stat"] is not None]
        primary = next((link(t["type"]) for _, t in children(d, "types") if t["slot"] == 1), None)
        want.append((d["id"], d["name"], count("abilities"), count("moves"), count("types"),
                     sum(stats) if stats else None, primary))
    got = rows_of_spark(catalog.creature_summary(spark, folder))
    assert got == rows_of(want), diff(got, rows_of(want))


def test_type_stat_averages(spark, folder):
    acc = defaultdict(list)
    for d in distinct_typed(folder):
        types = {link(t["type"]) for _, t in children(d, "types")} - {None}
        for _, s in children(d, "stats"):
            if link(s["stat"]) is not None and s["base_stat"] is not None:
                for t in types:
                    acc[(t, link(s["stat"]))].append(s["base_stat"])
    want = rows_of([(t, s, len(v), sum(v) / len(v)) for (t, s), v in acc.items()])
    got = rows_of_spark(catalog.type_stat_averages(spark, folder))
    assert got == want, diff(got, want)
