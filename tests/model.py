"""Brute-force models of the queries, in plain Python over decoded rows.

They restate the typing and selection rules directly (exact member names, a wrong JSON kind gives
null, the last of repeated members wins) and share no code with the library, so agreement checks
both Spark's typing and the operators.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

LINK = ("struct", {"name": "string", "url": "string"})
FRONT = ("struct", {f: "string" for f in ("front_default", "front_shiny", "front_female", "front_shiny_female")})
SPRITE_TOP = ("front_default", "front_shiny", "front_female", "front_shiny_female",
              "back_default", "back_shiny", "back_female", "back_shiny_female")
SPRITE_GROUPS = ("dream_world", "home", "official-artwork", "showdown")

CREATURE = ("struct", {
    "id": "int", "name": "string", "base_experience": "int", "height": "int", "weight": "int",
    "order": "int", "is_default": "boolean", "location_area_encounters": "string",
    "abilities": ("array", ("struct", {"is_hidden": "boolean", "slot": "int", "ability": LINK})),
    "forms": ("array", LINK),
    "game_indices": ("array", ("struct", {"game_index": "int", "version": LINK})),
    "held_items": ("array", ("struct", {"item": LINK, "version_details": (
        "array", ("struct", {"version": LINK, "rarity": "int"}))})),
    "moves": ("array", ("struct", {"move": LINK, "version_group_details": ("array", ("struct", {
        "move_learn_method": LINK, "version_group": LINK, "level_learned_at": "int", "order": "int"}))})),
    "stats": ("array", ("struct", {"stat": LINK, "effort": "int", "base_stat": "int"})),
    "types": ("array", ("struct", {"slot": "int", "type": LINK})),
    "past_types": ("array", ("struct", {"generation": LINK, "types": (
        "array", ("struct", {"slot": "int", "type": LINK}))})),
    "species": LINK,
    "sprites": ("struct", {**{f: "string" for f in SPRITE_TOP},
                           "other": ("struct", {g: FRONT for g in SPRITE_GROUPS})}),
    "cries": ("struct", {"latest": "string", "legacy": "string"}),
})


def type_value(v, t):
    """Type a decoded JSON value: a wrong kind gives null, and an array holding a non-null element
    that is not an object, where objects are declared, is null whole."""
    if v is None:
        return None
    if t == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
    if t == "boolean":
        return v if isinstance(v, bool) else None
    if t == "string":
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    kind, spec = t
    if kind == "struct":
        if not isinstance(v, dict):
            return None
        return {f: type_value(v.get(f), ft) for f, ft in spec.items()}
    if kind == "array":
        if not isinstance(v, list):
            return None
        out = []
        for e in v:
            if e is not None and isinstance(spec, tuple) and spec[0] == "struct" and not isinstance(e, dict):
                return None
            out.append(type_value(e, spec))
        return out
    raise ValueError(t)


def type_document(text):
    """A typed creature row (dict of 19 fields); all fields null when the text is not an object."""
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        v = None
    if not isinstance(v, dict):
        return {f: None for f in CREATURE[1]}
    return type_value(v, CREATURE)


def read(folder, table, columns=None):
    return pq.read_table(f"{folder}/{table}.parquet", columns=columns).to_pylist()


def decode(text):
    """(valid, value) by the catalogue's JSON rule."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def falsy(value):
    return not value if not (isinstance(value, float) and math.isnan(value)) else False


def detail_outcome(r):
    if r["req_key"] is None or r["req_key"] == "":
        return "bad_request"
    if r["status"] is None:
        return "network_error"
    if r["status"] >= 400:
        return "http_error"
    valid, value = decode(r["body"])
    if not valid:
        return "bad_json"
    if falsy(value):
        return "empty"
    return "ok"


def body_ok(r):
    """Whether a detail response carries a document, judged only by what was received."""
    if r["status"] is None or r["status"] >= 400:
        return False
    valid, value = decode(r["body"])
    return valid and not falsy(value)


def page_results(r):
    """The `results` list of a usable page response, else None."""
    if r["status"] is None or r["status"] >= 400:
        return None
    valid, value = decode(r["body"])
    if not valid or not isinstance(value, dict) or not isinstance(value.get("results"), list):
        return None
    return value["results"]


def distinct_by_id(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["response_id"], r)
    return list(seen.values())
