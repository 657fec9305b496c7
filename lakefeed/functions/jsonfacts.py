"""What a landed body is, as JSON: valid or not, its kind, whether it is falsy, its top-level members.

Spark's JVM JSON readers cannot state this. ``from_json`` ignores text after the first value and
``try_parse_json`` rejects ``NaN`` and, by default, repeated keys. The catalogue's rule is the one of a
standard decoder: surrounding white space, repeated keys (the last wins) and ``NaN`` are allowed,
trailing text is not. So the check is a small Arrow UDF around Python's ``json``: it
runs map-side, before any shuffle, and returns only small facts; the bodies never leave the task.
Typed values are still read by ``from_json`` on the JVM.
"""

from __future__ import annotations

import json
import json.scanner
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

_MEMBERS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()), T.StructField("kind", T.StringType())]))

# What ``json_facts`` returns per body.
FACTS_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("kind", T.StringType()),
    T.StructField("falsy", T.BooleanType()),
    T.StructField("members", _MEMBERS),
    T.StructField("n_results", T.IntegerType()),
])

# What ``page_content`` returns per page body.
_ELEMENTS = T.ArrayType(T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("members", _MEMBERS),
]))
CONTENT_TYPE = T.StructType([T.StructField("elements", _ELEMENTS), T.StructField("next_url", T.StringType())])

# Executors need not have this package installed: the UDFs travel with their helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")


class _DeepDecoder(json.JSONDecoder):
    """Decodes documents nested too deeply for the usual decoder, in Python alone."""

    def __init__(self, **hooks):
        super().__init__(**hooks)
        self.parse_object, self.parse_array = json.decoder.JSONObject, json.decoder.JSONArray
        self.scan_once = json.scanner.py_make_scanner(self)


def _decode(text: str, **hooks) -> object:
    try:
        return json.loads(text, **hooks)
    except RecursionError:
        limit = sys.getrecursionlimit()
        sys.setrecursionlimit(max(limit, 4 * (text.count("[") + text.count("{")) + 1000))
        try:
            return _DeepDecoder(**hooks).decode(text)
        finally:
            sys.setrecursionlimit(limit)


def _loads(text: str) -> object:
    """The decoded value. Halves of a surrogate pair that stand alone, as a cut emoji leaves them,
    are no text in UTF-8 and become U+FFFD."""
    value = _decode(text)
    if _SURROGATE.search(text):
        value = json.loads(json.dumps(value, ensure_ascii=False).encode("utf-16", "surrogatepass").decode("utf-16", "replace"))
    return value


def decode_object(text: str | None) -> dict | None:
    """The decoded value when the text is a JSON object, else None."""
    try:
        value = _loads(text) if text else None
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def last_members(text: str | None) -> str | None:
    """The JSON text with only the last of each repeated member, or None when none repeats."""
    repeated = False

    def last(pairs: list[tuple[str, object]]) -> dict:
        nonlocal repeated
        value = dict(pairs)
        repeated |= len(value) < len(pairs)
        return value

    try:
        value = json.loads(text, object_pairs_hook=last) if text else None
    except (ValueError, RecursionError):
        return None
    return json.dumps(value) if repeated else None


def kind_of(value: object) -> str:
    """JSON kind of a decoded value: object, array, string, integer, float, boolean or null.
    Numbers are split into integers and floats, since an int column accepts only the first."""
    if value is None:
        return "null"
    if value is True or value is False:
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _members(value: dict) -> list[dict]:
    return [{"name": k, "kind": kind_of(v)} for k, v in value.items()]


def describe(text: str | None, members: bool = True) -> dict:
    """Facts about one body. ``valid`` is null for a null body. ``members`` (the top-level member
    kinds of an object) is left null when not asked for, which saves building it."""
    if text is None:
        return {"valid": None, "kind": None, "falsy": None, "members": None, "n_results": None}
    try:
        value = _loads(text)
    except (ValueError, RecursionError):
        return {"valid": False, "kind": None, "falsy": None, "members": None, "n_results": None}
    kind = kind_of(value)
    is_object = kind == "object"
    results = value.get("results") if is_object else None
    return {
        "valid": True,
        "kind": kind,
        # {}, [], null, false, 0, 0.0, -0 and "" are falsy; NaN is not.
        "falsy": not value,
        "members": _members(value) if is_object and members else None,
        "n_results": len(results) if isinstance(results, list) else None,
    }


def _text(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def content(text: str | None) -> dict | None:
    """The elements of a page's ``results`` array and its ``next`` link, or None when the body is not such a page."""
    if text is None:
        return None
    try:
        value = _loads(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    results = value.get("results")
    if not isinstance(results, list):
        return None
    out = []
    for i, e in enumerate(results):
        is_object = isinstance(e, dict)
        name = e.get("name") if is_object else None
        url = e.get("url") if is_object else None
        out.append({
            "position": i,
            "kind": kind_of(e),
            "text": _text(e),
            "name": name if isinstance(name, str) else None,
            "url": url if isinstance(url, str) else None,
            "members": _members(e) if is_object else None,
        })
    next_url = value.get("next")
    return {"elements": out, "next_url": next_url if isinstance(next_url, str) else None}


_MEMBERS_ARROW = pa.list_(pa.struct([("name", pa.string()), ("kind", pa.string())]))
_FACTS_ARROW = pa.struct([
    ("valid", pa.bool_()), ("kind", pa.string()), ("falsy", pa.bool_()),
    ("members", _MEMBERS_ARROW), ("n_results", pa.int32()),
])
_CONTENT_ARROW = pa.struct([("elements", pa.list_(pa.struct([
    ("position", pa.int32()), ("kind", pa.string()), ("text", pa.string()),
    ("name", pa.string()), ("url", pa.string()), ("members", _MEMBERS_ARROW),
]))), ("next_url", pa.string())])


def map_texts(texts: pa.Array, read: Callable[[str | None], object], kind: pa.DataType) -> pa.Array:
    """What ``read`` gives for each text.

    One text at a time is a Python string, and few results are Python objects: a batch holds up to 64 MB,
    which as strings take up to four times as much. Workers outlive their tasks, so what Arrow no longer
    uses is given back."""
    parts = [pa.array([read(text.as_py()) for text in texts.slice(i, 64)], kind) for i in range(0, len(texts), 64)]
    out = pa.concat_arrays(parts) if parts else pa.array([], kind)
    del parts
    pa.default_memory_pool().release_unused()
    return out


@arrow_udf(FACTS_TYPE)
def _facts_udf(bodies: pa.Array) -> pa.Array:
    return map_texts(bodies, describe, _FACTS_ARROW)


@arrow_udf(FACTS_TYPE)
def _outcome_facts_udf(bodies: pa.Array) -> pa.Array:
    return map_texts(bodies, lambda body: describe(body, members=False), _FACTS_ARROW)


@arrow_udf(CONTENT_TYPE)
def _content_udf(bodies: pa.Array) -> pa.Array:
    return map_texts(bodies, content, _CONTENT_ARROW)


@arrow_udf(T.StringType())
def _last_members_udf(texts: pa.Array) -> pa.Array:
    return map_texts(texts, last_members, pa.string())


def last_value_text(text: Column | str) -> Column:
    """The JSON text with only the last of each repeated member; other texts as they are.

    ``try_parse_json`` rejects repeated members, so only the few texts that it rejects are read in
    Python."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(_last_members_udf(F.when(F.try_parse_json(column).isNull(), column)), column)


def from_json_last(text: Column | str, schema: str | T.StructType) -> Column:
    """``from_json`` where the last of repeated members counts, whatever its kind.

    ``from_json`` alone keeps an earlier value when the last has the wrong kind."""
    return F.from_json(last_value_text(text), schema)


def json_facts(body: Column | str, members: bool = True) -> Column:
    """Struct of ``valid, kind, falsy, members, n_results`` for a JSON text column; with
    ``members=False`` the member kinds are not built (``members`` is null), for callers that
    only need the outcome."""
    column = F.col(body) if isinstance(body, str) else body
    return _facts_udf(column) if members else _outcome_facts_udf(column)


def page_content(body: Column | str) -> Column:
    """What a page body holds: ``elements``, the array ``results`` with each element's position, kind, JSON text, string
    name and url members, and member kinds; and ``next_url``. Null when the body is not an object holding such an array."""
    # Marked so that a filter on the result is not moved before it, which would decode each body again.
    return _content_udf.asNondeterministic()(F.col(body) if isinstance(body, str) else body)
