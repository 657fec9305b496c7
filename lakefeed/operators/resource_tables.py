"""Typed tables for documents of unknown schema: one table per kind of linked resource.

Each body is decoded once, where it is read, and gives its *shape*: every path in it with the type found
there. Shapes are combined per kind and path on the executors, so only one row per column, nested ones
included, reaches the driver, which needs them to declare the tables. ``from_json`` then reads the values.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lakefeed.functions.jsonfacts import decode_object, from_json_last, kind_of, map_texts
from lakefeed.operators.documents import resource_kind
from lakefeed.operators.responses import LATEST, order_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values nested deeper than this stay JSON text, since Spark and Parquet handle each level by recursion.
MAX_DEPTH = 100

# A step of a path: "." and a member's name, or this for the elements of an array.
ELEMENT = "[]"

_TYPES = {"integer": "bigint", "float": "double", "object": "struct"}
_SCALARS = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}
_SHAPE = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("type", pa.string())]))
_DOCUMENT = pa.struct([("text", pa.string()), ("shape", _SHAPE)])
DOCUMENTS_DDL = "kind string, text string, shape array<struct<path: array<string>, type: string>>, folder string"


def _type_of(value: object) -> str:
    kind = kind_of(value)
    return "double" if kind == "integer" and not -2**63 <= value < 2**63 else _TYPES.get(kind, kind)


def _steps(value: object) -> list[tuple[str, object]]:
    """The members or elements directly inside a value, each with its step."""
    if isinstance(value, dict):
        return [(f".{name}", v) for name, v in value.items()]
    return [(ELEMENT, v) for v in value] if isinstance(value, list) else []


def shape_of(document: dict, max_depth: int = MAX_DEPTH) -> tuple[set[tuple[tuple[str, ...], str]], bool]:
    """Each distinct ``(path, type)`` in a document, and whether something lies deeper than ``max_depth``."""
    found, cut, waiting = set(), False, [((), document)]
    while waiting:
        path, value = waiting.pop()
        inside = _steps(value)
        if inside and len(path) == max_depth:
            found.add((path, "string"))
            cut = True
        else:
            found.add((path, _type_of(value)))
            waiting += [((*path, step), v) for step, v in inside]
    return found, cut


def json_text(value: object, max_depth: int | None = None) -> str:
    """A value as JSON text, however deep it is; what lies deeper than ``max_depth`` becomes a string of JSON text."""
    written, waiting = [], [(value, 0)]
    while waiting:
        value, depth = waiting.pop()
        inside = _steps(value)
        if depth is None:  # punctuation
            written.append(value)
        elif not inside:
            written.append(json.dumps(value))
        elif depth == max_depth:
            written.append(json.dumps(json_text(value)))
        else:
            is_object, parts = isinstance(value, dict), []
            for step, v in inside:
                parts += [("," if parts else "", None), (f"{json.dumps(step[1:])}:" if is_object else "", None), (v, depth + 1)]
            waiting += reversed([("{" if is_object else "[", None), *parts, ("}" if is_object else "]", None)])
    return "".join(written)


def _read(text: str | None) -> dict | None:
    document = decode_object(text)
    if not document:
        return None
    shape, cut = shape_of(document)
    # Halves of surrogate pairs are replaced in decoded names, so the text must be written anew to match.
    return {"text": json_text(document, MAX_DEPTH) if cut or "\\ud" in text.lower() else text,
            "shape": [{"path": list(path), "type": t} for path, t in shape]}


@arrow_udf(from_arrow_type(_DOCUMENT))
def _document(bodies: pa.Array) -> pa.Array:
    return map_texts(bodies, _read, _DOCUMENT)


def current_documents(responses: DataFrame) -> DataFrame:
    """The latest usable document of each resource: ``kind, text, shape, folder``.

    Usable are non-empty JSON objects received with a status below 400. ``folder`` is the kind, never empty, to
    partition files by. Each task sends on one document per resource, however often that was requested."""
    read = _document.asNondeterministic()(F.col("body"))  # so that a filter on it doesn't decode bodies again
    return (responses.where("status < 400").where(resource_kind(F.col("request_url")).isNotNull())
            .select("request_url", *LATEST, read.alias("doc")).where("doc is not null")
            .groupBy("request_url").agg(F.max_by("doc", order_key(*LATEST)).alias("doc"))
            .select(resource_kind(F.col("request_url")).alias("kind"), "doc.*")
            .withColumn("folder", F.concat(F.lit("kind-"), "kind")))


def folder_name(kind: str) -> str:
    """A kind as the name of one folder, whatever characters it has; different kinds give different names."""
    return "kind-" + quote(kind, safe="").replace(".", "%2E")


def inferred_columns(docs: DataFrame) -> DataFrame:
    """``(kind, path, column_type, n_filled)`` for each path in the documents of a kind.

    A column has the type of all its non-null values: integers and other numbers together are ``double``;
    other mixtures, and columns without any value, are ``string``. The empty path stands for the documents."""
    found = F.array_remove(F.collect_set("type"), "null")
    numbers = F.size(F.array_except(found, F.array(F.lit("bigint"), F.lit("double")))) == 0
    column_type = (F.when(F.size(found) == 1, F.get(found, F.lit(0)))
                   .when((F.size(found) == 2) & numbers, "double").otherwise("string"))
    return (docs.select("kind", F.inline("shape")).groupBy("kind", "path")
            .agg(column_type.alias("column_type"), F.count_if(F.col("type") != "null").alias("n_filled")))


def table_columns(columns: DataFrame) -> DataFrame:
    """The tables' own columns: ``kind, column_name, column_type, n_rows, n_filled``."""
    n_rows = F.max(F.when(F.size("path") == 0, F.col("n_filled"))).over(Window.partitionBy("kind"))
    return (columns.where(F.size("path") <= 1).withColumn("n_rows", n_rows).where(F.size("path") == 1)
            .select("kind", F.substring(F.col("path")[0], 2, 1 << 30).alias("column_name"), "column_type", "n_rows", "n_filled"))


def schema_from(column_types: dict[tuple[str, ...], str]) -> T.StructType:
    """The schema of a table from the type at each path. Objects that never have a member are text, as Parquet
    has no empty structs."""
    inside = defaultdict(list)
    for path in sorted(column_types, key=lambda p: [step.encode() for step in p]):
        if path:
            inside[path[:-1]].append(path)

    def declared(path: tuple[str, ...]) -> T.DataType:
        kind = column_types[path]
        if kind == "struct" and inside[path]:
            return T.StructType([T.StructField(p[-1][1:], declared(p)) for p in inside[path]])
        if kind == "array":
            return T.ArrayType(declared((*path, ELEMENT)) if inside[path] else T.StringType())
        return _SCALARS.get(kind, T.StringType())

    return declared(())


def typed_documents(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """Documents as rows of a table. Values of mixed columns are strings as they are, others as JSON text."""
    return docs.select(from_json_last("text", schema).alias("doc")).select("doc.*")
