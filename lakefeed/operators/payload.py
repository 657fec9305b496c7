"""Payload codecs: pack rows as JSON text, parse JSON text against a declared schema, expand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeed.functions.jsonfacts import from_json_last, json_facts


def pack_payload(df: DataFrame, columns: list[str] | None = None, into: str = "data") -> DataFrame:
    """Each row whole as a JSON object in one column. Null members are written, never omitted;
    non-ASCII characters stay literal."""
    cols = columns or df.columns
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias(into))


def parse_payload(df: DataFrame, schema: str | T.StructType, column: str = "data",
                  into: str = "parsed") -> DataFrame:
    """Parse a JSON text column against a declared schema, permissively: one row out per row in,
    a wrong-kind member nulls only that field. A null or empty text gives null; one that is no JSON
    object, white space included, gives a struct of nulls."""
    nothing = F.when(F.col(column) != "", F.from_json(F.lit("{}"), schema))
    return df.withColumn(into, F.coalesce(from_json_last(F.col(column), schema), nothing))


def expand_struct(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Promote one struct column's fields to columns, after the ``keep`` columns; all others are dropped."""
    return df.select(*(keep or []), f"{column}.*")


def _inferred_type(kinds: list[str]) -> T.DataType:
    seen = {k for k in kinds if k != "null"}
    if seen and seen <= {"integer"}:
        return T.LongType()
    return T.StringType()


def infer_record_schema(records: DataFrame, column: str = "record", members: str | None = None) -> T.StructType:
    """The schema of JSON object records, from the records themselves.

    One column per member name found in any record, sorted by name (exact case). A member whose
    non-null values are all JSON integers is ``bigint``; any other member is ``string``, holding
    strings as they are and other values as their JSON text. Member kinds are read on the
    executors and aggregated per name; only one row per member name reaches the driver.
    """
    if members is None:
        records = records.withColumn("_members", json_facts(column)["members"])
        members = "_members"
    kinds = (
        records.select(F.explode(members).alias("m"))
        .groupBy(F.col("m.name").alias("name"))
        .agg(F.collect_set("m.kind").alias("kinds"))
        .collect()
    )
    return T.StructType([
        T.StructField(r["name"], _inferred_type(r["kinds"]))
        for r in sorted(kinds, key=lambda r: r["name"].encode("utf-8"))
    ])


def records_to_table(records: DataFrame, column: str = "record", schema: T.StructType | str | None = None,
                     members: str | None = None) -> DataFrame:
    """Turn schemaless JSON records into a table, one row per record, repeats kept.

    With ``schema`` the records are parsed against it; without, it is inferred by
    ``infer_record_schema`` (``members`` may name a column that already holds each record's member
    kinds). A record missing a member gets null there; no record is dropped.
    """
    if schema is None:
        schema = infer_record_schema(records, column, members)
    parsed = records.select(from_json_last(F.col(column), schema).alias("r"))
    return parsed.select("r.*")
