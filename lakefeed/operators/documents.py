"""Operators over creature documents: type them, flatten their arrays, profile and compare them.

Documents are typed with one ``from_json`` against the declared creature schema, or only the columns
of it that the caller reads (``typed(..., fields=...)``). Child tables come from
``posexplode`` on the typed arrays, so they are narrow map-side projections with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakefeed.functions.jsonfacts import from_json_last, json_facts
from lakefeed.functions.outcomes import member_kind, with_detail_outcome
from lakefeed.functions.schemas import (
    CREATURE_DDL,
    CREATURE_FIELDS,
    CREATURE_SCALARS,
    creature_ddl,
    SPRITE_GROUP_FIELDS,
    SPRITE_GROUPS,
    SPRITE_TOP,
)
from lakefeed.operators.payload import expand_struct
from lakefeed.operators.responses import LATEST, order_key


def typed(df: DataFrame, column: str = "data", keep: list[str] | None = None,
          fields: tuple[str, ...] = ()) -> DataFrame:
    """Type a JSON text column as creature documents: ``doc`` plus the ``keep`` columns. With ``fields``,
    only these top-level columns are parsed."""
    return df.select(*(keep or []), from_json_last(F.col(column), creature_ddl(*fields)).alias("doc"))


def refine(df: DataFrame, column: str = "data") -> DataFrame:
    """The typed table: the 19 declared columns, one row per input row."""
    return expand_struct(typed(df, column), "doc")


def _children(docs: DataFrame, array: str, pos: str) -> DataFrame:
    return (
        docs.select(F.col("doc.id").alias("id"),
                    F.posexplode(F.col("doc").getField(array)).alias(pos, "e"))
        .where(F.col("e").isNotNull())
    )


def explode_abilities(docs: DataFrame) -> DataFrame:
    """One row per non-null ability slot: ``id, position, ability_name, ability_url, slot, is_hidden``."""
    return _children(docs, "abilities", "position").select(
        "id", "position",
        F.col("e.ability.name").alias("ability_name"), F.col("e.ability.url").alias("ability_url"),
        F.col("e.slot").alias("slot"), F.col("e.is_hidden").alias("is_hidden"))


def explode_forms(docs: DataFrame) -> DataFrame:
    """One row per non-null form link: ``id, position, form_name, form_url``."""
    return _children(docs, "forms", "position").select(
        "id", "position", F.col("e.name").alias("form_name"), F.col("e.url").alias("form_url"))


def explode_game_indices(docs: DataFrame) -> DataFrame:
    """One row per non-null game index entry: ``id, position, game_index, version_name``."""
    return _children(docs, "game_indices", "position").select(
        "id", "position", F.col("e.game_index").alias("game_index"),
        F.col("e.version.name").alias("version_name"))


def explode_stats(docs: DataFrame) -> DataFrame:
    """One row per non-null stat entry: ``id, position, stat_name, base_stat, effort``."""
    return _children(docs, "stats", "position").select(
        "id", "position", F.col("e.stat.name").alias("stat_name"),
        F.col("e.base_stat").alias("base_stat"), F.col("e.effort").alias("effort"))


def explode_types(docs: DataFrame) -> DataFrame:
    """One row per non-null type slot: ``id, position, slot, type_name``."""
    return _children(docs, "types", "position").select(
        "id", "position", F.col("e.slot").alias("slot"), F.col("e.type.name").alias("type_name"))


def _grandchildren(docs: DataFrame, array: str, outer: str, inner_array: str, inner: str,
                   carry: dict[str, Column]) -> DataFrame:
    level1 = _children(docs, array, outer)
    return (
        level1.select("id", outer, *[c.alias(n) for n, c in carry.items()],
                      F.posexplode(F.col("e").getField(inner_array)).alias(inner, "d"))
        .where(F.col("d").isNotNull())
    )


def explode_held_items(docs: DataFrame) -> DataFrame:
    """One row per non-null version detail of each non-null held item, with both positions."""
    rows = _grandchildren(docs, "held_items", "item_position", "version_details", "detail_position",
                          {"item_name": F.col("e.item.name")})
    return rows.select("id", "item_position", "item_name", "detail_position",
                       F.col("d.version.name").alias("version_name"), F.col("d.rarity").alias("rarity"))


def explode_moves(docs: DataFrame) -> DataFrame:
    """One row per non-null version-group detail of each non-null move, with both positions."""
    rows = _grandchildren(docs, "moves", "move_position", "version_group_details", "detail_position",
                          {"move_name": F.col("e.move.name")})
    return rows.select(
        "id", "move_position", "move_name", "detail_position",
        F.col("d.move_learn_method.name").alias("learn_method"),
        F.col("d.version_group.name").alias("version_group"),
        F.col("d.level_learned_at").alias("level_learned_at"),
        F.col("d").getField("order").alias("learn_order"))


def explode_past_types(docs: DataFrame) -> DataFrame:
    """One row per non-null type of each non-null past-types entry, with both positions."""
    rows = _grandchildren(docs, "past_types", "past_position", "types", "type_position",
                          {"generation_name": F.col("e.generation.name")})
    return rows.select("id", "past_position", "generation_name", "type_position",
                       F.col("d.slot").alias("slot"), F.col("d.type.name").alias("type_name"))


def flatten_sprites(docs: DataFrame) -> DataFrame:
    """One row per non-null image URL in ``sprites``: ``id, path, url``."""
    sprites = F.col("doc.sprites")
    leaves = [F.struct(F.lit(n).alias("path"), sprites.getField(n).alias("url")) for n in SPRITE_TOP]
    for g in SPRITE_GROUPS:
        group = sprites.getField("other").getField(g)
        leaves += [F.struct(F.lit(f"other.{g}.{f}").alias("path"), group.getField(f).alias("url"))
                   for f in SPRITE_GROUP_FIELDS]
    return (
        docs.select(F.col("doc.id").alias("id"), F.inline(F.array(*leaves)))
        .where(F.col("url").isNotNull())
    )


def _urls(array: Column, *paths: tuple[str, ...]) -> Column:
    """Flat array of link urls found at ``paths`` inside each element of ``array``."""
    def pick(e: Column, path: tuple[str, ...]) -> Column:
        for p in path:
            e = e.getField(p)
        return e
    return F.coalesce(
        F.flatten(F.transform(array, lambda e: F.array(*[pick(e, p) for p in paths]))),
        F.array().cast("array<string>"))


def _nested_urls(array: Column, inner: str, *paths: tuple[str, ...]) -> Column:
    return F.coalesce(
        F.flatten(F.transform(array, lambda e: _urls(e.getField(inner), *paths))),
        F.array().cast("array<string>"))


# The columns that hold links.
LINK_FIELDS = ("species", "forms", "abilities", "game_indices", "held_items", "moves", "stats", "types", "past_types")


def link_urls(doc: Column | None = None) -> Column:
    """All link urls of a typed document (``doc`` by default), repeats kept (nulls included,
    dropped later)."""
    d = F.col("doc") if doc is None else doc
    return F.concat(
        F.array(d["species"]["url"]),
        _urls(d["forms"], ("url",)),
        _urls(d["abilities"], ("ability", "url")),
        _urls(d["game_indices"], ("version", "url")),
        _urls(d["held_items"], ("item", "url")),
        _nested_urls(d["held_items"], "version_details", ("version", "url")),
        _urls(d["moves"], ("move", "url")),
        _nested_urls(d["moves"], "version_group_details",
                     ("move_learn_method", "url"), ("version_group", "url")),
        _urls(d["stats"], ("stat", "url")),
        _urls(d["types"], ("type", "url")),
        _urls(d["past_types"], ("generation", "url")),
        _nested_urls(d["past_types"], "types", ("type", "url")),
    )


def document_links(details: DataFrame) -> DataFrame:
    """Distinct link urls of every ``ok`` creature document fetched: the seeds of a crawl. Links
    are read where each body is typed, and repeats collapse before the shuffle."""
    docs = typed(_ok_objects(details, ["response_id"], members=False), "body", fields=LINK_FIELDS)
    return (
        docs.select(F.explode(link_urls()).alias("url"))
        .where(F.col("url").isNotNull())
        .distinct()
    )


def resource_kind(url: Column) -> Column:
    """The text between ``/api/v2/`` and the next ``/``; null when the url lacks ``/api/v2/``."""
    marker = "/api/v2/"
    at = F.instr(url, marker)
    rest = F.substring(url, at + len(marker), F.lit(1 << 30))
    return F.when(at > 0, F.substring_index(rest, "/", 1))


def linked_resource_urls(docs: DataFrame) -> DataFrame:
    """Every distinct link url with its resource kind and number of occurrences."""
    return (
        docs.select(F.explode(link_urls()).alias("url"))
        .where(F.col("url").isNotNull())
        .groupBy("url").agg(F.count(F.lit(1)).alias("n_links"))
        .select("url", resource_kind(F.col("url")).alias("kind"), "n_links")
    )


def typed_null_profile(docs: DataFrame) -> DataFrame:
    """Rows and null rows per declared top-level column, zero counts included."""
    counts = docs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("doc").getField(c).isNull()).alias(f"null_{i}")
          for i, c in enumerate(CREATURE_FIELDS)],
    )
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"null_{i}").cast("bigint").alias("n_null"))
        for i, c in enumerate(CREATURE_FIELDS)
    ]))
    return counts.select(stacked, "n_rows").select("column_name", "n_rows", "n_null")


def text_digest(column: str = "data") -> Column:
    """SHA-256 of a text column: stands for the text when distinct texts are counted."""
    return F.sha2(F.col(column), 256)


def row_digest(doc: Column) -> Column:
    """SHA-256 of a typed document's canonical JSON (every field written, nulls included), so
    two typed rows have the same digest exactly when all 19 columns are equal, array order
    included."""
    return F.sha2(F.to_json(F.struct(*[doc.getField(c).alias(c) for c in CREATURE_FIELDS]),
                            {"ignoreNullFields": "false"}), 256)


def _distinct_documents(raw: DataFrame, fields: tuple[str, ...], *summary: Column) -> DataFrame:
    """Per distinct stored text with a non-null typed id, summary columns made from ``id`` and ``fields``.

    Each row is typed and summarised where it is read; copies are then removed on the text's
    digest, so only digests and summaries are shuffled, never the texts."""
    return (
        typed(raw, keep=[text_digest().alias("digest")], fields=("id", *fields))
        .where(F.col("doc.id").isNotNull())
        .select("digest", *summary)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def _non_null_count(array: Column) -> Column:
    return F.when(array.isNotNull(), F.size(F.filter(array, lambda e: e.isNotNull())))


def creature_summary(raw: DataFrame) -> DataFrame:
    """One row per distinct stored document: identity, array sizes, base stat total, primary type."""
    d = F.col("doc")
    stats = F.filter(d["stats"], lambda s: s.isNotNull() & s["base_stat"].isNotNull())
    total = F.when(F.size(stats) > 0,
                   F.aggregate(stats, F.lit(0).cast("bigint"),
                               lambda acc, s: acc + s["base_stat"].cast("bigint")))
    primary = F.get(F.filter(d["types"], lambda t: t.isNotNull() & (t["slot"] == 1)), 0)["type"]["name"]
    return _distinct_documents(
        raw, ("name", "abilities", "moves", "types", "stats"),
        d["id"].alias("id"), d["name"].alias("name"),
        _non_null_count(d["abilities"]).alias("n_abilities"),
        _non_null_count(d["moves"]).alias("n_moves"),
        _non_null_count(d["types"]).alias("n_types"),
        total.alias("base_stat_total"),
        primary.alias("primary_type"),
    )


def type_stat_averages(raw: DataFrame) -> DataFrame:
    """Mean base stat per (type, stat) over distinct stored documents."""
    d = F.col("doc")
    type_names = F.array_distinct(F.filter(F.transform(d["types"], lambda t: t["type"]["name"]),
                                           lambda n: n.isNotNull()))
    stats = F.filter(
        F.transform(d["stats"], lambda s: F.struct(s["stat"]["name"].alias("stat_name"),
                                                   s["base_stat"].alias("base_stat"))),
        lambda s: s["stat_name"].isNotNull() & s["base_stat"].isNotNull())
    docs = _distinct_documents(raw, ("types", "stats"), type_names.alias("type_names"), stats.alias("stats"))
    return (
        docs.select(F.explode("type_names").alias("type_name"), "stats")
        .select("type_name", F.inline("stats"))
        .groupBy("type_name", "stat_name")
        .agg(F.count(F.lit(1)).alias("n_values"), F.avg("base_stat").alias("avg_base_stat"))
    )


def move_popularity(docs: DataFrame) -> DataFrame:
    """Distinct creatures (ids) able to learn each move."""
    pairs = (
        docs.where(F.col("doc.id").isNotNull())
        .select(F.col("doc.id").alias("id"),
                F.explode(F.array_distinct(F.transform("doc.moves", lambda m: m["move"]["name"]))).alias("move_name"))
        .where(F.col("move_name").isNotNull())
        .distinct()
    )
    return pairs.groupBy("move_name").agg(F.count(F.lit(1)).alias("n_creatures"))


def ability_popularity(docs: DataFrame) -> DataFrame:
    """Distinct creatures having each ability, and having it as a hidden ability."""
    pairs = (
        docs.where(F.col("doc.id").isNotNull())
        .select(F.col("doc.id").alias("id"), F.explode("doc.abilities").alias("a"))
        .where(F.col("a").isNotNull() & F.col("a.ability.name").isNotNull())
        .groupBy(F.col("a.ability.name").alias("ability_name"), "id")
        .agg(F.max(F.coalesce(F.col("a.is_hidden"), F.lit(False))).alias("hidden"))
    )
    return pairs.groupBy("ability_name").agg(
        F.count(F.lit(1)).alias("n_creatures"),
        F.count_if("hidden").alias("n_hidden"),
    )


def duplicate_raw_documents(raw: DataFrame) -> DataFrame:
    """Document texts stored more than once, byte for byte, with their row count."""
    return raw.groupBy("data").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def _ok_objects(details: DataFrame, keep: list[str], members: bool = True) -> DataFrame:
    return (
        with_detail_outcome(details.select(*dict.fromkeys([*keep, "req_key", "status", "body"])),
                            check_key=False, members=members)
        .where((F.col("outcome") == "ok") & (F.col("facts.kind") == "object"))
    )


def latest_document_per_id(details: DataFrame, extra: dict[str, Callable[[Column], Column]] | None = None,
                           schema: str = "id int, name string") -> DataFrame:
    """Per creature id, the latest ``ok`` document: ``id, response_id, received_at, req_key, name``.

    Each body is parsed once, with ``schema`` (which must declare ``id`` and ``name``); ``extra``
    maps column names to functions of that parsed document, computed where the body is read.
    Grouping by id uses ``max_by``, which aggregates partially before the shuffle, and no body is
    shuffled."""
    extra = extra or {}
    docs = _ok_objects(details, ["response_id", "req_key", "received_at"])
    doc = from_json_last("body", schema)
    fields = ["response_id", "received_at", "req_key", "name", *extra]
    return (
        docs.select("response_id", "req_key", "received_at",
                    doc["id"].alias("id"),
                    F.when(member_kind("name") == "string", doc["name"]).alias("name"),
                    *[make(doc).alias(n) for n, make in extra.items()])
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*fields), order_key(*LATEST)).alias("d"))
        .select("id", *[F.col("d")[f].alias(f) for f in fields])
    )


def undeclared_fields(details: DataFrame) -> DataFrame:
    """Top-level members of ``ok`` documents that the creature schema does not declare."""
    declared = F.array(*[F.lit(c) for c in CREATURE_FIELDS])
    return (
        _ok_objects(details, ["response_id"])
        .select("response_id", F.explode("facts.members.name").alias("field"))
        .where(~F.array_contains(declared, F.col("field")))
        .dropDuplicates(["response_id", "field"])
        .groupBy("field").agg(F.count(F.lit(1)).alias("n_responses"))
    )


def lost_scalar_values(details: DataFrame) -> DataFrame:
    """Per top-level scalar member: responses sending a non-null value, and those whose typed value
    is null (silent loss from permissive typing).

    Each response is reduced where it is read to two flags per member (sent, lost), looked up in a
    map of its member kinds; copies are then removed and the flags summed in one aggregation."""
    names = [n for n, _ in CREATURE_SCALARS]
    typed_top = from_json_last("body", ", ".join(f"`{n}` {t}" for n, t in CREATURE_SCALARS))
    kinds = F.map_from_entries(F.col("facts.members"))
    flags = (
        _ok_objects(details, ["response_id"])
        .select("response_id", kinds.alias("kinds"), typed_top.alias("typed"))
        .select("response_id", *[
            c for i, n in enumerate(names) for c in (
                (F.coalesce(F.col("kinds")[n], F.lit("null")) != "null").alias(f"sent_{i}"),
                F.col("typed").getField(n).isNull().alias(f"null_{i}"),
            )
        ])
        .dropDuplicates(["response_id"])
    )
    totals = flags.agg(*[
        c for i in range(len(names)) for c in (
            F.count_if(f"sent_{i}").alias(f"n_sent_{i}"),
            F.count_if(F.col(f"sent_{i}") & F.col(f"null_{i}")).alias(f"n_lost_{i}"),
        )
    ])
    rows = F.inline(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"n_sent_{i}").cast("bigint").alias("n_sent"),
                 F.col(f"n_lost_{i}").cast("bigint").alias("n_lost"))
        for i, n in enumerate(names)
    ]))
    return totals.select(rows)


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: null when the row can be typed, else ``not_json``, ``not_object``
    or ``bad_id``, the first check that fails."""
    facts = json_facts("data", members=False)
    top_id = from_json_last("data", "id int")["id"]
    reason = (
        F.when(~F.coalesce(facts["valid"], F.lit(False)), "not_json")
        .when(facts["kind"] != "object", "not_object")
        .when(top_id.isNull(), "bad_id")
    )
    return raw.select("data", reason.alias("reason"))


def document_changes(raw: DataFrame, details: DataFrame) -> DataFrame:
    """Classify each creature id as ``added``, ``removed``, ``changed`` or ``same`` between the old
    raw table and the latest fetched documents, comparing all 19 typed columns.

    Rows are compared by the digest of their canonical typed form, computed where each document is
    read, so only ``(id, digest)`` pairs are shuffled and joined."""
    old = (
        typed(raw)
        .where(F.col("doc.id").isNotNull())
        .select(F.col("doc.id").alias("id"), row_digest(F.col("doc")).alias("old_digest"))
        .distinct()
    )
    new = (latest_document_per_id(details, {"new_digest": row_digest}, schema=CREATURE_DDL)
           .select("id", "new_digest"))
    per_id = (
        new.join(old, "id", "full_outer")
        .groupBy("id").agg(
            F.max(F.col("new_digest").isNotNull()).alias("in_new"),
            F.max(F.col("old_digest").isNotNull()).alias("in_old"),
            F.max(F.coalesce(F.col("old_digest") == F.col("new_digest"), F.lit(False))).alias("any_same"),
        )
    )
    change = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(F.col("any_same"), "same")
        .otherwise("changed")
    )
    return per_id.select("id", change.alias("change"))


def document_revisions(details: DataFrame) -> DataFrame:
    """How each creature's document changed over time: per id, the distinct ``ok`` responses
    holding it, the distinct typed revisions among them (by the digest of the typed row), and the
    first and last time one landed. Digests are computed where each body is read."""
    docs = _ok_objects(details, ["response_id", "received_at"], members=False)
    typed_doc = from_json_last("body", CREATURE_DDL)
    return (
        docs.select("response_id", "received_at", typed_doc["id"].alias("id"),
                    row_digest(typed_doc).alias("digest"))
        .where(F.col("id").isNotNull())
        .dropDuplicates(["response_id"])
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_responses"),
             F.count_distinct("digest").alias("n_revisions"),
             F.min("received_at").alias("first_received_at"),
             F.max("received_at").alias("last_received_at"))
    )


def _stretches(rows: DataFrame, *keys: str) -> DataFrame:
    """Join neighbouring rows of ``(*keys, start, digest, n_responses)`` that have the same digest.

    Adds ``stretch``, numbered from 1 within the keys in the order of ``start``."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    changed = F.coalesce(F.lag("digest").over(in_order) != F.col("digest"), F.lit(True)).cast("int")
    return (rows.withColumn("changed", changed).withColumn("stretch", F.sum("changed").over(in_order))
            .groupBy(*keys, "stretch")
            .agg(F.min("start").alias("start"), F.first("digest").alias("digest"), F.sum("n_responses").alias("n_responses")))


def document_history(details: DataFrame) -> DataFrame:
    """Every version of each creature's document with the time it held, by when responses were received.

    A version is a stretch of responses whose typed rows are equal; a state that comes back is a new one.
    Gives ``id, version, valid_from, valid_to, response_id, n_responses``; ``valid_to`` is null for the
    last version. Stretches are found within each day first, so that a creature with a large share of all
    responses is spread over many tasks, and only their ends are then put in order per creature."""
    doc = from_json_last("body", CREATURE_DDL)
    served = (_ok_objects(details, ["response_id", "received_at"], members=False)
              .select("response_id", "received_at", doc["id"].alias("id"), row_digest(doc).alias("digest"))
              .where("id is not null").dropDuplicates(["response_id"])
              .select("id", F.to_date("received_at").alias("day"), F.struct(*LATEST).alias("start"), "digest",
                      F.lit(1).cast("bigint").alias("n_responses")))
    versions = _stretches(_stretches(served, "id", "day").drop("stretch"), "id")
    following = F.lead("start.received_at").over(Window.partitionBy("id").orderBy("stretch"))
    return versions.select("id", F.col("stretch").cast("int").alias("version"), F.col("start.received_at").alias("valid_from"),
                           following.alias("valid_to"), "start.response_id", "n_responses")
