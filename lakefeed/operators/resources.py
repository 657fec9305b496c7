"""Facts from the documents of linked resources: moves, types, species, generations and evolution chains.

Each response is reduced, where it is read, to the few members that a query needs. A resource's
current document is then picked with ``max_by``, which aggregates before its shuffle, so a resource
that was requested very often loads no single task and no body is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lakefeed.functions.jsonfacts import decode_object, map_texts
from lakefeed.operators.documents import latest_document_per_id
from lakefeed.operators.responses import LATEST, order_key
from lakefeed.sources.tables import shared_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _name(value: object, member: str = "name") -> str | None:
    """The string ``name``, or another string member, of a link; else None."""
    name = value.get(member) if isinstance(value, dict) else None
    return name if isinstance(name, str) else None


def _int(value: object) -> int | None:
    """The value when it is an integer of 32 bits, else None."""
    return value if isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31 else None


def _reader(read: Callable[[dict], object], kind: pa.DataType) -> Callable[..., Column]:
    """A column function of a body: what ``read`` gives for the JSON object in it, else null."""
    @arrow_udf(from_arrow_type(kind))
    def facts(bodies: pa.Array) -> pa.Array:
        return map_texts(bodies, lambda body: None if (d := decode_object(body)) is None else read(d), kind)

    return facts


def move_facts(move: dict) -> dict:
    return {"power": _int(move.get("power")), "move_type": _name(move.get("type")),
            "damage_class": _name(move.get("damage_class"))}


_move = _reader(move_facts, pa.struct([("power", pa.int32()), ("move_type", pa.string()), ("damage_class", pa.string())]))


# Lists of a type's damage relations, with what an attack of a listed type is multiplied by.
DAMAGE_FROM = {"double_damage_from": 2.0, "half_damage_from": 0.5, "no_damage_from": 0.0}


def type_facts(document: dict) -> dict:
    relations, factors = document.get("damage_relations"), []
    for member, factor in DAMAGE_FROM.items():
        links = relations.get(member) if isinstance(relations, dict) else None
        names = {_name(link) for link in links} - {None} if isinstance(links, list) else ()
        factors += [{"attack_type": n, "factor": factor} for n in sorted(names)]
    return {"name": _name(document), "factors": factors}


_type = _reader(type_facts, pa.struct([("name", pa.string()), ("factors", pa.list_(
    pa.struct([("attack_type", pa.string()), ("factor", pa.float64())])))]))


def chain_stages(document: dict) -> list[dict] | None:
    """Every node of an evolution chain, parents first; None when the document has no chain."""
    root = document.get("chain")
    if not isinstance(root, dict):
        return None
    found, parents, waiting = [], [], [(root, "", 0, None)]
    while waiting:
        node, path, stage, parent = waiting.pop()
        at = len(found)
        found.append({"path": path, "stage": stage, "species_name": _name(node.get("species")), "n_later": 0,
                      "evolves_from": None if parent is None else found[parent]["species_name"]})
        parents.append(parent)
        later = node.get("evolves_to")
        if isinstance(later, list):
            waiting += [(e, f"{path}/{i}", stage + 1, at) for i, e in enumerate(later) if isinstance(e, dict)]
    for at in range(len(found) - 1, 0, -1):
        found[parents[at]]["n_later"] += found[at]["n_later"] + 1
    return found


_stages = _reader(chain_stages, pa.list_(pa.struct([
    ("path", pa.string()), ("stage", pa.int32()), ("species_name", pa.string()),
    ("evolves_from", pa.string()), ("n_later", pa.int64())])))


def lineage_facts(document: dict) -> dict:
    """What a species or a generation tells of its creatures; members that a document lacks are None."""
    legendary, generation = document.get("is_legendary"), document.get("generation")
    return {"species_name": _name(document), "capture_rate": _int(document.get("capture_rate")),
            "is_legendary": legendary if isinstance(legendary, bool) else None, "habitat": _name(document.get("habitat")),
            "evolves_from": _name(document.get("evolves_from_species")), "generation": _name(generation),
            "generation_url": _name(generation, "url"), "main_region": _name(document.get("main_region"))}


_lineage = _reader(lineage_facts, pa.struct([
    ("species_name", pa.string()), ("capture_rate", pa.int32()), ("is_legendary", pa.bool_()), ("habitat", pa.string()),
    ("evolves_from", pa.string()), ("generation", pa.string()), ("generation_url", pa.string()), ("main_region", pa.string())]))


def _current(responses: DataFrame, facts: Column, key: str = "request_url") -> DataFrame:
    """``(key, facts)`` of the latest response below status 400 that gives both."""
    return (responses.where("status < 400")
            .select("request_url", *LATEST, facts.alias("facts"))
            .select(F.col(key).alias("key"), *LATEST, "facts")
            .where("key is not null and facts is not null")
            .groupBy("key").agg(F.max_by("facts", order_key(*LATEST)).alias("facts")))


def _names(array: str, *path: str) -> Column:
    """Distinct non-null strings at a path inside the elements of an array."""
    def pick(element: Column) -> Column:
        for member in path:
            element = element[member]
        return element
    return F.array_compact(F.array_distinct(F.transform(array, pick)))


def _types_of(docs: DataFrame) -> DataFrame:
    """``(id, types)``: the distinct type names over all documents of a creature that has any."""
    return (docs.where("doc.id is not null")
            .select("doc.id", F.explode(_names("doc.types", "type", "name")).alias("type"))
            .groupBy("id").agg(F.array_sort(F.collect_set("type")).alias("types")))


def learnset_facts(docs: DataFrame, responses: DataFrame) -> DataFrame:
    """Every move that a creature can learn, with the move's power, type and damage class.

    One row per creature id and move url. ``same_type`` says whether the move has one of the creature's
    own types. A move without a document stays, with nulls."""
    learnable = (docs.where("doc.id is not null")
                 .select("doc.id", F.explode(_names("doc.moves", "move", "url")).alias("move_url")).distinct())
    moves = _current(responses, _move("body")).select(F.col("key").alias("move_url"), "facts.*")
    return (learnable.join(moves, "move_url", "left").join(_types_of(docs), "id", "left")
            .select("id", "move_url", "power", "move_type", "damage_class",
                    F.when(F.col("move_type").isNotNull(), F.coalesce(
                        F.array_contains("types", F.col("move_type")), F.lit(False))).alias("same_type")))


def type_matchups(docs: DataFrame, responses: DataFrame) -> DataFrame:
    """What damage of each attacking type is multiplied by for each creature: ``id, attack_type, multiplier``.

    The multiplier is the product over the creature's types, and null when one of them has no document.
    It is worked out once for each combination of types, of which there are few, and not per creature."""
    shared_folder(docs.sparkSession)
    known = _current(responses.where(F.contains("request_url", F.lit("/api/v2/type/"))), _type("body"), "facts.name")
    known = known.select(F.col("key").alias("type"), "facts.factors").checkpoint()
    creatures = _types_of(docs)
    defending = creatures.select("types").distinct().select("types", F.explode("types").alias("type")).join(known, "type", "left")
    combined = defending.groupBy("types").agg(
        F.flatten(F.collect_list("factors")).alias("factors"), F.every(F.col("factors").isNotNull()).alias("complete"))
    attacking = known.agg(F.collect_list("type").alias("attacking"))  # one row, with one name for each type
    applying = F.filter("factors", lambda f: f["attack_type"] == F.col("attack_type"))
    multiplier = F.aggregate(applying, F.lit(1.0), lambda product, f: product * f["factor"])
    matchups = (combined.join(F.broadcast(attacking)).select("*", F.explode("attacking").alias("attack_type"))
                .select("types", "attack_type", F.when(F.col("complete"), multiplier).alias("multiplier")))
    return creatures.join(matchups, "types").select("id", "attack_type", "multiplier")


def creature_dimension(details: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per current creature with its species' traits, predecessor, generation and home region.

    The species is the document at the url in the creature's own, and the region comes from the document at
    the url of the species' generation. Creatures whose links lead nowhere stay, with nulls. Bodies are
    reduced to these few members in one pass, which both joins read."""
    shared_folder(details.sparkSession)
    creatures = latest_document_per_id(details, {"species_url": lambda doc: doc["species"]["url"]},
                                       "id int, name string, species struct<url: string>")
    known = _current(responses, _lineage("body")).checkpoint()
    species = known.select(F.col("key").alias("species_url"), "facts.*").drop("main_region")
    regions = known.select(F.col("key").alias("generation_url"), "facts.main_region").where("main_region is not null")
    return (creatures.join(species, "species_url", "left").join(regions, "generation_url", "left")
            .select("id", "name", "species_name", "capture_rate", "is_legendary", "habitat", "evolves_from", "generation",
                    "main_region"))


def evolution_stages(responses: DataFrame) -> DataFrame:
    """One row per stage of each evolution chain, however deep: its path, species and predecessor."""
    chains = _current(responses.where(F.contains("request_url", F.lit("/api/v2/evolution-chain/"))), _stages("body"))
    return chains.select(F.col("key").alias("chain_url"), F.inline("facts")).select(
        "chain_url", "path", "stage", "species_name", "evolves_from", "n_later")
