"""Declared schemas: the creature document, the listing page and the landed tables.

The creature schema defines the typed table. It is applied with ``from_json`` and no options,
so Spark types permissively: a member of the wrong JSON kind becomes null, member names match
case-sensitively, and the last of repeated members wins. Spark parses every declared column, so
queries declare only those they read (``creature_ddl``).
"""

from __future__ import annotations

# A link to another catalogue resource.
LINK = "struct<name:string,url:string>"
# The four front images of a sprite group.
FRONT = "struct<front_default:string,front_shiny:string,front_female:string,front_shiny_female:string>"

# The creature document: the type of each of its 19 top-level columns, every field nullable.
CREATURE_TYPES: dict[str, str] = {
    "id": "int",
    "name": "string",
    "base_experience": "int",
    "height": "int",
    "weight": "int",
    "order": "int",
    "is_default": "boolean",
    "location_area_encounters": "string",
    "abilities": f"array<struct<is_hidden:boolean,slot:int,ability:{LINK}>>",
    "forms": f"array<{LINK}>",
    "game_indices": f"array<struct<game_index:int,version:{LINK}>>",
    "held_items": f"array<struct<item:{LINK},version_details:array<struct<version:{LINK},rarity:int>>>>",
    "moves": f"array<struct<move:{LINK},version_group_details:array<struct<move_learn_method:{LINK},version_group:{LINK},level_learned_at:int,`order`:int>>>>",
    "stats": f"array<struct<stat:{LINK},effort:int,base_stat:int>>",
    "types": f"array<struct<slot:int,type:{LINK}>>",
    "past_types": f"array<struct<generation:{LINK},types:array<struct<slot:int,type:{LINK}>>>>",
    "species": LINK,
    "sprites": f"struct<front_default:string,front_shiny:string,front_female:string,front_shiny_female:string,back_default:string,back_shiny:string,back_female:string,back_shiny_female:string,other:struct<dream_world:{FRONT},home:{FRONT},`official-artwork`:{FRONT},showdown:{FRONT}>>",
    "cries": "struct<latest:string,legacy:string>",
}


def creature_ddl(*fields: str) -> str:
    """Schema of creature documents with only the given top-level columns, or all of them."""
    return ", ".join(f"`{name}` {CREATURE_TYPES[name]}" for name in fields or CREATURE_TYPES)


CREATURE_DDL = creature_ddl()
# The declared top-level member names, in schema order.
CREATURE_FIELDS = tuple(CREATURE_TYPES)

# The eight top-level scalar members and their declared kinds.
CREATURE_SCALARS: tuple[tuple[str, str], ...] = (
    ("id", "int"), ("name", "string"), ("base_experience", "int"), ("height", "int"),
    ("weight", "int"), ("order", "int"), ("is_default", "boolean"),
    ("location_area_encounters", "string"),
)

# Sprite leaves: the eight top-level image names, then the four groups under `other`.
SPRITE_TOP = (
    "front_default", "front_shiny", "front_female", "front_shiny_female",
    "back_default", "back_shiny", "back_female", "back_shiny_female",
)
SPRITE_GROUPS = ("dream_world", "home", "official-artwork", "showdown")
SPRITE_GROUP_FIELDS = ("front_default", "front_shiny", "front_female", "front_shiny_female")

# A listing page as the catalogue serves it.
PAGE_DDL = "count bigint, next string, previous string, results array<struct<name:string,url:string>>"

# Landed tables, as the harvest jobs write them.
PAGE_RESPONSES_DDL = (
    "response_id bigint, run_id bigint, req_offset int, req_limit int, request_url string, "
    "attempt int, status int, body string, error string, received_at timestamp, elapsed_ms int"
)
DETAIL_RESPONSES_DDL = (
    "response_id bigint, run_id bigint, req_key string, request_url string, "
    "attempt int, status int, body string, error string, received_at timestamp, elapsed_ms int"
)
RAW_DOCUMENTS_DDL = "data string"
LISTING_DDL = "name string, url string"
RESOURCE_RESPONSES_DDL = (
    "response_id bigint, request_url string, attempt int, status int, body string, error string, "
    "received_at timestamp, elapsed_ms int"
)
HARVEST_RUNS_DDL = (
    "run_id bigint, job string, started_at timestamp, ended_at timestamp, state string, "
    "page_size int, start_offset int, max_offset int, parallelism int, parent_run_id bigint, "
    "message string"
)

LANDED_DDL = {
    "page_responses": PAGE_RESPONSES_DDL,
    "detail_responses": DETAIL_RESPONSES_DDL,
    "resource_responses": RESOURCE_RESPONSES_DDL,
    "raw_documents": RAW_DOCUMENTS_DDL,
    "listing_snapshot": LISTING_DDL,
    "harvest_runs": HARVEST_RUNS_DDL,
}
