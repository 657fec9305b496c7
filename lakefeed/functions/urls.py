"""Request URLs of the catalogue, built as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base of the catalogue's detail endpoint; a key is appended as one path segment.
DEFAULT_BASE = "https://catalog.example.test/api/v2/creature/"


def encode_segment(key: Column) -> Column:
    """Percent-encode a key as one URL path segment.

    Keeps ASCII letters, digits and ``- . _ ~``; writes every other UTF-8 byte as ``%XX`` with
    upper-case hex. ``url_encode`` is form encoding, so its three differences are undone: a space
    (``+``) becomes ``%20``, ``~`` is kept, and ``*`` is encoded.
    """
    form = F.url_encode(key)
    return F.replace(F.replace(F.replace(form, F.lit("+"), F.lit("%20")),
                               F.lit("%7E"), F.lit("~")),
                     F.lit("*"), F.lit("%2A"))


def detail_url(key: Column, base: str = DEFAULT_BASE) -> Column:
    """Detail request URL for a key; null when the key is null or empty (nothing is requested)."""
    return F.when(key.isNotNull() & (key != ""), F.concat(F.lit(base), encode_segment(key)))


def listing_url(base: str, limit: Column, offset: Column) -> Column:
    """Listing request URL with parameters in the order ``limit``, ``offset``."""
    return F.concat(F.lit(base), F.lit("?limit="), limit.cast("string"),
                    F.lit("&offset="), offset.cast("string"))
