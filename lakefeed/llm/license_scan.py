"""Licence mentions in texts, found by ordered signature rules.

Rules are regular expressions over words (``license_rules``). A cheap search for a rule's keyword
comes before its expression. Several rules may match the same words: a match that lies inside a
longer one is dropped, and of equally long ones the first rule in the list stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm.license_rules import RULES

# In lower-case UTF-8, words are runs of digits, letters and all bytes beyond ASCII.
LETTER, GAP = r"[0-9a-z\x80-\xff]", r"[^0-9a-z\x80-\xff]+"
WORD = re.compile(f"{LETTER}+".encode("latin-1"))
SCHEMA = ("doc_id long, n_words long, phrases array<struct<label string, first_word long>>, "
          "rules array<struct<label string, first_word long, n_words long, confidence double>>")


class Rule(NamedTuple):
    label: str
    confidence: float
    keywords: list[bytes]
    pattern: re.Pattern


def _pattern(words: str) -> re.Pattern:
    words = re.sub(r" (?!\?)", lambda _: GAP, words.replace(" ?", f"(?:{GAP})?"))
    return re.compile(f"(?<!{LETTER})(?:{words})(?!{LETTER})".encode("latin-1"))


def read_rules(text: str = RULES) -> list[Rule]:
    """The rules of a list of lines ``label | percent | keyword | pattern``."""
    lines = [[part.strip() for part in line.split("|", 3)] for line in text.strip().splitlines()]
    return [Rule(label, int(percent) / 100, keyword.encode().split(), _pattern(words))
            for label, percent, keyword, words in lines]


def detect(text: bytes, rules: Sequence[Rule]) -> list[tuple[int, int, Rule]]:
    """Matches ``(start, end, rule)`` in lower-case text that no other match covers, in text order."""
    held: dict[bytes, bool] = {}
    found = []
    for order, rule in enumerate(rules):
        if all(held[k] if k in held else held.setdefault(k, k in text) for k in rule.keywords):
            found += [(m.start(), -m.end(), order) for m in rule.pattern.finditer(text)]
    out, reach = [], -1
    for start, end, order in sorted(found):  # what covers a match comes before it
        if -end > reach:
            out.append((start, -end, rules[order]))
            reach = -end
    return out


def _scan(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], rules: str) -> Iterator[pa.RecordBatch]:
    rules = read_rules(rules)
    # A lookahead consumes nothing, so places that overlap are all found.
    wanted = [(label, phrase.split()[0].encode(), re.compile(b"(?=" + _pattern(phrase).pattern + b")"))
              for phrase, label in phrases.items()]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            text = (text.as_py() or "").encode().lower()
            plain = [(m.start(), label) for label, first, pattern in wanted if first in text for m in pattern.finditer(text)]
            found = detect(text, rules)
            starts = [m.start() for m in WORD.finditer(text)] if plain or found else []
            order = {at: i for i, at in enumerate(starts)}
            rows.append({
                "doc_id": doc_id, "n_words": len(starts) or len(WORD.findall(text)),
                "phrases": [{"label": label, "first_word": order[at]} for at, label in sorted(plain)],
                "rules": [{"label": r.label, "first_word": order[a], "n_words": len(WORD.findall(text, a, b)),
                           "confidence": r.confidence} for a, b, r in found]})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("doc_id", pa.int64()), ("n_words", pa.int64()),
            ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))),
            ("rules", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                                          ("confidence", pa.float64())])))]))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], rules: str = RULES) -> DataFrame:
    """Per row of ``docs (doc_id, text, ...)``: ``(doc_id, n_words, phrases, rules)``.

    A-Z are lower-cased; words are runs of ASCII letters and digits and of all characters beyond
    ASCII. ``phrases`` maps phrases to labels; every place where one's words stand in a row is given
    with its first word, counted from 0. ``rules`` holds what the signature rules found, after
    suppression. A null or empty text has no words and no findings. Repeated rows and null doc_ids
    stay as they are."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_scan, phrases=phrases, rules=rules), SCHEMA)
