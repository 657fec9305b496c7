"""Credentials in texts, with a random forest that removes false positives.

Patterns find every token that could be a credential, and whatever is assigned to a name that speaks of
one. Most are digests, identifiers or long words.
A random forest trained on labelled findings tells them apart by the token's length, how its
characters follow one another, how much of it is made of dictionary words, the path of the text and
the words beside it.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.sources.tables import shared_folder

# A token that could be a credential wherever it stands. What "=" and a value follow is a name.
TOKEN = re.compile(r"(?<![A-Za-z0-9_+/.-])[A-Za-z0-9_+/.-]{12,}+={0,2}(?![A-Za-z0-9_+/=-])")
# What stands between a name and its value, and what ends a name before it, perhaps with a type.
ASSIGNED = re.compile(r"""[=:]+>?[ \t]*(?:(?i:bearer|basic)[ \t]+)?(\\?["'])?""")
NAME = re.compile(r"""(?<![\w.$-])([\w.$-]+)(?:[ \t]*:[ \t]*\w+)?[\\"'\]]*[ \t]*\Z""")
# Values by the quote that opens them.
VALUES = {None: re.compile(r"""[^\s"'`<>,;&]+"""), '"': re.compile(r'(?:\\.|[^"\\\n])+'), "'": re.compile(r"(?:\\.|[^'\\\n])+"),
          '\\"': re.compile(r'[^"\\\n]+'), "\\'": re.compile(r"[^'\\\n]+")}
# Words that people put into keys, into names of keys, and into placeholders.
DICTIONARY = re.compile("password|passwd|secret|token|key|auth|login|user|admin|test|example|sample|demo|dummy|change|your|"
                        "value|config|default|http|www|file|name|data|public|private|access|client|server|local|host")
NEAR = re.compile(r"(?i)pass(?:word|wd)?|pwd|secret|token|api|key|auth|credential|bearer|login")
QUIET_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|doc|readme|lock|min\.")
SCHEMA = "doc_id long, path string, first_char long, name string, secret string, features array<double>"


def _features(token: str, name: str, before: str, after: str, path: str) -> list[float]:
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in token]
    counts = [token.count(c) for c in set(token)]
    entropy = -sum(n / len(token) * math.log2(n / len(token)) for n in counts)
    turns = sum(a != b for a, b in pairwise(kinds)) / len(token)
    steps = sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(token)) / len(token)
    covered = sum(len(m) for m in DICTIONARY.findall(token.lower())) / len(token)
    return [float(len(token)), entropy, turns, steps, *(kinds.count(k) / len(token) for k in "duls"), covered,
            float(not set(token) - set("0123456789abcdef")), float(bool(name)), float(bool(NEAR.search(name))),
            float(bool(NEAR.search(before))), float(bool(NEAR.search(after))), float(bool(QUIET_PATH.search(path))),
            float(zlib.crc32(path.rpartition(".")[2].encode()) % 16), float(not before.strip()), float(not after.strip())]


def _tokens(text: str) -> Iterator[tuple[int, str, str, int]]:
    """Possible credentials in text order: ``(start, token, name it is assigned to, where that begins)``."""
    names, found, read = {}, {}, 0
    for m in ASSIGNED.finditer(text):
        left = max(0, m.start() - 100)
        if not (named := NAME.search(text[left:m.start()])):
            continue
        names[m.end()] = named[1], left + named.start()
        if m.end() >= read and NEAR.search(named[1]) and (value := VALUES[m[1]].match(text, m.end())):
            if token := value[0] if m[1] else value[0].rstrip(".)]}"):
                found[m.end()] = token
            if len(value[0]) > 1000:  # assignments inside a long value would each read it again
                read = value.end()
    for m in TOKEN.finditer(text):
        if m.start() not in found and any(c.isdigit() for c in m[0]):
            found[m.start()] = m[0].rstrip(".")
    for start, token in sorted(found.items()):
        yield start, token, *names.get(start, ("", start))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, path, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "path", "text")), strict=True):
            for start, token, name, begin in _tokens(text or ""):
                end = start + len(token)
                rows.append({"doc_id": doc_id, "path": path, "first_char": start, "name": name, "secret": token,
                             "features": _features(token, name, text[max(0, begin - 40):begin], text[end:end + 40], path or "")})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("doc_id", pa.int64()), ("path", pa.string()), ("first_char", pa.int64()), ("name", pa.string()),
            ("secret", pa.string()), ("features", pa.list_(pa.float64()))]))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, path, first_char, name, secret, features)`` for every possible credential in ``docs (doc_id, path, text)``.

    A candidate is a token of 12 characters or more with at least one digit, or any value assigned to a
    name that speaks of credentials, such as ``db.password``. ``name`` is what a candidate is assigned to,
    or empty. ``first_char`` counts from 0. A null text has none, a null path counts as empty, and repeated rows repeat their candidates."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "path", "text").mapInArrow(_candidates, SCHEMA)


def train(labelled: DataFrame, max_findings: int = 50_000, trees: int = 40) -> RandomForestClassificationModel | None:
    """Fit the forest on labelled findings ``(features, is_secret)``.

    At most ``max_findings`` are used, those with the smallest hashes. Rows with a null label are left
    out; without any row left there is no forest, and None is returned."""
    shared_folder(labelled.sparkSession)
    sample = (labelled.where("is_secret is not null").orderBy(F.xxhash64("features")).limit(max_findings)
              .select(array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label"))
              .checkpoint())  # training reads it often, and the texts behind it only once
    if sample.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7, minInstancesPerNode=2).fit(sample)
    return forest.copy()  # without the training summary, which holds the session and cannot always be sent to tasks


def judge(candidates: DataFrame, forest: RandomForestClassificationModel | None, threshold: float = 0.5) -> DataFrame:
    """``candidates`` with ``score``, how likely each is a credential, and ``is_secret``, the verdict.

    Without a forest both are null."""
    if forest is None:
        return candidates.drop("features").withColumns({"score": F.lit(None).cast("double"), "is_secret": F.lit(None).cast("boolean")})
    scored = forest.transform(candidates.withColumn("features", array_to_vector("features")))
    chance = vector_to_array("probability")[1] if forest.numClasses > 1 else F.lit(0.0)
    return (scored.withColumn("score", chance).withColumn("is_secret", F.col("score") >= threshold)
            .drop("features", "rawPrediction", "probability", "prediction"))
