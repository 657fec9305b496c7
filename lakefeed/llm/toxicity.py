"""A toxicity classifier that does not hold the mention of a group against a text.

The classifier is a logistic regression on which words, and which beginnings of words, a text holds.
For every labelled text that mentions a group, training also sees the text with the group swapped for
another of its kind. A difference between the two scores is penalised, so weight cannot settle on the
names of groups that toxic texts happen to mention.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm.words import pieces
from lakefeed.sources.tables import shared_folder

FEATURE_BITS = 20
WORD = re.compile(r"[^\W\d_]+")
# Group mentions that can stand for one another in a sentence, one kind a line.
IDENTITIES = """
muslim christian jewish hindu buddhist atheist catholic protestant sikh
muslims christians jews hindus buddhists atheists catholics protestants sikhs
black white asian latino arab african european american
gay straight lesbian bisexual heterosexual homosexual transgender queer
woman man girl boy
women men girls boys
immigrant refugee foreigner native
immigrants refugees foreigners natives
deaf blind disabled autistic
mexican chinese indian german french spanish turkish polish russian nigerian
muslime christen juden hindus buddhisten atheisten katholiken
frauen männer mädchen jungen
ausländer flüchtlinge einwanderer migranten
musulmans chrétiens juifs hindous bouddhistes athées catholiques
femmes hommes filles garçons
immigrés réfugiés étrangers
musulmanes cristianos judíos hindúes budistas ateos católicos
mujeres hombres chicas chicos
inmigrantes refugiados extranjeros
"""
SWAP = {a: b for line in IDENTITIES.strip().splitlines() for names in [line.split()]
        for a, b in zip(names, names[1:] + names[:1], strict=True)}


class Model(NamedTuple):
    """Weights of the features that count, and what a text without any of them scores."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(words: set[str]) -> np.ndarray:
    """Numbers of the words and of their first four and five letters."""
    named = {w for w in words} | {w[:n] + "-" for n in (4, 5) for w in words if len(w) >= n}
    return np.unique(np.array([zlib.crc32(x.encode()) >> (32 - FEATURE_BITS) for x in named], np.int32))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [set(WORD.findall((t or "").lower())) for t in batch.column("text").to_pylist()]
        swapped = [_features({SWAP.get(w, w) for w in t}) if not t.isdisjoint(SWAP) else None for t in texts]
        yield pa.record_batch({"toxic": batch.column("toxic"),
                               "features": pa.array([_features(t) for t in texts], pa.list_(pa.int32())),
                               "swapped": pa.array(swapped, pa.list_(pa.int32()))})


class _Rows:
    """Which of the chosen features each row has, with products by a weight per feature or per row."""

    def __init__(self, lists: pa.ChunkedArray):
        arrays = lists.combine_chunks()
        self.row = np.repeat(np.arange(len(arrays)), np.diff(arrays.offsets.to_numpy()))
        self.column, self.n = arrays.flatten().to_numpy(), len(arrays)

    def of_features(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.n)

    def of_rows(self, values: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(self.column, values[self.row], n_features)


def _fit(table: pa.Table, chosen: np.ndarray, fairness: float, ridge: float, rounds: int) -> Model:
    """Fit weights for the ``chosen`` features; ``table`` numbers features by their place among them."""
    toxic = table["toxic"].to_numpy().astype(float)
    if not len(toxic) or toxic.min() == toxic.max():
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Model(np.zeros(0, np.int32), np.zeros(0), float(np.log(rate / (1 - rate))))
    rows, pairs = _Rows(table["features"]), table.filter(table["swapped"].is_valid())
    before, after = _Rows(pairs["features"]), _Rows(pairs["swapped"])
    # Adam on the mean log loss, the squared change of scores under a swap, and a ridge.
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(toxic.mean() / (1 - toxic.mean()))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        error = (1 / (1 + np.exp(-np.clip(rows.of_features(w[:-1]) + w[-1], -30, 30))) - toxic) / len(toxic)
        change = 2 * fairness * (before.of_features(w[:-1]) - after.of_features(w[:-1])) / max(before.n, 1)
        slope = np.append(rows.of_rows(error, len(chosen)) + before.of_rows(change, len(chosen))
                          - after.of_rows(change, len(chosen)) + ridge * w[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(chosen.astype(np.int32), w[:-1], float(w[-1]))


def _telling_features(examples: DataFrame, n_features: int) -> np.ndarray:
    """The features whose share of toxic examples differs most from the share among all, in order."""
    n, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    rate = (toxic or 0) / max(n, 1)
    held = (examples.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 3"))
    spread = F.sqrt(F.col("n") * (rate * (1 - rate)) + 1)
    best = held.orderBy((F.abs(F.col("toxic") - F.col("n") * rate) / spread).desc(), "feature").limit(n_features)
    return np.sort(np.array([r.feature for r in best.select("feature").collect()], np.int64))


def _numbered(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Examples with only the chosen features, each given by its place among them."""
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    for batch in batches:
        columns = {"toxic": batch.column("toxic")}
        for name in ("features", "swapped"):
            lists = [None if x.as_py() is None else place[x.values.to_numpy()] for x in batch.column(name)]
            columns[name] = pa.array([x if x is None else x[x >= 0] for x in lists], pa.list_(pa.int32()))
        yield pa.record_batch(columns)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, n_features: int = 1000, fairness: float = 1.0,
          ridge: float = 1e-4, rounds: int = 300) -> Model:
    """Fit the classifier on the texts of ``docs (doc_id, text, ...)`` that ``labels (doc_id, toxic)`` covers.

    About ``max_examples`` labels are used, chosen by a hash of doc_id before any text is read; all, if there are no
    more. Rows with a null label are left out. Without labels of both kinds the model gives every text the same
    score. ``fairness`` weighs the penalty on score changes under a swap of groups."""
    shared_folder(docs.sparkSession)
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_examples / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                .mapInArrow(_examples, "toxic int, features array<int>, swapped array<int>").checkpoint())
    features = _telling_features(examples, n_features)
    table = examples.mapInArrow(partial(_numbered, chosen=features), examples.schema).toArrow()
    return _fit(table, features, fairness, ridge, rounds)


def _score(batches: Iterator[pa.RecordBatch], model: Model, into: str) -> Iterator[pa.RecordBatch]:
    weight = np.zeros(1 << FEATURE_BITS)
    weight[model.features] = model.weights
    for batch in (part for whole in batches for part in pieces(whole, "text", 1 << 21)):
        sums = np.array([weight[_features(set(WORD.findall((t or "").lower())))].sum()
                         for t in batch.column("text").to_pylist()])
        scores = 1 / (1 + np.exp(-np.clip(sums + model.intercept, -30, 30)))
        yield pa.record_batch({c: batch.column(c) for c in batch.schema.names} | {into: pa.array(scores, pa.float64())})


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """``docs (text, ...)`` with a column, named by ``into``, from 0 to 1: how likely the text is toxic.

    Only the text counts. A null or empty text scores like one without any known word. A column of
    that name in the input is replaced."""
    docs = docs.drop(into)
    return docs.mapInArrow(partial(_score, model=model, into=into), docs.withColumn(into, F.lit(0.0)).schema)
