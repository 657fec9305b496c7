"""Phrases whose words stand together more often than their parts would suggest.

Counting every run of words of a large corpus needs far more room than the corpus. Three things keep it small:

1. A phrase can only be frequent if all its parts are. Runs of 1, 2, ... words are sifted in turn, and those that may be
   frequent marked in a bitmap of fixed size. Longer runs are looked at only if their parts are marked. Marks may be too
   many, never too few.
2. Most runs are rare, so sifting them must be cheap: it adds up counts by 44 bits of each run's hash, which are sent
   without the run's words. Only marked runs are then counted exactly, by their words.
3. Phrases are counted in a trie over word ids, 64-bit hashes of words. It is shallow: a path of all words but the last
   leads to a container with the counts of all words that may follow. Containers under very frequent paths burst into
   parts by the next word. Tasks let go of whole containers as sorted runs, one row each, and Spark merges them in
   partitions by path and part. So the path is sent once for all its next words, and no partition gets all
   phrases that begin with a very frequent word.

Words turn back into text only for the phrases that are returned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakefeed.llm import cells
from lakefeed.llm.words import Words, find_words, mix, pieces, shingles, signed
from lakefeed.sources.tables import shared_folder

STOPS = b".,;:!?\n\v\f\r"
FILTER_BITS = 26
SLOT_BITS = 12  # sifted hashes are dealt by their first 12 bits, and told apart by the next 32
PARTS_BITS = 6  # containers burst into 64 parts


def _language_words(part: pa.RecordBatch) -> tuple[list[str], np.ndarray, Words, np.ndarray, np.ndarray]:
    """Languages, and per word: its language, its hash within that language, and the piece of text it stands in."""
    langs = part.column("lang").dictionary_encode()
    names = langs.dictionary.to_pylist()
    words = find_words(part.column("text"), lower=True, apart=b" \t" + STOPS)
    row = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
    lang = langs.indices.to_numpy()[row]
    salts = mix(np.array([zlib.crc32(x.encode()) + 1 for x in names], np.uint64))
    stop = np.zeros(256, bool)
    stop[list(STOPS)] = True
    piece = np.searchsorted(np.flatnonzero(stop[words.data]), words.first) + row
    return names, lang, words, mix(words.hashes ^ salts[lang]) if len(row) else words.hashes, piece


def _hash(words: np.ndarray, size: int) -> np.ndarray:
    return words if size == 1 else shingles(words, size, seed=10 + size)


def _runs(words: np.ndarray, piece: np.ndarray, size: int, marked: np.ndarray) -> np.ndarray:
    """Where runs of ``size`` words within one piece begin whose shorter parts are marked as frequent."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    frequent = cells.contains(marked, cells.cell_of(_hash(words, size - 1), FILTER_BITS))
    return np.flatnonzero((piece[:n] == piece[size - 1:]) & frequent[:n] & frequent[1:n + 1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words for each slice of the input; the null word counts all."""
    for batch in batches:
        for part in pieces(batch, "text"):
            names, lang, _, words, _ = _language_words(part)
            key, first, n = np.unique(words, return_index=True, return_counts=True)
            names = np.array(names, object)
            totals = np.bincount(lang, minlength=len(names)) if len(lang) else np.zeros(len(names), np.int64)
            yield pa.record_batch({"lang": pa.array(names, pa.string()), "word": pa.nulls(len(names), pa.int64()), "n": totals})
            yield pa.record_batch({"lang": pa.array(names[lang[first]], pa.string()), "word": signed(key), "n": n})


def _sift_runs(batches: Iterator[pa.RecordBatch], size: int, marks) -> Iterator[pa.RecordBatch]:
    """Counts of runs by a part of their hash: a row for each slot, with the next bits of all hashes in it."""
    for batch in batches:
        for part in pieces(batch, "text"):
            _, _, _, words, piece = _language_words(part)
            key, n = np.unique(_hash(words, size)[_runs(words, piece, size, marks.value)] >> np.uint64(32 - SLOT_BITS), return_counts=True)
            slot = (key >> np.uint64(32)).astype(np.int32)
            head = np.flatnonzero(np.diff(slot, prepend=-1))
            ends = pa.array(np.append(head, len(key)).astype(np.int32))
            yield pa.record_batch({
                "slot": slot[head], "hash": pa.ListArray.from_arrays(ends, pa.array(key.astype(np.uint32).view(np.int32))),
                "n": pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))})


def _count_runs(batches: Iterator[pa.RecordBatch], marks: list) -> Iterator[pa.RecordBatch]:
    """Containers of counted runs that are marked: a path of words, and what follows it how often.

    All sizes are counted for each slice of the input, so slices are smaller here."""
    for batch in batches:
        for part in pieces(batch, "text", most_bytes=1 << 22):
            _, _, _, words, piece = _language_words(part)
            for size in range(2, len(marks) + 1):
                shorter, own = marks[size - 2].value, marks[size - 1].value
                at, run = _runs(words, piece, size, shorter), _hash(words, size)
                at = at[cells.contains(own, cells.cell_of(run[at], FILTER_BITS))]
                yield _containers(words, at, run[at], size, shorter)


def _containers(words: np.ndarray, at: np.ndarray, run: np.ndarray, size: int, marked: np.ndarray) -> pa.RecordBatch:
    """The runs of ``size`` words that begin ``at`` some words, with their hashes ``run``, counted in containers."""
    _, first, n = np.unique(run, return_index=True, return_counts=True)
    at = at[first]
    path, tail = _hash(words, size - 1)[at], words[at + size - 1]
    burst = cells.contains(marked, cells.cell_of(path, FILTER_BITS) + (1 << FILTER_BITS))
    own = np.where(burst, tail >> np.uint64(64 - PARTS_BITS), 0).astype(np.int32)
    order = np.lexsort((tail, own, path))
    at, n, path, tail, own = at[order], n[order], path[order], tail[order], own[order]
    head = np.flatnonzero(np.append(True, (np.diff(path) != 0) | (np.diff(own) != 0))[:len(at)])
    ends = pa.array(np.append(head, len(at)).astype(np.int32))
    paths = np.stack([words[at[head] + i] for i in range(size - 1)], axis=1).ravel()
    return pa.record_batch({
        "path": pa.ListArray.from_arrays(pa.array((np.arange(len(head) + 1) * (size - 1)).astype(np.int32)), pa.array(signed(paths))),
        "part": own[head], "word": pa.ListArray.from_arrays(ends, pa.array(signed(tail))),
        "n": pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))})


def _marks(frequent: DataFrame, cell: Column, burst: int):
    """The cells of frequent runs, and of those so frequent that what follows them comes in parts, for all tasks."""
    both = F.array(cell, F.when(F.col("n") > burst, cell + (1 << FILTER_BITS)))
    marked = frequent.select(F.explode(both).alias("cell")).where("cell is not null")
    return frequent.sparkSession.sparkContext.broadcast(cells.bitmap(marked, "cell", FILTER_BITS + 1))


class Counts(NamedTuple):
    """Counts of frequent phrases ``(words, n)``, of frequent words ``(lang, word, n)``, and of all words ``(lang, n)``."""

    phrases: DataFrame
    words: DataFrame
    totals: DataFrame


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30, burst: int = 100_000) -> Counts:
    """Count all runs of 1 to ``longest`` words in ``docs (lang, text, ...)`` that occur at least ``least`` times.

    Words are given by their ids, which differ between languages. What follows a run that occurs more than ``burst``
    times is counted in parts; the result is the same for every value."""
    spark = docs.sparkSession
    shared_folder(spark)
    docs = _texts(docs)
    counted = (docs.mapInArrow(_count_words, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
               .where((F.col("n") >= least) | F.col("word").isNull()).checkpoint())
    words = counted.where("word is not null")
    marks = [_marks(words, F.shiftrightunsigned("word", 64 - FILTER_BITS), burst)]
    cell = F.shiftleft("slot", FILTER_BITS - SLOT_BITS).bitwiseOR(F.shiftrightunsigned("hash", 32 + SLOT_BITS - FILTER_BITS))
    for size in range(2, longest + 1):
        runs = docs.mapInArrow(partial(_sift_runs, size=size, marks=marks[-1]), "slot int, hash array<int>, n array<int>")
        sums = runs.repartition("slot").select("slot", F.inline(F.arrays_zip("hash", "n"))).groupBy("slot", "hash").agg(F.sum("n").alias("n"))
        marks.append(_marks(sums.where(F.col("n") >= least), cell, burst))
    runs = docs.mapInArrow(partial(_count_runs, marks=marks), "path array<long>, part int, word array<long>, n array<int>")
    longer = (runs.repartition("path", "part").select("path", "part", F.inline(F.arrays_zip("word", "n")))
              .groupBy("path", "part", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
              .select(F.concat("path", F.array("word")).alias("words"), "n").checkpoint())
    phrases = words.select(F.array("word").alias("words"), "n").unionByName(longer)
    return Counts(phrases, words, counted.where("word is null").select("lang", "n"))


def _spell(batches: Iterator[pa.RecordBatch], wanted) -> Iterator[pa.RecordBatch]:
    """The texts of the marked words, once for each slice of the input."""
    for batch in batches:
        for part in pieces(batch, "text"):
            _, _, found, words, _ = _language_words(part)
            key, first = np.unique(words, return_index=True)
            own = cells.contains(wanted.value, cells.cell_of(key, FILTER_BITS))
            begin, end = found.first[first[own]].tolist(), found.end[first[own]].tolist()
            yield pa.record_batch({"word": signed(key[own]), "text": pa.array(
                [found.data[a:b].tobytes().lower().decode() for a, b in zip(begin, end, strict=True)], pa.string())})


def spell_phrases(phrases: DataFrame, docs: DataFrame, longest: int) -> DataFrame:
    """``phrases (words, ...)`` with a column ``phrase``: the words' texts, joined by spaces."""
    wanted = phrases.select(F.explode("words").alias("word")).select(F.shiftrightunsigned("word", 64 - FILTER_BITS).alias("cell"))
    marks = docs.sparkSession.sparkContext.broadcast(cells.bitmap(wanted, "cell", FILTER_BITS))
    texts = _texts(docs).mapInArrow(partial(_spell, wanted=marks), "word long, text string").groupBy("word").agg(F.min("text").alias("text")).checkpoint()
    for i in range(longest):
        phrases = phrases.withColumn("word", F.get("words", F.lit(i))).join(texts.withColumnRenamed("text", f"text{i}"), "word", "left").drop("word")
    names = [f"text{i}" for i in range(longest)]
    return phrases.withColumn("phrase", F.concat_ws(" ", *names)).drop(*names)


def _first(rows: DataFrame, order: list[Column], top: int, place: Column) -> DataFrame:
    """Each language's rows whose ``place`` in an order is ``top`` at most, with that place as ``rank``.

    Parts of a language are cut first, so that one task needn't sort all its rows."""
    part = rows.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(64)))
    part = part.withColumn("rank", place.over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    return part.drop("part").withColumn("rank", place.over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def mine_collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``top`` collocations of each language in ``docs (lang, text, ...)``: ``(lang, rank, phrase, a, l, r, n, score)``.

    Words end at spaces and tabs, phrases also at ``.,;:!?`` and line breaks; A-Z count as a-z. Candidates have 2
    to ``longest`` words and occur ``a >= least`` times. Cutting one in two gives parts that occur ``l`` and ``r``
    times and the score ``2000000 * a / (l + r)``, rounded down; the cut with the lowest score counts, then the
    first. A candidate goes when a longer one around it occurs at least ``inside_percent`` in a hundred times as
    often. Ties in rank go to the larger ``a``, then to the smaller phrase. ``n`` counts the language's words. A
    null text has no words, and a null language is ``und``. Repeated rows count each time. Without candidates the
    result is empty."""
    counts = count_phrases(docs, longest, least)
    found = counts.phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    size = F.size("words")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", 1, F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.phrases.select(F.col("words").alias(part), F.col("n").alias(name)), part)
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * 2_000_000, F.col("l").cast("decimal(20,0)") + F.col("r"))
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    def within(n: int) -> Column:
        """All runs of ``n`` words of a longer phrase."""
        starts = F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1)))
        return F.when(size > n, F.transform(starts, lambda i: F.slice("words", i, n)))

    inner = [found.select(F.col("a").alias("around"), F.explode(within(n)).alias("words")) for n in range(2, longest)]
    for more in inner:
        around = more.groupBy("words").agg(F.max("around").alias("around"))
        enough = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * inside_percent
        scored = scored.join(around, "words", "left").where(F.col("around").isNull() | ~enough).drop("around")
    kept = (scored.withColumn("word", F.get("words", F.lit(0))).join(counts.words.select("word", "lang"), "word").drop("word"))
    order = [F.col("cut.score").desc(), F.col("a").desc()]
    best = spell_phrases(_first(kept, order, top, F.rank()).drop("rank").checkpoint(), docs, longest)
    return (_first(best, [*order, F.col("phrase")], top, F.row_number()).join(counts.totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
