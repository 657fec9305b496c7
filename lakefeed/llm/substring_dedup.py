"""Removal of passages that repeat across documents.

A window is a fixed number of consecutive words. A word goes when a window over it also starts in a
document with a smaller doc_id. Nearly all windows are unique, so a count-min sketch sorts them out:

1. Each window has an *anchor*: the run of a few words inside it with the smallest hash. Neighbours
   mostly share theirs, and form a *stretch*. Partitions count stretches by anchor in the cells of a
   sketch, and the merged counts can only overestimate how often a window occurs.
2. Only windows whose cell counts two or more are grouped, by 128 bits of hash, to find the smallest
   doc_id of each. That is exact; the sketch decides what is grouped, not what is removed.

Equal windows have equal anchors, so a stretch travels as one row under its anchor. Where an anchor is
so frequent that its group could fill a task, each window travels alone under its own hash.

``sketch_bits`` bounds the sketch. On a corpus with many more stretches than cells, more windows are
grouped for the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm import cells
from lakefeed.llm.words import hash_words, mix, pieces, shingles, signed

ANCHOR_WORDS = 8
STRETCH_WINDOWS = 1024
NO_ID = 2**63 - 1


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window: the smallest hash of its runs of words."""
    size = min(ANCHOR_WORDS, window)
    low, span, have = shingles(words, size), window - size + 1, 1
    while have < span:
        step = min(have, span - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return mix(low)  # minima are small numbers; mixed, they fill all cells of the sketch


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Slices of the input with all word hashes, each window's text and first word, and each text's first word."""
    for batch in batches:
        for part in pieces(batch, "text"):
            words, starts = hash_words(part.column("text"))
            n = np.maximum(np.diff(starts) - window + 1, 0)
            row = np.repeat(np.arange(len(n)), n)
            first = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            yield part, words, row, first + starts[row], starts


def _stretches(anchors: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where stretches begin: at a new anchor, a new text, and after many windows of one anchor."""
    new = (np.diff(anchors, prepend=~anchors[:1]) != 0) | (np.diff(row, prepend=-1) != 0)
    heads = np.flatnonzero(new)
    since = np.arange(len(row)) - np.repeat(heads, np.diff(heads, append=len(row)))
    return np.flatnonzero(since % STRETCH_WINDOWS == 0)


def _count(batches: Iterator[pa.RecordBatch], window: int, bits: int) -> Iterator[pa.RecordBatch]:
    for _, words, row, at, _ in _windows(batches, window):
        if len(row):
            anchors = _anchors(words, window)[at]
            cell, n = np.unique(cells.cell_of(anchors[_stretches(anchors, row)], bits), return_counts=True)
            yield pa.record_batch({"cell": cell, "n": n})


def _suspects(batches: Iterator[pa.RecordBatch], window: int, bits: int, repeated) -> Iterator[pa.RecordBatch]:
    """The stretches whose cell counts more than one. A task gives repeated rows once.

    Of equal stretches in a slice of the input, only that of the smallest doc_id needs comparing with
    other slices; the others are settled, which ``hashes`` being null says. So a passage that very many
    documents share costs few bytes for each of them."""
    seen: set[int] = set()
    for part, words, row, at, starts in _windows(batches, window):
        keys = part.column("row_key").to_numpy()
        new = np.zeros(len(keys), bool)
        new[np.unique(keys, return_index=True)[1]] = True
        new &= np.array([k not in seen for k in keys.tolist()], bool)
        seen.update(keys.tolist())
        if not new[row].any():
            continue
        anchors = _anchors(words, window)[at]
        heads = _stretches(anchors, row)
        sizes = np.diff(heads, append=len(row))
        cell = cells.cell_of(anchors[heads], bits)
        wanted = new[row[heads]] & cells.contains(repeated.value, cell)
        frequent = cells.contains(repeated.value, cell + (1 << bits))
        own = np.flatnonzero(np.repeat(wanted, sizes))
        if not len(own):
            continue
        first = np.zeros(len(row), bool)
        first[heads] = True
        first, frequent = first[own], np.repeat(frequent, sizes)[own]
        row, at, anchors = row[own], at[own], anchors[own]
        hashes, others = shingles(words, window, seed=3)[at], shingles(words, window, seed=4)[at]
        doc_id = part.column("doc_id").to_numpy()[row]
        settled = _settled(np.flatnonzero(first), anchors, hashes, doc_id)
        # What is left of the stretches of frequent anchors is split into windows.
        alone = frequent & ~settled
        heads = np.flatnonzero(first | alone)
        keys_of = np.where(alone, others, anchors)
        settled |= _settled(heads, keys_of, hashes, doc_id)
        begin, end = _ranges(settled, np.cumsum((np.diff(row, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1)))
        yield pa.record_batch({
            "key": keys[row[begin]], "doc_id": doc_id[begin], "row_key": keys[row[begin]],
            "first_word": (at - starts[row])[begin].astype(np.int32), "n": (end - begin).astype(np.int32),
            "hashes": pa.nulls(len(begin), pa.binary())})
        sizes = np.diff(heads, append=len(own))[~settled[heads]]
        heads, hashes = heads[~settled[heads]], hashes[~settled]
        offsets = np.append(0, np.cumsum(sizes)) * 8
        yield pa.record_batch({
            "key": signed(keys_of[heads]), "doc_id": doc_id[heads], "row_key": keys[row[heads]],
            "first_word": (at - starts[row])[heads].astype(np.int32), "n": sizes.astype(np.int32),
            "hashes": pa.Array.from_buffers(pa.binary(), len(heads), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(hashes)])})


def _settled(heads: np.ndarray, key: np.ndarray, hashes: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Per window, whether its stretch equals one of a smaller doc_id."""
    key, doc_id, total = key[heads], doc_id[heads], np.add.reduceat(hashes, heads)
    order = np.lexsort((doc_id, total, key))
    later = np.zeros(len(heads), bool)
    later[order] = _is_later(key[order], total[order], doc_id[order])
    return np.repeat(later, np.diff(heads, append=len(hashes)))


def _ranges(chosen: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of chosen entries within a group."""
    edge = np.diff(group, prepend=-1, append=-1) != 0
    begin = chosen & (edge[:-1] | ~np.append(False, chosen[:-1]))
    end = chosen & (edge[1:] | ~np.append(chosen[1:], False))
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def _is_later(key: np.ndarray, value: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Which of the sorted entries equal one of a smaller doc_id."""
    head = _heads(key, value)
    return doc_id > doc_id[np.maximum.accumulate(np.where(head, np.arange(len(key)), 0))]


def _heads(key: np.ndarray, value: np.ndarray) -> np.ndarray:
    head = np.ones(len(key), bool)
    head[1:] = (key[1:] != key[:-1]) | (value[1:] != value[:-1])
    return head


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows to remove, as ranges, of stretches sorted by key and doc_id."""
    last_key, known = None, (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for batch in batches:
        yield batch.filter(batch.column("hashes").is_null()).select(["row_key", "first_word", "n"])
        batch = batch.filter(batch.column("hashes").is_valid())
        if not batch.num_rows:
            continue
        keys, doc_ids, row_keys, firsts, sizes = (
            batch.column(c).to_numpy() for c in ("key", "doc_id", "row_key", "first_word", "n"))
        # The smallest doc_ids of the last key's windows may stand in earlier batches.
        carried = known if last_key == keys[0] else tuple(x[:0] for x in known)
        n = len(carried[0])
        key = np.append(np.full(n, keys[0]), np.repeat(keys, sizes))
        value = np.append(carried[0], np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.uint64))
        doc_id = np.append(carried[1], np.repeat(doc_ids, sizes))
        order = np.lexsort((doc_id, value, key))
        later = np.zeros(len(order), bool)
        later[order] = _is_later(key[order], value[order], doc_id[order])
        smallest = order[_heads(key[order], value[order]) & (key[order] == keys[-1])]
        last_key, known = keys[-1], (value[smallest], doc_id[smallest])

        later = later[n:]
        stretch = np.repeat(np.arange(len(keys)), sizes)
        before = np.cumsum(sizes) - sizes
        begin, end = _ranges(later, stretch)
        own = stretch[begin]
        yield pa.record_batch({"row_key": row_keys[own], "first_word": (firsts[own] + begin - before[own]).astype(np.int32),
                               "n": (end - begin).astype(np.int32)})


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if ranges.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                first, n = (ranges.values.field(c).to_numpy() for c in ("first_word", "n"))
                np.add.at(edges, first, 1)
                np.add.at(edges, first + n + window - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                               "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = 50, sketch_bits: int = 27, frequent: int = 10_000) -> DataFrame:
    """Per row of ``docs (doc_id, text, ...)``: ``(doc_id, n_words, n_removed, text)``.

    ``text`` is what stays, joined by single spaces. Words end at ASCII white space and are compared
    unchanged. Windows are judged on the input, not on what other removals leave. A null text has no
    words. Rows with a null doc_id come after all others: they lose what any document with an id
    holds, and take nothing from one another. Rows that repeat a doc_id take nothing from one
    another either. An empty table gives an empty result. Windows whose anchor may occur more than
    ``frequent`` times are grouped one by one; the result is the same for every value."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    counts = (docs.select("text").mapInArrow(partial(_count, window=window, bits=sketch_bits), "cell long, n long")
              .groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1"))
    # One bitmap: its first half says which cells are repeated, its second half which are frequent.
    marks = counts.select(F.explode(F.when(F.col("n") > frequent, F.array("cell", F.col("cell") + (1 << sketch_bits)))
                                    .otherwise(F.array("cell"))).alias("cell"))
    repeated = spark.sparkContext.broadcast(cells.bitmap(marks, "cell", sketch_bits + 1))
    suspects = (docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
                .mapInArrow(partial(_suspects, window=window, bits=sketch_bits, repeated=repeated),
                            "key long, doc_id long, row_key long, first_word int, n int, hashes binary"))
    removed = (suspects.repartition("key").sortWithinPartitions("key", "doc_id")
               .mapInArrow(_later, "row_key long, first_word int, n int")
               .groupBy("row_key").agg(F.collect_list(F.struct("first_word", "n")).alias("ranges")))
    return (docs.join(removed, "row_key", "left").select("doc_id", "text", "ranges")
            .mapInArrow(partial(_remove, window=window), "doc_id long, n_words long, n_removed long, text string"))
