"""Removal of long byte strings that occur earlier in a corpus, with a growing family of suffix arrays.

A full suffix array needs several times the room of its text. Here it is sampled: of all places in a window of
``length`` bytes, the one whose next bytes have the smallest hash is its *anchor*. Equal windows have equal
anchors, so suffixes that start at anchors find every repeated window. Neighbouring windows share their anchor and
form a *stretch*; a row of an array holds the text of one, as the suffix from the anchor on and the bytes before it.

Most stretches need no row. Those whose anchor occurs once in the corpus repeat nothing, and those that equal an
earlier stretch as a whole repeat all of it: hashes settle both. What is left stands around the edges of copied text,
and is added to the index in batches. A batch is scanned together with the arrays that exist, in suffix order: common
beginnings of neighbouring suffixes, and common endings of what stands before them, give all windows that an
earlier row has as well. Then the batch becomes an array of its own, and is merged with those of equal size, so
that ``n`` batches leave about ``log2(n)`` arrays and no row is rewritten more often than that. Rows whose windows
all occur earlier are not kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeed.llm import cells
from lakefeed.llm.words import gather, mix, pieces, shingles, signed, text_bytes
from lakefeed.sources.tables import shared_folder, table_scan

BEGIN = 32  # bytes that an anchor is chosen by
BLOCK = 1 << 20
PLACES = np.uint64((1 << 21) - 1)
NO_ID = 2**63 - 1
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
# One row of an array: ``suffix`` starts at byte ``at`` of a document, after ``before``, and stands for the windows
# that start ``low`` to ``high`` bytes before it. In rows that only report ``n`` repeated windows from ``at`` on,
# ``suffix`` is null.
ROW = pa.schema([("key", pa.int64()), ("suffix", pa.binary()), ("before", pa.binary()), ("low", pa.int32()), ("high", pa.int32()),
                 ("doc_id", pa.int64()), ("row_key", pa.int64()), ("at", pa.int64()), ("n", pa.int32()), ("age", pa.int32())])
ROW_DDL = "key long, suffix binary, before binary, low int, high int, doc_id long, row_key long, at long, n int, age int"


def _stretches(texts: pa.Array, length: int, split: tuple[np.ndarray, int] | None = None) -> tuple[np.ndarray, ...]:
    """All stretches of some texts: the first and last window, the anchor, its hash, and the hashes of both windows.

    The anchors in ``split``, a bitmap and its size, are so frequent that each of their windows is a stretch of its
    own, under its own hash. Work goes in blocks, so that memory does not grow with the length of a text."""
    data, offsets = text_bytes(texts)
    closed = np.zeros(len(data) + 1, np.int8)  # where no window of one text begins
    np.add.at(closed, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(closed, offsets[1:], -1)
    np.cumsum(closed, out=closed)
    begin, found = min(BEGIN, length), []
    for start in range(0, len(data) - length + 1, BLOCK):
        values = BYTES[data[start:start + BLOCK + length - 1]]
        hashes = shingles(values, begin)
        low, span, have = hashes & ~PLACES | np.arange(len(hashes), dtype=np.uint64), length - begin + 1, 1
        while have < span:
            step = min(have, span - have)
            low = np.minimum(low[:-step], low[step:])
            have += step
        free = closed[start:start + len(low)] == 0
        anchor = np.where(free, (low & PLACES).astype(np.int64), -1)
        edge = np.flatnonzero(np.diff(anchor, prepend=-2))
        own = free[edge]
        first, last = edge[own], (np.append(edge[1:], len(anchor)) - 1)[own]
        anchor, windows = anchor[first], shingles(values, length, seed=3)
        key = mix(hashes[anchor])
        if split:
            alone = cells.contains(split[0], cells.cell_of(key, split[1]))
            if alone.any():
                sizes = np.where(alone, last - first + 1, 1)
                each = np.repeat(np.arange(len(first)), sizes)
                place, alone = gather(np.arange(len(windows)), first, sizes), alone[each]
                first, last = np.where(alone, place, first[each]), np.where(alone, place, last[each])
                anchor = np.where(alone, place, anchor[each])
                key = np.where(alone, shingles(values, length, seed=4)[place], key[each])
        found.append((first + start, last + start, anchor + start, key, windows[first], windows[last]))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    first, last, anchor, key, one, two = (np.concatenate(x) for x in zip(*found, strict=True))
    head = np.append(True, (np.diff(anchor) != 0) | (first[1:] != last[:-1] + 1))[:len(first)]  # a block may cut a stretch
    tail = np.append(head[1:], True)[:len(first)]
    return first[head], last[tail], anchor[head], key[head], one[head], two[tail]


def _bits(n: int) -> int:
    """Size of a bitmap, as a power of two, in which ``n`` cells fill a sixteenth at most; 64 MB hold the largest."""
    return min(29, max(16, (16 * n).bit_length()))


def _count(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """How many stretches have each anchor."""
    for batch in batches:
        for part in pieces(batch, "text"):
            key, n = np.unique(_stretches(part.column("text"), length)[3], return_counts=True)
            yield pa.record_batch({"key": signed(key), "n": n.astype(np.int32)})


def _open_cell(row_key: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
    """The cell of a stretch, by the document's key and the place of its first window."""
    return (row_key.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64) ^ (at & ((1 << bits) - 1))


def _spans(batches: Iterator[pa.RecordBatch], length: int, repeated, frequent) -> Iterator[pa.RecordBatch]:
    """Stretches whose anchor occurs more than once, by hash.

    ``whole`` is null for those that equal an earlier one in the same slice of the input."""
    for batch in batches:
        for part in pieces(batch, "text"):
            first, last, anchor, key, one, two = _stretches(part.column("text"), length, frequent.value)
            offsets = text_bytes(part.column("text"))[1]
            # Windows that stand alone are under other hashes than those counted, and all stay.
            own = cells.contains(repeated.value[0], cells.cell_of(key, repeated.value[1])) | (first == last) & (anchor == first)
            first, last, anchor, key, one, two = (x[own] for x in (first, last, anchor, key, one, two))
            row = np.searchsorted(offsets, first, "right") - 1
            doc_id, row_key = (part.column(c).to_numpy()[row] for c in ("doc_id", "row_key"))
            at, n = first - offsets[row], last - first + 1
            whole = mix(one + mix(two + mix((n * 1000 + anchor - first).astype(np.uint64))))
            order = np.lexsort((at, row_key, doc_id, whole))
            head = np.append(True, np.diff(whole[order]) != 0)[:len(order)]
            earliest = np.empty(len(order), np.int64)
            earliest[order] = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
            settled = (row_key != row_key[earliest]) | (at != at[earliest])
            yield pa.record_batch({"key": np.where(settled, row_key, signed(key)), "whole": pa.array(signed(whole), mask=settled),
                                   "doc_id": doc_id, "row_key": row_key, "at": at.astype(np.int32), "n": n.astype(np.int32)})


def _binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(gather(data, starts, sizes))])


def _suffixes(batches: Iterator[pa.RecordBatch], length: int, chosen=None) -> Iterator[pa.RecordBatch]:
    """Sampled suffixes: those of all stretches, or of the ``chosen`` ones."""
    for batch in batches:
        for part in pieces(batch, "text"):
            first, last, anchor, key, _, _ = _stretches(part.column("text"), length)
            data, offsets = text_bytes(part.column("text"))
            row = np.searchsorted(offsets, first, "right") - 1
            doc_id, row_key = (part.column(c).to_numpy()[row] for c in ("doc_id", "row_key"))
            own = np.arange(len(first)) if chosen is None else np.flatnonzero(
                cells.contains(chosen.value[0], _open_cell(row_key, first - offsets[row], chosen.value[1])))
            first, last, anchor, key, row, doc_id, row_key = (x[own] for x in (first, last, anchor, key, row, doc_id, row_key))
            zero = pa.array(np.zeros(len(own), np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array(signed(key)), _binary(data, anchor, last + length), _binary(data, first, anchor),
                pa.array((anchor - last).astype(np.int32)), pa.array((anchor - first).astype(np.int32)), pa.array(doc_id),
                pa.array(row_key), pa.array(anchor - offsets[row]), zero, zero], schema=ROW)


def _reports(row_key: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows that report repeated windows."""
    none = {f.name: pa.nulls(len(at), f.type) for f in ROW}
    return pa.RecordBatch.from_pydict(none | {"key": pa.array(row_key), "row_key": pa.array(row_key), "at": pa.array(at.astype(np.int64)),
                                              "n": pa.array(n.astype(np.int32))}, schema=ROW)


def _common(texts: np.ndarray) -> np.ndarray:
    """How many first bytes each of the rows of a matrix shares with the row before it."""
    differ = texts[1:] != texts[:-1]
    return np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), texts.shape[1]))


def _matrix(values: pa.Array, width: int, backwards: bool = False) -> np.ndarray:
    """Binary values as rows of equal width, filled up with zeros."""
    texts = values.to_pylist()
    return np.frombuffer(b"".join((t[::-1] if backwards else t).ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)


def _match(rows: pa.RecordBatch, length: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Reports of windows in new rows that an earlier row has, and which rows hold a window that none has.

    ``rows`` come in suffix order. A window that starts ``k`` bytes before its anchor equals another if the suffixes
    share ``length - k`` bytes and the texts before them the last ``k``."""
    n = len(rows)
    low, high, at, age, doc_id, row_key = (rows.column(c).to_numpy() for c in ("low", "high", "at", "age", "doc_id", "row_key"))
    after = _common(_matrix(rows.column("suffix"), length))
    width = max(1, int(high.max()))
    before = _matrix(rows.column("before"), width, backwards=True)
    by_before = np.lexsort(before.T[::-1])
    shared = _common(before[by_before])
    place = np.empty(n, np.int64)
    place[by_before] = np.arange(n)
    order = np.lexsort((at, row_key, doc_id, age == 0))
    novel, found = np.zeros(n, bool), []
    for k in range(int(low.min()), int(high.max()) + 1):
        own = order[(low[order] <= k) & (k <= high[order])]
        if not len(own):
            continue
        pair = np.cumsum(after < length - k)[own] * (n + 1) + np.cumsum(shared < k)[place[own]]
        _, first, group = np.unique(pair, return_index=True, return_inverse=True)
        first = own[first[group]]
        repeated = (row_key[own] != row_key[first]) | (at[own] != at[first])
        novel[own[~repeated]] = True
        new = own[repeated & (age[own] == 0)]
        found.append((row_key[new], at[new] - k))
    row_key, at = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((at, row_key))
    row_key, at = row_key[order], at[order]
    edge = np.flatnonzero(np.append(True, (np.diff(row_key) != 0) | (np.diff(at) != 1))[:len(at)])
    return _reports(row_key[edge], at[edge], np.diff(edge, append=len(at))), novel


def _scan(batches: Iterator[pa.RecordBatch], length: int, merged: int) -> Iterator[pa.RecordBatch]:
    """Scan new and old rows in suffix order: reports, and the rows of the array that the new ones become a part of.

    Old rows with an ``age`` above ``merged`` stay where they are."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for part in rows.combine_chunks().to_batches():
            key = part.column("key").to_numpy()
            alone = np.append(True, np.diff(key) != 0) & np.append(np.diff(key) != 0, True)
            yield part.filter(pa.array(alone & (part.column("age").to_numpy() <= merged)))
            if len(part := part.filter(pa.array(~alone))):
                reports, novel = _match(part, length)
                yield reports
                yield part.filter(pa.array(novel & (part.column("age").to_numpy() <= merged)))

    for batch in batches:
        batch = pa.RecordBatch.from_arrays(batch.columns, schema=ROW)
        yield batch.filter(batch.column("suffix").is_null())
        batch = batch.filter(batch.column("suffix").is_valid())
        if not len(batch):
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))  # rows of the last key may go on in the next batch
        if held and held[0].column("key")[0].as_py() != key[0] or cut:
            yield from settle(pa.Table.from_batches([*held, batch.slice(0, cut)], schema=ROW))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from settle(pa.Table.from_batches(held, schema=ROW))


class SuffixIndex:
    """Sampled suffix arrays of the batches added so far, as tables in the shared folder."""

    def __init__(self, spark, length: int = 100):
        self.spark, self.length = spark, length
        self.folder = f"{shared_folder(spark)}/suffixes-{uuid.uuid4().hex}"
        self.arrays: list[tuple[int, DataFrame]] = []  # how many batches each holds, the largest first
        self.batches = 0

    def suffixes(self, docs: DataFrame, chosen=None) -> DataFrame:
        """The sampled suffixes of ``docs (doc_id, row_key, text)``: what ``add`` takes."""
        return docs.mapInArrow(partial(_suffixes, length=self.length, chosen=chosen), ROW_DDL)

    def add(self, rows: DataFrame) -> DataFrame:
        """Add sampled suffixes; returns their windows that occur earlier, as ranges ``(row_key, at, n)``.

        All batches added before count as earlier, whatever their ids."""
        self.batches += 1
        size, equal = 1, 0
        while equal < len(self.arrays) and self.arrays[-1 - equal][0] == size:
            size, equal = size * 2, equal + 1
        for i, (_, array) in enumerate(reversed(self.arrays), 1):
            rows = rows.unionByName(array.withColumn("age", F.lit(i)))
        path = f"{self.folder}/{self.batches}"
        (rows.repartition("key").sortWithinPartitions("key", "suffix")
         .mapInArrow(partial(_scan, length=self.length, merged=equal), ROW_DDL).write.parquet(path))
        result = table_scan(self.spark, path)
        self.arrays = [*self.arrays[:len(self.arrays) - equal], (size, result.where("suffix is not null"))]
        return result.where("suffix is null").select("row_key", "at", "n")


def _sent(keys: DataFrame, cell) -> object:
    """The cells of a table's rows as a bitmap sized by their number, sent to all executors."""
    bits = _bits(keys.count())
    return keys.sparkSession.sparkContext.broadcast((cells.bitmap(keys.select(cell(bits).alias("cell")), "cell", bits), bits))


def _settle(docs: DataFrame, length: int, frequent: int, path: str) -> DataFrame:
    """Stretches that hashes tell to be repeated (``open`` is false), and those that need a look at the text."""
    counts = (docs.select("text").mapInArrow(partial(_count, length=length), "key long, n int")
              .groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    counts.write.parquet(f"{path}/anchors")
    counts = table_scan(docs.sparkSession, f"{path}/anchors")

    def cell(bits: int):
        return F.shiftrightunsigned("key", 64 - bits)

    spans = docs.mapInArrow(partial(_spans, length=length, repeated=_sent(counts, cell), frequent=_sent(counts.where(F.col("n") > frequent), cell)),
                            "key long, whole long, doc_id long, row_key long, at int, n int")
    equal = Window.partitionBy("key", "whole").orderBy("doc_id", "row_key", "at")
    judged = (spans.withColumn("place", F.rank().over(equal)).withColumn("head", (F.row_number().over(equal) == 1).cast("int"))
              .withColumn("different", F.sum("head").over(Window.partitionBy("key"))))
    repeated = F.col("whole").isNull() | (F.col("place") > 1)
    judged.where(repeated | (F.col("different") > 1)).select("row_key", "at", "n", (~repeated).alias("open")).write.parquet(f"{path}/stretches")
    return table_scan(docs.sparkSession, f"{path}/stretches")


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int32)
            if ranges.is_valid:
                at, n = (ranges.values.field(c).to_numpy() for c in ("at", "n"))
                np.add.at(edges, at, 1)
                np.add.at(edges, at + n + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            out.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.record_batch({"doc_id": batch.column("doc_id")} | {
            c: pa.array(v, pa.binary() if c == "kept" else pa.int64()) for c, v in zip(("n_bytes", "n_removed", "n_spans", "kept"), columns, strict=True)})


def remove_repeated_bytes(docs: DataFrame, length: int = 100, batches: int = 4, frequent: int = 10_000) -> DataFrame:
    """Per row of ``docs (doc_id, text, ...)``: ``(doc_id, n_bytes, n_removed, n_spans, kept)``.

    A byte of a text's UTF-8 goes when a string of ``length`` bytes over it also starts earlier, in a smaller doc_id or
    further up in the same document. Strings are judged on the input, overlap, and never cross documents. ``kept``
    holds the bytes that stay, and ``n_spans`` counts the removed runs. A null text is empty. Rows with a null doc_id come
    last. Rows with the same doc_id and text count as one document, and different texts under one doc_id follow one
    another in a fixed order. An empty table gives an empty result. ``batches`` and ``frequent`` do not change it."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    ordered = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    index = SuffixIndex(spark, length)
    settled = _settle(ordered, length, frequent, index.folder)
    chosen = _sent(settled.where("open"), lambda bits: F.shiftrightunsigned("row_key", 64 - bits).bitwiseXOR(F.col("at").bitwiseAND((1 << bits) - 1)))
    index.suffixes(ordered, chosen).write.parquet(f"{index.folder}/suffixes")
    suffixes = table_scan(spark, f"{index.folder}/suffixes")
    cuts = suffixes.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0] if batches > 1 else []
    bounds = [-1 - 2**63, *sorted(set(cuts or [])), NO_ID]
    removed = settled.where("not open").select("row_key", F.col("at").cast("long").alias("at"), "n")
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        removed = removed.unionByName(index.add(suffixes.where(F.col("doc_id").between(max(low + 1, -2**63), high))))
    removed = removed.groupBy("row_key").agg(F.collect_list(F.struct("at", "n")).alias("ranges"))
    return (docs.join(removed, "row_key", "left").select("doc_id", "text", "ranges")
            .mapInArrow(partial(_remove, length=length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
