"""Similarity join of texts on their word n-grams, whole and exact.

Two texts link when the Jaccard similarity of their sets of word n-grams (shingles) reaches a
percentage. ``similar_texts`` returns the connected components of those links.

1. A *class* is one distinct set of shingles; copies of a text are one class, not many pairs.
2. Sets at the asked similarity share at least one of their first few shingles under any common
   order. Putting frequent shingles last keeps passages that many texts share from bringing them
   all together. Frequencies are counted over all texts, in so many cells that a shingle of a few
   texts still stands out among millions of texts; else long texts would meet by chance, all in one group.
3. Classes that meet on such a shingle are paired where sizes and short bitmap signatures cannot
   rule out a link. Long texts pass by chance, and in a large corpus chance would hold nearly all of
   them together. So each pair is tested by itself, on signatures with as many bits as a set has
   shingles, before pairs are put together to groups. Only where many classes meet on one shingle
   are they grouped first, and their signatures compared in tiles.
4. Each group is cut into tiles: bands of similar set sizes, and blocks of bounded size within a
   band. In a tile, bit counts bound the overlap of two sets from above: pairs that pass the bound
   have their sorted arrays intersected. Classes that a tile has already connected are not compared.

A signature holds, per cell, whether the set has an odd number of shingles there. Cells where two
signatures differ each hold a shingle that only one set has, so ``d`` such cells leave an overlap
of at most ``(n1 + n2 - d) / 2``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm import cells
from lakefeed.llm.components import connected_components
from lakefeed.llm.words import hash_words, mix, pieces, shingles, signed
from lakefeed.sources.tables import shared_folder

FREQUENCY_BITS = 24
FREQUENCY_BLOCK = 1 << 16
TEXT_BITS = 24
SIGNATURE = [f"bits{i}" for i in range(4)]
PAIR_ROWS = 32
RUN_ROWS = 4096
BLOCK_CLASSES = 128
BLOCK_SHINGLES = 1_000_000


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the input with the sorted distinct shingle hashes of every text."""
    for batch in batches:
        for part in pieces(batch, "text", 1 << 21):
            hashed, starts = hash_words(part.column("text"), lower=True)
            every, sets = shingles(hashed, words), []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                # A text of fewer words is one shingle; one without words has none.
                sets.append(np.unique(every[a:b - words + 1]) if b - a >= words
                            else shingles(hashed[a:b], max(b - a, 1), seed=2))
            yield part, sets


def _class_of(values: np.ndarray) -> int:
    """A 64-bit name of a set of shingles."""
    total = mix(values + np.uint64(len(values))).sum(dtype=np.uint64, keepdims=True)
    return int(signed(mix(total))[0])


def _new_classes(sets: list[np.ndarray], seen: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    for values in sets:
        if len(values) and (name := _class_of(values)) not in seen:
            seen.add(name)
            yield name, values


def _members(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """A row for each text, then the task's shingles per cell, as rows that hold a block of cells each."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()),
                        ("block", pa.int32()), ("counts", pa.binary())])
    # Each worker holds these, so they take two bytes: what is counted in 60,000 texts is passed on before it overflows.
    totals, n_counted = np.zeros(1 << FREQUENCY_BITS, np.uint16), 0

    def counted() -> Iterator[pa.RecordBatch]:
        for i, counts in enumerate(totals.reshape(-1, FREQUENCY_BLOCK)):
            if counts.any():
                none = pa.nulls(1, pa.int64())
                yield pa.record_batch([none] * 4 + [pa.array([i], pa.int32()), pa.array([pa.compress(counts.tobytes(), "zstd", asbytes=True)])], schema=schema)
        totals.fill(0)

    for part, sets in _sets(batches, words):
        if n_counted + len(sets) > 60_000:
            yield from counted()
            n_counted = 0
        n_counted += len(sets)
        np.add.at(totals, cells.cell_of(np.concatenate(sets), FREQUENCY_BITS), np.uint16(1))
        yield pa.record_batch([
            part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64()),
            pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], schema=schema)
    yield from counted()


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of each block of cells, as logarithms of two bytes."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            counts = pa.decompress(packed.as_buffer(), 2 * FREQUENCY_BLOCK, "zstd")
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint16).astype(np.uint64)
    for block, n in sums.items():
        yield pa.record_batch({"block": pa.array([block], pa.int32()),
                               "levels": pa.array([(1000 * np.log2(n + 1.0)).astype(np.uint16).tobytes()])})


def _packed_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The levels in one byte each, compressed.

    Their steps of 9% are finer than chance spreads the sums of full cells, and keep sums up to 10 apart."""
    for batch in _levels(batches):
        levels = [np.minimum(np.frombuffer(x, np.uint16) // 125, 255).astype(np.uint8) for x in batch.column("levels").to_pylist()]
        yield pa.record_batch({"block": batch.column("block"), "levels": pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in levels])})


class _Frequency:
    """The level of every cell. It passes through the driver and its JVM in packed blocks, which only tasks unpack."""

    def __init__(self, blocks: Broadcast):
        self.blocks = blocks

    @property
    def value(self) -> np.ndarray:
        levels = np.zeros(((1 << FREQUENCY_BITS) // FREQUENCY_BLOCK, FREQUENCY_BLOCK), np.uint8)
        for block, packed in self.blocks.value.items():
            levels[block] = np.frombuffer(pa.decompress(packed, FREQUENCY_BLOCK, "zstd"), np.uint8)
        return levels.ravel()


def signature(values: np.ndarray, n_words: int) -> np.ndarray:
    """Per cell, whether an odd number of the values falls there, as packed 64-bit words."""
    counts = np.bincount((values % np.uint64(64 * n_words)).astype(np.int64), minlength=64 * n_words)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def may_link(rows: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets, as rows ``(size, most, signature...)``, leave room for the asked similarity.

    ``most`` bounds the overlap of a set with any other from above."""
    both = rows[..., 0] + others[..., 0]
    odd = np.bitwise_count((rows[..., 2:] ^ others[..., 2:]).view(np.uint64)).sum(axis=-1, dtype=np.int64)
    overlap = np.minimum((both - odd) // 2, np.minimum(rows[..., 1], others[..., 1]))
    return 100 * overlap >= percent * (both - overlap)


def _index(batches: Iterator[pa.RecordBatch], words: int, percent: int, frequency) -> Iterator[pa.RecordBatch]:
    """A row for each of the first shingles of a class. A task gives each class once."""
    seen: set[int] = set()
    levels = frequency.value
    for _, sets in _sets(batches, words):
        tokens, names, sizes, bitmaps = [], [], [], []
        for name, values in _new_classes(sets, seen):
            first = len(values) - -(-percent * len(values) // 100) + 1
            level = levels[cells.cell_of(values, FREQUENCY_BITS)]
            tokens.append(values[np.argsort(level, kind="stable")[:first]])  # equally frequent ones stay in their own order
            names.append(name)
            sizes.append(len(values))
            bitmaps.append(signature(values, len(SIGNATURE)))
        if tokens:
            times = [len(t) for t in tokens]
            bitmaps = np.repeat(np.array(bitmaps), times, axis=0).view(np.int64)
            n = np.repeat(np.array(sizes, np.int64), times)
            # Two sets also meet on the first shingle they share, and there nothing before it is shared.
            rank = np.arange(len(n)) - np.repeat(np.cumsum(times) - times, times)
            yield pa.record_batch({
                "token": signed(np.concatenate(tokens)), "class": np.repeat(np.array(names, np.int64), times),
                "n": n, "most": n - rank,
                **{c: np.ascontiguousarray(bitmaps[:, i]) for i, c in enumerate(SIGNATURE)}})


def spanning_edges(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that connect 0..n-1 as ``near(i, others)`` does, without testing connected pairs.

    They lead away from the lowest number, so rows sorted by name already hang on their smallest one."""
    left = np.arange(n)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            found = near(i, left)
            yield from ((i, j) for j in left[found])
            queue += list(left[found])
            left = left[~found]


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Edges between classes that share a shingle and may link; rows come sorted by shingle.

    Up to PAIR_ROWS rows of one shingle give every pair that may link. More are ``crowded``: their edges
    only connect what the pairs would. Beyond RUN_ROWS all are joined to the first one, which needs no
    memory for them: a group may so be too large, never too small."""
    columns, kept, long = ["token", "class", "n", "most", *SIGNATURE], None, None

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        nonlocal long
        token, name, rows = rows[:, 0], rows[:, 1], np.ascontiguousarray(rows[:, 2:])
        heads = np.flatnonzero(np.diff(token, prepend=token[0] - 1 if len(token) else 0))
        sizes = np.diff(heads, append=len(token))
        crowded = (sizes > PAIR_ROWS) | (token[heads] == long)
        a, b = [name[:0]], [name[:0]]
        for size in np.unique(sizes[~crowded & (sizes > 1)]):
            one, two = (np.add.outer(heads[~crowded & (sizes == size)], i).ravel() for i in np.triu_indices(size, 1))
            found = may_link(rows[one], rows[two], percent)
            a.append(name[one[found]])
            b.append(name[two[found]])
        n_pairs = sum(map(len, a))
        for head, size in zip(heads[crowded], sizes[crowded], strict=True):
            if size > RUN_ROWS or token[head] == long:
                long = token[head]
                a.append(np.repeat(name[head], size))
                b.append(name[head:head + size])
                continue
            own = slice(head, head + size)
            found = np.array([*spanning_edges(size, lambda i, others, run=rows[own]: may_link(
                run[i], run[others], percent))], np.int64).reshape(-1, 2)
            a.append(name[own][found[:, 0]])
            b.append(name[own][found[:, 1]])
        a = np.concatenate(a)
        return pa.record_batch({"a": a, "b": np.concatenate(b), "crowded": pa.array(np.arange(len(a)) >= n_pairs)})

    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in columns], axis=1)
        rows = rows if kept is None else np.concatenate([kept, rows])
        if not len(rows):
            continue
        last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
        if len(rows) - last > RUN_ROWS or rows[-1, 0] == long:
            yield edges(rows)
            kept = rows[last:last + 1]  # its first class stands for the run from here on
        else:
            yield edges(rows[:last])
            kept = rows[last:]
    if kept is not None:
        yield edges(kept)


def _pack(values: np.ndarray) -> bytes:
    """The first 40 bits of each hash, enough to tell the shingles of two texts apart."""
    return np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    values = np.zeros((len(packed) // 5, 8), np.uint8)
    values[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return values.view(">u8").ravel().astype(np.uint64) >> np.uint64(24)


def _own_signature(values: np.ndarray) -> bytes:
    """A signature with at least as many bits as there are values."""
    return signature(values, 1 << ((len(values) - 1) // 64).bit_length()).tobytes()


def _fold(bits: np.ndarray, n_words: int) -> np.ndarray:
    """The signature with fewer words of the same values."""
    while len(bits) > n_words:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that their own signatures leave possible."""
    for batch in batches:
        found = []
        for n, m, *both in zip(batch.column("n").to_pylist(), batch.column("m").to_pylist(), batch.column("bits"),
                               batch.column("other_bits"), strict=True):
            bits = [np.frombuffer(x.as_buffer(), np.uint64) for x in both]
            n_words = min(map(len, bits))
            one, two = (np.append([size, size], _fold(x, n_words).view(np.int64)) for size, x in zip((n, m), bits, strict=True))
            found.append(bool(may_link(one, two, percent)))
        yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))


def _grouped(batches: Iterator[pa.RecordBatch], words: int, wanted, form: Callable[[np.ndarray], bytes]) -> Iterator[pa.RecordBatch]:
    """The classes of the texts whose cell is wanted, each in the given form. Other texts are not split."""
    seen: set[int] = set()

    def chosen() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(cells.contains(wanted.value, cells.cell_of(keys, TEXT_BITS))))

    for _, sets in _sets(chosen(), words):
        rows = [(name, form(values)) for name, values in _new_classes(sets, seen)]
        yield pa.record_batch({"class": pa.array([r[0] for r in rows], pa.int64()),
                               "shingles": pa.array([r[1] for r in rows], pa.binary())})


def _edges(name: pd.Series, near: Callable[[int, np.ndarray], np.ndarray]) -> pd.DataFrame:
    found = np.array([*spanning_edges(len(name), near)], np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": name.to_numpy()[found[:, 0]], "b": name.to_numpy()[found[:, 1]]})


def _signature_tile(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Edges that connect the classes of a tile as all pairs do that their signatures leave possible."""
    rows = rows.drop_duplicates("class").sort_values("class")
    bits = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    n_words = min(map(len, bits))
    n = rows["n_shingles"].to_numpy()
    bounds = np.column_stack([n, n, np.array([_fold(b, n_words) for b in bits]).view(np.int64)])
    return _edges(rows["class"], lambda i, others: may_link(bounds[i], bounds[others], percent))


def _tile(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the classes of a tile as all its links do."""
    rows = rows.drop_duplicates("class").sort_values("class")
    sets = [_unpack(x) for x in rows["shingles"]]
    n = np.array([len(s) for s in sets], np.int64)
    n_words = 1 << int(n.max() // 16).bit_length()
    bounds = np.column_stack([n, n, np.array([signature(s, n_words) for s in sets]).view(np.int64)])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        found = may_link(bounds[i], bounds[others], percent)
        for k in np.flatnonzero(found):
            other = sets[others[k]]
            at = np.searchsorted(sets[i], other)
            overlap = int((sets[i][np.minimum(at, n[i] - 1)] == other).sum())
            found[k] = 100 * overlap >= percent * (n[i] + len(other) - overlap)
        return found

    return _edges(rows["class"], near)


def _tiles(groups: DataFrame, percent: int, one_band: bool) -> DataFrame:
    """``(class, n_shingles, tile)``: every two classes of a group whose sizes allow a link share a tile."""
    width = math.log(100 / min(percent, 99)) * 1.001
    sizes = groups.groupBy("component").agg(
        (F.lit(one_band) & (F.count("*") <= BLOCK_CLASSES) & (F.sum("n_shingles") <= BLOCK_SHINGLES)).alias("small"))
    # A small group is one band; in others, sets that may link are in the same band or in neighbours.
    banded = (groups.join(sizes, "component")
              .withColumn("band", F.when(F.col("small"), 0).otherwise(F.floor(F.log("n_shingles") / width)))
              .withColumn("tile_band", F.explode(F.when(F.col("small"), F.array("band"))
                                                 .otherwise(F.array("band", F.col("band") + 1)))))
    blocks = (banded.groupBy("component", "tile_band")
              .agg(F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
                   .alias("blocks"), F.max("band").alias("top"), F.count("*").alias("n"))
              .where("top = tile_band and n > 1").drop("top", "n"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks"))
    return (banded.join(blocks, ["component", "tile_band"])
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("class", "n_shingles", F.struct("component", "tile_band", F.least(own, "other").alias("i"),
                                      F.greatest(own, "other").alias("j")).alias("tile")))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs (doc_id, text, ...)``: its number of shingles and its component.

    Returns ``(doc_id, text_key, n_shingles, component_id, component_key)``. ``text_key`` is xxhash64
    of the text, which tells apart rows that repeat a doc_id; ``component_key`` does so for components,
    and is null without shingles. A-Z are lower-cased and words end at ASCII white
    space. ``component_id`` is the smallest doc_id reachable over links. Repeated rows stay, each
    with the same result. A text of fewer than ``words`` words is one shingle. A null or blank text
    has no shingle and no link: its component is its own doc_id. Null doc_ids are no component's
    smallest unless a component has no other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    read = docs.mapInArrow(partial(_members, words=words), "doc_id long, text_key long, n_shingles long, class long, "
                           "block int, counts binary").checkpoint()
    members = read.where("block is null").drop("block", "counts")
    classes = (members.where("class is not null").groupBy("class")
               .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.min("text_key").alias("text_key")))

    levels = (read.where("block is not null").select("block", "counts").repartition("block")
              .mapInArrow(_packed_levels, "block int, levels binary").toArrow())
    frequency = _Frequency(spark.sparkContext.broadcast(
        dict(zip(levels["block"].to_pylist(), levels["levels"].to_pylist(), strict=True))))
    index = docs.select("text").mapInArrow(partial(_index, words=words, percent=percent, frequency=frequency),
                             "token long, class long, n long, most long, " + ", ".join(f"{c} long" for c in SIGNATURE))
    meetings = (index.repartition("token").sortWithinPartitions("token", "class")
                .mapInArrow(partial(_meet, percent=percent), "a long, b long, crowded boolean")
                .where("a <> b").distinct().checkpoint())

    def forms(names: DataFrame, form: Callable) -> DataFrame:
        """``(class, shingles)`` of at least the named classes, in the given form."""
        wanted = spark.sparkContext.broadcast(cells.bitmap(
            names.join(classes, "class").select(F.shiftrightunsigned("text_key", 64 - TEXT_BITS).alias("cell")), "cell", TEXT_BITS))
        return docs.select("text", "text_key").mapInArrow(partial(_grouped, words=words, wanted=wanted, form=form), "class long, shingles binary")

    def in_tiles(groups: DataFrame, sets: DataFrame, link: Callable, one_band: bool) -> DataFrame:
        """The edges that ``link`` finds in the tiles of each group."""
        groups = groups.join(classes, "class").select("class", "component", "n_shingles")
        return (sets.join(_tiles(groups, percent, one_band), "class").groupBy("tile")
                .applyInPandas(lambda rows: link(rows, percent), "a long, b long"))

    signatures = (forms(meetings.select(F.explode(F.array("a", "b")).alias("class")).distinct(), _own_signature)
                  .dropDuplicates(["class"]).checkpoint())
    sized = signatures.join(classes, "class")
    edges = (meetings.where("not crowded")
             .join(sized.select(F.col("class").alias("a"), F.col("n_shingles").alias("n"), F.col("shingles").alias("bits")), "a")
             .join(sized.select(F.col("class").alias("b"), F.col("n_shingles").alias("m"), F.col("shingles").alias("other_bits")), "b")
             .mapInArrow(partial(_possible, percent=percent), "a long, b long"))
    crowded = meetings.where("crowded")
    if not crowded.isEmpty():
        crowds = connected_components(crowded).withColumnRenamed("node", "class")
        edges = edges.union(in_tiles(crowds, signatures, _signature_tile, one_band=False))
    groups = connected_components(edges).withColumnRenamed("node", "class")
    linked = connected_components(in_tiles(groups, forms(groups, _pack), _tile, one_band=True))
    linked = linked.join(classes, F.col("node") == F.col("class")).select(
        "class", "component", "first_id")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    named = classes.join(linked.join(lowest, "component").select("class", "component", "linked_id"), "class", "left").select(
        "class", F.coalesce("linked_id", "first_id").alias("component_id"),
        F.coalesce("component", "class").alias("component_key"))
    return (members.join(named, "class", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"), "component_key"))


def unique_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when each component keeps the one with its smallest doc_id.

    Rows that repeat both doc_id and text stay or go together. Rows without words all stay."""
    same_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("same_id")
    groups = similar_texts(docs, words, percent).where("component_key is not null").select(same_id, "text_key", "component_key")
    first = groups.groupBy("component_key").agg(F.min(F.struct("same_id", "text_key")).alias("first"))
    dropped = groups.join(first, "component_key").where(F.struct("same_id", "text_key") != F.col("first")).select(
        "same_id", "text_key").distinct()
    return (docs.select(F.struct("*").alias("row"), same_id, F.xxhash64("text").alias("text_key"))
            .join(dropped, ["same_id", "text_key"], "left_anti").select("row.*"))
