"""Byte-level BPE encoding and decoding of a corpus with a given tokenizer.

A byte-level tokenizer splits a text into words and encodes each on its own. Most words repeat, so
each task keeps a table of distinct words: texts are split, a word that is new to the table is
encoded, and its ids are joined back to all positions that hold the word. Decoding joins ids to
a table of the bytes each id stands for. Both tables are joined where the texts are, so neither texts
nor positions are shuffled, and a frequent word costs no more than a rare one. Texts are taken in slices
of about a megabyte, and words no longer in use leave the table when it is full, which bounds the memory
of a task.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakefeed.llm.words import gather, pieces

SLICE_BYTES = 1 << 20
TABLE_WORDS = 50_000  # distinct words that a task keeps the ids of
WORD = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE, UNSURE = range(5)  # kinds of characters


def _read_tokenizer(path: str) -> tuple[str, bytes]:
    """The tokenizer's JSON, and the kind of every character."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    how = spec["pre_tokenizer"] or {}
    if how.get("type") != "ByteLevel" or how.get("add_prefix_space") or not how.get("use_regex", True) or spec["normalizer"]:
        raise ValueError(f"not a plain byte-level tokenizer: {path}")
    every, kinds = "".join(map(chr, range(0x110000))), np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    # The tokenizer's own Unicode tables may not know these as letters or numbers.
    kinds[[ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]] = UNSURE
    return text, kinds.tobytes()


def _tokenizer(text: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_starts(codes: np.ndarray, kinds: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Per character whether a word starts there, as ``WORD`` splits texts that begin at ``heads``."""
    head = np.zeros(len(codes) + 3, bool)
    head[heads] = head[len(codes):] = True
    starts = head.copy()
    starts[1:len(codes)] |= kinds[1:] != kinds[:-1]
    # The last white space before a word stands alone, or begins the word if it is a plain space.
    after = np.flatnonzero(starts[1:len(codes)] & ~head[1:len(codes)] & (kinds[:-1] == SPACE)) + 1
    starts[after - 1] = True
    starts[after[codes[after - 1] == ord(" ")]] = False
    # An apostrophe that begins a word takes these endings with it, and what follows is a new word.
    at = np.flatnonzero((codes == ord("'")) & starts[:len(codes)])
    one, two = (np.where(head[at + i], 0, np.append(codes, [0, 0])[at + i]) for i in (1, 2))
    two[one == 0] = 0
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        found = at[(one == ord(ending[0])) & ((two == ord(ending[-1])) | (len(ending) == 1))]
        starts[found + 1] = False
        starts[found + 1 + len(ending)] = True
    return starts[:len(codes)]


def _encode(batches: Iterator[pa.RecordBatch], source) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core; more threads only hold memory
    spec, kind_of = source.value
    tokenizer, kind_of = _tokenizer(spec), np.frombuffer(kind_of, np.uint8)
    split = regex.compile(WORD).findall
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    parts = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None

    def words(text: str, exact: bool) -> list[str]:
        """The words of a text that holds special tokens or characters of an unsure kind."""
        if special and any(s in text for s in special):
            return [w for part in parts.split(text) for w in ([part] if part in special else words(part, exact))]
        if exact:
            return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return split(text)

    def split_all(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """All words, and where those of each text begin (one entry more)."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds, bounds = kind_of[codes], np.cumsum([0, *map(len, texts)])
        starts = _word_starts(codes, kinds, bounds)
        unsure = np.append(0, np.cumsum(kinds == UNSURE))[bounds]
        some = any(s in joined for s in special)
        for i in np.flatnonzero(np.diff(unsure) > 0) if not some else range(len(texts)):
            exact = unsure[i + 1] > unsure[i]
            if exact or any(s in texts[i] for s in special):
                own = starts[bounds[i]:bounds[i + 1]]
                own[:] = False
                own[np.cumsum([0, *map(len, words(texts[i], exact))])[:-1]] = True
        width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000).astype(np.int64)
        at = np.append(np.flatnonzero(starts), len(codes))
        offsets = np.append(0, np.cumsum(width))[at]
        return (pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(offsets), pa.py_buffer(joined.encode())),
                np.searchsorted(at, bounds))

    def encode(lot: list[str]) -> Iterator[bytes]:
        return (np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(lot, add_special_tokens=False))

    line_end = tokenizer.encode("\n", add_special_tokens=False).ids

    def encode_lines(lot: list[str]) -> Iterator[bytes]:
        """The ids of words without white space at their ends, encoded as lines of one text, which takes less time."""
        ids = np.array(tokenizer.encode_batch_fast(["\n".join([*lot, ""])], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == line_end[0])
        if len(line_end) > 1 or len(ends) != len(lot):
            return encode(lot)
        return (ids[a:b].tobytes() for a, b in zip([0, *(ends[:-1] + 1)], ends, strict=True))

    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def ids_of(words: list[str]) -> list[bytes]:
        nonlocal known, older
        if len(known) > TABLE_WORDS // 2:  # words that are still in use move on to the new table
            known, older = {}, known
        new = []
        for w in words:
            if w not in known:
                if w in older:
                    known[w] = older[w]
                else:
                    new.append(w)
        alone = [w for w in new if w.isspace() or w in special]
        lines = [w for w in new if not (w.isspace() or w in special)]
        for lots, how in ((alone, encode), (lines, encode_lines)):
            for i in range(0, len(lots), 200):
                known.update(zip(lots[i:i + 200], how(lots[i:i + 200]), strict=True))
        return [known[w] for w in words]

    for batch in batches:
        for part in pieces(batch, "text", SLICE_BYTES):
            table, bounds = split_all(part.column("text").fill_null("").to_pylist())
            table = table.dictionary_encode()
            encoded = ids_of(table.dictionary.to_pylist())
            sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
            ids = np.frombuffer(b"".join(encoded), "<u4")
            at = table.indices.to_numpy()
            joined = gather(ids, (np.cumsum(sizes) - sizes)[at], sizes[at])
            ends = np.append(0, np.cumsum(sizes[at]))[bounds]
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_tokens": np.diff(ends),
                "ids": pa.array([joined[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())})
            del table, joined
        pa.default_memory_pool().release_unused()


def _piece_table(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id stands for.

    In a byte-level vocabulary, printable bytes stand for themselves, and the others, in order, for
    the characters from U+0100 on."""
    own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    added = tokenizer.get_added_tokens_decoder()
    vocabulary = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return [added[i].content.encode() if i in added else bytes(byte_of[c] for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]


def _decode(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    table = pa.array(table.value, pa.large_binary())
    for batch in batches:
        for part in pieces(batch, "ids", SLICE_BYTES):
            ids = [np.frombuffer(x or b"", "<u4") for x in part.column("ids").to_pylist()]
            joined = pc.binary_join(pa.LargeListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, ids)]), pa.int64()),
                table.take(pa.array(np.concatenate(ids).astype(np.int64)))), pa.scalar(b"", pa.large_binary()))
            columns = {c: part.column(c) for c in part.schema.names}
            yield pa.record_batch(columns | {"text": pa.array([x.decode(errors="replace") for x in joined.to_pylist()], pa.string())})


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of ``docs (doc_id, text, ...)``: ``(doc_id, n_tokens, ids)``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers. They are those of the
    tokenizers library for the whole text, without truncation, padding or added special tokens; the
    strings of special tokens inside a text become those tokens. A null or empty text has no ids.
    Repeated rows and null doc_ids stay as they are. An empty table gives an empty result."""
    source = docs.sparkSession.sparkContext.broadcast(_read_tokenizer(tokenizer_file))
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        partial(_encode, source=source), "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded (ids, ...)`` with a column ``text``: what the ids stand for, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD. Null ids give an empty text."""
    table = encoded.sparkSession.sparkContext.broadcast(_piece_table(_tokenizer(_read_tokenizer(tokenizer_file)[0])))
    encoded = encoded.drop("text")
    return encoded.mapInArrow(partial(_decode, table=table), encoded.withColumn("text", F.lit("")).schema)
