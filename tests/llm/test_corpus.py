"""Corpus operators against brute force and exact round trips. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import pickle
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakefeed.llm import (
    bpe, collocations, components, decontamination, exact_dedup, html_text, jaccard_join, license_rules, license_scan, resampling,
    secret_scan, substring_dedup, suffix_index, toxicity, url_filter)

DOCS = "doc_id long, text string, rank int"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, ties, repeated rows, nulls and texts of all lengths."""
    base, shared = prose(1, 300), prose(2, 60)
    rows = [(i, " ".join(base[:i * 7] + [f"edit{i}"] + base[i * 7 + 1:]), 0) for i in range(12)]
    rows += [(20 + i, " ".join(prose(30 + i, 40) + shared + prose(60 + i, 5)), 1) for i in range(6)]
    rows += [(40, "A short one", 0), (41, "a SHORT one", 0), (42, "", 0), (43, None, 0), (None, "A short one", 0),
             (40, "A short one", 0), (40, "other text under the same id", 0), (50, " \t\n", 0), (51, " ".join(prose(9, 30_000)), 0)]
    return rows + [(60 + i, " ".join(base), 2) for i in range(9)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


def ordered(rows) -> list[str]:
    return sorted(map(str, rows))


def test_exact_copies(spark, docs):
    groups: dict[str, list] = {}
    for doc_id, text, _ in corpus():
        groups.setdefault(text or "", []).append(doc_id)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    found = exact_dedup.text_copies(docs).collect()
    assert ordered((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == ordered(
        (i, keep[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in corpus())
    assert sum(r.kept for r in found) == len(groups) == exact_dedup.unique_texts(docs).count()
    assert exact_dedup.unique_texts(docs).columns == docs.columns


def test_directory_splits_only_overfull_buckets():
    directory = exact_dedup.build_directory(np.array([0, 1, 7]), np.array([5, 5, 1]), capacity=6, max_depth=3)
    assert len(directory) == 8 and directory[0] != directory[1]
    assert len(set(directory[4:])) == 1


def test_similar_texts(docs):
    rows, sets = corpus(), []
    for _, text, _ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    low = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    found = jaccard_join.similar_texts(docs, words=4, percent=85).collect()
    assert ordered((r.doc_id, r.n_shingles, r.component_id) for r in found) == ordered(
        (row[0], len(s), low[r]) for row, s, r in zip(rows, sets, root, strict=True))


@pytest.mark.parametrize("frequent", [10_000, 3])
def test_repeated_passages(docs, frequent):
    first: dict[tuple, int] = {}
    rows = [(2**63 if i is None else i, i, (t or "").split()) for i, t, _ in corpus()]
    for order, _, words in rows:
        for j in range(len(words) - 49):
            window = tuple(words[j:j + 50])
            first[window] = min(first.get(window, order), order)
    want = []
    for order, doc_id, words in rows:
        gone = {k for j in range(len(words) - 49) if first[tuple(words[j:j + 50])] < order for k in range(j, j + 50)}
        want.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = substring_dedup.remove_repeated_passages(docs, sketch_bits=16, frequent=frequent).collect()
    assert ordered(map(tuple, found)) == ordered(want)


@pytest.mark.parametrize("length, batches, frequent", [(100, 4, 10_000), (100, 1, 3), (40, 7, 10_000)])
def test_repeated_bytes(spark, length, batches, frequent):
    rows = [(i, t, 0) for i, t, _ in corpus() if t is None or len(t) < 20_000]
    rows += [(80, "a" * 3000, 0), (81, "ab" * 700, 0), (82, "é" * 70, 0), (83, "x" * 99, 0)]
    seen, want = set(), {}
    for doc_id, text in sorted({(2**63 if i is None else i, t or "") for i, t, _ in rows}):
        data, gone = text.encode(), bytearray(len(text.encode()))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"x" * length
            seen.add(data[i:i + length])
        want[doc_id, text] = (len(data), sum(map(bool, gone)), len(re.findall(b"x+", gone)), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    found = suffix_index.remove_repeated_bytes(spark.createDataFrame(rows, DOCS).repartition(5), length, batches, frequent).collect()
    assert ordered((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == ordered(
        (i, *want[2**63 if i is None else i, t or ""]) for i, t, _ in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling(spark, docs, longest):
    def features(text: str | None) -> list[int]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    wanted = [" ".join(prose(2, 60)), None, "É ß Z9"]
    own, target = Counter(), Counter()
    for _, text, _ in corpus():
        own.update(features(text))
    for text in wanted:
        target.update(features(text))
    gains = [math.floor(1000 * math.log((target[b] + 1) * (own.total() + 50) / ((own[b] + 1) * (target.total() + 50)))) for b in range(50)]
    scored = []
    for doc_id, text, _ in corpus():
        found, noise = features(text), int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    long = sorted((r for r in scored if r[1] >= 20 * longest), key=lambda r: (-r[3], r[0]))
    drawn = {r: i for i, r in enumerate(long[:40 * len(long) // 100], 1)}
    result = resampling.resample(docs, spark.createDataFrame([(t,) for t in wanted], "text string"), percent=40, buckets=50, longest=longest)
    assert drawn and ordered(tuple(r) for r in result.drop("n_words").collect()) == ordered((*r, drawn.get(r)) for r in scored)


@pytest.mark.parametrize("burst", [100_000, 5])
def test_collocations(spark, burst, monkeypatch):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["The", "of", "a", "b,", "É", "new\tyork", "x.y", "in\n"], k=60)) for _ in range(30)] + [None, "", " . "]
    rows = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)]
    n, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                n[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, counts in n.items():
        found = []
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= 3}
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in around):
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:20], 1)]
    monkeypatch.setattr(collocations.count_phrases, "__defaults__", (4, 30, burst))
    found = collocations.mine_collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3), least=3, top=20)
    assert want and ordered(map(tuple, found.collect())) == ordered(want)


def test_rare_phrases_are_sifted_in_little_room():
    draw = random.Random(5)
    text = " ".join(f"w{draw.randrange(5000)}" for _ in range(200_000))
    every = SimpleNamespace(value=np.full(1 << 21, 2**64 - 1, np.uint64))
    found = list(collocations._sift_runs(iter([pa.record_batch({"lang": ["en"], "text": [text]})]), size=2, marks=every))
    assert sum(pc.sum(pc.list_flatten(b.column("n"))).as_py() for b in found) == 199_999
    assert sum(b.nbytes for b in found) < 9 * 199_999


def test_token_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a<|endoftext|> b", "  x \n\n y  z  ", "it's I'M we'll 'tis", "é ١٢ ²³ \U0001f600", "", None, "՘a \x85 x"]
    encoded = bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    library = Tokenizer.from_file(path)
    for row in bpe.decode_ids(encoded, path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def tokens_of(texts: list[str], source) -> list[list[int]]:
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    return [np.frombuffer(x, "<u4").tolist() for b in bpe._encode(iter([batch]), SimpleNamespace(value=source)) for x in b.column("ids").to_pylist()]


def test_tokens_of_mixed_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw, library = random.Random(4), Tokenizer.from_file(path)
    parts = ["'", "'", " ", " ", "\n", "\t", "\u00a0", "\u3000", "s", "t", "re", "ve", "ll", "l", "m", "D", "é", "東", "1", "٢", "²", "!", "\u0301", "\U0001f600", "\x1c", "\u0558", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, [9] * (len(parts) - 2) + [1, 1], k=draw.randrange(12))) for _ in range(5000)]
    assert tokens_of(texts, bpe._read_tokenizer(path)) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_frequent_words_are_encoded_once(monkeypatch):
    """Also after a task has met more words than its table holds."""
    lots, make = [], bpe._tokenizer

    class Counted:
        def __init__(self, text):
            self.own = make(text)

        def __getattr__(self, name):
            return getattr(self.own, name)

        def encode_batch_fast(self, lot, **how):
            lots.extend(lot)
            return self.own.encode_batch_fast(lot, **how)

    monkeypatch.setattr(bpe, "_tokenizer", Counted)
    monkeypatch.setattr(bpe, "TABLE_WORDS", 200)
    monkeypatch.setattr(bpe, "SLICE_BYTES", 500)
    texts = [" ".join(["so", "often", *(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(80))]) for i in range(50)]
    source = bpe._read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert len(tokens_of(texts, source)) == 50
    assert "\n".join(lots).split().count("often") == 1


def test_benchmark_items_inside_documents(spark):
    item, other = prose(5, 30), prose(6, 30)
    rows = [(1, " ".join(prose(7, 5000) + item + prose(8, 50))), (2, " ".join(item[:20])), (3, " ".join(other[:29])), (4, None)]
    rows += [(5, "well 東京タワーに行く said"), (6, f"so {' '.join(item[:3])}, yes")]
    items = [(1, " ".join(item).upper()), (2, " ".join(other)), (3, "too short"), (None, None), (4, "東京タワーに行く"), (5, " ".join(item[:3])), (6, "?!")]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (1, 5), (2, 5), (3, 2), (5, 4), (6, 5)]


def test_toxicity_does_not_hold_groups_against_texts(spark):
    draw, rows = random.Random(3), []
    for i in range(400):
        toxic = i % 2
        words = prose(i + 100, 20) + ["idiot"] * toxic + (["muslim"] if draw.random() < (0.8 if toxic else 0.1) else [])
        rows.append((i, " ".join(words), toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled, fairness=20.0)
    texts = ["you idiot", "a muslim family", "a christian family", "", None]
    scored = {r.text: r.score for r in toxicity.score(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    assert scored["you idiot"] > 0.5 > scored["a muslim family"]
    assert abs(scored["a muslim family"] - scored["a christian family"]) < 0.1
    assert scored[""] == scored[None]


def test_licences():
    found = license_scan.detect(b"licensed under the apache license, version 2.0. see cc-by-sa 4.0", license_scan.read_rules())
    assert [r.label for _, _, r in found] == ["apache-2.0", "cc-by-sa-4.0"]


def shortest(parts) -> list[str]:
    """The shortest texts that a parsed pattern matches, one for each choice it leaves."""
    texts = [""]
    for op, arg in parts:
        match str(op):
            case "LITERAL": more = [chr(arg)]
            case "ANY": more = ["?"]
            case "IN": more = [chr(a if isinstance(a, int) else a[0]) for _, a in arg]
            case "BRANCH": more = [t for branch in arg[1] for t in shortest(branch)]
            case "SUBPATTERN": more = shortest(arg[-1])
            case "MAX_REPEAT": more = shortest(arg[2]) if arg[0] else [""]
        texts = [t + m for t in texts for m in more]
    return texts


def test_every_licence_match_holds_its_keyword():
    rules = [[part.strip() for part in line.split("|", 3)] for line in license_rules.RULES.strip().splitlines()]
    assert [(keyword, text) for _, _, keyword, pattern in rules for text in shortest(re._parser.parse(pattern))
            if not all(k in text for k in keyword.split())] == []


@pytest.mark.parametrize("html, text", [
    ("<body><nav><a href=x>Menu</a></nav><div><h1>Title</h1><p>One &amp; <b>two</b>\n three.<p>Four five six.</div>"
     "<div class=comments><p>Reader says a lot of things here.</p></div><footer>Foot</footer>", "Title\nOne & two three.\nFour five six."),
    ("<article><header><h1>T</h1></header><p>Body.</p><aside>No</aside></article><script>var a='</p>'</script>", "T\nBody."),
    ("<form id=aspnetForm><div class=menu>Menu</div><div><p>Whole page<p>in a form.</div></form>", "Whole page\nin a form."),
    ("<p>Top</p><div class=content-sidebar-wrap><article><p>Body.</article><div class=sidebar>Side</div></div>", "Body."),
    ("<div class=has-sidebar><form><p>Most of the text.</form></div><p>Few", "Most of the text.\nFew"),
    ("<div class=ad>An advert longer than the text.</div><article><p>Short.</article>", "Short."),
    ("<div><p>Post.</div><div class=comments><p>Readers say far more than the post.</div>", "Post."),
    ("<div><p class=notice>Note<p>One two three.<p>Four.</div>", "One two three.\nFour."),
    ("<ul><li class=share>Share<li>One two three.<li>Four.</ul>", "One two three.\nFour."),
    ("<article><p>Short.<form><p>Sign up for a letter longer than the text.</form></article>", "Short."),
    ("<article><p>Post.</article><article class=comment><p>A reader says far more than the post.</article>", "Post."),
    ("<h1>Title</h1><div><p>One two three four five six.<p>Seven eight nine ten.</div>", "Title\nOne two three four five six.\nSeven eight nine ten."),
    ("<div><p>A first section with quite some text in it.<p>And more of it here.</div><div><h2>Next</h2><p>Short.</div>",
     "A first section with quite some text in it.\nAnd more of it here.\nNext\nShort."),
    ("<div><a href=a>Home page</a> <a href=b>All the news</a></div><div><p>The text of the page is here.<p>It has two parts.</div>",
     "The text of the page is here.\nIt has two parts."),
    ("", ""), ("plain text", "plain text"), ("<p", "")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("tag", ["<div>", "<b>", "<b><hr>", "<div class=ad>", "<i><div></i>"])
def test_unclosed_tags_take_linear_time(tag):
    start = time.perf_counter()
    html_text.main_text(tag * 40_000 + "text")
    assert time.perf_counter() - start < 10


def test_url_rules_and_links(spark):
    pages = spark.createDataFrame([
        (1, "http://Good.com/x", '<a href="http://near.org/">'), (2, "http://near.org/", ""), (3, "http://bad.net/es/1", ""),
        (4, "http://friend.org/?q", '<a href="http://bad.net/">'), (5, None, None), (6, "no host", "")],
        "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.host_links(pages), [("allow", "com/"), ("block", "net/es/")])
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in found.collect()} == {
        1: ("good.com", "com/", "allow"), 2: ("near.org", None, "allow"), 3: ("bad.net", "net/es/", "block"),
        4: ("friend.org", None, "block"), 5: ("", None, "allow"), 6: ("", None, "allow")}


def test_secrets_are_told_from_digests(spark):
    draw = random.Random(4)
    rows = [(i, "a.txt", f"set password={''.join(draw.choices('abcXYZ0189', k=20))} now" if i % 2
             else f"commit {hashlib.sha1(str(i).encode()).hexdigest()} done") for i in range(80)]
    found = secret_scan.find_candidates(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    forest = secret_scan.train(found.where("doc_id < 60").selectExpr("features", "doc_id % 2 = 1 is_secret"))
    judged = secret_scan.judge(found.where("doc_id >= 60"), forest).collect()
    assert len(judged) == 20 and all(r.is_secret == (r.doc_id % 2 == 1) for r in judged)


def test_secrets_are_judged_in_a_session_that_observes(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()
    rows = [(i, "a.txt", f"password=abcXYZ0189{i}") for i in range(8)]  # made up for the test
    found = secret_scan.find_candidates(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    forest = secret_scan.train(found.selectExpr("features", "doc_id % 2 = 1 is_secret"))
    assert len(secret_scan.judge(found, forest).collect()) == 8


@pytest.mark.parametrize("texts", [[], [None, "", "id = a1b2c3d4e5f6g7h8"]])
def test_possible_secrets_stay_unjudged_without_labels(spark, texts):
    rows = [(i, None, text) for i, text in enumerate(texts)]  # the token is made up for the test
    found = secret_scan.find_candidates(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    forest = secret_scan.train(found.selectExpr("features", "cast(null as boolean) is_secret"))
    assert [r[-2:] for r in secret_scan.judge(found, forest).collect()] == [(None, None)] * any(texts)


# Credentials made up for the test.
@pytest.mark.parametrize("text, name, secret", [
    ("aws_session_token=" + "FwoGZXIvYXdzE2a/" * 20 + "==", "aws_session_token", "FwoGZXIvYXdzE2a/" * 20 + "=="),
    ("sent " + ".".join(["eyJhbGci0iJIUzI1" * 8] * 3) + ".", "", ".".join(["eyJhbGci0iJIUzI1" * 8] * 3)),
    ("OAUTH2_TOKEN=abcdefgh1234", "OAUTH2_TOKEN", "abcdefgh1234"),
    ("spring.datasource.password=correcthorse", "spring.datasource.password", "correcthorse"),
    ("password: hunter2.", "password", "hunter2"), ('{"api_key": "p@ss, word"}', "api_key", "p@ss, word"),
    (r'"{\"secret\": \"tiger\"}"', "secret", "tiger"), ("password: str = 'tiger'", "password", "tiger"),
    ("Authorization: Bearer abcdef", "Authorization", "abcdef")])
def test_secret_candidates_are_whole(text, name, secret):
    assert (text.index(secret), secret, name) in [found[:3] for found in secret_scan._tokens(text)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for result in (exact_dedup.text_copies(none), jaccard_join.similar_texts(none), substring_dedup.remove_repeated_passages(none, sketch_bits=10),
                   license_scan.scan_licenses(none, {}), suffix_index.remove_repeated_bytes(none), resampling.resample(none, none),
                   collocations.mine_collocations(none.withColumn("lang", F.lit("en"))), decontamination.find_items(none, none.withColumn("item_id", F.lit(1)))):
        assert result.count() == 0


def test_filters_return_all_columns_unchanged(spark):
    """Columns whose names the operators use themselves, null texts and repeated rows."""
    rows = [(1, None, 7, 8, 9), (2, " ".join(prose(1, 50)), 7, 8, 9), (3, " ".join(prose(1, 50) + ["end"]), 1, 2, 3), (2, " ".join(prose(1, 50)), 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, text_key int, same_id int, score int")
    unique = exact_dedup.unique_texts(docs)
    assert unique.schema == docs.schema and ordered(map(tuple, unique.collect())) == ordered(rows[:3])
    near = jaccard_join.unique_documents(docs)
    assert near.schema == docs.schema and ordered(map(tuple, near.collect())) == ordered([rows[0], rows[1], rows[1]])


def test_texts_do_not_meet_on_a_passage_that_a_few_share():
    """Among a million shingles, those of 12 texts come after those of one text."""
    shared = prose(5, 40)
    draw = np.random.default_rng(6)
    texts = [" ".join([*map(str, draw.integers(0, 1 << 40, 5000)), *(shared if i < 12 else [])]) for i in range(200)]
    batch = pa.record_batch({"doc_id": pa.array(range(200), pa.int64()), "text_key": pa.array(range(200), pa.int64()), "text": texts})
    counts = [b for b in jaccard_join._members(iter([batch]), words=4) if b.column("block").null_count == 0]
    frequency = np.zeros(1 << jaccard_join.FREQUENCY_BITS, np.uint16)
    for b in jaccard_join._levels(iter(counts)):
        start = b.column("block")[0].as_py() * jaccard_join.FREQUENCY_BLOCK
        frequency[start:start + jaccard_join.FREQUENCY_BLOCK] = np.frombuffer(b.column("levels")[0].as_py(), np.uint16)
    index = jaccard_join._index(iter([batch.select(["text"])]), words=4, percent=85, frequency=SimpleNamespace(value=frequency))
    tokens = Counter(t for b in index for t in b.column("token").to_pylist())
    assert len(tokens) > 100_000 and max(tokens.values()) == 1


def test_similar_texts_share_small_tables(docs, monkeypatch):
    sizes, share = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: (sizes.append(len(pickle.dumps(value))), share(self, value))[1])
    assert jaccard_join.similar_texts(docs).count() == docs.count()
    assert max(sizes) < 4_000_000


def test_classes_that_meet_are_paired_one_by_one():
    # Long texts pass the short signatures by chance, so no text may stand between two others.
    def met(n):
        ones = {c: np.zeros(n, np.int64) for c in jaccard_join.SIGNATURE}
        rows = pa.record_batch({"token": np.full(n, 7), "class": np.arange(n), "n": np.full(n, 900), "most": np.full(n, 900), **ones})
        return pa.Table.from_batches(jaccard_join._meet(iter([rows]), percent=80)).to_pydict()

    few, many = met(3), met(jaccard_join.PAIR_ROWS + 1)
    assert {*zip(few["a"], few["b"], few["crowded"], strict=True)} == {(0, 1, False), (0, 2, False), (1, 2, False)}
    assert many["crowded"] == [True] * jaccard_join.PAIR_ROWS


def test_crowded_near_copies_are_one_group(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join([*base, f"end{i}"]) for i in range(2 * jaccard_join.PAIR_ROWS)] + [" ".join(f"v{i}" for i in range(60))]
    found = jaccard_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 0 if i < len(texts) - 1 else i for i in range(len(texts))}
