"""Duplicate operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickvane.llm.components import components
from tickvane.llm.near_texts import near_texts
from tickvane.llm.near_vectors import near_vectors
from tickvane.llm.repeated_bytes import _coverer, repeated_bytes
from tickvane.llm.repeated_words import repeated_words

DOCS = "doc_id long, text string, n_words string"  # the last column clashes with a result


def word_list(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up documents: copies, near copies, shared passages, runs, short and empty ones."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "été", "漢字" * 15]
    def prose(n): return [rng.choice(vocabulary) for _ in range(n)]
    passage, base = prose(30), prose(120)
    out: list[str | None] = [None, "", " \t\n", "one", "The one", "the ONE", " ".join(base)]
    for _ in range(8):
        near = list(base)
        for _ in range(rng.randrange(5)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        out.append("  ".join(near))
        out.append(" ".join(prose(20) + passage + prose(rng.randrange(40))))
    out += [" ".join(["la"] * 300), "x " + " ".join(["la"] * 90), " ".join(passage * 3), " ".join(base)]
    out.append(" ".join(prose(20_000)))
    return list(zip(range(3, 3 + len(out)), out, strict=True))


def smallest(n: int, links: list[tuple[int, int]], ids: list[int]) -> list[int]:
    low = list(ids)
    while True:
        before = list(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_near_texts(spark, texts):
    sets = []
    for _, text in texts:
        w = word_list((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    low = smallest(len(sets), links, [i for i, _ in texts])
    rows = [(i, t, "x") for i, t in texts] + [(None, texts[6][1], None)]
    found = near_texts(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert {i: by_id[i].component_id for i, _ in texts} == dict(zip([i for i, _ in texts], low, strict=True))
    assert all(by_id[i].n_shingles == len(s) for (i, _), s in zip(texts, sets, strict=True))
    assert by_id[None].kept is False


def test_repeated_words(spark, texts):
    seen: set = set()
    expected = {}
    for i, text in texts:
        w = word_list(text)
        windows = [tuple(w[k : k + 13]) for k in range(len(w) - 12)]
        gone = {k + j for k, x in enumerate(windows) if x in seen for j in range(13)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
        seen |= set(windows)
    rows = [(i, t, "x") for i, t in texts] + [(None, texts[6][1], None)]
    found = repeated_words(spark.createDataFrame(rows, DOCS)).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found}
    assert got.pop(None) == (120, 0, texts[6][1])
    assert got == expected


@pytest.mark.parametrize("block_rows", [4096, 3])
def test_repeated_bytes(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr("tickvane.llm.repeated_bytes.BLOCK_ROWS", block_rows)
    seen: set = set()
    expected = {}
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = repeated_bytes(spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found} == expected


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=24)
    vectors = [centre + 0.12 * rng.normal(size=24) for _ in range(60)] + [*rng.normal(size=(60, 24))]
    vectors += [vectors[0]] * 40
    x = np.array([np.float32(v) for v in vectors], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    low = smallest(len(x), list(zip(*np.nonzero(near), strict=True)), list(range(len(x))))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, [float(a) for a in np.float32(v)]) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == len(rows) and got.pop(None) == (0, None, False)
    assert all(got[1000 + i] == (0, 1000 + i, True) for i in range(len(odd)))
    assert all(got[i] == (near[i].sum(), low[i], low[i] == i) for i in range(len(x)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_texts(docs).count() == repeated_words(docs).count() == repeated_bytes(docs).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_chain_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(1, 70)] + [(100 + i, 100 + (i + 1) % 30) for i in range(30)]
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame([*chain, (5, 5), (None, 7)], "a long, b long")
    found = components(links).groupBy("component_id").agg(F.count("*").alias("n")).collect()
    assert {r.component_id: r.n for r in found} == {1: 69, 100: 29}


def test_rows_delivered_twice_keep_their_bytes(spark):
    rng = random.Random(8)
    text = " ".join(str(rng.random()) for _ in range(20))
    rows = [(5, text), (5, text), (6, "y" + text), (7, None), (7, None), (8, "a" * 120), (8, "a" * 120)]
    found = repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((r["doc_id"], r["n_removed"]) for r in found)
    assert removed == [(5, 0), (5, 0), (6, len(text)), (7, 0), (7, 0), (8, 119), (8, 119)]
    pair = repeated_bytes(spark.createDataFrame(rows[:2], "doc_id long, text string"))
    assert [r["n_removed"] for r in pair.collect()] == [0, 0]


def test_copies_of_a_passage_are_compared_once(monkeypatch):
    """Suffixes with equal surroundings go to the earliest; no interval tree is built for them."""
    monkeypatch.setattr("tickvane.llm.repeated_bytes.maximal_groups", None)
    n, left, right = 500, b"l" * 68, b"r" * 68
    zeros = [0] * n
    batch = pa.RecordBatch.from_pydict({
        "id": [*range(n, 0, -1)], "at": [70] * n, "key": zeros, "low": zeros, "high": zeros, "own": zeros,
        "left": [left] * n, "right": [right] * n, "repeats": [False] * n,
    })
    found = pa.Table.from_batches(_coverer(100)(iter([batch]))).to_pylist()
    assert sorted(r["id"] for r in found) == [*range(2, n + 1)]
    assert {(r["start"], r["end"]) for r in found} == {(2, 170)}


def test_texts_that_repeat_themselves_without_an_id_or_delivered_twice(spark):
    rng = random.Random(9)
    a, b, c = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(None, a + a), (None, a), (5, b + b), (5, b + b), (6, c), (7, "")]
    found = repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found)
    assert removed[2:] == [(5, 600, 300), (5, 600, 300), (6, 300, 0), (7, 0, 0)]
    # without an id, only places whose surroundings repeat too are found
    assert removed[0] == (0, 300, 0) and 200 <= removed[1][2] <= 300
