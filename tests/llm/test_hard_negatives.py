"""Hard negatives against scores of all pairs on small tables, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvane.llm import hard_negatives as module
from tickvane.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def all_pairs(rows: list[tuple]) -> set[tuple[int, ...]]:
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None]
    usable = [r for r in usable if all(x is not None and math.isfinite(x) for x in r[2])]
    dims = max((len(r[2]) for r in usable), default=0)
    units = {r[0]: np.floor(256 * np.array([*r[2], *[0.0] * (dims - len(r[2]))], np.float32).astype(float)) for r in usable}
    label = {r[0]: r[1] for r in usable}
    out = set()
    for a in (i for i in label if i % 5 == 0):
        score = {i: int(units[i] @ units[a]) for i in label if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            fit = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:10])}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors around a few centres, with labels that follow them only in part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 70))
    out = []
    for i in range(400):
        centre = i % 4
        vector = (centres[centre] + 0.7 * rng.standard_normal(70)) / 10
        out.append((i, centre if i % 3 else (centre + 1) % 4, vector.tolist(), "x"))
    out += [(400 + i, i % 3, out[i % 7][2], "x") for i in range(40)]  # repeated vectors: ties
    odd = [None, [], [0.0] * 70, [1.0, None], [float("nan")] * 70, [float("inf")] * 70, [0.5] * 30]
    out += [(500 + 5 * i, 1, vector, "x") for i, vector in enumerate(odd)]
    return out + [(600, None, [0.1] * 70, "x"), (None, 1, [0.1] * 70, "x"), out[5]]


@pytest.mark.parametrize("block_rows", [module.BLOCK_ROWS, 60])
def test_same_as_all_pairs(spark, rows, block_rows, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", block_rows)
    monkeypatch.setattr(module, "PAIRS", 50 * block_rows)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    want = all_pairs(rows)
    got = [
        (r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found
    ]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_without_rows_or_anchors(spark, rows):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(spark.createDataFrame(rows[:20], SCHEMA), F.lit(False)).count() == 0
