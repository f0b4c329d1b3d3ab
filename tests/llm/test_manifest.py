"""The manifest against a plain tree built level by level in Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickvane.llm.manifest import folded_root, merkle_manifest, proof_digest, row_digest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str], arity: int) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + arity])) for i in range(0, len(out[-1]), arity)])
    return out


def siblings(tree: list[list[str]], place: int, arity: int) -> list[str]:
    out = []
    for level in tree[:-1]:
        first = place - place % arity
        out += [d for i, d in enumerate(level[first : first + arity], first) if i != place]
        place //= arity
    return out


def rows_of(n: int) -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(n)
    langs = [None, "", "de", "en", "en", "en", "é"]
    rows = [(i, rng.choice(langs), f"text {i}") for i in range(n)]
    return rows + [(3, "en", "twice"), (3, "en", "twice"), (None, "en", None), (n, "lone", "a")]


@pytest.mark.parametrize(("n", "arity"), [(0, 2), (37, 2), (50, 3)])
def test_proofs_lead_to_the_root(spark, n, arity):
    data = spark.createDataFrame(rows_of(n), "doc_id long, lang string, root string").repartition(5)
    leaves = data.withColumn("leaf", row_digest("doc_id", "lang", "root"))
    found = merkle_manifest(leaves, arity=arity).select(
        "doc_id", "lang", "leaf", "subroot", "root",
        proof_digest(F.col("proof")).alias("siblings"),
        folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
        folded_root(F.sha2("leaf", 256), F.col("proof")).alias("changed"),
    )

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups: dict = {}
    for row in rows_of(n):
        leaf = digest("".join(map(field, row)))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for *_, leaf in sorted(groups[g])], arity) for g in names}
    top = levels([trees[g][-1][0] for g in names], arity)
    want = []
    for i, name in enumerate(names):
        for place, leaf in enumerate(trees[name][0]):
            proof = siblings(trees[name], place, arity) + siblings(top, i, arity)
            want.append((leaf, trees[name][-1][0], top[-1][0], digest("".join(proof))))
    got = found.collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in got) == sorted(want)
    assert all(r["folded"] == r["root"] != r["changed"] for r in got)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    found = merkle_manifest(rows)
    assert found.count() == 0
    assert found.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
