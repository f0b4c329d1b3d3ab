"""A Merkle manifest of a dataset: one root digest, and for each row the proof that it is in it.

Rows become leaves, and runs of neighbouring nodes are hashed into their parent until one node
is left. Each level joins its nodes with the siblings whose places follow from their own: the
number with its last bit turned for pairs, the next slots of the run otherwise. The first node
of each run then yields the parent. Every group of rows has a tree of its own, and the roots
of these trees, the subroots, form the tree on top.

A digest is the lower-case hexadecimal SHA-256 of its inputs in order; digests enter as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.llm.storage import stored

NODE = ["tree", "node"]
#: Levels whose proofs are joined in one plan.
PLANNED = 4


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's fields: ``-`` for a null, else the number of UTF-8 bytes, ``:``, the value."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``node``, the place 0, 1, ... of each row in its tree, and ``size``, the tree's rows.

    Rows are sorted across tasks, so a tree may hold any share of them; only the number of
    rows that each tree has in each task is put in order by itself.
    """
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "manifest-leaves")
    placed = placed.withColumn("_task", F.shiftright("_place", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy("tree", "_task")
        .agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
        .select(
            "tree",
            "_task",
            (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(tree).alias("size"),
        )
    )
    return (
        placed.join(runs, ["tree", "_task"])
        .withColumn("node", F.col("_place") + F.col("_shift"))
        .drop("_task", "_place", "_shift")
    )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Adds the digests of the other nodes of each node's run: those ``before`` and ``after`` it."""
    slot = F.col("node") % arity
    others = nodes.select("tree", F.col("node").alias("_at"), F.col("digest").alias("_digest"))
    found, before, after = nodes, [], []
    for shift in range(1, arity):
        # With two slots this is the node's number with its last bit turned.
        sibling = F.col("node") - slot + (slot + shift) % arity
        found = (
            found.withColumn("_sibling", sibling)
            .join(others.withColumnRenamed("_at", "_sibling"), ["tree", "_sibling"], "left")
            .withColumnRenamed("_digest", f"_{shift}")
            .drop("_sibling")
        )
        own = F.coalesce(f"_{shift}", F.lit(""))
        after.append(F.when(slot + shift < arity, own).otherwise(""))
        before.append(F.when(slot + shift >= arity, own).otherwise(""))
    return found.select(
        *NODE, "size", "digest", F.concat(*before).alias("before"), F.concat(*after).alias("after")
    )


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of all trees from the leaves up, each node with its siblings' digests."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels = leaves.select(*NODE, "size", "digest"), []
    while True:
        nodes = stored(_with_siblings(nodes, arity), "manifest-level")
        levels.append(nodes)
        if largest <= 1:
            return levels
        largest = -(-largest // arity)
        nodes = nodes.where((F.col("node") % arity == 0) & (F.col("size") > 1)).select(
            "tree",
            (F.col("node") / arity).cast("long").alias("node"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree, with the level it stands on."""
    found = [level.where("size = 1").withColumn("height", F.lit(i)) for i, level in enumerate(levels)]
    return reduce(DataFrame.unionByName, found).select("tree", "height", "digest")


def _proofs(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Proof and subroot of each leaf: its own siblings, then the proof of its parent.

    ``tops`` has for each tree its ``height``, its ``subroot`` and the ``proof`` from there on.
    """
    known = None
    for height, level in reversed(list(enumerate(levels))):
        own = tops.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("node"), "subroot", "proof"
        )
        if known is not None:
            below = (
                level.where("size > 1")
                .withColumn("_parent", (F.col("node") / arity).cast("long"))
                .join(known.withColumnRenamed("node", "_parent"), ["tree", "_parent"])
                .withColumn("proof", F.concat(F.array(F.struct("before", "after")), "proof"))
            )
            own = own.unionByName(below.select(own.columns))
        # Written now and then, so that no plan has more than a few joins.
        known = stored(own, "manifest-proofs") if height and height % PLANNED == 0 else own
    return known


def merkle_manifest(
    rows: DataFrame, group: str = "lang", order: Sequence[str] = ("doc_id",), leaf: str = "leaf", arity: int = 2
) -> DataFrame:
    """The rows with the manifest's ``root``, their group's ``subroot`` and their ``proof``.

    ``leaf`` holds each row's digest, as from :func:`row_digest`. Leaves are ordered by
    ``order`` within their ``group`` and subroots by group, null first and text by its UTF-8
    bytes. ``arity`` nodes form a run; a last run may have fewer. The proof lists for each
    level from the leaf to the root the digests ``before`` and ``after`` it in its run.

    Null order values come first, and rows that are equal in them are ordered by digest, so
    repeated rows are separate leaves and the root doesn't depend on the order of the input.
    Other columns are passed through, but for ones named like a result. Rows need a digest:
    one with a null leaf counts as the digest of nothing. An empty table gives no rows.
    """
    passed = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    ordered = {f"_order{i}": F.col(column) for i, column in enumerate(order)}
    leaves = _numbered(
        rows.select(
            F.struct(*passed).alias("row"),
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
            F.coalesce(F.col(leaf), F.sha2(F.lit(""), 256)).alias("digest"),
            *[column.alias(name) for name, column in ordered.items()],
        ),
        [*ordered, "digest"],
    )
    levels = _levels(leaves, arity)
    roots = stored(_roots(levels), "manifest-subroots")
    subroots = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top = _levels(subroots, arity)
    root = _roots(top).first()
    none = F.array().cast("array<struct<before:string,after:string>>")
    above = _proofs(top, _roots(top).withColumnRenamed("digest", "subroot").withColumn("proof", none), arity)
    named = subroots.join(above, NODE).select(F.col("name").alias("tree"), "proof")
    tops = stored(roots.withColumnRenamed("digest", "subroot").join(named, "tree"), "manifest-subroots")
    proofs = _proofs(levels, tops, arity)
    return leaves.select(*NODE, "row").join(proofs, NODE).select(
        "row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof"
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof; the manifest's root if it is unchanged."""
    return F.aggregate(
        proof, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256)
    )


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level from the leaf to the root."""
    siblings = F.transform(proof, lambda run: F.concat(run["before"], run["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)
