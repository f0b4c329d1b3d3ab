"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine, components.

Vectors are hashed by the signs of random projections in several tables. Two vectors that
share a table's code are compared by their exact cosine in double precision, and the links
found are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.blocks import compare_in_buckets
from tickvane.llm.components import components
from tickvane.llm.storage import stored

#: Chance of missing a pair whose cosine is just the threshold.
MISS = 0.0005


def table_plan(rows: int, cosine: float, miss: float = MISS) -> tuple[int, int]:
    """Bits per code and number of tables.

    Codes get about log2(rows) bits, so that unrelated vectors seldom share one at any
    size; the number of tables then follows from the chance ``miss``.
    """
    bits = min(30, max(8, math.ceil(math.log2(max(rows, 2)))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(miss) / math.log1p(-same)))


def _usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _coder(bits: int, tables: int, seed: int):
    """Adds the sign codes of all tables to Arrow batches of (member, dims, vector)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = (1 << np.arange(bits, dtype=np.int64)).astype(np.float64)
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                planes = np.random.default_rng([seed, int(d)]).standard_normal((int(d), tables * bits))
                for at in range(0, part.num_rows, 1024):
                    some = part.slice(at, 1024)
                    signs = _unit_rows(some.column("vector")) @ planes > 0
                    codes = (signs.reshape(some.num_rows, tables, bits) @ weights).astype(np.int32)
                    kept = pa.array([row.tobytes() for row in codes], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [
                            *some.columns,
                            kept,
                            pa.ListArray.from_arrays(
                                np.arange(some.num_rows + 1, dtype=np.int32) * tables, codes.ravel()
                            ),
                        ],
                        [*some.schema.names, "codes", "code_list"],
                    )

    return run


def _lowest(n: int, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable from each of ``n`` places over the links a-b."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        if (low == before).all():
            return low


def _comparer(cosine: float):
    """Counts links between two blocks of a bucket, each pair only in its first common table."""

    def compare(left: pa.Table, right: pa.Table | None) -> pa.Table | None:
        table = left["table_no"][0].as_py()
        ids = [left["member"].to_numpy()]
        x = y = _unit_rows(left["vector"])
        both = left
        if right is not None:
            y = _unit_rows(right["vector"])
            ids.append(right["member"].to_numpy())
            both = pa.concat_tables([left, right])
        near = x @ y.T >= cosine
        if right is None:
            near = np.triu(near, 1)
        a, b = np.nonzero(near)
        if not len(a):
            return None
        b = b + (len(x) if right is not None else 0)
        codes = np.frombuffer(b"".join(both["codes"].to_pylist()), np.int32).reshape(both.num_rows, -1)
        first = np.ones(len(a), dtype=bool)
        for earlier in range(table):
            first &= codes[a, earlier] != codes[b, earlier]
        copies, member = both["copies"].to_numpy(), np.concatenate(ids)
        links = np.zeros(both.num_rows, dtype=np.int64)
        np.add.at(links, a[first], copies[b[first]])
        np.add.at(links, b[first], copies[a[first]])
        low = _lowest(both.num_rows, a, b, member)
        told = (links > 0) | (low < member)
        return pa.table({"node": member[told], "links": links[told], "low": low[told]})

    return compare


def near_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = 0.95,
    seed: int = 17,
) -> DataFrame:
    """Links between vectors with at least the given cosine, and their components.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (true
    for that smallest id). Equal vectors are compared once, with their number. Vectors
    that are null, empty or zero, or hold null or non-finite components, and rows without
    an id, link with nothing; vectors of different lengths never link. Other columns are
    ignored. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn(
        "vector", F.when(F.col("id").isNotNull() & _usable(F.col("vector")), F.col("vector"))
    )
    distinct = (
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("id").cast("long").alias("member"), F.count("*").alias("copies"))
        .select("member", "copies", F.size("vector").alias("dims"), "vector")
    )
    bits, tables = table_plan(distinct.count(), cosine)
    element = distinct.schema["vector"].dataType.simpleString()
    coded = stored(
        distinct.mapInArrow(
            _coder(bits, tables, seed),
            f"member long, copies long, dims int, vector {element}, codes binary, code_list array<int>",
        ),
        "vector-codes",
    )
    members = coded.select("member", "dims", F.posexplode("code_list").alias("table_no", "code"))
    members = members.select(
        F.struct("dims", "table_no", "code").alias("place"), "member"
    ).select(F.xxhash64("place").alias("bucket"), "member", "place")
    found = stored(
        compare_in_buckets(
            members.select("bucket", "member", "place.table_no"),
            coded.select("member", "copies", "vector", "codes"),
            _comparer(cosine),
            "node long, links long, low long",
        ),
        "vector-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(found, "node", "low")
    classes = (
        coded.select("member", "copies", F.col("vector").alias("same"))
        .join(links, F.col("member") == links["node"], "left")
        .drop("node")
        .join(reached, F.col("member") == reached["node"], "left")
        .select(
            "same",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "member").alias("component"),
        )
    )
    component = F.coalesce("component", F.col("id").cast("long"))
    return rows.join(classes, F.col("vector") == F.col("same"), "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
