"""Comparing the members of buckets with each other in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most members of a bucket, on average, that one block holds.
BLOCK_ROWS = 2048


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of consecutive rows with equal ``keys``, across batches."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        changes = None
        for key in keys:
            column = batch.column(key)
            differs = pc.not_equal(column.slice(1), column.slice(0, len(column) - 1))
            changes = differs if changes is None else pc.or_(changes, differs)
        cuts = [0, *(i + 1 for i in pc.indices_nonzero(changes).to_pylist()), table.num_rows]
        for at, end in zip(cuts, cuts[1:], strict=False):
            part = table.slice(at, end - at)
            if held and any(held[-1][k][0] != part[k][0] for k in keys):
                yield pa.concat_tables(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_tables(held)


def compare_in_buckets(
    members: DataFrame,
    payload: DataFrame,
    compare: Callable[[pa.Table, pa.Table | None], pa.Table | None],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compares all members of each bucket, without a row for every pair.

    ``members`` has the columns ``bucket`` and ``member``; ``payload`` has one row per
    ``member`` with what the comparison needs, sent only to buckets of several members.

    A bucket is split into blocks of about ``block_rows`` members. ``compare(left, None)``
    gets one block, ``compare(left, right)`` two different ones; each pair of members
    meets exactly once, and a task holds two blocks at most. Buckets of one member are
    left out.
    """
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("_size"))
        .where("_size > 1")
        .withColumn("_blocks", F.ceil(F.col("_size") / block_rows))
        .drop("_size")
    )
    dealt = (
        members.join(sizes, "bucket")
        .withColumn("_own", F.pmod(F.xxhash64(F.lit(7), F.col("member")), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("_low", F.least("_own", "_other"))
        .withColumn("_high", F.greatest("_own", "_other"))
        .drop("_blocks", "_other")
        .join(payload, "member")
    )
    keys = ["bucket", "_low", "_high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, keys):
            low, high = group["_low"][0].as_py(), group["_high"][0].as_py()
            if low == high:
                found = compare(group, None) if group.num_rows > 1 else None
            else:
                left = group.filter(pc.equal(group["_own"], low))
                right = group.filter(pc.equal(group["_own"], high))
                found = compare(left, right) if left.num_rows and right.num_rows else None
            if found is not None:
                yield from found.to_batches()

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
