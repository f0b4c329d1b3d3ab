"""Mixing sources to target weights by Poisson replication.

Every document gets a number of copies drawn from a Poisson distribution whose mean is the
repetition rate that brings its source to its target weight. The draw inverts the
distribution at a uniform value made from a hash of the id, so it depends on the seed and the
document alone, not on partitions or reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Distinct uniform values.
_STEPS = 1 << 52


def _cumulative(rate: Column) -> Column:
    """Chances of at most 0, 1, 2, ... copies, far enough that the rest can't be drawn."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("long")
    start = F.struct(
        (-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("sums")
    )

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(
            log.alias("log"),
            total.alias("sum"),
            F.concat(state["sums"], F.array(total)).alias("sums"),
        )

    return F.aggregate(F.sequence(F.lit(1).cast("long"), most), start, add, lambda s: s["sums"])


def repetition_rates(documents: DataFrame, source_column: str, weights: DataFrame | None) -> DataFrame:
    """Mean number of copies for each source: ``(source, rate)``.

    ``weights`` has the columns ``source`` and ``weight``; weights count relative to their
    sum, over the sources that have documents. Without it all sources weigh the same. The
    rates keep the expected number of documents as it is.
    """
    sizes = documents.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given")
        sizes = sizes.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double"))
    every = Window.partitionBy(F.lit(0))  # one row for each source
    share = F.try_divide(F.col("weight"), F.sum("weight").over(every))
    rate = F.coalesce(share * F.sum("size").over(every) / F.col("size"), F.lit(0.0))
    return sizes.select("source", rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    copy_column: str = "copy",
    seed: int = 11,
) -> DataFrame:
    """Repeats or drops documents so that sources reach their target weights, in random order.

    Returns all columns of the input and ``copy``, the number of the copy from 0 on; a column
    of that name in the input is replaced. Sources without a weight, or with one of zero or
    less, go; a null source counts as a source of its own. Rows with equal ids get equal
    numbers of copies. An empty table gives an empty result.
    """
    rates = repetition_rates(documents, source_column, weights)
    rates = rates.where("rate > 0").select(
        F.col("source").alias("_source"), _cumulative(F.col("rate")).alias("_cumulative")
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(_STEPS)) / F.lit(float(_STEPS))
    copies = F.size(F.filter("_cumulative", lambda c: c <= F.col("_draw")))
    kept = [c for c in documents.columns if c != copy_column]
    dealt = (
        documents.select(*kept, draw.alias("_draw"))
        .join(rates, F.col(source_column).eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*kept, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias(copy_column))
    )
    place = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col(copy_column))
    return (
        dealt.withColumn("_place", place)
        .repartition("_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )
