"""Series views of bars: the newest rows, and a market's values as one vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tail(bars: DataFrame, n: int, key: str = "market") -> DataFrame:
    """The newest ``n`` bars of each market (all if fewer), with ``k`` = 1 for the newest.

    A row-number filter on a window ordered newest first: Spark plans it as a
    per-partition group limit before the window, so only ``n`` rows per
    market travel further.
    """
    w = Window.partitionBy(key).orderBy(F.col("bar_ts").desc())
    return bars.withColumn("k", F.row_number().over(w)).where(F.col("k") <= n).withColumn(
        "k", F.col("k").cast("int")
    )


def open_vectors(bars: DataFrame, value: str = "open", key: str = "market", name: str = "opens") -> DataFrame:
    """One row per market: its ``value`` in ascending bar time as an array.

    The array is sorted on the executors; nothing goes through the driver.
    A market's bars are bounded by its time span, so each array is too.
    """
    pts = F.sort_array(F.collect_list(F.struct("bar_ts", value)))
    return bars.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.min("bar_ts").alias("first_ts"),
        F.max("bar_ts").alias("last_ts"),
        F.transform(pts, lambda p: p[value]).alias(name),
    )


def series(bars: DataFrame, field: str = "open", key: str = "market") -> DataFrame:
    """``(market, bar_ts, value)`` of one bar field."""
    return bars.select(key, "bar_ts", F.col(field).alias("value"))


def overlay(bars: DataFrame, other: DataFrame, key: str = "market") -> DataFrame:
    """Attaches a derived series (any columns keyed by market and bar time) to bars."""
    return bars.join(other, [key, "bar_ts"], "left")


def series_vector(bars: DataFrame, value: str = "open", key: str = "market") -> DataFrame:
    """Each market's values in time order as one Spark ML dense vector."""
    from pyspark.ml.functions import array_to_vector

    vec = open_vectors(bars, value, key, name="_values")
    return vec.select(key, "n", "first_ts", "last_ts", array_to_vector("_values").alias("vector"))


def gaps(bars: DataFrame, step_seconds: int = 3600, key: str = "market") -> DataFrame:
    """Runs of missing bars per market: first and last missing bar time and how many.

    A gap is a step between consecutive bars longer than ``step_seconds``;
    pairing series by position silently shifts across such gaps.
    """
    w = Window.partitionBy(key).orderBy("bar_ts")
    nxt = F.lead("bar_ts").over(w)
    step = F.lit(int(step_seconds))
    d = bars.select(key, "bar_ts", nxt.alias("_next")).where(
        F.col("_next").isNotNull() & (F.unix_seconds("_next") - F.unix_seconds("bar_ts") > step)
    )
    missing = ((F.unix_seconds("_next") - F.unix_seconds("bar_ts")) / step - 1).cast("bigint")
    return d.select(
        key,
        F.timestamp_seconds(F.unix_seconds("bar_ts") + step).alias("gap_start"),
        F.timestamp_seconds(F.unix_seconds("_next") - step).alias("gap_end"),
        missing.alias("missing_bars"),
    )
