"""Bar CSV files: the labelled and plain layouts, and reading bar files by market."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators.bars import label_bars

PLAIN_SCHEMA = "date timestamp, open double, high double, low double, close double, volume double"


def _clustered(bars: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    # One task per key holds all of that key's bars, sorted by time, so each
    # output folder gets one file in time order; the writer's own sort by the
    # partition columns is already satisfied and does not reorder rows.
    return bars.repartition(*keys).sortWithinPartitions(*keys, ts)


def write_plain_bars_csv(bars: DataFrame, path: str, key="market", mode: str = "errorifexists") -> None:
    """Headed CSV ``date,open,high,low,close,volume``, one folder per market.

    ``mode="overwrite"`` replaces an earlier export at ``path``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = bars.select(*keys, F.col("bar_ts").alias("date"), "open", "high", "low", "close", "volume")
    _clustered(out, keys, "date").write.mode(mode).partitionBy(*keys).option("header", True).csv(path)


def read_plain_bars_csv(spark: SparkSession, path: str, key="market") -> DataFrame:
    """Reads a plain-layout export back, with the market from the folder name."""
    keys = [key] if isinstance(key, str) else list(key)
    schema = ", ".join([f"{k} string" for k in keys] + [PLAIN_SCHEMA])
    df = spark.read.option("header", True).schema(schema).csv(path)
    return df.select(*keys, "date", "open", "high", "low", "close", "volume")


def write_labelled_bars_csv(
    bars: DataFrame, path: str, label: str = "PAIR", keys: Sequence[str] = ("venue", "symbol"), mode: str = "errorifexists"
) -> None:
    """Headed CSV ``Index,<label>.Open,...,<label>.Adjusted`` per key, ascending by time.

    ``mode="overwrite"`` replaces an earlier export at ``path``.
    """
    keys = list(keys)
    cols = [F.col(k) for k in keys] + [F.col(c) for c in ["bar_ts", "open", "high", "low", "close", "volume"]]
    flat = bars.select(*cols)
    lab = label_bars(flat, label).columns
    body = flat.select(
        *keys,
        F.col("bar_ts").alias("Index"),
        F.col("open").alias(lab[1]),
        F.col("high").alias(lab[2]),
        F.col("low").alias(lab[3]),
        F.col("close").alias(lab[4]),
        F.col("volume").alias(lab[5]),
        F.col("close").alias(lab[6]),
    )
    _clustered(body, keys, "Index").write.mode(mode).partitionBy(*keys).option("header", True).csv(path)


def read_labelled_bars_csv(spark: SparkSession, path: str, keys: Sequence[str] = ("venue", "symbol")) -> DataFrame:
    """Reads labelled bar files back by column position, whatever the label."""
    keys = list(keys)
    schema = ", ".join(
        [f"{k} string" for k in keys]
        + ["bar_ts timestamp", "open double", "high double", "low double", "close double", "volume double", "adjusted double"]
    )
    df = spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(path)
    return df.select(*keys, "bar_ts", "open", "high", "low", "close", "volume")


def _plain_path(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path).rstrip("/")


def read_bars_csv(spark: SparkSession, paths_by_market: dict[str, str]) -> DataFrame:
    """Loads bar files given as ``{path: market}``, binding columns by position.

    A path is a file or a folder of files. All are read in one scan; each row's
    market comes from equi-joins of its source file, and of the folders above
    it, with the given paths. A file that matches none of them is an error.
    """
    schema = "bar_ts timestamp, open double, high double, low double, close double, volume double, adjusted double"
    # Spark gives the source file URL-encoded, but with plain plus signs.
    source = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    bars = (
        spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(list(paths_by_market))
        .withColumn("_file", F.regexp_replace(source, r"^file:(//)?", ""))
    )
    by_depth: dict[int, list[tuple[str, str]]] = {}
    for path, market in paths_by_market.items():
        path = _plain_path(path)
        by_depth.setdefault(path.count("/") + 1, []).append((path, market))
    found = []
    for depth, names in sorted(by_depth.items(), reverse=True):
        given = spark.createDataFrame(names, f"_path string, _market{depth} string")
        bars = bars.join(given, F.substring_index("_file", "/", depth) == F.col("_path"), "left").drop("_path")
        found.append(F.col(f"_market{depth}"))
    unknown = F.raise_error(F.concat(F.lit("no market given for "), "_file")).cast("string")
    return bars.select(F.coalesce(*found, unknown).alias("market"), "bar_ts", "open", "high", "low", "close", "volume")
