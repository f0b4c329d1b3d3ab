"""One trade history of several sources: each hour of a pair comes whole from one of them.

Sources number their trades differently, so a trade that two of them deliver can't be matched
by key, nor safely by value. Instead the source that holds more trades of an hour supplies all
of that hour's trades.

The history is a folder of two append-only Parquet tables: ``trades``, partitioned by UTC date,
and ``hours``, which names for each hour the source, the number and a fingerprint of its trades,
and the version that holds them. A merge writes only hours that are new or changed, trades first:
after a failure in between, readers don't see the trades that no hour names. Nothing is removed.
Each hour also has the number of hours written with it, ``merged``, which tells readers whether
they can take a version as it is.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.time import bucket_start
from tickvane.sources.pages import read_if_exists, read_stored
from tickvane.sources.writes import write_partitioned

HOUR = ["venue", "symbol", "hour"]
TRADE_COLS = ["venue", "symbol", "source", "id", "pos", "ts", "price", "amount"]


def fullest_hours(trades: DataFrame) -> DataFrame:
    """For each hour the ``source`` with most trades, their number and their fingerprint.

    ``trades`` has the columns ``source``, ``rank`` (decides ties, the smallest wins) and those
    of the history. Counts are partial sums, so a busy pair is counted by many tasks.
    """
    by_source = trades.groupBy(*HOUR, "source", "rank").agg(
        F.count("*").alias("trades"),
        F.bit_xor(F.xxhash64("id", "pos", "ts", "price", "amount")).alias("print"),
    )
    best = F.max(F.struct("trades", (-F.col("rank")).alias("order"), "source", "print")).alias("best")
    return by_source.groupBy(*HOUR).agg(best).select(*HOUR, "best.source", "best.trades", "best.print")


def _newest(hours: DataFrame) -> DataFrame:
    """The hours table as readers see it: the last version of each hour."""
    last = F.max(F.struct("version", "source", "trades", "print")).alias("last")
    return hours.groupBy(*HOUR).agg(last).select(*HOUR, "last.*")


def merge_history(sources: Mapping[str, DataFrame], path: str) -> int:
    """Brings the history at ``path`` up to date with all ``sources``; returns the hours written.

    ``sources`` maps names to trades ``(venue, symbol, id, pos, ts, price, amount)``, each trade
    once by (venue, symbol, id, pos); of sources with equally many trades in an hour, the first
    given supplies it. Trades without a time are left out; those without a price count.
    An hour is chosen among the given sources alone, so pass each source's whole table, or all
    trades of the hours in question. The same input again writes nothing.
    """
    tagged = [
        trades.where("ts is not null").select(
            F.lit(name).alias("source"),
            F.lit(i).alias("rank"),
            bucket_start("ts", 3600).alias("hour"),
            *[c for c in TRADE_COLS if c != "source"],
        )
        for i, (name, trades) in enumerate(sources.items())
    ]
    trades = tagged[0]
    for more in tagged[1:]:
        trades = trades.unionByName(more)
    spark = trades.sparkSession
    trades = trades.checkpoint()
    chosen = fullest_hours(trades)
    known = read_if_exists(spark, f"{path}/hours")
    if known is not None:
        chosen = chosen.join(_newest(known), [*HOUR, "source", "trades", "print"], "left_anti")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    chosen = chosen.withColumn("version", F.lit(version)).checkpoint()
    written = chosen.count()
    if written:
        rows = trades.join(chosen, [*HOUR, "source"], "left_semi").select(*TRADE_COLS, "hour")
        rows = rows.withColumn("date", F.to_date("hour")).withColumn("version", F.lit(version))
        write_partitioned(rows, f"{path}/trades", ["date"], mode="append", sort_by=["venue", "symbol", "ts"])
        chosen.withColumn("merged", F.lit(written).cast("long")).write.mode("append").parquet(f"{path}/hours")
    return written


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The trades of each hour's last version.

    A version whose hours are all there and all the last is read as it is. Only trades of versions
    that were replaced in part, or written in part, are joined with the hours.
    """
    hours = read_stored(spark, f"{path}/hours")
    trades = read_stored(spark, f"{path}/trades")
    if "merged" not in hours.columns:  # written before this column was kept
        hours = hours.withColumn("merged", F.lit(None).cast("long"))
    last = hours.groupBy(*HOUR).agg(F.max(F.struct("version", "merged")).alias("last")).select(*HOUR, "last.*")
    versions = last.groupBy("version").agg(F.count("*").alias("current"), F.max("merged").alias("merged")).collect()
    whole = [r["version"] for r in versions if r["current"] == r["merged"]]
    partly = [r["version"] for r in versions if r["current"] != r["merged"]]
    found = trades.where(F.col("version").isin(whole))
    if partly:
        some = trades.where(F.col("version").isin(partly))
        found = found.unionByName(some.join(last, [*HOUR, "version"], "left_semi"))
    return found.select(*TRADE_COLS)
