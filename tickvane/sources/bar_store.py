"""An incrementally maintained hourly bar table.

Two append-only Parquet stores, both partitioned by UTC date:

* the trade store holds every trade once (by trade id);
* the bar store holds bar versions stamped with a merge id; readers keep the
  newest version of each ``(venue, symbol, bar_ts)``.

A merge appends the trades the store has not seen, recomputes the hours those
trades fall in from all stored trades of those hours, and appends the new bar
versions. Hours without new trades keep their bars. Merging the same delivery
again finds nothing new and writes nothing, and no file is ever removed.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvane.functions.time import bucket_start
from tickvane.operators.bars import ohlcv
from tickvane.sources.pages import read_if_exists, read_stored
from tickvane.sources.trades import dedup_trades, trade_tasks
from tickvane.sources.writes import write_partitioned

KEYS = ["venue", "symbol"]
TRADE_COLS = ["trade_id", "venue", "symbol", "ts", "price", "amount"]


def _with_hour(trades: DataFrame) -> DataFrame:
    return trades.withColumn("bar_ts", bucket_start("ts", 3600)).withColumn("bar_date", F.to_date("bar_ts"))


def merge_delivery(
    spark: SparkSession,
    trades: DataFrame,
    trade_path: str,
    bar_path: str,
    merge_id: int | None = None,
    more: Mapping[str, Column] | None = None,
    more_trade_cols: Sequence[str] = (),
) -> int:
    """Merges a delivery of trades into the stores; returns the number of new trades.

    ``merge_id`` orders bar versions; it defaults to the current time in
    microseconds. ``more`` adds named aggregates to each bar, which may use
    ``more_trade_cols`` of the trades besides the usual ones.
    """
    by_day = _with_hour(trades.select("ts")).groupBy(F.unix_date("bar_date").alias("day")).count().collect()
    tasks = trade_tasks(trades, sum(r["count"] for r in by_day))
    new = _with_hour(dedup_trades(trades.select(*TRADE_COLS, *more_trade_cols), tasks=tasks))
    stored = read_if_exists(spark, trade_path)
    if stored is not None:
        # Days as plain values: Spark then opens only their folders, however many the store has.
        stored = stored.where(F.unix_date("bar_date").isin([r["day"] for r in by_day if r["day"] is not None]))
        new = new.join(stored.select("bar_date", "trade_id"), ["bar_date", "trade_id"], "left_anti")
    # Checkpoint, not persist: appending to the store below makes Spark
    # re-cache every cached plan that reads it, which would turn "trades not
    # yet stored" into nothing. A checkpoint cuts the plan from the store.
    new = new.checkpoint(eager=True)
    count = new.count()
    if count == 0:
        return 0
    touched = new.select(*KEYS, "bar_ts", "bar_date").distinct()
    hours = new
    if stored is not None:
        hours = hours.unionByName(stored.join(touched, [*KEYS, "bar_ts", "bar_date"], "left_semi").select(new.columns))
    aggregates = [column.alias(name) for name, column in (more or {}).items()]
    bars = ohlcv(hours.drop("bar_ts"), keys=KEYS, width_seconds=3600, more=aggregates)
    stamp = int(time.time() * 1_000_000) if merge_id is None else int(merge_id)
    versions = bars.withColumn("bar_date", F.to_date("bar_ts")).withColumn("merge_id", F.lit(stamp).cast("bigint"))
    # Bars go first: after a failure between the two writes, a rerun still
    # finds the trades new and writes the same bars again.
    write_partitioned(versions, bar_path, ["bar_date"], mode="append")
    write_partitioned(new, trade_path, ["bar_date"], mode="append", sort_by=["venue", "symbol", "ts"])
    return count


def read_bars(spark: SparkSession, bar_path: str, more: Sequence[str] = ()) -> DataFrame:
    """The bar table as readers see it: the newest version of every bar, with ``more`` columns."""
    df = read_stored(spark, bar_path)
    w = Window.partitionBy(*KEYS, "bar_ts").orderBy(F.col("merge_id").desc())
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*KEYS, "bar_ts", "open", "high", "low", "close", "volume", *more)
    )
