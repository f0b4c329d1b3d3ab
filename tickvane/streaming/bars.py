"""Hourly bars kept up to date from a stream of trades, in two ways.

:func:`run_bar_stream` emits each bar once, when its hour is over, and drops what comes later.
:func:`run_amended_bar_stream` merges every micro-batch into a stored bar table, so a trade of
any lateness amends its bar, and the table can be read at any time.

In the first, the watermark trails the newest trade time by the allowed lateness. A late
trade still amends its bar while the bar is open; once the watermark passes
the end of the hour the bar is emitted exactly once and later trades for it
are dropped. Repeated deliveries are removed within the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.time import bucket_start, round_half_up
from tickvane.operators.bars import order_key
from tickvane.sources.bar_store import merge_delivery, read_bars
from tickvane.streaming import landed_files, stream_settings


def stream_ohlcv(
    trades: DataFrame,
    keys: Sequence[str] = ("venue", "symbol"),
    interval: str = "1 hour",
    lateness: str = "10 minutes",
    ts: str = "ts",
    seq: str = "trade_id",
) -> DataFrame:
    """Streaming OHLCV per key and window, for append output.

    Repeated deliveries are removed per (trade, window): the window column
    carries the trade-time watermark, and Spark drops a row or forgets a
    key only once the window's end is behind the watermark. So duplicate
    removal never rejects a trade the bar would still accept, and its state
    lives only as long as the bar is open.
    """
    t = trades.where(F.col(ts).isNotNull() & F.col("price").isNotNull()).withWatermark(ts, lateness)
    # The window becomes the only event-time column; the trade time lives on
    # inside the ordering key of the first and last trade.
    t = t.select(*keys, seq, "price", "amount", F.window(ts, interval).alias("_w"), order_key((ts, seq)).alias("_k"))
    t = t.dropDuplicates([seq, "_w"])
    bars = t.groupBy(*keys, "_w").agg(
        F.min_by("price", "_k").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_k").alias("close"),
        round_half_up(F.sum("amount"), 6).alias("volume"),
    )
    return bars.select(*keys, F.col("_w.start").alias("bar_ts"), "open", "high", "low", "close", "volume")


def run_bar_stream(
    spark: SparkSession,
    landing: str,
    schema,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    lateness: str = "10 minutes",
    state_partitions: int | None = None,
    rocksdb: bool = True,
) -> None:
    """Processes every trade file available under ``landing`` and stops.

    Progress lives in ``checkpoint``; running again later resumes with the
    files that arrived since, and never emits a bar twice. Bars go to a
    Parquet file sink at ``out`` whose commit log makes each batch visible
    exactly once. With ``files_per_trigger`` None, everything that landed since
    the last run is one micro-batch, in which no trade is late.
    """
    stream = landed_files(spark, landing, schema, files_per_trigger)
    with stream_settings(spark, state_partitions, rocksdb):
        query = (
            stream_ohlcv(stream, lateness=lateness)
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(out)
        )
    query.awaitTermination()


def late_trades(allowance_seconds: int = 600, received: str = "recv_at", ts: str = "ts") -> Column:
    """Number of a bar's trades that were received later than the allowance after its hour."""
    hour_end = F.unix_seconds(bucket_start(ts, 3600)) + 3600
    limit = (hour_end + allowance_seconds) * 1_000_000
    return F.count_if(F.unix_micros(received) > limit)


def run_amended_bar_stream(
    spark: SparkSession,
    landing: str,
    schema,
    out: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> None:
    """Merges every trade file available under ``landing`` into the bar table at ``out`` and stops.

    Each micro-batch amends the bars of the hours its new trades fall in, however old. The
    batch number orders the versions of a bar. Progress lives in ``checkpoint``: a later run
    goes on with the files that arrived since, and a batch that was cut short is merged again,
    which finds its trades stored and changes nothing. A table keeps the checkpoint it began with. No state is kept between batches
    besides the stored trades, of which a merge reads only the dates it touches. Bars are read
    with :func:`read_amended_bars`, also between batches.
    """

    def merge(trades: DataFrame, batch: int) -> None:
        merge_delivery(
            trades.sparkSession,
            trades,
            f"{out}/trades",
            f"{out}/bars",
            merge_id=batch,
            more={"late_trades": late_trades()},
            more_trade_cols=["recv_at"],
        )

    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_amended_bars(spark: SparkSession, out: str) -> DataFrame:
    """The newest version of each bar that :func:`run_amended_bar_stream` has stored."""
    return read_bars(spark, f"{out}/bars", more=["late_trades"])
