"""Bar jobs over the trade feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators.bars import STANDARD_WIDTHS, ohlcv, ohlcv_widths
from tickvane.session import read_table, use_utc
from tickvane.sources.trades import dedup_trades, trade_tasks

_TRADE_COLS = ["trade_id", "venue", "symbol", "ts", "price", "amount"]


def feed_trades(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    """The typed feed, one row per trade id, only the columns bars need."""
    ticks = read_table(spark, tables_dir, "trade_ticks").select(*_TRADE_COLS)
    return dedup_trades(ticks.where(ticks.price.isNotNull()), tasks=tasks)


def _hourly_bars(spark: SparkSession, tables_dir: str, more: Sequence[Column] = ()) -> DataFrame:
    """Hourly bars of the feed; both shuffles take as many tasks as its trades call for."""
    use_utc(spark)
    tasks = trade_tasks(read_table(spark, tables_dir, "trade_ticks"))
    return ohlcv(feed_trades(spark, tables_dir, tasks), width_seconds=3600, more=more, tasks=tasks)


def hourly_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV bars per venue and pair from the typed trade feed."""
    return _hourly_bars(spark, tables_dir)


def vwap_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars with the average price weighted by volume; null where no volume has a price."""
    traded = F.try_divide(F.sum(F.col("price") * F.col("amount")), F.sum("amount"))
    return _hourly_bars(spark, tables_dir, more=[traded.alias("vwap")])


def ohlcv_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars at 1, 5 and 15 minutes, 1 and 4 hours and 1 day in one table."""
    use_utc(spark)
    tasks = trade_tasks(read_table(spark, tables_dir, "trade_ticks"))
    return ohlcv_widths(feed_trades(spark, tables_dir, tasks), STANDARD_WIDTHS, keys=("venue", "symbol"), tasks=tasks)


#: Reference SQL (DuckDB) for hourly_ohlcv: one row per trade id, null prices
#: ignored, bars by UTC hour; open and close by (ts, trade_id).
HOURLY_OHLCV_SQL = """
WITH t AS (
  SELECT DISTINCT trade_id, venue, symbol, ts, price, amount
  FROM trade_ticks WHERE price IS NOT NULL
)
SELECT venue, symbol,
       make_timestamp(epoch_us(ts) - (epoch_us(ts) % 3600000000)) AS bar_ts,
       first(price ORDER BY ts, trade_id) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY ts, trade_id) AS close,
       round(sum(amount)::DECIMAL(38, 12), 6)::DOUBLE AS volume
FROM t
GROUP BY ALL
"""

#: Reference SQL (DuckDB) for vwap_hourly: the hourly bars and a weighted mean of their trades.
VWAP_HOURLY_SQL = """
WITH t AS (
  SELECT DISTINCT trade_id, venue, symbol, ts, price, amount
  FROM trade_ticks WHERE price IS NOT NULL
)
SELECT venue, symbol,
       make_timestamp(epoch_us(ts) - (epoch_us(ts) % 3600000000)) AS bar_ts,
       first(price ORDER BY ts, trade_id) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY ts, trade_id) AS close,
       round(sum(amount)::DECIMAL(38, 12), 6)::DOUBLE AS volume,
       sum(price * amount) / nullif(sum(amount), 0) AS vwap
FROM t
GROUP BY ALL
"""

#: Reference SQL (DuckDB) for ohlcv_intervals: the hourly rules at six widths.
OHLCV_INTERVALS_SQL = """
WITH t AS (
  SELECT DISTINCT trade_id, venue, symbol, ts, price, amount
  FROM trade_ticks WHERE price IS NOT NULL
), w AS (
  SELECT unnest([60, 300, 900, 3600, 14400, 86400])::BIGINT AS width_s
)
SELECT width_s, venue, symbol,
       make_timestamp(epoch_us(ts) - (epoch_us(ts) % (width_s * 1000000))) AS bar_ts,
       first(price ORDER BY ts, trade_id) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY ts, trade_id) AS close,
       round(sum(amount)::DECIMAL(38, 12), 6)::DOUBLE AS volume
FROM t CROSS JOIN w
GROUP BY ALL
"""
