"""Jobs over imported bar history: the clean bar table, series views and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators import indicators as ind
from tickvane.operators.bars import distinct_bars, fill_hours, number_bars, ohlcv, volume_direction as tag_direction
from tickvane.operators.series import gaps, open_vectors, tail
from tickvane.plans.pages import ingest_pages, raw_pages
from tickvane.session import new_output_dir, read_table, use_utc
from tickvane.sources.bar_csv import (
    read_labelled_bars_csv,
    read_plain_bars_csv,
    write_labelled_bars_csv,
    write_plain_bars_csv,
)
from tickvane.sources.writes import write_partitioned
from tickvane.sources.pages import read_stored

#: Indicator columns of the chart panel.
PANEL_COLS = [
    "direction",
    "sma10",
    "ema10",
    "macd",
    "macd_signal",
    "macd_hist",
    "rsi14",
    "smi",
    "smi_signal",
    "bb_lower",
    "bb_mid",
    "bb_upper",
    "pct_b",
    "zigzag",
]

BAR_COLS = ["market", "bar_ts", "open", "high", "low", "close", "volume"]


def history_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported bars, each (market, bar_ts) once, clustered by market."""
    use_utc(spark)
    return distinct_bars(read_table(spark, tables_dir, "bar_history").select(*BAR_COLS))


def bar_history_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table: each market's bars once, numbered in time order, stored
    partitioned by market and read back from the store."""
    bars = number_bars(history_bars(spark, tables_dir))
    out = new_output_dir(spark, "bar_table")
    write_partitioned(bars, out, ["market"])
    return read_stored(spark, out).select(
        "market", "bar_ts", F.col("row_no").cast("int").alias("row_no"), "open", "high", "low", "close", "volume"
    )


def bar_history_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's bars as an unbroken hourly series, missing hours flat at the last close."""
    return fill_hours(history_bars(spark, tables_dir))


def open_price_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's opens as one time-ordered array."""
    return open_vectors(history_bars(spark, tables_dir), value="open")


def tail_open_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 620 opens of each market, numbered from the newest."""
    return tail(history_bars(spark, tables_dir), 620).select("market", "k", "bar_ts", "open")


def last_30_days_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of each market's last 30 dates with data."""
    return ind.last_days(history_bars(spark, tables_dir), 30)


def volume_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar volume tagged up or down."""
    return tag_direction(history_bars(spark, tables_dir)).select("market", "bar_ts", "volume", "direction")


def sma_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-bar simple moving average of close."""
    return ind.sma(history_bars(spark, tables_dir), 10).select("market", "bar_ts", "close", "sma10")


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bollinger bands (20 bars, 2 population deviations) of the typical price."""
    return ind.bollinger(history_bars(spark, tables_dir), 20, 2.0).select(
        "market", "bar_ts", "bb_lower", "bb_mid", "bb_upper", "pct_b"
    )


def _recursive(spark: SparkSession, tables_dir: str, which: list[str], cols: list[str]) -> DataFrame:
    bars = history_bars(spark, tables_dir).select("market", "bar_ts", "high", "low", "close")
    return ind.recursive_indicators(bars, which).select("market", "bar_ts", *cols)


def ema_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-bar EMA of close, seeded with the mean of the first ten."""
    return _recursive(spark, tables_dir, ["ema"], ["close", "ema10"])


def macd_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent MACD (12, 26) of close with its 9-bar signal and histogram."""
    return _recursive(spark, tables_dir, ["macd"], ["macd", "macd_signal", "macd_hist"])


def rsi_wilder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilder's 14-bar RSI of close."""
    return _recursive(spark, tables_dir, ["rsi"], ["rsi14"])


def stochastic_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stochastic momentum index (13, 25, 2) with its 9-bar signal."""
    return _recursive(spark, tables_dir, ["smi"], ["smi", "smi_signal"])


def zigzag_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZigZag line through 5% swing pivots, on every bar."""
    return _recursive(spark, tables_dir, ["zigzag"], ["zigzag"])


def zigzag_pivots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swing pivots at 5% reversals of high and low."""
    return ind.zigzag_pivots(history_bars(spark, tables_dir), 5.0)


def indicator_panel_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart panel for the last 30 dates, indicators computed on full history."""
    panel = ind.indicator_panel(history_bars(spark, tables_dir), 30)
    return panel.select(*BAR_COLS, *PANEL_COLS)


def pages_to_chart_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From archived pages to charts: trades and labelled bar files are written, the files are
    loaded back by market, and each market's panel covers its last 30 dates."""
    out = new_output_dir(spark, "chart_panel")
    trades = ingest_pages(spark, raw_pages(spark, tables_dir), out)
    bars = ohlcv(trades, width_seconds=3600, order=("ts", "since", "pos"))
    write_labelled_bars_csv(bars, f"{out}/bar_files", label="PAIR", mode="overwrite")
    loaded = read_labelled_bars_csv(spark, f"{out}/bar_files")
    # One key for each market, whatever characters its names hold.
    panel = ind.indicator_panel(loaded.withColumn("market", F.to_json(F.struct("venue", "symbol"))), 30)
    return panel.select("venue", "symbol", *BAR_COLS[1:], *PANEL_COLS)


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours in each market's imported bars."""
    return gaps(history_bars(spark, tables_dir), 3600)


def plain_bar_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars exported as one headed CSV per market (date, open, high, low,
    close, volume), ascending by date; returns the export read back."""
    out = new_output_dir(spark, "plain_bars")
    write_plain_bars_csv(history_bars(spark, tables_dir), out, key="market", mode="overwrite")
    return read_plain_bars_csv(spark, out, key="market")


_B = """b AS (
  SELECT DISTINCT market, timezone('UTC', bar_ts) AS bar_ts, open, high, low, close, volume
  FROM bar_history
)"""

#: Reference SQL (DuckDB) for bar_history_clean.
BAR_HISTORY_CLEAN_SQL = f"""
WITH {_B}
SELECT market, bar_ts, CAST(row_number() OVER (PARTITION BY market ORDER BY bar_ts) AS INTEGER) AS row_no,
       open, high, low, close, volume
FROM b
"""

#: Reference SQL (DuckDB) for open_price_vectors.
OPEN_PRICE_VECTORS_SQL = f"""
WITH {_B}
SELECT market, CAST(count(*) AS INTEGER) AS n, min(bar_ts) AS first_ts, max(bar_ts) AS last_ts,
       list(open ORDER BY bar_ts) AS opens
FROM b GROUP BY market
"""

#: Reference SQL (DuckDB) for tail_open_prices.
TAIL_OPEN_PRICES_SQL = f"""
WITH {_B}, r AS (
  SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY bar_ts DESC) AS INTEGER) AS k, bar_ts, open
  FROM b
)
SELECT * FROM r WHERE k <= 620
"""

#: Reference SQL (DuckDB) for last_30_days_bars.
LAST_30_DAYS_BARS_SQL = f"""
WITH {_B}, r AS (
  SELECT *, dense_rank() OVER (PARTITION BY market ORDER BY CAST(bar_ts AS DATE) DESC) AS dr FROM b
)
SELECT market, bar_ts, open, high, low, close, volume FROM r WHERE dr <= 30
"""

#: Reference SQL (DuckDB) for volume_direction.
VOLUME_DIRECTION_SQL = f"""
WITH {_B}
SELECT market, bar_ts, volume, CASE WHEN close > open THEN 'up' ELSE 'down' END AS direction FROM b
"""

#: Reference SQL (DuckDB) for sma_close.
SMA_CLOSE_SQL = f"""
WITH {_B}
SELECT market, bar_ts, close,
       CASE WHEN count(close) OVER w = 10 THEN avg(close) OVER w END AS sma10
FROM b
WINDOW w AS (PARTITION BY market ORDER BY bar_ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

#: Reference SQL (DuckDB) for bollinger_bands.
BOLLINGER_BANDS_SQL = f"""
WITH {_B}, t AS (
  SELECT market, bar_ts, (high + low + close) / 3.0 AS tp,
         count(*) OVER w AS c, avg((high + low + close) / 3.0) OVER w AS m,
         stddev_pop((high + low + close) / 3.0) OVER w AS s
  FROM b
  WINDOW w AS (PARTITION BY market ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), bands AS (
  SELECT market, bar_ts, tp,
         CASE WHEN c = 20 THEN m - 2 * s END AS bb_lower,
         CASE WHEN c = 20 THEN m END AS bb_mid,
         CASE WHEN c = 20 THEN m + 2 * s END AS bb_upper
  FROM t
)
SELECT market, bar_ts, bb_lower, bb_mid, bb_upper,
       CASE WHEN bb_upper <> bb_lower THEN (tp - bb_lower) / (bb_upper - bb_lower) END AS pct_b
FROM bands
"""

#: Reference SQL (DuckDB) for plain_bar_export.
PLAIN_BAR_EXPORT_SQL = f"""
WITH {_B}
SELECT market, bar_ts AS date, open, high, low, close, volume FROM b
"""

#: Reference SQL (DuckDB) for ema_close: the seeded EMA as a recursive query.
EMA_CLOSE_SQL = f"""
WITH RECURSIVE {_B}, r AS (
  SELECT market, bar_ts, close, row_number() OVER (PARTITION BY market ORDER BY bar_ts) AS t,
         avg(close) OVER (PARTITION BY market ORDER BY bar_ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a10
  FROM b
), e AS (
  SELECT market, t, a10 AS ema FROM r WHERE t = 10
  UNION ALL
  SELECT r.market, r.t, e.ema + (2.0 / 11.0) * (r.close - e.ema)
  FROM e JOIN r ON r.market = e.market AND r.t = e.t + 1
)
SELECT r.market, r.bar_ts, r.close, e.ema AS ema10
FROM r LEFT JOIN e ON e.market = r.market AND e.t = r.t
"""

#: Reference SQL (DuckDB) for bar_gaps.
BAR_GAPS_SQL = f"""
WITH {_B}, n AS (
  SELECT market, bar_ts, lead(bar_ts) OVER (PARTITION BY market ORDER BY bar_ts) AS nxt FROM b
)
SELECT market, bar_ts + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST(epoch(nxt - bar_ts) / 3600 - 1 AS BIGINT) AS missing_bars
FROM n WHERE nxt - bar_ts > INTERVAL 1 HOUR
"""

#: Reference SQL (DuckDB) for bar_history_filled: all hours of each market, closes carried forward.
BAR_HISTORY_FILLED_SQL = """
WITH b AS (SELECT DISTINCT * FROM bar_history),
s AS (
  SELECT market, unnest(generate_series(date_trunc('hour', min(bar_ts)), max(bar_ts), INTERVAL 1 HOUR)) AS bar_ts
  FROM b GROUP BY market
),
m AS (SELECT s.* FROM s ANTI JOIN b ON s.market = b.market AND s.bar_ts = b.bar_ts),
f AS (SELECT m.market, m.bar_ts, b.close FROM m ASOF JOIN b ON m.market = b.market AND m.bar_ts > b.bar_ts)
SELECT market, bar_ts, open, high, low, close, volume, false AS filled FROM b
UNION ALL
SELECT market, bar_ts, close, close, close, close, 0.0, true FROM f
"""
