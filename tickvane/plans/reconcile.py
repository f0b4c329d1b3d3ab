"""Jobs that bring the two trade sources together: archived pages and the typed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators import pages as ops
from tickvane.operators.bars import BAR_COLUMNS, compare_bars, ohlcv
from tickvane.plans.bars import HOURLY_OHLCV_SQL, hourly_ohlcv
from tickvane.plans.pages import PAGES_TO_HOURLY_BARS_SQL, PAGES_TO_TRADE_TABLE_SQL, raw_pages
from tickvane.session import new_output_dir, read_table
from tickvane.sources.trade_history import merge_history, read_history
from tickvane.sources.trades import dedup_trades


def complete_trade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored history of both sources: each hour of a pair from the one with more trades."""
    pages = ops.pages_to_trades(ops.latest_pages(raw_pages(spark, tables_dir)))
    ticks = read_table(spark, tables_dir, "trade_ticks")
    feed = dedup_trades(ticks.select("trade_id", "venue", "symbol", "ts", "price", "amount"))
    columns = ["venue", "symbol", "id", "pos", "ts", "price", "amount"]
    path = new_output_dir(spark, "trade_history")
    merge_history(
        {
            "page": pages.withColumnRenamed("since", "id").select(*columns),
            "feed": feed.withColumnRenamed("trade_id", "id").withColumn("pos", F.lit(0)).select(*columns),
        },
        path,
    )
    return read_history(spark, path)


def pages_vs_feed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars of both sources side by side, for the pairs that both hold."""
    trades = ops.pages_to_trades(ops.latest_pages(raw_pages(spark, tables_dir)))
    pages = ohlcv(trades, keys=("venue", "symbol"), width_seconds=3600, order=("ts", "since", "pos"))
    return compare_bars(pages, hourly_ohlcv(spark, tables_dir), "page", "feed")


#: Reference SQL (DuckDB) for complete_trade_history.
COMPLETE_TRADE_HISTORY_SQL = f"""
WITH t AS (
  SELECT venue, symbol, 'page' AS source, since AS id, pos, ts, price, amount
  FROM ({PAGES_TO_TRADE_TABLE_SQL}) WHERE ts IS NOT NULL
  UNION ALL
  SELECT DISTINCT venue, symbol, 'feed', trade_id, 0, timezone('UTC', ts), price, amount FROM trade_ticks
), n AS (
  SELECT venue, symbol, date_trunc('hour', ts) AS hour, source, count(*) AS trades FROM t GROUP BY ALL
), best AS (
  SELECT * FROM n
  QUALIFY row_number() OVER (PARTITION BY venue, symbol, hour ORDER BY trades DESC, source DESC) = 1
)
SELECT t.* FROM t JOIN best b ON t.venue = b.venue AND t.symbol = b.symbol AND t.source = b.source
  AND date_trunc('hour', t.ts) = b.hour
"""

_SIDES = ", ".join(f"p.{c} AS page_{c}" for c in BAR_COLUMNS) + ", " + ", ".join(f"f.{c} AS feed_{c}" for c in BAR_COLUMNS)
_SAME = " AND ".join(f"p.{c} IS NOT DISTINCT FROM f.{c}" for c in BAR_COLUMNS)

#: Reference SQL (DuckDB) for pages_vs_feed_bars.
PAGES_VS_FEED_BARS_SQL = f"""
WITH p AS ({PAGES_TO_HOURLY_BARS_SQL}), f AS ({HOURLY_OHLCV_SQL}),
both_hold AS (SELECT venue, symbol FROM p INTERSECT SELECT venue, symbol FROM f)
SELECT venue, symbol, bar_ts, {_SIDES},
       CASE WHEN f.open IS NULL THEN 'page_only' WHEN p.open IS NULL THEN 'feed_only'
            WHEN {_SAME} THEN 'equal' ELSE 'different' END AS status
FROM p FULL JOIN f USING (venue, symbol, bar_ts)
WHERE (venue, symbol) IN (SELECT (venue, symbol) FROM both_hold)
"""
