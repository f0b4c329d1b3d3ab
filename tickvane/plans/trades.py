"""Jobs over the trade feed, trade CSV lines and the shared events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators.bars import ohlcv
from tickvane.session import new_output_dir, read_table, use_utc
from tickvane.sources.bar_csv import read_labelled_bars_csv, write_labelled_bars_csv
from tickvane.sources.bar_store import merge_delivery, read_bars
from tickvane.sources.trade_csv import parse_trade_lines, write_trades_csv
from tickvane.sources.trades import TICK_COLUMNS, as_trades, between_seconds, dedup_trades, json_number, write_trade_table
from tickvane.sources.trades import trade_counts as count_trades
from tickvane.sources.pages import read_stored

#: The time slice of the slice jobs: 2025-02-01 00:00:00 to 2025-02-07 23:59:59 UTC, inclusive.
SLICE_LO = 1738368000
SLICE_HI = 1738972799

#: Receive time at which the incremental bar job splits the feed: 2025-03-01 00:00 UTC.
UPSERT_SPLIT = "2025-03-01 00:00:00"


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trade_ticks")


def trade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received and distinct trades per venue and pair."""
    return count_trades(_ticks(spark, tables_dir).select("venue", "symbol", "trade_id"))


def pair_listing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair in the feed with its distinct trade count and whether the
    instrument list has it, with its listing status.

    The instrument list is a fixed, small reference table, so it is
    broadcast; the feed is counted in two phases and never shuffled whole.
    """
    counts = count_trades(_ticks(spark, tables_dir).select("venue", "symbol", "trade_id"))
    listed = read_table(spark, tables_dir, "instruments").select("symbol", "status")
    return counts.join(F.broadcast(listed), "symbol", "left").select(
        "venue",
        "symbol",
        F.col("trade_count").alias("trades"),
        F.col("status").isNotNull().alias("listed"),
        "status",
    )


def trade_ticks_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with repeated deliveries merged, stored partitioned by symbol."""
    out = new_output_dir(spark, "trade_table")
    write_trade_table(dedup_trades(_ticks(spark, tables_dir)), out)
    return read_stored(spark, out).select(*TICK_COLUMNS)


def trades_between_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trades between two epoch-second bounds, both included."""
    t = _ticks(spark, tables_dir).select("trade_id", "venue", "symbol", "ts", "price", "amount")
    return dedup_trades(between_seconds(t, SLICE_LO, SLICE_HI))


def trade_slice_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time slice as headed CSV ``timestamp,price,amount`` per venue and pair."""
    out = new_output_dir(spark, "trade_slice")
    sl = trades_between_inclusive(spark, tables_dir).select(
        "trade_id", "venue", "symbol", F.unix_seconds("ts").alias("timestamp"), "price", "amount"
    )
    sl.write.parquet(f"{out}/slice")
    stored = read_stored(spark, f"{out}/slice")
    write_trades_csv(stored, f"{out}/csv", mode="overwrite")
    return stored


def trade_csv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed trade CSV lines as trades; malformed lines are set aside."""
    use_utc(spark)
    out = new_output_dir(spark, "trade_csv_parse")
    good, bad = parse_trade_lines(read_table(spark, tables_dir, "trade_lines"))
    bad.write.parquet(f"{out}/rejected")
    return good


def trade_csv_to_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV bar job: typed read, malformed lines dropped, hourly bars per
    venue and pair, exported as labelled CSV and read back."""
    use_utc(spark)
    out = new_output_dir(spark, "csv_bars")
    good, bad = parse_trade_lines(read_table(spark, tables_dir, "trade_lines"))
    bad.write.parquet(f"{out}/rejected")
    bars = ohlcv(good, keys=("venue", "symbol"), width_seconds=3600, order=("ts", "file_name", "line_no"))
    write_labelled_bars_csv(bars, f"{out}/bars_csv", label="PAIR", mode="overwrite")
    return read_labelled_bars_csv(spark, f"{out}/bars_csv")


def events_as_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared events table read as trades: event type as pair, event id as
    sequence, value as price, the props key ``k`` as amount."""
    use_utc(spark)
    ev = read_table(spark, tables_dir, "events")
    return as_trades(ev, "event_type", "ts", "event_id", "value", json_number("props", "k"))


def events_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars of the events read as trades."""
    t = events_as_trades(spark, tables_dir).where(F.col("symbol").isNotNull())
    return ohlcv(t, keys=("symbol",), width_seconds=3600, order=("ts", "seq"))


def hourly_bars_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars built from the deliveries received before the split, then merged
    with the later deliveries (twice, to show the merge is idempotent)."""
    out = new_output_dir(spark, "bar_upsert")
    ticks = _ticks(spark, tables_dir).where(F.col("price").isNotNull())
    split = F.to_timestamp(F.lit(UPSERT_SPLIT))
    trades, bars = f"{out}/trades", f"{out}/bars"
    merge_delivery(spark, ticks.where(F.col("recv_at") < split), trades, bars, merge_id=1)
    merge_delivery(spark, ticks.where(F.col("recv_at") >= split), trades, bars, merge_id=2)
    merge_delivery(spark, ticks.where(F.col("recv_at") >= split), trades, bars, merge_id=3)
    return read_bars(spark, bars)


_T = "t AS (SELECT DISTINCT trade_id, venue, symbol, ts, price, amount, side, order_type, misc, recv_at FROM trade_ticks)"

#: Reference SQL (DuckDB) for trade_counts.
TRADE_COUNTS_SQL = """
SELECT venue, symbol, count(*) AS row_count, count(DISTINCT trade_id) AS trade_count FROM trade_ticks GROUP BY ALL
"""

#: Reference SQL (DuckDB) for trade_ticks_dedup.
TRADE_TICKS_DEDUP_SQL = f"""
WITH {_T}
SELECT trade_id, venue, symbol, timezone('UTC', ts) AS ts, price, amount, side, order_type, misc,
       timezone('UTC', recv_at) AS recv_at FROM t
"""

#: Reference SQL (DuckDB) for trades_between_inclusive.
TRADES_BETWEEN_INCLUSIVE_SQL = f"""
WITH {_T}
SELECT trade_id, venue, symbol, timezone('UTC', ts) AS ts, price, amount FROM t
WHERE floor(epoch(ts)) BETWEEN {SLICE_LO} AND {SLICE_HI}
"""

#: Reference SQL (DuckDB) for trade_slice_export.
TRADE_SLICE_EXPORT_SQL = f"""
WITH {_T}
SELECT trade_id, venue, symbol, CAST(floor(epoch(ts)) AS BIGINT) AS timestamp, price, amount FROM t
WHERE floor(epoch(ts)) BETWEEN {SLICE_LO} AND {SLICE_HI}
"""

_LINES = r"""
l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS s FROM trade_lines),
m AS (
  SELECT *, regexp_full_match(s, '(-?[0-9]+),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))?,([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))?') AS ok
  FROM l
),
p AS (
  SELECT file_name, line_no,
         regexp_extract(file_name, '^(.*)-([^-]*)-trades-([0-9]+)\.csv$', 1) AS venue,
         regexp_extract(file_name, '^(.*)-([^-]*)-trades-([0-9]+)\.csv$', 2) AS symbol,
         make_timestamp(TRY_CAST(split_part(s, ',', 1) AS BIGINT) * 1000000) AS ts,
         TRY_CAST(NULLIF(split_part(s, ',', 2), '') AS DOUBLE) AS price,
         TRY_CAST(NULLIF(split_part(s, ',', 3), '') AS DOUBLE) AS amount
  FROM m WHERE ok AND TRY_CAST(split_part(s, ',', 1) AS BIGINT) IS NOT NULL
)"""

#: Reference SQL (DuckDB) for trade_csv_parse.
TRADE_CSV_PARSE_SQL = f"WITH {_LINES} SELECT * FROM p"

#: Reference SQL (DuckDB) for trade_csv_to_hourly_bars.
TRADE_CSV_TO_HOURLY_BARS_SQL = f"""
WITH {_LINES}
SELECT venue, symbol, make_timestamp(epoch_us(ts) - (epoch_us(ts) % 3600000000)) AS bar_ts,
       first(price ORDER BY ts, file_name, line_no) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, file_name, line_no) AS close,
       round(sum(amount)::DECIMAL(38, 12), 6)::DOUBLE AS volume
FROM p WHERE price IS NOT NULL GROUP BY ALL
"""

#: Reference SQL (DuckDB) for events_as_trades.
EVENTS_AS_TRADES_SQL = """
SELECT event_type AS symbol, ts, event_id AS seq, value AS price,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                 AND json_type(json_extract(props, '$.k')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(props, '$.k') AS DOUBLE) END AS amount
FROM events
"""

#: Reference SQL (DuckDB) for events_hourly_bars.
EVENTS_HOURLY_BARS_SQL = f"""
WITH e AS ({EVENTS_AS_TRADES_SQL})
SELECT symbol, date_trunc('hour', ts) AS bar_ts,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close,
       round(sum(amount)::DECIMAL(38, 12), 6)::DOUBLE AS volume
FROM e WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

#: Reference SQL (DuckDB) for pair_listing_check.
PAIR_LISTING_CHECK_SQL = """
WITH c AS (SELECT venue, symbol, count(DISTINCT trade_id) AS trades FROM trade_ticks GROUP BY ALL)
SELECT c.venue, c.symbol, c.trades, i.status IS NOT NULL AS listed, i.status
FROM c LEFT JOIN instruments i ON i.symbol = c.symbol
"""
