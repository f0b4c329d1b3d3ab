"""Bars that late trades amend after they were published."""

from __future__ import annotations

import datetime as dt

from tickvane.session import new_output_dir
from tickvane.streaming.bars import read_amended_bars, run_amended_bar_stream

SCHEMA = "trade_id long, venue string, symbol string, ts timestamp, price double, amount double, recv_at timestamp"
T0 = dt.datetime(2025, 1, 1)


def trade(trade_id: int, minute: float, price: float | None, late_minutes: float = 0):
    ts = T0 + dt.timedelta(minutes=minute)
    return trade_id, "v", "AB", ts, price, 1.0, ts + dt.timedelta(minutes=late_minutes)


def test_a_late_trade_amends_its_bar(spark):
    root = new_output_dir(spark, "amended-test")
    schema = spark.createDataFrame([], SCHEMA).schema

    def deliver(rows, checkpoint="checkpoint"):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run_amended_bar_stream(spark, f"{root}/landing", schema, f"{root}/table", f"{root}/{checkpoint}")
        rows = read_amended_bars(spark, f"{root}/table").orderBy("bar_ts").collect()
        return [(r["open"], r["high"], r["close"], r["volume"], r["late_trades"]) for r in rows]

    first = [trade(1, 10, 5.0), trade(2, 50, 6.0), trade(3, 70, 7.0), trade(3, 70, 7.0), trade(4, 71, None)]
    assert deliver(first) == [(5.0, 6.0, 6.0, 2.0, 0), (7.0, 7.0, 7.0, 1.0, 0)]
    # A day late, and within ten minutes of the hour's end.
    amended = [(4.0, 9.0, 6.0, 4.0, 1), (7.0, 7.0, 7.0, 1.0, 0)]
    assert deliver([trade(5, 5, 4.0, 1440), trade(6, 45, 9.0, 25)]) == amended
    # Nothing new, and then all batches delivered again to a stream that starts over.
    assert deliver([]) == amended
    assert deliver([], "another-checkpoint") == amended
