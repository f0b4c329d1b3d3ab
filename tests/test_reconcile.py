"""The stored trade history, bars of two sources side by side, and hours filled in."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import duck, tables_dir
from tests.frames import assert_same
from tickvane.operators.bars import compare_bars, fill_hours
from tickvane.plans import history, reconcile
from tickvane.session import new_output_dir
from tickvane.sources.trade_history import merge_history, read_history

T0 = dt.datetime(2025, 1, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def trades_of(spark, rows):
    schema = "venue string, symbol string, id long, pos int, ts timestamp, price double, amount double"
    return spark.createDataFrame([("v", *row) for row in rows], schema)


def keys(df) -> list[tuple]:
    return sorted((r["symbol"], r["source"], r["id"], r["pos"]) for r in df.collect())


def test_a_history_is_read_without_a_join_until_hours_are_replaced(spark):
    def joins(df) -> bool:
        return "Join" in df._jdf.queryExecution().optimizedPlan().toString()

    feed = trades_of(spark, [("A", i, 0, at(i), 1.0, 1.0) for i in range(4)])
    path = new_output_dir(spark, "history-test")
    assert merge_history({"feed": feed}, path) == 4
    assert not joins(read_history(spark, path)) and len(keys(read_history(spark, path))) == 4

    assert merge_history({"feed": feed.unionByName(trades_of(spark, [("A", 9, 0, at(1.5), 1.0, 1.0)]))}, path) == 1
    assert joins(read_history(spark, path))
    assert [k[2] for k in keys(read_history(spark, path))] == [0, 1, 2, 3, 9]


def test_bars_side_by_side(spark):
    schema = "venue string, symbol string, bar_ts timestamp, open double, high double, low double, close double, volume double"

    def bars(rows):
        return spark.createDataFrame([("v", s, at(h), p, p, p, p, volume) for s, h, p, volume in rows], schema)

    left = bars([("A", 0, 1.0, None), ("A", 1, 1.0, 1.0), ("A", 2, 1.0, 1.0), ("B", 0, 1.0, 1.0)])
    right = bars([("A", 0, 1.0, None), ("A", 1, 1.0, None), ("A", 3, 1.0, 1.0), ("C", 0, 1.0, 1.0)])
    found = compare_bars(left, right, "page", "feed").orderBy("bar_ts").collect()
    assert [r["status"] for r in found] == ["equal", "different", "page_only", "feed_only"]
    assert {r["symbol"] for r in found} == {"A"}
    assert found[3]["page_open"] is None and found[3]["feed_open"] == 1.0


def test_hours_without_a_bar_are_filled(spark):
    schema = "market string, bar_ts timestamp, open double, high double, low double, close double, volume double"
    rows = [("m", at(0), 1.0, 3.0, 1.0, 2.0, None), ("m", at(3), 5.0, 5.0, 5.0, 5.0, 1.0), ("n", at(1), 7.0, 7.0, 7.0, 7.0, 1.0)]
    year = [("y", at(0), 1.0, 1.0, 1.0, 1.0, 1.0), ("y", at(8760), 2.0, 2.0, 2.0, 2.0, 1.0)]
    found = fill_hours(spark.createDataFrame(rows + year, schema)).collect()
    m = sorted((r["bar_ts"], r["open"], r["close"], r["volume"], r["filled"]) for r in found if r["market"] == "m")
    assert m == [
        (at(0), 1.0, 2.0, None, False), (at(1), 2.0, 2.0, 0.0, True), (at(2), 2.0, 2.0, 0.0, True), (at(3), 5.0, 5.0, 1.0, False)
    ]
    assert sum(r["market"] == "n" for r in found) == 1
    assert sum(r["market"] == "y" for r in found) == 8761


@pytest.mark.parametrize(
    ("job", "sql", "key"),
    [
        (reconcile.complete_trade_history, reconcile.COMPLETE_TRADE_HISTORY_SQL, ["venue", "symbol", "source", "id", "pos"]),
        (reconcile.pages_vs_feed_bars, reconcile.PAGES_VS_FEED_BARS_SQL, ["venue", "symbol", "bar_ts"]),
        (history.bar_history_filled, history.BAR_HISTORY_FILLED_SQL, ["market", "bar_ts"]),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_jobs_match_sql(spark, job, sql, key):
    assert_same(job(spark, tables_dir("odd")).toPandas(), duck("odd").sql(sql).df(), key)
