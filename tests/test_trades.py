"""Trade feed, trade CSV and events jobs against reference SQL and hand-made lines."""

from __future__ import annotations

import pytest

from tests.conftest import duck, tables_dir
from tests.frames import assert_same
from tickvane.plans import bars as B
from tickvane.plans import trades as TR

CASES = [
    (TR.trade_counts, TR.TRADE_COUNTS_SQL, ["venue", "symbol"], "odd"),
    (TR.trade_ticks_dedup, TR.TRADE_TICKS_DEDUP_SQL, ["trade_id"], "odd"),
    (TR.trades_between_inclusive, TR.TRADES_BETWEEN_INCLUSIVE_SQL, ["trade_id"], "odd"),
    (TR.trade_slice_export, TR.TRADE_SLICE_EXPORT_SQL, ["trade_id"], "odd"),
    (TR.trade_csv_parse, TR.TRADE_CSV_PARSE_SQL, ["file_name", "line_no"], "odd"),
    (TR.trade_csv_to_hourly_bars, TR.TRADE_CSV_TO_HOURLY_BARS_SQL, ["venue", "symbol", "bar_ts"], "odd"),
    (TR.events_as_trades, TR.EVENTS_AS_TRADES_SQL, [], "sf0.01"),
    (TR.events_hourly_bars, TR.EVENTS_HOURLY_BARS_SQL, ["symbol", "bar_ts"], "sf0.01"),
    (TR.hourly_bars_upsert, B.HOURLY_OHLCV_SQL, ["venue", "symbol", "bar_ts"], "odd"),
    (TR.pair_listing_check, TR.PAIR_LISTING_CHECK_SQL, ["venue", "symbol"], "odd"),
]


@pytest.mark.parametrize("job,sql,key,scale", CASES, ids=[c[0].__name__ for c in CASES])
def test_trade_jobs_match_sql(spark, job, sql, key, scale):
    got = job(spark, tables_dir(scale)).toPandas()
    want = duck(scale).sql(sql).df()
    assert_same(got, want, key)


def test_malformed_lines(spark):
    from tickvane.sources.trade_csv import parse_trade_lines

    # Made-up CSV lines, malformed on purpose: a bad number, too few and too
    # many fields, an empty price, a fractional time, a header, an empty line.
    lines = [
        "1,10.0,1.0", "2,abc,1.0", "3,11.0", "4,12.0,1.0,9", "5,,1.0", "6.5,1.0,1.0",
        "timestamp,price,amount", "", "7,1.5,2.5\r",
    ]
    df = spark.createDataFrame(
        [("v-AAA-trades-001.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string"
    )
    good, bad = parse_trade_lines(df)
    kept = {r.line_no: (r.price, r.amount, r.venue, r.symbol) for r in good.collect()}
    assert kept == {1: (10.0, 1.0, "v", "AAA"), 5: (None, 1.0, "v", "AAA"), 9: (1.5, 2.5, "v", "AAA")}
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4, 6, 7, 8]
    assert good.count() + bad.count() == len(lines)


def test_merge_opens_only_the_days_of_its_trades(spark, scratch_dir):
    import datetime as dt
    import glob
    import os

    from tickvane.sources.bar_store import merge_delivery, read_bars

    base = os.path.join(scratch_dir, "days")
    schema = "trade_id long, venue string, symbol string, ts timestamp, price double, amount double"

    def merge(*rows):
        trades = [(i, "v", "AB", ts, float(i), 1.0) for i, ts in rows]
        return merge_delivery(spark, spark.createDataFrame(trades, schema), f"{base}/t", f"{base}/b", merge_id=rows[0][0])

    first, second = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 2, 5)
    assert merge((1, first), (2, second), (3, None)) == 3
    for path in glob.glob(f"{base}/t/bar_date=2025-01-02/*.parquet"):
        with open(path, "wb") as f:
            f.write(b"made up for this test: not a Parquet file")
    # A trade without a time has no day, so it is not recognised as stored.
    assert merge((4, first), (1, first), (4, first), (3, None)) == 2
    assert [(r.bar_ts, r.open, r.close, r.volume) for r in read_bars(spark, f"{base}/b").orderBy("bar_ts").collect()] == [
        (first, 1.0, 4.0, 2.0),
        (second, 2.0, 2.0, 1.0),
    ]


def test_upsert_touches_only_new_hours(spark, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from tickvane.sources.bar_store import merge_delivery, read_bars

    ticks = spark.read.parquet(os.path.join(tables_dir("odd"), "trade_ticks.parquet")).where("price IS NOT NULL")
    base = os.path.join(scratch_dir, "upsert")
    first = ticks.where(F.col("ts") < F.to_timestamp(F.lit("2025-02-01")))
    assert merge_delivery(spark, first, f"{base}/t", f"{base}/b", merge_id=1) > 0
    before = read_bars(spark, f"{base}/b").count()
    late = ticks.where(F.col("ts") >= F.to_timestamp(F.lit("2025-03-30")))
    assert merge_delivery(spark, late, f"{base}/t", f"{base}/b", merge_id=2) > 0
    assert merge_delivery(spark, late, f"{base}/t", f"{base}/b", merge_id=3) == 0
    versions = spark.read.parquet(f"{base}/b")
    assert versions.where("merge_id = 3").count() == 0
    untouched = versions.where("merge_id = 1 AND bar_ts < '2025-02-01'").count()
    assert untouched == before
