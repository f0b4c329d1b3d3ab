"""Readers and writers: page files, bar CSV layouts, trade CSV export."""

from __future__ import annotations

import os

from tests.conftest import tables_dir
from tests.frames import assert_same


def test_bar_csv_layouts_round_trip(spark, scratch_dir):
    from tickvane.plans.history import history_bars
    from tickvane.sources.bar_csv import (
        read_bars_csv,
        read_labelled_bars_csv,
        read_plain_bars_csv,
        write_labelled_bars_csv,
        write_plain_bars_csv,
    )

    bars = history_bars(spark, tables_dir("odd"))
    plain = os.path.join(scratch_dir, "plain")
    write_plain_bars_csv(bars, plain, mode="overwrite")
    write_plain_bars_csv(bars, plain, mode="overwrite")  # replaces, does not add
    back = read_plain_bars_csv(spark, plain).withColumnRenamed("date", "bar_ts")
    assert_same(back.toPandas(), bars.toPandas(), ["market", "bar_ts"])
    one = os.listdir(plain)[0]
    files = [f for f in os.listdir(os.path.join(plain, one)) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(plain, one, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "date,open,high,low,close,volume"
    assert lines[1:] == sorted(lines[1:])

    labelled = os.path.join(scratch_dir, "labelled")
    lb = bars.withColumn("venue", bars.market.substr(1, 3)).withColumnRenamed("market", "symbol")
    write_labelled_bars_csv(lb, labelled, label="BTCX", mode="overwrite")
    again = read_labelled_bars_csv(spark, labelled)
    assert again.count() == bars.count()
    sub = os.path.join(labelled, os.listdir(labelled)[0])
    sub = os.path.join(sub, os.listdir(sub)[0])
    with open(os.path.join(sub, [f for f in os.listdir(sub) if f.endswith(".csv")][0])) as fh:
        assert fh.readline().strip() == "Index,BTCX.Open,BTCX.High,BTCX.Low,BTCX.Close,BTCX.Volume,BTCX.Adjusted"

    paths = {}
    for venue_dir in os.listdir(labelled):
        if not venue_dir.startswith("venue="):
            continue
        for sym_dir in os.listdir(os.path.join(labelled, venue_dir)):
            d = os.path.join(labelled, venue_dir, sym_dir)
            for f in os.listdir(d):
                if f.endswith(".csv"):
                    paths[os.path.join(d, f)] = sym_dir.split("=", 1)[1]
    by_file = read_bars_csv(spark, paths)
    wanted = bars.select("market", "bar_ts", "open", "high", "low", "close", "volume").toPandas()
    assert_same(by_file.toPandas(), wanted, ["market", "bar_ts"])
    folders = {os.path.dirname(path) + "/": market for path, market in paths.items()}
    assert_same(read_bars_csv(spark, folders).toPandas(), wanted, ["market", "bar_ts"])


def test_trade_csv_files_read_and_parse(spark, scratch_dir):
    from tickvane.operators.bars import ohlcv
    from tickvane.sources.trade_csv import parse_trade_lines, read_trade_csv_files

    folder = os.path.join(scratch_dir, "trade-csv")
    os.makedirs(folder, exist_ok=True)
    # Made-up trade files: one clean, one with a header and a bad line.
    with open(os.path.join(folder, "v-1-AAA-trades-000.csv"), "w") as fh:
        fh.write("3600,10.0,1.0\n3601,11.0,2.0\n3602,9.0,1.5\n")
    with open(os.path.join(folder, "v-1-BBB-trades-001.csv"), "w") as fh:
        fh.write("timestamp,price,amount\r\n7200,5.0,1.0\r\n7201,abc,1.0\r\n")
    lines = read_trade_csv_files(spark, folder)
    good, bad = parse_trade_lines(lines)
    assert good.count() == 4 and bad.count() == 2
    bars = {r.symbol: (r.open, r.high, r.low, r.close, r.volume) for r in ohlcv(good, order=("ts", "file_name", "line_no")).collect()}
    assert bars == {"AAA": (10.0, 11.0, 9.0, 9.0, 4.5), "BBB": (5.0, 5.0, 5.0, 5.0, 1.0)}
