"""Properties of bars on random trades, checked against plain pandas."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickvane.operators.bars import ohlcv

trade = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.integers(min_value=0, max_value=3 * 3600),  # seconds
    st.integers(min_value=0, max_value=5),  # sub-second micros, often tied
    st.one_of(st.none(), st.floats(min_value=0.01, max_value=1000, allow_nan=False)),
    st.one_of(st.none(), st.floats(min_value=0.0, max_value=50, allow_nan=False)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_bars_match_pandas_under_any_partitioning(spark, trades, parts):
    from pyspark.sql import functions as F

    rows = [(s, i, sec * 1_000_000 + us, p, a) for i, (s, sec, us, p, a) in enumerate(trades)]
    df = spark.createDataFrame(rows, "symbol string, seq long, us long, price double, amount double").withColumn(
        "ts", F.timestamp_micros("us")
    )
    got = ohlcv(df.repartition(parts), keys=("symbol",), order=("ts", "seq")).toPandas()
    pdf = pd.DataFrame(rows, columns=["symbol", "seq", "us", "price", "amount"])
    pdf = pdf[pdf.price.notna()].sort_values(["us", "seq"])
    pdf["bar"] = pdf.us - pdf.us % 3_600_000_000
    want = {}
    for (s, b), g in pdf.groupby(["symbol", "bar"]):
        vol = g.amount.dropna()
        want[(s, b)] = (g.price.iloc[0], g.price.max(), g.price.min(), g.price.iloc[-1], None if vol.empty else vol.sum())
    assert len(got) == len(want)
    for r in got.itertuples():
        key = (r.symbol, int(pd.Timestamp(r.bar_ts).value // 1000))
        o, h, lo, c, v = want[key]
        assert (r.open, r.high, r.low, r.close) == (o, h, lo, c)
        assert lo <= min(r.open, r.close) and max(r.open, r.close) <= h
        if v is None:
            assert r.volume is None or math.isnan(r.volume)
        else:
            assert abs(r.volume - v) <= 5e-7
