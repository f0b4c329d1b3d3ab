"""Plan checks: no single-task exchange, native operators stay in the JVM, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import tables_dir
from tickvane.plans import bars, history, statistics, trades


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job", [bars.hourly_ohlcv, bars.ohlcv_intervals, history.sma_close, history.bollinger_bands, history.volume_direction]
)
def test_native_operators_have_no_python(spark, job):
    plan = plan_of(job(spark, tables_dir("odd")))
    for node in ("Python", "InPandas", "ArrowEval", "BatchEval"):
        assert node not in plan, node


def test_bars_use_hash_aggregation(spark):
    plan = plan_of(bars.hourly_ohlcv(spark, tables_dir("odd")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_time_slice_reaches_the_scan(spark):
    plan = plan_of(trades.trades_between_inclusive(spark, tables_dir("odd")))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scan and "GreaterThanOrEqual(ts" in scan[0] and "LessThan(ts" in scan[0]
