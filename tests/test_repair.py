"""Repair of page chains, with recorded answers in place of an exchange."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tickvane.sources.backfill import backfill_pages
from tickvane.sources.repair import bounded_requests

CHAIN = ["v", "AB"]
#: Cursors with all 19 digits, which don't fit a double.
T0 = 1_736_000_000_000_000_001


def body(last: int, trades: int = 1) -> str:
    return json.dumps({"error": [], "result": {"AB": [["1", "2", 3.5]] * trades, "last": str(last)}})


@pytest.fixture
def chain() -> dict[int, str]:
    """A made-up chain of ten pages from 0 on, the last one empty."""
    cursors = [0, *range(T0, T0 + 9)]
    pages = {a: body(b) for a, b in zip(cursors, cursors[1:], strict=False)}
    return pages | {cursors[-1]: body(cursors[-1], 0)}


def answers_of(spark, chain: dict[int, str], failing: dict[int, int]):
    rows = []
    for since, text in chain.items():
        fails = failing.get(since, 0)
        rows += [(*CHAIN, since, i + 1, '{"error":["busy"]}') for i in range(fails)]
        rows.append((*CHAIN, since, fails + 1, text))
    return spark.createDataFrame(rows, "venue string, symbol string, since long, attempt int, body string")


def test_bounds_hold_for_a_live_client(spark, chain):
    starts = spark.createDataFrame([(*CHAIN, T0 + 1), (*CHAIN, T0 + 7)], "venue string, symbol string, since long")
    known = spark.createDataFrame([(*CHAIN, T0 + 4)], starts.schema)
    requests = bounded_requests(starts, known)
    fetched = backfill_pages(requests, lambda venue, symbol, since: chain[since], delay_s=0.0, partitions=2)
    assert sorted(r["since"] for r in fetched.collect()) == [T0 + i for i in (1, 2, 3, 7, 8)]
