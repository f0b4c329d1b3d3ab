"""Page jobs against reference SQL, and hand-made pages."""

from __future__ import annotations

import json

import pytest


def test_handmade_pages(spark):
    from tickvane.operators.pages import latest_pages, pages_to_trades, resume_cursors, missing_pages, page_status

    # Made-up pages of one pair: a good page, the final empty page, an
    # exchange error and a truncated body.
    rows = [
        ("v", "AAA", 0, "2024-01-01 00:00:00", "v-AAA-trades-0.json",
         '{"error":[],"result":{"AAA":[["10.5","0.25",1391153715.1029,"b","l",""],["11.0","1.5","1391153716","s","m",""]],"last":"1391153716000000000"}}'),
        ("v", "AAA", 1391153716000000000, "2024-01-01 00:01:00", "v-AAA-trades-1391153716000000000.json",
         '{"error":[],"result":{"AAA":[],"last":"1391153716000000000"}}'),
        ("v", "AAA", 7, "2024-01-01 00:02:00", "v-AAA-trades-7.json", '{"error":["EService:Unavailable"]}'),
        ("v", "AAA", 8, "2024-01-01 00:03:00", "v-AAA-trades-8.json", '{"error":[],"result":{"AAA":[["1'),
    ]
    raw = spark.createDataFrame(rows, "venue string, symbol string, since long, fetched_at string, file_name string, body string")
    raw = raw.withColumn("fetched_at", raw.fetched_at.cast("timestamp"))
    status = {r.since: r.status for r in page_status(raw).collect()}
    assert status == {0: "ok", 1391153716000000000: "ok", 7: "error", 8: "corrupt"}
    pages = latest_pages(raw)
    trades = pages_to_trades(pages).orderBy("pos").collect()
    assert [(t.price, t.amount, t.side) for t in trades] == [(10.5, 0.25, "b"), (11.0, 1.5, "s")]
    assert trades[0].ts.timestamp() == pytest.approx(1391153715.1029)
    cur = resume_cursors(pages).collect()
    assert [(c.next_since, c.caught_up, c.pages) for c in cur] == [(1391153716000000000, True, 2)]
    assert missing_pages(pages).count() == 0
    without_last = latest_pages(raw.where("since <> 1391153716000000000"))
    assert [tuple(r) for r in missing_pages(without_last).collect()] == []


def test_chain_walk_stops_before_a_repeated_page(spark):
    from tickvane.operators.pages import chain_walk

    # Made-up cursor chains: one loops back (0 -> 5 -> 9 -> 5), one breaks
    # (0 -> 3 -> missing 4), one ends on an empty page, one has no page 0.
    rows = [
        ("v", "A", 0, 5, 10), ("v", "A", 5, 9, 10), ("v", "A", 9, 5, 10),
        ("v", "B", 0, 3, 10), ("v", "B", 3, 4, 10),
        ("v", "C", 0, 7, 10), ("v", "C", 7, 7, 0), ("v", "C", 11, 12, 10),
        ("v", "D", 2, 3, 10),
    ]
    pages = spark.createDataFrame(rows, "venue string, symbol string, since long, next_since long, n_trades int")
    got = sorted((r.symbol, r.step, r.since) for r in chain_walk(pages).collect())
    assert got == [("A", 0, 0), ("A", 1, 5), ("A", 2, 9), ("B", 0, 0), ("B", 1, 3), ("C", 0, 0), ("C", 1, 7)]


def test_missing_pages_reports_lost_successors(spark):
    from tickvane.operators.pages import missing_pages

    # Made-up chain state: page 5 points to 9, which was never archived;
    # page 30 is empty and page 40 is the frontier, so neither is reported.
    rows = [
        ("v", "A", 0, 5, 10), ("v", "A", 5, 9, 10), ("v", "A", 20, 25, 10), ("v", "A", 25, 40, 10),
        ("v", "A", 30, 31, 0), ("v", "A", 40, 41, 10), ("v", "B", 0, 1, 10),
    ]
    pages = spark.createDataFrame(rows, "venue string, symbol string, since long, next_since long, n_trades int")
    got = sorted(tuple(r) for r in missing_pages(pages).collect())
    assert got == [("v", "A", 5, 9)]
