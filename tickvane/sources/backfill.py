"""Backfill of trade pages from an exchange's REST cursor API.

Each chain ``(venue, symbol)`` is walked from its resume cursor: request the
page, retry failed requests, follow ``last`` to the next cursor, and stop at
an empty page, a page whose ``last`` leads nowhere or back, a failure that
outlasts the retries, or a bound. Walking a chain is sequential by nature,
so parallelism comes from chains: requests are hash-partitioned by chain and
each task walks its chains one after another. The partition count bounds the
request rate per executor. The client is injected as ``fetch(venue, symbol,
since) -> body text`` and runs on the executors; every response, failed or
not, comes back as a fetch row for the archive.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fetches handed to Spark at a time; bodies reach tens of kilobytes.
FRAME_FETCHES = 50

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("since", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)


def _page_state(body: str, symbol: str):
    """``(ok, n_trades, last)`` of a response body."""
    try:
        doc = json.loads(body)
        if doc.get("error") != []:
            return False, 0, None
        arr = doc["result"][symbol]
        last = int(doc["result"]["last"])
        return isinstance(arr, list), len(arr), last
    except (ValueError, TypeError, KeyError, AttributeError):
        return False, 0, None


def walk_chain(
    venue: str,
    symbol: str,
    since: int,
    fetch: Callable[[str, str, int], str],
    until: int | None = None,
    attempts: int = 5,
    backoff_s: float = 5.0,
    delay_s: float = 0.5,
    max_pages: int | None = None,
    clock: Callable[[], dt.datetime] | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[dict]:
    """Fetch rows of one chain walk, in request order."""
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    cursor = int(since)
    pages = 0
    while True:
        ok, n, last = False, 0, None
        for attempt in range(1, attempts + 1):
            try:
                body = fetch(venue, symbol, cursor)
            except Exception as failure:  # a timeout or refused connection costs one attempt
                body = json.dumps({"error": [f"{type(failure).__name__}: {failure}"]})
            yield {
                "venue": venue,
                "symbol": symbol,
                "since": cursor,
                "fetched_at": now(),
                "file_name": f"{venue}-{symbol}-trades-{cursor}.json",
                "body": body,
                "attempt": attempt,
            }
            ok, n, last = _page_state(body, symbol)
            if ok:
                break
            if attempt < attempts:
                sleep(backoff_s)
        pages += 1
        if not ok or n == 0 or last is None or last <= cursor:
            return
        if until is not None and last >= until:
            return
        if max_pages is not None and pages >= max_pages:
            return
        cursor = last
        sleep(delay_s)


def backfill_pages(
    requests: DataFrame,
    fetch: Callable[[str, str, int], str],
    attempts: int = 5,
    backoff_s: float = 5.0,
    delay_s: float = 0.5,
    max_pages: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch rows for a table of requests ``(venue, symbol, since[, until])``.

    A walk stops once it reaches ``until``. Requests of one chain need bounds that
    keep them apart, or two walks fetch the same pages. Write the result before using it more than once, or each
    action fetches again.
    """
    has_until = "until" in requests.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                until = int(r.until) if has_until and pd.notna(r.until) else None
                walk = walk_chain(r.venue, r.symbol, int(r.since), fetch, until, attempts, backoff_s, delay_s, max_pages)
                while pages := list(islice(walk, FRAME_FETCHES)):
                    yield pd.DataFrame(pages, columns=[f.name for f in FETCH_SCHEMA.fields])

    # Text, since pandas would round 19-digit cursors if some of them were missing.
    until = [F.col("until").cast("string").alias("until")] if has_until else []
    reqs = requests.select("venue", "symbol", "since", *until)
    # An explicit number, or adaptive execution would merge the small table into one task.
    partitions = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reqs = reqs.repartition(partitions, "venue", "symbol")
    return reqs.mapInPandas(run, FETCH_SCHEMA)
