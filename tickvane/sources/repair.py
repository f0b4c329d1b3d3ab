"""Repair of a page archive that lost pages: only what is missing is requested.

A gap starts at a cursor that a page leads to and no page has, or at 0 where a chain lacks its
first page. From there cursors are walked until one is archived or was requested before, a page
is empty, or a cursor is given up after its last attempt. Walks that could meet are kept apart by
bounds: each ends at the next cursor of its chain that is archived, requested or another start.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvane.operators.pages import CHAIN, CURSOR, missing_pages, page_links
from tickvane.sources.backfill import FETCH_SCHEMA, walk_chain
from tickvane.sources.pages import archive_pages, read_stored


def gap_starts(pages: DataFrame) -> DataFrame:
    """``(venue, symbol, since)`` of the first missing cursor of each gap of the chains."""
    broken = missing_pages(pages).select(*CHAIN, F.col("missing_since").alias("since"))
    headless = pages.groupBy(*CHAIN).agg(F.count_if(F.col("since") == 0).alias("_firsts")).where("_firsts = 0")
    return broken.unionByName(headless.select(*CHAIN, F.lit(0).cast("bigint").alias("since"))).distinct()


def bounded_requests(starts: DataFrame, known: DataFrame) -> DataFrame:
    """Adds ``until`` to each start: the next greater cursor of its chain among both tables."""
    marks = starts.select(*CURSOR, F.lit(True).alias("start")).unionByName(
        known.select(*CURSOR, F.lit(False).alias("start"))
    )
    following = F.lead("since").over(Window.partitionBy(*CHAIN).orderBy("since"))
    return marks.withColumn("until", following).where("start").drop("start")


def repair_archive(spark: SparkSession, archive: str, out: str, walk: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fetches the lost pages of the archive at ``archive`` and adds them to it.

    ``walk`` turns requests ``(venue, symbol, since, until)`` into fetch rows; for a live
    exchange it is :func:`~tickvane.sources.backfill.backfill_pages` with its client. Every
    answer is kept under ``out``, a new folder. A page that leads past a bound to an unknown
    cursor starts another walk, so a few rounds do, however long the gaps are.

    Returns one row per cursor: ``source`` is ``archive``, ``fetched`` or ``failed``, with the
    number of ``attempts``, of ``trades`` and the ``next_since``. Run again, it starts only at
    the cursors that were given up.
    """
    pages = page_links(read_stored(spark, archive)).checkpoint()
    known, starts, rounds = pages.select(*CURSOR), gap_starts(pages).checkpoint(), 0
    while not starts.isEmpty():
        path = f"{out}/fetches-{rounds}"
        walk(bounded_requests(starts, known)).write.parquet(path)
        fetches = spark.read.schema(FETCH_SCHEMA).parquet(path)
        known = known.unionByName(fetches.select(*CURSOR).distinct()).checkpoint()
        onward = page_links(fetches).where("n_trades > 0 and next_since is not null")
        starts = (
            onward.select(*CHAIN, F.col("next_since").alias("since"))
            .distinct()
            .join(known, CURSOR, "left_anti")
            .checkpoint()
        )
        rounds += 1
    kept = pages.select(*CURSOR, F.lit("archive").alias("source"), F.lit(0).alias("attempts"), "n_trades", "next_since")
    if rounds:
        fetches = spark.read.schema(FETCH_SCHEMA).parquet(*[f"{out}/fetches-{i}" for i in range(rounds)])
        archive_pages(fetches, archive)
        asked = fetches.groupBy(*CURSOR).agg(F.max("attempt").alias("attempts"))
        answered = asked.join(page_links(fetches).withColumn("ok", F.lit("fetched")), CURSOR, "left")
        source = F.coalesce("ok", F.lit("failed")).alias("source")
        kept = kept.unionByName(answered.select(*CURSOR, source, "attempts", "n_trades", "next_since"))
    return kept.withColumnRenamed("n_trades", "trades")


def replay_answers(requests: DataFrame, answers: DataFrame, attempts: int = 5) -> DataFrame:
    """Walks chains over recorded answers instead of a live exchange, without waiting.

    ``answers`` has the ``body`` that each ``attempt`` at a cursor got; a missing one counts as a
    failed request. The answers of a chain that is asked for meet in one task.
    """
    recorded = answers.join(requests.select(*CHAIN).distinct(), CHAIN, "left_semi").where(F.col("attempt") <= attempts)

    def walk(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        bodies = dict(zip(zip(given["since"], given["attempt"], strict=True), given["body"], strict=True))
        tries: dict[int, int] = {}

        def fetch(venue: str, symbol: str, since: int) -> str:
            tries[since] = tries.get(since, 0) + 1
            return bodies[since, tries[since]]

        rows = []
        for r in asked.itertuples(index=False):
            until = None if pd.isna(r.until) else int(r.until)
            rows += walk_chain(r.venue, r.symbol, int(r.since), fetch, until, attempts, sleep=lambda s: None)
        return pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields])

    # Cursors are 19-digit numbers, which pandas would round if a missing bound made them floats.
    asked = requests.select(*CURSOR, F.col("until").cast("string").alias("until"))
    return asked.groupBy(*CHAIN).cogroup(recorded.groupBy(*CHAIN)).applyInPandas(walk, FETCH_SCHEMA)
