"""Incremental ingest of page fetches as they land.

Each micro-batch parses its fetches and appends the trades of every accepted
fetch (empty pages as a marker row) to the page trade store. The store's
manifest tells which fetches it holds, so a fetch lands once however late it
comes, however often, and across stops and restarts; readers take each cursor's newest fetch, so a newer fetch replaces
the trades of an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.pages import page_name_parts

from tickvane.operators.pages import CURSOR, pages_to_trades, parse_pages, split_pages
from tickvane.sources.pages import append_page_trades
from tickvane.streaming import landed_files, stream_settings

TRADE_COLS = ["venue", "symbol", "since", "pos", "ts", "price", "amount", "side", "order_type", "fetched_at"]


def stream_page_files(spark: SparkSession, path: str, files_per_trigger: int = 100) -> DataFrame:
    """A stream of page fetches from page files landing in ``path``.

    Each file is one fetch named ``<venue>-<pair>-trades-<since>.json``; its
    modification time stands for the fetch time. Files must land atomically
    (written elsewhere, then moved in), since a file stream reads each path
    once.
    """
    df = (
        spark.readStream.option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .text(path)
    )
    name = F.col("_metadata.file_name")
    parts = page_name_parts(name)
    return df.select(
        parts["venue"].alias("venue"),
        parts["symbol"].alias("symbol"),
        parts["since"].alias("since"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        name.alias("file_name"),
        F.col("value").alias("body"),
    )


def stream_page_trades(fetches: DataFrame) -> DataFrame:
    """Trades of the accepted fetches in a stream of raw page fetches, however late they come.

    A fetch that lands twice gives its trades twice; :func:`run_page_stream`
    and ``read_page_trades`` count them once.
    """
    accepted, _ = split_pages(parse_pages(fetches))
    return pages_to_trades(accepted, keep_empty=True).select(*TRADE_COLS)


def run_page_stream(
    spark: SparkSession,
    landing: str,
    schema,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    state_partitions: int | None = None,
    rocksdb: bool = True,
) -> None:
    """Ingests every fetch file available under ``landing`` and stops.

    Progress lives in ``checkpoint``: a later run continues with the files
    that arrived since. With ``files_per_trigger`` None, they are one micro-batch.
    """

    def append(trades: DataFrame, batch: int) -> None:
        append_page_trades(trades.dropDuplicates([*CURSOR, "fetched_at", "pos"]), out)

    stream = landed_files(spark, landing, schema, files_per_trigger)
    with stream_settings(spark, state_partitions, rocksdb):
        query = (
            stream_page_trades(stream)
            .writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
