"""Deliveries of several files, and stores that work out what they append once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from tickvane.streaming.bars import run_bar_stream


def test_files_of_one_delivery_share_a_batch(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    for day in (2, 1):  # the newer trades are written first
        trades = spark.sql(
            f"SELECT {day}L AS trade_id, 'v' AS venue, 'A' AS symbol, "
            f"TIMESTAMP '2025-01-0{day} 10:00:00' AS ts, {day}.0D AS price, 1.0D AS amount"
        )
        trades.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    later = trades.withColumns({"trade_id": F.lit(3).cast("bigint"), "ts": F.lit("2025-01-03 10:00:00").cast("timestamp")})
    paths = (f"{root}/landing", trades.schema, f"{root}/bars", f"{root}/progress")
    run_bar_stream(spark, *paths, files_per_trigger=None, state_partitions=2, rocksdb=False)
    later.write.mode("append").parquet(f"{root}/landing")
    run_bar_stream(spark, *paths, files_per_trigger=None, state_partitions=2, rocksdb=False)
    assert sorted(r.open for r in spark.read.parquet(f"{root}/bars").collect()) == [1.0, 2.0]
