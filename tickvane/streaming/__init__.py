"""Structured Streaming jobs: bars kept up to date and incremental page ingest."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_files(spark: SparkSession, landing: str, schema, files_per_trigger: int | None) -> DataFrame:
    """A stream of the Parquet files landing in a folder, ``files_per_trigger`` to a micro-batch.

    With None, one micro-batch takes all files that have landed since the last. That suits
    deliveries of several files, which are written side by side and so have no order among
    themselves.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


@contextlib.contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None, rocksdb: bool):
    """Settings a streaming query fixes when it first starts.

    ``state_partitions`` sets how many partitions its state is spread over
    (kept for the life of the checkpoint); ``rocksdb`` keeps state in
    RocksDB on local disk instead of the executor heap, for large state.
    Session values are restored after the query has started.
    """
    saved = {}
    wanted = {}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    if rocksdb:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    for k, v in wanted.items():
        saved[k] = spark.conf.get(k, None)
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
