"""Session settings and shared output folders.

Jobs write their tables under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session, so that every executor can
reach them and a lost executor never takes a result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: bars are cut at UTC hour boundaries."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder set with ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting. Raises when neither is set, because a
    machine-local fallback would not survive on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder every executor can reach"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tickvane/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def register(df, name: str = "history") -> None:
    """Exposes a table to SQL under ``name`` (``SELECT * FROM history``)."""
    df.createOrReplaceTempView(name)
