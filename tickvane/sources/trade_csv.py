"""Headerless trade CSV: ``<epoch seconds>,<price>,<amount>`` per line.

Lines are typed with one fixed three-column rule inside the JVM. Malformed
lines are set aside with their file and line number instead of being dropped
silently, so a count of what was read always adds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.sources.writes import range_sorted

#: A trade line: integer epoch seconds, then two fields that are empty or a
#: decimal number.
_DEC = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
LINE_PATTERN = rf"^(-?[0-9]+),({_DEC})?,({_DEC})?\z"

#: A trade file name: ``<venue>-<pair>-trades-<nnn>.csv``; the venue may hold
#: hyphens, the pair not.
FILE_PATTERN = r"^(?:.*/)?(.*)-([^-]*)-trades-([0-9]+)\.csv$"

#: Later times have no timestamp: their microseconds do not fit a long.
_MAX_SECONDS = 9_000_000_000_000

#: The fixed schema of a trade line.
LINE_SCHEMA = "timestamp BIGINT, price DOUBLE, amount DOUBLE"


def file_parts(file_name) -> tuple[F.Column, F.Column]:
    """(venue, symbol) of a trade file name, null when it does not fit."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    fits = c.rlike(FILE_PATTERN)
    return (
        F.when(fits, F.regexp_extract(c, FILE_PATTERN, 1)),
        F.when(fits, F.regexp_extract(c, FILE_PATTERN, 2)),
    )


def read_trade_csv_files(spark, path: str) -> DataFrame:
    """Lines of headerless trade CSV files as ``(file_name, line_no, line)``.

    ``line_no`` orders the lines of a file as they appear (split start, then
    position within the split) without a per-file window, so a large file is
    read by many tasks; it counts positions, not necessarily 1, 2, 3.
    """
    df = spark.read.text(path)
    row_in_split = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    key = F.col("_metadata.file_block_start").cast("decimal(38,0)") * F.lit(1 << 33).cast("decimal(38,0)") + row_in_split
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        key.cast("decimal(38,0)").alias("line_no"),
        F.col("value").alias("line"),
    )


def parse_trade_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(trades, rejected)`` from a table of ``(file_name, line_no, line)``.

    Lines are typed by ``from_csv`` with the fixed schema
    :data:`LINE_SCHEMA`; a pattern check decides which lines are well
    formed. One trailing carriage return is removed. A line is kept when it has
    exactly three comma-separated fields: an integer time in epoch seconds
    and two fields that are empty (null) or decimal numbers. Empty lines,
    stray headers, bad numbers, fractional times and wrong field counts go
    to ``rejected`` with a reason. Repeated lines are kept, each as a row.
    """
    text = F.regexp_replace(F.col(line), r"\r\z", "")
    df = lines.withColumn("_text", text).withColumn("_row", F.from_csv(F.col("_text"), LINE_SCHEMA))
    m = F.col("_text").rlike(LINE_PATTERN)
    secs = F.col("_row.timestamp")
    ok = m & secs.isNotNull() & (F.abs(secs) < F.lit(_MAX_SECONDS))
    venue, symbol = file_parts("file_name")
    fields = F.size(F.split(F.col("_text"), ","))
    reason = (
        F.when(F.col("_text") == "", F.lit("empty"))
        .when(fields != 3, F.lit("field count"))
        .when(~F.split(F.col("_text"), ",")[0].rlike(r"^-?[0-9]+$"), F.lit("time not an integer"))
        .when(m, F.lit("time out of range"))
        .otherwise(F.lit("not a number"))
    )

    good = df.where(ok).select(
        "file_name",
        "line_no",
        venue.alias("venue"),
        symbol.alias("symbol"),
        F.timestamp_seconds(secs).alias("ts"),
        F.col("_row.price").alias("price"),
        F.col("_row.amount").alias("amount"),
    )
    bad = df.where(~F.coalesce(ok, F.lit(False))).select("file_name", "line_no", F.col(line).alias("line"), reason.alias("reason"))
    return good, bad


def write_trades_csv(trades: DataFrame, path: str, keys=("venue", "symbol"), order=("timestamp", "trade_id"),
                     header: bool = True, mode: str = "errorifexists") -> None:
    """CSV ``timestamp,price,amount`` (whole epoch seconds), one folder per key,
    rows ascending by ``order``; a key's files read in part order are in
    order.

    ``mode="overwrite"`` replaces an earlier export at ``path``.
    """
    keys = list(keys)
    out = range_sorted(trades, keys, order)
    (
        out.select(*keys, "timestamp", "price", "amount")
        .write.mode(mode)
        .partitionBy(*keys)
        .option("header", header)
        .csv(path)
    )
