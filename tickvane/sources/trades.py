"""Trade tables: the typed feed, any table mapped to trades, and the trade store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns of the typed trade feed.
TICK_COLUMNS = [
    "trade_id",
    "venue",
    "symbol",
    "ts",
    "price",
    "amount",
    "side",
    "order_type",
    "misc",
    "recv_at",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_trades(df: DataFrame, symbol, ts, seq, price, amount) -> DataFrame:
    """Presents any table as trades ``(symbol, ts, seq, price, amount)``.

    Each argument is a column name or expression. ``seq`` orders trades that
    share a time; ``ts`` is cast to a timestamp (a time without zone is read
    in the session zone, UTC in this library's jobs).
    """
    return df.select(
        _col(symbol).cast("string").alias("symbol"),
        _col(ts).cast("timestamp").alias("ts"),
        _col(seq).cast("bigint").alias("seq"),
        _col(price).cast("double").alias("price"),
        _col(amount).cast("double").alias("amount"),
    )


def json_number(text, key: str) -> Column:
    """The numeric value under ``key`` of a JSON object held as text, as a double.

    Null when the text is not a JSON object or the value is missing or not a
    JSON number (a quoted number is text, not a number).
    """
    v = F.try_parse_json(_col(text))
    item = F.try_variant_get(v, f"$.{key}", "variant")
    kind = F.schema_of_variant(item)
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith(
        "DECIMAL"
    )
    return F.when(numeric, F.try_variant_get(item, "$", "double"))


_FIXED_WIDTH = {"bigint", "int", "smallint", "tinyint", "double", "float", "boolean", "timestamp", "timestamp_ntz", "date"}


#: Trades of one task where they are held in hash tables, at some 500 bytes each.
TASK_TRADES = 500_000


def trade_tasks(trades: DataFrame, count: int | None = None) -> int:
    """How many tasks to spread ``trades`` over, so that memory per task stays the same as they grow.

    Counts the rows unless their ``count`` is given, which is cheap for stored tables.
    """
    count = trades.count() if count is None else count
    return max(trades.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_TRADES))


def dedup_trades(trades: DataFrame, key: str = "trade_id", tasks: int | None = None) -> DataFrame:
    """One row per trade id; repeated deliveries are whole-row copies.

    Values never decide repeats: two trades with equal values and different
    ids are two trades. The rows are shuffled once by the id, which spreads
    evenly however skewed the pairs are; copies meet in one task and collapse
    there. Text columns ride in the grouping key (copies agree on them) so
    that Spark keeps a hash aggregate instead of sorting every trade.
    ``tasks`` defaults to :func:`trade_tasks`, which counts the rows first.
    """
    tasks = tasks or trade_tasks(trades)
    text_cols = [c for c, t in trades.dtypes if c != key and t not in _FIXED_WIDTH]
    fixed_cols = [c for c, t in trades.dtypes if c != key and t in _FIXED_WIDTH]
    out = (
        trades.repartition(tasks, key)
        .groupBy(key, *text_cols)
        .agg(*[F.first(c).alias(c) for c in fixed_cols])
    ) if fixed_cols else trades.repartition(tasks, key).dropDuplicates([key, *text_cols])
    return out.select(*trades.columns)


def between_seconds(trades: DataFrame, lo: int, hi: int, ts: str = "ts") -> DataFrame:
    """Trades whose time, cut to whole seconds, lies in ``[lo, hi]``.

    Written as ``lo <= ts < hi + 1 s`` on the bare column, so Parquet
    row-group statistics and partition pruning apply.
    """
    lo_ts = F.timestamp_seconds(F.lit(int(lo)))
    hi_ts = F.timestamp_seconds(F.lit(int(hi) + 1))
    return trades.where((F.col(ts) >= lo_ts) & (F.col(ts) < hi_ts))


def trade_counts(trades: DataFrame, keys=("venue", "symbol"), key: str = "trade_id") -> DataFrame:
    """Rows received and distinct trades per key.

    Spark plans the distinct count in two phases (by key and id, then by
    key), so a pair holding many rows is counted by many tasks.
    """
    return trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(key)).alias("trade_count"),
    )


def write_trade_table(trades: DataFrame, path: str, partition_by=("symbol",), mode: str = "errorifexists") -> None:
    """Writes trades as Parquet partitioned by symbol, in balanced files."""
    from tickvane.sources.writes import write_partitioned

    write_partitioned(trades, path, list(partition_by), mode=mode, sort_by=["ts"] if "ts" in trades.columns else [])


def merge_trades(*tables: DataFrame, key=("symbol", "seq")) -> DataFrame:
    """Concatenates trade tables, counting a trade read twice once.

    Repeats are recognised by ``key`` (a symbol and a sequence of one
    scheme), never by values: two real trades may be identical.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out.dropDuplicates(list(key))
