"""OHLCV bars from trades, and bar tables imported from files.

A bar is the open, high, low, close and volume of the trades in one half-open,
epoch-aligned time window. The aggregate is mergeable, so Spark pre-aggregates
on the map side and shuffles one partial bar per key and task instead of the
trades themselves; a pair holding a large share of all trades is spread over
its windows and never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.time import bucket_start, round_half_up

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]

_FILLED = f"array<struct<bar_ts:timestamp,{','.join(f'{c}:double' for c in BAR_COLUMNS)},filled:boolean>>"

#: Bar widths of the multi-width report, in seconds: 1, 5 and 15 minutes,
#: 1 and 4 hours, 1 day.
STANDARD_WIDTHS = (60, 300, 900, 3600, 14400, 86400)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(order: Sequence[str], long_tiebreak: bool = True, width_seconds: int | None = None) -> Column:
    """A sortable key for "first" and "last" trade of a bar.

    For the usual order ``(time, long sequence)`` the key is one
    ``decimal(38,0)``, ``micros * 10^20 + (seq + 2^63)``, which orders exactly
    like the pair and, unlike a struct, lets Spark use a hash aggregate. With
    ``width_seconds`` the time is the offset inside the bar's window, so the
    key fits whatever the date.
    Any other order falls back to a struct key.
    """
    if long_tiebreak and len(order) == 2:
        ts, seq = order
        micros = f"unix_micros(`{ts}`)"
        if width_seconds is not None:
            micros = f"pmod({micros}, {int(width_seconds) * 1_000_000}L)"
        return F.expr(
            f"CAST(CAST({micros} AS DECIMAL(38,0)) * 100000000000000000000BD"
            f" + (CAST(`{seq}` AS DECIMAL(38,0)) + 9223372036854775808BD) AS DECIMAL(38,0))"
        )
    return F.struct(*[F.col(c) for c in order])


def _bar_aggs(price: Column, amount: Column, order_key: Column, raw_volume: bool) -> list[Column]:
    volume = F.sum(amount)
    aggs = [
        F.min_by(price, order_key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order_key).alias("close"),
    ]
    if raw_volume:
        aggs.append(volume.alias("volume_raw"))
    else:
        aggs.append(round_half_up(volume, 6).alias("volume"))
    return aggs


def ohlcv(
    trades: DataFrame,
    keys: Sequence[str] = ("venue", "symbol"),
    width_seconds: int = 3600,
    ts: str = "ts",
    order: Sequence[str] = ("ts", "trade_id"),
    price: str = "price",
    amount: str = "amount",
    more: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Bars per ``keys`` and window of ``width_seconds``.

    ``order`` decides which trade opens and closes a bar; it should be unique
    within a window (time, then a sequence) so that the result does not depend
    on row order or partitioning. Trades with a null time or price are
    ignored. Volume is the sum of the non-null amounts, rounded half away from
    zero to 6 places; it is null when every amount is null. Empty windows give
    no row. ``more`` adds aggregates over the same trades to each bar; it
    needs an order of two columns, as does ``tasks``: with it, trades are
    shuffled by key and window over that many tasks, which takes less than
    partial bars where few trades of a window are read together.
    """
    t = trades.where(F.col(ts).isNotNull() & F.col(price).isNotNull())
    if len(order) == 3 and _long_tiebreak(trades, (order[0], order[2])):
        return _ohlcv_by_part(t, keys, width_seconds, order, price, amount)
    key = order_key(order, _long_tiebreak(trades, order), width_seconds)
    t = t.withColumn("_window", bucket_start(ts, width_seconds))
    if tasks:
        t = t.repartition(tasks, *keys, "_window")
    return (
        t.groupBy(*keys, F.col("_window").alias("bar_ts"))
        .agg(*_bar_aggs(F.col(price), F.col(amount), key, raw_volume=False), *more)
    )


def _ohlcv_by_part(t: DataFrame, keys, width_seconds: int, order, price: str, amount: str) -> DataFrame:
    """Bars ordered by (time, part, sequence), e.g. (time, file, line) or (time, page, position).

    First every (key, window, part) is reduced with an exact decimal (time,
    sequence) key, a hash aggregate over all rows; then each bar takes its
    first and last trade among those few partial rows by (time, part,
    sequence).
    """
    ts, part, seq = order
    k = order_key((ts, seq), width_seconds=width_seconds)
    partial = t.groupBy(*keys, bucket_start(ts, width_seconds).alias("bar_ts"), part).agg(
        F.min_by(price, k).alias("_open"),
        F.min(k).alias("_first"),
        F.min(ts).alias("_t0"),
        F.max_by(price, k).alias("_close"),
        F.max(k).alias("_last"),
        F.max(ts).alias("_t1"),
        F.max(price).alias("_high"),
        F.min(price).alias("_low"),
        F.sum(amount).alias("_vol"),
    )
    # The first trade of a part has its earliest time, the last its latest.
    first = F.struct(F.col("_t0"), F.col(part), F.col("_first"))
    last = F.struct(F.col("_t1"), F.col(part), F.col("_last"))
    return partial.groupBy(*keys, "bar_ts").agg(
        F.min_by("_open", first).alias("open"),
        F.max("_high").alias("high"),
        F.min("_low").alias("low"),
        F.max_by("_close", last).alias("close"),
        round_half_up(F.sum("_vol"), 6).alias("volume"),
    )


def _long_tiebreak(df: DataFrame, order: Sequence[str]) -> bool:
    if len(order) != 2:
        return False
    types = dict(df.dtypes)
    return types.get(order[0]) == "timestamp" and types.get(order[1]) in ("bigint", "int", "smallint", "tinyint")


def _nests(widths: Sequence[int]) -> bool:
    return all(b % a == 0 for a, b in zip(widths, widths[1:]))


def ohlcv_widths(
    trades: DataFrame,
    widths: Sequence[int] = STANDARD_WIDTHS,
    keys: Sequence[str] = ("venue", "symbol"),
    ts: str = "ts",
    order: Sequence[str] = ("ts", "trade_id"),
    price: str = "price",
    amount: str = "amount",
    tasks: int | None = None,
) -> DataFrame:
    """Bars at several widths at once, with a ``width_s`` column.

    Trades are aggregated once, to the finest width. When every width divides
    the next (as 1 m, 5 m, 15 m, 1 h, 4 h, 1 d do) the coarser bars are rolled
    up from the finer ones: opens and closes by bar time, highs and lows by
    extremes, volumes from unrounded sums. Trades are shuffled once, by key and
    day, whose fine bars are bounded (1,440 one-minute bars); all levels are
    built there without another shuffle. ``tasks`` is the number of tasks for
    that; memory per task grows with the trades of one.
    """
    widths = sorted(int(w) for w in widths)
    t = trades.where(F.col(ts).isNotNull() & F.col(price).isNotNull())
    finest = widths[0]
    okey = order_key(order, _long_tiebreak(trades, order), finest)
    day = max(86400, widths[-1])
    if not _nests(widths) or any(day % w for w in widths):
        parts = [
            ohlcv(t, keys, w, ts, order, price, amount).withColumn("width_s", F.lit(w).cast("bigint"))
            for w in widths
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("width_s", *keys, "bar_ts", *BAR_COLUMNS)

    by_day = [*keys, "_block"]
    t = t.withColumn("_block", bucket_start(ts, day))
    t = t.repartition(tasks, *by_day) if tasks else t.repartition(*by_day)
    fine = t.groupBy(*by_day, bucket_start(ts, finest).alias("bar_ts")).agg(
        *_bar_aggs(F.col(price), F.col(amount), okey, raw_volume=True)
    )
    # Every fine bar joins each coarser bar holding it; one aggregate over
    # (width, window) builds all levels from the bounded fine bars.
    levels = fine.withColumn("width_s", F.explode(F.array(*[F.lit(w).cast("bigint") for w in widths])))
    levels = levels.withColumn(
        "_start",
        F.timestamp_micros(F.unix_micros("bar_ts") - F.pmod(F.unix_micros("bar_ts"), F.col("width_s") * 1_000_000)),
    )
    out = levels.groupBy(*keys, "_block", "width_s", "_start").agg(
        F.min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"),
        round_half_up(F.sum("volume_raw"), 6).alias("volume"),
    )
    return out.select("width_s", *keys, F.col("_start").alias("bar_ts"), *BAR_COLUMNS)


def compare_bars(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str, keys: Sequence[str] = ("venue", "symbol")
) -> DataFrame:
    """The bars of two sources side by side, for the ``keys`` that have bars in both.

    One row per key and bar time with a bar on either side; columns are prefixed with the
    sources' names. ``status`` is ``<name>_only`` where one side has no bar, ``equal`` where
    all values agree, two nulls included, and ``different`` otherwise.

    One full outer join of the bars decides it; which keys both sides hold is seen in the
    joined rows, whose number per key is bounded by the time span.
    """

    def side(bars: DataFrame, name: str) -> DataFrame:
        values = [F.col(c).alias(f"{name}_{c}") for c in BAR_COLUMNS]
        return bars.select(*keys, "bar_ts", *values, F.lit(True).alias(f"_{name}"))

    joined = side(left, left_name).join(side(right, right_name), [*keys, "bar_ts"], "full")
    has_left, has_right = (F.col(f"_{name}").isNotNull() for name in (left_name, right_name))
    of_key = Window.partitionBy(*keys)
    both = F.bool_or(has_left).over(of_key) & F.bool_or(has_right).over(of_key)
    same = [F.col(f"{left_name}_{c}").eqNullSafe(F.col(f"{right_name}_{c}")) for c in BAR_COLUMNS]
    status = (
        F.when(~has_right, f"{left_name}_only")
        .when(~has_left, f"{right_name}_only")
        .when(reduce(Column.__and__, same), "equal")
        .otherwise("different")
    )
    return (
        joined.withColumn("_both", both)
        .where("_both")
        .withColumn("status", status)
        .drop("_both", f"_{left_name}", f"_{right_name}")
    )


def fill_hours(bars: DataFrame, key: str = "market") -> DataFrame:
    """An unbroken hourly series: bars, and for each hour without one a flat bar with ``filled`` set.

    A filled bar repeats the close of the bar before it and has no volume. Nothing is added
    before a series' first bar or after its last. Each bar brings the hours up to the next
    one with it, so a gap of any length costs no more than its own rows. ``bars`` has one row
    per key and time.
    """
    hour = 3600
    start = F.unix_seconds("bar_ts")
    following = F.lead("bar_ts").over(Window.partitionBy(key).orderBy("bar_ts"))
    first = start - F.pmod(start, F.lit(hour)) + hour
    last = F.unix_seconds("_next") - 1
    own = F.struct("bar_ts", "open", "high", "low", "close", "volume", F.lit(False).alias("filled"))
    flat = F.transform(
        F.when(first <= last, F.sequence(first, last, F.lit(hour))),
        lambda at: F.struct(
            F.timestamp_seconds(at).alias("bar_ts"),
            *[F.col("close").alias(c) for c in ("open", "high", "low", "close")],
            F.lit(0.0).alias("volume"),
            F.lit(True).alias("filled"),
        ),
    )
    rows = F.concat(F.array(own), F.coalesce(flat, F.array().cast(_FILLED)))
    return bars.withColumn("_next", following).select(key, F.inline(rows))


def sort_bars(bars: DataFrame, keys: Sequence[str] = ("venue", "symbol")) -> DataFrame:
    """Bars ascending by key and time; use only at output."""
    return bars.orderBy(*keys, "bar_ts")


def distinct_bars(bar_history: DataFrame, key: str = "market") -> DataFrame:
    """Imported bars with repeated rows counted once, clustered by market.

    Repeats of ``(market, bar_ts)`` are whole-row copies (overlapping monthly
    files). The table is hash-partitioned by market first, so the
    deduplication and every later per-market window or grouped step reuse
    that one shuffle.
    """
    return bar_history.repartition(key).dropDuplicates([key, "bar_ts"])


def number_bars(bars: DataFrame, key: str = "market") -> DataFrame:
    """Adds ``row_no``: 1, 2, ... per market in ascending bar time (bars, not hours)."""
    w = Window.partitionBy(key).orderBy("bar_ts")
    return bars.withColumn("row_no", F.row_number().over(w))


def label_bars(bars: DataFrame, label: str, ts: str = "bar_ts") -> DataFrame:
    """The labelled bar layout: ``Index`` then ``<label>.Open`` .. ``<label>.Adjusted``.

    ``Adjusted`` repeats the close; dotted names need backticks in later
    expressions.
    """
    return bars.select(
        F.col(ts).alias("Index"),
        F.col("open").alias(f"{label}.Open"),
        F.col("high").alias(f"{label}.High"),
        F.col("low").alias(f"{label}.Low"),
        F.col("close").alias(f"{label}.Close"),
        F.col("volume").alias(f"{label}.Volume"),
        F.col("close").alias(f"{label}.Adjusted"),
    )


def volume_direction(bars: DataFrame) -> DataFrame:
    """Tags each bar's volume ``up`` when close > open, else ``down``."""
    return bars.withColumn(
        "direction", F.when(F.col("close") > F.col("open"), F.lit("up")).otherwise(F.lit("down"))
    )
