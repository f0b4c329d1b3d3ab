"""Forecasting many series at once: the random walk with drift, natively.

For each market, the series is its newest values in time order. The random
walk with drift (ARIMA(0,1,0) with drift) needs only the mean and variance of
the first differences, so fitting, forecasting, accuracy, backtests and Monte
Carlo scenarios are all native expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Normal quantiles of the 80% and 95% two-sided intervals.
Z80 = 1.281552
Z95 = 1.959964


def _diffs(values: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("t")
    return values.withColumn("d", F.col("x") - F.lag("x", 1).over(w))


def drift_fit(values: DataFrame, key: str = "market", min_n: int = 3) -> DataFrame:
    """Per market: n, the last value, drift (mean difference) and sigma2
    (mean squared deviation of the differences). Markets with fewer than
    ``min_n`` values are left out."""
    d = _diffs(values, key)
    fit = d.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.max_by("x", "t").alias("last"),
        F.avg("d").alias("drift"),
        F.var_pop("d").alias("sigma2"),
    )
    return fit.where(F.col("n") >= min_n)


def drift_forecast(fit: DataFrame, h: int = 20, key: str = "market") -> DataFrame:
    """Point forecasts and 80%/95% intervals for steps 1..h."""
    steps = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(h))))
    mean = F.col("last") + F.col("step") * F.col("drift")
    s = F.sqrt(F.col("step") * F.col("sigma2"))
    return steps.select(
        key,
        F.col("step").cast("int").alias("step"),
        mean.alias("mean"),
        (mean - Z80 * s).alias("lo80"),
        (mean + Z80 * s).alias("hi80"),
        (mean - Z95 * s).alias("lo95"),
        (mean + Z95 * s).alias("hi95"),
    )


def drift_accuracy(values: DataFrame, key: str = "market", min_n: int = 3) -> DataFrame:
    """In-sample ME, RMSE, MAE, MPE, MAPE, MASE and ACF1 of the one-step
    fit ``x[t-1] + drift``; a ratio with a zero divisor is null."""
    w = Window.partitionBy(key).orderBy("t")
    all_rows = Window.partitionBy(key)
    d = _diffs(values, key)
    e = d.withColumn("_cnt", F.count(F.lit(1)).over(all_rows)).withColumn("_drift", F.avg("d").over(all_rows))
    e = e.withColumn("e", F.col("d") - F.col("_drift")).withColumn("_me", F.avg("e").over(all_rows))
    e = e.withColumn("_c", F.col("e") - F.col("_me")).withColumn("_prev", F.lag("_c", 1).over(w))
    pct = F.try_divide(100.0 * F.col("e"), F.col("x"))
    acc = e.where(F.col("_cnt") >= min_n).groupBy(key).agg(
        F.first("_cnt").cast("int").alias("n"),
        F.avg("e").alias("me"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg(pct).alias("mpe"),
        F.avg(F.abs(pct)).alias("mape"),
        F.avg(F.abs("d")).alias("_scale"),
        F.sum(F.col("_c") * F.col("_prev")).alias("_num"),
        F.sum(F.col("_c") * F.col("_c")).alias("_den"),
    )
    return acc.select(
        key,
        "n",
        "me",
        "rmse",
        "mae",
        "mpe",
        "mape",
        F.try_divide(F.col("mae"), F.col("_scale")).alias("mase"),
        F.try_divide(F.col("_num"), F.col("_den")).alias("acf1"),
    )


def drift_backtest(bars: DataFrame, window: int = 366, h: int = 20, value: str = "open", key: str = "market") -> DataFrame:
    """Out-of-sample errors of the drift model's forecasts, by market and step.

    Every bar with ``window`` values up to and including its own is an origin: the model is
    fitted to these values and forecasts the next ``h`` bars, as far as there are any. Steps
    count bars. A moving frame over the differences holds drift and variance of each origin,
    so no model is fitted anew. Gives ``n`` scored forecasts, their ``me``, ``rmse``, ``mae``
    and ``mape`` (zero actuals left out), and the shares of actuals within the 80% and 95%
    intervals, ends included. Markets without a scored forecast give no row.
    """
    w = Window.partitionBy(key).orderBy("bar_ts")
    fitted = w.rowsBetween(2 - window, 0)
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lead(value, i).over(w).alias("actual")) for i in range(1, h + 1)])
    d = bars.select(key, "bar_ts", value, (F.col(value) - F.lag(value, 1).over(w)).alias("d"))
    origins = d.select(
        key,
        F.col(value).alias("last"),
        F.count("d").over(fitted).alias("_diffs"),
        F.avg("d").over(fitted).alias("drift"),
        F.var_pop("d").over(fitted).alias("sigma2"),
        steps.alias("steps"),
    ).where(F.col("_diffs") == window - 1)
    scored = origins.select(key, "last", "drift", "sigma2", F.inline("steps")).where("actual is not null")
    mean = F.col("last") + F.col("step") * F.col("drift")
    s = F.sqrt(F.col("step") * F.col("sigma2"))
    scored = scored.select(key, "step", "actual", mean.alias("mean"), s.alias("s"))
    e = F.col("actual") - F.col("mean")

    def share(z: float) -> Column:
        low, high = F.col("mean") - z * F.col("s"), F.col("mean") + z * F.col("s")
        return F.avg(F.col("actual").between(low, high).cast("double"))

    return scored.groupBy(key, "step").agg(
        F.count("*").alias("n"),
        F.avg(e).alias("me"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.abs(F.try_divide(100.0 * e, F.col("actual")))).alias("mape"),
        share(Z80).alias("cover80"),
        share(Z95).alias("cover95"),
    )


def _uniform(*parts) -> F.Column:
    # A reproducible uniform in (0, 1) from a 64-bit hash of the parts.
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def _normal(seed: int, key_col: F.Column, path: F.Column, step: F.Column) -> F.Column:
    # Box-Muller transform of two hashed uniforms.
    u1 = _uniform(F.lit(seed), key_col, path, step, F.lit(1))
    u2 = _uniform(F.lit(seed), key_col, path, step, F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def drift_scenarios(fit: DataFrame, h: int = 20, paths: int = 1000, seed: int = 42, key: str = "market") -> DataFrame:
    """Simulated price paths ``(market, path, step, price)``.

    Every normal draw is a function of (seed, market, path, step), so the
    paths are reproducible whatever the partitioning or executor that
    builds them. Cumulative sums are array expressions per path, so no
    shuffle is needed until the paths are summarised.
    """
    p = fit.withColumn("path", F.explode(F.sequence(F.lit(1), F.lit(paths))))
    steps = F.sequence(F.lit(1), F.lit(h))
    z = F.transform(steps, lambda i: _normal(seed, F.col(key), F.col("path"), i))
    p = p.withColumn("_z", z)
    # Running sums in one pass over each path's draws.
    start = F.struct(F.lit(0.0).alias("s"), F.array().cast("array<double>").alias("c"))
    cum = F.aggregate(
        F.col("_z"),
        start,
        lambda acc, v: F.struct((acc["s"] + v).alias("s"), F.array_append(acc["c"], acc["s"] + v).alias("c")),
        lambda acc: acc["c"],
    )
    p = p.withColumn("_cum", cum)
    out = p.select(key, "path", "last", "drift", "sigma2", F.posexplode("_cum").alias("_i", "_c"))
    step = (F.col("_i") + 1).cast("int")
    price = F.col("last") + step * F.col("drift") + F.sqrt(F.col("sigma2")) * F.col("_c")
    return out.select(key, "path", step.alias("step"), price.alias("price"))


def scenario_quantiles(paths: DataFrame, probs=(0.05, 0.5, 0.95), key: str = "market", names=("q05", "q50", "q95")) -> DataFrame:
    """Empirical quantiles of the simulated prices per market and step."""
    q = paths.groupBy(key, "step").agg(F.percentile("price", list(probs)).alias("_q"))
    return q.select(key, "step", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
