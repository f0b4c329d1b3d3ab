"""Stationarity diagnostics of a series per market.

Each market's series is short and bounded (the newest ``n`` bars), so the
autocorrelations are native lagged window sums and the small solves
(partial autocorrelation, Dickey-Fuller regression, KPSS) run per market in
grouped pandas steps. A constant series is recognised exactly (its minimum
equals its maximum) rather than from a sum of squares that rounding may
leave slightly above zero.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvane.operators.series import tail


def newest_values(bars: DataFrame, n: int = 366, key: str = "market", value: str = "open") -> DataFrame:
    """``(market, t, bar_ts, x)``: the newest ``n`` values, numbered 1.. in ascending time."""
    t = tail(bars, n, key)
    cnt = F.count(F.lit(1)).over(Window.partitionBy(key))
    return t.select(key, "bar_ts", F.col(value).alias("x"), (cnt - F.col("k") + 1).cast("int").alias("t"))


def max_lag(n) -> F.Column:
    """``min(floor(10 * log10(n)), n - 1)``."""
    return F.least(F.floor(F.lit(10.0) * F.log10(n)), n - 1).cast("int")


def acf(values: DataFrame, key: str = "market", lags: int | None = None) -> DataFrame:
    """Autocorrelation by lag k = 0..L with one overall mean, and the 95% band.

    ``r_k = sum_{t>k} (x_t - m)(x_{t-k} - m) / sum (x_t - m)^2``; lag columns
    and one grouped sum, all native. L follows each series' length
    (:func:`max_lag`); the longest series is looked up first to know how many
    lag columns there are. ``lags`` asks for fewer.
    """
    longest = values.groupBy(key).count().agg(max_lag(F.max("count"))).first()[0] or 0
    lags = max(longest, 0) if lags is None else min(lags, max(longest, 0))
    w = Window.partitionBy(key).orderBy("t")
    all_rows = Window.partitionBy(key)
    d = values.withColumn("_d", F.col("x") - F.avg("x").over(all_rows))
    lagged = d.select(key, "x", "_d", *[F.lag("_d", k).over(w).alias(f"_l{k}") for k in range(lags + 1)])
    sums = lagged.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        (F.min("x") == F.max("x")).alias("_flat"),
        F.array(*[F.sum(F.col("_d") * F.col(f"_l{k}")) for k in range(lags + 1)]).alias("_num"),
    )
    rows = sums.select(
        key, "n", "_flat", F.element_at("_num", 1).alias("_den"), F.posexplode("_num").alias("lag", "_c")
    )
    return rows.where(F.col("lag") <= max_lag(F.col("n"))).select(
        key,
        F.col("lag").cast("int").alias("lag"),
        "n",
        F.when(~F.col("_flat"), F.try_divide(F.col("_c"), F.col("_den"))).alias("acf"),
        (F.lit(1.96) / F.sqrt(F.col("n"))).alias("band"),
    )


def _levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations phi_kk for k = 1..len(r)-1 from r_0..r_L (Durbin-Levinson)."""
    L = len(r) - 1
    out = np.full(L, np.nan)
    phi = np.zeros(L + 1)
    for k in range(1, L + 1):
        if k == 1:
            den = r[0]
            num = r[1]
        else:
            num = r[k] - np.dot(phi[1:k], r[k - 1 : 0 : -1])
            den = r[0] - np.dot(phi[1:k], r[1:k])
        if not np.isfinite(den) or den == 0 or not np.isfinite(num):
            break
        kk = num / den
        new = phi.copy()
        new[k] = kk
        new[1:k] = phi[1:k] - kk * phi[k - 1 : 0 : -1]
        phi = new
        out[k - 1] = kk
    return out


PACF_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("lag", T.IntegerType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("pacf", T.DoubleType()),
        T.StructField("band", T.DoubleType()),
    ]
)


def pacf(acf_rows: DataFrame, key: str = "market") -> DataFrame:
    """Partial autocorrelation by lag 1..L from the autocorrelations (Yule-Walker
    via Durbin-Levinson); null when the series is constant or the system is
    singular. Series shorter than 2 give no rows."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        n = int(pdf["n"].iloc[0])
        if n < 2 or len(pdf) < 2:
            return pd.DataFrame(columns=[f.name for f in PACF_SCHEMA.fields])
        r = pdf["acf"].to_numpy(dtype=float)
        vals = _levinson(r) if not np.isnan(r).any() else np.full(len(r) - 1, np.nan)
        return pd.DataFrame(
            {
                "market": pdf[key].iloc[0],
                "lag": np.arange(1, len(r), dtype="int32"),
                "n": n,
                "pacf": vals,
                "band": 1.96 / math.sqrt(n),
            }
        )

    out = acf_rows.select(F.col(key).alias("market"), "lag", "n", "acf").groupBy("market").applyInPandas(run, PACF_SCHEMA)
    return out.select(F.col("market").alias(key), "lag", "n", F.nanvl("pacf", F.lit(None)).alias("pacf"), "band")


#: Dickey-Fuller critical values with constant and trend (Fuller 1976, table
#: 4.2, as used for the ADF p-value): rows are sample sizes, columns the
#: probabilities 0.01 0.025 0.05 0.10 0.90 0.95 0.975 0.99.
DF_PROBS = np.array([0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99])
DF_SIZES = np.array([25, 50, 100, 250, 500, 100000], dtype=float)
DF_TABLE = np.array(
    [
        [-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15],
        [-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24],
        [-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28],
        [-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31],
        [-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32],
        [-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33],
    ]
)


def adf_p_value(stat: float, size: float) -> float:
    """p-value by linear interpolation in the table: first in sample size
    (clamped to the table), then in the statistic (clamped to 0.01..0.99)."""
    crit = np.array([np.interp(size, DF_SIZES, DF_TABLE[:, j]) for j in range(len(DF_PROBS))])
    return float(np.interp(stat, crit, DF_PROBS, left=DF_PROBS[0], right=DF_PROBS[-1]))


def icbrt(m: int) -> int:
    """``trunc(m^(1/3))`` exactly, for m >= 0."""
    if m <= 0:
        return 0
    k = int(round(m ** (1.0 / 3.0)))
    while k**3 > m:
        k -= 1
    while (k + 1) ** 3 <= m:
        k += 1
    return k


def adf_kernel(x: np.ndarray, lags: int | None = None) -> dict:
    """ADF regression with constant and trend on ``x`` (ascending)."""
    n = len(x)
    k = icbrt(n - 1) if lags is None else lags
    out = {"n": n, "lags": k, "statistic": math.nan, "p_value": math.nan}
    if n < 2:
        return out
    dx = np.diff(x)
    rows = []
    y = []
    for t in range(k + 2, n + 1):  # 1-based t
        i = t - 1
        reg = [1.0, float(t), x[i - 1]] + [dx[i - 1 - j] for j in range(1, k + 1)]
        rows.append(reg)
        y.append(dx[i - 1])
    X = np.array(rows, dtype=float)
    yv = np.array(y, dtype=float)
    p = X.shape[1] if X.ndim == 2 else 0
    if len(yv) <= p or np.ptp(x) == 0 or np.linalg.matrix_rank(X) < p:
        return out
    xtx = X.T @ X
    try:
        inv = np.linalg.inv(xtx)
    except np.linalg.LinAlgError:
        return out
    beta = inv @ (X.T @ yv)
    resid = yv - X @ beta
    s2 = float(resid @ resid) / (len(yv) - p)
    se = math.sqrt(s2 * inv[2, 2]) if s2 * inv[2, 2] > 0 else 0.0
    if se == 0:
        return out
    stat = float(beta[2] / se)
    out["statistic"] = stat
    out["p_value"] = adf_p_value(stat, n - 1)
    return out


def kpss_stat(y: np.ndarray) -> tuple[float, int]:
    """KPSS level statistic and its Bartlett lag count ``trunc(3 sqrt(N) / 13)``."""
    N = len(y)
    lags = int(math.trunc(3.0 * math.sqrt(N) / 13.0)) if N > 0 else 0
    if N == 0:
        return math.nan, lags
    e = np.zeros(N) if np.ptp(y) == 0 else y - y.mean()
    S = np.cumsum(e)
    s2 = float(e @ e) / N
    for s in range(1, lags + 1):
        if s < N:
            s2 += 2.0 / N * (1.0 - s / (lags + 1.0)) * float(e[s:] @ e[:-s])
    if s2 <= 0:
        return math.nan, lags
    return float(S @ S) / (N * N * s2), lags


#: 5% critical value of the KPSS level test.
KPSS_CRIT_5PCT = 0.463


def kpss_kernel(x: np.ndarray, max_d: int = 2) -> dict:
    stat, lags = kpss_stat(x)
    reject = bool(not math.isnan(stat) and stat > KPSS_CRIT_5PCT)
    d = 0
    y = x
    while d < max_d:
        s, _ = kpss_stat(y)
        if math.isnan(s) or s <= KPSS_CRIT_5PCT:
            break
        d += 1
        y = np.diff(y)
    return {"n": len(x), "lags": lags, "statistic": stat, "reject_5pct": reject, "ndiffs": d}


ADF_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("lags", T.IntegerType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)

KPSS_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("lags", T.IntegerType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("reject_5pct", T.BooleanType()),
        T.StructField("ndiffs", T.IntegerType()),
    ]
)


def _per_market(values: DataFrame, kernel, schema: T.StructType, key: str) -> DataFrame:
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("t")["x"].to_numpy(dtype=float)
        res = kernel(x)
        res["market"] = pdf[key].iloc[0]
        return pd.DataFrame([[res[c] for c in names]], columns=names)

    out = values.select(key, "t", "x").groupBy(key).applyInPandas(run, schema)
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    return out.select(
        *[F.nanvl(F.col(c), F.lit(None)).alias(c) if c in doubles else F.col(c) for c in names]
    ).withColumnRenamed("market", key)


def adf_test(values: DataFrame, key: str = "market") -> DataFrame:
    """Augmented Dickey-Fuller test (constant and trend, ``trunc((n-1)^(1/3))`` lags) per market."""
    return _per_market(values, adf_kernel, ADF_SCHEMA, key)


def kpss_test(values: DataFrame, key: str = "market") -> DataFrame:
    """KPSS level test per market and the differences it calls for (at most two)."""
    return _per_market(values, kpss_kernel, KPSS_SCHEMA, key)
