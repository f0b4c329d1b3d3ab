"""Statistics jobs on each market's newest 366 opens: diagnostics and the drift model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvane.operators import autoregression as AR
from tickvane.operators import diagnostics as D
from tickvane.operators import forecast as FC
from tickvane.plans.history import history_bars
from tickvane.session import new_output_dir

WINDOW = 366
HORIZON = 20


def newest_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's newest 366 opens, numbered in ascending time."""
    return D.newest_values(history_bars(spark, tables_dir).select("market", "bar_ts", "open"), WINDOW)


def acf_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation of the newest 366 opens by lag, with the 95% band."""
    return D.acf(newest_opens(spark, tables_dir))


def pacf_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial autocorrelation of the newest 366 opens by lag."""
    return D.pacf(D.acf(newest_opens(spark, tables_dir)))


def adf_test_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test with constant and trend on the newest 366 opens."""
    return D.adf_test(newest_opens(spark, tables_dir))


def kpss_level_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPSS level test on the newest 366 opens, and the differences it calls for."""
    return D.kpss_test(newest_opens(spark, tables_dir))


def drift_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random walk with drift on the newest 366 opens, 20 steps with 80% and 95% intervals."""
    return FC.drift_forecast(FC.drift_fit(newest_opens(spark, tables_dir)), HORIZON)


def drift_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample accuracy of the random walk with drift."""
    return FC.drift_accuracy(newest_opens(spark, tables_dir))


def drift_scenario_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000 seeded Monte Carlo paths per market, summarised as 5/50/95% quantiles per step."""
    fit = FC.drift_fit(newest_opens(spark, tables_dir))
    return FC.scenario_quantiles(FC.drift_scenarios(fit, HORIZON, 1000, seed=42))


def autoregressive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opens 20 steps ahead by autoregressive models, which are stored as a table first."""
    path = new_output_dir(spark, "ar_models")
    models = AR.ar_fit(newest_opens(spark, tables_dir))
    models.write.parquet(path)
    return AR.ar_forecast(spark.read.schema(models.schema).parquet(path), HORIZON)


_X = """
b AS (SELECT DISTINCT market, bar_ts, open FROM bar_history),
r AS (SELECT market, bar_ts, open AS x, row_number() OVER (PARTITION BY market ORDER BY bar_ts DESC) AS k FROM b QUALIFY k <= 366),
x AS (SELECT market, x, count(*) OVER (PARTITION BY market) - k + 1 AS t FROM r)"""

#: Reference SQL (DuckDB) for acf_open: lagged products by self-join on the row number.
ACF_OPEN_SQL = f"""
WITH {_X},
s AS (SELECT market, count(*) AS n, avg(x) AS m, min(x) = max(x) AS flat FROM x GROUP BY market),
d AS (SELECT x.market, x.t, x.x - s.m AS d FROM x JOIN s USING (market)),
lags AS (
  SELECT s.market, CAST(l.lag AS INTEGER) AS lag, s.n, s.flat
  FROM s, LATERAL (SELECT unnest(range(0, CAST(least(floor(10 * log10(s.n)), s.n - 1) AS BIGINT) + 1)) AS lag) l
),
num AS (
  SELECT lags.market, lags.lag, sum(a.d * b.d) AS c
  FROM lags JOIN d a ON a.market = lags.market JOIN d b ON b.market = lags.market AND b.t = a.t - lags.lag
  GROUP BY ALL
),
den AS (SELECT market, sum(d * d) AS c0 FROM d GROUP BY market)
SELECT lags.market, lags.lag, CAST(lags.n AS INTEGER) AS n,
       CASE WHEN NOT lags.flat AND den.c0 <> 0 THEN coalesce(num.c, 0) / den.c0 END AS acf,
       1.96 / sqrt(lags.n) AS band
FROM lags JOIN den USING (market) LEFT JOIN num ON num.market = lags.market AND num.lag = lags.lag
"""

#: Reference SQL (DuckDB) for drift_model_forecast.
DRIFT_MODEL_FORECAST_SQL = f"""
WITH {_X},
d AS (SELECT market, t, x, x - lag(x) OVER (PARTITION BY market ORDER BY t) AS d FROM x),
f AS (
  SELECT market, count(*) AS n, arg_max(x, t) AS last, avg(d) AS drift, var_pop(d) AS sigma2
  FROM d GROUP BY market HAVING count(*) >= 3
),
h AS (SELECT f.*, CAST(s.step AS INTEGER) AS step FROM f, LATERAL (SELECT unnest(range(1, 21)) AS step) s)
SELECT market, step, last + step * drift AS mean,
       last + step * drift - 1.281552 * sqrt(step * sigma2) AS lo80,
       last + step * drift + 1.281552 * sqrt(step * sigma2) AS hi80,
       last + step * drift - 1.959964 * sqrt(step * sigma2) AS lo95,
       last + step * drift + 1.959964 * sqrt(step * sigma2) AS hi95
FROM h
"""

#: Reference SQL (DuckDB) for drift_model_accuracy.
DRIFT_MODEL_ACCURACY_SQL = f"""
WITH {_X},
d AS (SELECT market, t, x, x - lag(x) OVER (PARTITION BY market ORDER BY t) AS d, count(*) OVER (PARTITION BY market) AS n FROM x),
e AS (SELECT *, d - avg(d) OVER (PARTITION BY market) AS e FROM d WHERE n >= 3),
c AS (SELECT *, e - avg(e) OVER (PARTITION BY market) AS c FROM e),
l AS (SELECT *, lag(c) OVER (PARTITION BY market ORDER BY t) AS p FROM c)
SELECT market, CAST(any_value(n) AS INTEGER) AS n, avg(e) AS me, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(CASE WHEN x <> 0 THEN 100 * e / x END) AS mpe, avg(abs(CASE WHEN x <> 0 THEN 100 * e / x END)) AS mape,
       CASE WHEN avg(abs(d)) <> 0 THEN avg(abs(e)) / avg(abs(d)) END AS mase,
       CASE WHEN sum(c * c) <> 0 THEN sum(c * p) / sum(c * c) END AS acf1
FROM l GROUP BY market
"""
