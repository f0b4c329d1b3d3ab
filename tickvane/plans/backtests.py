"""Backtests on each market's imported bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvane.operators.backtest import macd_backtest
from tickvane.operators.forecast import drift_backtest
from tickvane.plans.history import history_bars
from tickvane.plans.statistics import HORIZON, WINDOW

#: The usual MACD setting, a faster and a slower one: fast, slow and signal bars.
MACD_SETTINGS = [(8, 17, 9), (12, 26, 9), (19, 39, 9)]


def drift_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-step forecast of opens from every bar with 366 opens behind it, against what followed."""
    return drift_backtest(history_bars(spark, tables_dir).select("market", "bar_ts", "open"), WINDOW, HORIZON)


def macd_settings_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return and largest drawdown of three MACD settings on every market, beside holding it."""
    return macd_backtest(history_bars(spark, tables_dir), MACD_SETTINGS)


#: Reference SQL (DuckDB) for drift_forecast_backtest: each origin's model from its own 365 differences.
DRIFT_FORECAST_BACKTEST_SQL = """
WITH b AS (SELECT DISTINCT market, bar_ts, open FROM bar_history),
x AS (SELECT market, open AS x, row_number() OVER (PARTITION BY market ORDER BY bar_ts) AS i FROM b),
d AS (SELECT *, x - lag(x) OVER (PARTITION BY market ORDER BY i) AS d FROM x),
m AS (
  SELECT o.market, o.i, o.x AS last, avg(d.d) AS drift, var_pop(d.d) AS s2
  FROM x o JOIN d ON d.market = o.market AND d.i BETWEEN o.i - 364 AND o.i
  WHERE o.i >= 366 GROUP BY ALL
),
f AS (
  SELECT m.market, CAST(a.i - m.i AS INTEGER) AS step, a.x AS actual, last + (a.i - m.i) * drift AS mean,
         sqrt((a.i - m.i) * s2) AS s
  FROM m JOIN x a ON a.market = m.market AND a.i BETWEEN m.i + 1 AND m.i + 20
)
SELECT market, step, count(*) AS n, avg(actual - mean) AS me, sqrt(avg((actual - mean) ** 2)) AS rmse,
       avg(abs(actual - mean)) AS mae, avg(CASE WHEN actual <> 0 THEN abs(100 * (actual - mean) / actual) END) AS mape,
       avg(CAST(actual BETWEEN mean - 1.281552 * s AND mean + 1.281552 * s AS INTEGER)) AS cover80,
       avg(CAST(actual BETWEEN mean - 1.959964 * s AND mean + 1.959964 * s AS INTEGER)) AS cover95
FROM f GROUP BY ALL
"""
