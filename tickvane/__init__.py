"""tickvane: trade history and market time series on Spark.

Raw exchange trade pages, trade feeds and trade CSV lines become trade tables
and OHLCV bars; bars feed technical indicators, cross-asset correlation,
stationarity diagnostics and forecasts for many instruments at once.

Every operator is a plain function from DataFrames to DataFrames. Work runs on
the executors: Spark SQL expressions first, grouped pandas only where a result
is recursive (moving averages seeded from their first values, swing pivots,
model fitting).
"""

__version__ = "0.1.0"
