"""DataFrame-to-DataFrame operators: bars, page chains, series views,
indicators, correlation, diagnostics and forecasting."""
