"""Statistical time series models for trend analysis, forecasting, risk and clustering."""
