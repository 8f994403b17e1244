"""Revenue analytics on cleaned data: sales, time series, margins and forecasts."""
