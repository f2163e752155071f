"""Jobs that forecast demand and lead times, and backtest the forecasts against actuals."""
