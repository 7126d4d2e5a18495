"""Monthly cost and demand forecasts, fitted for all series in one job."""
