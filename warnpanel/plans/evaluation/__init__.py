"""Jobs that evaluate the stored forecasts."""
