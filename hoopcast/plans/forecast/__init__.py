"""Jobs that publish forecasts."""
