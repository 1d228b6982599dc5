"""Models that complement the growth reports: forecasts, account closure scores and segments."""
