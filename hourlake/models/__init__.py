"""Models trained on Spark to impute, forecast and classify hourly data."""
