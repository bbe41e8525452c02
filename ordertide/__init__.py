"""Order analytics on Spark: from raw CSV exports to a star schema, reports and forecasts."""

__version__ = "0.1.0"
