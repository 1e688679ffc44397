"""Sales analytics on Spark: from a raw CRM export to scores, forecasts, next actions and a dashboard."""

__version__ = "0.1.0"
