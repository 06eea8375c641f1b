"""Duebook: a Spark warehouse for task data, from paginated API ingestion to overdue reports and forecasts."""

__version__ = "0.1.0"
