"""Data quality checks for API responses, landings, the change feed and the warehouse tables."""
