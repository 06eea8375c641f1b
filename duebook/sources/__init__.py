"""Data sources: the task service's API, its saved responses, and folders of Parquet tables."""
