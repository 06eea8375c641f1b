"""Storage layer: Parquet tables, the landing zone, job journals and external SQL databases."""
