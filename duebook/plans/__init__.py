"""Batch jobs that write data: extracts, loads, merges, history maintenance and the export."""
