"""Structured Streaming jobs. Results are unaffected by restarts and, unless a cutoff is used, by arrival order.

Changes can arrive days late, and a watermark would drop them. Jobs that need per-task or per-hour
history therefore store it in a narrow state table and recompute only the keys affected by each micro-batch.
"""
