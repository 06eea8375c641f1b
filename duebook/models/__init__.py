"""Predictions and forecasts. Every model is trained only on data available as of a given cutoff date."""
