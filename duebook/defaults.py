"""Default dates for the named queries.

Jobs never read the system clock. Dates are always passed as arguments, so every run is reproducible.
"""

from datetime import date

# Last load date of the current-state table, and therefore the as-of date of its reports.
AS_OF = date(2026, 6, 30)

# First and latest landing dates, and the date between them whose landing is missing.
FIRST_LANDING = date(2026, 7, 1)
LATEST_LANDING = date(2026, 7, 15)
MISSING_LANDING = date(2026, 7, 9)
LAST_TWO_LANDINGS = (date(2026, 7, 14), LATEST_LANDING)

# Run date whose API responses are saved but not yet landed.
RUN_DATE = date(2026, 7, 16)

# Date on which the pagination passes over concurrently modified listings were recorded.
SWEEP_DATE = date(2026, 7, 17)

# Snapshot dates to drop from the history table.
DAYS_TO_DROP = (date(2026, 7, 1), date(2026, 6, 6))

# Cutoff dates: models train only on data available as of these dates.
TRAINING_CUTOFF = date(2026, 6, 16)
FORECAST_ORIGIN = date(2026, 6, 23)
RISK_SCORING_DAY = date(2026, 7, 8)
BACKTEST_DAY = date(2025, 6, 11)
