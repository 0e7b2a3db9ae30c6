"""Default dates and timestamps for the built-in queries.

No query derives its date range from the wall clock, so results are reproducible.
"""

from datetime import UTC, date, datetime

# Reports are computed as of the morning of this date.
AS_OF = date(2026, 9, 1)
FRESHNESS_CHECK_AT = datetime(2026, 9, 2, 11, tzinfo=UTC)

# Ingestion jobs run at this time, after the last pages and messages have landed.
LOAD_AT = datetime(2026, 9, 15, 12, tzinfo=UTC)

# Cutover from the legacy ticketing system to the current one.
CUTOVER = datetime(2025, 7, 9, tzinfo=UTC)

# Dates in the budget spreadsheets omit the year.
BUDGET_YEAR = 2026

# Train/test split dates: models train only on earlier data and are scored from these dates on.
NO_SHOW_SCORED_FROM = date(2026, 7, 1)
FORECAST_FROM = date(2026, 8, 18)
