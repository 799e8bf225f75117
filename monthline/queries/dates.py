"""Fixed dates that make the predefined queries reproducible."""

from datetime import date, datetime

# Load timestamp for the rows that a load writes.
LOADED_AT = datetime(2026, 3, 16, 6)
# Reference date for computing the age of a series' last load.
REPORT_DAY = date(2025, 11, 20)
# Training cutoff months (inclusive) for the forecast and risk models.
FORECAST_ORIGIN = "2024-12"
RISK_TRAINED_THROUGH = "2023-12"
