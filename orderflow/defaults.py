"""Default parameter values."""

from datetime import date, datetime

REPORT_MONTH = date(2024, 5, 1)

# Month-end cutoff for REPORT_MONTH. Events ingested after it are late arrivals for that month.
CLOSING_WATERMARK = datetime(2024, 6, 1)

# Start of the sales history used to train forecasts.
HISTORY_START = date(2024, 1, 1)
