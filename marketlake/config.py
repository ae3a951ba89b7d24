"""Defaults shared by the jobs. Every one of them is also a parameter."""

import datetime as _dt

# Quote currencies tracked against USD.
TRACKED_CURRENCIES = ("ZAR", "EGP", "NGN", "KES", "ETB", "AED", "SAR", "QAR")

BASE_CURRENCY = "USD"
# The currency pair used by the currency-impact mart.
IMPACT_QUOTE_CURRENCY = "ZAR"

DAILY_LOOKBACK_DAYS = 7
BACKFILL_LOOKBACK_DAYS = 365

# Default run date of a load and default build clock of the marts.
DEFAULT_LOAD_AS_OF = _dt.date(2024, 12, 31)
DEFAULT_NOW = _dt.datetime(2025, 1, 1, 0, 0, 0)
# Default point in time of the historical executive summary.
DEFAULT_SUMMARY_AS_OF = _dt.date(2024, 6, 30)

# Trailing windows of the dashboard reports, in calendar days.
INDEX_WINDOW_DAYS = 90
CORRELATION_WINDOW_DAYS = 90
FX_TREND_WINDOW_DAYS = 30

DEFAULT_WATCHLIST = "core"
