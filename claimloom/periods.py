"""The default reporting calendar. Every job that uses one of these dates takes it as an option."""

from datetime import date

FIRST_DAY = date(2023, 1, 1)
"""The first day that daily reports cover."""

LAST_CLOSE_DATE = date(2024, 7, 1)
"""The first day after the last closed period. Models are trained on data before this date."""

FORECAST_START_DATE = date(2024, 9, 30)
"""The Monday on which the cash forecast begins."""

REPORT_DATE = date(2025, 1, 1)
"""The as-of date for aging, and the exclusive end date of reports."""
