"""Structured Streaming jobs that keep sales totals, book stock and stockout alerts current."""

from stockroom.streaming.monthly_sales import current_monthly_sales, run_monthly_sales

__all__ = [
    "current_monthly_sales",
    "run_monthly_sales",
]
