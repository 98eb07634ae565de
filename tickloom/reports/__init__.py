"""Materialized hourly statistics, the three standard reports and the job that publishes them."""

from tickloom.reports.latest_hour import hourly_return_report, top_performers_report
from tickloom.reports.moving_average import moving_average_report
from tickloom.reports.scheduled_run import load_refresh_report
from tickloom.reports.statistics import (
    hourly_price_stats,
    refresh_materialized_stats,
    refresh_stats_incrementally,
)

__all__ = [
    "hourly_price_stats",
    "hourly_return_report",
    "load_refresh_report",
    "moving_average_report",
    "refresh_materialized_stats",
    "refresh_stats_incrementally",
    "top_performers_report",
]
