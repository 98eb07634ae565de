"""Structured Streaming jobs that incrementally load feeds and update reports."""

from tickloom.streaming.archive import stream_archive_feed
from tickloom.streaming.boards import (
    stream_hourly_stats,
    stream_moving_average,
    stream_top_performers,
)
from tickloom.streaming.sessions import stream_activity_sessions
from tickloom.streaming.upserts import (
    stream_upsert_cashflow,
    stream_upsert_company,
    stream_upsert_prices,
)

__all__ = [
    "stream_activity_sessions",
    "stream_archive_feed",
    "stream_hourly_stats",
    "stream_moving_average",
    "stream_top_performers",
    "stream_upsert_cashflow",
    "stream_upsert_company",
    "stream_upsert_prices",
]
