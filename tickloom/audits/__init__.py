"""Data quality audits for feeds and tables, and previews of rows a load would drop or overwrite."""

from tickloom.audits.bars import (
    bar_quality_audit,
    missing_bar_gaps,
    split_record_audit,
    watchlist_freshness,
)
from tickloom.audits.changes import (
    cashflow_restatements,
    company_change_log,
    price_merge_preview,
)
from tickloom.audits.integrity import (
    cashflow_identity_audit,
    missing_fiscal_quarters,
    warehouse_integrity_audit,
)
from tickloom.audits.price_feed import (
    approx_feed_distincts,
    approx_heavy_tickers,
    feed_lateness,
    reconcile_price_feeds,
)
from tickloom.audits.rejects import cashflow_load_rejects, price_load_rejects

__all__ = [
    "approx_feed_distincts",
    "approx_heavy_tickers",
    "bar_quality_audit",
    "cashflow_identity_audit",
    "cashflow_load_rejects",
    "cashflow_restatements",
    "company_change_log",
    "feed_lateness",
    "missing_bar_gaps",
    "missing_fiscal_quarters",
    "price_load_rejects",
    "price_merge_preview",
    "reconcile_price_feeds",
    "split_record_audit",
    "warehouse_integrity_audit",
    "watchlist_freshness",
]
