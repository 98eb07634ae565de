"""Read, parse and reshape landed data before it is loaded into the warehouse."""

from tickloom.feeds.prices import (
    last_write_wins,
    melt_prices,
    open_price_matrix,
    source_price_bars,
)
from tickloom.feeds.responses import source_cashflow_statements, source_company_profiles

__all__ = [
    "last_write_wins",
    "melt_prices",
    "open_price_matrix",
    "source_cashflow_statements",
    "source_company_profiles",
    "source_price_bars",
]
