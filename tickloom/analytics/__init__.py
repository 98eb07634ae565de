"""Exact and approximate (sketch-based) analytics for prices, sectors and cash flow."""

from tickloom.analytics.averages import (
    moving_average_by_clock,
    moving_average_crossings,
)
from tickloom.analytics.bars import daily_bars, fill_bar_grid, split_adjusted_prices
from tickloom.analytics.distributions import (
    approx_price_bands,
    approx_weekly_sector_bands,
    clipped_price_stats,
)
from tickloom.analytics.fundamentals import (
    cashflow_trailing_year,
    prices_with_latest_cashflow,
    sector_cashflow_ranks,
)
from tickloom.analytics.hourly import (
    hour_over_hour_return,
    percentile_band_breakouts,
    top_performers_every_hour,
)
from tickloom.analytics.listings import link_related_listings
from tickloom.analytics.peers import closest_industry_peers
from tickloom.analytics.risk import market_beta, stock_risk_summary
from tickloom.analytics.sectors import (
    sector_index,
    sector_stats_rollup,
    top_movers_by_sector,
)
from tickloom.analytics.smoothing import exponential_moving_average
from tickloom.analytics.turnover import point_in_time_sector_turnover

__all__ = [
    "approx_price_bands",
    "approx_weekly_sector_bands",
    "cashflow_trailing_year",
    "clipped_price_stats",
    "closest_industry_peers",
    "daily_bars",
    "exponential_moving_average",
    "fill_bar_grid",
    "hour_over_hour_return",
    "link_related_listings",
    "market_beta",
    "moving_average_by_clock",
    "moving_average_crossings",
    "percentile_band_breakouts",
    "point_in_time_sector_turnover",
    "prices_with_latest_cashflow",
    "sector_cashflow_ranks",
    "sector_index",
    "sector_stats_rollup",
    "split_adjusted_prices",
    "stock_risk_summary",
    "top_movers_by_sector",
    "top_performers_every_hour",
]
