"""Trend, forecasting, clustering, factor and anomaly detection models trained on warehouse data."""

from tickloom.models.bad_ticks import score_unusual_bars
from tickloom.models.factors import return_factor_model
from tickloom.models.forecasts import forecast_bar_volume, forecast_next_hour_open
from tickloom.models.regression import fit_price_trends
from tickloom.models.sectors import predict_missing_sector
from tickloom.models.tiers import cluster_stocks

__all__ = [
    "cluster_stocks",
    "fit_price_trends",
    "forecast_bar_volume",
    "forecast_next_hour_open",
    "predict_missing_sector",
    "return_factor_model",
    "score_unusual_bars",
]
