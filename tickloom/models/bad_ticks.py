"""Anomaly scoring of price bars using robust z-scores against per-stock baselines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.audits.bars import BAR_QUALITY_CHECKS
from tickloom.operators.joins import lookup_join
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import BAR_KEY, BAR_PRICES, DAY_KEY, PRICES

# Minimum scale per feature, so that a one-tick move in a stock with almost no variance does not
# get an infinite z-score. All three features are in log space.
MIN_SCALES = {"move": 0.001, "range": 0.001, "volume": 0.25}
# Z-scores at which a bar is equally likely to be bad or valid. Real prices have heavy tails.
ANOMALY_THRESHOLDS = {"move": 15.0, "range": 15.0, "spike": 15.0, "volume": 6.0}

_NORMAL_IQR = 1.349
_INVALID_BAR_CONDITION = " OR ".join(
    [
        BAR_QUALITY_CHECKS["non_positive_price"],
        BAR_QUALITY_CHECKS["high_below_low"],
        "volume < 0",
    ]
)


def score_unusual_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bad-tick ``score`` from 0 to 1 for every bar, along with the ``reason`` for it.

    Each stock's baselines for open-to-close move, low-to-high range and volume use medians and
    quartiles, which are robust to bad ticks. ``z_spike`` measures how far a close lies beyond both
    adjacent closes on the same day; splits and real jumps persist, so they are not spikes.
    Bars with invalid values score 1. Above 0.5, a bar is more likely bad than valid.
    """
    log_sql = {
        price: f"ln(if({price} > 0, double({price}), NULL))" for price in BAR_PRICES
    }
    features_df = read_table(spark, data_dir, PRICES).selectExpr(
        *BAR_KEY,
        "price_date",
        f"{log_sql['close_price']} AS level",
        f"{log_sql['close_price']} - {log_sql['open_price']} AS move",
        f"{log_sql['high_price']} - {log_sql['low_price']} AS range",
        "ln(if(volume > 0, volume, NULL)) AS volume",
        f"{_INVALID_BAR_CONDITION} AS is_impossible",
    )
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], 200).alias(f"{name}_quartiles")
        for name in MIN_SCALES
    )
    baselines_df = materialize(features_df.groupBy("stock_sk").agg(*quartiles))

    def robust_scale(name: str) -> Column:
        iqr = F.expr(f"{name}_quartiles[2] - {name}_quartiles[0]")
        return F.greatest(iqr / _NORMAL_IQR, F.lit(MIN_SCALES[name]))

    day_window = Window.partitionBy(*DAY_KEY).orderBy("price_time")
    lag_diff, lead_diff = (
        F.col("level") - shift("level").over(day_window) for shift in (F.lag, F.lead)
    )
    spike = (
        (F.signum(lag_diff) + F.signum(lead_diff))
        / 2
        * F.least(F.abs(lag_diff), F.abs(lead_diff))
    )
    z_scores = {
        f"z_{n}": F.expr(f"{n} - {n}_quartiles[1]") / robust_scale(n)
        for n in MIN_SCALES
    }
    z_scores["z_spike"] = F.col("spike") / robust_scale("move")
    odds_sql = ", ".join(
        f"struct(pow(z_{name} / {threshold}, 4) AS odds, '{name}' AS reason)"
        for name, threshold in ANOMALY_THRESHOLDS.items()
    )
    return (
        lookup_join(
            features_df.withColumn("spike", spike),
            baselines_df,
            ["stock_sk"],
            ["price_time"],
        )
        .withColumns(z_scores)
        .withColumn("worst", F.expr(f"greatest({odds_sql})"))
        .selectExpr(
            *BAR_KEY,
            *z_scores,
            "if(is_impossible, 1, coalesce(worst.odds / (1 + worst.odds), 0)) AS score",
            """CASE WHEN is_impossible THEN 'impossible'
                    WHEN worst.odds > 1 THEN worst.reason END AS reason""",
        )
    )
