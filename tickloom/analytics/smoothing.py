"""Exponential moving average (EMA) that avoids scanning a stock's full history in one task.

The recurrence ``ema = (1 - decay) * open + decay * previous`` is linear, so the history can be
split into blocks and computed in parallel. At a block's ``step``-th open price::

    ema = carried * decay^step + own

``own`` is the contribution of the block's own prices. ``carried`` is the EMA just before the
block, derived from one summary row per preceding block.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import BAR_KEY, DAY_KEY, PRICES

_BLOCK_KEY = (*DAY_KEY, "block")

# In double precision, any price times e^500 is well below overflow, and e^-746 underflows to zero.
_MAX_SAFE_EXPONENT = 500
_UNDERFLOW_EXPONENT = 746


def exponential_moving_average(
    spark: SparkSession, data_dir: str, span: int = 13
) -> DataFrame:
    """Return every bar with the exponential moving average of its stock's open prices.

    The EMA is seeded with the stock's first open, continues across days, and is forward-filled
    on bars with a null open.
    """
    if span < 2:
        raise ValueError("The span must be at least 2")
    decay = 1 - 2 / (span + 1)
    contributions = _add_block_contributions(read_table(spark, data_dir, PRICES), decay)
    carryover = F.col("starts")[F.col("block")]
    is_seeded = carryover.opens_before + F.col("step") > 0
    raw_ema = carryover.carried * F.pow(decay, "step") + F.col("own")
    # Clamp to the running min and max, since rounding could push the EMA just outside that range.
    lower_bound = F.least("day_low", carryover.low_before)
    upper_bound = F.greatest("day_high", carryover.high_before)
    ema = F.when(is_seeded, F.least(F.greatest(raw_ema, lower_bound), upper_bound))
    joined = contributions.join(
        _compute_block_carryover(contributions, decay), list(DAY_KEY)
    )
    return joined.select(*BAR_KEY, "open_price", ema.alias("ema"))


def _add_block_contributions(bars: DataFrame, decay: float) -> DataFrame:
    """Add ``block``, ``step`` and ``own``, the last from a running sum of ``open / decay^step``.

    A block is one day, or part of a day if rescaling all of the day's prices would overflow.
    """
    block_size = _max_decay_steps(_MAX_SAFE_EXPONENT, decay)
    weight = F.pow(decay, "step")
    scaled_sum = F.sum(F.col("open_price") / weight).over(
        _cumulative_window(_BLOCK_KEY, "price_time")
    )
    day_window = _cumulative_window(DAY_KEY, "price_time")
    running_aggs = {"day_opens": F.count, "day_low": F.min, "day_high": F.max}
    return (
        # The later join implies this filter, but applying it here lets both sides reuse a shuffle.
        bars.filter("stock_sk IS NOT NULL AND price_date IS NOT NULL")
        .withColumns(
            {
                name: agg("open_price").over(day_window)
                for name, agg in running_aggs.items()
            }
        )
        .withColumn("block", F.expr(f"greatest(day_opens - 1, 0) div {block_size}"))
        .withColumn("step", F.col("day_opens") - F.col("block") * block_size)
        .withColumn("own", F.zeroifnull(scaled_sum) * weight * (1 - decay))
    )


def _compute_block_carryover(contributions: DataFrame, decay: float) -> DataFrame:
    """Build a ``starts`` map per stock and day, from each block to the state carried into it."""
    stock_window = _cumulative_window(["stock_sk"], "price_date", "block")
    prior_blocks = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    # Blocks that start before this lookback have weights that underflow to exactly zero.
    lookback = _max_decay_steps(_MAX_SAFE_EXPONENT + _UNDERFLOW_EXPONENT, decay) + 1
    lookback_window = (
        Window.partitionBy("stock_sk")
        .orderBy("opens_before")
        .rangeBetween(-lookback, -1)
    )
    opens_before = F.col("opens_before")
    summary = F.struct("own", (opens_before + F.col("opens")).alias("opens_through"))
    initial_ema = F.aggregate(
        "earlier",
        F.col("first_open") * F.pow(decay, opens_before),
        lambda acc, block: acc
        + block.own * F.pow(decay, opens_before - block.opens_through),
    )
    carryover = F.struct(
        initial_ema.alias("carried"), opens_before, "low_before", "high_before"
    )
    return (
        contributions.groupBy(*_BLOCK_KEY)
        .agg(
            F.max("step").alias("opens"),
            F.max_by("own", "step").alias("own"),
            F.max(F.when(F.col("step") == 1, F.col("open_price"))).alias("first_open"),
            F.min("open_price").alias("low"),
            F.max("open_price").alias("high"),
        )
        .withColumn("low_before", F.min("low").over(prior_blocks))
        .withColumn("high_before", F.max("high").over(prior_blocks))
        .withColumn("opens_before", F.sum("opens").over(stock_window) - F.col("opens"))
        .withColumn(
            "first_open", F.first("first_open", ignorenulls=True).over(stock_window)
        )
        .withColumn("earlier", F.collect_list(summary).over(lookback_window))
        .groupBy(*DAY_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block", carryover))).alias(
                "starts"
            )
        )
    )


def _max_decay_steps(exponent: int, decay: float) -> int:
    """Return the most steps over which a weight decays by a factor of at most ``e^exponent``."""
    return int(exponent / -math.log(decay))


def _cumulative_window(keys: Sequence[str], *order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
