"""Moving average of the open price over a stock's last 13 bars."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import format_timestamp
from tickloom.functions.numbers import price_ratio
from tickloom.operators.joins import lookup_join
from tickloom.operators.series import get_skew_segment, apply_trailing_window
from tickloom.operators.skew import fan_out
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import BAR_KEY, COMPANIES, PRICES

# One hour of five-minute bars, inclusive of both endpoints.
WINDOW_BARS = 13


def add_moving_average(
    bars: DataFrame, in_time: WindowSpec, window_bars: int = WINDOW_BARS
) -> DataFrame:
    """Add ``mvg_avg_1hr`` and the exact ``window_sum`` and ``window_opens`` it is derived from.

    The window is row-based, not time-based, so it spans gaps and overnight breaks. A bar with a
    null open counts toward the window size but is excluded from the mean. Uses the difference of
    two cumulative sums, because a sliding frame would re-aggregate all 13 bars for every row.
    """
    cumulative_window = in_time.rowsBetween(Window.unboundedPreceding, 0)
    running_sum, lagged_sum = (
        F.sum(name).over(cumulative_window) for name in ("open_price", "leaving")
    )
    running_count, lagged_count = (
        F.count(name).over(cumulative_window) for name in ("open_price", "leaving")
    )
    return (
        bars.withColumn("leaving", F.lag("open_price", window_bars).over(in_time))
        .withColumns(
            {
                "window_sum": running_sum - F.zeroifnull(lagged_sum),
                "window_opens": running_count - lagged_count,
            }
        )
        .withColumn("mvg_avg_1hr", price_ratio("window_sum", "window_opens"))
        .drop("leaving")
    )


def compute_moving_averages(
    bars: DataFrame, companies: DataFrame, window_bars: int = WINDOW_BARS
) -> DataFrame:
    """Return each company's bars with their moving average, sorted by symbol and time."""
    company_names = companies.select("stock_sk", "stock_symbol", "company_name")
    opens = bars.select(*BAR_KEY, "open_price")
    num_splits = fan_out(bars, ["stock_sk"])
    averaged = apply_trailing_window(
        lookup_join(
            opens,
            company_names,
            ["stock_sk"],
            ["price_time"],
            measure=lambda *_: num_splits,
        ),
        keys=["stock_symbol", "stock_sk"],
        order="price_time",
        segment=get_skew_segment(bars, measure=lambda *_: num_splits),
        preceding=window_bars - 1,
        compute=partial(add_moving_average, window_bars=window_bars),
        sort=True,
    )
    return averaged.select(
        "stock_symbol",
        "company_name",
        format_timestamp("price_time", seconds=True).alias("price_time"),
        "open_price",
        "mvg_avg_1hr",
    )


def moving_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every bar in the current fact table with the mean open of its stock's last 13 bars."""
    return compute_moving_averages(
        read_table(spark, data_dir, PRICES), read_table(spark, data_dir, COMPANIES)
    )
