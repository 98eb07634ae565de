"""Time-based moving averages and crossover signals for the 13-bar moving average."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import to_clock_seconds
from tickloom.functions.numbers import price_ratio
from tickloom.operators.series import (
    get_skew_segment,
    apply_trailing_window,
    apply_trailing_time_window,
    with_previous_values,
)
from tickloom.reports.moving_average import WINDOW_BARS, add_moving_average
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import BAR_KEY, PRICES


def moving_average_by_clock(
    spark: SparkSession, data_dir: str, minutes: int = 60
) -> DataFrame:
    """Return each bar's mean open price over the trailing ``minutes``, with inclusive bounds.

    The window is time-based, so it can hold any number of bars. Its totals are computed as the
    difference of two cumulative sums, because a sliding frame would re-aggregate thousands of rows
    per bar for a stock that trades every second.
    """
    seconds = minutes * 60

    def add_window_totals(bars: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_frame = window.rangeBetween(Window.unboundedPreceding, 0)
        expired_frame = window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        aggregates = {"opens": F.count("open_price"), "open_sum": F.sum("open_price")}
        return bars.withColumns(
            {
                name: agg.over(cumulative_frame) - F.zeroifnull(agg.over(expired_frame))
                for name, agg in aggregates.items()
            }
        )

    return apply_trailing_time_window(
        _read_open_prices(spark, data_dir), seconds, add_window_totals
    ).select(
        *BAR_KEY,
        "opens",
        price_ratio("open_sum", "opens").alias(f"mvg_avg_{minutes}min"),
    )


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where a stock's open price crosses its 13-bar moving average.

    Bars whose open is null or equal to the average have no direction and are skipped.
    """
    scaled_deviation = F.expr("open_price * int(window_opens) - window_sum")

    def filter_candidate_crossings(bars: DataFrame, window: WindowSpec) -> DataFrame:
        # A segment may start with overlap rows copied from earlier segments, whose averages are
        # incomplete. Ignoring their direction lets a few false positives through, which the
        # cross-segment comparison below removes.
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window_direction = F.when(
            F.col("place") >= WINDOW_BARS, F.col("direction")
        )
        return (
            add_moving_average(
                bars.withColumn("place", F.row_number().over(window)), window
            )
            .withColumn(
                "direction",
                F.when(scaled_deviation > 0, "up").when(scaled_deviation < 0, "down"),
            )
            .withColumn(
                "side_before",
                F.last(full_window_direction, ignorenulls=True).over(preceding_frame),
            )
            .filter("direction IS NOT NULL AND direction IS DISTINCT FROM side_before")
        )

    opens = _read_open_prices(spark, data_dir)
    output_columns = [*opens.columns, "mvg_avg_1hr", "direction"]
    candidates = apply_trailing_window(
        opens,
        keys=["stock_sk"],
        order="price_time",
        segment=get_skew_segment(opens),
        preceding=WINDOW_BARS - 1,
        compute=filter_candidate_crossings,
    )
    with_seconds = materialize(candidates.select(output_columns)).withColumn(
        "second", to_clock_seconds("price_time")
    )
    with_previous = with_previous_values(
        with_seconds, ["stock_sk"], "second", ["direction"]
    )
    return with_previous.filter("direction != previous.direction").select(
        output_columns
    )


def _read_open_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICES).select(*BAR_KEY, "open_price")
