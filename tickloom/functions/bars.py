"""Shared column expressions for the price fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_ratio() -> Column:
    """Return a bar's split ratio (new shares per old share), or null if it records no split."""
    return F.expr("if(stock_splits > 0, double(stock_splits), NULL)")


def last_positive(price_col: str) -> Column:
    """Return an aggregate expression for the latest positive value of ``price_col``."""
    return F.max_by(price_col, F.when(F.col(price_col) > 0, F.col("price_time")))


def total_volume() -> Column:
    """Return an aggregate expression for total volume, or null if the total overflows a bigint."""
    return F.sum(F.col("volume").cast("decimal(20,0)")).try_cast("bigint")
