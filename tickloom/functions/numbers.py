"""Conversion of raw floats to storage decimals, and exact decimal arithmetic.

Ranks, band checks and rounded percentages are sensitive to ties, so they are computed on decimals.
Doubles are used only for results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, quoted

PRICE_TYPE = "decimal(18,6)"
AMOUNT_TYPE = "decimal(24,2)"
AMOUNT_LIMIT = 1e22


def finite_or_null(value: ColumnOrName, limit: float = float("inf")) -> Column:
    """Replace NaN, infinities and values whose magnitude is at least ``limit`` with null."""
    return F.when(F.abs(value) < limit, as_column(value))


def clamp(value: Column, limit: float) -> Column:
    """Clamp a non-null value to the range ``[-limit, limit]``."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def storable_price(name: str) -> Column:
    """Cast a double column to ``PRICE_TYPE``, rounding half away from zero; null on overflow.

    Spark casts a double to a decimal via a string, which dominates the cost of a price load. Values
    safely away from a rounding tie use an arithmetic fast path that gives the same result.
    """
    value = quoted(name)
    scaled = f"({value} * 1e6)"
    return F.expr(
        f"""CASE WHEN abs({value}) < 1e6 AND abs({scaled} - rint({scaled})) < 0.49d
            THEN cast(cast(bigint(rint({scaled})) AS decimal(13,0)) * 0.000001 AS {PRICE_TYPE})
            ELSE try_cast({value} AS {PRICE_TYPE}) END"""
    )


def storable_volume(name: str) -> Column:
    """Cast a double column to whole shares, rounding half away from zero; null on overflow."""
    value = as_column(name)
    return F.when(
        (value >= -(2.0**63)) & (value < 2.0**63), F.round(value).cast("bigint")
    )


def storable_amount(value: ColumnOrName) -> Column:
    """Cast a double to ``AMOUNT_TYPE``, rounding half away from zero; null on overflow."""
    return as_column(value).try_cast(AMOUNT_TYPE)


def price_ratio(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``price / base`` as a double, or null if the base is zero.

    Both operands are scaled to integer millionths, which doubles represent exactly, so equal
    fractions give equal results: 1.21 / 1.1 is the same double as 1.1 / 1.
    """
    numerator, denominator = (
        F.rint(as_column(c).cast("double") * 1e6) for c in (price, base)
    )
    return F.try_divide(numerator, denominator)


def log_return(price: ColumnOrName, previous_price: ColumnOrName) -> Column:
    """Return the natural log of ``price / previous_price`` for positive prices."""
    return F.log(price_ratio(price, previous_price))


def exact_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean of up to an hour of prices as a decimal that preserves exact order and ties.

    Distinct means of at most 3,600 prices differ by more than 1e-14; the result has a scale of 20.
    """
    return F.try_divide(
        as_column(total).cast("decimal(22,6)"), as_column(count).cast("decimal(13,0)")
    )


def percent_difference(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``(value - base) / base * 100`` to two decimal places, or null if the base is zero.

    Rounds half away from zero using the exact remainder, because rounding the result of a decimal
    division would cause double rounding.
    """
    value, base = (as_column(c).cast("decimal(26,6)") for c in (value, base))
    divisor = F.nullif(F.abs(base) * 2, F.lit(0))
    dividend = F.abs(value - base) * 20_000 + F.abs(base)
    abs_bps = ((dividend - dividend % divisor) / divisor).cast("decimal(32,0)")
    signed_bps = F.when((value < base) == (base < 0), abs_bps).otherwise(-abs_bps)
    return signed_bps.cast("double") / 100


def mean_percent_difference(
    total: str, count: str, base_total: str, base_count: str
) -> Column:
    """Return the :func:`percent_difference` of two hourly means, given their sums and counts."""

    def multiply(total_col: str, count_col: str) -> Column:
        return F.col(total_col).cast("decimal(22,6)") * F.col(count_col).cast(
            "decimal(4,0)"
        )

    return percent_difference(multiply(total, base_count), multiply(base_total, count))


def interpolate(lower: Column, upper: Column, weight_pct: Column) -> Column:
    """Linearly interpolate ``weight_pct`` percent (0 to 99) from ``lower`` to ``upper``, exactly."""
    return lower + (upper - lower) * (weight_pct.cast("decimal(2,0)") * F.expr("0.01"))


def percentile_of_sorted(name: str, percent: int) -> Column:
    """Return a sorted array's exact percentile, interpolated at ``1 + p(n - 1)``; null if empty."""
    values = quoted(name)
    position = f"({percent}L * (size({values}) - 1))"
    return interpolate(
        F.expr(f"get({values}, int({position} div 100))"),
        F.expr(f"get({values}, int(({position} + 99) div 100))"),
        F.expr(f"{position} % 100"),
    )
