"""Cash flow analytics: trailing totals, sector rankings and as-of joins to prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_latest_before, lookup_join
from tickloom.operators.merge import get_latest_per_key
from tickloom.operators.ranking import SortOrder, compute_exact_percentiles, with_ranks
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import BAR_KEY, CASHFLOW, COMPANIES, PRICES, QUARTER_KEY

_CASH_FLOW_COLUMNS = ("operating_cash_flow", "free_cash_flow")


def cashflow_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TTM operating and free cash flow, and year-over-year free cash flow growth.

    Quarters are matched by calendar month, so a missing one is never replaced by an older one.
    """
    quarters = _read_keyed_quarters(spark, data_dir).withColumn(
        "month", F.expr("year(fiscal_date) * 12 + month(fiscal_date)")
    )
    fiscal_window = Window.partitionBy("stock_sk", F.pmod("month", F.lit(3))).orderBy(
        "month"
    )
    ttm_window = fiscal_window.rangeBetween(-9, 0)
    prior_year_fcf = F.max("free_cash_flow").over(fiscal_window.rangeBetween(-12, -12))

    def ttm_sum(metric: str) -> Column:
        return F.when(
            F.count(metric).over(ttm_window) == 4, F.sum(metric).over(ttm_window)
        )

    yoy_change = (F.col("free_cash_flow") - prior_year_fcf).cast("double")
    return get_latest_per_key(quarters, ["stock_sk", "month"], ["cash_flow_sk"]).select(
        *QUARTER_KEY,
        F.count("*").over(ttm_window).alias("quarters"),
        ttm_sum("operating_cash_flow").alias("ttm_operating"),
        ttm_sum("free_cash_flow").alias("ttm_free"),
        F.try_divide(yoy_change, F.abs(prior_year_fcf).cast("double")).alias(
            "free_growth"
        ),
    )


def sector_cashflow_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by free cash flow per sector and calendar quarter, and add the median."""
    quarters = _read_keyed_quarters(spark, data_dir).withColumn(
        "quarter_start", F.trunc("fiscal_date", "quarter")
    )
    cash_flows = materialize(
        get_latest_per_key(
            quarters, ["stock_sk", "quarter_start"], ["fiscal_date", "cash_flow_sk"]
        )
        .filter("free_cash_flow IS NOT NULL")
        .join(read_table(spark, data_dir, COMPANIES), "stock_sk")
        .select("stock_sk", "quarter_start", "sector", "free_cash_flow")
    )
    grouped = cash_flows.withColumn("peer_group", F.struct("quarter_start", "sector"))
    sort_orders = {"sector_rank": SortOrder("free_cash_flow", F.desc)}
    ranked = with_ranks(grouped, ["peer_group"], sort_orders, ["stock_sk"])
    medians = materialize(
        compute_exact_percentiles(
            grouped, ["peer_group"], "free_cash_flow", {"median": 50}, ["stock_sk"]
        )
    )
    return lookup_join(ranked, medians, ["peer_group"], ["stock_sk"]).selectExpr(
        *cash_flows.columns,
        "sector_rank",
        "`values` AS peers",
        "double(median) AS sector_median",
    )


def prices_with_latest_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to its stock's latest cash flow quarter ending before the bar's date."""
    bars = read_table(spark, data_dir, PRICES)
    quarters = get_latest_per_key(
        _read_keyed_quarters(spark, data_dir), QUARTER_KEY, ["cash_flow_sk"]
    )
    joined = join_latest_before(
        bars, quarters.drop("cash_flow_sk"), "stock_sk", "price_date", "fiscal_date"
    )
    age = F.date_diff("price_date", "fiscal_date").cast("bigint")
    return joined.select(
        *BAR_KEY,
        "open_price",
        "fiscal_date",
        *_CASH_FLOW_COLUMNS,
        age.alias("age_days"),
    )


def _read_keyed_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = read_table(spark, data_dir, CASHFLOW)
    return fact.filter("stock_sk IS NOT NULL").select(
        "cash_flow_sk", *QUARTER_KEY, *_CASH_FLOW_COLUMNS
    )
