"""Turnover (traded value) by each company's point-in-time sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import to_clock_seconds, from_clock_seconds
from tickloom.operators.joins import join_latest_before, lookup_join
from tickloom.operators.merge import get_latest_per_key
from tickloom.plans.history import COMPANY_HISTORY, company_history
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import COMPANIES, DAY_KEY, PRICES, find_published_table


def with_point_in_time_sector(
    bars: DataFrame, companies: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the ``sector`` in effect at each bar's timestamp, or null if no history record applies.

    Bars are joined on stock and date to the start-of-day sector and that day's changes, which
    avoids joining each bar to its company's full history.
    """
    # Bar times are whole seconds, so round valid_from up. This caps changes at 86,400 per day.
    effective_from = from_clock_seconds(
        to_clock_seconds(F.expr("valid_from + INTERVAL 0.999999 SECONDS"))
    )
    versions = history.select(
        "stock_symbol", "valid_from", "sector", effective_from.alias("since")
    )
    stock_keys = companies.select("stock_sk", "stock_symbol")
    keyed_versions = lookup_join(versions, stock_keys, ["stock_symbol"], ["valid_from"])
    daily_changes = materialize(
        get_latest_per_key(keyed_versions, ["stock_sk", "since"], ["valid_from"])
        .groupBy("stock_sk", F.to_date("since").alias("price_date"))
        .agg(
            F.sort_array(F.collect_list(F.struct("since", "sector")), False).alias(
                "changes"
            )
        )
    )
    eod_sectors = daily_changes.selectExpr(
        "stock_sk", "price_date AS ended", "changes[0].sector AS overnight"
    )
    return (
        join_latest_before(bars, eod_sectors, "stock_sk", "price_date", "ended")
        .join(daily_changes, list(DAY_KEY), "left")
        .withColumn(
            "change", F.expr("get(filter(changes, c -> c.since <= price_time), 0)")
        )
        .selectExpr(
            *bars.columns, "if(change IS NULL, overnight, change.sector) AS sector"
        )
    )


def point_in_time_sector_turnover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily turnover per sector, attributing each bar to its point-in-time sector.

    Reads the published company history, building it only if it does not exist. Bars that predate
    a company's first profile have a null sector. ``reclassified_bars`` counts the bars whose
    sector differs from the one in the current company dimension.
    """
    history_table = find_published_table(spark, COMPANY_HISTORY, output_dir, data_dir)
    history = (
        history_table.read()
        if history_table
        else company_history(spark, data_dir, output_dir)
    )
    companies = read_table(spark, data_dir, COMPANIES)
    traded_value = F.expr(
        "if(close_price > 0 AND volume > 0, double(close_price) * volume, NULL)"
    )
    return (
        with_point_in_time_sector(
            read_table(spark, data_dir, PRICES), companies, history
        )
        .groupBy(*DAY_KEY, "sector")
        .agg(F.count("*").alias("bars"), F.sum(traded_value).alias("turnover"))
        .join(companies.selectExpr("stock_sk", "sector AS sector_now"), "stock_sk")
        .groupBy("sector", "price_date")
        .agg(
            F.count("*").alias("stocks"),
            F.sum("bars").alias("bars"),
            F.sum("turnover").alias("turnover"),
            F.expr("sum(if(sector <=> sector_now, 0, bars))").alias(
                "reclassified_bars"
            ),
        )
    )
