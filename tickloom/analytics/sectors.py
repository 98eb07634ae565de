"""Price analytics at industry, sector and market level. Null sectors form their own group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.bars import last_positive, split_ratio
from tickloom.functions.clock import subtract_hours, truncate_to_hour
from tickloom.functions.numbers import percent_difference, price_ratio
from tickloom.operators.joins import lookup_join
from tickloom.operators.ranking import compute_exact_percentiles
from tickloom.reports.latest_hour import TRAILING_HOURS
from tickloom.reports.statistics import PERCENTILE_BANDS
from tickloom.scratch import materialize
from tickloom.sources.tables import Table, read_table
from tickloom.sources.warehouse import COMPANIES, DAY_KEY, PRICES

_GRAINS_SQL = """inline(array(
    struct('industry' AS grain, sector, industry),
    struct('sector' AS grain, sector, string(NULL) AS industry),
    struct('market' AS grain, string(NULL) AS sector, string(NULL) AS industry)))"""


def get_recent_bars(fact: Table, companies: DataFrame, hours: int) -> DataFrame:
    """Return the last ``hours`` clock hours of bars, ending at the latest hour any company traded.

    Date partitions are scanned newest first, so files in older partitions are never listed.
    """
    snapshot = fact.current()
    first_hour = subtract_hours(truncate_to_hour(F.max("last_time")), hours - 1).cast(
        "string"
    )
    for dates in ([date] for date in reversed(snapshot.dates)) if snapshot else [None]:
        last_bars = (
            fact.read(dates)
            .groupBy("stock_sk")
            .agg(F.max("price_time").alias("last_time"))
        )
        if start := last_bars.join(companies, "stock_sk").agg(first_hour).first()[0]:
            recent_dates = snapshot and [
                date for date in snapshot.dates if date >= start.split()[0]
            ]
            is_recent = F.col("price_time") >= F.lit(start).cast("timestamp_ntz")
            return fact.read(recent_dates).filter(is_recent)
    return fact.read(dates=[])


def top_movers_by_sector(
    spark: SparkSession, data_dir: str, top: int = 5, hours: int = TRAILING_HOURS
) -> DataFrame:
    """Return each sector's top gainers and losers by open price change over the last ``hours``.

    Every row includes both ranks, and ties in either are broken by the smaller key.
    """
    companies = read_table(spark, data_dir, COMPANIES).select(
        "stock_sk", "stock_symbol", "sector"
    )
    changes = materialize(
        get_recent_bars(
            Table(spark, data_dir, PRICES, seed_dir=data_dir), companies, hours
        )
        .filter("open_price > 0")
        .groupBy("stock_sk")
        .agg(
            F.min_by("open_price", "price_time").alias("first_open"),
            F.max_by("open_price", "price_time").alias("last_open"),
            F.count("*").alias("opens"),
        )
        .filter("opens >= 2")
        .join(companies, "stock_sk")
        .withColumn("change_pct", percent_difference("last_open", "first_open"))
        .select(*companies.columns, "first_open", "last_open", "change_pct")
    )

    def get_top_n(order: Column) -> DataFrame:
        # Spark pushes the row_number limit below the shuffle, avoiding shuffling entire sectors.
        row_num = F.row_number().over(
            Window.partitionBy("sector").orderBy(order, "stock_sk")
        )
        return changes.withColumn("place", row_num).filter(F.col("place") <= top)

    # Rank each top mover by counting the companies in its sector that sort at or before it.
    sector_key = F.struct("sector").alias("sector_key")
    gainers_and_losers = get_top_n(F.desc("change_pct")).union(
        get_top_n(F.asc("change_pct"))
    )
    top_movers = gainers_and_losers.select(
        sector_key, F.struct(changes.columns).alias("listed")
    ).distinct()
    tiebreak = "change_pct = listed.change_pct AND stock_sk <= listed.stock_sk"
    return (
        lookup_join(
            changes.select("*", sector_key), top_movers, ["sector_key"], ["stock_sk"]
        )
        .groupBy("listed")
        .agg(
            F.expr(f"count_if(change_pct > listed.change_pct OR {tiebreak})").alias(
                "gain_rank"
            ),
            F.expr(f"count_if(change_pct < listed.change_pct OR {tiebreak})").alias(
                "loss_rank"
            ),
        )
        .select("listed.*", "gain_rank", "loss_rank")
    )


def sector_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly mean open and exact percentile bands by industry, sector and market."""
    group_keys = ["price_hour", "grain", "sector", "industry"]
    companies = read_table(spark, data_dir, COMPANIES).select(
        "stock_sk", "sector", "industry"
    )
    hourly_stats = materialize(
        read_table(spark, data_dir, PRICES)
        .groupBy("stock_sk", truncate_to_hour("price_time").alias("price_hour"))
        .agg(
            F.count("*").alias("bars"),
            F.count("open_price").alias("opens"),
            F.sum("open_price").alias("open_sum"),
            F.collect_list("open_price").alias(
                "open_prices"
            ),  # At most 3,600 per stock and hour.
        )
        .join(companies, "stock_sk")
    )
    measures = ["bars", "opens", "open_sum", "open_prices"]
    by_grain = hourly_stats.selectExpr("stock_sk", "price_hour", _GRAINS_SQL, *measures)
    totals = by_grain.groupBy(group_keys).agg(
        F.count("*").alias("stocks"),
        F.sum("bars").alias("bars"),
        price_ratio(F.sum("open_sum"), F.sum("opens")).alias("avg_open"),
    )
    opens = by_grain.withColumn("open_price", F.explode("open_prices"))
    bands = compute_exact_percentiles(
        opens, group_keys, "open_price", PERCENTILE_BANDS, ["stock_sk"]
    ).select(
        F.struct(group_keys).alias("group"),
        *(F.col(band).cast("double") for band in PERCENTILE_BANDS),
    )
    return (
        totals.withColumn("group", F.struct(group_keys))
        .join(bands, "group", "left")
        .drop("group")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily total-return index per sector, with a base value of 100."""
    # Both windows have one row per date, so partition size is bounded by the number of dates.
    stock_window = Window.partitionBy("stock_sk").orderBy("price_date")
    sector_window = Window.partitionBy("sector").orderBy("price_date")
    total_return = price_ratio(
        F.col("close") + F.col("dividends"), F.lag("close").over(stock_window)
    )
    return (
        read_table(spark, data_dir, PRICES)
        .groupBy(*DAY_KEY)
        .agg(
            last_positive("close_price").alias("close"),
            F.sum(F.greatest("dividends", F.lit(0))).alias("dividends"),
            F.coalesce(F.product(split_ratio()), F.lit(1.0)).alias("splits"),
        )
        .dropna(subset="close")
        .withColumn("growth", total_return * F.col("splits"))
        .filter("growth IS NOT NULL")
        .join(
            read_table(spark, data_dir, COMPANIES).select("stock_sk", "sector"),
            "stock_sk",
        )
        .groupBy("sector", "price_date")
        .agg(F.count("*").alias("stocks"), F.avg("growth").alias("mean_growth"))
        .withColumn("index_level", F.product("mean_growth").over(sector_window) * 100)
    )
