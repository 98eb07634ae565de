"""Replay quarantined bars once their company is in the dimension, without refetching them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.audits.rejects import PRICE_QUARANTINE, find_rejected_bars
from tickloom.feeds.prices import LANDED_BAR_KEY, get_company_symbols, resolve_bars
from tickloom.functions.clock import round_to_second
from tickloom.functions.text import normalize_symbol
from tickloom.operators.joins import lookup_join
from tickloom.operators.merge import get_latest_per_key
from tickloom.plans.companies import load_profiles
from tickloom.plans.prices import load_bars
from tickloom.scratch import materialize
from tickloom.sources.landing import (
    LONG_PRICES,
    PROFILES,
    validate_feed_files,
    read_feed,
)
from tickloom.sources.warehouse import BAR_KEY, TRIAL_RUN_TIME, Warehouse


def replay_quarantine(warehouse: Warehouse, run_time: datetime) -> None:
    """Move quarantined bars that now match a company into the fact table.

    Bars already in the fact table are newer and are not overwritten. The fact table is published
    before the quarantine is rewritten, so an interrupted replay loses no data and is safe to retry.
    """
    quarantine = warehouse.table(PRICE_QUARANTINE)
    companies = warehouse.companies.read()
    quarantined = quarantine.read().drop("reason")
    bars = resolve_bars(quarantined, companies, F.lit(run_time).alias("inserted_at"))
    recovered = materialize(
        get_latest_per_key(bars, BAR_KEY, ["ingest_seq"]).drop("ingest_seq")
    )
    if dates := warehouse.prices.dates_of(recovered):
        new_bars = recovered.join(
            warehouse.prices.read(dates), list(BAR_KEY), "left_anti"
        )
        warehouse.prices.publish(warehouse.prices.stage_upsert(new_bars, BAR_KEY))
        quarantine.write(find_rejected_bars(quarantined, companies))


def replay_rejected_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Load bars, then profiles, then replay the quarantine and report on each quarantined record.

    A record's ``outcome`` is ``loaded``, ``superseded`` by a later record, or still ``rejected``.
    Loaded records include the open price and volume now stored in the fact table.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    landed = read_feed(spark, data_dir, LONG_PRICES)
    profiles = read_feed(spark, data_dir, PROFILES)
    validate_feed_files(profiles)
    rejects = find_rejected_bars(landed, warehouse.companies.read())
    quarantined = warehouse.save(PRICE_QUARANTINE.name, rejects)
    load_bars(warehouse, [landed], run_time)
    load_profiles(warehouse, profiles, run_time)
    replay_quarantine(warehouse, run_time)
    return _get_replay_outcomes(quarantined, warehouse)


def _get_replay_outcomes(quarantined: DataFrame, warehouse: Warehouse) -> DataFrame:
    symbols = get_company_symbols(warehouse.companies.read()).filter("symbol != ''")
    symbol_lookup = symbols.groupBy("symbol").agg(
        F.count("*").alias("companies"), F.min("stock_sk").alias("stock_sk")
    )
    normalized = quarantined.select(
        "ingest_seq",
        "ticker",
        normalize_symbol("ticker").alias("symbol"),
        round_to_second("datetime").alias("price_time"),
    )
    records = materialize(
        lookup_join(normalized, symbol_lookup, ["symbol"], ["ingest_seq"], "left")
    )
    is_rejected = F.isnull("price_time") | F.isnull("stock_sk")
    latest_records = get_latest_per_key(
        records.filter(~is_rejected), LANDED_BAR_KEY, ["ingest_seq"]
    )
    stored_bars = warehouse.prices.read(warehouse.prices.dates_of(latest_records))
    loaded = latest_records.join(stored_bars, list(BAR_KEY)).selectExpr(
        "ingest_seq", "'loaded' AS outcome", "open_price", "volume"
    )
    fallback_outcome = F.when(is_rejected, "rejected").otherwise("superseded")
    return records.join(loaded, "ingest_seq", "left").select(
        "ingest_seq",
        "ticker",
        "price_time",
        F.zeroifnull("companies").alias("companies"),
        F.coalesce("outcome", fallback_outcome).alias("outcome"),
        "open_price",
        "volume",
    )
