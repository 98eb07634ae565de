"""Jobs that modify the warehouse: loads, exports and repairs."""

from tickloom.plans.cashflow import load_quarter_table, upsert_cashflow
from tickloom.plans.companies import upsert_company
from tickloom.plans.full_load import bootstrap_warehouse, load_warehouse
from tickloom.plans.history import company_history
from tickloom.plans.maintenance import (
    merge_twin_companies,
    partition_price_history,
    repair_cashflow_keys,
)
from tickloom.plans.prices import load_wide_prices, upsert_prices
from tickloom.plans.replay import replay_rejected_bars
from tickloom.plans.responses import load_raw_responses

__all__ = [
    "bootstrap_warehouse",
    "company_history",
    "load_quarter_table",
    "load_raw_responses",
    "load_warehouse",
    "load_wide_prices",
    "merge_twin_companies",
    "partition_price_history",
    "repair_cashflow_keys",
    "replay_rejected_bars",
    "upsert_cashflow",
    "upsert_company",
    "upsert_prices",
]
