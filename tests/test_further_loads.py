"""Tests for loading exports, raw responses, archived profiles, tz-aware history and quarantined rows."""

import math
from collections import Counter
from datetime import date, timezone

import pytest

from tests import row_by_row
from tests.support import (
    at,
    make_bar,
    make_company,
    make_price_feed_row,
    create_df,
    read_input_table,
    write_rows,
    collect_dicts,
    collect_tuples,
)
from tests.test_loads import filled, check_and_remove_new_keys
from tickloom import analytics, audits, plans
from tickloom.audits.rejects import PRICE_QUARANTINE
from tickloom.feeds.responses import read_profile_responses, read_statement_responses
from tickloom.plans.prices import store_price_history
from tickloom.plans.replay import replay_quarantine
from tickloom.sources.landing import (
    LONG_PRICES,
    PROFILE_ARCHIVE,
    PROFILES,
    QUARTER_EXPORT,
)
from tickloom.sources.tables import TableSpec, read_table
from tickloom.sources.warehouse import (
    CASHFLOW,
    CASHFLOW_RESERVED_COLUMNS,
    COMPANIES,
    COMPANY_ATTRIBUTES,
    PRICES,
    TRIAL_RUN_TIME,
    Warehouse,
)


def to_row_counts(rows) -> Counter:
    return Counter(map(filled, rows))


def test_quarter_export_merge_matches_row_by_row_reference(
    spark, tables_dir, output_dir
):
    existing_rows = read_input_table(tables_dir, CASHFLOW).to_pylist()
    sk_by_symbol = dict(
        collect_tuples(
            read_table(spark, tables_dir, COMPANIES), "stock_symbol", "stock_sk"
        )
    )

    merged_rows = collect_dicts(plans.load_quarter_table(spark, tables_dir, output_dir))
    rerun_rows = collect_dicts(plans.load_quarter_table(spark, tables_dir, output_dir))

    assert to_row_counts(rerun_rows) == to_row_counts(merged_rows)
    check_and_remove_new_keys(merged_rows, existing_rows, "cash_flow_sk")
    expected, reject_reasons = row_by_row.merge_export(
        tables_dir, existing_rows, sk_by_symbol, TRIAL_RUN_TIME
    )
    assert to_row_counts(merged_rows) == to_row_counts(expected)
    quarantine_df = read_table(spark, output_dir, TableSpec("quarantine_quarters"))
    assert sorted(
        collect_tuples(quarantine_df.select("landed.ingest_seq", "reason"))
    ) == list(reject_reasons.items())


def test_export_with_colliding_column_names_is_rejected(spark, data_dir):
    write_rows(data_dir, QUARTER_EXPORT, [], "`Net Income` double, NET_INCOME double")
    with pytest.raises(ValueError, match="net_income"):
        plans.load_quarter_table(spark, data_dir)


def test_raw_response_merge_matches_row_by_row_reference(
    spark, tables_dir, data_dir, output_dir
):
    summary = collect_dicts(plans.load_raw_responses(spark, tables_dir, output_dir))

    profiles = collect_dicts(
        read_profile_responses(spark, tables_dir, Warehouse(spark))
    )
    write_rows(data_dir, PROFILES, profiles)
    existing_rows = read_input_table(tables_dir, COMPANIES).to_pylist()
    companies = row_by_row.merge_profiles(data_dir, existing_rows, TRIAL_RUN_TIME)
    sk_by_symbol = dict(
        collect_tuples(
            read_table(spark, output_dir, COMPANIES), "stock_symbol", "stock_sk"
        )
    )
    statement_lines = collect_dicts(
        read_statement_responses(spark, tables_dir, Warehouse(spark))
    )
    existing_rows = read_input_table(tables_dir, CASHFLOW).to_pylist()
    expected = row_by_row.merge_statement_lines(
        statement_lines, existing_rows, sk_by_symbol, TRIAL_RUN_TIME
    )
    merged_rows = collect_dicts(read_table(spark, output_dir, CASHFLOW))
    check_and_remove_new_keys(merged_rows, existing_rows, "cash_flow_sk")
    assert to_row_counts(merged_rows) == to_row_counts(expected)

    assert sorted(row["stock_symbol"] for row in summary) == sorted(companies)
    for symbol, *attributes, quarter_count, amount_count, total in map(
        dict.values, summary
    ):
        company_rows = [
            row for row in expected if row["stock_sk"] == sk_by_symbol[symbol]
        ]
        amounts = [
            v
            for row in company_rows
            for k, v in filled(row)
            if k not in CASHFLOW_RESERVED_COLUMNS
        ]
        assert attributes == [companies[symbol][name] for name in COMPANY_ATTRIBUTES]
        assert (quarter_count, amount_count, total or 0) == (
            len(company_rows),
            len(amounts),
            sum(amounts),
        )


def test_turnover_uses_point_in_time_sector_from_persisted_history(
    spark, data_dir, output_dir
):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa", sector="tech")])
    times = ["09:00", "10:00", "11:00", "11:00:01", "2024-01-05"]
    write_rows(
        data_dir,
        PRICES,
        [make_bar(1, time, close_price=2, volume=10) for time in times],
    )
    sector_updates = [
        ("11:00:00.5", "Oil"),
        ("10:00", "Lost"),
        ("10:00", "Tech"),
        ("10:30", "TECH"),
    ]
    archive_rows = [
        (seq, at(time), "AAA", {"sector": s})
        for seq, (time, s) in enumerate(sector_updates)
    ]
    write_rows(data_dir, PROFILE_ARCHIVE, archive_rows)

    history_df = plans.company_history(spark, data_dir, output_dir)
    write_rows(
        data_dir, PROFILE_ARCHIVE, [(9, at("08:00"), "AAA", {"sector": "Not stored"})]
    )
    turnover_df = analytics.point_in_time_sector_turnover(spark, data_dir, output_dir)

    assert sorted(
        collect_tuples(history_df, "valid_from", "valid_to", "stock_sk", "sector")
    ) == [
        (at("10:00"), at("11:00:00.5"), 1, "tech"),
        (at("11:00:00.5"), None, 1, "oil"),
    ]
    assert set(collect_tuples(turnover_df)) == {
        (None, date(2024, 1, 2), 1, 1, 20, 1),
        ("tech", date(2024, 1, 2), 1, 2, 40, 0),
        ("oil", date(2024, 1, 2), 1, 1, 20, 1),
        ("oil", date(2024, 1, 5), 1, 1, 20, 1),
    }


def test_price_history_handles_dst_and_preserves_all_metrics(spark):
    times = [
        "2024-03-10 06:59:59.7",
        "2024-11-03 06:30",
        "2024-11-03 05:30",
        "2024-11-03 06:30",
    ]
    values = [(1.0, math.inf), (2.0, 2.0), (3.0, None), (math.nan, None)]

    def load_history(timestamp_type, tzinfo):
        rows = [
            (seq, at(time).replace(tzinfo=tzinfo), *values[seq])
            for seq, time in enumerate(times)
        ]
        schema = f"ingest_seq bigint, datetime {timestamp_type}, open__a double, `Adj. Close__a` double"
        wide_df = create_df(spark, schema, rows)
        bars_df = store_price_history(Warehouse(spark), wide_df, "America/New_York")
        return sorted(collect_tuples(bars_df, "price_time", "open", "adj._close"))

    assert load_history("timestamp", timezone.utc) == [
        (at("2024-03-10 03:00"), 1, None),
        (at("2024-11-03 01:30"), 3, None),
    ]
    assert load_history("timestamp_ntz", None)[1:] == [
        (at(times[2]), 3, None),
        (at(times[1]), 2, 2),
    ]


def test_quarantine_replay_is_idempotent_and_preserves_existing_bars(
    spark, data_dir, output_dir
):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    write_rows(data_dir, PROFILES, [(1, "NEW", {})])
    bar_keys = [
        ("NEW", "09:30"),
        ("NEW", "09:30"),
        ("NEW", "09:35"),
        ("NEW", None),
        ("ZZZ", "09:30"),
    ]
    rows = [
        make_price_feed_row(seq, *key, float(seq), dividends=0.5)
        for seq, key in enumerate(bar_keys)
    ]
    write_rows(data_dir, LONG_PRICES, rows)
    audits.price_load_rejects(spark, data_dir, output_dir)
    plans.upsert_company(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.prices.write(create_df(spark, PRICES.schema, [make_bar(2, "09:35", 99)]))
    quarantine_table = warehouse.table(PRICE_QUARANTINE)

    replay_quarantine(warehouse, TRIAL_RUN_TIME)
    snapshots = warehouse.prices.current(), quarantine_table.current()
    replay_quarantine(warehouse, TRIAL_RUN_TIME)

    bars = collect_tuples(warehouse.prices.read(), "open_price", "dividends")
    assert sorted(bars) == [(1, 0.5), (99, None)]
    remaining_rejects = sorted(
        collect_tuples(quarantine_table.read(), "ingest_seq", "reason")
    )
    assert remaining_rejects == [(3, "no_time"), (4, "unknown_ticker")]
    assert (warehouse.prices.current(), quarantine_table.current()) == snapshots
