"""Tests for warehouse loads: merge results, surrogate keys, failure recovery and idempotency."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests import row_by_row
from tests.support import (
    STORED_AT,
    append_parquet_file,
    create_arrow_table,
    assert_same_rows,
    at,
    make_bar,
    make_company,
    make_price_feed_row,
    create_df,
    read_input_table,
    write_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tickloom import plans, streaming
from tickloom.jobs import get_reference_sql
from tickloom.plans.cashflow import merge_quarter_table
from tickloom.plans.full_load import run_load
from tickloom.plans.maintenance import ReconciliationError
from tickloom.plans.prices import load_bars
from tickloom.sources.landing import LONG_PRICES, PROFILES, STATEMENTS, WIDE_PRICES
from tickloom.sources.tables import Table, TableSpec, read_table
from tickloom.sources.warehouse import (
    CASHFLOW,
    COMPANIES,
    PRICES,
    TRIAL_RUN_TIME,
    Warehouse,
)


def filled(row: dict) -> frozenset:
    return frozenset((name, value) for name, value in row.items() if value is not None)


def snapshot_star_schema(spark, warehouse_dir: str) -> list[Counter]:
    dfs = (
        read_table(spark, warehouse_dir, spec) for spec in (COMPANIES, CASHFLOW, PRICES)
    )
    return [Counter(map(filled, collect_dicts(df))) for df in dfs]


def check_and_remove_new_keys(
    rows: list[dict], existing_rows: list[dict], key_column: str
) -> None:
    """Assert that new surrogate keys are unique and greater than all existing keys.

    Their exact values are unspecified, so they are removed from the rows in place.
    """
    existing_keys = {row[key_column] for row in existing_rows}
    new_keys = [
        row.pop(key_column) for row in rows if row[key_column] not in existing_keys
    ]
    assert len(set(new_keys)) == len(new_keys)
    assert min(new_keys) > max(existing_keys, default=0)


def inject_publish_failure(monkeypatch, spec: TableSpec) -> None:
    original_publish = Table.publish

    def failing_publish(table, snapshot):
        if table.spec == spec:
            raise InterruptedError
        original_publish(table, snapshot)

    monkeypatch.setattr(Table, "publish", failing_publish)


def test_company_merge_matches_row_by_row_reference(spark, tables_dir):
    existing_rows = read_input_table(tables_dir, COMPANIES).to_pylist()

    merged_rows = collect_dicts(plans.upsert_company(spark, tables_dir))

    check_and_remove_new_keys(merged_rows, existing_rows, "stock_sk")
    expected = row_by_row.merge_profiles(tables_dir, existing_rows, TRIAL_RUN_TIME)
    assert Counter(map(filled, merged_rows)) == Counter(map(filled, expected.values()))


def test_cashflow_merge_matches_row_by_row_reference(spark, tables_dir, output_dir):
    existing_rows = read_input_table(tables_dir, CASHFLOW).to_pylist()
    companies = read_input_table(tables_dir, COMPANIES).to_pylist()
    sk_by_symbol = {row["stock_symbol"]: row["stock_sk"] for row in companies}

    metric_rows = collect_dicts(plans.upsert_cashflow(spark, tables_dir, output_dir))

    merged_rows = collect_dicts(read_table(spark, output_dir, CASHFLOW))
    rows_by_sk = {row["cash_flow_sk"]: row for row in merged_rows}
    assert len(metric_rows) == len(merged_rows) * (len(merged_rows[0]) - 5)
    assert all(
        rows_by_sk[row["cash_flow_sk"]][row["metric"]] == row["amount"]
        for row in metric_rows
    )
    check_and_remove_new_keys(merged_rows, existing_rows, "cash_flow_sk")
    expected = row_by_row.merge_statements(
        tables_dir, existing_rows, sk_by_symbol, TRIAL_RUN_TIME
    )
    assert Counter(map(filled, merged_rows)) == Counter(map(filled, expected))


def test_bootstrap_creates_consistent_tables_and_is_idempotent(
    spark, odd_dir, output_dir
):
    summary = collect_dicts(plans.bootstrap_warehouse(spark, odd_dir, output_dir))

    sk_by_symbol = {row["stock_symbol"]: row["stock_sk"] for row in summary}
    assert sorted(sk_by_symbol.values()) == list(range(1, len(sk_by_symbol) + 1))
    companies = row_by_row.merge_profiles(odd_dir, [], TRIAL_RUN_TIME)
    quarters = row_by_row.merge_statements(odd_dir, [], sk_by_symbol, TRIAL_RUN_TIME)
    assert {
        row["stock_symbol"]: (row["company_name"], row["quarters"]) for row in summary
    } == {
        symbol: (
            row["company_name"],
            sum(q["stock_symbol"] == symbol for q in quarters),
        )
        for symbol, row in companies.items()
    }
    assert (
        sum(row["bars"] for row in summary)
        == read_table(spark, output_dir, PRICES).count()
        > 0
    )
    bars_df = read_table(spark, output_dir, PRICES)
    open_sums = dict(bars_df.groupBy("stock_sk").sum("open_price").collect())
    for row in summary:
        assert row["open_sum"] == (
            open_sums.get(row["stock_sk"]) and float(open_sums[row["stock_sk"]])
        )

    initial_snapshot = snapshot_star_schema(spark, output_dir)
    plans.bootstrap_warehouse(spark, odd_dir, output_dir)
    assert snapshot_star_schema(spark, output_dir) == initial_snapshot


def test_rerun_completes_interrupted_load_without_changing_keys(
    spark, odd_dir, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_publish_failure(patch, PRICES)
        plans.load_warehouse(spark, odd_dir, output_dir)
    published_tables = [
        read_table(spark, output_dir, spec).toArrow() for spec in (COMPANIES, CASHFLOW)
    ]

    result_df = plans.load_warehouse(spark, odd_dir, output_dir)

    assert_same_rows(
        result_df, run_sql(odd_dir, get_reference_sql(plans.load_warehouse))
    )
    for spec, expected in zip((COMPANIES, CASHFLOW), published_tables):
        assert_same_rows(read_table(spark, output_dir, spec), expected)


def test_load_filters_by_symbol_and_validates_all_feeds_before_writing(
    spark, data_dir, output_dir
):
    write_rows(data_dir, PROFILES, [(1, "AAA", {}), (2, "BBB", {})])
    write_rows(data_dir, STATEMENTS, [])
    write_rows(
        data_dir,
        LONG_PRICES,
        [
            make_price_feed_row(1, "AAA", "09:30"),
            make_price_feed_row(2, "BBB", "09:30"),
        ],
    )
    write_rows(data_dir, WIDE_PRICES, [])
    warehouse = Warehouse(spark, output_dir)

    with pytest.raises(ValueError):
        run_load(data_dir, warehouse, [" aaa"], TRIAL_RUN_TIME)
    assert warehouse.companies.current() is None

    run_load(data_dir, warehouse, [" aaa"], TRIAL_RUN_TIME, with_wide_prices=False)
    assert collect_tuples(warehouse.companies.read(), "stock_sk", "stock_symbol") == [
        (1, "aaa")
    ]
    assert collect_tuples(warehouse.prices.read(), "stock_sk") == [(1,)]


def test_new_keys_skip_orphaned_keys_with_fact_tables_missing(spark, data_dir):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    write_rows(data_dir, PROFILES, [(1, "BBB", {})])
    assert max(collect_tuples(plans.upsert_company(spark, data_dir), "stock_sk")) == (
        2,
    )
    write_rows(data_dir, PRICES, [make_bar(2, "09:30")])
    assert max(collect_tuples(plans.upsert_company(spark, data_dir), "stock_sk")) == (
        3,
    )


def test_max_bigint_keys_do_not_overflow_new_keys(spark, data_dir):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    write_rows(data_dir, PRICES, [make_bar(2, "09:30"), make_bar(2**63 - 1, "09:30")])
    write_rows(
        data_dir, CASHFLOW, [(2**63 - 1, 3, "gone", date(2023, 3, 31), STORED_AT)]
    )
    write_rows(data_dir, PROFILES, [(1, "BBB", {})])
    write_rows(data_dir, STATEMENTS, [(1, "AAA", "Net Income", {"2024-03-31": 1.0})])
    assert sorted(
        collect_tuples(plans.upsert_company(spark, data_dir), "stock_sk")
    ) == [(1,), (4,)]
    assert min(
        collect_tuples(plans.upsert_cashflow(spark, data_dir), "cash_flow_sk")
    ) == (1,)


def test_only_first_company_load_reads_fact_tables(
    spark, data_dir, output_dir, monkeypatch
):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    write_rows(data_dir, PRICES, [make_bar(2, "09:30")])
    write_rows(data_dir, PROFILES, [(1, "AAA", {})])
    plans.upsert_company(spark, data_dir, output_dir)
    write_rows(data_dir, PROFILES, [(2, "BBB", {})])
    original_current = Table.current
    accessed_specs = set()
    monkeypatch.setattr(
        Table,
        "current",
        lambda table: accessed_specs.add(table.spec) or original_current(table),
    )

    assert max(
        collect_tuples(plans.upsert_company(spark, data_dir, output_dir), "stock_sk")
    ) == (3,)
    assert COMPANIES in accessed_specs and not accessed_specs & {PRICES, CASHFLOW}


def test_cashflow_merge_preserves_metric_missing_from_some_files(spark, data_dir):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    write_rows(data_dir, CASHFLOW, [(1, 1, "aaa", date(2023, 3, 31), STORED_AT)])
    write_rows(
        data_dir,
        CASHFLOW,
        [(2, 1, "aaa", date(2023, 6, 30), STORED_AT, 7)],
        "taxes decimal(24,2)",
    )
    write_rows(data_dir, STATEMENTS, [])
    metric_rows = collect_tuples(
        plans.upsert_cashflow(spark, data_dir), "cash_flow_sk", "metric", "amount"
    )
    assert sorted(metric_rows) == [(1, "taxes", None), (2, "taxes", 7)]


@pytest.mark.parametrize(
    "load",
    [plans.upsert_prices, plans.bootstrap_warehouse, streaming.stream_upsert_prices],
)
def test_missing_open_column_fails_load_before_publishing(
    spark, data_dir, output_dir, load
):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    write_rows(data_dir, PRICES, [make_bar(1, "09:30", 7)])
    write_rows(data_dir, PROFILES, [(1, "AAA", {})])
    write_rows(data_dir, STATEMENTS, [])
    write_rows(data_dir, LONG_PRICES, [make_price_feed_row(1, "AAA", "09:35", 8.0)])
    table_without_open = create_arrow_table(
        LONG_PRICES.schema, [make_price_feed_row(2, "AAA", "09:30")]
    ).drop_columns("open")
    append_parquet_file(data_dir, LONG_PRICES, table_without_open)

    with pytest.raises(PySparkException, match="lacks the column open"):
        load(spark, data_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    assert warehouse.prices.current() is warehouse.companies.current() is None


def test_wide_prices_are_upserted_into_fact_table_with_run_time(
    spark, data_dir, output_dir
):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa"), make_company(2, "x.b")])
    write_rows(
        data_dir, PRICES, [make_bar(1, "09:00", 1), make_bar(1, "09:30", 2, volume=5)]
    )
    write_rows(data_dir, WIDE_PRICES, [])
    with pytest.raises(ValueError, match="<metric>__<ticker>"):
        plans.load_wide_prices(spark, data_dir, output_dir)
    wide_rows = [(1, at("09:30"), 3.0, 40.5), (2, at("09:00"), None, None)]
    write_rows(
        data_dir, WIDE_PRICES, wide_rows, "Open__AAA double, `Volume__X.B` double"
    )

    result_df = plans.load_wide_prices(spark, data_dir, output_dir)

    assert sorted(collect_tuples(result_df, "stock_sk", "action")) == [
        (1, "update"),
        (2, "insert"),
    ]
    columns = ("stock_sk", "price_time", "open_price", "volume", "inserted_at")
    assert sorted(collect_tuples(read_table(spark, output_dir, PRICES), *columns)) == [
        (1, at("09:00"), 1, None, STORED_AT),
        (1, at("09:30"), 3, None, TRIAL_RUN_TIME),
        (2, at("09:30"), None, 41, TRIAL_RUN_TIME),
    ]


def test_cashflow_merge_fails_on_duplicate_company_symbol(spark, data_dir):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa"), make_company(2, "aaa")])
    write_rows(data_dir, CASHFLOW, [])
    write_rows(data_dir, STATEMENTS, [(1, "AAA", "Net Income", {"2024-03-31": 1.0})])
    with pytest.raises(PySparkException, match="Several companies have the symbol aaa"):
        plans.upsert_cashflow(spark, data_dir)


def test_quarter_table_is_cleaned_and_merged(spark, data_dir, output_dir):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    existing_rows = [(5, 1, "aaa", date(2024, 3, 31), STORED_AT, 1, 2)]
    write_rows(
        data_dir,
        CASHFLOW,
        existing_rows,
        "net_income decimal(24,2), TAXES decimal(24,2)",
    )
    export_df = create_df(
        spark,
        "line int, `Stock Symbol` string, FISCAL_DATE string, "
        "`Net Income` double, Cash_Flow_Sk int",
        [
            (1, "AAA", "2024-03-31", 7.0, 0),
            (2, "AAA", "3/31/2024", 8.0, 0),
            (3, "AAA", None, 9.0, 0),
        ],
    )
    warehouse = Warehouse(spark, output_dir, data_dir)

    merge_quarter_table(warehouse, export_df, TRIAL_RUN_TIME, "line", ["M/d/yyyy"])

    assert collect_tuples(warehouse.cashflow.read()) == [
        (5, 1, "aaa", date(2024, 3, 31), STORED_AT, 8, 2)
    ]


def test_price_merge_rewrites_only_affected_partitions(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.companies.write(
        create_df(spark, COMPANIES.schema, [make_company(1, "aaa")])
    )
    existing_bars = [make_bar(1, "09:30", 1), make_bar(1, "2024-01-03", 2)]
    warehouse.prices.write(create_df(spark, PRICES.schema, existing_bars))
    updates_df = create_df(
        spark, LONG_PRICES.schema, [make_price_feed_row(1, "AAA", "23:59:59.700")]
    )
    original_paths = warehouse.prices.current().paths

    load_bars(warehouse, [updates_df], TRIAL_RUN_TIME)

    unchanged_paths = [
        path for path in warehouse.prices.current().paths if path in original_paths
    ]
    assert unchanged_paths == ["snapshot-00000001/price_date=2024-01-02"]
    assert sorted(
        collect_tuples(
            warehouse.prices.read(), "price_time", "open_price", "inserted_at"
        )
    ) == [
        (at("09:30"), 1, STORED_AT),
        (at("2024-01-03"), None, TRIAL_RUN_TIME),
    ]


def test_partitioned_copy_is_not_published_when_reconciliation_fails(
    spark, data_dir, output_dir, monkeypatch
):
    write_rows(data_dir, PRICES, [make_bar(1, "09:30", 1), make_bar(2, "09:30", 2)])
    original_stage = Table.stage
    monkeypatch.setattr(
        Table, "stage", lambda table, df: original_stage(table, df.limit(1))
    )

    with pytest.raises(ReconciliationError, match="2024-01-02"):
        plans.partition_price_history(spark, data_dir, output_dir)

    assert Warehouse(spark, output_dir).prices.current() is None


def test_duplicate_companies_are_merged_across_tables_after_interruption(
    spark, data_dir, output_dir, monkeypatch
):
    write_rows(
        data_dir,
        COMPANIES,
        [make_company(1, "aaa"), make_company(2, " AAA"), make_company(3, "bbb")],
    )
    newer_bar = make_bar(2, "09:30", 2, volume=20, inserted_at=TRIAL_RUN_TIME)
    write_rows(
        data_dir,
        PRICES,
        [make_bar(1, "09:30", 1), newer_bar, make_bar(3, "2024-01-05", 3)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_publish_failure(patch, COMPANIES)
        plans.merge_twin_companies(spark, data_dir, output_dir)

    plans.merge_twin_companies(spark, data_dir, output_dir)

    def read_output(spec, *columns):
        return sorted(
            collect_tuples(read_table(spark, output_dir, spec), "stock_sk", *columns)
        )

    assert read_output(COMPANIES) == [(1,), (3,)]
    assert read_output(PRICES, "open_price", "volume") == [(1, 2, 20), (3, 3, None)]
    assert read_output(TableSpec("company_key_map"), "surviving_sk") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert set(read_output(TableSpec("reserved_stock_keys"))) == {(2,)}


def test_cashflow_key_repair_preserves_all_columns(spark, odd_dir, output_dir):
    report_df = plans.repair_cashflow_keys(spark, odd_dir, output_dir)

    rows_by_sk = {
        row["cash_flow_sk"]: row
        for row in read_input_table(odd_dir, CASHFLOW).to_pylist()
    }
    expected = [
        rows_by_sk[sk] | {"stock_sk": stock_sk}
        for sk, stock_sk in collect_tuples(report_df, *report_df.columns[:2])
    ]
    actual = collect_dicts(read_table(spark, output_dir, CASHFLOW))
    assert Counter(map(filled, actual)) == Counter(map(filled, expected))
