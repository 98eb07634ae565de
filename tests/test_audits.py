"""Tests for audits and quarantine tables, using hand-computed cases."""

from tests.support import (
    at,
    make_bar,
    make_company,
    make_price_feed_row,
    write_rows,
    collect_dicts,
    collect_tuples,
)
from tickloom import audits, feeds
from tickloom.feeds.prices import LANDED_BAR_KEY, with_bar_key
from tickloom.sources.landing import LONG_PRICES, STATEMENTS, read_feed
from tickloom.sources.tables import TableSpec, read_table
from tickloom.sources.warehouse import COMPANIES, PRICES


def test_reconciliation_counts_every_bar_of_both_feeds(spark, tables_dir):
    totals = (
        audits.reconcile_price_feeds(spark, tables_dir)
        .toPandas()
        .sum(numeric_only=True)
    )
    for unmatched_count, feed_df in (
        (totals.wide_only, feeds.melt_prices(spark, tables_dir)),
        (totals.long_only, read_feed(spark, tables_dir, LONG_PRICES)),
    ):
        distinct_bars = with_bar_key(feed_df).select(*LANDED_BAR_KEY).distinct().count()
        assert totals.agreeing + totals.conflicting + unmatched_count == distinct_bars


def test_split_audit_reports_one_finding_per_split(spark, data_dir):
    closes_and_splits = {
        1: [(100, 0), (50, 2)],
        2: [(100, 0), (100, 1.25)],
        3: [(100, 0), (None, 2), (50, 0)],
        4: [(50, 2), (50, 0), (None, 3)],
        5: [(100, 0), (10, 2)],
        6: [(100, 0), (50, 0), (45, 0)],
        7: [(120, 0), (None, 2), (20, 3)],
    }
    bars = [
        make_bar(
            stock_sk, f"2024-01-0{day} 10:00", close_price=close, stock_splits=split
        )
        for stock_sk, days in closes_and_splits.items()
        for day, (close, split) in enumerate(days, start=1)
    ]
    split_after_last_close = make_bar(8, "11:00", stock_splits=2)
    bars += [
        make_bar(8, "10:00", close_price=100),
        make_bar(8, "2024-01-03", close_price=50),
    ]
    write_rows(data_dir, PRICES, [*bars, split_after_last_close])

    findings_df = audits.split_record_audit(spark, data_dir).selectExpr(
        "stock_sk", "day(price_date)", "recorded_ratio", "implied_ratio", "finding"
    )

    assert sorted(collect_tuples(findings_df)) == [
        (1, 2, 2, 2, "confirmed"),
        (2, 2, 1.25, 1, "mismatch"),
        (3, 2, 2, 2, "confirmed"),
        (4, 1, 2, None, "unchecked"),
        (4, 3, 3, None, "unchecked"),
        (5, 2, 2, 10, "mismatch"),
        (6, 2, None, 2, "unrecorded"),
        (7, 2, 2, 6, "confirmed"),
        (7, 3, 3, 6, "confirmed"),
        (8, 2, 2, 2, "confirmed"),
    ]


def test_rejected_bars_are_quarantined_with_original_values(
    spark, data_dir, output_dir
):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    bar_keys = [("AAA ", "09:30"), (" ", None), ("AAA", None), ("AAA\t", "09:30")]
    rows = [
        make_price_feed_row(seq, *key, 1.5, volume=9.0)
        for seq, key in enumerate(bar_keys)
    ]
    write_rows(data_dir, LONG_PRICES, rows * 2)

    audits.price_load_rejects(spark, data_dir, output_dir)

    quarantine_df = read_table(
        spark, output_dir, TableSpec("quarantine_prices")
    ).orderBy("ingest_seq")
    assert collect_tuples(
        quarantine_df, "ticker", "datetime", "open", "volume", "reason"
    ) == [
        (" ", None, 1.5, 9, "no_ticker"),
        ("AAA", None, 1.5, 9, "no_time"),
        ("AAA\t", at("09:30"), 1.5, 9, "unknown_ticker"),
    ]


def test_rejected_statement_lines_are_quarantined_with_original_values(
    spark, data_dir, output_dir
):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    valid_amounts = [("2024-03-31", 1.0)]
    rejects_by_reason = {
        "no_symbol": ("", "Net Income", valid_amounts),
        "empty": ("AAA", "Net Income", []),
        "unknown_symbol": ("AAA ", "Net Income", valid_amounts),
        "reserved_name": ("AAA", "Inserted At", valid_amounts),
        "bad_date": ("AAA", "Net Income", [*valid_amounts, ("TTM", 2.0)]),
    }
    invalid_lines = [
        (seq, *line) for seq, line in enumerate(rejects_by_reason.values())
    ]
    write_rows(
        data_dir,
        STATEMENTS,
        [*invalid_lines, *invalid_lines, (9, "AAA", "Net Income", valid_amounts)],
    )

    audits.cashflow_load_rejects(spark, data_dir, output_dir)

    quarantined_rows = collect_dicts(
        read_table(spark, output_dir, TableSpec("quarantine_statements"))
    )
    assert len(quarantined_rows) == len(rejects_by_reason)
    assert {
        row["reason"]: tuple(row.values())[1:4] for row in quarantined_rows
    } == rejects_by_reason
