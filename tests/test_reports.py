"""Tests for the standard reports: hand-computed results, sort order and snapshot usage."""

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_bar,
    make_company,
    make_price_feed_row,
    create_df,
    get_physical_plan,
    write_rows,
    get_sample_dir,
    collect_tuples,
)
from tickloom import plans, reports
from tickloom.plans.prices import load_bars
from tickloom.reports.latest_hour import read_recent_stats
from tickloom.reports.statistics import HOURLY_STATS, refresh_since, refresh_stats
from tickloom.sources.landing import LONG_PRICES, PROFILES
from tickloom.sources.tables import TableSpec, read_table
from tickloom.sources.warehouse import COMPANIES, PRICES, TRIAL_RUN_TIME, Warehouse

OPENS = {
    1: {"09:30": 10, "09:35": 20, "09:40": 30, "09:45": 40, "09:50": None}
    | {"12:00": 40, "12:05": 60},
    2: {"10:00": 50, "12:00": 20},
    3: {"10:00": 5, "10:05": 15},
    9: {"13:00": 999},  # No company has this key, so the latest hour is 12:00.
}


@pytest.fixture
def market(data_dir):
    write_rows(
        data_dir,
        COMPANIES,
        [make_company(key, letter * 3) for key, letter in enumerate("abcd", 1)],
    )
    write_rows(
        data_dir,
        PRICES,
        [make_bar(key, *entry) for key in OPENS for entry in OPENS[key].items()],
    )
    return data_dir


def test_hourly_returns_compare_with_latest_hour_and_sort_nulls_first(spark, market):
    *ordered, tied, other_tied = collect_tuples(
        reports.hourly_return_report(spark, market)
    )
    assert ordered + sorted([tied, other_tied]) == [
        ("aaa", None, "2024-01-02 09:00", 25, 11.5, 38.5, 50, -50),
        ("ccc", None, "2024-01-02 10:00", 10, 5.5, 14.5, None, None),
        ("bbb", None, "2024-01-02 10:00", 50, 50, 50, 20, 150),
        ("aaa", None, "2024-01-02 12:00", 50, 41, 59, 50, 0),
        ("bbb", None, "2024-01-02 12:00", 20, 20, 20, 20, 0),
    ]


def test_top_performers_rank_across_last_three_hours_and_sort_by_rank(
    spark, market, either_size
):
    write_rows(market, PRICES, [make_bar(4, "11:00", None)])
    assert collect_tuples(reports.top_performers_report(spark, market)) == [
        ("ddd", None, "2024-01-02 11:00", None, None, 1, 5),
        ("aaa", None, "2024-01-02 12:00", 50, 41, 2, 3),
        ("bbb", None, "2024-01-02 10:00", 50, 50, 2, 4),
        ("bbb", None, "2024-01-02 12:00", 20, 20, 4, 2),
        ("ccc", None, "2024-01-02 10:00", 10, 5.5, 5, 1),
    ]


def test_ranks_distinguish_prices_beyond_double_precision(spark, market, either_size):
    last_digits = {1: 9, 2: 8, 3: 9}
    write_rows(
        market,
        PRICES,
        [
            make_bar(key, "20:00", f"999999999999.99999{last_digits[key]}")
            for key in last_digits
        ],
    )
    ranking = reports.top_performers_report(spark, market)
    ranks = collect_tuples(
        ranking, "stock_symbol", "rank_highest_avg", "rank_lowest_p5"
    )
    assert sorted(ranks) == [("aaa", 1, 2), ("bbb", 3, 1), ("ccc", 1, 2)]


def test_moving_averages_skip_null_opens(spark, market):
    averages = [
        row[-1] for row in collect_tuples(reports.moving_average_report(spark, market))
    ]
    assert averages == [10, 15, 20, 25, 25, 28, 200 / 6, 50, 35, 5, 10]


def test_moving_average_report_reuses_window_shuffle_for_sorting(spark, either_size):
    report = reports.moving_average_report(spark, get_sample_dir("sf0.01"))
    assert get_physical_plan(report).count("rangepartitioning") == 1
    assert "close_price" not in get_physical_plan(report)
    keys = collect_tuples(report, "stock_symbol", "price_time")
    assert keys == sorted(keys)


def test_statistics_exclude_new_bars_until_refreshed(spark, market, output_dir):
    warehouse = Warehouse(spark, output_dir, market)
    warehouse.companies.write(warehouse.companies.read())
    stats = refresh_stats(warehouse)
    new_hours = ["2024-02-29 23:00", "2024-03-01 01:00"]
    feed_df = create_df(
        spark,
        LONG_PRICES.schema,
        [make_price_feed_row(1, "DDD", hour, 1.0) for hour in new_hours],
    )

    load_bars(warehouse, [feed_df], TRIAL_RUN_TIME)

    def collect_ranked_hours():
        ranking = reports.top_performers_report(spark, output_dir)
        return {hour for (hour,) in collect_tuples(ranking, "price_hour")}

    assert reports.moving_average_report(spark, output_dir).count() == 13
    assert collect_ranked_hours() == {"2024-01-02 10:00", "2024-01-02 12:00"}

    refresh_since(warehouse, TRIAL_RUN_TIME)

    assert collect_ranked_hours() == set(new_hours)
    assert "snapshot-00000001/price_month=2024-01-01" in stats.current().paths
    assert not any(
        "2024-01-01" in path for path in read_recent_stats(stats).inputFiles()
    )
    assert_same_rows(stats.read(), refresh_stats(warehouse).read().toArrow())


def test_reports_do_not_modify_snapshot_in_output_dir(spark, market, output_dir):
    report_jobs = (reports.hourly_return_report, reports.top_performers_report)
    expected = [report(spark, market).toArrow() for report in report_jobs]
    reports.hourly_price_stats(spark, market, output_dir)
    stats = Warehouse(spark, output_dir).table(HOURLY_STATS)
    snapshot = stats.current()
    write_rows(market, LONG_PRICES, [make_price_feed_row(1, "AAA", "15:00", 7.0)])
    plans.upsert_prices(spark, market, output_dir)

    for report, expected_rows in zip(report_jobs, expected):
        assert_same_rows(report(spark, market, output_dir), expected_rows)
    assert stats.current() == snapshot


def test_scheduled_run_writes_all_tables(spark, market, output_dir):
    write_rows(market, PROFILES, [(1, "NEW", {"shortName": "New Co"})])
    write_rows(
        market,
        LONG_PRICES,
        [
            make_price_feed_row(1, "NEW", "14:00", 4.0),
            make_price_feed_row(2, "NEW", "14:05", 6.0),
        ],
    )

    result = reports.load_refresh_report(spark, market, output_dir)

    def read_output(table_name, *columns):
        return sorted(
            collect_tuples(
                read_table(spark, output_dir, TableSpec(table_name)), *columns
            )
        )

    assert read_output(COMPANIES.name, "stock_sk", "company_name")[-1] == (5, "new co")
    assert read_output(PRICES.name, "stock_sk", "price_time", "open_price")[-3:] == [
        (5, at("14:00"), 4),
        (5, at("14:05"), 6),
        (9, at("13:00"), 999),
    ]
    assert read_output(HOURLY_STATS.name, "stock_symbol", "avg_open")[-1] == ("new", 5)
    assert len(read_output("report_moving_average", "stock_symbol")) == 13
    assert len(read_output("report_hourly_return", "stock_symbol")) == 6
    expected_ranks = [("aaa", 1), ("bbb", 2), ("new", 3)]
    assert (
        read_output("report_top_performers", "stock_symbol", "rank_highest_avg")
        == expected_ranks
    )
    assert collect_tuples(result.dropna(), "stock_symbol", "hourly_return") == [
        ("new", 0)
    ]


def test_incremental_refresh_recomputes_only_hours_with_new_bars(
    spark, market, output_dir
):
    late_bars = [make_bar(2, "10:30", 70), make_bar(3, "11:00", 8)]
    write_rows(
        market, PRICES, [row | {"inserted_at": TRIAL_RUN_TIME} for row in late_bars]
    )

    result = reports.refresh_stats_incrementally(spark, market, output_dir)

    assert sorted(collect_tuples(result, "stock_symbol", "avg_open", "action")) == [
        ("aaa", 25, "keep"),
        ("aaa", 50, "keep"),
        ("bbb", 20, "keep"),
        ("bbb", 60, "update"),
        ("ccc", 8, "insert"),
        ("ccc", 10, "keep"),
    ]
    initial_path, recomputed_path = (
        f"{output_dir}/{HOURLY_STATS.name}/snapshot-0000000{n}" for n in (1, 2)
    )
    assert spark.read.parquet(initial_path).count() == 5
    assert sorted(collect_tuples(spark.read.parquet(recomputed_path), "avg_open")) == [
        (8,),
        (60,),
    ]
