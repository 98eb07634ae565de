"""Brute-force checks for analytics jobs without reference SQL, and edge-case tests for the rest."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from operator import itemgetter
from random import Random

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_bar,
    make_company,
    create_df,
    read_input_table,
    write_rows,
    collect_dicts,
    run_sql,
    get_sample_dir,
    read_stored_bars,
    collect_tuples,
)
from tickloom import analytics, audits
from tickloom.analytics.distributions import compute_daily_stats
from tickloom.analytics.peers import replicate_to_block_pairs
from tickloom.analytics.sectors import get_recent_bars
from tickloom.jobs import get_reference_sql
from tickloom.sources.landing import LONG_PRICES
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import COMPANIES, PRICES, Warehouse


def make_bar_series(key, opens, step=timedelta(seconds=1), start="2024-01-07 22:00"):
    return [make_bar(key, at(start) + i * step, price) for i, price in enumerate(opens)]


def assert_exponential_average(spark, data_dir, span):
    alpha = 2 / (span + 1)
    latest_ema = {}
    expected = {}
    for row in sorted(
        read_input_table(data_dir, PRICES).to_pylist(), key=itemgetter("price_time")
    ):
        key = row["stock_sk"]
        if row["open_price"] is not None:
            price = float(row["open_price"])
            latest_ema[key] = alpha * price + (1 - alpha) * latest_ema.get(key, price)
        expected[key, row["price_time"]] = latest_ema.get(key)

    actual = collect_tuples(analytics.exponential_moving_average(spark, data_dir, span))

    assert len(actual) == len(expected)
    for key, time, _, ema in actual:
        expected_ema = expected[key, time]
        assert ema == (
            None if expected_ema is None else pytest.approx(expected_ema, rel=1e-11)
        )


def test_ema_matches_recurrence(spark, tables_dir):
    assert_exponential_average(spark, tables_dir, span=13)


@pytest.mark.parametrize("span", [2, 13, 5_000])
def test_ema_carries_state_across_blocks_and_days(spark, data_dir, span):
    rng = Random(0)
    dense = [
        rng.choice([None, 999_999_999_999, rng.randrange(1, 99)]) for _ in range(20_000)
    ]
    sparse = [None, None, 5, None, None, None, 9, 1, None, 4]
    bars = (
        make_bar_series(1, dense)
        + make_bar_series(2, sparse, timedelta(days=6))
        + make_bar_series(3, [None])
    )
    write_rows(data_dir, PRICES, bars)
    assert_exponential_average(spark, data_dir, span)


def test_ema_of_constant_price_equals_that_price(spark, data_dir):
    write_rows(data_dir, PRICES, make_bar_series(1, [10.1] * 200, timedelta(hours=1)))
    assert set(
        collect_tuples(analytics.exponential_moving_average(spark, data_dir), "ema")
    ) == {(10.1,)}


def test_crossings_skip_opens_that_are_null_or_equal_to_moving_average(spark, data_dir):
    write_rows(
        data_dir,
        PRICES,
        make_bar_series(1, [10, 20, 15, None, 3, 4, 38], timedelta(hours=9)),
    )
    crossings_df = analytics.moving_average_crossings(spark, data_dir).orderBy(
        "price_time"
    )
    actual = collect_tuples(crossings_df, "open_price", "mvg_avg_1hr", "direction")
    assert actual == [(3, 12, "down"), (38, 15, "up")]


def test_sector_index_adjusts_for_splits_and_dividends(spark, data_dir):
    write_rows(
        data_dir,
        COMPANIES,
        [make_company(key, str(key), sector="tech") for key in (1, 2)],
    )
    bars = [
        make_bar(1, "2024-01-01", close_price=100),
        make_bar(2, "2024-01-01", close_price=10),
    ]
    bars.append(make_bar(1, "2024-01-02", close_price=50, stock_splits=2))
    bars.append(make_bar(2, "2024-01-02", close_price=14, dividends=1))
    write_rows(data_dir, PRICES, [*bars, make_bar(1, "2024-01-05", close_price=25)])
    assert sorted(
        row[2:] for row in collect_tuples(analytics.sector_index(spark, data_dir))
    ) == [
        (1, 0.5, 62.5),
        (2, 1.25, 125),
    ]


def test_get_recent_bars_prunes_older_date_partitions(spark, output_dir):
    prices_table = Warehouse(spark, output_dir).prices
    times = ["2024-01-01", "2024-01-02 22:59", "2024-01-02 23:00", "2024-01-03 01:30"]
    orphan_bar = make_bar(9, "2024-01-04")
    prices_table.write(
        create_df(
            spark, PRICES.schema, [*(make_bar(1, time) for time in times), orphan_bar]
        )
    )

    recent_df = get_recent_bars(
        prices_table, create_df(spark, COMPANIES.schema, [make_company(1, "aaa")]), 3
    )

    assert sorted(collect_tuples(recent_df, "price_time"))[:-1] == [
        (at(time),) for time in times[2:]
    ]
    assert not any("2024-01-01" in path for path in recent_df.inputFiles())


def test_daily_stats_flag_only_days_with_possible_outliers(spark, data_dir):
    daily_opens = [
        [5],
        [5] * 30,
        list(range(30)),
        [5] * 30 + [50],
        [10.1] * 17 + [10.0, 10.2],
    ]
    write_rows(
        data_dir,
        PRICES,
        [
            row
            for key, opens in enumerate(daily_opens)
            for row in make_bar_series(key, opens)
        ],
    )
    stats_df = compute_daily_stats(read_table(spark, data_dir, PRICES))
    assert sorted(collect_tuples(stats_df.filter("is_doubtful"), "stock_sk")) == [
        (3,),
        (4,),
    ]
    assert stats_df.filter("NOT is_doubtful").count() == 3


def test_sigma_clipping_matches_iterative_outlier_removal(spark, tables_dir):
    opens_by_stock_day = defaultdict(list)
    for row in read_input_table(tables_dir, PRICES).to_pylist():
        if row["open_price"] is not None:
            opens_by_stock_day[row["stock_sk"], row["price_time"].date()].append(
                Fraction(row["open_price"])
            )

    def sigma_clip(opens, num_removed=0, iterations=0):
        mean = sum(opens) / len(opens)
        variance = sum((price - mean) ** 2 for price in opens) / max(len(opens) - 1, 1)
        inliers = [price for price in opens if (price - mean) ** 2 <= 9 * variance]
        if inliers == opens:
            return (
                len(inliers),
                num_removed,
                iterations,
                float(mean),
                min(inliers),
                max(inliers),
            )
        return sigma_clip(
            inliers, num_removed + len(opens) - len(inliers), iterations + 1
        )

    actual = sorted(collect_tuples(analytics.clipped_price_stats(spark, tables_dir)))

    assert actual == sorted(
        (*stock_day, *sigma_clip(opens))
        for stock_day, opens in opens_by_stock_day.items()
    )
    assert any(row[3] for row in actual)


def test_sigma_clipping_keeps_boundary_values_and_iterates_to_convergence(
    spark, data_dir
):
    at_threshold = [10.1] * 17 + [10.0, 10.2]
    one_outlier_per_pass = [1] * 20 + [10**power for power in range(2, 12, 2)]
    write_rows(
        data_dir,
        PRICES,
        make_bar_series(1, at_threshold) + make_bar_series(2, one_outlier_per_pass),
    )
    result_df = analytics.clipped_price_stats(spark, data_dir).orderBy("stock_sk")
    assert collect_tuples(result_df, "kept", "removed", "rounds") == [
        (19, 0, 0),
        (20, 5, 5),
    ]


def test_daily_volume_is_null_only_if_final_sum_overflows(spark, data_dir):
    volumes = {1: [2**62, 2**62, -(2**62)], 2: [2**62, 2**62]}
    bars = [
        make_bar(key, f"1{n}:00", volume=v)
        for key in volumes
        for n, v in enumerate(volumes[key])
    ]
    write_rows(data_dir, PRICES, bars)
    totals = dict(
        collect_tuples(analytics.daily_bars(spark, data_dir), "stock_sk", "volume")
    )
    assert totals == {1: 2**62, 2: None}


def test_listings_are_grouped_transitively_by_shared_contacts(spark, tables_dir):
    companies = read_input_table(tables_dir, COMPANIES).to_pylist()
    components = {row["stock_sk"]: row["stock_sk"] for row in companies}
    first_sk_by_contact = {}
    for row in companies:
        for column in ("phone", "website"):
            if contact := (row[column] or "").strip(" ").lower():
                linked_sk = first_sk_by_contact.setdefault(
                    (column, contact), row["stock_sk"]
                )
                min_root, max_root = sorted(
                    [components[linked_sk], components[row["stock_sk"]]]
                )
                components = {
                    key: min_root if root == max_root else root
                    for key, root in components.items()
                }
    sizes = Counter(components.values())

    result_df = analytics.link_related_listings(spark, tables_dir)

    expected = sorted((key, root, sizes[root]) for key, root in components.items())
    assert (
        sorted(collect_tuples(result_df, "stock_sk", "group_sk", "group_size"))
        == expected
    )
    assert max(sizes.values()) > 2


def test_peers_are_independent_of_block_size(spark, tables_dir):
    expected = run_sql(tables_dir, get_reference_sql(analytics.closest_industry_peers))
    assert_same_rows(
        analytics.closest_industry_peers(spark, tables_dir, block_stocks=2), expected
    )
    assert expected.num_rows > 0


def test_stocks_are_not_replicated_to_blocks_without_time_overlap(spark):
    start_hours = {1: 0, 2: 5, 3: 50_000, 4: 50_005}
    rows = [
        (key, "chips", list(range(h, h + 20)), [0.0] * 20)
        for key, h in start_hours.items()
    ]
    schema = (
        "stock_sk bigint, industry string, hours array<bigint>, returns array<double>"
    )
    replicated_df = replicate_to_block_pairs(
        create_df(spark, schema, rows), block_stocks=10
    )
    assert sorted(collect_tuples(replicated_df, "stock_sk")) == [(1,), (2,), (3,), (4,)]


def test_peer_correlation_is_exact_for_near_constant_overlapping_returns(
    spark, data_dir
):
    constant_growth = [3**hour * 2 ** (12 - hour) for hour in range(13)]
    noisy_growth = [
        price + hour % 2 / 100 for hour, price in enumerate(constant_growth)
    ]
    closes = {
        1: constant_growth + [7] * 40,
        2: noisy_growth + [7] * 40,
        3: [10, 11] * 6 + [10],
    }
    write_rows(
        data_dir,
        COMPANIES,
        [make_company(key, str(key), industry="chips") for key in closes],
    )
    bars = [
        row
        for key in closes
        for row in make_bar_series(key, closes[key], timedelta(hours=1))
    ]
    write_rows(
        data_dir, PRICES, [row | {"close_price": row["open_price"]} for row in bars]
    )
    peers_df = analytics.closest_industry_peers(spark, data_dir).filter("stock_sk = 3")
    assert collect_tuples(peers_df) == [(3, 1, 2, 12, pytest.approx(0.64, abs=0.1))]
    expected = run_sql(data_dir, get_reference_sql(analytics.closest_industry_peers))
    assert_same_rows(analytics.closest_industry_peers(spark, data_dir), expected)


def test_stock_with_constant_returns_has_no_peers_and_zero_beta(spark, data_dir):
    constant_growth = [3**hour * 2 ** (12 - hour) / 1_000 for hour in range(13)]
    oscillating = [10 + hour % 3 for hour in range(13)]
    closes = {1: constant_growth, 2: oscillating, 3: oscillating}
    write_rows(
        data_dir,
        COMPANIES,
        [make_company(key, str(key), industry="chips") for key in closes],
    )
    write_rows(
        data_dir,
        PRICES,
        [
            make_bar(key, f"{hour:02}:00", close_price=close)
            for key in closes
            for hour, close in enumerate(closes[key])
        ],
    )
    peers = sorted(collect_tuples(analytics.closest_industry_peers(spark, data_dir)))
    assert peers == [(2, 1, 3, 12, 1.0), (3, 1, 2, 12, 1.0)]
    assert min(collect_tuples(analytics.market_beta(spark, data_dir))) == (
        1,
        12,
        0.0,
        None,
    )


def assert_rank_within(opens, estimate, quantile, rank_error):
    assert opens[0] <= estimate <= opens[-1]
    assert bisect_left(opens, estimate) <= (quantile + rank_error) * len(opens) + 1
    assert bisect_right(opens, estimate) >= (quantile - rank_error) * len(opens) - 1


def get_sorted_opens_by_group(data_dir, key_fn):
    """Return the sorted non-null opens and their distinct date count per ``key_fn(company, day)``."""
    companies = {
        row["stock_sk"]: row
        for row in read_input_table(data_dir, COMPANIES).to_pylist()
    }
    opens, dates = defaultdict(list), defaultdict(set)
    bars = read_stored_bars(data_dir).dropna(subset="open")
    for key, day, price in zip(bars.stock_sk, bars.day.dt.date, bars.open):
        if key in companies:
            group = key_fn(companies[key], day)
            opens[group].append(price)
            dates[group].add(day)
    return {group: (sorted(opens[group]), len(dates[group])) for group in opens}


@pytest.fixture(params=["largest_sample", "odd"])
def sketched_dir(request, odd_dir):
    """Return the input directory for quantile sketch tests.

    Sketches are exact on small inputs, so only the largest sample exposes approximation error.
    """
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.1")


def test_approx_price_bands_are_within_one_percent_rank_error(spark, sketched_dir):
    expected = get_sorted_opens_by_group(
        sketched_dir, lambda company, _: company["stock_symbol"]
    )
    for symbol, count, *bands in collect_tuples(
        analytics.approx_price_bands(spark, sketched_dir)
    ):
        opens, _ = expected.pop(symbol)
        assert count == len(opens)
        for estimate, quantile in zip(bands, (0.05, 0.5, 0.95), strict=True):
            assert_rank_within(opens, estimate, quantile, 0.01)
    assert not expected


def test_weekly_sector_bands_from_sketches_are_within_two_percent_rank_error(
    spark, sketched_dir, output_dir
):
    expected = get_sorted_opens_by_group(
        sketched_dir,
        lambda company, day: (company["sector"], day - timedelta(day.weekday())),
    )
    result_df = analytics.approx_weekly_sector_bands(spark, sketched_dir, output_dir)
    for sector, week, count, num_days, low, high in collect_tuples(result_df):
        opens, expected_num_days = expected.pop((sector, week))
        assert (count, num_days) == (len(opens), expected_num_days)
        assert_rank_within(opens, low, 0.05, 0.02)
        assert_rank_within(opens, high, 0.95, 0.02)
    assert not expected
    assert all("sector_open_sketches" in path for path in result_df.inputFiles())


def test_approx_distinct_counts_are_within_five_percent(spark, tables_dir):
    bars_by_period = defaultdict(list)
    for row in read_input_table(tables_dir, LONG_PRICES).to_pylist():
        symbol = (row["ticker"] or "").strip(" ").upper()
        if symbol and row["datetime"]:
            time = (row["datetime"] + timedelta(seconds=0.5)).replace(microsecond=0)
            for period in (str(row["fetched_at"].date()), "all"):
                bars_by_period[period].append((symbol, time))
    exact = sorted(
        (p, len(bars), len(dict(bars)), len(set(bars)))
        for p, bars in bars_by_period.items()
    )
    estimated = sorted(collect_tuples(audits.approx_feed_distincts(spark, tables_dir)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_heavy_hitters_include_all_frequent_tickers_and_exclude_rare_ones(
    spark, tables_dir
):
    tickers = read_input_table(tables_dir, LONG_PRICES)["ticker"].to_pylist()
    counts = Counter(
        filter(None, ((ticker or "").strip(" ").upper() for ticker in tickers))
    )
    total_rows = counts.total()

    heavy_hitters = collect_dicts(audits.approx_heavy_tickers(spark, tables_dir))

    assert {row["symbol"] for row in heavy_hitters} >= {
        s for s in counts if counts[s] >= 0.01 * total_rows
    }
    for row in heavy_hitters:
        assert row["total_rows"] == total_rows
        assert counts[row["symbol"]] >= 0.005 * total_rows
        assert math.isclose(
            row["estimated_rows"], counts[row["symbol"]], abs_tol=0.005 * total_rows
        )
