"""Tests that streaming results are unaffected by batch boundaries, replays and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import row_by_row
from tests.support import (
    INPUT_TABLES,
    append_parquet_file,
    at,
    make_company,
    make_price_feed_row,
    read_input_table,
    write_rows,
    collect_dicts,
    settings,
    collect_tuples,
)
from tickloom import streaming
from tickloom.sources.landing import LONG_PRICES, PROFILES, STATEMENTS
from tickloom.sources.tables import TableSpec, read_table
from tickloom.sources.warehouse import COMPANIES, PRICES
from tickloom.streaming import runner

FEEDS = {"stream_upsert_company": PROFILES, "stream_upsert_cashflow": STATEMENTS}


@pytest.fixture
def run_interrupted(spark, odd_dir, data_dir, output_dir, monkeypatch):
    """Return a function that streams the unordered edge-case feed in two halves.

    The second batch fails once after it has been merged, so the restart replays it.
    """

    def run(name):
        job = getattr(streaming, name)
        feed = FEEDS.get(name, LONG_PRICES)
        for table in set(INPUT_TABLES) - {feed}:
            append_parquet_file(data_dir, table, read_input_table(odd_dir, table))
        rows = read_input_table(odd_dir, feed)
        append_parquet_file(data_dir, feed, rows.slice(0, len(rows) // 2))
        partial_df = job(spark, data_dir, output_dir)

        def run_failing_stream(
            stream, landing_dir, landed_feed, warehouse, merge_batch, every
        ):
            def merge_and_fail(*args):
                merge_batch(*args)
                raise InterruptedError

            runner.run_stream(
                stream, landing_dir, landed_feed, warehouse, merge_and_fail, every
            )

        append_parquet_file(data_dir, feed, rows.slice(len(rows) // 2))
        with monkeypatch.context() as patch:
            patch.setattr(f"{job.__module__}.run_stream", run_failing_stream)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(spark, data_dir, output_dir)
        return partial_df, job(spark, data_dir, output_dir)

    return run


def test_company_stream_preserves_surrogate_keys_and_keeps_latest_profile(
    run_interrupted, odd_dir
):
    partial_df, final_df = run_interrupted("stream_upsert_company")

    symbols_by_key = dict(collect_tuples(final_df, "stock_sk", "stock_symbol"))
    assert (
        dict(collect_tuples(partial_df, "stock_sk", "stock_symbol")).items()
        <= symbols_by_key.items()
    )
    expected = row_by_row.merge_profiles(
        odd_dir, read_input_table(odd_dir, COMPANIES).to_pylist(), None
    )
    assert sorted(symbols_by_key.values()) == sorted(expected)
    for row in collect_dicts(final_df):
        assert row.items() <= (row | expected[row["stock_symbol"]]).items()


def test_late_bar_merges_two_sessions_across_midnight(spark, data_dir, output_dir):
    def collect_sessions():
        return sorted(
            collect_tuples(
                streaming.stream_activity_sessions(spark, data_dir, output_dir)
            )
        )

    first, last = "23:30", "2024-01-03 00:30"
    write_rows(
        data_dir,
        LONG_PRICES,
        [make_price_feed_row(1, "a", first), make_price_feed_row(2, "A ", last)],
    )
    assert collect_sessions() == [
        ("A", at(first), at(first), 1),
        ("A", at(last), at(last), 1),
    ]

    write_rows(data_dir, LONG_PRICES, [make_price_feed_row(3, "a", "23:59:59.500")])
    assert collect_sessions() == [("A", at(first), at(last), 3)]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_upsert_prices", [PRICES.name]),
        ("stream_hourly_stats", ["live_opens", "live_hourly_stats"]),
        ("stream_moving_average", ["live_window_opens", "live_moving_averages"]),
        ("stream_upsert_cashflow", ["live_cashflow_cells"]),
        ("stream_activity_sessions", ["live_activity"]),
    ],
)
def test_single_correction_rewrites_one_file_per_table(
    spark, data_dir, output_dir, name, tables
):
    def ingest_and_list_files(keys, seq):
        write_rows(
            data_dir,
            LONG_PRICES,
            [make_price_feed_row(seq + key, str(key), "09:30", 1.0) for key in keys],
        )
        write_rows(
            data_dir,
            STATEMENTS,
            [(seq + k, str(k), "Cash", {"2024-03-31": 1.0}) for k in keys],
        )
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
            getattr(streaming, name)(spark, data_dir, output_dir)
        return [
            set(read_table(spark, output_dir, TableSpec(t)).inputFiles())
            for t in tables
        ]

    write_rows(data_dir, COMPANIES, [make_company(key, str(key)) for key in range(12)])
    write_rows(data_dir, PRICES, [])
    for before, after in zip(
        ingest_and_list_files(range(12), 0), ingest_and_list_files([5], 100)
    ):
        assert len(before) >= 6
        assert len(before - after) == 1
