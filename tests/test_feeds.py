"""Tests for reading, cleaning and reshaping landed data."""

import math
from datetime import date, timezone

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    append_parquet_file,
    create_arrow_table,
    at,
    make_price_feed_row,
    create_df,
    get_physical_plan,
    write_rows,
    collect_dicts,
    settings,
    collect_tuples,
)
from tickloom import feeds
from tickloom.operators import cleaning
from tickloom.operators.reshape import collect_pivot_labels, melt_wide
from tickloom.sources.landing import (
    LONG_PRICES,
    RESPONSES,
    STATEMENTS,
    WATCHLIST,
    WIDE_PRICES,
    ZONE_SETTING,
    read_feed,
)
from tickloom.sources.tables import TableSpec, read_table


def test_feed_missing_schema_column_is_rejected(spark, data_dir):
    append_parquet_file(
        data_dir,
        LONG_PRICES,
        create_arrow_table(LONG_PRICES.schema, []).drop_columns("volume"),
    )
    with pytest.raises(ValueError, match="volume"):
        feeds.source_price_bars(spark, data_dir)


def test_source_price_bars_filters_by_date(spark, data_dir):
    write_rows(data_dir, WATCHLIST, [("aaa",)])
    rows = [
        make_price_feed_row(1, "AAA", "23:59:59.700"),
        make_price_feed_row(2, "AAA", "2024-01-03"),
    ]
    write_rows(data_dir, LONG_PRICES, rows)
    filtered_df = feeds.source_price_bars(spark, data_dir, date(2024, 1, 2))
    assert collect_tuples(filtered_df, "ingest_seq") == [(1,)]


def test_wide_feed_without_ticker_columns_is_rejected(spark, data_dir):
    write_rows(data_dir, WIDE_PRICES, [(1, at("09:30"), 1.0)], "open double")
    with pytest.raises(ValueError, match="<metric>__<ticker>"):
        feeds.melt_prices(spark, data_dir)


def test_melt_prices_merges_schemas_of_files_with_different_tickers(spark, data_dir):
    write_rows(data_dir, WIDE_PRICES, [(1, at("09:30"), 1.0)], "open__aaa double")
    write_rows(
        data_dir, WIDE_PRICES, [(2, at("09:30"), 2.0)], "`Stock Splits__XY.B` double"
    )
    melted_rows = collect_tuples(
        feeds.melt_prices(spark, data_dir), "ticker", "open", "stock_splits"
    )
    assert sorted(melted_rows) == [("XY.B", None, 2.0), ("aaa", 1.0, None)]


def test_melt_wide_optionally_keeps_empty_bars(spark):
    wide_df = create_df(
        spark, "id int, open__a double, close__a double", [(1, math.nan, None)]
    )
    assert collect_tuples(melt_wide(wide_df, ["id"], ["open", "close"])) == []
    assert collect_tuples(melt_wide(wide_df, ["id"], drop_empty=False)) == [
        (1, "a", None, None)
    ]


def test_melt_wide_includes_undeclared_metrics(spark):
    wide_df = create_df(
        spark, "id int, open__a double, `Cap. Gains__b` double", [(1, 2.0, 3.0)]
    )
    assert collect_dicts(melt_wide(wide_df, ["id"], ["volume"])) == [
        {"id": 1, "ticker": "a", "cap._gains": None, "open": 2.0, "volume": None},
        {"id": 1, "ticker": "b", "cap._gains": 3.0, "open": None, "volume": None},
    ]


def test_tz_aware_timestamps_are_converted_to_configured_time_zone(spark, data_dir):
    utc_timestamps = [
        at(time).replace(tzinfo=timezone.utc) for time in ("14:30", "2024-01-03 01:00")
    ]
    schema = LONG_PRICES.schema.replace("datetime timestamp_ntz", "datetime timestamp")
    rows = [
        make_price_feed_row(seq, "AAA", None, datetime=time)
        for seq, time in enumerate(utc_timestamps)
    ]
    append_parquet_file(data_dir, LONG_PRICES, create_arrow_table(schema, rows))
    write_rows(data_dir, WATCHLIST, [("aaa",)])

    def read_timestamps(**options):
        return sorted(
            collect_tuples(
                feeds.source_price_bars(spark, data_dir, **options), "datetime"
            )
        )

    assert read_timestamps() == [(at("2024-01-03 01:00"),)]
    assert read_timestamps(zone="America/New_York") == [(at("09:30"),), (at("20:00"),)]
    with settings(spark, {ZONE_SETTING: "Asia/Tokyo"}):
        assert read_timestamps() == [(at("2024-01-03 10:00"),)]


def test_single_day_read_pushes_down_filter_and_prunes_partitions(spark, data_dir):
    rows = [
        make_price_feed_row(seq, "AAA", time)
        for seq, time in enumerate([None, "09:30", "2024-01-03"])
    ]
    feed_df = create_df(spark, LONG_PRICES.schema, rows).selectExpr(
        "*", "date(datetime) AS bar_date"
    )
    feed_df.write.parquet(LONG_PRICES.path(data_dir), partitionBy="bar_date")
    write_rows(data_dir, WATCHLIST, [("aaa",)])

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        latest_df = feeds.source_price_bars(spark, data_dir)
        assert "GreaterThanOrEqual(datetime,2024-01-03" in get_physical_plan(latest_df)
    assert collect_tuples(latest_df, "ingest_seq") == [(2,)]
    assert not any("2024-01-02" in path for path in latest_df.inputFiles())
    assert (
        collect_tuples(feeds.source_price_bars(spark, data_dir, date(2024, 1, 9))) == []
    )
    assert read_feed(spark, data_dir, LONG_PRICES).count() == 3


@pytest.mark.parametrize(
    ("feed", "column"),
    [(LONG_PRICES, name) for name in ("ingest_seq", "datetime", "ticker", "open")]
    + [(STATEMENTS, "amounts")],
)
def test_appended_file_missing_schema_column_is_rejected(spark, data_dir, feed, column):
    write_rows(data_dir, feed, [{}])
    assert collect_dicts(read_feed(spark, data_dir, feed))[0][column] is None
    assert not any(field.metadata for field in read_feed(spark, data_dir, feed).schema)

    append_parquet_file(
        data_dir, feed, create_arrow_table(feed.schema, [{}]).drop_columns(column)
    )
    with pytest.raises(
        PySparkException, match=f"part-1.parquet lacks the column {column}"
    ):
        read_feed(spark, data_dir, feed).count()


def test_collect_pivot_labels_fails_above_pivot_max_values(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(ValueError):
        collect_pivot_labels(spark.range(4), "id")


def test_malformed_profile_responses_are_quarantined_with_raw_body(
    spark, data_dir, output_dir
):
    # The malformed response bodies are synthetic.
    valid_body = '{"info": {"zip": "01234", "city": "\\u00d8slo"}, "extra": [1], "stock_symbol": "A"}'
    invalid_bodies = [
        valid_body[:-1],
        valid_body + valid_body,
        '{"stock_symbol": 5}',
        '{"stock_symbol": "A", "info": ""}',
        None,
    ]
    write_rows(
        data_dir,
        RESPONSES,
        [
            (seq, "profiles", body)
            for seq, body in enumerate([valid_body, *invalid_bodies])
        ],
    )
    write_rows(data_dir, WATCHLIST, [("a",)])

    (profile,) = collect_dicts(
        feeds.source_company_profiles(spark, data_dir, output_dir)
    )

    assert (profile["ingest_seq"], profile["zip"], profile["city"]) == (
        0,
        "01234",
        "Øslo",
    )
    quarantine_df = read_table(
        spark, output_dir, TableSpec("quarantine_profile_responses")
    )
    assert [
        body for _, _, body in sorted(collect_tuples(quarantine_df))
    ] == invalid_bodies


def test_malformed_statement_responses_are_quarantined_with_raw_body(
    spark, data_dir, output_dir
):
    # The malformed response bodies are synthetic.
    valid_body = '{"stock_symbol": "A", "line_item": "Net Income", "amounts": {"2024-03-31": 1.5}}'
    invalid_bodies = [
        valid_body.replace("1.5", '"1.5"'),
        valid_body.replace("Net Income", ""),
        "<html>",
    ]
    write_rows(
        data_dir,
        RESPONSES,
        [
            (seq, "statements", body)
            for seq, body in enumerate([valid_body, *invalid_bodies])
        ],
    )
    write_rows(data_dir, WATCHLIST, [("a",)])

    statement_rows = collect_tuples(
        feeds.source_cashflow_statements(spark, data_dir, output_dir)
    )

    assert statement_rows == [(0, "A", "Net Income", date(2024, 3, 31), 1.5)]
    quarantine_df = read_table(
        spark, output_dir, TableSpec("quarantine_statement_responses")
    )
    assert [
        body for _, _, body in sorted(collect_tuples(quarantine_df))
    ] == invalid_bodies


def test_normalize_columns_renames_columns_and_rejects_collisions(spark):
    df = create_df(spark, "`Stock Splits` int, `A.b` int", [])
    assert cleaning.normalize_columns(df).columns == ["stock_splits", "a.b"]
    assert cleaning.normalize_columns(df, upper_case=True).columns == [
        "STOCK_SPLITS",
        "A.B",
    ]
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_columns(create_df(spark, "`a b` int, A_B int", []))


def test_values_are_cleaned_by_data_type(spark):
    rows = [(math.nan, " Ab", "Z"), (1.0, "", "")]
    df = create_df(spark, "x double, name string, code string", rows)
    cleaned_df = cleaning.lowercase_strings(cleaning.nan_to_null(df), exclude=["code"])
    assert collect_tuples(cleaned_df) == [(None, " ab", "Z"), (1.0, None, "")]


def test_coerce_datetimes_parses_strings_and_fails_on_invalid_input(spark):
    def parse_dates(*date_strings):
        df = create_df(
            spark, "FISCAL_DATE string", [(value,) for value in date_strings]
        )
        return collect_tuples(
            cleaning.coerce_datetimes(df, ["fiscal_date"], ["dd.MM.yyyy HH:mm"])
        )

    assert parse_dates("2024-03-31", "10.03.2024 02:30", None) == [
        (at("2024-03-31"),),
        (at("2024-03-10 02:30"),),
        (None,),
    ]
    with pytest.raises(PySparkException, match="soon"):
        parse_dates("soon")
