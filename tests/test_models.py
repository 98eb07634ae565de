"""Tests for model accuracy on held-out rows and for the absence of target leakage."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import (
    append_parquet_file,
    at,
    make_bar,
    make_company,
    read_input_table,
    write_rows,
    get_sample_dir,
    read_stored_bars,
    collect_tuples,
)
from tickloom import models
from tickloom.sources.warehouse import CASHFLOW, COMPANIES, PRICES

LARGEST_SAMPLE_SCALE = "sf0.1"


def run_job(spark, job, data_dir):
    return job(spark, data_dir).toArrow().to_pandas()


def copy_with_changes(source_dir, target_dir, spec, get_overrides):
    table = read_input_table(source_dir, spec)
    rows = [row | get_overrides(row) for row in table.to_pylist()]
    append_parquet_file(target_dir, spec, pa.Table.from_pylist(rows, table.schema))


def test_open_forecast_beats_previous_hour_baseline(spark):
    result = run_job(
        spark, models.forecast_next_hour_open, get_sample_dir(LARGEST_SAMPLE_SCALE)
    )
    bars = read_stored_bars(get_sample_dir(LARGEST_SAMPLE_SCALE)).query("open > 0")
    means = bars.groupby(["stock_sk", bars.price_time.dt.floor("h")]).open.mean()
    hourly = (
        means.to_frame()
        .assign(previous=means.groupby("stock_sk").shift())
        .reset_index()
    )
    expected = hourly[hourly.price_time >= bars.day.max()].dropna()
    sorted_result = result.sort_values(["stock_sk", "price_hour"])
    np.testing.assert_allclose(sorted_result.avg_open, expected.open)
    np.testing.assert_allclose(sorted_result.previous_avg_open, expected.previous)

    def median_relative_error(forecast):
        return (forecast / result.avg_open - 1).abs().median()

    assert median_relative_error(
        result.predicted_avg_open
    ) < 0.95 * median_relative_error(result.previous_avg_open)


def test_volume_forecast_beats_geometric_mean_baseline(spark):
    result = run_job(
        spark, models.forecast_bar_volume, get_sample_dir(LARGEST_SAMPLE_SCALE)
    )
    bars = read_stored_bars(get_sample_dir(LARGEST_SAMPLE_SCALE)).query("volume > 0")
    train = bars[bars.day < bars.day.max()]
    test = bars[bars.day == bars.day.max()]
    baseline = np.exp(np.log(train.volume).groupby(train.stock_sk).mean())
    sorted_result = result.sort_values(["stock_sk", "price_time"])
    np.testing.assert_allclose(
        sorted_result.baseline_volume, test.stock_sk.map(baseline).dropna()
    )

    def log_rmse(forecast):
        return np.sqrt((np.log(forecast / result.volume) ** 2).mean())

    assert log_rmse(result.predicted_volume) < 0.9 * log_rmse(result.baseline_volume)


@pytest.mark.parametrize(
    "job", [models.forecast_next_hour_open, models.forecast_bar_volume]
)
def test_forecasts_have_no_lookahead_bias(spark, data_dir, job):
    source_dir = get_sample_dir("sf0.001")
    noon = at("2024-03-12 12:00")

    def scale_future_values(row):
        measures = (
            ("open_price", "close_price", "volume") if row["price_time"] >= noon else ()
        )
        return {name: row[name] and row[name] * 3 for name in measures}

    def collect_forecasts(input_dir):
        return {
            row[:2]: row[-1]
            for row in collect_tuples(job(spark, input_dir))
            if row[1] <= noon
        }

    copy_with_changes(source_dir, data_dir, PRICES, scale_future_values)
    before = collect_forecasts(source_dir)
    assert any(time == noon for _, time in before)
    assert collect_forecasts(data_dir) == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize(
    "job", [models.forecast_next_hour_open, models.forecast_bar_volume]
)
def test_forecasts_are_finite_and_positive_on_edge_case_bars(
    spark, odd_dir, data_dir, job
):
    bars = read_input_table(odd_dir, PRICES).to_pylist()
    write_rows(
        data_dir, PRICES, [row for row in bars if row["price_time"] < at("2024-03-11")]
    )
    forecasts = run_job(spark, job, data_dir).iloc[:, -1]
    assert len(forecasts) > 0
    assert (np.isfinite(forecasts) & (forecasts > 0)).all()


def test_open_forecast_falls_back_to_previous_mean_without_training_data(
    spark, data_dir
):
    write_rows(
        data_dir,
        PRICES,
        [make_bar(1, "09:30", 10, close_price=12), make_bar(1, "10:30", 13)],
    )
    assert collect_tuples(models.forecast_next_hour_open(spark, data_dir)) == [
        (1, at("10:00"), 13, 10, 10)
    ]


@pytest.mark.parametrize("tables", ["odd", "sf0.001", LARGEST_SAMPLE_SCALE])
def test_clusters_are_compact_and_stocks_match_nearest_centroid(spark, odd_dir, tables):
    input_dir = odd_dir if tables == "odd" else get_sample_dir(tables)
    result = run_job(spark, models.cluster_stocks, input_dir).sort_values("stock_sk")
    features = pd.DataFrame(
        [
            *np.log(bars[["open", "volume"]]).mean(),
            np.log(len(bars) / bars.day.nunique()),
        ]
        for _, bars in read_stored_bars(input_dir)
        .query("open > 0 and volume > 0")
        .groupby("stock_sk")
    )
    z_scores = result.filter(like="z_")
    np.testing.assert_allclose(
        z_scores, (features - features.mean()) / features.std(ddof=0)
    )

    centroids = z_scores.groupby(result.cluster).mean()
    distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.5 * (z_scores.to_numpy() ** 2).sum()


def test_stocks_with_identical_features_share_one_cluster(spark, data_dir):
    stock_days = [(1, 1), (2, 1), (2, 2), (2, 3)]
    write_rows(
        data_dir,
        PRICES,
        [make_bar(key, f"2024-01-0{day}", 0.1, volume=7) for key, day in stock_days],
    )
    assert {
        row[1:] for row in collect_tuples(models.cluster_stocks(spark, data_dir))
    } == {(0, 0, 0, 0)}


def test_sector_prediction_beats_majority_class_baseline(spark):
    result = run_job(
        spark, models.predict_missing_sector, get_sample_dir(LARGEST_SAMPLE_SCALE)
    )
    labelled = result.dropna(subset="sector").sort_values("stock_sk")
    held_out = labelled[labelled.role == "test"]

    assert list(held_out.stock_sk) == list(labelled.stock_sk[4::5])
    assert set(result.role[result.sector.isna()]) == {"unlabelled"}
    assert set(result.predicted_sector) <= set(
        labelled.sector[labelled.role == "train"]
    )
    baseline_accuracy = held_out.sector.value_counts(normalize=True).max()
    assert (
        held_out.predicted_sector == held_out.sector
    ).mean() > baseline_accuracy + 0.3


def test_held_out_labels_do_not_affect_predictions(spark, tables_dir, data_dir):
    before = run_job(spark, models.predict_missing_sector, tables_dir).set_index(
        "stock_sk"
    )

    def relabel(row):
        return {"sector": "other"} if before.role.get(row["stock_sk"]) == "test" else {}

    copy_with_changes(tables_dir, data_dir, COMPANIES, relabel)
    append_parquet_file(data_dir, CASHFLOW, read_input_table(tables_dir, CASHFLOW))
    after = run_job(spark, models.predict_missing_sector, data_dir).set_index(
        "stock_sk"
    )
    assert after.predicted_sector.to_dict() == before.predicted_sector.to_dict()


@pytest.mark.parametrize("sector", ["energy", None])
def test_sector_prediction_falls_back_to_only_label_or_null(spark, data_dir, sector):
    write_rows(
        data_dir,
        COMPANIES,
        [make_company(1, "aaa", sector=sector), make_company(2, "bbb")],
    )
    write_rows(
        data_dir, CASHFLOW, [(1, 1), (2, 2)], "operating_cash_flow decimal(24,2)"
    )
    predictions = models.predict_missing_sector(spark, data_dir)
    assert collect_tuples(predictions, "predicted_sector") == [(sector,)] * 2


def test_three_factor_model_explains_more_variance_than_hourly_mean(spark, tables_dir):
    result = run_job(spark, models.return_factor_model, tables_dir)
    loadings = result.filter(like="loading_")
    factors = result.filter(like="factor_")

    assert not result.duplicated(["stock_sk", "price_hour"]).any()
    assert (loadings.groupby(result.stock_sk).nunique() == 1).all(axis=None)
    assert (factors.groupby(result.price_hour).nunique() == 1).all(axis=None)
    np.testing.assert_allclose(
        result.fitted_return, (loadings.to_numpy() * factors).sum(axis=1)
    )
    hourly_mean = result.groupby("price_hour").log_return.transform("mean")
    residual_sum_squares = ((result.log_return - result.fitted_return) ** 2).sum()
    assert residual_sum_squares < 0.9 * ((result.log_return - hourly_mean) ** 2).sum()


def test_factor_model_fits_single_stock_exactly(spark, data_dir):
    closes = enumerate([10, 11, 9, 9, 30])
    write_rows(
        data_dir,
        PRICES,
        [make_bar(2**40, f"1{hour}:00", close_price=close) for hour, close in closes],
    )
    result = run_job(spark, models.return_factor_model, data_dir)
    assert len(result) == 4
    np.testing.assert_allclose(result.fitted_return, result.log_return, atol=1e-9)


def test_flags_injected_anomalies_but_not_adjacent_bars_or_stock_splits(
    spark, data_dir
):
    rng, price, bars = Random(0), 100.0, []
    for i in range(200):
        open_price = price / 2 if i == 150 else price
        price = open_price * rng.lognormvariate(0, 0.002)
        low, high = sorted([open_price, price])
        prices = {
            "open": open_price,
            "high": high * 1.001,
            "low": low * 0.999,
            "close": price,
        }
        bars.append(
            make_bar(
                1,
                at("01:00") + timedelta(minutes=5 * i),
                volume=rng.randrange(500, 2_000),
            )
            | {
                f"{name}_price": Decimal(f"{value:.4f}")
                for name, value in prices.items()
            }
        )
    bars[20]["open_price"] *= 10
    bars[40]["high_price"] *= 2
    bars[60]["volume"] += 2**32
    bars[80] |= {
        name: value * 10 for name, value in bars[80].items() if name.endswith("_price")
    }
    bars[100]["low_price"] = -1
    write_rows(data_dir, PRICES, [*bars, make_bar(2, "09:30")])

    result = run_job(spark, models.score_unusual_bars, data_dir)

    result = result.sort_values(["stock_sk", "price_time"], ignore_index=True)
    assert len(result) == 201
    assert result.score.between(0, 1).all()
    flagged = result.reason[result.score > 0.5].to_dict()
    assert flagged == {
        20: "move",
        40: "range",
        60: "volume",
        80: "spike",
        100: "impossible",
    }
