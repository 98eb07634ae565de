"""Find each company's closest industry peers by correlation of hourly returns.

Each correlation uses only the hours common to both stocks, so an index cannot prune candidates
exactly. Instead, each industry is split into blocks of stocks. A task compares two blocks using
matrix multiplication and emits only the top-k peers per stock, so the full set of pairs is never
materialized as rows. Stocks are blocked by the year they last traded in, and are replicated only
to blocks with an overlapping time range.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.analytics.risk import compute_hourly_log_returns
from tickloom.operators.joins import lookup_join
from tickloom.operators.skew import get_shuffle_partitions
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import COMPANIES, PRICES

MIN_COMMON_HOURS = 10

# Bound task memory by limiting the returns per block and the hours per dense chunk.
_RETURNS_PER_BLOCK = 2_000_000
_HOURS_PER_CHUNK = 2_048
_PAIR_BATCH_SIZE = 1_024
_TIME_BUCKET_HOURS = 365 * 24
# Below this fraction of the sum of squares, a one-pass variance is dominated by rounding error.
_LOW_VARIANCE_THRESHOLD = 1e-6


def closest_industry_peers(
    spark: SparkSession, data_dir: str, top: int = 3, block_stocks: int = 1_024
) -> DataFrame:
    """Return each company's ``top`` industry peers, ranked by correlation of hourly returns.

    A pair needs at least ten common hours, over which neither stock's returns are constant.
    Correlations are rounded to six decimal places, and ties are broken by the smaller key.
    """
    industries = (
        read_table(spark, data_dir, COMPANIES).select("stock_sk", "industry").dropna()
    )
    series = materialize(
        compute_hourly_log_returns(read_table(spark, data_dir, PRICES))
        .groupBy("stock_sk")
        .agg(
            F.collect_list(F.struct("hour", "log_return")).alias("points")
        )  # One per clock hour.
        .where(F.size("points") >= MIN_COMMON_HOURS)
        .selectExpr("stock_sk", "points.hour AS hours", "points.log_return AS returns")
        .join(industries, "stock_sk")
    )
    pair_key = ["industry", "first_block", "second_block"]
    # Block pairs are small but compute-heavy, so keep AQE from coalescing their partitions.
    block_pairs = replicate_to_block_pairs(series, block_stocks).repartition(
        get_shuffle_partitions(spark), *pair_key
    )
    candidates = block_pairs.groupBy(pair_key).applyInPandas(
        lambda key, stocks: _top_peers_in_block_pair(stocks, *key[1:], top),
        "stock_sk bigint, peer_sk bigint, hours bigint, correlation double",
    )
    rank_window = Window.partitionBy("stock_sk").orderBy(
        F.desc("correlation"), "peer_sk"
    )
    return (
        candidates.withColumn("peer_rank", F.row_number().over(rank_window))
        .where(F.col("peer_rank") <= top)
        .select(
            "stock_sk",
            F.col("peer_rank").cast("bigint"),
            "peer_sk",
            "hours",
            "correlation",
        )
    )


def replicate_to_block_pairs(series: DataFrame, block_stocks: int) -> DataFrame:
    """Replicate each stock's returns to every block in its industry with overlapping hours."""
    time_bucket = F.floor(F.array_max("hours") / _TIME_BUCKET_HOURS)
    num_blocks = F.greatest(
        F.count("*") / block_stocks, F.sum(F.size("hours")) / _RETURNS_PER_BLOCK
    )
    series = series.withColumn("era", time_bucket)
    block_counts = series.groupBy("industry", "era").agg(
        F.ceil(num_blocks).alias("blocks")
    )
    blocked = lookup_join(
        series, block_counts, ["industry", "era"], ["stock_sk"]
    ).withColumn("block", F.shiftleft("era", 32) + F.pmod(F.hash("stock_sk"), "blocks"))
    block_ranges = blocked.groupBy("industry", F.col("block").alias("other_block")).agg(
        F.min(F.array_min("hours")).alias("start"),
        F.max(F.array_max("hours")).alias("end"),
    )
    overlap = (
        F.least(F.array_max("hours"), "end")
        - F.greatest(F.array_min("hours"), "start")
        + 1
    )
    return (
        lookup_join(blocked, materialize(block_ranges), ["industry"], ["stock_sk"])
        .where(overlap >= MIN_COMMON_HOURS)
        .withColumn("first_block", F.least("block", "other_block"))
        .withColumn("second_block", F.greatest("block", "other_block"))
        .select(
            "industry",
            "first_block",
            "second_block",
            "block",
            "stock_sk",
            "hours",
            "returns",
        )
    )


def _top_peers_in_block_pair(
    stocks: pd.DataFrame, left_block: int, right_block: int, top: int
) -> pd.DataFrame:
    """For each stock in a block pair, return its ``top`` peers from the other block."""
    stocks = stocks.sort_values("stock_sk")
    left = stocks[stocks["block"] == left_block]
    right = stocks[stocks["block"] == right_block]
    left_keys = left["stock_sk"].to_numpy()
    right_keys = right["stock_sk"].to_numpy()
    hours, scores = _compute_correlations(left, right)
    if left_block == right_block:
        np.fill_diagonal(scores, -np.inf)
        return _top_k_per_row(left_keys, right_keys, hours, scores, top)
    left_peers = _top_k_per_row(left_keys, right_keys, hours, scores, top)
    return pd.concat(
        [left_peers, _top_k_per_row(right_keys, left_keys, hours.T, scores.T, top)]
    )


def _compute_correlations(
    left: pd.DataFrame, right: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of common hour counts and rounded correlations (-inf for non-candidates)."""
    count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = np.zeros((6, len(left), len(right)))
    for (x, has_x), (y, has_y) in _iter_dense_chunks(left, right):
        count += has_x @ has_y.T
        sum_x += x @ has_y.T
        sum_y += has_x @ y.T
        sum_xx += (x * x) @ has_y.T
        sum_yy += has_x @ (y * y).T
        sum_xy += x @ y.T

    is_candidate = (count >= MIN_COMMON_HOURS) & (sum_xx > 0) & (sum_yy > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / count
        sq_dev_y = sum_yy - sum_y**2 / count
        scores = (sum_xy - sum_x * sum_y / count) / np.sqrt(sq_dev_x * sq_dev_y)
        is_unstable = (
            np.minimum(sq_dev_x / sum_xx, sq_dev_y / sum_yy) < _LOW_VARIANCE_THRESHOLD
        )
    if (unstable_pairs := np.nonzero(is_candidate & is_unstable))[0].size:
        scores[unstable_pairs] = _compute_stable_correlations(
            left, right, *unstable_pairs
        )
    return count, np.where(is_candidate, scores.round(6) + 0.0, -np.inf)


def _iter_dense_chunks(
    left: pd.DataFrame, right: pd.DataFrame
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield both blocks as dense matrices, one chunk of their common hours at a time."""
    left_points = _flatten_returns(left)
    right_points = _flatten_returns(right)
    common_hours = np.intersect1d(left_points[1], right_points[1])
    for start in range(0, len(common_hours), _HOURS_PER_CHUNK):
        chunk = common_hours[start : start + _HOURS_PER_CHUNK]
        yield _to_dense_matrices(left_points, len(left), chunk), _to_dense_matrices(
            right_points, len(right), chunk
        )


def _flatten_returns(stocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the return series into three parallel arrays: row index, hour and value.

    Each series is centered on its median, which keeps sums accurate without changing correlations.
    """
    rows = np.repeat(np.arange(len(stocks)), [len(hours) for hours in stocks["hours"]])
    centered = (returns - np.median(returns) for returns in stocks["returns"])
    return rows, np.concatenate([[], *stocks["hours"]]), np.concatenate([[], *centered])


def _to_dense_matrices(
    points: tuple, num_stocks: int, chunk_hours: np.ndarray
) -> np.ndarray:
    """Build two stock-by-hour matrices: the returns, and a mask of ones where a return exists."""
    rows, hours, returns = points
    columns = np.minimum(np.searchsorted(chunk_hours, hours), len(chunk_hours) - 1)
    in_chunk = chunk_hours[columns] == hours
    dense = np.zeros((2, num_stocks, len(chunk_hours)))
    dense[0, rows[in_chunk], columns[in_chunk]] = returns[in_chunk]
    dense[1, rows[in_chunk], columns[in_chunk]] = 1
    return dense


def _compute_stable_correlations(
    left: pd.DataFrame, right: pd.DataFrame, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute numerically stable correlations for pairs with low variance over their common hours.

    Each pair is shifted by its returns at its first common hour, so constant returns become
    exactly zero.
    """
    shifts, sums, sum_squares = np.zeros((3, 2, len(rows)))
    count, sum_xy = np.zeros((2, len(rows)))
    for (x, has_x), (y, has_y) in _iter_dense_chunks(left, right):
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            common_mask = has_x[rows[batch]] * has_y[columns[batch]]
            pair_returns = np.stack([x[rows[batch]], y[columns[batch]]])
            first_returns = pair_returns[
                :, np.arange(len(common_mask)), common_mask.argmax(axis=1)
            ]
            shifts[:, batch] = np.where(
                count[batch] > 0, shifts[:, batch], first_returns
            )
            pair_returns = (pair_returns - shifts[:, batch, None]) * common_mask
            count[batch] += common_mask.sum(axis=1)
            sums[:, batch] += pair_returns.sum(axis=2)
            sum_squares[:, batch] += (pair_returns * pair_returns).sum(axis=2)
            sum_xy[batch] += pair_returns.prod(axis=0).sum(axis=1)
    var_products = (sum_squares - sums**2 / count).prod(axis=0)
    covariances = sum_xy - sums.prod(axis=0) / count
    return np.divide(
        covariances,
        np.sqrt(var_products),
        np.full(len(rows), -np.inf),
        where=var_products > 0,
    )


def _top_k_per_row(
    keys: np.ndarray,
    peer_keys: np.ndarray,
    hours: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pd.DataFrame:
    """Return each row's top ``k`` scores. Peers are sorted by key, so ties favor the smallest."""
    remaining = scores.copy()
    is_top_k = np.zeros(scores.shape, dtype=bool)
    for _ in range(min(k, len(peer_keys))):
        max_indices = np.arange(len(keys)), remaining.argmax(axis=1)
        is_top_k[max_indices], remaining[max_indices] = True, -np.inf
    rows, columns = np.nonzero(is_top_k & np.isfinite(scores))
    return pd.DataFrame(
        {
            "stock_sk": keys[rows],
            "peer_sk": peer_keys[columns],
            "hours": hours[rows, columns].astype("int64"),
            "correlation": scores[rows, columns],
        }
    )
