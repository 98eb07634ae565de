"""Pivoting and unpivoting between the provider's wide format and long format."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import as_column, constant_array, quoted
from tickloom.functions.numbers import finite_or_null

WIDE_SEPARATOR = "__"


def parse_wide_columns(columns: Sequence[str]) -> dict[str, dict[str, str]]:
    """Parse wide column names into a ``{ticker: {metric: column}}`` mapping.

    Metric names are case-insensitive and may contain spaces, as in ``Stock Splits__BRK.B``.

    Raises:
        ValueError: If no column is named ``<metric>__<ticker>``, or two columns map to the same
            metric and ticker.
    """
    columns_by_ticker: dict[str, dict[str, str]] = {}
    for column in columns:
        label, _, ticker = column.partition(WIDE_SEPARATOR)
        metric = label.lower().replace(" ", "_")
        if (
            label
            and ticker
            and columns_by_ticker.setdefault(ticker, {}).setdefault(metric, column)
            != column
        ):
            raise ValueError(f"Several columns hold {metric} of {ticker}")
    if not columns_by_ticker:
        raise ValueError(
            f"No <metric>{WIDE_SEPARATOR}<ticker> column among {list(columns)}"
        )
    return dict(sorted(columns_by_ticker.items()))


def melt_wide(
    wide_df: DataFrame,
    id_columns: Sequence[str],
    expected_metrics: Sequence[str] = (),
    drop_empty: bool = True,
) -> DataFrame:
    """Unpivot to one row per input row and ticker, with a column per metric, without a shuffle.

    The output has every metric found in the column names plus ``expected_metrics``, sorted
    alphabetically. NaN values and metrics missing for a ticker become null. With ``drop_empty``,
    rows whose metrics are then all null are dropped.
    """
    columns_by_ticker = parse_wide_columns(wide_df.columns)
    metrics = sorted(set(expected_metrics).union(*columns_by_ticker.values()))
    if collisions := set(metrics) & {*id_columns, "ticker"}:
        raise ValueError(
            f"The metrics {sorted(collisions)} are named like other columns"
        )

    def build_bar_struct(ticker: str, columns: dict[str, str]) -> Column:
        fields_sql = ", ".join(
            f"{_nan_to_null_sql(columns.get(name))} AS {quoted(name)}"
            for name in metrics
        )
        return F.struct(
            F.lit(ticker).alias("ticker"), F.expr(f"struct({fields_sql})").alias("bar")
        )

    bar_structs = [build_bar_struct(*entry) for entry in columns_by_ticker.items()]
    long_df = wide_df.select(*id_columns, F.inline(F.array(*bar_structs))).select(
        *id_columns, "ticker", "bar.*"
    )
    return (
        long_df.dropna(how="all", subset=list(map(quoted, metrics)))
        if drop_empty
        else long_df
    )


def build_metric_matrix(
    wide_df: DataFrame,
    time_col: str,
    order_col: str,
    metrics: Sequence[str],
    metric: str,
) -> DataFrame:
    """Build a matrix of one metric, with a row per timestamp and a column per ticker.

    Each value comes from the latest row by ``order_col`` in which the ticker has any of the
    ``metrics``, so a later poll without a bar does not overwrite it. Non-finite values become null.
    """

    def get_latest_value(columns: dict[str, str]) -> Column:
        has_bar_sql = f"coalesce({', '.join(_nan_to_null_sql(columns.get(m)) for m in metrics)}) IS NOT NULL"
        latest_sql = f"max_by({_nan_to_null_sql(columns.get(metric))}, if({has_bar_sql}, {quoted(order_col)}, NULL))"
        return finite_or_null(F.expr(latest_sql))

    columns_by_ticker = parse_wide_columns(wide_df.columns)
    return wide_df.groupBy(time_col).agg(
        *(
            get_latest_value(columns_by_ticker[ticker]).alias(ticker)
            for ticker in columns_by_ticker
        )
    )


def collect_pivot_labels(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a pivot column, for use as column names.

    Raises:
        ValueError: If there are more than ``spark.sql.pivotMaxValues``, as in a built-in pivot.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = df.select(column).distinct().orderBy(column).take(max_values + 1)
    if len(label_rows) > max_values:
        raise ValueError(
            f"{column} has over {max_values} values; see spark.sql.pivotMaxValues"
        )
    return [row[0] for row in label_rows]


def group_pivot_cells(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    labels: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Collect each key's distinct labelled values into ``cells``, as the first step of a pivot.

    The cost per row is independent of the number of labels, and the result can be filtered or
    deduplicated before :func:`expand_pivot_cells` converts it to wide format.
    """
    label_position = F.array_position(
        constant_array(labels, "string"), F.col(label_col)
    )
    cell = F.struct(label_position.alias("slot"), as_column(value_col).alias("value"))
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_set(cell), asc=False).alias("cells")
    )


def expand_pivot_cells(grouped_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Replace ``cells`` with a ``pivoted`` struct holding the maximum value for each label.

    Using a struct prevents name collisions between labels and the other columns.
    """
    fields_sql = ", ".join(
        f"get(cells, int(array_position(_slots, {position}L)) - 1).value AS {quoted(name)}"
        for position, name in enumerate(labels, start=1)
    )
    with_slots_df = grouped_df.withColumn("_slots", F.col("cells.slot"))
    return with_slots_df.withColumn("pivoted", F.expr(f"struct({fields_sql})")).drop(
        "cells", "_slots"
    )


def union_by_exact_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Names must match exactly. The case-insensitive matching of ``unionByName`` would conflate even
    some lowercase line items, such as ``payi`` and the same name with a dotless i (U+0131).
    """
    column_types = {field.name: field.dataType for df in dfs for field in df.schema}

    def align_schema(df: DataFrame) -> DataFrame:
        existing_columns = set(df.columns)
        columns = [
            (
                quoted(name)
                if name in existing_columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in column_types.items()
        ]
        return df.select(columns)

    return reduce(DataFrame.union, map(align_schema, dfs))


def _nan_to_null_sql(column: str | None) -> str:
    """Return SQL that converts NaN to null in a wide column, or a null literal if it is missing."""
    return "double(NULL)" if column is None else f"nanvl({quoted(column)}, NULL)"
