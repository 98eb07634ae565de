"""Filter a feed to the symbols requested for a load."""

from pyspark.sql import DataFrame

from tickloom.functions.text import normalize_symbol
from tickloom.operators.joins import lookup_join


def filter_by_watchlist(
    landed_df: DataFrame, symbol_column: str, watchlist_df: DataFrame
) -> DataFrame:
    """Keep rows whose symbol is on the watchlist, ignoring case and surrounding spaces."""
    symbols_df = watchlist_df.select(normalize_symbol("stock_symbol").alias("_listed"))
    keyed_df = landed_df.withColumn("_listed", normalize_symbol(symbol_column))
    return lookup_join(
        keyed_df, symbols_df, ["_listed"], ["ingest_seq"], "left_semi"
    ).drop("_listed")
