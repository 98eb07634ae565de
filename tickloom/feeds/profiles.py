"""Conform landed company profiles to the company dimension schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.cleaning import lowercase_strings
from tickloom.sources.warehouse import COMPANY_ATTRIBUTES

# Maps dimension attributes to the provider's field names, where the two differ.
PROVIDER_FIELD_NAMES = {"company_name": "shortName"}


def extract_profile_attributes() -> list[Column]:
    """Extract the ten company attributes unchanged from the ``info`` map, or null if missing."""
    return [
        F.expr(
            f"try_element_at(info, '{PROVIDER_FIELD_NAMES.get(name, name)}') AS {name}"
        )
        for name in COMPANY_ATTRIBUTES
    ]


def clean_profiles(profiles_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop profiles without a symbol, flatten their attributes and normalize string columns."""
    flattened_df = profiles_df.filter("stock_symbol != ''").select(
        "ingest_seq", "stock_symbol", *extract_profile_attributes(), *extra_cols
    )
    return lowercase_strings(flattened_df)
