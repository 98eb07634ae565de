"""Strictly parse the provider's raw JSON responses and quarantine malformed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.profiles import extract_profile_attributes
from tickloom.feeds.statements import statement_cells
from tickloom.feeds.watchlist import filter_by_watchlist
from tickloom.functions.text import normalize_symbol
from tickloom.operators.merge import get_latest_per_key
from tickloom.scratch import materialize
from tickloom.sources.landing import RESPONSES, WATCHLIST, read_feed
from tickloom.sources.warehouse import Warehouse

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_responses(
    responses_df: DataFrame, text_fields: Sequence[str], map_field: str, value_type: str
) -> DataFrame:
    """Parse each ``body`` into the declared fields and flag valid records with ``is_good``.

    A valid body is exactly one JSON object. Each of its ``text_fields`` is a non-empty string, and
    its ``map_field`` is absent, null or an object whose values are of ``value_type``.
    """
    # The text fields are read as variants because Spark would accept any JSON value as a string.
    fields = [f"{name}: variant" for name in text_fields]
    fields += [f"{map_field}: map<string,{value_type}>", "end_of_body: variant"]
    # Spark also ignores content after the first complete JSON value. To detect it, wrap the body in
    # an array that ends with a sentinel: a body with trailing content won't parse to two items.
    wrapped = F.concat(F.lit('{"items": ['), "body", F.lit(', {"end_of_body": true}]}'))
    schema = f"items array<struct<{', '.join(fields)}>>, corrupt string"
    record = "get(parsed.items, 0)"
    checks = [
        "parsed.corrupt IS NULL",
        "size(parsed.items) = 2",
        "get(parsed.items, 1).end_of_body IS NOT NULL",
        *(f"schema_of_variant({record}.{name}) = 'STRING'" for name in text_fields),
        *(f"string({record}.{name}) != ''" for name in text_fields),
    ]
    return responses_df.withColumn(
        "parsed", F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    ).selectExpr(
        *responses_df.columns,
        f"coalesce({' AND '.join(checks)}, false) AS is_good",
        *(f"string({record}.{name}) AS {name}" for name in text_fields),
        f"{record}.{map_field} AS {map_field}",
    )


def read_profile_responses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Return valid profile responses in the profile feed schema and quarantine invalid ones."""
    responses_df = read_feed(spark, data_dir, RESPONSES).filter("feed = 'profiles'")
    parsed_df = parse_responses(responses_df, ["stock_symbol"], "info", "string")
    return _quarantine_bad_records(parsed_df, warehouse, "quarantine_profile_responses")


def read_statement_responses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Return valid statement responses, one line item per row, and quarantine invalid ones."""
    responses_df = read_feed(spark, data_dir, RESPONSES).filter("feed = 'statements'")
    parsed_df = parse_responses(
        responses_df, ["stock_symbol", "line_item"], "amounts", "double"
    )
    return _quarantine_bad_records(
        parsed_df, warehouse, "quarantine_statement_responses"
    )


def source_company_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest valid profile for each watchlist entry, with symbols and values as is."""
    profiles_df = read_profile_responses(spark, data_dir, Warehouse(spark, output_dir))
    symbol = normalize_symbol("stock_symbol").alias("symbol")
    flattened_df = profiles_df.select(
        symbol, "ingest_seq", *extract_profile_attributes()
    )
    latest_df = get_latest_per_key(flattened_df, ["symbol"], ["ingest_seq"])
    watchlist_df = (
        read_feed(spark, data_dir, WATCHLIST).distinct().select("stock_symbol", symbol)
    )
    return watchlist_df.join(latest_df, "symbol", "left").drop("symbol")


def source_cashflow_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode valid statements for watchlist symbols to one row per line item and fiscal date."""
    lines_df = read_statement_responses(spark, data_dir, Warehouse(spark, output_dir))
    filtered_df = filter_by_watchlist(
        lines_df, "stock_symbol", read_feed(spark, data_dir, WATCHLIST)
    )
    return statement_cells(filtered_df.dropDuplicates(["ingest_seq"]))


def _quarantine_bad_records(
    parsed_df: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    # Parsing is expensive, so materialize it once for both outputs. Only invalid rows keep a body.
    parsed_df = materialize(
        parsed_df.withColumn("body", F.expr("if(is_good, NULL, body)"))
    )
    warehouse.save(
        table_name, parsed_df.filter("NOT is_good").select("ingest_seq", "feed", "body")
    )
    return parsed_df.filter("is_good").drop("feed", "body", "is_good")
