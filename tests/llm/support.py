"""Helpers for building small synthetic corpora, and edge cases every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_sample_dir

_SYNTHETIC_SYLLABLES = [
    onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiou"
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc twin other row finding score key size slot line lines kept member leader fingerprint "
    "data start found count a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words. Texts with different seeds have no phrase in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYNTHETIC_SYLLABLES, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_df(spark, rows, schema: dict):
    """Create a three-partition DataFrame from tuples and a column name to Arrow type mapping."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(table).repartition(3)


def create_corpus_df(spark, rows):
    """Create a corpus from ``(doc_id, text)`` pairs, or from texts with their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_df(spark, pairs, {"doc_id": pa.int64(), "text": pa.string()})


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def apply_text_function(spark, column_fn, texts) -> list:
    """Apply a column function to texts, with conflicting columns present, preserving input order."""
    docs = with_conflicting_columns(create_corpus_df(spark, texts))
    return [
        value for _, value in sorted(docs.select("doc_id", column_fn("text")).collect())
    ]


def sample(table: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()


def index_by_doc_id(df) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


LONG_TEXT = "\n".join(generate_text(seed, 250) for seed in range(1_000, 1_800))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r ",
    "x",
    "12 34",
    "\0",
    "İß ǅ 日本語 😀 é z",
    "=" * 40,
    "ab" * 3_000,
]
