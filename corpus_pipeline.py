"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a session, the output of the previous stage, and the directory containing
``labels.parquet`` and ``benchmark.parquet``. All stages but the last preserve the input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import bpe, decontamination, lines, quality, simhash
from tickloom.llm.corpus import read_input, settle
from tickloom.scratch import temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows. Rows are scored independently; null text is treated as empty."""
    return quality.drop_low_quality(docs, quality.read_training_labels(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and any documents this empties. Null and blank texts are kept."""
    return lines.drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row; null text yields no tokens."""
    return bpe.tokenize(docs, bpe.load_default_tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so
    losing an executor never recomputes an earlier stage. All outputs but the last are deleted
    at the end.
    """
    docs = read_input(spark, sf_dir)
    with temporary_tables(spark, keep_last=True):
        for _, stage in STAGES:
            docs = settle(stage(spark, docs, sf_dir))
    return docs
