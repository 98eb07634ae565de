"""Text quality classifier that scores document-level features with an additive model's lookup tables."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.additive import AdditiveModel
from tickloom.llm.batches import make_text_udf
from tickloom.llm.corpus import bounded_sample, in_fold, read_input
from tickloom.llm.texts import (
    CodePointBlock,
    KarpRabinHasher,
    find_true_runs,
    count_hashes_per_text,
)

MIN_SCORE = 0.7

_CHARACTER_KINDS = ("space", "stop", "comma", "symbol", "digit", "upper", "lower")
FEATURES = (
    *(f"{kind}_share" for kind in _CHARACTER_KINDS),
    "log_chars",
    "log_line_length",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def _classify_character(char: str) -> int:
    if char.isspace():
        kind = "space"
    elif char in ".。,，":
        kind = "stop" if char in ".。" else "comma"
    elif unicodedata.category(char) == "Lu":
        kind = "upper"
    else:
        kind_by_category = {"L": "lower", "M": "lower", "N": "digit"}
        kind = kind_by_category.get(unicodedata.category(char)[0], "symbol")
    return _CHARACTER_KINDS.index(kind)


def _aggregate_per_text(
    values: np.ndarray, bounds: np.ndarray, ufunc=np.add
) -> np.ndarray:
    """Reduce each text's values with ``ufunc``, returning 0 for texts with no values."""
    aggregated = ufunc.reduceat(np.append(values, False), bounds[:-1], dtype=np.int64)
    return np.where(np.diff(bounds) > 0, aggregated, 0)


def extract_features(texts: pa.Array | list[str]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All are language-agnostic and need no word list."""
    characters = CodePointBlock(texts)
    bounds = characters.bounds
    n_chars = np.diff(bounds)
    kinds = characters.translate(_classify_character, np.uint8)
    features = {
        f"{kind}_share": _aggregate_per_text(kinds == kind_index, bounds) / n_chars
        for kind_index, kind in enumerate(_CHARACTER_KINDS)
    }

    word_hashes, word_bounds = characters.words()
    n_words = np.maximum(np.diff(word_bounds), 1)
    word_starts, word_ends = find_true_runs(kinds >= _CHARACTER_KINDS.index("digit"))
    _, word_counts, distinct_bounds = count_hashes_per_text(word_hashes, word_bounds)
    positions = np.arange(len(word_hashes))
    text_end = np.repeat(word_bounds[1:], np.diff(word_bounds))
    is_doubled = (word_hashes == np.roll(word_hashes, -1)) & (positions + 1 < text_end)
    trigram_hashes = KarpRabinHasher(word_hashes).of(
        positions, np.minimum(positions + 3, text_end)
    )

    line_starts = np.append(0, np.flatnonzero(characters.codes == ord("\n")) + 1)
    line_bounds = np.searchsorted(line_starts, bounds)
    line_word_offsets = np.searchsorted(word_starts, line_starts)
    line_hashes = KarpRabinHasher(word_hashes).of(
        line_word_offsets[:-1], line_word_offsets[1:]
    )

    features |= {
        "log_chars": np.log(n_chars),
        "log_line_length": np.log(n_chars / np.diff(line_bounds)),
        "word_length": _aggregate_per_text(word_ends - word_starts, word_bounds)
        / n_words,
        "short_word_share": _aggregate_per_text(
            word_ends - word_starts <= 3, word_bounds
        )
        / n_words,
        "distinct_word_share": np.diff(distinct_bounds) / n_words,
        "top_word_share": _aggregate_per_text(word_counts, distinct_bounds, np.maximum)
        / n_words,
        "doubled_word_share": _aggregate_per_text(is_doubled, word_bounds) / n_words,
        "repeated_trigram_share": _count_duplicates(trigram_hashes, word_bounds)
        / n_words,
        "repeated_line_share": _count_duplicates(line_hashes, line_bounds)
        / np.diff(line_bounds),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_duplicates(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(bounds - count_hashes_per_text(hashes, bounds)[2])


@dataclass
class QualityClassifier:
    """Scores texts with an additive model over ``FEATURES``."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
    ) -> "QualityClassifier":
        """Train on up to ``sample_rows`` labelled documents, collecting their features to the driver.

        ``labels`` has ``doc_id`` and ``quality`` columns. Labels other than 0 and 1, and labels for
        documents not in ``docs``, are ignored. If an id has conflicting labels, the lower is used.
        If no valid labels remain, every score is 0.5.
        """
        valid_labels_df = labels.filter(F.col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.min("quality").alias("quality")
        )
        valid_labels_df = valid_labels_df.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels_df = F.broadcast(
            bounded_sample(valid_labels_df, sample_rows, ["doc_id"])
        )
        features_udf = make_text_udf(
            lambda texts: list(extract_features(texts)), "array<double>"
        )
        examples_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
        examples_df = examples_df.select(
            "doc_id", "quality", features_udf("text").alias("features")
        )
        training_data = examples_df.groupBy("doc_id", "quality").agg(
            F.min("features").alias("features")
        )
        training_data = training_data.toArrow().sort_by("doc_id")
        feature_matrix = (
            training_data["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(
            AdditiveModel.fit(
                feature_matrix, training_data["quality"].to_numpy().astype(float)
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is high quality, treating null as empty."""
        return make_text_udf(
            lambda texts: self.model.probability(extract_features(texts)), "double"
        )(text)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Fit a classifier on ``labels`` and keep rows scoring at least ``min_score``, with all columns.

    If no document has a label, there is no training data and all rows are kept.
    """
    classifier = QualityClassifier.fit(docs, labels)
    return (
        docs.filter(classifier.score("text") >= min_score)
        if classifier.model.terms
        else docs
    )


def _is_held_out() -> Column:
    return in_fold(4, 2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the 25% held out for evaluation."""
    return read_input(spark, data_dir, "labels").filter(~_is_held_out())


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on 75% of the labels."""
    docs = read_input(spark, data_dir)
    score = QualityClassifier.fit(docs, read_training_labels(spark, data_dir)).score(
        "text"
    )
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
