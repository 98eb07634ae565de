import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    apply_text_function,
    index_by_doc_id,
    create_corpus_df,
    create_df,
    generate_text,
    sample,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_sample_dir
from tickloom.llm.additive import AdditiveModel
from tickloom.llm.corpus import in_fold, read_input
from tickloom.llm.quality import (
    FEATURES,
    QualityClassifier,
    drop_low_quality,
    extract_features,
    score_quality,
)

LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, (4_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    models = [
        AdditiveModel.fit(features[:3_000], labels[:3_000], pairs=num_pairs)
        for num_pairs in (0, 1)
    ]
    accuracy = [
        np.mean((m.probability(features[3_000:]) > 0.5) == labels[3_000:])
        for m in models
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95
    assert models[1].terms[-1].features == (1, 3)


def test_learns_nonlinear_main_effect():
    rng = np.random.default_rng(2)
    features = rng.uniform(-3, 3, (8_000, 2))
    true_probability = 1 / (1 + np.exp(-2 * np.sin(2 * features[:, 0])))
    model = AdditiveModel.fit(
        features, (rng.random(len(features)) < true_probability).astype(float), pairs=0
    )
    assert np.abs(model.probability(features) - true_probability).mean() < 0.05


def test_features_match_hand_computed_values():
    actual = dict(
        zip(FEATURES, extract_features(["Go go, GO home.\ngo go go home\n7 #"])[0])
    )
    assert actual["upper_share"] == 3 / 34
    assert (
        actual["digit_share"]
        == actual["symbol_share"]
        == actual["stop_share"]
        == 1 / 34
    )
    assert actual["word_length"] == 21 / 9
    assert actual["distinct_word_share"] == 3 / 9
    assert actual["top_word_share"] == 6 / 9
    assert actual["doubled_word_share"] == 4 / 9
    assert actual["repeated_trigram_share"] == 2 / 9
    assert actual["repeated_line_share"] == 1 / 3


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "same same",
        "same",
        "Ⓐ Ⅷ ª",
        generate_text(1, 30),
        "",
    ]
    assert extract_features(texts).tolist() == [
        extract_features([text])[0].tolist() for text in texts
    ]
    assert np.isfinite(extract_features(texts)).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicts_held_out_labels(spark, scale):
    predictions = index_by_doc_id(score_quality(spark, get_sample_dir(scale)))
    held_out = [
        row for row in sample("labels", scale) if predictions[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        rows = [
            predictions[row["doc_id"]] for row in held_out if row["quality"] == quality
        ]
        assert sum(row.predicted == quality for row in rows) >= 0.9 * len(rows)
    assert all(row.predicted == (row.score >= 0.7) for row in predictions.values())


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    sf_dir = get_sample_dir("sf0.001")
    flipped_quality = F.when(in_fold(4, 2), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_input(spark, sf_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    docs = read_input(spark, sf_dir).select("doc_id", "text")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    assert index_by_doc_id(score_quality(spark, data_dir)) == index_by_doc_id(
        score_quality(spark, sf_dir)
    )


def test_handles_edge_case_rows_and_labels(spark):
    high_quality_rows = [(i, generate_text(i, 20 + i)) for i in range(40)]
    spam_rows = [(i, "BUY!!! " * (i - 20)) for i in range(40, 80)]
    high_quality_rows += [high_quality_rows[0], (None, generate_text(99, 40))]
    docs = with_conflicting_columns(
        create_corpus_df(spark, [*high_quality_rows, *spam_rows, (80, None), (81, "")])
    )
    label_rows = [(i, int(i < 40)) for i in range(82)] + [
        (1, None),
        (None, 0),
        (2, 7),
        (50, 1),
    ]
    labels_df = create_df(spark, [*label_rows, (999, 0)], LABELS_SCHEMA)
    result_df = drop_low_quality(docs, labels_df)
    assert result_df.columns == docs.columns
    assert to_sorted_tuples(row[:2] for row in result_df.collect()) == to_sorted_tuples(
        high_quality_rows
    )

    scores = apply_text_function(
        spark,
        QualityClassifier.fit(docs, labels_df).score,
        [*EDGE_CASE_TEXTS, LONG_TEXT],
    )
    assert scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)


def test_handles_empty_input(spark):
    docs = create_corpus_df(spark, ["one", None])
    empty_labels_df = create_df(spark, [], LABELS_SCHEMA)
    assert apply_text_function(
        spark, QualityClassifier.fit(docs, empty_labels_df).score, ["one"]
    ) == [0.5]
    assert drop_low_quality(docs, empty_labels_df).count() == 2
    assert (
        drop_low_quality(
            create_corpus_df(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
