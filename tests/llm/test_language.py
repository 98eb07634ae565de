import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    apply_text_function,
    index_by_doc_id,
    create_df,
    generate_text,
    sample,
)
from tests.support import get_sample_dir
from tickloom.llm.corpus import in_fold, read_input
from tickloom.llm.language import CrossParser, LanguageIdentifier, identify_languages

LABELLED_SCHEMA = {"text": pa.string(), "lang": pa.string()}


def brute_force_phrase_starts(text: bytes, reference: bytes) -> list[int]:
    starts, pos = [], 0
    while pos < len(text):
        starts.append(pos)
        end = pos + 1
        while end < len(text) and text[pos : end + 1] in reference:
            end += 1
        pos = end
    return starts


@pytest.mark.parametrize("seed", range(6))
def test_phrase_starts_match_brute_force(seed):
    rng = random.Random(seed)
    reference = bytes(rng.choices(b"abc"[: 2 + seed % 2], k=400)) + b"ab" * 333
    text = bytes(rng.choices(b"aaabbbcz", k=1_500)) + reference[50:] + b"ab" * 2_000
    parser = CrossParser(np.frombuffer(reference, np.uint8))
    actual = np.flatnonzero(parser.phrase_starts(np.frombuffer(text, np.uint8)))
    assert actual.tolist() == brute_force_phrase_starts(text, reference)


def test_predicts_language_of_held_out_documents(spark):
    predictions = index_by_doc_id(identify_languages(spark, get_sample_dir("sf0.01")))
    held_out = [doc for doc in sample() if predictions[doc["doc_id"]].held_out]
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ]
    assert len(predictions) == len(sample())
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    docs = read_input(spark, get_sample_dir("sf0.001"))
    relabelled_df = docs.withColumn(
        "lang", F.when(in_fold(3, 1), "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{data_dir}/documents.parquet")
    expected = index_by_doc_id(identify_languages(spark, get_sample_dir("sf0.001")))
    assert index_by_doc_id(identify_languages(spark, data_dir)) == expected


def test_handles_edge_case_texts_and_non_latin_scripts(spark):
    rows = [
        (generate_text(1, 400), "lat"),
        ("日本語の文章です", "jpn"),
        ("Это русский текст", "rus"),
    ]
    rows += [rows[0], (None, "none"), ("no label", None), ("123", "digits")]
    identify = LanguageIdentifier.fit(create_df(spark, rows, LABELLED_SCHEMA)).identify
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "ТЕКСТ!", "文章"]
    predictions = dict(zip(texts, apply_text_function(spark, identify, texts)))
    for text in (None, "", " \n\t\r ", "12 34", "\0", "=" * 40):
        assert tuple(predictions.pop(text)) == ("und", 0.0, None)
    assert [predictions[text].lang for text in texts[-3:]] == ["lat", "rus", "jpn"]
    assert {row.lang for row in predictions.values()} <= {"lat", "rus", "jpn"}


def test_breaks_ties_alphabetically(spark):
    identify = LanguageIdentifier({"b": "same words", "a": "same words"}).identify
    assert apply_text_function(spark, identify, ["words"])[0][:2] == ("a", 0.5)


def test_handles_empty_input(spark):
    identify = LanguageIdentifier.fit(create_df(spark, [], LABELLED_SCHEMA)).identify
    assert apply_text_function(spark, identify, ["words"])[0].lang == "und"
    assert apply_text_function(spark, identify, []) == []
