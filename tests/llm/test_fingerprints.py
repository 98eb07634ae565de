from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    apply_text_function,
    create_df,
    generate_text,
)
from tickloom.llm.fingerprints import (
    fingerprint,
    fingerprint_columns,
    fingerprint_similarity,
)


def weighted_jaccard(left: str, right: str, words_per_term: int) -> float:
    left_counts, right_counts = (
        Counter(zip(*(text.split()[offset:] for offset in range(words_per_term))))
        for text in (left, right)
    )
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


@pytest.mark.parametrize("words_per_term", [1, 3])
def test_collision_rate_estimates_weighted_jaccard_similarity(spark, words_per_term):
    pairs = [
        ("a " * 10, "a " * 30),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a b c " * 100, "a b c " * 101),
        (generate_text(1, 300), generate_text(1, 200) + " " + generate_text(2, 100)),
        (generate_text(1, 300), generate_text(3, 300)),
        ("a b c", "d e f"),
    ]
    pairs_df = create_df(spark, pairs, {"one": pa.string(), "other": pa.string()})
    fingerprints = fingerprint_columns(
        "one", "other", slots=8_192, words_per_term=words_per_term
    )
    for left, right, estimate in pairs_df.select(
        "*", fingerprint_similarity(fingerprints[0], fingerprints[1])
    ).collect():
        exact = weighted_jaccard(left, right, words_per_term)
        assert estimate == pytest.approx(
            exact, abs=4 * (exact * (1 - exact) / 8_192) ** 0.5
        )


def test_fingerprint_depends_only_on_normalized_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        generate_text(1, 50),
        generate_text(1, 50).upper() + "!",
    ]
    actual = apply_text_function(spark, fingerprint, texts)
    assert actual[::-1] == apply_text_function(spark, fingerprint, texts[::-1])
    assert (
        actual[-1]
        == actual[-2]
        == apply_text_function(spark, fingerprint, [generate_text(1, 50)])[0]
    )
    assert actual[0] == actual[1] == actual[2] != actual[3]
    assert {len(signature) for signature in actual} == {64 * 8}


def test_long_text_is_not_truncated(spark):
    original, extended = apply_text_function(
        spark, fingerprint, [LONG_TEXT, LONG_TEXT + " tail" * 100_000]
    )
    assert original != extended


def test_handles_texts_shorter_than_a_shingle_and_empty_input(spark):
    shingle_fingerprint = partial(fingerprint, words_per_term=5)
    assert (
        len(
            set(
                apply_text_function(
                    spark, shingle_fingerprint, ["", "one two", "three four five"]
                )
            )
        )
        == 1
    )
    assert apply_text_function(spark, fingerprint, []) == []
