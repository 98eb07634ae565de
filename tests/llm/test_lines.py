import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    generate_text,
    sample,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_sample_dir
from tickloom.llm import lines as lines_module
from tickloom.llm.edit_distance import SegmentScheme, is_within_edit_distance
from tickloom.llm.lines import dedup_lines, deduplicated_lines, drop_repeated_lines


def is_near_duplicate(left: str, right: str, max_edits: int) -> bool:
    """Check the edit distance bound by recursively trying each edit at the first mismatch."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    pos = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        is_near_duplicate(left[pos + a :], right[pos + b :], max_edits - 1)
        for a, b in edit_offsets
    )


def brute_force_dedup_lines(
    texts: dict, max_edits: int = 2, min_length: int = 20
) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        n_lines = 0
        n_exact = 0
        n_near = 0
        for line in (text or "").split("\n"):
            stripped = line.strip(" \t\r\f\v")
            n_lines += bool(stripped)
            if stripped and stripped in seen:
                n_exact += 1
            elif stripped and any(
                min(len(stripped), len(seen_line)) >= min_length
                and is_near_duplicate(stripped, seen_line, max_edits)
                for seen_line in seen - {""}
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(stripped)
        result[doc_id] = (
            doc_id,
            None if text is None else "\n".join(retained_lines),
            n_lines,
            n_exact,
            n_near,
        )
    return result


def add_typos(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", range(5))
def test_banded_edit_distance_and_segment_keys_agree_with_brute_force(edits):
    rng = random.Random(edits)
    scheme = SegmentScheme(edits)
    for _ in range(1_500):
        original = "".join(rng.choices("ab", k=rng.choice([0, 1, 3, 8, 30, 90])))
        edited = add_typos(rng, original, rng.randint(0, edits + 2), "ab")
        assert is_within_edit_distance(original, edited, edits) == is_near_duplicate(
            original, edited, edits
        )
        assert is_within_edit_distance(edited, original, edits) == is_near_duplicate(
            original, edited, edits
        )
        if is_near_duplicate(original, edited, edits):
            index_keys, probe_keys = scheme.keys(sorted([original, edited], key=len))
            assert set(index_keys[: scheme.segments]) & set(probe_keys)


@pytest.mark.parametrize(
    ("edits", "min_length", "bucket_lines"),
    [(2, 20, 2_000), (3, 1, 2_000), (0, 20, 9), (2, 8, 12)],
)
def test_dedup_lines_matches_brute_force(spark, edits, min_length, bucket_lines):
    rng = random.Random(edits)
    base_lines = [generate_text(seed, rng.randint(1, 9)) for seed in range(6)]
    lines = [
        add_typos(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(240)
    ]
    lines += [
        f"order {rng.randrange(10**5)} sent on day {rng.randrange(99)}"
        for _ in range(60)
    ]
    lines += ["".join(rng.choices("aaab", k=rng.randint(1, 26))) for _ in range(63)]
    lines += ["", "  ", "\r"] * 5
    rng.shuffle(lines)
    texts = {(11 * i) % 63: "\n".join(lines[6 * i : 6 * i + 6]) for i in range(63)}
    result_df = dedup_lines(
        create_corpus_df(spark, list(texts.items())), edits, min_length, bucket_lines
    )
    assert index_by_doc_id(result_df) == brute_force_dedup_lines(
        texts, edits, min_length
    )


def test_splits_oversized_buckets_of_templated_lines(spark, monkeypatch):
    rng, max_bucket_sizes = random.Random(1), []
    texts = {
        i: f"Your ticket has the number {rng.randrange(10**6):06}." for i in range(400)
    }
    original_near_repeats = lines_module._near_repeats

    def spy_near_repeats(members, *args):
        max_bucket_sizes.append(members.agg(F.max("size")).first()[0])
        return original_near_repeats(members, *args)

    monkeypatch.setattr(lines_module, "_near_repeats", spy_near_repeats)
    actual = index_by_doc_id(
        dedup_lines(create_corpus_df(spark, list(texts.items())), bucket_lines=50)
    )
    assert actual == brute_force_dedup_lines(texts)
    assert any(row.n_near for row in actual.values())
    assert max_bucket_sizes[0] <= 50


def test_matches_brute_force_on_sample_data(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in sample(scale="sf0.001")}
    assert index_by_doc_id(
        deduplicated_lines(spark, get_sample_dir("sf0.001"))
    ) == brute_force_dedup_lines(texts)


def test_handles_edge_case_and_very_long_texts(spark):
    long_line = LONG_TEXT[:200_000].replace("\n", " ").strip()
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                LONG_TEXT,
                long_line,
                f"!{long_line}?",
                "x\n" * 50_000,
            ]
        )
    )
    actual = index_by_doc_id(
        dedup_lines(
            with_conflicting_columns(create_corpus_df(spark, list(texts.items())))
        )
    )
    assert actual == brute_force_dedup_lines(texts)
    assert actual[len(texts) - 2].n_near == 1


def test_drops_emptied_documents_and_keeps_edge_case_rows(spark):
    a, b, c = (generate_text(seed, 10) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, f"{a}!\n\n{b}"),
        (2, a),
        (3, None),
        (4, ""),
        (None, f"{b}\n{c}"),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, rows).withColumn("n_chars", F.lit(-1))
    )
    result_df = drop_repeated_lines(docs)
    assert result_df.dtypes == docs.dtypes
    expected_rows = [(1, a), (1, a), (2, f"\n{b}"), (3, None), (4, ""), (None, c)]
    assert to_sorted_tuples(row[:4] for row in result_df.collect()) == to_sorted_tuples(
        (i, text, None if text is None else len(text), "mine")
        for i, text in expected_rows
    )


def test_handles_empty_input(spark):
    assert dedup_lines(create_corpus_df(spark, [])).collect() == []
