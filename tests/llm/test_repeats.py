import hashlib
import os
import random
import re

import numpy as np
import pytest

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
from tickloom.llm.repeats import remove_repeated_spans, repeated_passages
from tickloom.llm.suffix_array import compute_lcp_array, build_suffix_array


def brute_force_dedup_windows(texts: dict, window: int = 100) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removal_mask[offset : offset + window] = b"\1" * window
            seen.add(data[offset : offset + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (doc_id, len(data), spans, deduped)
    return result


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\1bc\xff", bytes(range(1, 256))])
@pytest.mark.parametrize("length", [0, 1, 2, 17, 600])
def test_suffix_and_lcp_arrays_match_brute_force_at_full_depth(alphabet, length):
    text = bytes(random.Random(length).choices(alphabet, k=length)) * 2
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, len(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert compute_lcp_array(data, suffix_array, len(text))[1:].tolist() == expected_lcp


@pytest.mark.parametrize("depth", [1, 5, 20])
def test_suffix_array_is_sorted_up_to_requested_depth(depth):
    text = bytes(random.Random(depth).choices(b"\0\0ab", k=500)) * 3
    prefixes = [
        text[offset : offset + depth].ljust(depth, b"\0")
        for offset in build_suffix_array(np.frombuffer(text, np.uint8), depth)
    ]
    assert prefixes == sorted(
        text[offset : offset + depth].ljust(depth, b"\0") for offset in range(len(text))
    )


@pytest.mark.parametrize(
    ("window", "shard_fragments"), [(100, 8_000), (100, 2), (12, 8_000)]
)
def test_remove_repeated_spans_matches_brute_force(spark, window, shard_fragments):
    rng = random.Random(window)
    source_text = generate_text(0, 150) + " é😀\0" * 30

    def random_passage() -> str:
        start = rng.randrange(len(source_text))
        shared = source_text[start : start + rng.choice([20, 99, 100, 101, 250])]
        return rng.choice(
            [shared, shared, generate_text(rng.random(), 5), "ab" * rng.randint(45, 60)]
        )

    texts = {
        (7 * i) % 80 - 9: "".join(random_passage() for _ in range(i % 6))
        for i in range(80)
    }
    result_df = remove_repeated_spans(
        create_corpus_df(spark, list(texts.items())), window, shard_fragments
    )
    assert index_by_doc_id(result_df) == brute_force_dedup_windows(texts, window)


def test_handles_edge_case_and_long_texts(spark):
    halves_and_whole = [
        generate_text(1, 60)[:60],
        generate_text(1, 60)[60:120],
        generate_text(1, 60)[:120],
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *halves_and_whole,
                LONG_TEXT[:300_000],
                LONG_TEXT[77:400_000],
            ]
        )
    )
    actual = index_by_doc_id(
        remove_repeated_spans(
            with_conflicting_columns(create_corpus_df(spark, list(texts.items())))
        )
    )
    assert actual == brute_force_dedup_windows(texts)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    a, b = generate_text(1, 40), generate_text(2, 40)
    result_df = remove_repeated_spans(
        create_corpus_df(spark, [(None, a), (1, a), (1, a), (1, b), (2, b)])
    )
    expected = [(None, ""), (1, a), (1, a), (1, b), (2, "")]
    assert to_sorted_tuples(
        (row.doc_id, row.kept.decode()) for row in result_df.collect()
    ) == to_sorted_tuples(expected)


def test_handles_empty_input(spark):
    assert remove_repeated_spans(create_corpus_df(spark, [])).collect() == []


def test_repeated_passages_matches_brute_force_on_sample_data(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in sample()}
    assert index_by_doc_id(repeated_passages(spark, get_sample_dir("sf0.01"))) == {
        doc_id: (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_dedup_windows(texts).values()
    }
