import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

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
from tickloom.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
    simhash_components,
)


def plain_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_near_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    return [
        (left_id, right_id)
        for left_id, left_hash in fingerprints.items()
        for right_id, right_hash in fingerprints.items()
        if left_id < right_id
        and ((left_hash ^ right_hash) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_matches_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "One Two",
        "ÄB\x0bcd\x1cef\x0cGH",
        "a b c d",
        "a a a a a b",
    ]
    actual = [value % 2**64 for value in apply_text_function(spark, simhash, texts)]
    assert actual == list(map(plain_simhash, texts))
    assert actual[:3] == [0, 0, 0]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**63, 2**64 - 1]
    for _ in range(120):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {
        value: value for value in np.array(values, np.uint64).view(np.int64).tolist()
    }
    df = create_df(
        spark, [(value,) for value in fingerprints], {"fingerprint": pa.int64()}
    )
    edges = to_sorted_tuples(find_hamming_edges(df, distance).collect())
    near_pairs = brute_force_near_pairs(fingerprints, distance)
    assert set(edges) <= set(near_pairs)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_simhash_components_match_reference_on_sample_data(spark):
    fingerprints = {doc["doc_id"]: plain_simhash(doc["text"]) for doc in sample()}
    components = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )
    actual = index_by_doc_id(simhash_components(spark, get_sample_dir("sf0.01")))
    assert {i: row[1:] for i, row in actual.items()} == {
        i: (f"{fingerprints[i]:016x}", components[i]) for i in components
    }


def test_near_duplicates_are_grouped_transitively(spark, either_size):
    words = generate_text(1, 2_400).split()
    texts = {
        (7 * step) % 150: " ".join(words[2 * step :][:2_000]) for step in range(150)
    }
    fingerprints = {i: plain_simhash(text) for i, text in texts.items()}
    components = reference_connected_components(
        texts, brute_force_near_pairs(fingerprints, 2)
    )
    assert any(
        (fingerprints[i] ^ fingerprints[components[i]]).bit_count() > 4
        for i in components
    )
    actual = index_by_doc_id(
        find_near_duplicate_groups(create_corpus_df(spark, list(texts.items())))
    )
    assert {i: row.component_id for i, row in actual.items()} == components


def test_handles_duplicate_ids_nulls_and_blank_texts(spark):
    a, b, c, d = (generate_text(seed, 40) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a),
        (None, a),
        (5, b),
        (None, c),
        (3, None),
        (2, " "),
        (4, d),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    expected_ids = [5, 5, 5, 5, 5, None, 2, 2, 4]
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        (i, component_id) for (i, _), component_id in zip(rows, expected_ids)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(
        row[:2] for row in deduped_df.collect()
    ) == to_sorted_tuples([(5, a), (5, b), (None, c), (2, " "), (4, d)])


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_corpus_df(spark, [])).collect() == []
