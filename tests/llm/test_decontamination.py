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
from tickloom.llm.decontamination import (
    TilingRules,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)


def items(spark, rows):
    return create_corpus_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_tiles(item: list, text: list, min_tile: int) -> list[tuple]:
    item, text, tiles = [*item, "end of item"], [*text, "end of text"], []
    while True:
        neg_length, item_start, text_start = min(
            (
                -next(n for n, (a, b) in enumerate(zip(item[i:], text[j:])) if a != b),
                i,
                j,
            )
            for i in range(len(item))
            for j in range(len(text))
        )
        if -neg_length < min_tile:
            return tiles
        tiles.append((item_start, text_start, -neg_length))
        (
            item[item_start : item_start - neg_length],
            text[text_start : text_start - neg_length],
        ) = ["used"] * -neg_length, ["gone"] * -neg_length


@pytest.mark.parametrize("min_tile", [1, 2, 3, 5])
def test_greedy_string_tiling_matches_brute_force(min_tile):
    rng = random.Random(min_tile)
    for _ in range(60):
        item, text = (
            rng.choices([1, 2, 2, 2, 3], k=rng.randint(0, 35)) for _ in range(2)
        )
        actual = greedy_string_tiling(
            np.array(item, np.uint64), np.array(text, np.uint64), min_tile
        )
        assert actual == brute_force_tiles(item, text, min_tile)


@pytest.mark.parametrize("block_chars", [8_000_000, 300])
def test_detects_contamination_regardless_of_chunk_order_and_case(spark, block_chars):
    words = generate_text(1, 40).split()
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    benchmark_rows = [
        (7, generate_text(1, 40)),
        (7, generate_text(1, 40)),
        (8, generate_text(2, 20)),
        (9, None),
        (None, "x"),
    ]
    texts = [
        f"{LONG_TEXT} {generate_text(1, 40).upper().replace(' ', ', ')}",
        " filler ".join(reversed(chunks)),
        " filler ".join(chunks[:4]),
        " filler ".join(chunks[:3] * 4),
        " ".join(words[:8]),
        " ".join(words[:7]),
        " ".join(words[7:14]),
        " ".join(reversed(words)),
        f"{generate_text(1, 40)} {generate_text(2, 20)}",
        *EDGE_CASE_TEXTS,
    ]
    rules = TilingRules(block_chars=block_chars)
    actual = index_by_doc_id(
        find_contamination(
            create_corpus_df(spark, texts), items(spark, benchmark_rows), rules
        )
    )
    assert {i: row[2:] for i, row in actual.items() if row.contaminated} == {
        0: (1, 7, 1.0, 1),
        1: (1, 7, 1.0, 8),
        2: (1, 7, 0.5, 4),
        4: (1, 7, 8 / 40, 1),
        8: (2, 8, 1.0, 1),
    }
    assert len(actual) == len(texts)
    assert actual[9] == (9, False, 0, None, None, None)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    benchmark_texts = list(map(normalize_text, sample("benchmark")))
    expected_ids = {
        doc["doc_id"]
        for doc in sample()
        if any(map(normalize_text(doc).__contains__, benchmark_texts))
    }
    actual = index_by_doc_id(benchmark_contamination(spark, get_sample_dir("sf0.01")))
    assert expected_ids
    assert {i for i, row in actual.items() if row.contaminated} == expected_ids


@pytest.mark.parametrize("rules", [TilingRules(), TilingRules(block_chars=10)])
def test_handles_edge_case_rows_and_empty_input(spark, rules):
    clean_rows = [(1, generate_text(2, 30)), (2, None), (2, None), (None, "")]
    docs = with_conflicting_columns(
        create_corpus_df(
            spark,
            [*clean_rows, (1, generate_text(1, 30)), (None, generate_text(1, 30))],
        )
    )
    benchmark_df = items(spark, [(None, generate_text(1, 20))])
    result_df = drop_contaminated(docs, benchmark_df, rules)
    assert result_df.columns == docs.columns
    assert to_sorted_tuples(row[:2] for row in result_df.collect()) == to_sorted_tuples(
        clean_rows
    )
    assert drop_contaminated(docs, items(spark, [])).count() == 6
    assert (
        find_contamination(create_corpus_df(spark, []), benchmark_df, rules).collect()
        == []
    )
