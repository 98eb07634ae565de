import pytest

import corpus_pipeline
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    sample,
    with_conflicting_columns,
)
from tests.llm.test_lines import brute_force_dedup_lines
from tests.llm.test_simhash import (
    brute_force_near_pairs,
    reference_connected_components,
    plain_simhash,
)
from tests.support import get_sample_dir
from tickloom.llm.bpe import load_default_tokenizer
from tickloom.llm.corpus import read_input, settle
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.quality import score_quality


def test_each_stage_consumes_previous_stage_output(spark):
    sf_dir = get_sample_dir("sf0.001")
    scores = index_by_doc_id(score_quality(spark, sf_dir))
    texts = {doc["doc_id"]: doc["text"] for doc in sample(scale="sf0.001")}
    high_quality = {i: text for i, text in texts.items() if scores[i].predicted}
    line_deduped = {
        i: text
        for i, text, *_ in brute_force_dedup_lines(high_quality).values()
        if text.strip()
    }
    component_ids = reference_connected_components(
        line_deduped,
        brute_force_near_pairs(
            {i: plain_simhash(t) for i, t in line_deduped.items()}, 2
        ),
    )
    doc_deduped = [
        (i, text) for i, text in line_deduped.items() if component_ids[i] == i
    ]
    contamination = index_by_doc_id(
        find_contamination(
            create_corpus_df(spark, doc_deduped), read_input(spark, sf_dir, "benchmark")
        )
    )
    decontaminated = {
        i: text for i, text in doc_deduped if not contamination[i].contaminated
    }
    assert (
        len(texts)
        > len(high_quality)
        > len(line_deduped)
        >= len(doc_deduped)
        > len(decontaminated)
        > len(texts) / 2
    )

    vocab = load_default_tokenizer().tokens
    actual = index_by_doc_id(corpus_pipeline.run(spark, sf_dir))
    decoded = {
        i: b"".join(vocab[t] for t in row.token_ids).decode()
        for i, row in actual.items()
    }
    assert decoded == decontaminated


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
        (3, "x"),
        (3, "other"),
        (None, "no id"),
    ]
    docs = settle(with_conflicting_columns(create_corpus_df(spark, rows)))
    result_df = settle(stage(spark, docs, get_sample_dir("sf0.001")))
    if name == "bpe_encoding":
        assert result_df.count() == len(rows)
    else:
        assert result_df.dtypes == docs.dtypes
        assert set(result_df.collect()) <= set(docs.collect())
    assert (
        stage(spark, settle(docs.limit(0)), get_sample_dir("sf0.001")).collect() == []
    )
