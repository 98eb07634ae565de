import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    apply_text_function,
    index_by_doc_id,
    create_corpus_df,
    create_df,
    sample,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, get_sample_dir
from tickloom.llm.bpe import (
    SPLIT_PATTERN,
    PrefixTable,
    Tokenizer,
    load_default_tokenizer,
    token_round_trip,
    tokenize,
)


def build_tiktoken_encoder(tokenizer: Tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def expected(tokenizer):
    return build_tiktoken_encoder(tokenizer)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, expected):
    rng = random.Random(1)
    fragments = [
        *"ae 1.'\n\t\x1c\x85 é中😀²",
        "'s",
        "'ll",
        "'S",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "=" * 5_001, " " * 300 + "x"]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    assert apply_text_function(spark, tokenizer.encode, texts) == [
        expected(text or "") for text in texts
    ]
    decoded = apply_text_function(
        spark, lambda text: tokenizer.decode(tokenizer.encode(text)), texts
    )
    assert decoded == [(text or "").encode() for text in texts]


def build_shuffled_tokenizer(rng: random.Random) -> Tokenizer:
    """Build a tokenizer with shuffled merge ranks, so some tokens merge late and others never."""
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    rng.shuffle(merged_tokens)
    tokens = [bytes([byte]) for byte in range(256)] + merged_tokens
    return Tokenizer({token: rank for rank, token in enumerate(tokens)})


@pytest.mark.parametrize("seed", range(3))
def test_encoding_matches_tiktoken_with_shuffled_ranks(spark, seed):
    rng = random.Random(seed)
    tokenizer = build_shuffled_tokenizer(rng)
    texts = [
        "".join(rng.choices("ab", k=rng.choice([2, 3, 4, 5, 30, 90])))
        for _ in range(500)
    ]
    assert apply_text_function(spark, tokenizer.encode, texts) == list(
        map(build_tiktoken_encoder(tokenizer), texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_appends_and_edits_match_full_encoding_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokenizer = build_shuffled_tokenizer(rng)
    reference_encode = build_tiktoken_encoder(tokenizer)
    table = PrefixTable(tokenizer)
    for _ in range(60):
        table.append(bytes(rng.choices(b"ab", k=rng.randint(1, 3))))
        assert table.ids() == reference_encode(table.data.decode())
        pos = rng.randrange(len(table.data))
        inserted = rng.choices(b"ab", k=rng.randint(0, 2))
        table.revise(
            table.data[:pos] + bytes(inserted) + table.data[pos + rng.randint(0, 2) :]
        )
        assert table.last == PrefixTable(tokenizer, table.data).last


def test_edit_reencodes_only_nearby_bytes(tokenizer, monkeypatch):
    data = LONG_TEXT[:20_000].replace(" ", "").encode()
    table, appended = PrefixTable(tokenizer, data), []
    original_append = table.append
    monkeypatch.setattr(
        table, "append", lambda chunk: (appended.append(chunk), original_append(chunk))
    )
    table.revise(data[:5_000] + b"edit" + data[5_003:])
    assert len(b"".join(appended)) <= 3 * tokenizer.longest
    assert table.last == PrefixTable(tokenizer, table.data).last


def test_encode_revisions_matches_tiktoken(spark, tokenizer, expected):
    revisions = [
        "we",
        "we'l",
        "we'll go  ",
        "we'll go  home",
        "So we'll not go  home",
        None,
        "new",
    ]
    revisions_df = create_df(
        spark, [(revisions,), (None,)], {"texts": pa.list_(pa.string())}
    )
    encoded_df = revisions_df.select(tokenizer.encode_revisions("texts"))
    actual = sorted(row[0] for row in encoded_df.collect())
    assert actual == [[], [expected(text or "") for text in revisions]]


def test_round_trip_returns_token_ids_and_decoded_text(spark, tokenizer, expected):
    actual = apply_text_function(spark, tokenizer.round_trip, EDGE_CASE_TEXTS)
    assert actual == [
        (expected(text or ""), (text or "").encode()) for text in EDGE_CASE_TEXTS
    ]


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [[64], [], None, [64, None], [-5], [64, 50_256], [2**31 - 1]]
    df = create_df(
        spark, enumerate(id_lists), {"at": pa.int64(), "ids": pa.list_(pa.int32())}
    )
    actual = sorted(df.select("at", tokenizer.decode("ids")).collect())
    assert [data for _, data in actual] == [b"a", b"", *[None] * 5]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    docs = with_conflicting_columns(
        create_corpus_df(spark, [(1, "a"), (1, "a"), (None, None)])
    )
    actual = to_sorted_tuples(tokenize(docs, tokenizer).collect())
    assert actual == [(1, [64], 1), (1, [64], 1), (None, [], 0)]
    assert tokenize(create_corpus_df(spark, []), tokenizer).collect() == []


def test_round_trip_digests_on_sample_data(spark, expected):
    result_df = token_round_trip(spark, get_sample_dir("sf0.001"))
    assert get_physical_plan(result_df).count("apply(") == 1
    actual = index_by_doc_id(result_df)
    for doc in sample(scale="sf0.001"):
        token_ids = expected(doc["text"])
        digests = (
            hashlib.sha256(s.encode())
            for s in (" ".join(map(str, token_ids)), doc["text"])
        )
        assert actual[doc["doc_id"]][1:] == (
            len(token_ids),
            *(d.hexdigest() for d in digests),
        )
