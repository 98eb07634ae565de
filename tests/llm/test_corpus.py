import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    apply_text_function,
    create_corpus_df,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import settings
from tickloom.llm.batches import make_text_udf
from tickloom.llm.corpus import (
    KeyedCorpus,
    bounded_sample,
    bounded_sample_per_group,
    in_fold,
    skew_join_groups,
    settle,
)


def test_fold_assignment_uses_crc32_of_id_string(spark):
    ids = [-7, 0, 1, 2, 3, 2**62, None]
    actual = dict(
        create_corpus_df(spark, [(i, "") for i in ids])
        .select("doc_id", in_fold(3, 1))
        .collect()
    )
    assert actual == {
        i: i is not None and zlib.crc32(str(i).encode()) % 3 == 1 for i in ids
    }


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000).withColumn("kind", F.expr("if(id < 10, 'rare', 'common')"))
    samples = [
        (
            to_sorted_tuples(bounded_sample(input_df, 50, ["id"]).collect()),
            to_sorted_tuples(
                bounded_sample_per_group(input_df, "kind", 50, ["id"], 2).collect()
            ),
        )
        for input_df in (df, df.repartition(5))
    ]
    assert samples[0] == samples[1]
    assert [len(sample) for sample in samples[0]] == [50, 60]
    with pytest.raises(ValueError, match="more than 1 values"):
        bounded_sample_per_group(df, "kind", 50, ["id"], 1)


def test_skew_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(40_000).withColumn(
        "key", F.expr("xxhash64(if(id % 2 = 0, -1, id div 4))")
    )
    groups_df = df.groupBy("key").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = skew_join_groups(
            df, settle(groups_df.filter("first != 1")), ["key"], ["id"]
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("size"))
            .collect()
        )
    assert sum(row[1] for row in partition_stats) == 40_000 - 2
    assert sum(row[2] for row in partition_stats) == 20_000**2 + 2 * (20_000 - 2)
    assert max(row[1] for row in partition_stats) < 40_000 / 6


def test_keyed_corpus_deduplicates_on_id_and_text(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (1, None), (1, ""), (None, "a"), (2, "a")]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    corpus = KeyedCorpus(docs)
    assert corpus.texts.count() == 6
    assert corpus.restore(corpus.rows).columns == docs.columns
    assert to_sorted_tuples(corpus.restore(corpus.rows).collect()) == to_sorted_tuples(
        docs.collect()
    )


def test_text_udf_limits_batch_size_without_splitting_texts(spark):
    def get_text_and_batch_sizes(batch):
        return [(len(text), len(batch)) for text in batch.to_pylist()]

    texts = ["x" * 30] * 40 + [None, "y" * 500]
    actual = apply_text_function(
        spark,
        make_text_udf(
            get_text_and_batch_sizes, "chars int, block int", block_bytes=100
        ),
        texts,
    )
    assert [row.chars for row in actual] == [30] * 40 + [0, 500]
    assert max(row.block for row in actual) <= 5


def test_text_udf_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).selectExpr("cast(x'61ff62' AS string) AS text")
    identity_udf = make_text_udf(lambda batch: batch.to_pylist(), "string")
    assert invalid_df.select(identity_udf("text")).first()[0] == "a�b"
