"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints at most ``r`` bits apart share a variant halfway between them. Each distinct
fingerprint is therefore exploded into all variants within half the radius, and fingerprints that
share a variant become candidate pairs. Fingerprints are deduplicated first, so the row count per
variant is bounded by the size of one Hamming ball and the shuffle has no hot keys.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import constant_array
from tickloom.llm.batches import make_text_udf
from tickloom.llm.corpus import (
    DOCUMENT_KEY,
    KeyedCorpus,
    skew_join_groups,
    read_input,
    settle,
    settled,
)
from tickloom.operators.graph import connected_components
from tickloom.operators.skew import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute each text's 64-bit SimHash: a bitwise majority vote over its shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. A text shorter than a shingle forms one shingle; a null text or one with no words gives 0.
    """
    return make_text_udf(
        partial(_compute_simhashes, shingle_words=shingle_words), "bigint"
    )(text)


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), _FINGERPRINT_BITS), bool)
    for bits, text in zip(fingerprint_bits, texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted_words = (
            words[start:] for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[:] = votes > len(hashes) // 2
    return np.packbits(fingerprint_bits).view(np.int64)


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges connecting distinct ``fingerprint`` values within the Hamming distance.

    Fingerprints that share a variant are each paired with the one nearest to that variant. This
    gives the same connected components as all pairs, with fewer edges than fingerprints per variant.
    """
    flip_masks = (
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), num_flips)
    )
    masks = constant_array(
        np.fromiter(flip_masks, np.uint64).view(np.int64).tolist(), "bigint"
    )
    # Repartition first: each row explodes into a Hamming ball, which file sizes do not reflect.
    repartitioned_df = fingerprints_df.repartition(
        get_shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
    )
    # The mask index is much cheaper to shuffle than the fingerprint, and is enough to recover it.
    variants_df = repartitioned_df.select(
        "fingerprint", F.posexplode(masks).alias("flip", "mask")
    )
    variants_df = variants_df.selectExpr("fingerprint ^ mask AS variant", "flip")
    nearest_flip = F.min("flip").over(Window.partitionBy("variant"))
    collisions_df = variants_df.withColumn("nearest", nearest_flip).filter(
        "flip != nearest"
    )
    pairs_df = collisions_df.select(
        F.col("variant").bitwiseXOR(masks[F.col("flip")]).alias("one"),
        F.col("variant").bitwiseXOR(masks[F.col("nearest")]).alias("other"),
    )
    pairs_df = pairs_df.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return pairs_df.distinct().filter(F.expr("bit_count(one ^ other)") <= max_distance)


@settled
def _assign_component_ids(members: DataFrame, max_distance: int) -> DataFrame:
    """Label each (``member``, ``fingerprint``) row with the minimum member of its component."""
    members = settle(members)
    group_size = F.count("*").alias("size")
    fingerprints_df = settle(
        members.groupBy("fingerprint").agg(F.min("member").alias("leader"), group_size)
    )
    roots_df = connected_components(
        find_hamming_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    with_root_df = fingerprints_df.join(roots_df, "fingerprint", "left")
    with_root_df = settle(
        with_root_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components_df = settle(
        with_root_df.groupBy("root").agg(F.min("leader").alias("leader"), group_size)
    )
    with_root_df = with_root_df.selectExpr("fingerprint", "root", "size AS copies")
    labelled_df = skew_join_groups(
        with_root_df, components_df, ["root"], ["fingerprint"]
    )
    labelled_df = settle(
        labelled_df.selectExpr("fingerprint", "leader", "copies AS size")
    )
    return skew_join_groups(members, labelled_df, ["fingerprint"], ["member"]).drop(
        "size"
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    The component id is the minimum id in the connected component of similar fingerprints, and is
    null only if all those ids are null. Null and empty texts have fingerprint 0 and match as usual.
    """
    members_df = docs_df.select(
        F.col("doc_id").alias("member"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    labelled_df = _assign_component_ids(members_df, max_distance)
    return labelled_df.selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, nulls last.

    Ties on id are broken by hash. Null and empty texts belong to the same group.
    """
    corpus = KeyedCorpus(docs_df)
    members_df = corpus.texts.select(
        F.struct(DOCUMENT_KEY).alias("member"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    canonical_keys_df = (
        _assign_component_ids(members_df, max_distance)
        .filter("member = leader")
        .select("member.*")
    )
    deduped_df = corpus.rows.join(
        canonical_keys_df.hint("shuffle_hash"), DOCUMENT_KEY, "left_semi"
    )
    if corpus.ids_repeat:
        canonical_row = F.min_by(
            F.struct("text", "other"), F.xxhash64(F.to_json("other"))
        )
        deduped_df = (
            deduped_df.groupBy(DOCUMENT_KEY)
            .agg(canonical_row.alias("row"))
            .select("row.*")
        )
    return corpus.restore(deduped_df)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate component id."""
    groups_df = find_near_duplicate_groups(read_input(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint",
        F.lower(F.lpad(F.hex("fingerprint"), _FINGERPRINT_BITS // 4, "0")),
    )
