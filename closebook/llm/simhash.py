"""Detect near-duplicate documents using SimHash and pigeonring filtering (Qin and Xiao, 2018).

A fingerprint is treated as a ring of eight segments. If two fingerprints differ in at most d bits,
there is a start segment from which every chain of k segments differs in at most k * d / 8 bits.
The leading segments of that chain must match exactly, so they serve as the join key. Candidate
pairs are pruned by the bounds on longer chains, then verified by Hamming distance.

Only distinct fingerprints are searched, so exact duplicates add nothing to the search cost.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closebook.llm.bloom import split_by_bloom_filter
from closebook.llm.components import find_connected_components
from closebook.llm.expressions import row_struct, text_or_empty
from closebook.llm.tasks import map_values, pickle_module_by_value
from closebook.operators.joins import lookup_join, stack, with_group_aggregates
from closebook.operators.reshape import deduplicate
from closebook.runtime import materialize

pickle_module_by_value(__name__)

BITS = 64
SEGMENTS = 8
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_LIMIT = 256

_SEED = 42
_HASH_BATCH_SIZE = 1 << 16
_BUCKET_KEYS = ["start", "mask", "bits"]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its minimum id. Texts with no words have fingerprint zero
    and are linked as usual. Rows with a null id are linked too, but never supply the component id.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(text_or_empty(), shingle_words))
    )
    clustered = _with_roots(fingerprints, max_distance)
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(clustered, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, per :func:`near_duplicates` component.

    Null ids sort last, and ties on id are broken by a content hash. Only rows that a Bloom filter
    flags as possible members of a multi-row component are shuffled.
    """
    row_key = _row_key(docs)
    fingerprints = materialize(
        docs.select(row_key, fingerprint(text_or_empty(), shingle_words))
    )
    clustered = _with_roots(fingerprints, max_distance)
    groups = with_group_aggregates(
        clustered, ["root"], first=F.min("identity"), size=F.count("*")
    )
    duplicates = materialize(
        groups.where("size > 1").select("identity", "first").distinct()
    )
    keys_to_drop = duplicates.where("identity != first")
    candidates, unique_docs = split_by_bloom_filter(
        docs.select(row_struct(), row_key), duplicates, "identity"
    )
    deduplicated = _deduplicate_rows(candidates).join(
        keys_to_drop, "identity", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("row.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size is treated as a single shingle.
    """

    def make_hasher():
        return lambda value: _simhash(value.as_py(), shingle_words)

    return map_values(text.cast("binary"), make_hasher, "bigint").alias("fingerprint")


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all (``high``, ``low``) pairs of distinct fingerprints within ``max_distance``.

    A pair is emitted once for each bucket it is found in. Buckets are split until none exceeds
    ``bucket_limit`` fingerprints; the limit does not affect which pairs are found.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}.")
    if bucket_limit < 2**max_distance:
        raise ValueError("bucket_limit must be at least 2 ** max_distance.")
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    members = _assign_buckets(distinct_fingerprints, max_distance, bucket_limit)
    left, right = (
        members.withColumnRenamed("fingerprint", name) for name in ("high", "low")
    )
    xor_bits = F.col("high").bitwiseXOR(F.col("low"))
    return (
        left.join(right, _BUCKET_KEYS)
        .where(F.col("high") > F.col("low"))
        .where(chain_is_viable(xor_bits, F.col("start"), max_distance))
        .where(F.bit_count(xor_bits) <= max_distance)
        .select("high", "low")
    )


def chain_is_viable(xor_bits: Column, start: Column, max_distance: int) -> Column:
    """Check that every chain from ``start`` shorter than the ring is within its distance bound."""

    def chain_distance(length: int) -> Column:
        masks = _long_array_literal(
            _chain_mask(segment, length) for segment in range(SEGMENTS)
        )
        return F.bit_count(xor_bits.bitwiseAND(F.get(masks, start)))

    lengths = range(1, SEGMENTS)
    return reduce(
        and_, (chain_distance(n) <= n * max_distance // SEGMENTS for n in lengths)
    )


def _row_key(docs: DataFrame) -> Column:
    """Build a sortable row key, typed as it is read back from Parquet so joins need no cast."""
    doc_id = F.col("doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = F.struct(doc_id.isNull(), doc_id, F.xxhash64(text_or_empty()))
    return fields.cast(f"struct<unnamed: boolean, id: {id_type}, text: bigint>").alias(
        "identity"
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row per key. Spark also applies the limit pre-shuffle, so hot keys cause no skew."""
    metadata = F.col("row").dropFields("text").cast("string")
    return deduplicate(df, ["identity"], [F.xxhash64(metadata)])


def _with_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    roots = find_connected_components(find_similar_pairs(fingerprints, max_distance))
    joined = lookup_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, limit: int
) -> DataFrame:
    """Assign fingerprints to buckets whose members share the same ``bits`` under a ``mask``.

    The initial mask covers the exact-match segments. Oversized buckets are split without losing
    pairs: the unmasked bits are partitioned into ``max_distance + 1`` parts, and a similar pair
    must match on at least one. Splitting terminates because eventually too few bits remain for a
    bucket to exceed ``limit`` distinct fingerprints.
    """
    prefix_length = (SEGMENTS - 1) // max_distance if max_distance else SEGMENTS
    prefix_masks = _long_array_literal(
        _chain_mask(start, prefix_length) for start in range(SEGMENTS)
    )
    members = fingerprints.select(
        "fingerprint", F.posexplode(prefix_masks).alias("start", "mask")
    )
    final_buckets = []
    while True:
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            members.groupBy(*_BUCKET_KEYS).count().where(F.col("count") > limit)
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if not masks:
            return stack([*final_buckets, members])
        final_buckets.append(members.join(oversized, _BUCKET_KEYS, "left_anti"))
        extended = [
            _long_array_literal(_extend_masks(mask, max_distance + 1)) for mask in masks
        ]
        next_masks = F.map_from_arrays(_long_array_literal(masks), F.array(*extended))[
            F.col("mask")
        ]
        members = materialize(
            members.join(oversized, _BUCKET_KEYS, "left_semi")
        ).select("fingerprint", "start", F.explode(next_masks).alias("mask"))


def _chain_mask(start: int, length: int) -> int:
    width = BITS // SEGMENTS
    return sum(
        1 << bit % BITS for bit in range(start * width, (start + length) * width)
    )


def _extend_masks(mask: int, n_parts: int) -> list[int]:
    unmasked_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(unmasked_bits[part::n_parts]) for part in range(n_parts)]


def _long_array_literal(patterns) -> Column:
    """Convert bit patterns to a Spark array literal of signed 64-bit integers."""
    sign_bit = 1 << BITS - 1
    return F.array(
        *(
            F.lit((bits + sign_bit) % (2 * sign_bit) - sign_bit).cast("long")
            for bits in patterns
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
