import random
import re
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closebook.llm import simhash
from closebook.llm.components import find_connected_components
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    collect_sorted_by_id,
    prose,
)
from tests.support import assert_rows_equal, create_df

UINT64_MASK = (1 << 64) - 1
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def to_signed_int64(bits):
    return (bits + (1 << 63)) % (1 << 64) - (1 << 63)


def distance(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count()


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def least_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_fingerprints(rng, size):
    """Generate fingerprints within five bits of a centre to mimic a large near-duplicate cluster."""
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(size))
    return {
        to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    base_words = prose(0, 900).split()
    edited_texts = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 900, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *edited_texts[:3],
        *map(prose, range(1, 20)),
        prose(20, 70_000),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = least_reachable(doc_ids, edges)
    actual_df = simhash.near_duplicates(documents(spark, texts))
    assert_rows_equal(
        actual_df, [(i, fingerprints[i], component_ids[i]) for i in doc_ids]
    )


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(2, 256), (2, 8), (3, 32), (0, 8)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, bucket_limit
):
    rng = random.Random(1)
    fingerprints = sorted(
        make_near_duplicate_fingerprints(rng, 400)
        | make_near_duplicate_fingerprints(rng, 50)
        | {0, -1, 1 << 62, -(1 << 63)}
    )
    fingerprints_df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    expected = [
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if distance(a, b) <= max_distance
    ]
    assert_rows_equal(
        simhash.find_similar_pairs(
            fingerprints_df, max_distance, bucket_limit
        ).distinct(),
        expected,
    )


def test_chain_filter_prunes_candidates_matching_only_on_join_key(spark):
    within_limit = 1 << 24 | 1 << 60
    front_loaded = 3 << 24
    too_distant = UINT64_MASK << 24
    bits_df = create_df(
        spark,
        [
            (to_signed_int64(bits),)
            for bits in (within_limit, front_loaded, too_distant)
        ],
        "bits bigint",
    )
    viability_df = bits_df.select(simhash.chain_is_viable(F.col("bits"), F.lit(0), 2))
    assert [row[0] for row in viability_df.collect()] == [True, False, False]


def test_connected_components_of_permuted_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(200, 300)),
    ]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        find_connected_components(edges_df),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    original, duplicate, unrelated = make_document_rows(
        [prose(1), prose(1).upper(), prose(2)], first_id=5
    )
    same_id_row = (5, prose(3), *original[2:])
    null_id_row = (None, prose(4), *original[2:])
    null_id_duplicate = duplicate
    rows = [
        original,
        original,
        duplicate,
        unrelated,
        same_id_row,
        null_id_row,
        null_id_row,
        (None, *null_id_duplicate[1:]),
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df),
        [original, unrelated, same_id_row, null_id_row],
    )
    group_rows = collect_sorted_by_id(simhash.near_duplicates(docs_df))
    assert len(group_rows) == len(rows)
    assert sorted(str(row.component_id) for row in group_rows[:3]) == [
        "5",
        "None",
        "None",
    ]
