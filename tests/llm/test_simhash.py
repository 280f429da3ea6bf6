import math
import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from custory.llm.golay import build_syndrome_table, compute_lsh_keys
from custory.llm.simhash import (
    build_fingerprint_edges,
    find_near_duplicate_groups,
    without_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import make_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_syndrome_table_matches_perfect_golay_code():
    table = build_syndrome_table()
    assert np.bincount(np.bitwise_count(table[:, 0])).tolist() == [1, 23, 253, 1_771]
    assert np.bincount((table >= 0).sum(axis=1))[[1, 6]].tolist() == [277, 1_771]


@pytest.mark.parametrize("seed", range(6))
def test_fingerprints_within_hamming_distance_three_share_lsh_key(seed):
    centre = random.Random(seed).getrandbits(64) if seed else 0
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    keys, row_indices = compute_lsh_keys(
        np.array([to_signed_int64(centre ^ mask) for mask in flip_masks]),
        build_syndrome_table(),
    )
    assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        flip_masks
    )


def test_lsh_collision_rate_for_random_pairs_is_below_one_in_two_million():
    keys, _ = compute_lsh_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000),
        build_syndrome_table(),
    )
    assert len(keys) - len(set(keys.tolist())) < math.comb(20_000, 2) / 2_000_000


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(3, 1_024), (3, 8), (1, 8)])
def test_edge_components_match_brute_force_even_with_hot_keys(
    spark, max_distance, bucket_size
):
    rng = random.Random(bucket_size)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 6)))
        for _ in range(400)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = make_df(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint bigint"
    )
    expected_edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    )
    edges = build_fingerprint_edges(
        fingerprints_df, max_distance, bucket_size
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(
    spark, tiny_limits
):
    words = generate_text(1, 1_500).split()
    rows = [(100 - i, " ".join(words[i * 2 :])) for i in range(30)] + [
        (i, generate_text(2, 50)) for i in range(20)
    ]
    rows += [
        (20, generate_text(2, 50).replace("a", "A").replace(" ", "\t ")),
        (None, generate_text(2, 50)),
        (21, "two words"),
    ]
    rows += EDGE_CASE_DOCS
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = reference_connected_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3),
    )
    assert max(map(len, groups.values())) > 3
    min_ids = {
        v: min(
            (
                doc_id
                for doc_id, w in doc_fingerprints
                if w in groups[v] and doc_id is not None
            ),
            default=None,
        )
        for v in fingerprints
    }

    docs_df = with_conflicting_columns(documents(spark, rows))
    assert sort_rows(find_near_duplicate_groups(docs_df).collect()) == sort_rows(
        (doc_id, v, min_ids[v]) for doc_id, v in doc_fingerprints
    )
    deduplicated_df = without_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [
        (min_ids[value],) for value in fingerprints if value == min(groups[value])
    ]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        expected_ids
    )
