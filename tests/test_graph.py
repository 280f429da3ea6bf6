"""Tests comparing graph algorithms and the similarity join with brute-force reference implementations."""

import random
from itertools import combinations

import pytest
from custory.plans import graph
from custory.session import BUCKET_SIZE
from tests.support import make_df, collect_sorted_rows, settings


def make_graph_edges() -> list[tuple[str, str]]:
    """Build (member, group) edges for a long chain with shuffled IDs, an attached star and several small components."""
    rng = random.Random(2)
    chain = [f"c{n}" for n in rng.sample(range(100), 24)]
    chain_edges = [
        (member, f"link{n}")
        for n in range(len(chain) - 1)
        for member in chain[n : n + 2]
    ]
    star_edges = [
        (member, "star") for member in [chain[3], *(f"s{n}" for n in range(12))]
    ]
    random_edges = [
        (f"p{rng.randrange(30)}", f"g{rng.randrange(30)}") for _ in range(35)
    ]
    return sorted({*chain_edges, *star_edges, *random_edges})


def compute_hop_distances(
    start: str, memberships: list[tuple[str, str]]
) -> dict[str, int]:
    distances, frontier = {}, {start}
    for distance in range(len(memberships)):
        distances |= dict.fromkeys(frontier, distance)
        groups = {group for member, group in memberships if member in frontier}
        frontier = {member for member, group in memberships if group in groups} - set(
            distances
        )
    return distances


def make_memberships_df(spark, edges):
    return make_df(
        spark,
        [{"member": member, "group": group} for member, group in edges],
        "member string, group string",
    )


def test_connected_components_match_brute_force(spark):
    edges = make_graph_edges()
    distances_by_member = {
        member: compute_hop_distances(member, edges) for member, _ in edges
    }
    components_df = graph.find_connected_components(make_memberships_df(spark, edges))
    assert collect_sorted_rows(components_df) == [
        (member, min(reachable), len(reachable))
        for member, reachable in distances_by_member.items()
        if len(reachable) > 1
    ]


def test_connected_components_handle_long_chain_and_large_hub(spark):
    chain = [f"c{n:04}" for n in random.Random(5).sample(range(3_000), 3_000)]
    chain_edges = [
        (member, f"link{n}")
        for n in range(len(chain) - 1)
        for member in chain[n : n + 2]
    ]
    hub = [f"h{n:04}" for n in range(5_000)]
    components_df = graph.find_connected_components(
        make_memberships_df(spark, [*chain_edges, *((member, "hub") for member in hub)])
    )
    assert collect_sorted_rows(components_df) == [
        (member, min(component), len(component))
        for component in (chain, hub)
        for member in sorted(component)
    ]


def test_seed_distances_match_brute_force(spark):
    edges = make_graph_edges()
    seeds = ["s7", "s2", "p3", "p11", "alone"]
    distances_by_seed = {seed: compute_hop_distances(seed, edges) for seed in seeds}
    members = sorted(
        {member for distances in distances_by_seed.values() for member in distances}
    )
    expected = [
        (
            member,
            *min(
                (distances[member], seed)
                for seed, distances in distances_by_seed.items()
                if member in distances
            ),
        )
        for member in members
    ]
    assert max(hops for _, hops, _ in expected) > 16
    seeds_df = make_df(spark, [{"member": seed} for seed in seeds], "member string")
    distances_df = graph.compute_seed_distances(
        make_memberships_df(spark, edges), seeds_df
    )
    assert collect_sorted_rows(distances_df) == expected


def similar_address_data(spark):
    """Return a DataFrame of synthetic email addresses and the pairs with trigram Jaccard similarity of at least 0.8."""
    rng = random.Random(5)
    addresses = sorted(
        {
            "".join(rng.choices("abc", k=rng.randrange(5, 12))) + "@mail.test"
            for _ in range(300)
        }
    )
    trigrams = {
        address: {address[n : n + 3] for n in range(len(address) - 2)}
        for address in addresses
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    return make_df(
        spark, [{"text": address} for address in addresses], "text string"
    ), [pair for pair in scored_pairs if pair[2] >= 0.8]
