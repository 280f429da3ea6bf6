"""Graph algorithms over memberships: distinct (member, group) rows, where members of the same group are connected.

Groups are never expanded into all pairwise edges, so a group with a million members takes only a million rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.plans.pruning import SMALL_PAGE_OPTIONS, prune_by_keys
from custory.plans.skew import find_hot_keys, lookup
from custory.plans.staging import new_scratch_path, stage

_STEPS_PER_PLAN = 10


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return (member, component, component_size) for non-isolated members. A component's ID is its smallest member."""
    hubs = memberships.groupBy("group").agg(
        F.min("member").alias("hub"), F.count("*").alias("members")
    )
    star_edges = lookup(memberships, hubs.where(F.col("members") > 1), ["group"])
    return find_components_from_edges(
        star_edges.select(F.col("hub").alias("a"), F.col("member").alias("b"))
    )


def find_components_from_edges(edges: DataFrame) -> DataFrame:
    """Like `find_connected_components`, but for an explicit (a, b) edge list."""
    roots = find_component_roots(edges)
    components = roots.groupBy("root").agg(
        F.min("member").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(roots, components, ["root"]).drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return staged (member, root) rows for the non-isolated nodes of the (a, b) edges. Connected nodes share a root.

    Each pass contracts every node into a leader chosen from its neighbourhood, until no edges remain. A pass shrinks
    the graph by a constant factor regardless of its diameter.
    """
    edges = stage(_normalize_edges(edges))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            stage(_select_leaders(edges, pass_no=len(leader_mappings)))
        )
        edges = stage(_normalize_edges(_relabel_edges(edges, leader_mappings[-1])))

    roots = leader_mappings.pop().withColumnRenamed("leader", "root")
    for step, leaders in enumerate(reversed(leader_mappings), 1):
        with_roots = lookup(
            leaders, roots.withColumnRenamed("member", "leader"), ["leader"], "left"
        )
        roots = with_roots.select("member", F.coalesce("root", "leader").alias("root"))
        if step == len(leader_mappings) or step % _STEPS_PER_PLAN == 0:
            roots = stage(roots)
    return roots


def compute_seed_distances(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (member, hops, origin) per reachable member, where origin is the nearest seed (the smallest on ties).

    Runs a multi-source breadth-first search until the frontier is empty. Each hop reads only the frontier's edges,
    from two sorted copies of the graph, and can only revisit members of the last two frontiers. The cost of a hop is
    therefore independent of the search depth.
    """
    spark = seeds.sparkSession
    scratch_dir = new_scratch_path(seeds.sparkSession, "search")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.options(**SMALL_PAGE_OPTIONS).parquet(f"{scratch_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    def find_neighbours(nodes: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        edges = lookup(
            prune_by_keys(sorted_edges[src_col], nodes, src_col), nodes, [src_col]
        )
        return edges.groupBy(dst_col).agg(F.min("origin").alias("origin"))

    shared_groups = stage(_filter_shared_groups(memberships).drop("group_size"))
    sorted_edges = {
        key: materialize(shared_groups.sortWithinPartitions(key), f"by-{key}")
        for key in ("member", "group")
    }
    hops = 0
    seed_df = seeds.select(
        "member", F.lit(0).cast("bigint").alias("hops"), F.col("member").alias("origin")
    )
    prev_frontier = frontier = materialize(seed_df, "hop-0")
    while not frontier.isEmpty():
        hops += 1
        neighbours = find_neighbours(
            find_neighbours(frontier, "member", "group"), "group", "member"
        )
        unvisited = neighbours.join(
            frontier.union(prev_frontier), "member", "left_anti"
        ).withColumn("hops", F.lit(hops).cast("bigint"))
        prev_frontier = frontier
        frontier = materialize(unvisited.select(seed_df.columns), f"hop-{hops}")
    return spark.read.schema(seed_df.schema).parquet(f"{scratch_dir}/hop-*")


def propagate_scores(
    memberships: DataFrame, seeds: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return (member, is_seed, score) after `steps` iterations of score propagation with restart at the seeds.

    Each iteration averages scores from members to groups and back. Several iterations share one query plan, in which
    the edges are shuffled once in each direction and only non-zero scores are propagated.
    """
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    base_scores = seeds.select("member", F.lit(1.0).alias("base"))
    members = stage(degrees.join(base_scores, "member", "left").fillna({"base": 0.0}))
    shared_groups = stage(_filter_shared_groups(memberships))
    # Single-member groups only return the member's own score, so replace them with one weighted self-loop.
    self_loops = (
        shared_groups.groupBy("member")
        .agg(F.count("*").alias("shared"))
        .join(members, "member")
        .select(
            "member",
            F.concat(F.lit("member:"), "member").alias("group"),
            "base",
            F.lit(1).alias("group_size"),
            (1 - F.col("shared") / F.col("degree")).alias("weight"),
        )
    )
    group_edges = lookup(shared_groups, members, ["member"]).select(
        "member",
        F.concat(F.lit("group:"), "group").alias("group"),
        "base",
        "group_size",
        (1 / F.col("degree")).alias("weight"),
    )
    edges = stage(self_loops.unionByName(group_edges))
    hot_members = find_hot_keys(edges, ["member"])
    hot_groups = find_hot_keys(edges, ["group"])
    out_edges = edges.select("member", "group", "group_size")
    in_edges = edges.drop("group_size")

    scores = members.where(F.col("base") > 0).select(
        "member", F.col("base").alias("score")
    )
    for step in range(steps):
        if step and step % _STEPS_PER_PLAN == 0:
            scores = stage(scores)
        mean = F.sum("score") / F.max("group_size")
        group_means = (
            hot_members.join(out_edges, scores).groupBy("group").agg(mean.alias("mean"))
        )
        score = (1 - damping) * F.max("base") + damping * F.sum(
            F.col("mean") * F.col("weight")
        )
        scores = (
            hot_groups.join(in_edges, group_means)
            .groupBy("member")
            .agg(score.alias("score"))
        )
    return members.join(scores, "member", "left").select(
        "member",
        (F.col("base") > 0).alias("is_seed"),
        F.least(F.coalesce("score", "base"), F.lit(1.0)).alias("score"),
    )


def _filter_shared_groups(memberships: DataFrame) -> DataFrame:
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("group_size"))
    return lookup(memberships, group_sizes.where(F.col("group_size") > 1), ["group"])


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.where(F.col("a") != F.col("b")).distinct()


def _select_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    """Select each node's leader: the lowest-ranked of the node and its neighbours.

    Even passes rank by node ID, which collapses stars. Odd passes rank by hash, which shortens chains.
    """

    def rank(node_col: str) -> Column:
        priority = F.xxhash64(node_col, F.lit(pass_no)) if pass_no % 2 else F.lit(0)
        return F.struct(priority.alias("priority"), F.col(node_col).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("member"),
        F.least(rank("a"), rank("b")).alias("rank"),
    )
    return endpoints.groupBy("member").agg(F.min("rank")["node"].alias("leader"))


def _relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        joined = find_hot_keys(edges, [endpoint]).join(
            relabelled, leaders.withColumnRenamed("member", endpoint)
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return relabelled
