"""Graph algorithms on an edge DataFrame of ``source`` and ``target`` ids.

Trading networks have high-degree hubs, so these algorithms never collect adjacency lists or enumerate neighbour
pairs. Iterations are checkpointed to shared storage to truncate lineage and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    named_struct,
    posexplode,
    struct,
    when,
)

from tallyward.operators.relational import count_duplicates, join_lookup, union_all
from tallyward.scratch import IterationCheckpointer, materialize

_ITERATIONS_PER_CHECKPOINT = 5

# Stop trimming once a pass retains this fraction: it is only an optimization, and a long chain takes a pass per edge.
_TRIM_CONVERGENCE_RATIO = 0.95


def _make_edge(source: Column | str, target: Column | str) -> Column:
    return named_struct(lit("source"), source, lit("target"), target)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.select(
        inline(array(_make_edge("source", "target"), _make_edge("target", "source")))
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Count the ``outgoing`` and ``incoming`` edges of each ``node``."""
    endpoints = edges.select(posexplode(array("source", "target")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("outgoing"),
        count_if(col("end") == 1).alias("incoming"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is connected to another node with the minimum id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. Edges point from the higher id to the lower, the edge count
    never grows, and even a long chain converges in a logarithmic number of iterations.
    """
    oriented_edges = edges.select(
        greatest("source", "target").alias("source"),
        least("source", "target").alias("target"),
    )
    checkpointer = IterationCheckpointer()
    links = checkpointer.advance(
        oriented_edges.filter(col("source") != col("target")).distinct
    )
    while not _is_star_forest(links):
        links = checkpointer.advance(_small_star, _large_star(links))
    roots = links.select("target", "target").distinct()
    return links.union(roots).toDF("node", "component")


def _is_star_forest(links: DataFrame) -> bool:
    is_leaf = (col("outgoing") == 1) & (col("incoming") == 0)
    return compute_degrees(links).filter(~is_leaf & (col("outgoing") > 0)).isEmpty()


def _get_min_targets(links: DataFrame) -> DataFrame:
    return links.groupBy("source").agg(F.min("target").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        links, _get_min_targets(links).toDF("target", "least"), "target", "left"
    )
    return joined.select(
        "source", coalesce("least", "target").alias("target")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its lower-id neighbours to its minimum neighbour."""
    joined = join_lookup(links, _get_min_targets(links), "source", "left")
    source = when(col("target") == col("least"), col("source")).otherwise(col("target"))
    return joined.select(
        source.alias("source"), col("least").alias("target")
    ).distinct()


def find_shortest_cycles(edges: DataFrame, max_length: int) -> DataFrame:
    """Return each ``node`` on a directed cycle of at most ``max_length`` edges, with its shortest cycle ``length``.

    ``edges`` must be distinct and free of self-loops. Nodes with zero in-degree or out-degree are trimmed first.
    Lengths are then tried in ascending order, each only for unresolved nodes. In a dense graph, where deep
    searches would visit every node, short cycles therefore terminate the search early.
    """
    edges, nodes = _trim_acyclic_edges(edges)
    checkpointer = IterationCheckpointer()
    nodes = nodes.withColumn("length", lit(None).cast("int"))
    for length in range(min(3, max_length), max_length + 1):
        min_unresolved_degree = F.min(when(col("length").isNull(), col("degree")))
        total, resolved, min_degree = nodes.agg(
            count("*"), count("length"), min_unresolved_degree
        ).first()
        if resolved == total:
            break
        nodes = checkpointer.advance(
            _with_cycle_lengths,
            nodes,
            edges,
            length,
            total / (total - resolved),
            min_degree,
        )
    return nodes.filter(col("length").isNotNull()).select("node", "length")


def _trim_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges that may be part of a cycle, and their nodes with each node's ``degree``."""

    def find_candidate_nodes(links: DataFrame) -> DataFrame:
        nodes = compute_degrees(links).filter(
            (col("outgoing") > 0) & (col("incoming") > 0)
        )
        return materialize(
            nodes.select("node", (col("outgoing") + col("incoming")).alias("degree"))
        )

    def trim_edges(links: DataFrame) -> DataFrame:
        nodes = find_candidate_nodes(links).select("node")
        return links.join(nodes.toDF("target"), "target", "left_semi").join(
            nodes.toDF("source"), "source", "left_semi"
        )

    checkpointer = IterationCheckpointer()
    edge_count = edges.count()
    while True:
        edges = checkpointer.advance(trim_edges, edges)
        previous_count = edge_count
        if (edge_count := edges.count()) >= _TRIM_CONVERGENCE_RATIO * previous_count:
            return edges, find_candidate_nodes(edges)


def _with_cycle_lengths(
    nodes: DataFrame,
    edges: DataFrame,
    length: int,
    boost: float,
    lowest_open_degree: int,
) -> DataFrame:
    """Fill in the cycle length for unresolved nodes on a cycle of at most ``length`` edges.

    Each cycle is searched only from its highest-ranked node, through lower-ranked ones. Ranking by degree makes hubs
    origins but rarely intermediate nodes, which avoids pairing their suppliers with their buyers. Unresolved nodes
    are weighted by ``boost``, which grows as fewer remain, and nodes ranked below all of them are not used as origins.
    """
    priority = col("degree") * when(col("length").isNull(), boost).otherwise(1.0)
    ranks = nodes.select(
        "node", struct(priority.alias("merit"), col("node").alias("id"))
    )
    for endpoint in ("source", "target"):
        edges = edges.join(ranks.toDF(endpoint, f"ranked_{endpoint}"), endpoint)
    directions = array(
        _make_edge("ranked_source", "ranked_target"),
        _make_edge("ranked_target", "ranked_source"),
    )
    hops = edges.select(posexplode(directions).alias("direction", "hop"))
    hops = materialize(
        hops.select(
            "hop.source", "hop.target", (col("direction") == 0).alias("is_forward")
        )
    )
    cycles = _find_closed_walks(
        hops, col("source.merit") >= lowest_open_degree * boost, length
    )
    return (
        union_all([nodes, cycles])
        .groupBy("node")
        .agg(*(F.min(name).alias(name) for name in ("degree", "length")))
    )


def _find_closed_walks(
    hops: DataFrame, is_origin: Column, max_length: int
) -> DataFrame:
    """Return each ``node`` reached by both forward and backward BFS from an origin, with the closed walk ``length``.

    Beyond half of ``max_length``, each search is pruned to the nodes already visited in the opposite direction.
    """
    state_key = ["origin", "node", "is_forward"]

    def filter_reachable(
        df: DataFrame, visited: DataFrame, steps_left: int
    ) -> DataFrame:
        return_paths = visited.filter(col("steps") <= steps_left).withColumn(
            "is_forward", ~col("is_forward")
        )
        return df.join(return_paths, state_key, "left_semi")

    frontier = (
        hops.filter(is_origin & (col("target") < col("source")))
        .toDF(*state_key)
        .withColumn("steps", lit(1))
    )
    visited = frontier
    for steps in range(2, max_length):
        if 2 * (steps - 1) == max_length:
            frontier = filter_reachable(frontier, visited, steps - 1)
        candidates = (
            frontier.withColumnRenamed("node", "source")
            .join(hops, ["source", "is_forward"])
            .filter(col("target") < col("origin"))
            .select("origin", col("target").alias("node"), "is_forward")
            .distinct()
        )
        if 2 * steps > max_length:
            candidates = filter_reachable(candidates, visited, max_length - steps)
        frontier = materialize(
            candidates.join(visited, state_key, "left_anti").withColumn(
                "steps", lit(steps)
            )
        )
        visited = visited.unionByName(frontier)
    return (
        visited.groupBy("origin", "node")
        .agg(F.sum("steps").cast("int").alias("length"), count("*").alias("directions"))
        .filter((col("directions") == 2) & (col("length") <= max_length))
        .select(explode(array("origin.id", "node.id")).alias("node"), "length")
    )


def propagate_scores(
    edges: DataFrame, seeds: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Propagate scores from ``seeds`` (distinct ``node`` ids) over ``edges``, which must include both directions.

    Seeds start at 1 and other nodes at 0. Each iteration sets a node's score to ``damping`` times the mean score of
    its neighbours plus ``1 - damping`` times its initial score. Returns node, neighbours, is_seed and score.
    """
    seed_scores = seeds.withColumn("start", lit(1.0))
    nodes = count_duplicates(
        edges.select(col("source").alias("node")), "neighbours"
    ).join(seed_scores, "node", "left")
    # Use numeric surrogate ids: every iteration sorts and hashes them, which is much cheaper than with strings.
    nodes = materialize(
        nodes.fillna({"start": 0.0}).withColumn("number", monotonically_increasing_id())
    )
    links = materialize(
        edges.join(
            nodes.select("node", "number", "start").toDF("source", "listener", "start"),
            "source",
        )
        .join(nodes.select("node", "number").toDF("target", "number"), "target")
        .select("listener", "start", "number")
    )
    checkpointer = IterationCheckpointer()
    scores = nodes.select("number", col("start").alias("score"))
    new_score = (1 - damping) * F.max("start") + damping * avg("score")

    def update_scores(previous_scores: DataFrame) -> DataFrame:
        return (
            join_lookup(links, previous_scores, "number")
            .groupBy("listener")
            .agg(new_score)
            .toDF("number", "score")
        )

    for iteration in range(1, iterations + 1):
        should_checkpoint = (
            iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations
        )
        scores = (
            checkpointer.advance(update_scores, scores)
            if should_checkpoint
            else update_scores(scores)
        )
    return nodes.join(scores, "number").select(
        "node", "neighbours", (col("start") > 0).alias("is_seed"), "score"
    )
