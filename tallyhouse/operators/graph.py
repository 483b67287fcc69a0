"""Connected components and PageRank over a DataFrame of edges."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.joins import (
    LookupTable,
    fits_broadcast,
    lookup,
    join_lookup_tables,
)
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions, compute_task_count

# Iterations between checkpoints. This bounds both the plan depth and the recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5

# With a fixed hash seed, a star graph of any size contracts in two steps, whereas each new seed only halves it.
STEPS_PER_HASH = 5

# Edges processed per task in each iteration.
MIN_EDGES_PER_TASK = 100_000
MAX_EDGES_PER_TASK = 5_000_000

type _JoinByNode = Callable[[DataFrame, DataFrame], DataFrame]


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Expand each undirected edge into two (`node`, `partner`) rows, one per direction."""
    directions = (
        f"struct({a} AS node, {b} AS partner)"
        for a, b in ((src_col, dst_col), (dst_col, src_col))
    )
    return edges.select(F.expr(f"inline(array({', '.join(directions)}))"), *extra_cols)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct `node` with its `component` (the lowest node in it) and `component_size`.

    `edges` must come from `symmetrize_edges`. Uses randomized contraction: at each step, every node merges into
    the node with the lowest hash among itself and its neighbors. Each new hash seed eliminates a constant fraction
    of nodes, even on a long chain, so the number of steps is logarithmic in the graph size (Bögeholz et al., 2020).
    """
    edges = materialize(edges.select("node", "partner"))
    mappings = [materialize(nodes.select("node", *alias_columns(target="node")))]
    # Size the many small jobs that follow for the graph itself, rather than inheriting the upstream partition count.
    num_tasks = compute_task_count(
        edges.sparkSession,
        edges.count() + mappings[0].count(),
        MIN_EDGES_PER_TASK,
        MAX_EDGES_PER_TASK,
    )
    edges, mappings[0] = edges.coalesce(num_tasks), mappings[0].coalesce(num_tasks)
    while not edges.isEmpty():
        seed = (len(mappings) - 1) // STEPS_PER_HASH
        node_key, neighbor_key = (
            f"struct(xxhash64({seed}, {name}) AS lot, {name} AS target)"
            for name in ("node", "partner")
        )
        mapping = materialize(
            edges.groupBy("node").agg(
                *alias_columns(target=f"least({node_key}, min({neighbor_key})).target")
            )
        )
        lookups = [
            LookupTable(mapping, ["node"]),
            LookupTable(mapping.toDF("partner", "partner_target"), ["partner"]),
        ]
        contracted = join_lookup_tables(edges, lookups).select(
            *alias_columns(node="target", partner="partner_target")
        )
        edges = materialize(contracted.filter("node != partner").distinct()).coalesce(
            num_tasks
        )
        mappings.append(mapping.coalesce(num_tasks))

    # Compose the mappings in reverse, starting from the smallest, to keep most of these joins small.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, roots.toDF("target", "root"), ["target"])
        roots = materialize(
            resolved.select("node", *alias_columns(target="coalesce(root, target)"))
        )
    components = roots.groupBy("target").agg(
        *alias_columns(component="min(node)", component_size="count(*)")
    )
    return lookup(roots, materialize(components), ["target"]).drop("target")


def _partition_edges_for_joins(
    edges: DataFrame, nodes: DataFrame, edge_count: int
) -> tuple[DataFrame, _JoinByNode, int]:
    """Return partitioned edges, a function that joins node values without reshuffling them, and a checkpoint interval."""
    spark = edges.sparkSession
    if fits_broadcast(nodes, bulky=True):
        num_tasks = compute_task_count(
            spark, edge_count, MIN_EDGES_PER_TASK, MAX_EDGES_PER_TASK
        )
        # A node's degree is bounded by the node count, so one task can aggregate its edges and no iteration shuffles.
        partitioned = edges.repartition(num_tasks, "partner")
        # All broadcasts since the last checkpoint are held in memory at the same time.
        checkpoint_interval = CHECKPOINT_INTERVAL if fits_broadcast(nodes) else 1
        return (
            partitioned,
            lambda df, node_values: df.join(F.broadcast(node_values), "node"),
            checkpoint_interval,
        )
    hot_keys = HotKeys.find(edges, ["node"])
    join_keys = ["node", *hot_keys.salt_columns]
    partitioned = hot_keys.scatter(edges, ["node"]).repartition(
        get_shuffle_partitions(spark), *join_keys
    )

    def join_by_node(df: DataFrame, node_values: DataFrame) -> DataFrame:
        return df.join(
            hot_keys.replicate(node_values, ["node"]).hint("shuffle_hash"), join_keys
        )

    return partitioned, join_by_node, CHECKPOINT_INTERVAL


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each `node` in `edges` with its degree (`partners`) and PageRank `score`. Scores start equal and sum to 1.

    `edges` must come from `symmetrize_edges` and include a `weight`; a node distributes its score in proportion to it.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy("node").agg(
            *alias_columns(partners="count(*)", total_weight="sum(weight)")
        )
    )
    node_count, edge_count = nodes.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(partners), 0)"
    ).first()
    partitioned, join_by_node, checkpoint_interval = _partition_edges_for_joins(
        edges, nodes, edge_count
    )
    weighted = join_by_node(partitioned, nodes.drop("partners"))
    transitions = (
        weighted.withColumn("share", F.expr("weight / total_weight"))
        .drop("weight", "total_weight")
        .persist()
    )
    try:
        transitions.count()
        scores = nodes.select("node", *alias_columns(score=F.lit(1 / node_count)))
        new_score = alias_columns(
            score=F.lit((1 - damping) / node_count)
            + F.expr("sum(score * share)") * damping
        )
        for iteration in range(1, iterations + 1):
            scores = (
                join_by_node(transitions, scores)
                .groupBy("partner")
                .agg(*new_score)
                .toDF("node", "score")
            )
            if iteration % checkpoint_interval == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return nodes.join(scores, "node").select("node", "partners", "score")
