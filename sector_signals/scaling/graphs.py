"""Connected components, shortest paths and PageRank for an undirected graph given as an (``a``, ``b``) edge list.

Every pass is materialized to a table, which keeps query plans short and limits recomputation after an
executor loss to one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sector_signals.scaling.joins import Lookup
from sector_signals.sources.scratch import ScratchTable, frees_scratch, materialize
from sector_signals.tuning import get_tuning_value

_PASSES_PER_HASH = 4
_STEPS_PER_PASS = 5
_MAX_PASSES = 40


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Emit each edge in both directions, scanning the input once."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return links.select(
        inline(directions),
        *[column for column in links.columns if column not in ("a", "b")],
    )


@frees_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``links`` with its ``component``, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every pass merges each node into its
    lowest-hash neighbour, which shrinks even a long chain by a constant factor. The hash seed is reused for a
    few passes so that a star graph collapses in two. Half the passes process only the last few edges, so they
    run in a single partition to avoid shuffles.
    """
    remaining = Lookup(links.select("a", "b"))
    max_coalesce_bytes = get_tuning_value(links.sparkSession, "broadcastBytes") // 32
    parent_lookups: list[Lookup] = []
    while not parent_lookups or not remaining.is_empty:
        edges = (
            remaining.table.coalesce(1)
            if remaining.bytes <= max_coalesce_bytes
            else remaining.table
        )
        parents = Lookup(
            _find_min_neighbours(edges, seed=len(parent_lookups) // _PASSES_PER_HASH)
        )
        parent_lookups.append(parents)
        relabelled = parents.join_ends(edges, "node", ["component"], stored=True)
        endpoints = ("component_a", "component_b")
        contracted = relabelled.select(
            least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
        ).filter("a != b")
        previous = remaining
        remaining = Lookup(contracted.distinct())
        previous.free()
    labels = parent_lookups[0].table
    for parents in parent_lookups[1:]:
        labels = parents.join(
            labels,
            ["component"],
            "left",
            renamed={"node": "component", "component": "merged"},
        )
        labels = labels.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


@frees_scratch
def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest ``source`` and its distance in ``hops`` for each ``node`` in ``links``, using multi-source BFS.

    Ties go to the smallest source, and both columns are null if no source is reachable. The search runs until
    the frontier is empty, and each hop prunes the edge list to edges between unsettled nodes.
    """
    edges = ScratchTable(
        symmetrize_edges(links.select("a", "b")).toDF("node", "neighbour")
    )
    nodes = materialize(edges.rows.select("node").distinct())
    frontier = Lookup(
        nodes.join(sources.select("node").distinct(), "node").withColumn(
            "source", col("node")
        )
    )
    visited = ScratchTable(frontier.table.withColumn("hops", lit(0)))
    hops = 0
    while not frontier.is_empty:
        remaining = frontier.join(
            edges.rows,
            ["neighbour"],
            "left_anti",
            renamed={"node": "neighbour"},
            stored=True,
        )
        remaining = (
            remaining.filter(col("source").isNull()).drop("source")
            if hops
            else remaining
        )
        previous_tables = (edges, frontier)
        edges = ScratchTable(frontier.join(remaining, ["node"], "left"))
        reached = edges.rows.filter(col("source").isNotNull()).groupBy(
            col("neighbour").alias("node")
        )
        frontier = Lookup(reached.agg(F.min("source").alias("source")))
        hops = hops + 1
        visited.append(frontier.table.withColumn("hops", lit(hops)))
        for table in previous_tables:
            table.free()
    return nodes.join(visited.rows, "node", "left")


@frees_scratch
def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``node`` in ``links``, weighting edges by ``weight``.

    Iteration stops once the residuals bound every score's relative error by ``tolerance``. The transition matrix
    of an undirected graph has real eigenvalues, so Chebyshev semi-iteration applies and needs about a quarter
    as many steps as the power method. The edges of high-degree nodes are sharded across tasks to avoid join skew.
    """
    edges = symmetrize_edges(materialize(links.select("a", "b", "weight"))).toDF(
        "node", "target", "weight"
    )
    num_shards = ceil(count("*") / get_tuning_value(links.sparkSession, "rowsPerSalt"))
    nodes = Lookup(
        edges.groupBy("node").agg(
            count("*").alias("degree"),
            F.sum("weight").alias("total"),
            num_shards.alias("shards"),
        )
    )
    num_nodes, total_weight = nodes.table.agg(count("*"), F.sum("total")).first()
    if not num_nodes:
        return nodes.table.select("node", "degree", lit(0.0).alias("score"))

    transitions = _build_transitions(edges, nodes)
    teleport = (1 - damping) / num_nodes
    initial_score = teleport + damping * col("total") / total_weight
    state = nodes.table.select(
        "node",
        "total",
        "shards",
        initial_score.alias("score"),
        initial_score.alias("previous"),
    )
    relaxation = 1.0
    for step in range(1, _STEPS_PER_PASS * _MAX_PASSES + 1):
        state = _propagate_scores(state, transitions, teleport, damping, relaxation)
        relaxation = 1 / (1 - damping**2 * (2 if step == 1 else relaxation) / 4)
        if step % _STEPS_PER_PASS == 0:
            state = materialize(state)
            if _compute_error_bound(state, teleport, damping) <= tolerance:
                return nodes.table.join(state, "node").select(
                    "node", "degree", col("previous").alias("score")
                )
    raise ArithmeticError(f"PageRank did not reach a relative error of {tolerance}.")


def _find_min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    min_hash_node = F.min(least(hash_sort_key("a"), hash_sort_key("b")))["node"]
    return (
        symmetrize_edges(links)
        .groupBy(col("a").alias("node"))
        .agg(min_hash_node.alias("component"))
    )


def _build_transitions(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Compute the transition probability (``share``) from each node to each ``target`` and assign it a ``shard``."""
    transitions = nodes.join(edges, ["node"], stored=True).select(
        "node",
        pmod(xxhash64("target"), "shards").alias("shard"),
        "target",
        (col("weight") / col("total")).alias("share"),
    )
    # Add zero-weight self-loops to carry each node's own state into the next step.
    return materialize(
        transitions.union(nodes.table.select("node", lit(0), "node", lit(0.0)))
    )


def _propagate_scores(
    state: DataFrame,
    transitions: DataFrame,
    teleport: float,
    damping: float,
    relaxation: float,
) -> DataFrame:
    """Run one PageRank step, returning the new ``score`` along with the ``previous`` score and its ``residual``."""

    def self_loop_value(column: str) -> Column:
        return F.max(when(col("node") == col("target"), col(column)))

    power_step = teleport + damping * F.sum(col("score") * col("share"))
    return (
        state.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
        .join(transitions, ["node", "shard"])
        .groupBy("target")
        .agg(
            self_loop_value("total").alias("total"),
            self_loop_value("shards").alias("shards"),
            (
                relaxation * power_step + (1 - relaxation) * self_loop_value("previous")
            ).alias("score"),
            self_loop_value("score").alias("previous"),
            F.abs(power_step - self_loop_value("score")).alias("residual"),
        )
        .withColumnRenamed("target", "node")
    )


def _compute_error_bound(state: DataFrame, teleport: float, damping: float) -> float:
    """Return the tighter of two upper bounds on the relative error of every ``previous`` score.

    If the residuals are below a fraction of the teleport term, the errors are below that fraction of the solution.
    If they are below a multiple of the node weights, which the random walk preserves, the errors are below that
    bound scaled by 1 / (1 - damping).
    """
    teleport_bound = F.max("residual") / teleport
    weight_bound = (
        F.max(col("residual") / col("total"))
        / F.min(F.abs("previous") / col("total"))
        / (1 - damping)
    )
    return state.agg(least(teleport_bound, weight_bound)).first()[0]
