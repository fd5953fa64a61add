"""Graph algorithms on an edge list (`src`, `dst`), implemented as iterative joins and aggregations.

Each iteration is materialized to shared scratch space, which truncates the lineage and gives Spark size statistics for
the next iteration's joins. Every algorithm runs to convergence, regardless of graph depth. A node's neighbours are
never collected in one place, so the cost of a high-degree node is proportional to its edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loadledger.operators.keyed import count_per_key, join_lookup
from loadledger.scratch import Scratch, checkpoint

STRIDES_PER_PASS = 6
# The stride is only doubled while that produces at most this many walks per original edge.
MAX_GROWTH_FACTOR = 16
PATHS_PER_TASK = 1 << 22


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("src") != col("dst")).select("src", "dst").distinct()


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length in `hops` from each `src` to every other reachable node `dst`.

    Once all distances up to n are known, any shortest path of up to 2n hops is either known or a path of exactly n hops
    followed by a known one. The search depth doubles each iteration, so a depth of d takes about log2(d) iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        new_paths, max_hops = scratch.stage_measured(
            _clean_edges(edges).withColumn("hops", lit(1)), F.max("hops")
        )
        paths, depth = new_paths, 1
        while max_hops == depth:
            prefixes = new_paths.filter(col("hops") == depth).select(
                "src", col("dst").alias("via")
            )
            suffixes = paths.select(
                col("src").alias("via"), "dst", (col("hops") + depth).alias("hops")
            )
            joined = (
                join_paths_salted(prefixes, suffixes, scratch)
                .filter(col("src") != col("dst"))
                .drop("via")
            )
            shortest = (
                paths.unionByName(joined)
                .groupBy("src", "dst")
                .agg(F.min("hops").alias("hops"))
            )
            new_paths, max_hops = scratch.stage_measured(
                shortest.filter(col("hops") > depth), F.max("hops")
            )
            paths, depth = paths.unionByName(new_paths), depth * 2
        return checkpoint(paths)


def join_paths_salted(
    prefixes: DataFrame, suffixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join paths on `via`, salting high-degree nodes because Spark can't detect skew caused by join fan-out."""
    num_salts = least(
        ceil(col("ins").cast("double") * col("outs") / PATHS_PER_TASK), col("ins")
    )
    salt_counts = count_per_key("via", ins=prefixes, outs=suffixes).select(
        "via", num_salts.alias("salts")
    )
    hubs, hub_count = scratch.stage_counted(salt_counts.filter("salts > 1"))
    if not hub_count:
        return prefixes.join(suffixes, "via")
    prefixes, suffixes = (
        join_lookup(df, hubs, "via", "left").fillna({"salts": 1})
        for df in (prefixes, suffixes)
    )
    prefixes = prefixes.withColumn("salt", pmod(xxhash64("src"), "salts"))
    suffixes = suffixes.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    # An explicit partition count stops AQE from coalescing the salted partitions, which are small in bytes.
    num_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefixes, suffixes = (
        df.drop("salts").repartition(num_partitions, "via", "salt")
        for df in (prefixes, suffixes)
    )
    return prefixes.join(suffixes, ["via", "salt"]).drop("salt")


def levels(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `level`: the length of the longest path to it, or null if reachable from a cycle.

    After propagating for k hops, levels below k are final and all other nodes are at level k. If level k - 1 is empty,
    those remaining nodes would never converge. The stride doubles between iterations, unless a high-degree node would
    produce too many pairs, so even very deep graphs need few iterations. Self-loops don't count as cycles.
    """
    with Scratch(edges.sparkSession) as scratch:
        walks, edge_count = scratch.stage_counted(_clean_edges(edges))
        node_levels = scratch.stage(_get_nodes(edges).withColumn("level", lit(0)))
        self_loops = node_levels.selectExpr("node", "node AS dst", "0 AS rise")
        stride, depth = 1, 0
        while True:
            transitions = walks.selectExpr(
                "src AS node", "dst", f"{stride} AS rise"
            ).unionByName(self_loops)
            for _ in range(STRIDES_PER_PASS):
                candidates = join_lookup(transitions, node_levels, "node").selectExpr(
                    "dst AS node", "level + rise AS level"
                )
                node_levels = candidates.groupBy("node").agg(
                    F.max("level").alias("level")
                )
            depth += STRIDES_PER_PASS * stride
            top_levels_agg = collect_set(when(col("level") >= depth - 1, col("level")))
            node_levels, top_levels = scratch.stage_measured(
                node_levels, top_levels_agg
            )
            if len(top_levels) < 2:
                return checkpoint(
                    node_levels.withColumn("level", nullif("level", lit(depth)))
                )
            if _count_two_step_walks(walks) <= MAX_GROWTH_FACTOR * edge_count:
                walks, stride = scratch.stage(_two_step_walks(walks)), stride * 2


def _count_two_step_walks(edges: DataFrame) -> float:
    degrees = count_per_key(
        "via", ins=edges.selectExpr("dst AS via"), outs=edges.selectExpr("src AS via")
    )
    return degrees.agg(expr("sum(double(ins) * outs)")).first()[0] or 0.0


def _two_step_walks(edges: DataFrame) -> DataFrame:
    first_hop = edges.withColumnRenamed("dst", "via")
    second_hop = edges.withColumnRenamed("src", "via")
    return join_lookup(first_hop, second_hop, "via").select("src", "dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that shares an edge with another node with its weakly connected `component`.

    Each iteration contracts the graph by merging every node into its lowest-hash neighbour (itself included) and
    relabelling the edges. With a new hash seed each time, any graph shrinks by a constant factor per iteration in
    expectation (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining, edge_count = scratch.stage_counted(_to_undirected(edges))
        leader_maps = []
        while edge_count or not leader_maps:
            leader_map = scratch.stage(
                _choose_leaders(remaining, seed=len(leader_maps))
            )
            leader_maps.append(leader_map)
            contracted_edges = _replace_with_leaders(
                _replace_with_leaders(remaining, "src", leader_map), "dst", leader_map
            )
            remaining, edge_count = scratch.stage_counted(
                _to_undirected(contracted_edges)
            )
        labels = leader_maps.pop()
        for leader_map in reversed(leader_maps):
            labels = _replace_with_leaders(leader_map, "leader", labels)
        return checkpoint(labels.withColumnRenamed("leader", "component"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    return _clean_edges(
        edges.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, choice)"
    )
    leader_map = candidates.groupBy("node").agg(
        expr(f"min_by(choice, (xxhash64({seed}, choice), choice)) AS leader")
    )
    # One step of pointer jumping (to the leader's own leader) roughly halves the number of iterations.
    return _replace_with_leaders(leader_map, "leader", leader_map)


def _replace_with_leaders(
    rows: DataFrame, column: str, leader_map: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmapped nodes unchanged."""
    leaders = leader_map.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    return (
        join_lookup(rows, leaders, column, "left")
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )
