"""Derive table and job dependencies from the active control rows. Table names are case-insensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
)

from loadledger.functions.states import is_active
from loadledger.operators import graph
from loadledger.operators.keyed import join_lookup


def build_dependency_edges(config: DataFrame) -> DataFrame:
    """Build an edge from `src` to `dst` for every active control row that has a source table."""
    active = config.filter(is_active() & isnotnull("src_table1"))
    return active.select(
        lower("src_table1").alias("src"), lower("target_table").alias("dst")
    )


def downstream_impact(config: DataFrame) -> DataFrame:
    """Return the downstream tables affected by a failed or late load of each table, with their distance in hops."""
    paths = graph.shortest_paths(build_dependency_edges(config))
    return paths.select(
        col("src").alias("table_name"), col("dst").alias("downstream_table"), "hops"
    )


def load_order(config: DataFrame) -> DataFrame:
    """Return each table's topological load level. Tables in or downstream of a dependency cycle are `blocked`."""
    return graph.levels(build_dependency_edges(config)).select(
        col("node").alias("table_name"),
        isnull("level").alias("blocked"),
        col("level").alias("load_level"),
    )


def independent_groups(config: DataFrame) -> DataFrame:
    """Assign each active job to a group of jobs that share tables, directly or transitively."""
    table_name = explode(
        array_compact(array(lower("src_table1"), lower("target_table")))
    )
    job_tables = config.filter(is_active()).select("job_name", table_name.alias("node"))
    # Linking a job's tables to one anchor table gives the same connected components as linking every pair.
    anchors = job_tables.groupBy("job_name").agg(F.min("node").alias("anchor"))
    edges = join_lookup(job_tables, anchors, "job_name").select(
        col("anchor").alias("src"), col("node").alias("dst")
    )
    tables = graph.connected_components(edges).withColumnRenamed("node", "anchor")
    jobs = join_lookup(anchors, tables, "anchor", "left").withColumn(
        "component", coalesce("component", "anchor")
    )
    # An isolated table has no component label and is the only table in its group.
    groups = (
        jobs.unionByName(tables, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("job_name").alias("group_name"),
            count("job_name").alias("job_count"),
            greatest(count_if(isnull("job_name")), lit(1)).alias("table_count"),
        )
    )
    return join_lookup(jobs.select("job_name", "component"), groups, "component").drop(
        "component"
    )
