"""Graph reachability over edge tables in a logarithmic number of iterations.

Each iteration is materialised in the shared scratch directory, which truncates lineage and limits
recomputation after executor loss to part of one iteration. The loops run until convergence, with no
depth limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from staymart.operators.joins import left_join
from staymart.sources.scratch import materialise


def _relabel(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    lookup_df = leaders_df.select(
        col("node").alias(column), col("leader").alias("_new")
    )
    joined_df = left_join(df, lookup_df, [column])
    return joined_df.withColumn(column, coalesce("_new", column)).drop("_new")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialise(
        edges_df.filter(col("a") != col("b")).select(*endpoints).distinct()
    )


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    directed_edges = array(
        struct(col("a").alias("node"), col("b").alias("other")),
        struct(col("b").alias("node"), col("a").alias("other")),
    )

    def sort_key(name: str):
        return struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("id"))

    min_key = F.min(least(sort_key("node"), sort_key("other")))
    leaders_df = (
        edges_df.select(inline(directed_edges))
        .groupBy("node")
        .agg(min_key["id"].alias("leader"))
    )
    return materialise(leaders_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in the (`a`, `b`) edges to its component's `leader`, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration merges nodes
    into neighbours, removing a constant fraction in expectation regardless of graph topology or id
    order. The mappings are then composed in reverse, starting from the last and smallest.
    """
    edges_df = _deduplicate_edges(edges_df)
    mappings = []
    while not mappings or not edges_df.isEmpty():
        leaders_df = _elect_leaders(edges_df, seed=len(mappings))
        mappings.append(leaders_df)
        edges_df = _deduplicate_edges(
            _relabel(_relabel(edges_df, "a", leaders_df), "b", leaders_df)
        )
    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = _relabel(mapping_df, "leader", components_df)
    return components_df


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Resolve the (`node`, `parent`) edges of a forest to (`node`, `root`, `depth`).

    Uses pointer doubling: each iteration joins every pointer to its target's pointer, so chains of
    length n resolve in log2(n) iterations. The edges must not form a cycle.
    """
    pointers_df = materialise(
        edges_df.select(
            "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
        )
    )
    jump_length = 1
    while not pointers_df.filter(col("depth") == jump_length).isEmpty():
        next_hop_df = pointers_df.toDF("root", "_next", "_further")
        pointers_df = materialise(
            left_join(pointers_df, next_hop_df, ["root"]).select(
                "node",
                coalesce("_next", "root").alias("root"),
                (col("depth") + coalesce("_further", lit(0))).alias("depth"),
            )
        )
        jump_length *= 2
    return pointers_df
