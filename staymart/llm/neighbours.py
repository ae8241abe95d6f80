"""Approximate nearest-neighbour search by inner product, using one vantage-point tree per shard.

Rows are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not
cause skew. Each tree is built once. Each task then searches one tree with one block of queries,
which bounds task memory regardless of the size of either table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from staymart.llm.tasks import to_matrix, prepare_executors
from staymart.llm.vantage_tree import TreeSearch, VantageTree
from staymart.operators.ranking import top_per_group
from staymart.sources.scratch import materialise

# Queries per tree traversal. Small enough that the candidates fit in memory even if all scores tie.
_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _assign_groups(
    df: DataFrame, group_size: int, group_col: str
) -> tuple[DataFrame, int]:
    """Hash rows into groups of about `group_size`; return the DataFrame and the group count."""
    num_groups = max(1, -(-df.count() // group_size))
    return (
        df.withColumn(group_col, pmod(xxhash64("vec_id"), lit(num_groups)).cast("int")),
        num_groups,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _group_by_dimension(
    table: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, ids, vectors), keeping the lexicographically greatest vector per id."""
    dimensions = pc.list_value_length(table["embedding"])
    for dimension in pc.unique(dimensions).to_pylist():
        group = table.filter(pc.equal(dimensions, dimension))
        ids = group["vec_id"].to_numpy()
        vectors = to_matrix(group["embedding"], dimension)
        if len(np.unique(ids)) < len(ids):
            desc_order = np.lexsort(-vectors.T[::-1])
            ids = ids[desc_order]
            vectors = vectors[desc_order]
        ids, first_idx = np.unique(ids, return_index=True)
        yield dimension, ids, vectors[first_idx]


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, leaf_size: int = 128
) -> DataFrame:
    """Build an index table (`shard`, `dimension`, `tree`) from (`vec_id`, `embedding`) rows.

    The index can be persisted and reused across searches. Rows with a null id are skipped, as are
    vectors that are null, empty, all zero or contain a null or non-finite value. Rows are
    deduplicated by id.
    """
    prepare_executors(vectors.sparkSession)

    def build_shard_trees(key: tuple, table: pa.Table) -> pa.Table:
        trees = {
            dimension: VantageTree.build(ids, matrix, leaf_size).to_bytes()
            for dimension, ids, matrix in _group_by_dimension(table)
        }
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(trees)),
                "dimension": pa.array(list(trees), pa.int32()),
                "tree": list(trees.values()),
            }
        )

    sharded_df, _ = _assign_groups(_filter_valid_vectors(vectors), shard_rows, "shard")
    schema = "shard int, dimension int, tree binary"
    return materialise(
        sharded_df.groupBy("shard").applyInArrow(build_shard_trees, schema),
        maxRecordsPerFile=1,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 2.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Find the approximate top `k` neighbours of each query by inner product.

    Returns `query_id`, `rank` (1-based), `vec_id` and the exact `score`; ties go to the smaller id.
    Results exclude the query's own id and vectors of a different dimension, so a query may have
    fewer than `k` rows. Queries that `build_index` would skip return no rows. A `relaxation` of 1
    gives an exact search; larger values prune more and may miss neighbours (see `compute_recall`).
    """
    if relaxation < 1 or k < 1:
        raise ValueError("k and relaxation must be at least 1")
    prepare_executors(index.sparkSession)

    def search_shard(trees: pa.Table, query_block: pa.Table) -> pa.Table:
        batches = []
        trees_by_dim = dict(zip(trees["dimension"].to_pylist(), trees["tree"]))
        for dimension, ids, matrix in _group_by_dimension(query_block):
            if dimension in trees_by_dim:
                searcher = TreeSearch(
                    VantageTree.from_bytes(trees_by_dim[dimension].as_py()),
                    k,
                    relaxation,
                )
                for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                    batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
                    columns = list(
                        searcher.nearest(ids[batch_slice], matrix[batch_slice])
                    )
                    batches.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
        return pa.Table.from_batches(batches, _RESULT_SCHEMA)

    query_blocks, num_blocks = _assign_groups(
        _filter_valid_vectors(queries), block_rows, "block"
    )
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    tree_groups = index.withColumn("block", _explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    query_blocks = query_blocks.withColumn("shard", _explode_range(num_shards)).groupBy(
        "shard", "block"
    )
    candidates_df = tree_groups.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    ranked_df = top_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", col("rank").cast("int"), "vec_id", "score")


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found in `approx_df`, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits_df = approx_df.select(*join_keys, lit(1.0).alias("hit"))
    joined_df = (
        exact_df.select(*join_keys).join(hits_df, join_keys, "left").fillna(0.0, "hit")
    )
    return joined_df.agg(coalesce(avg("hit"), lit(1.0))).first()[0]
