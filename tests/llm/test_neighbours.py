"""Test vantage-point tree search against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm import jobs
from staymart.llm.neighbours import build_index, compute_recall, search
from staymart.llm.vantage_tree import TreeSearch, VantageTree
from tests.compare import assert_same_rows
from tests.llm.rows import table


def vectors(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def brute_force_neighbours(embeddings: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scored = sorted(
            (-math.fsum(a * b for a, b in zip(embeddings[query_id], vector)), vec_id)
            for vec_id, vector in embeddings.items()
            if vec_id != query_id and len(vector) == len(embeddings[query_id])
        )
        neighbours += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        ]
    return neighbours


def walk(matrix: np.ndarray, relaxation: float) -> tuple[set, int]:
    ids = np.arange(len(matrix))
    searcher = TreeSearch(VantageTree.build(ids, matrix, leaf_size=16), 10, relaxation)
    query_ids, neighbour_ids, _ = searcher.nearest(ids[:40], matrix[:40])
    return set(zip(query_ids.tolist(), neighbour_ids.tolist())), searcher.comparisons


@pytest.mark.parametrize("kind", ["unequal lengths", "many ties", "one direction"])
def test_search_is_exact_with_relaxation_one(kind):
    rng = np.random.default_rng(1)
    matrix = {
        "unequal lengths": rng.normal(size=(1500, 5)) * rng.lognormal(size=(1500, 1)),
        "many ties": rng.choice([-1.0, 1.0, 2.0], size=(1500, 6)),
        "one direction": np.outer(rng.normal(size=1500), [1.0, 2.0]),
    }[kind]
    expected = brute_force_neighbours(dict(enumerate(matrix.tolist())), range(40), 10)
    assert walk(matrix, 1)[0] == {
        (query_id, vec_id) for query_id, _, vec_id, _ in expected
    }


def test_higher_relaxation_prunes_more():
    matrix = np.random.default_rng(2).normal(size=(4000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    (exact, comparisons_1), (approx, comparisons_2), (_, comparisons_8) = (
        walk(matrix, factor) for factor in (1, 2, 8)
    )
    assert comparisons_8 < comparisons_2 < comparisons_1 < 40 * len(matrix) / 2
    assert len(approx & exact) >= 0.9 * len(exact)


@pytest.mark.parametrize("dimension", [8, 64])
@pytest.mark.parametrize("spread", [0.0, 0.3, 1.0])
def test_recall_is_robust_to_varying_norms_and_an_outlier(dimension, spread):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(4000, dimension)) * rng.lognormal(
        0, spread, size=(4000, 1)
    )
    matrix[-1] *= 100
    (exact, _), (approx, _) = walk(matrix, 1), walk(matrix, 2)
    assert len(approx & exact) >= 0.9 * len(exact)


def test_search_across_shards_and_blocks_handles_edge_cases(spark):
    rng = np.random.default_rng(3)
    valid = dict(enumerate(rng.integers(1, 4, size=(200, 4)).astype(float).tolist()))
    valid |= dict.fromkeys(range(200, 300), [3.0, 3.0, 3.0, 3.0]) | {
        -20: [1.0],
        -3: [-2.0],
    }
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [-math.inf] * 4,
    ]
    rows = [*valid.items(), (0, valid[0]), (20, [0.5] * 4), (None, [9.0] * 4)]
    vectors_df = vectors(spark, [*rows, *zip(range(400, 600, 20), invalid)])
    index = build_index(vectors_df, shard_rows=100, leaf_size=8)
    actual_df = search(
        index, vectors_df.filter("vec_id % 20 = 0"), k=5, relaxation=1, block_rows=6
    )
    assert_same_rows(
        actual_df, brute_force_neighbours(valid, [n for n in valid if n % 20 == 0], 5)
    )


def test_empty_input(spark):
    empty_df = vectors(spark, [])
    assert search(build_index(empty_df), empty_df).collect() == []


def test_job_meets_recall_threshold(spark, sample_market):
    rows = spark.read.parquet(f"{sample_market}/embeddings.parquet").collect()
    embeddings = {row.vec_id: row.embedding for row in rows}
    exact = [
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            embeddings, range(0, len(embeddings), 20), 20
        )
    ]
    exact = table(spark, exact, query_id=pa.int64(), vec_id=pa.int64())
    assert compute_recall(jobs.nearest_neighbours(spark, sample_market), exact) >= 0.9
