"""Test the generic operators against brute-force results and check how they handle key skew."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from staymart.operators.graphs import connected_components, find_roots
from staymart.operators.joins import HOT_ROWS, left_join, salted_left_join
from staymart.operators.nearest import nearest_match
from staymart.operators.quantiles import MEDIAN, with_cumulative_weights, quantile
from staymart.operators.ranking import (
    max_row_per_key,
    number_rows,
    number_rows_per_group,
)
from tests.compare import assert_same_rows, physical_plan


@pytest.fixture
def shuffling(spark):
    """A session with auto-broadcast and partition coalescing disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_dataframe(session, hot_key, count=90_000):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 5000)
    return session.range(count, numPartitions=48).withColumn("key", key.cast("string"))


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_across_partitions(shuffling, hot_key):
    df = make_skewed_dataframe(shuffling, hot_key, count=3 * HOT_ROWS)
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
    salted_df = salted_left_join(df, key_counts_df, ["key"], "size")
    unsalted_df = left_join(df, key_counts_df, ["key"])
    assert get_largest_partition_share(unsalted_df) > 1 / 3
    assert get_largest_partition_share(salted_df) < 1 / 8
    assert_same_rows(salted_df, unsalted_df)


def test_aqe_splits_skewed_partitions_when_joining_to_aggregate(shuffling):
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    shuffling.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    shuffling.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    df = make_skewed_dataframe(shuffling, 7)
    joined_df = left_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in physical_plan(joined_df)


def test_max_row_per_key_ranks_nulls_lowest_and_prunes_before_shuffle(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", None, "z"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows * 2, "key string, first long, second string")
    max_rows_df = max_row_per_key(df, ["key"], ["first", "second"])
    assert "row_number(), 1, Partial" in physical_plan(max_rows_df)
    assert_same_rows(max_rows_df, [("a", 2, "b"), (None, None, None)])


def test_number_rows_per_group_is_consecutive_across_bands(shuffling):
    group_key = when(col("id") % 2 == 0, "even")
    df = shuffling.range(200).select(
        "id", group_key.alias("key"), (col("id") % 7).alias("band")
    )
    numbered_df = number_rows_per_group(df, ["key"], "band", ["id"], "place")
    expected = [
        (value, row_number, 100)
        for start in (0, 1)
        for row_number, value in enumerate(
            sorted(range(start, 200, 2), key=lambda n: n % 7), 1
        )
    ]
    assert_same_rows(numbered_df.select("id", "place", "group_size"), expected)


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_number_rows_is_consecutive_across_partitions(shuffling, count):
    numbered_df = number_rows(shuffling.range(count), [desc("id")], "place")
    assert_same_rows(numbered_df, [(count - value, value) for value in range(count)])


def test_weighted_quantiles_match_quantiles_of_repeated_values(spark):
    rng = random.Random(1)
    groups = {
        group: {value: rng.randint(1, 4) for value in rng.sample(range(-9, 99), size)}
        for group, size in enumerate([*range(1, 7)] * 10)
    }
    rows = [
        (group, *entry)
        for group, weights in groups.items()
        for entry in weights.items()
    ]
    rows += [(group, None, 3) for group in [*groups, None]]
    histogram = spark.createDataFrame(rows, "key long, value long, weight long")
    probabilities = [Fraction(0), Fraction(1, 4), MEDIAN, Fraction(9, 10), Fraction(1)]
    grouped = with_cumulative_weights(histogram, ["key"], "value", "weight").groupBy(
        "key"
    )
    expected = [
        (
            group,
            *np.quantile(
                np.repeat([*weights], [*weights.values()]), [*map(float, probabilities)]
            ),
        )
        for group, weights in groups.items()
    ]
    expected.append((None,) * 6)
    assert_same_rows(
        grouped.agg(*(quantile("value", p) for p in probabilities)), expected
    )


@pytest.mark.parametrize(("extra", "median"), [(0, 15.0), (1, 20.0), (-1, 10.0)])
def test_median_is_exact_for_weights_exceeding_64_bits(spark, extra, median):
    rows = [(1, 10, str(10**25)), (1, 20, str(10**25 + extra))]
    histogram = spark.createDataFrame(rows, "key long, value long, weight string")
    histogram = histogram.withColumn("weight", col("weight").cast("decimal(38,0)"))
    grouped = with_cumulative_weights(histogram, ["key"], "value", "weight").groupBy(
        "key"
    )
    assert grouped.agg(quantile("value", MEDIAN)).first()[1] == median


def test_nearest_match_equals_brute_force_search(spark):
    rng = random.Random(2)
    queries, candidates = (
        [
            (str(n), rng.randrange(num_blocks), rng.randrange(0, 60, 2))
            for n in range(150)
        ]
        for num_blocks in (20, 17)
    )
    schema = "id string, block long, v long"
    dfs = (spark.createDataFrame(rows, schema) for rows in (queries, candidates))
    expected = []
    for query_id, block, value in queries:
        if matches := [
            (abs(value - v), match_id, v) for match_id, b, v in candidates if b == block
        ]:
            expected.append((query_id, block, value, *min(matches)[1:], len(matches)))
    assert_same_rows(nearest_match(*dfs, ["block"], "v", "id"), expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1300)]
    cycle = [(2000 + n, 2000 + (n + 1) % 5) for n in range(5)]
    edges = spark.createDataFrame(
        path + star + cycle * 2 + [(9000, 9000)], "a long, b long"
    )
    components = (
        connected_components(edges).groupBy("leader").agg(F.min("node"), F.count("*"))
    )
    assert_same_rows(components.drop("leader"), [(0, 401), (1000, 300), (2000, 5)])


def test_find_roots_handles_arbitrary_depth(spark):
    edges = [(n + 1, n) for n in range(37)] + [(100, 5), (201, 200)]
    expected = [(n, 0, n) for n in range(1, 38)] + [(100, 0, 6), (201, 200, 1)]
    assert_same_rows(
        find_roots(spark.createDataFrame(edges, "node long, parent long")), expected
    )
