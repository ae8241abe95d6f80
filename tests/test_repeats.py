"""Test that deduplication shuffles only candidate duplicates and never misses a duplicate."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from staymart.history import merges
from staymart.operators.ranking import gather_rivals, max_row_per_key
from staymart.operators.repeats import resolve_duplicates
from staymart.sources.market import Market
from tests.compare import assert_same_rows
from tests.markets import make_dataframe, label, make_snapshot, write_market

NUM_LISTINGS = 2000


@pytest.mark.parametrize("words", [1, 1000])
def test_resolves_all_duplicates_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("staymart.operators.repeats.FILTER_WORDS", words)
    key = nullif(col("id") % 900, lit(0))
    df = spark.range(1000).withColumn("key", key)
    df = df.union(df.filter("id = 500"))
    deduplicated_df = resolve_duplicates(
        df, ["key"], lambda candidates: max_row_per_key(candidates, ["key"], ["id"])
    )
    assert_same_rows(deduplicated_df, [(n, n % 900 or None) for n in range(100, 1000)])


def test_snapshots_with_unique_keys_are_not_shuffled(
    spark, warehouse, tmp_path, monkeypatch
):
    def count_and_gather(df, *args, **kwargs):
        shuffled_counts.append(df.count())
        return gather_rivals(df, *args, **kwargs)

    shuffled_counts = []
    monkeypatch.setattr(merges, "gather_rivals", count_and_gather)
    initial_rows = [
        make_snapshot(str(n), label(0), scrape_id=1) for n in range(NUM_LISTINGS)
    ]
    initial_rows.append(make_snapshot("0", label(0), scrape_id=2))
    late_rows = [
        make_snapshot(listing_id, label(0), scrape_id=2)
        for listing_id in ("0", "1", "new", "new")
    ]
    monthly = merges.monthly_readings(warehouse)
    monthly.load(
        Market(spark, write_market(tmp_path, listing_snapshots=initial_rows)).snapshots
    )
    monthly.merge(make_dataframe(spark, late_rows))
    merged_df = monthly.table.read().select("listing_id", "scrape_id", "outcome")
    late_outcomes = [("0", 2, "kept"), ("1", 2, "updated"), ("new", 2, "inserted")]
    assert_same_rows(
        merged_df, late_outcomes + [(str(n), 1, "kept") for n in range(2, NUM_LISTINGS)]
    )
    assert len(shuffled_counts) == 2 and max(shuffled_counts) < NUM_LISTINGS / 50
