"""Jobs that compute approximate market metrics in a single scan."""

from pyspark.sql import DataFrame, SparkSession

from staymart.sketches import estimates
from staymart.sources.market import Market
from staymart.sources.store import DATAMART, publish


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish id sketches per neighbourhood and month, then roll them up without a rescan."""
    sketches = estimates.id_summaries(Market(spark, data_dir).snapshots)
    return estimates.distinct_rollup(publish(sketches, DATAMART, "id_summaries"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles of active listings as a cheaper alternative to exact medians."""
    return estimates.price_quantiles(Market(spark, data_dir).snapshots)


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's top 20 hosts, which carry the most weight in the published marts."""
    return estimates.heavy_hitter_hosts(Market(spark, data_dir).snapshots)
