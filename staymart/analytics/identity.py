"""Entity resolution: link listings of the same property and host accounts of the same operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from staymart.functions.months import month_label
from staymart.operators.graphs import connected_components, find_roots
from staymart.operators.joins import salted_left_join
from staymart.operators.nearest import nearest_match
from staymart.sources.scratch import materialise
from staymart.warehouse.current import CurrentRows
from staymart.warehouse.marts import PROPERTY

# Attributes that stay the same when a host relists a property under a new id.
PROPERTY_MATCH_KEYS = ("host_id", "listing_neighbourhood", *PROPERTY.entity)


def _get_listing_lifespans(current: CurrentRows) -> DataFrame:
    """Return each listing's `first` and `last` current row, materialised for reuse."""
    row = struct("month", *PROPERTY_MATCH_KEYS, "price")
    by_listing = current.select(*PROPERTY_MATCH_KEYS, "price").groupBy("listing_id")
    return materialise(
        by_listing.agg(F.min(row).alias("first"), F.max(row).alias("last"))
    )


def _join_relistings(lifespans: DataFrame) -> DataFrame:
    """Match each listing's first row to another listing's last row by nearest price.

    Candidates must have the same property match keys and be last seen in the previous month.
    """

    def select_valid_rows(endpoint: str) -> DataFrame:
        return (
            lifespans.select("listing_id", f"{endpoint}.*")
            .dropna()
            .filter(col("price") > 0)
        )

    # Prune before joining: most listings exist from the start or until the end of the data, so
    # they cannot have a predecessor or successor, respectively.
    min_first_month, max_first_month = lifespans.agg(
        F.min("first.month"), F.max("first.month")
    ).first()
    month = col("month")
    new_listings = select_valid_rows("first").filter(month > min_first_month)
    delisted = (
        select_valid_rows("last")
        .filter(month < max_first_month)
        .withColumn("month", month + 1)
    )
    return nearest_match(
        new_listings, delisted, ["month", *PROPERTY_MATCH_KEYS], "price", "listing_id"
    )


def match_relistings(current: CurrentRows) -> DataFrame:
    """Match each new listing to a similar one from the same host, last seen the previous month."""
    return _join_relistings(_get_listing_lifespans(current)).select(
        "listing_id",
        month_label(col("month")).alias("month_year"),
        col("match_id").alias("predecessor_id"),
        (col("price") - col("match_value")).alias("price_difference"),
        "candidate_count",
    )


def build_listing_lineage(current: CurrentRows) -> DataFrame:
    """Trace each listing through its relistings to its original id and count listings per origin."""
    lifespans = _get_listing_lifespans(current)
    edges = (
        _join_relistings(lifespans)
        .select("listing_id", "match_id")
        .toDF("node", "parent")
    )
    descendants = find_roots(edges).toDF("listing_id", "origin_id", "generation")
    roots = (
        lifespans.join(descendants, "listing_id", "left_anti")
        .select(
            col("listing_id").alias("origin_id"),
            month_label(col("first.month")).alias("origin_month_year"),
        )
        .join(descendants.groupBy("origin_id").count(), "origin_id", "left")
        .withColumn("family_size", coalesce("count", lit(0)) + 1)
        .drop("count")
    )
    root_lineage = roots.withColumns(
        {"listing_id": col("origin_id"), "generation": lit(0)}
    )
    relisted_roots = roots.filter(col("family_size") > 1)
    descendants = salted_left_join(
        descendants, relisted_roots, ["origin_id"], "family_size"
    )
    return descendants.unionByName(root_lineage)


def find_transfer_networks(snapshots: DataFrame) -> DataFrame:
    """Find connected components of host accounts linked by shared listings.

    Each host of a listing is linked to the listing's smallest host id (its anchor). This yields the
    same components as pairwise linking with only one edge per host. Only hosts with such an edge
    take part in the connected-components iteration.
    """
    listing_hosts = materialise(
        snapshots.select("listing_id", "host_id").dropna().distinct()
    )
    shared_listings = (
        listing_hosts.groupBy("listing_id")
        .agg(F.min("host_id").alias("anchor"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    listing_hosts = salted_left_join(
        listing_hosts, shared_listings, ["listing_id"], "holders"
    )
    anchor = coalesce("anchor", "host_id").alias("anchor")
    edges = materialise(listing_hosts.groupBy("host_id", anchor).count())
    components = connected_components(edges.select("host_id", "anchor").toDF("a", "b"))

    # Count each listing only for its anchor host to avoid double counting within a network.
    anchor_listing_count = when(
        col("host_id") == col("anchor"), col("count")
    ).otherwise(0)
    hosts = materialise(
        edges.groupBy("host_id")
        .agg(F.sum(anchor_listing_count).alias("listings"))
        .join(components.withColumnRenamed("node", "host_id"), "host_id", "left")
        .withColumn("leader", coalesce("leader", "host_id"))
    )
    networks = hosts.groupBy("leader").agg(
        F.min("host_id").alias("network_id"),
        count("*").alias("network_hosts"),
        F.sum("listings").alias("network_listings"),
    )
    return salted_left_join(hosts, networks, ["leader"], "network_hosts").drop(
        "leader", "listings"
    )
