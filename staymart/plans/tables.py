"""Definitions and dependencies of all tables downstream of staging, in build order.

Besides the star schema and the marts, there are four work tables holding intermediate results
shared by several marts, and a report of unparseable host join dates.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.sources.store import DATAMART, DATAWAREHOUSE, QUARANTINE, STAGING, WORK
from staymart.warehouse import marts, star
from staymart.warehouse.marts import NEIGHBOURHOOD, PROPERTY, Grain
from staymart.warehouse.staging import STAGING_TABLES


class TableDefinition(NamedTuple):
    """A table, its build function and the input tables passed to that function."""

    layer: str
    name: str
    build: Callable[..., DataFrame]
    inputs: list[str]


def _mart_definitions(
    grain: Grain,
    activity: str,
    prices: str,
    stays: str,
    change: str,
    revenue: str,
    final: str,
) -> list[TableDefinition]:
    def define_table(
        layer: str, name: str, build: Callable, inputs: list[str]
    ) -> TableDefinition:
        return TableDefinition(layer, name, partial(build, grain=grain), inputs)

    return [
        define_table(WORK, activity, marts.activity, ["dim_listing"]),
        define_table(DATAMART, stays, marts.stays, [activity]),
        define_table(DATAMART, change, marts.supply_changes, [activity]),
        define_table(DATAMART, revenue, marts.estimated_revenue, [activity]),
        define_table(
            DATAMART, prices, marts.hosts_and_prices, ["weighted_listings", activity]
        ),
        define_table(DATAMART, final, marts.monthly_report, [prices, activity]),
    ]


TABLE_DEFINITIONS = [
    TableDefinition(
        DATAWAREHOUSE, "dim_listing", star.dim_listing, ["staging_listing"]
    ),
    TableDefinition(
        DATAWAREHOUSE, "dim_hosting", star.dim_hosting, ["staging_listing"]
    ),
    TableDefinition(
        DATAWAREHOUSE, "dim_lga", star.dim_lga, ["staging_code", "staging_suburb"]
    ),
    TableDefinition(DATAWAREHOUSE, "dim_censusg01", star.dim_census, ["staging_g01"]),
    TableDefinition(DATAWAREHOUSE, "dim_censusg02", star.dim_census, ["staging_g02"]),
    TableDefinition(
        WORK, "listing_links", star.listing_links, ["staging_listing", "staging_code"]
    ),
    TableDefinition(DATAWAREHOUSE, "fact_table", star.fact_table, ["listing_links"]),
    TableDefinition(
        QUARANTINE, "join_dates", star.unreadable_join_dates, ["staging_listing"]
    ),
    TableDefinition(
        WORK,
        "weighted_listings",
        marts.weighted_listings,
        ["dim_listing", "dim_hosting", "listing_links"],
    ),
    *_mart_definitions(
        NEIGHBOURHOOD,
        activity="neighbourhood_activity",
        prices="dm_superhost_price",
        stays="total_stays",
        change="percent_change",
        revenue="est_rev",
        final="dm_listing_neighbourhood",
    ),
    *_mart_definitions(
        PROPERTY,
        activity="property_activity",
        prices="dm_superhost_score",
        stays="property_total_stays",
        change="property_percent_change",
        revenue="property_est_rev",
        final="dm_property_type",
    ),
    TableDefinition(
        DATAMART,
        "dm_host_neighbourhood",
        marts.host_report,
        ["dim_listing", "dim_hosting", "dim_lga"],
    ),
]

LAYER_BY_TABLE = dict.fromkeys(STAGING_TABLES, STAGING) | {
    step.name: step.layer for step in TABLE_DEFINITIONS
}

PUBLISHED_TABLES = [
    name for name, layer in LAYER_BY_TABLE.items() if layer not in (WORK, QUARANTINE)
]
