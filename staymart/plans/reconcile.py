"""Control totals that detect data lost or duplicated between layers during a refresh.

Each of the 22 tables has at least one check. Staging tables are reconciled against the source
files, and all other tables against the staging tables.
"""

from collections.abc import Callable, Collection, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from staymart.functions.measures import (
    booked_nights,
    exact_revenue,
    if_active,
    is_active,
)
from staymart.functions.ratios import WIDE_INTEGER
from staymart.operators.joins import left_join, union_by_name
from staymart.plans.tables import PUBLISHED_TABLES
from staymart.sources.landing import Landing
from staymart.sources.store import QUARANTINE, Warehouse
from staymart.warehouse import star
from staymart.warehouse.marts import NEIGHBOURHOOD, PROPERTY, Grain
from staymart.warehouse.staging import STAGING_TABLES

Tables = dict[str, DataFrame]


class _TotalCheck(NamedTuple):
    """A check that the sum of `stored` over a table equals the sum of `expected` over `upstream`.

    If either expression is None, that side uses a row count instead.
    """

    table: str
    measure: str
    upstream: Callable[[], DataFrame]
    expected: Column | None = None
    stored: Column | None = None


def _build_mart_checks(
    get_snapshots: Callable[[], DataFrame],
    grain: Grain,
    prefix: str,
    prices: str,
    final: str,
) -> Iterator[_TotalCheck]:
    def get_groups() -> DataFrame:
        return get_snapshots().select(*grain.keys).distinct()

    def get_listings() -> DataFrame:
        return (
            get_snapshots()
            .select(*grain.keys, "listing_id")
            .dropna(subset="listing_id")
            .distinct()
        )

    def get_hosts() -> DataFrame:
        non_null_df = get_snapshots().dropna(subset=["listing_id", "host_id"])
        return non_null_df.select(*grain.keys, "host_id").distinct()

    stays, change, revenue = (
        prefix + name for name in ("total_stays", "percent_change", "est_rev")
    )
    nights = if_active(booked_nights())
    yield _TotalCheck(stays, "readings", get_snapshots, stored=col("total_listings"))
    yield _TotalCheck(
        stays, "nights", get_snapshots, nights, col("total_number_of_stays")
    )
    yield _TotalCheck(change, "rows", get_groups)
    yield _TotalCheck(
        change, "active", get_snapshots, is_active(), col("total_active_listings")
    )
    yield _TotalCheck(revenue, "revenue", get_snapshots, exact_revenue(), col("rev"))
    for name in (prices, final):
        yield _TotalCheck(name, "listings", get_listings, stored=col("total_listings"))
        yield _TotalCheck(name, "hosts", get_hosts, stored=col("total_distinct_hosts"))


def _build_checks(landing: Landing, tables: Tables) -> Iterator[_TotalCheck]:
    staged_df = tables["staging_listing"]
    codes = tables["staging_code"]

    def get_snapshots() -> DataFrame:
        return star.dim_listing(staged_df)

    def get_lgas() -> DataFrame:
        return star.dim_lga(codes, tables["staging_suburb"])

    def get_host_months() -> DataFrame:
        lga_names = codes.select(lower("lga_name").alias("home")).distinct()
        hosts = staged_df.select("host_id", lower("host_neighbourhood").alias("home"))
        hosts = left_join(
            hosts, lga_names.withColumn("lga", col("home")), ["home"]
        ).drop("home")
        return (
            staged_df.select("host_id", "month_year")
            .distinct()
            .join(hosts.distinct(), "host_id")
        )

    for name, source in STAGING_TABLES.items():
        yield _TotalCheck(name, "records", partial(landing.read_verbatim, source))
    yield _TotalCheck("dim_listing", "readings", get_snapshots)
    yield _TotalCheck("dim_hosting", "readings", get_snapshots)
    yield _TotalCheck("dim_lga", "rows", get_lgas)
    yield _TotalCheck("dim_censusg01", "rows", lambda: tables["staging_g01"])
    yield _TotalCheck("dim_censusg02", "rows", lambda: tables["staging_g02"])
    yield _TotalCheck(
        "fact_table", "rows", lambda: star.listing_links(staged_df, codes)
    )
    yield from _build_mart_checks(
        get_snapshots,
        NEIGHBOURHOOD,
        "",
        "dm_superhost_price",
        "dm_listing_neighbourhood",
    )
    yield from _build_mart_checks(
        get_snapshots, PROPERTY, "property_", "dm_superhost_score", "dm_property_type"
    )
    yield _TotalCheck(
        "dm_host_neighbourhood", "hosts", get_host_months, stored=col("unique_hosts")
    )


def reconcile(
    landing: Landing,
    warehouse: Warehouse,
    tables: Tables,
    names: Collection[str] = PUBLISHED_TABLES,
) -> DataFrame:
    """Compare `upstream` and `stored` totals for the tables in `names`, with one row per check.

    Quarantined records count towards their staging table.
    """
    dfs = []

    def add_total(
        check: _TotalCheck, output_col: str, df: DataFrame, value: Column | None
    ) -> None:
        total = count("*") if value is None else F.sum(value.cast(WIDE_INTEGER))
        labels = lit(check.table).alias("table_name"), lit(check.measure).alias(
            "measure"
        )
        total = coalesce(total, lit(0)).cast(WIDE_INTEGER)
        dfs.append(df.select(*labels, total.alias(output_col)))

    for check in _build_checks(landing.as_of_now(), tables):
        if check.table in names:
            add_total(check, "upstream", check.upstream(), check.expected)
            add_total(check, "stored", tables[check.table], check.stored)
            if check.table in STAGING_TABLES and STAGING_TABLES[check.table].numbers:
                add_total(
                    check,
                    "stored",
                    warehouse.table(QUARANTINE, check.table).read(),
                    None,
                )
    totals = union_by_name(dfs).groupBy("table_name", "measure")
    totals = totals.agg(
        F.sum("upstream").alias("upstream"), F.sum("stored").alias("stored")
    )
    return totals.withColumn("agrees", col("upstream") == col("stored"))
