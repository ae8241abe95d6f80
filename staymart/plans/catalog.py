"""SQL views over the warehouse, its raw sources and its quarantine."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit

from staymart.operators.joins import union_by_name
from staymart.plans.tables import LAYER_BY_TABLE, PUBLISHED_TABLES
from staymart.sources.archive import RestoredLanding
from staymart.sources.files import FileStatus, Location
from staymart.sources.landing import Landing
from staymart.sources.store import QUARANTINE, IncompleteTableError, Warehouse
from staymart.warehouse.staging import STAGING_TABLES


def _source_manifest_location(warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, f"{warehouse.root}/_sources.json")


def write_source_manifest(warehouse: Warehouse, landing: Landing) -> None:
    """Record the source files and read settings used by a refresh."""
    settings = {
        name: value
        for name, value in vars(landing.as_of_now()).items()
        if name != "spark"
    }
    settings["restored"] = isinstance(landing, RestoredLanding)
    _source_manifest_location(warehouse).write_note(json.dumps(settings))


def read_source_manifest(warehouse: Warehouse) -> Landing:
    """Return a `Landing` pinned to the files and settings of the latest refresh."""
    manifest_json = _source_manifest_location(warehouse).read_note()
    if not manifest_json:
        raise IncompleteTableError(f"{warehouse.root} has never been refreshed")
    settings = json.loads(manifest_json)
    settings["pinned"] = tuple(FileStatus(*file) for file in settings["pinned"])
    return (RestoredLanding if settings.pop("restored") else Landing)(
        warehouse.spark, **settings
    )


def _read_quarantine(warehouse: Warehouse) -> DataFrame:
    def read_table(name: str) -> DataFrame:
        source = STAGING_TABLES[name]
        df = warehouse.table(QUARANTINE, name).read()
        source_name = lit(source.name).alias("source_name")
        fields = array(*source.layout.names).alias("fields")
        return df.select(source_name, "file_path", fields, "malformed_fields")

    return union_by_name(
        read_table(name) for name, source in STAGING_TABLES.items() if source.numbers
    )


def register_sources(warehouse: Warehouse) -> None:
    """Register the temporary views needed to trace record lineage.

    `raw_listing`, `raw_code`, `raw_suburb`, `raw_g01` and `raw_g02` read the CSV files of the
    latest refresh in place, exposing `file_path` and string columns `c1`, `c2` and so on. The five
    staging tables and `quarantine` are also registered.
    """
    landing = read_source_manifest(warehouse)
    for name, source in STAGING_TABLES.items():
        column_names = (f"c{index + 1}" for index in range(len(source.layout)))
        raw_df = landing.read(source).toDF("file_path", *column_names)
        raw_df.createOrReplaceTempView(f"raw_{source.name}")
        warehouse.table(LAYER_BY_TABLE[name], name).read().createOrReplaceTempView(name)
    _read_quarantine(warehouse).createOrReplaceTempView(QUARANTINE)


def register(warehouse: Warehouse) -> None:
    """`register_sources`, and a schema of views per layer, such as `datamart.dm_property_type`.

    A view shows the version that is current now, so register again after a refresh. Dropping a view
    never touches the data.
    """
    spark = warehouse.spark
    register_sources(warehouse)
    for name in PUBLISHED_TABLES:
        layer = LAYER_BY_TABLE[name]
        table = warehouse.table(layer, name)
        escaped_path = table.folder().replace("`", "``")
        query = (
            f"SELECT {', '.join(table.read().columns)} FROM parquet.`{escaped_path}`"
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")


def trace_records(warehouse: Warehouse) -> DataFrame:
    """Count raw, staged and quarantined records by source and record key (the first field)."""
    register_sources(warehouse)
    table, flag = warehouse.spark.table, lit(True)
    key = col("fields")[0].alias("record_key")
    dfs = [table(QUARANTINE).select("source_name", key, flag.alias("quarantined"))]
    for name, source in STAGING_TABLES.items():
        source_name = lit(source.name).alias("source_name")
        raw_df = table(f"raw_{source.name}")
        staged_df = table(name)
        dfs.append(
            raw_df.select(source_name, raw_df["c1"].alias("record_key"), "file_path")
        )
        dfs.append(
            staged_df.select(
                source_name, staged_df[0].alias("record_key"), flag.alias("staged")
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("source_name", "record_key")
        .agg(
            count("file_path").alias("raw_records"),
            count("staged").alias("staged_records"),
            count("quarantined").alias("quarantined_records"),
            count_distinct("file_path").alias("file_count"),
            F.min("file_path").alias("first_file_path"),
        )
    )
