"""Independent DuckDB reference queries used by the tests to verify a warehouse build."""

from staymart.plans.tables import LAYER_BY_TABLE, PUBLISHED_TABLES
from staymart.warehouse import sql
from staymart.warehouse.staging import STAGING_TABLES


def with_staging_sources(query: str) -> str:
    """Wrap a warehouse query so it reads the staged CSV files instead of the market's tables."""
    return f"""
    WITH listing_snapshots AS MATERIALIZED ({sql.STAGING_LISTING}),
         lga_codes AS MATERIALIZED ({sql.STAGING_CODE}),
         lga_suburbs AS MATERIALIZED ({sql.STAGING_SUBURB}),
         census_g01 AS ({sql.STAGING_G01}),
         census_g02 AS ({sql.STAGING_G02})
    FROM ({query})
    """


BUILD_WAREHOUSE = with_staging_sources(
    " UNION ALL ".join(
        f"""SELECT '{LAYER_BY_TABLE[name]}' AS layer, '{name}' AS table_name, count(*) AS row_count
            FROM ({getattr(sql, name.upper())})"""
        for name in PUBLISHED_TABLES
    )
)

_DELIVERY = "(FROM landing_listings UNION ALL FROM landing_lookups)"

RAW_RECORD_TRACE = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS source_name, f[1] AS record_key, count(*) AS raw_records,
               count(*) FILTER (sound) AS staged_records,
               count(*) FILTER (NOT sound) AS quarantined_records,
               count(DISTINCT file_path) AS file_count, min(file_path) AS first_file_path
        FROM (SELECT *, {sql.all_numbers_valid(source.layout) or "true"} AS sound
              FROM ({sql.csv_records(_DELIVERY, sql.SOURCE_FILES[source.name])})
              WHERE record_no > 1)
        GROUP BY record_key"""
    for source in STAGING_TABLES.values()
)
