"""Independent DuckDB reference queries used to test the single-step reports."""

from staymart import schemas
from staymart.warehouse import sql

_LISTING_RECORDS = (
    f"({sql.csv_records('landing_listings', sql.LISTING_FILES)}) WHERE record_no > 1"
)


def _select_fields(array_col: str) -> str:
    aliased_cols = (
        f"{array_col}[{n}] AS {name}"
        for n, name in enumerate(schemas.LISTING_RECORD.names, 1)
    )
    return f"SELECT file_path, {', '.join(aliased_cols)} FROM {_LISTING_RECORDS}"


def _select_from_readings(columns: str) -> str:
    return f"SELECT listing_id, month_year, {columns} FROM ({sql.READINGS})"


def _aggregate_by_room_type(columns: str) -> str:
    return f"SELECT room_type, month_year, {columns} FROM ({sql.READINGS}) GROUP BY ALL"


def _select_room_activity(columns: str) -> str:
    return sql.activity_columns("room_type", columns)


CSV_SCAN = _select_fields("verbatim")
NULL_TOKENS = _select_fields("f")
PATTERN_SCAN = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_name, file_path, count(*) AS count
        FROM (FROM landing_listings UNION ALL FROM landing_lookups)
        WHERE record_no > 1 AND regexp_full_match(file_path, '{path_pattern}') GROUP BY file_path"""
    for name, path_pattern in sql.SOURCE_FILES.items()
)
FILE_PERIOD = f"SELECT file_path, f[1] AS listing_id, file_path[6:12] AS month_year FROM {_LISTING_RECORDS}"
POSITIONAL_PROJECT = f"""
SELECT f[1] AS listing_id, f[4] AS host_id, f[9] AS listing_neighbourhood, f[13] AS price
FROM {_LISTING_RECORDS}
"""
TYPED_CAST = f"""
SELECT f[1] AS listing_id, f[13] AS price_text,
       round(try_cast(regexp_extract(f[13], '^{sql.NUMBER}$') AS DECIMAL(38, 19)))::BIGINT AS price
FROM {_LISTING_RECORDS}
"""

PROJECT_DERIVE = (
    f"SELECT price * (30 - availability_30) AS revenue, * FROM ({sql.DIM_LISTING})"
)
CONDITIONAL_VALUE = _select_from_readings("""if(active, price, NULL) AS active_price,
       if(active, coalesce(price * nights, 0), 0) AS earned_revenue""")
LOWER_NAME = _select_from_readings(
    "listing_neighbourhood AS place, host_neighbourhood AS home"
)
SUBSTRING_KEY = _select_from_readings(
    "month_year[1:2] AS month_text, month_year[4:7] AS year_text"
)
PARSE_DATE = _select_from_readings(
    f"host_since, {sql.parse_date_sql('host_since')} AS joined"
)
ARITHMETIC = _select_from_readings("nights AS booked_nights, price * nights AS revenue")
NULL_IF_ZERO = _select_from_readings(
    "price / nullif(accommodates, 0) AS price_per_guest"
)

JOIN_CASE_INSENSITIVE = f"""
{_select_from_readings("listing_neighbourhood, lga_code")}
LEFT JOIN lga_codes ON lower(lga_name) = listing_neighbourhood
"""
JOIN_CENSUS = f"""
SELECT fact.*, median_age, median_rent_weekly
FROM ({sql.FACT_TABLE}) fact LEFT JOIN census_g02 census ON census.lga_code[4:8] = fact.lga_code
"""
JOIN_STAR = f"""
SELECT host_id, month_year, sum(weight)::DECIMAL(38, 0) AS joined_rows
FROM ({sql.WEIGHTED_READINGS}) GROUP BY ALL
"""
JOIN_COMPOSITE = f"""
SELECT stays.*, rev FROM ({sql.PROPERTY_TOTAL_STAYS}) stays
LEFT JOIN ({sql.PROPERTY_EST_REV}) USING (property_type, room_type, accommodates, month_year)
"""

DISTINCT_ROWS = (
    f"SELECT DISTINCT listing_id, host_id, listing_neighbourhood FROM ({sql.READINGS})"
)
GROUP_COUNT = _select_room_activity("readings")
COUNT_DISTINCT = _aggregate_by_room_type(
    "count(DISTINCT listing_id) AS listings, count(DISTINCT host_id) AS hosts"
)
COUNT_DISTINCT_IF = f"""
SELECT room_type, month_year, total_distinct_hosts, total_superhost_count
FROM ({sql.hosts_and_prices("room_type")})
"""
COUNT_IF = _select_room_activity("total_active_listings, total_inactive_listings")
MIN_MAX_IF = _aggregate_by_room_type(
    "min(price) FILTER (active) AS min_price, max(price) FILTER (active) AS max_price"
)
AVG_IF = _aggregate_by_room_type("""avg(price) FILTER (active) AS avg_price,
       avg(review_scores_rating) FILTER (active) AS avg_rating""")
MEDIAN_IF = _aggregate_by_room_type("median(price) FILTER (active) AS median_price")
SUM_IF = _select_room_activity("total_number_of_stays")
SUM_PRODUCT = _select_room_activity("rev")
AGGREGATE_RATIO = _select_room_activity("active_listings_rate")
ROUND_RATIO = _select_room_activity(
    f"{sql.nearest('rev * 100', 'readings')} / 100 AS revenue_per_reading"
)
CONCAT_PERCENT = _select_room_activity(
    f"{sql.nearest('total_active_listings * 100', 'readings')} || '%' AS active_share"
)
ALIAS_REUSE = _select_room_activity(
    """total_listings, rev, avg_rev,
       lag(avg_rev) OVER (PARTITION BY room_type ORDER BY month_year) AS previous_avg_rev"""
)
CTE_COMPOSE = """
SELECT readings, count(*) AS hosts
FROM (SELECT count(*) AS readings FROM listing_snapshots WHERE host_id IS NOT NULL GROUP BY host_id)
GROUP BY readings
"""

LAG_PREVIOUS = _select_room_activity("COLUMNS('total_.*active_listings')")
PERIOD_CHANGE = _select_room_activity(
    "percentage_change_active, percentage_change_inactive"
)
ORDER_BY = (
    _select_room_activity("readings AS total_listings, total_number_of_stays")
    + " ORDER BY 1, 2"
)
REPLACE_TABLE = f"""
SELECT listing_id, month_year, price, has_availability, availability_30 FROM ({sql.CURRENT_ROWS})
"""
PREVIEW_LIMIT = f"{ORDER_BY} LIMIT 5"
