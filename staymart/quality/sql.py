"""Independent DuckDB SQL reference queries used to test the audit jobs."""

from staymart import schemas
from staymart.warehouse import sql

_LISTING_RECORDS = sql.csv_records("landing_listings", sql.LISTING_FILES)

LISTING_REJECTS = f"""
SELECT *, if(field_no = 6, 'date', 'number') AS reason
FROM (SELECT file_path, record_no, generate_subscripts(f, 1) AS field_no, unnest(f) AS field_text
      FROM ({_LISTING_RECORDS}) WHERE record_no > 1)
WHERE field_no = 6 AND field_text IS NOT NULL AND {sql.parse_date_sql("field_text")} IS NULL
   OR field_no BETWEEN 12 AND 22 AND field_no <> 14
      AND NOT regexp_full_match(field_text, '{sql.NUMBER}')
"""

LANDING_LOAD_AUDIT = f"""
SELECT file_path, count(*) FILTER (record_no > 1) AS record_count,
       count(*) FILTER (record_no > 1 AND len(f) < 22) AS short_records,
       count(*) FILTER (record_no > 1 AND len(f) > 22) AS long_records,
       count(*) FILTER (record_no > 1 AND NOT sound) AS rejected_records,
       count(*) FILTER (record_no > 1 AND sound) AS loaded_records,
       bool_or(record_no = 1 AND [lower(x) FOR x IN f] = {schemas.LISTING_RECORD.names})
           AS header_matches
FROM (SELECT *, {sql.all_numbers_valid(schemas.LISTING_RECORD)} AS sound FROM ({_LISTING_RECORDS}))
GROUP BY file_path
"""


def _column_profile_sql(field) -> str:
    name = field.name
    type_name = field.dataType.typeName()
    numeric_expr = name if type_name == "long" else "NULL::BIGINT"
    length_expr = f"length({name})" if type_name == "string" else "NULL::BIGINT"
    return f"""
    SELECT month_year, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, max({length_expr}) AS max_length
    FROM listing_snapshots GROUP BY month_year
    """


SNAPSHOT_PROFILE = " UNION ALL ".join(
    _column_profile_sql(field) for field in schemas.SNAPSHOTS.fields[:-1]
)

SNAPSHOT_RULE_CHECK = """
WITH verdicts AS (
    SELECT month_year,
           [coalesce(held, false) FOR held IN [
               listing_id IS NOT NULL, host_id IS NOT NULL, has_availability IN ('t', 'f'),
               price > 0, availability_30 BETWEEN 0 AND 30,
               coalesce(review_scores_rating, 0) BETWEEN 0 AND 100]] AS results
    FROM listing_snapshots
)
SELECT month_year, rule_name, count(*) AS checked_rows, count(*) FILTER (NOT passed) AS failed_rows
FROM (SELECT month_year, unnest(list_append(results, list_bool_and(results))) AS passed,
             unnest(['listing_id', 'host_id', 'has_availability', 'price', 'availability_30',
                     'review_scores_rating', 'all']) AS rule_name
      FROM verdicts)
GROUP BY ALL
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in schemas.SNAPSHOTS.names
)

DUPLICATE_SNAPSHOT_AUDIT = f"""
SELECT listing_id, month_year, count(*) AS row_count, count(DISTINCT s) AS distinct_rows,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM listing_snapshots s WHERE listing_id IS NOT NULL
GROUP BY listing_id, month_year HAVING count(*) > 1
"""

UNMATCHED_PLACE_NAMES = f"""
SELECT column_name, place_name, count(*) AS row_count, count(DISTINCT host_id) AS host_count,
       CASE WHEN trim(place_name, ' ') IN (SELECT trim(lower(lga_name), ' ') FROM lga_codes)
            THEN 'white_space'
            WHEN trim(place_name, ' ') IN (SELECT trim(lower(suburb_name), ' ') FROM lga_suburbs)
            THEN 'suburb' ELSE 'unknown' END AS cause
FROM (SELECT host_id, unnest(['listing_neighbourhood', 'host_neighbourhood']) AS column_name,
             unnest([listing_neighbourhood, host_neighbourhood]) AS place_name
      FROM ({sql.READINGS}))
ANTI JOIN lga_codes ON lower(lga_name) = place_name
WHERE place_name IS NOT NULL GROUP BY column_name, place_name
"""

DIMENSION_KEY_AUDIT = f"""
SELECT lga_code, count(*) FILTER (origin = 1) AS fact_rows,
       count(*) FILTER (origin = 2) AS dim_lga_rows, count(*) FILTER (origin = 3) AS g01_rows,
       count(*) FILTER (origin = 4) AS g02_rows,
       dim_lga_rows > 1 OR g01_rows > 1 OR g02_rows > 1 AS is_repeated,
       fact_rows > 0 AND (lga_code IS NULL OR dim_lga_rows * g01_rows * g02_rows = 0) AS is_orphan
FROM (SELECT lga_code, 1 AS origin FROM ({sql.FACT_TABLE})
      UNION ALL SELECT lga_code, 2 FROM ({sql.DIM_LGA})
      UNION ALL SELECT clean_lga_code, 3 FROM ({sql.DIM_CENSUSG01})
      UNION ALL SELECT clean_lga_code, 4 FROM ({sql.DIM_CENSUSG02}))
GROUP BY lga_code
"""

STAR_JOIN_BIAS = f"""
SELECT listing_neighbourhood, month_year, count(*) AS source_rows,
       sum(weight)::BIGINT AS joined_rows, avg(price) FILTER (active) AS plain_avg_price,
       sum(price * weight) FILTER (active) / sum(weight) FILTER (active AND price IS NOT NULL)
           AS joined_avg_price
FROM ({sql.WEIGHTED_READINGS}) GROUP BY ALL
"""

MART_RESTATEMENTS = f"""
WITH earlier AS (
    FROM listing_snapshots WHERE month_year IS DISTINCT FROM (
        SELECT arg_max(month_year, {sql.FIRST_DAY}) FROM listing_snapshots WHERE {sql.VALID_MONTH})
)
SELECT b.listing_neighbourhood, b.month_year,
       b.total_superhost_count AS superhosts_before, a.total_superhost_count AS superhosts_after,
       b.true_avg_price_active_listings AS avg_price_before,
       a.true_avg_price_active_listings AS avg_price_after,
       b.true_median_price_active_listings AS median_price_before,
       a.true_median_price_active_listings AS median_price_after
FROM (WITH listing_snapshots AS (FROM earlier) FROM ({sql.DM_SUPERHOST_PRICE})) b
JOIN ({sql.DM_SUPERHOST_PRICE}) a ON a.month_year = b.month_year
 AND a.listing_neighbourhood IS NOT DISTINCT FROM b.listing_neighbourhood
"""

_ROWS_WITH_LGA = f"""
SELECT 'listing' AS place_role, *, {sql.LISTING_LGA} AS code FROM winners
UNION ALL SELECT 'host', *, {sql.HOST_LGA} FROM winners
"""

LOOKUP_EDITION_IMPACT = f"""
WITH winners AS MATERIALIZED ({sql.CURRENT_ROWS})
SELECT place_role, month_year, o.code AS old_lga_code, n.code AS new_lga_code,
       count(*) AS listings, count(DISTINCT o.host_id) AS hosts, sum(o.earned)::BIGINT AS revenue
FROM ({_ROWS_WITH_LGA}) o
JOIN (WITH lga_codes AS MATERIALIZED ({sql.STAGING_CODE}),
           lga_suburbs AS MATERIALIZED ({sql.STAGING_SUBURB})
      FROM ({_ROWS_WITH_LGA})) n USING (place_role, listing_id, month_year)
WHERE o.code IS DISTINCT FROM n.code
GROUP BY ALL
"""
