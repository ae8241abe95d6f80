"""Independent DuckDB reference queries that give the history job tests their expected results."""

from staymart.warehouse import sql

HOST_HISTORY = f"""
WITH monthly AS (
    SELECT DISTINCT ON (host_id, month_year) host_id, {sql.FIRST_DAY} AS valid_from,
           host_name, host_superhost, host_neighbourhood,
           [host_name, host_superhost, host_neighbourhood] AS state
    FROM ({sql.READINGS}) WHERE host_id IS NOT NULL AND {sql.VALID_MONTH}
    ORDER BY scrape_id DESC, host_name DESC, host_superhost DESC, host_neighbourhood DESC
), starts AS (
    FROM monthly
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY host_id ORDER BY valid_from)
)
SELECT * EXCLUDE (state), row_number() OVER host AS version_no,
       lead(valid_from) OVER host AS valid_to
FROM starts WINDOW host AS (PARTITION BY host_id ORDER BY valid_from)
"""

_TRACKED_COLUMNS = "host_id, listing_neighbourhood, property_type, room_type, accommodates, has_availability"

LISTING_HISTORY = f"""
WITH islands AS (
    SELECT *, max(first_day) OVER () AS latest,
           12 * year(first_day) + month(first_day)
           - row_number() OVER (PARTITION BY listing_id, {_TRACKED_COLUMNS} ORDER BY first_day) AS island
    FROM ({sql.CURRENT_ROWS})
)
SELECT listing_id, min(first_day) AS valid_from,
       (nullif(max(first_day), latest) + INTERVAL 1 MONTH)::DATE AS valid_to,
       count(*) AS month_count, {_TRACKED_COLUMNS}
FROM islands GROUP BY listing_id, {_TRACKED_COLUMNS}, island, latest
"""

LISTING_CHANGE_FEED = f"""
WITH steps AS (SELECT *, dense_rank() OVER (ORDER BY first_day) AS step FROM ({sql.CURRENT_ROWS}))
SELECT coalesce(n.listing_id, o.listing_id) AS listing_id, m.month_year,
       CASE WHEN o.step IS NULL THEN 'insert' WHEN n.step IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       o.host_id AS old_host_id, n.host_id AS new_host_id, o.price AS old_price,
       n.price AS new_price, o.has_availability AS old_has_availability,
       n.has_availability AS new_has_availability
FROM steps o FULL JOIN steps n ON n.listing_id = o.listing_id AND n.step = o.step + 1
JOIN (SELECT DISTINCT step, month_year FROM steps) m ON m.step = coalesce(n.step, o.step + 1)
WHERE change_type <> 'update' OR o.host_id IS DISTINCT FROM n.host_id
   OR o.price IS DISTINCT FROM n.price OR o.has_availability IS DISTINCT FROM n.has_availability
"""

_STORED_AND_LANDED = f"""
SELECT *, true AS was_stored FROM listing_snapshots
UNION ALL BY NAME
SELECT * REPLACE (
           try_cast(regexp_extract(scrape_id, '^[0-9]{{1,18}}$') AS BIGINT) AS scrape_id,
           try_cast(regexp_extract(scraped_date, '^[0-9]{{4}}-..-..$') AS DATE) AS scraped_date),
       false AS was_stored
FROM ({sql.LANDED_LISTINGS})
"""

UPSERT_CURRENT_LISTINGS = f"""
WITH offered AS ({_STORED_AND_LANDED})
SELECT listing_id, month_year, scrape_id, host_id, listing_neighbourhood, price, has_availability,
       availability_30,
       CASE WHEN was_stored THEN 'kept' WHEN bool_or(was_stored) OVER listing THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM offered WHERE listing_id IS NOT NULL AND {sql.VALID_MONTH}
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (
    listing ORDER BY {sql.FIRST_DAY} DESC, scrape_id DESC, host_id DESC, listing_neighbourhood DESC,
                     price DESC, has_availability DESC, availability_30 DESC, was_stored DESC) = 1
"""

MERGE_LATE_READINGS = f"""
SELECT listing_id, month_year, scrape_id, scraped_date, price, has_availability, availability_30,
       CASE WHEN bool_and(late) OVER reading THEN 'inserted' WHEN late THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT *, coalesce(scraped_date > last_day({sql.FIRST_DAY}), false) AS late
      FROM listing_snapshots WHERE listing_id IS NOT NULL AND {sql.VALID_MONTH}) s
WINDOW reading AS (PARTITION BY listing_id, month_year)
QUALIFY row_number() OVER (reading ORDER BY {sql.GREATEST_FIRST}) = 1
"""

INCREMENTAL_NEIGHBOURHOOD_MART = f"""
WITH offered AS ({_STORED_AND_LANDED})
FROM (WITH listing_snapshots AS (FROM offered) FROM ({sql.CORRECTED_NEIGHBOURHOOD_MART}))
"""

COMPACT_READING_STORE = f"""
FROM (SELECT month_year, count(listing_id) AS delivered_rows FROM listing_snapshots GROUP BY ALL)
JOIN (SELECT month_year, count(*) AS stored_rows, sum(earned)::BIGINT AS revenue
      FROM ({sql.CURRENT_ROWS}) GROUP BY ALL) USING (month_year)
"""
