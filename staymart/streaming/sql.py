"""Batch DuckDB queries giving each stream's expected final output, for use in tests."""

from staymart.warehouse import sql

STREAM_LANDING_INGEST = f"""
SELECT file_path, month_year, count(*) AS loaded_rows,
       count(*) FILTER (has_availability = 't') AS active_rows,
       coalesce(sum(price), 0)::BIGINT AS price_sum
FROM ({sql.LANDED_LISTINGS}) GROUP BY ALL
"""

STREAM_NEIGHBOURHOOD_KPIS = f"""
SELECT listing_neighbourhood, month_year, count(*) AS total_rows,
       count(*) FILTER (active) AS active_rows,
       count(*) FILTER (has_availability = 'f') AS inactive_rows,
       min(price) FILTER (active) AS min_price, max(price) FILTER (active) AS max_price,
       sum(nights) FILTER (active)::BIGINT AS total_number_of_stays,
       sum(price * nights)::BIGINT AS rev
FROM ({sql.READINGS}) GROUP BY ALL
"""

STREAM_DISTINCT_SNAPSHOTS = "SELECT DISTINCT * FROM listing_snapshots"

STREAM_CURRENT_LISTINGS = f"""
SELECT listing_id, month_year, host_id, listing_neighbourhood, price, has_availability,
       availability_30, strftime(min(first_day) OVER listing, '%m_%Y') AS first_month_year,
       count(*) OVER listing AS months_seen
FROM ({sql.CURRENT_ROWS}) WINDOW listing AS (PARTITION BY listing_id)
QUALIFY first_day = max(first_day) OVER listing
"""

STREAM_WEEKLY_LGA_READINGS = f"""
SELECT date_trunc('week', scraped_date)::DATE AS week_start, lga_code, count(*) AS readings,
       count(DISTINCT listing_id) AS listings, count(*) FILTER (active) AS active_readings,
       avg(price) FILTER (active) AS avg_active_price
FROM (SELECT *, {sql.LISTING_LGA} AS lga_code FROM ({sql.READINGS}))
WHERE scraped_date IS NOT NULL GROUP BY ALL
"""

STREAM_PRICE_ALERTS = f"""
WITH priced AS (FROM ({sql.CURRENT_ROWS}) WHERE price > 0)
SELECT n.listing_id, n.month_year, o.price AS previous_price, n.price,
       (n.price - o.price) * 100 / o.price AS percent_change
FROM priced o JOIN priced n
  ON n.listing_id = o.listing_id AND n.first_day = o.first_day + INTERVAL 1 MONTH
WHERE abs(percent_change) >= 50
"""
