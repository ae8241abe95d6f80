"""Independent DuckDB SQL reference implementations of the analytics jobs, used by the tests."""

from staymart import schemas
from staymart.warehouse.sql import CURRENT_ROWS, HOST_LGA, LISTING_LGA, parse_date_sql

_CURRENT_ROWS_WITH_LGA = f"SELECT *, {LISTING_LGA} AS lga_code FROM ({CURRENT_ROWS})"
_CENSUS_TEMPLATE = "SELECT lga_code[4:8] AS lga_code, max(COLUMNS(* EXCLUDE (lga_code))) FROM {} GROUP BY 1"
_POPULATION = _CENSUS_TEMPLATE.format("census_g01")
_MEDIANS = _CENSUS_TEMPLATE.format("census_g02")

LGA_MARKET_PROFILE = f"""
SELECT totals.*, total_pop_p AS population, median_age, median_tot_hhd_inc_weekly,
       active_listings * 1000 / nullif(total_pop_p, 0) AS active_per_1000,
       revenue / nullif(total_pop_p, 0) AS revenue_per_resident
FROM (SELECT lga_code, month_year, count(*) AS listings,
             count(*) FILTER (active) AS active_listings, sum(earned)::BIGINT AS revenue
      FROM ({_CURRENT_ROWS_WITH_LGA}) WHERE lga_code IS NOT NULL GROUP BY ALL) totals
LEFT JOIN ({_POPULATION}) USING (lga_code) LEFT JOIN ({_MEDIANS}) USING (lga_code)
"""

_AGE_BAND_COLUMNS = [f"{band}_p" for band in schemas.AGE_BANDS]

BEST_WORST_LGA_DEMOGRAPHICS = f"""
WITH means AS (
    SELECT lga_code, avg(price * nights) AS avg_revenue FROM ({_CURRENT_ROWS_WITH_LGA})
    WHERE active AND price * nights IS NOT NULL AND lga_code IS NOT NULL GROUP BY ALL
), extremes AS (
    (SELECT 'best' AS standing, * FROM means ORDER BY avg_revenue DESC, lga_code LIMIT 1)
    UNION ALL (SELECT 'worst', * FROM means ORDER BY avg_revenue, lga_code LIMIT 1)
)
SELECT * EXCLUDE (total_pop_p), persons / nullif(total_pop_p, 0) AS share
FROM (SELECT extremes.*, total_pop_p, unnest({_AGE_BAND_COLUMNS}) AS age_band,
             unnest([{", ".join(_AGE_BAND_COLUMNS)}]) AS persons
      FROM extremes LEFT JOIN ({_POPULATION}) USING (lga_code))
"""

MORTGAGE_COVERAGE = f"""
WITH last_year AS (
    FROM ({_CURRENT_ROWS_WITH_LGA}) QUALIFY first_day > max(first_day) OVER () - INTERVAL 12 MONTH
), singles AS (
    SELECT sum(earned) AS revenue, last(lga_code ORDER BY first_day) AS lga_code FROM last_year
    WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(DISTINCT listing_id) = 1
), mortgages AS (
    SELECT lga_code, 12 * median_mortgage_repay_monthly AS annual_mortgage FROM ({_MEDIANS})
    WHERE median_mortgage_repay_monthly > 0
)
SELECT lga_code, count(*) AS single_hosts, annual_mortgage,
       sum((revenue >= annual_mortgage)::INT)::BIGINT AS covering_hosts,
       avg((revenue >= annual_mortgage)::INT) AS covering_share
FROM singles LEFT JOIN mortgages USING (lga_code) WHERE lga_code IS NOT NULL GROUP BY ALL
"""

SHORT_STAY_RENT_PREMIUM = f"""
SELECT lga_code, month_year, count(*) AS homes, rent_30_days,
       count(*) FILTER (earned > rent_30_days) AS homes_above_rent,
       avg(earned / rent_30_days) AS avg_premium,
       median(rent_30_days / price) AS median_breakeven_nights
FROM ({_CURRENT_ROWS_WITH_LGA})
JOIN (SELECT lga_code, median_rent_weekly * 30 / 7 AS rent_30_days
      FROM ({_MEDIANS})) USING (lga_code)
WHERE room_type = 'Entire home' AND active AND price > 0 AND nights IS NOT NULL AND rent_30_days > 0
GROUP BY ALL
"""

CENSUS_PRICE_CORRELATION = f"""
WITH typical AS (
    SELECT lga_code, month_year, median(price) AS price FROM ({_CURRENT_ROWS_WITH_LGA})
    WHERE active AND price > 0 AND lga_code IS NOT NULL GROUP BY ALL
)
SELECT month_year, census_column, count(*) FILTER (figure > 0) AS lga_count,
       nullif(corr(price, figure) FILTER (figure > 0), 'NaN') AS correlation
FROM (FROM typical LEFT JOIN ({_MEDIANS}) USING (lga_code))
UNPIVOT INCLUDE NULLS (figure FOR census_column IN (COLUMNS('^median_')))
GROUP BY ALL
"""

HOST_LGA_FLOWS = f"""
SELECT month_year, host_lga_code, lga_code AS listing_lga_code, count(*) AS listings,
       count(DISTINCT host_id) AS hosts, sum(earned)::BIGINT AS revenue,
       host_lga_code = lga_code AS is_local
FROM (SELECT *, {HOST_LGA} AS host_lga_code FROM ({_CURRENT_ROWS_WITH_LGA})) GROUP BY ALL
"""

TOP_HOSTS = f"""
SELECT *, row_number() OVER (market ORDER BY revenue DESC, host_id) AS host_rank,
       revenue / nullif(sum(revenue) OVER market, 0) AS revenue_share
FROM (SELECT listing_neighbourhood, month_year, host_id, count(*) AS listings,
             sum(earned)::BIGINT AS revenue
      FROM ({CURRENT_ROWS}) WHERE host_id IS NOT NULL GROUP BY ALL)
WINDOW market AS (PARTITION BY listing_neighbourhood, month_year) QUALIFY host_rank <= 10
"""

HOST_CONCENTRATION = f"""
SELECT listing_neighbourhood, month_year, count(*) AS listings, count(DISTINCT host_id) AS hosts,
       max(here) / count(*) AS top_host_share, avg(here) / count(*) AS hhi,
       avg((anywhere > 1)::INT) AS multi_listing_share
FROM (SELECT *, count(*) OVER (PARTITION BY host_id, month_year, listing_neighbourhood) AS here,
             count(*) OVER (PARTITION BY host_id, month_year) AS anywhere
      FROM ({CURRENT_ROWS}) WHERE host_id IS NOT NULL)
GROUP BY ALL
"""

SUPERHOST_COMPARISON = f"""
SELECT month_year, room_type,
       CASE host_superhost WHEN 't' THEN 'superhost' WHEN 'f' THEN 'regular' ELSE 'unknown' END
           AS host_class,
       count(*) AS listings, count(DISTINCT host_id) AS hosts, avg(price) AS avg_price,
       avg(nights) AS avg_nights,
       avg(COLUMNS('review_scores_(.*)')) AS "avg_\\1"
FROM ({CURRENT_ROWS}) WHERE active GROUP BY ALL
"""

HOST_VINTAGE_PERFORMANCE = f"""
SELECT month_year, year({parse_date_sql("host_since")}) AS joined_year, count(*) AS listings,
       count(DISTINCT host_id) AS hosts,
       count(DISTINCT host_id) FILTER (host_superhost = 't') AS superhosts,
       sum(earned)::BIGINT AS revenue
FROM ({CURRENT_ROWS}) GROUP BY ALL
"""

HOST_REVENUE_TREND = f"""
WITH monthly AS (
    SELECT host_id, month_year, first_day, count(*) AS listings, sum(earned)::BIGINT AS revenue
    FROM ({CURRENT_ROWS}) WHERE host_id IS NOT NULL GROUP BY ALL
)
SELECT m.host_id, m.month_year, m.listings, m.revenue,
       max(m.revenue - e.revenue) FILTER (datediff('month', e.first_day, m.first_day) = 1)
           AS revenue_change,
       sum(e.revenue) FILTER (datediff('month', e.first_day, m.first_day) < 3)::BIGINT
           AS revenue_3_months,
       sum(e.revenue) FILTER (year(e.first_day) = year(m.first_day))::BIGINT AS revenue_year_to_date
FROM monthly m JOIN monthly e ON e.host_id = m.host_id AND e.first_day <= m.first_day GROUP BY ALL
"""

BEST_LISTING_TYPE = f"""
WITH kept AS (
    FROM ({CURRENT_ROWS})
    WHERE active AND listing_neighbourhood IS NOT NULL AND price * nights IS NOT NULL
)
FROM (SELECT listing_neighbourhood, avg(earned) AS avg_revenue,
             rank() OVER (ORDER BY avg(earned) DESC) AS revenue_rank
      FROM kept GROUP BY listing_neighbourhood)
JOIN (SELECT DISTINCT ON (listing_neighbourhood) listing_neighbourhood, property_type, room_type,
             accommodates, sum(nights)::BIGINT AS total_number_of_stays
      FROM kept GROUP BY ALL ORDER BY 5 DESC, 2, 3, 4) USING (listing_neighbourhood)
"""

REVENUE_CUBE = f"""
SELECT grouping(listing_neighbourhood, room_type, month_year) AS grouping_level,
       listing_neighbourhood, room_type, month_year, count(*) AS listing_months,
       count(*) FILTER (active) AS active_months, count(DISTINCT listing_id) AS listings,
       count(DISTINCT host_id) AS hosts, sum(earned)::BIGINT AS revenue
FROM ({CURRENT_ROWS}) GROUP BY CUBE (listing_neighbourhood, room_type, month_year)
HAVING count(*) > 0
"""

COMPARABLE_PRICE_POSITION = f"""
SELECT listing_id, month_year, price, peer_count, q[2] AS peer_median,
       cheaper / peer_count AS cheaper_share,
       price < q[1] - 1.5 * (q[3] - q[1]) OR price > q[3] + 1.5 * (q[3] - q[1]) AS is_outlier
FROM (SELECT *, count(*) OVER peers AS peer_count,
             rank() OVER (peers ORDER BY price) - 1 AS cheaper,
             quantile_cont(price, [0.25, 0.5, 0.75]) OVER peers AS q
      FROM ({CURRENT_ROWS}) WHERE active AND price > 0
      WINDOW peers AS (PARTITION BY month_year, room_type, accommodates, listing_neighbourhood))
"""

LISTING_CHURN = f"""
WITH seen AS (
    SELECT *, list(first_day) OVER (PARTITION BY listing_id) AS months,
           first_day = list_min(months) AS is_new,
           list_contains(months, (first_day - INTERVAL 1 MONTH)::DATE) AS continues,
           list_contains(months, (first_day + INTERVAL 1 MONTH)::DATE) AS remains,
           first_day = max(first_day) OVER () AS is_latest
    FROM ({CURRENT_ROWS})
)
SELECT listing_neighbourhood, month_year, count(*) AS listings,
       count(*) FILTER (is_new) AS new_listings, count(*) FILTER (continues) AS continuing_listings,
       count(*) FILTER (NOT is_new AND NOT continues) AS returning_listings,
       if(bool_or(is_latest), NULL, count(*) FILTER (NOT remains)) AS leaving_listings
FROM seen GROUP BY ALL
"""

LISTING_COHORT_RETENTION = f"""
WITH aged AS (
    SELECT *, min(first_day) OVER (PARTITION BY listing_id) AS cohort_month,
           datediff('month', cohort_month, first_day) AS months_since,
           max(first_day) OVER () AS latest
    FROM ({CURRENT_ROWS})
), grid AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(0, datediff('month', cohort_month, latest))) AS months_since
    FROM (SELECT cohort_month, latest, count(DISTINCT listing_id) AS cohort_size
          FROM aged GROUP BY ALL)
)
SELECT cohort_month, months_since, cohort_size, count(listing_id) AS present_listings,
       count(*) FILTER (active) AS active_listings, count(listing_id) / cohort_size AS retention
FROM grid LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
"""

REVIEW_VELOCITY = f"""
WITH monthly AS ({CURRENT_ROWS})
SELECT n.listing_neighbourhood, n.month_year, count(*) AS compared_listings,
       sum(greatest(n.number_of_reviews - o.number_of_reviews, 0))::BIGINT AS new_reviews,
       count(*) FILTER (n.number_of_reviews > o.number_of_reviews) AS reviewed_listings,
       coalesce(sum(o.nights) FILTER (o.active), 0)::BIGINT AS booked_nights,
       booked_nights / nullif(new_reviews, 0) AS nights_per_review
FROM monthly o JOIN monthly n
  ON n.listing_id = o.listing_id AND n.first_day = o.first_day + INTERVAL 1 MONTH
WHERE n.number_of_reviews - o.number_of_reviews IS NOT NULL
GROUP BY n.listing_neighbourhood, n.month_year
"""

REVENUE_CHANGE_BRIDGE = f"""
WITH monthly AS ({CURRENT_ROWS}), earning AS (FROM monthly WHERE earned <> 0), pairs AS (
    SELECT coalesce(n.listing_neighbourhood, o.listing_neighbourhood) AS place,
           coalesce(n.first_day, o.first_day + INTERVAL 1 MONTH) AS later,
           o.earned AS previous_revenue, n.price * o.nights - o.earned AS price_effect,
           n.earned - n.price * o.nights AS nights_effect,
           if(o.earned IS NULL, n.earned, 0) AS gained_revenue,
           if(n.earned IS NULL, -o.earned, 0) AS lost_revenue, n.earned AS revenue
    FROM earning o FULL JOIN earning n
      ON n.listing_id = o.listing_id AND n.first_day = o.first_day + INTERVAL 1 MONTH
     AND n.listing_neighbourhood IS NOT DISTINCT FROM o.listing_neighbourhood
)
SELECT place AS listing_neighbourhood, strftime(later, '%m_%Y') AS month_year,
       coalesce(sum(COLUMNS('revenue|effect')), 0)::BIGINT
FROM pairs WHERE later <= (SELECT max(first_day) FROM monthly) GROUP BY place, later
"""

RELISTED_LISTING_MATCHES = f"""
WITH spans AS (
    SELECT *, min(first_day) OVER listing AS opened, max(first_day) OVER listing AS closed
    FROM ({CURRENT_ROWS}) WINDOW listing AS (PARTITION BY listing_id)
)
SELECT n.listing_id, n.month_year, o.listing_id AS predecessor_id,
       n.price - o.price AS price_difference, count(*) OVER seeker AS candidate_count
FROM (FROM spans WHERE first_day = opened AND price > 0) n
JOIN (FROM spans WHERE first_day = closed AND price > 0) o
     USING (host_id, property_type, room_type, accommodates, listing_neighbourhood)
WHERE n.opened = o.closed + INTERVAL 1 MONTH
WINDOW seeker AS (PARTITION BY n.listing_id)
QUALIFY row_number() OVER (seeker ORDER BY abs(n.price - o.price), o.listing_id) = 1
"""

LISTING_LINEAGE = f"""
WITH RECURSIVE links AS MATERIALIZED ({RELISTED_LISTING_MATCHES}), descent AS (
    SELECT listing_id, listing_id AS origin_id, 0::BIGINT AS generation,
           arg_min(month_year, first_day) AS origin_month_year
    FROM ({CURRENT_ROWS}) ANTI JOIN links USING (listing_id) GROUP BY listing_id
    UNION ALL
    SELECT links.listing_id, origin_id, generation + 1, origin_month_year
    FROM descent JOIN links ON predecessor_id = descent.listing_id
)
SELECT *, count(*) OVER (PARTITION BY origin_id) AS family_size FROM descent
"""

HOST_TRANSFER_NETWORKS = """
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT listing_id, host_id FROM listing_snapshots
    WHERE listing_id IS NOT NULL AND host_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.host_id AS one, b.host_id AS other
    FROM holdings a JOIN holdings b USING (listing_id)
), reached AS (
    SELECT DISTINCT host_id, host_id AS origin FROM holdings
    UNION SELECT other, origin FROM reached JOIN links ON one = host_id WHERE origin < other
), members AS (SELECT host_id, min(origin) AS network_id FROM reached GROUP BY ALL)
FROM members JOIN (
    SELECT network_id, count(DISTINCT host_id) AS network_hosts,
           count(DISTINCT listing_id) AS network_listings
    FROM members JOIN holdings USING (host_id) GROUP BY ALL) USING (network_id)
"""
