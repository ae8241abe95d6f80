"""Independent DuckDB SQL reference implementations of the closed-form models, used in tests."""

from staymart import schemas
from staymart.warehouse.sql import CURRENT_ROWS, FIRST_DAY, VALID_MONTH

CAPACITY_PRICE_SLOPES = f"""
SELECT * REPLACE (if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
                  if(abs(slope) < 1e-9, 0, slope) AS slope,
                  if(r_squared < 1e-9, 0, r_squared) AS r_squared)
FROM (SELECT listing_neighbourhood, room_type, count(*) AS row_count,
             regr_intercept(ln(price), accommodates) AS intercept,
             regr_slope(ln(price), accommodates) AS slope,
             regr_r2(ln(price), accommodates) AS r_squared
      FROM ({CURRENT_ROWS}) WHERE active AND price > 0 AND accommodates > 0
      GROUP BY ALL HAVING count(DISTINCT price) > 1 AND count(DISTINCT accommodates) > 1)
"""

_PRECEDENCE_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in schemas.EARLIER_READINGS.names
)

SEASONALLY_ADJUSTED_REVENUE = f"""
WITH winners AS (
    SELECT lower(listing_neighbourhood) AS place, {FIRST_DAY} AS first_day,
           if(has_availability = 't', price * (30 - availability_30), 0) AS earned
    FROM listing_archive WHERE listing_id IS NOT NULL AND {VALID_MONTH}
    QUALIFY row_number() OVER (PARTITION BY listing_id, month_year ORDER BY {_PRECEDENCE_ORDER}) = 1
), calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE
    FROM winners
), series AS (
    SELECT place, first_day, sum(earned)::BIGINT AS revenue
    FROM (FROM winners UNION ALL SELECT *, 0 FROM (SELECT DISTINCT place FROM winners), calendar)
    GROUP BY ALL
), smoothed AS (
    SELECT *, if(count(*) OVER earlier + count(*) OVER later = 24,
                 (avg(revenue) OVER earlier + avg(revenue) OVER later) / 2, NULL) AS trend
    FROM series
    WINDOW months AS (PARTITION BY place ORDER BY first_day),
           earlier AS (months ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING),
           later AS (months ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)
), ratios AS (
    SELECT place, month(first_day) AS season, avg(revenue / trend) FILTER (trend > 0) AS ratio
    FROM smoothed GROUP BY ALL HAVING ratio > 0
), factors AS (
    SELECT place, season, ratio / avg(ratio) OVER (PARTITION BY place) AS seasonal_factor
    FROM ratios QUALIFY count(*) OVER (PARTITION BY place) = 12
)
SELECT s.place AS listing_neighbourhood, strftime(first_day, '%m_%Y') AS month_year, revenue, trend,
       seasonal_factor, revenue / seasonal_factor AS adjusted_revenue
FROM smoothed s
LEFT JOIN factors f ON s.place IS NOT DISTINCT FROM f.place AND season = month(first_day)
"""
