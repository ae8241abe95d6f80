"""Independent DuckDB reference queries for the warehouse jobs.

The tests compare each job's output with its query here; the jobs never run them. The input tables
must be registered as views of the same name. Other packages reuse the SQL fragments at the top.
"""

from staymart import schemas

VALID_MONTH = "regexp_full_match(month_year, '(0[1-9]|1[0-2])_[0-9]{4}')"
FIRST_DAY = "try_strptime(month_year, '%m_%Y')::DATE"
GREATEST_FIRST = ", ".join(
    f"s.{name} DESC NULLS LAST" for name in schemas.SNAPSHOTS.names
)
NUMBER = r"-?[0-9]{1,18}(\.[0-9]+)?"

# File path regex for each source.
LISTING_FILES = ".*[0-9]_[0-9]*.csv"
SOURCE_FILES = {
    "listing": LISTING_FILES,
    "g01": ".*2016Census_G01_NSW_LGA.csv",
    "g02": ".*2016Census_G02_NSW_LGA.csv",
    "suburb": ".*NSW_LGA_SUBURB.csv",
    "code": ".*NSW_LGA_CODE.csv",
}

READINGS = """
SELECT * REPLACE (lower(listing_neighbourhood) AS listing_neighbourhood,
                  lower(host_neighbourhood) AS host_neighbourhood),
       coalesce(has_availability = 't', false) AS active,
       30 - availability_30 AS nights
FROM listing_snapshots
"""

CURRENT_ROWS = f"""
SELECT * REPLACE (lower(listing_neighbourhood) AS listing_neighbourhood,
                  lower(host_neighbourhood) AS host_neighbourhood),
       {FIRST_DAY} AS first_day,
       coalesce(has_availability = 't', false) AS active,
       30 - availability_30 AS nights,
       if(active, coalesce(price * nights, 0), 0) AS earned
FROM listing_snapshots s
WHERE listing_id IS NOT NULL AND {VALID_MONTH}
QUALIFY row_number() OVER (PARTITION BY listing_id, month_year ORDER BY {GREATEST_FIRST}) = 1
"""

LISTING_LGA = "(SELECT min(lga_code) FROM lga_codes WHERE lower(lga_name) = listing_neighbourhood)"


def parse_date_sql(text: str) -> str:
    """Return SQL that parses a day-first date, yielding null if it is invalid."""
    matches_format = f"regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')"
    return f"if({matches_format} AND {text} NOT LIKE '%0000', try_strptime({text}, '%d/%m/%Y')::DATE, NULL)"


def nearest(numerator: str, divisor: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


def csv_records(table: str, pattern: str) -> str:
    """Return SQL that splits the CSV records of matching files into field lists.

    `verbatim` keeps null markers as text; `f` converts them to null.
    """
    return rf"""
    SELECT *,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS verbatim,
           [if(y IN ('\N', 'NULL', 'NUL'), NULL, y) FOR y IN verbatim] AS f
    FROM {table} WHERE regexp_full_match(file_path, '{pattern}')
    """


def all_numbers_valid(schema) -> str:
    """Return a SQL predicate checking that every numeric field in `f` is null or well formed."""
    positions = (
        i for i, field in enumerate(schema, 1) if field.dataType.typeName() == "long"
    )
    return " AND ".join(
        f"coalesce(regexp_full_match(f[{i}], '{NUMBER}'), true)" for i in positions
    )


def _typed_records_sql(table: str, pattern: str, schema) -> str:
    def cast_field(i: int, field) -> str:
        if field.dataType.typeName() != "long":
            return f"f[{i}] AS {field.name}"
        rounding_offset = (
            f"if(f[{i}] LIKE '-%', -1, 1) * (split_part(f[{i}], '.', 2) >= '5')::INT"
        )
        return f"try_cast(split_part(f[{i}], '.', 1) AS BIGINT) + {rounding_offset} AS {field.name}"

    return f"""
    SELECT file_path, {", ".join(cast_field(i, field) for i, field in enumerate(schema, 1))}
    FROM ({csv_records(table, pattern)})
    WHERE record_no > 1 AND {all_numbers_valid(schema) or "true"}
    """


def _lookup_sql(source: str, schema) -> str:
    typed_sql = _typed_records_sql("landing_lookups", SOURCE_FILES[source], schema)
    return f"SELECT * EXCLUDE (file_path) FROM ({typed_sql})"


LANDED_LISTINGS = f"""
SELECT *, file_path[6:12] AS month_year
FROM ({_typed_records_sql("landing_listings", LISTING_FILES, schemas.LISTING_RECORD)})
"""
STAGING_LISTING = (
    f"SELECT * EXCLUDE (file_path, scrape_id, scraped_date) FROM ({LANDED_LISTINGS})"
)
STAGING_CODE = _lookup_sql("code", schemas.LGA_CODES)
STAGING_SUBURB = _lookup_sql("suburb", schemas.LGA_SUBURBS)
STAGING_G01 = _lookup_sql("g01", schemas.CENSUS_POPULATION)
STAGING_G02 = _lookup_sql("g02", schemas.CENSUS_MEDIANS)

_SOURCE_CASES = " ".join(
    f"WHEN regexp_full_match(file_path, '{pattern}') THEN '{name}'"
    for name, pattern in SOURCE_FILES.items()
)
FILE_MANIFEST = f"""
SELECT file_path, sum(strlen(record_text) + 1)::BIGINT AS size_bytes,
       CASE {_SOURCE_CASES} END AS source_name,
       if(source_name = 'listing', file_path[6:12], NULL) AS month_year
FROM (FROM landing_listings UNION ALL FROM landing_lookups) GROUP BY file_path
"""

DIM_LISTING = f"""
SELECT listing_id, host_id, listing_neighbourhood, property_type, room_type, accommodates, price,
       has_availability, availability_30, number_of_reviews, review_scores_rating, month_year
FROM ({READINGS})
"""

DIM_HOSTING = f"""
SELECT host_id, host_name, {parse_date_sql("host_since")} AS host_since, host_superhost,
       host_neighbourhood
FROM ({READINGS})
"""

DIM_LGA = """
SELECT lga_code, lower(lga_name) AS lga_name,
       unnest(coalesce((SELECT list(lower(suburb_name)) FROM lga_suburbs s
                        WHERE lower(s.lga_name) = lower(c.lga_name)), [NULL])) AS suburb_name
FROM lga_codes c
"""

DIM_CENSUSG01 = "SELECT lga_code[4:8] AS clean_lga_code, * FROM census_g01"
DIM_CENSUSG02 = "SELECT lga_code[4:8] AS clean_lga_code, * FROM census_g02"

FACT_TABLE = f"""
SELECT listing_id, host_id, lga_code
FROM ({READINGS}) LEFT JOIN lga_codes ON lower(lga_name) = listing_neighbourhood GROUP BY ALL
"""

HOST_LGA = f"""
coalesce((SELECT min(lga_code) FROM ({DIM_LGA}) WHERE suburb_name = host_neighbourhood),
         (SELECT min(lga_code) FROM ({DIM_LGA}) WHERE lga_name = host_neighbourhood))
"""

WEIGHTED_READINGS = f"""
SELECT r.*, fact_rows::HUGEINT * coalesce(host_rows, 1) AS weight,
       coalesce(badged, false) AS badged, coalesce(unbadged, true) AS unbadged
FROM ({READINGS}) r
JOIN (SELECT listing_id, count(*) AS fact_rows FROM ({FACT_TABLE}) GROUP BY ALL) USING (listing_id)
LEFT JOIN (SELECT host_id, count(*) AS host_rows, bool_or(host_superhost = 't') AS badged,
                  bool_or(host_superhost IS DISTINCT FROM 't') AS unbadged
           FROM listing_snapshots GROUP BY ALL) USING (host_id)
"""


def hosts_and_prices(entity: str) -> str:
    """Return SQL for the join-weighted metrics per `entity` and month.

    Each snapshot occupies `weight` ranks in the weighted median.
    """
    return f"""
    WITH ranked AS (
        SELECT *, if(active, price, NULL) AS offer, if(active, review_scores_rating, NULL) AS score,
               if(offer IS NULL, 0, weight) AS ranks,
               sum(ranks) OVER (market ORDER BY offer ROWS UNBOUNDED PRECEDING) AS last_rank,
               sum(ranks) OVER market AS n
        FROM ({WEIGHTED_READINGS}) WINDOW market AS (PARTITION BY {entity}, month_year)
    ), grouped AS (
        SELECT {entity}, month_year, count(DISTINCT listing_id) AS total_listings,
               count(DISTINCT host_id) AS total_distinct_hosts,
               count(DISTINCT host_id) FILTER (badged) + bool_or(unbadged)::INT
                   AS total_superhost_count,
               min(offer) AS true_min_price_active_listings,
               max(offer) AS true_max_price_active_listings,
               sum(offer * weight) / sum(ranks) AS true_avg_price_active_listings,
               (min(offer) FILTER (last_rank >= (n + 1) // 2)
                + min(offer) FILTER (last_rank >= n // 2 + 1)) / 2
                   AS true_median_price_active_listings,
               sum(score * weight) / sum(weight) FILTER (score IS NOT NULL)
                   AS true_avg_review_score_rating
        FROM ranked GROUP BY ALL
        UNION ALL BY NAME
        SELECT DISTINCT 0 AS total_listings, 0 AS total_distinct_hosts, 1 AS total_superhost_count
        FROM listing_snapshots WHERE listing_id IS NULL
    )
    SELECT {nearest("total_superhost_count * 10000", "total_distinct_hosts")} / 100
               AS superhost_rate, *
    FROM grouped
    """


def activity(entity: str) -> str:
    """Return SQL for all unweighted metrics per `entity` and month."""

    def build_change_sql(state: str) -> str:
        current = f"total_{state}_listings"
        previous = f"previous_total_{state}_listings"
        return f"{nearest(f'({current} - {previous}) * 100', previous)} || '%' AS percentage_change_{state}"

    return f"""
    SELECT *, rev / nullif(total_listings, 0) AS avg_rev,
           total_active_listings * 100 / nullif(total_listings, 0) AS active_listings_rate,
           lag(total_active_listings) OVER labels AS previous_total_active_listings,
           lag(total_inactive_listings) OVER labels AS previous_total_inactive_listings,
           {build_change_sql("active")}, {build_change_sql("inactive")}
    FROM (SELECT {entity}, month_year, count(*) AS readings,
                 count(DISTINCT listing_id) AS total_listings,
                 count(*) FILTER (active) AS total_active_listings,
                 count(*) FILTER (has_availability = 'f') AS total_inactive_listings,
                 sum(nights) FILTER (active)::BIGINT AS total_number_of_stays,
                 sum(price * nights)::BIGINT AS rev
          FROM ({READINGS}) GROUP BY ALL)
    WINDOW labels AS (PARTITION BY {entity} ORDER BY month_year)
    """


def activity_columns(entity: str, columns: str) -> str:
    """Return SQL that selects the grouping keys and `columns` from `activity`."""
    return f"SELECT {entity}, month_year, {columns} FROM ({activity(entity)})"


def _monthly_report(entity: str) -> str:
    metrics = "active_listings_rate, COLUMNS('^percentage_change'), total_number_of_stays, avg_rev"
    return f"""
    SELECT * EXCLUDE (superhost_rate) FROM ({hosts_and_prices(entity)})
    LEFT JOIN ({activity_columns(entity, metrics)}) USING ({entity}, month_year)
    """


_PLACE = "listing_neighbourhood"
_KIND = "property_type, room_type, accommodates"
_STAYS = "readings AS total_listings, total_number_of_stays"
_CHANGE = "COLUMNS('total_.*active_listings|^percentage_change')"
_REVENUE = "total_listings, rev, avg_rev"

DM_SUPERHOST_PRICE = hosts_and_prices(_PLACE)
TOTAL_STAYS = activity_columns(_PLACE, _STAYS)
PERCENT_CHANGE = activity_columns(_PLACE, _CHANGE)
EST_REV = activity_columns(_PLACE, _REVENUE)
DM_LISTING_NEIGHBOURHOOD = _monthly_report(_PLACE)
DM_SUPERHOST_SCORE = hosts_and_prices(_KIND)
PROPERTY_TOTAL_STAYS = activity_columns(_KIND, _STAYS)
PROPERTY_PERCENT_CHANGE = activity_columns(_KIND, _CHANGE)
PROPERTY_EST_REV = activity_columns(_KIND, _REVENUE)
DM_PROPERTY_TYPE = _monthly_report(_KIND)

SORTED_PROPERTY_REPORT = f"""
SELECT row_number() OVER (ORDER BY {_KIND}, month_year) AS row_no, *
FROM ({DM_PROPERTY_TYPE}) ORDER BY row_no
"""

_PER_HOST = f"{nearest('estimated_revenue * 100', 'unique_hosts')} / 100"

DM_HOST_NEIGHBOURHOOD = f"""
WITH homes AS (
    SELECT host_id, lga_name, count(*) AS pairs
    FROM ({READINGS}) LEFT JOIN ({DIM_LGA}) ON lga_name = host_neighbourhood GROUP BY ALL
)
SELECT month_year, lga_name, count(DISTINCT host_id) AS unique_hosts,
       sum(price::HUGEINT * nights * coalesce(pairs, 1)) FILTER (active)::DECIMAL(38, 0)
           AS estimated_revenue,
       {_PER_HOST} AS estimated_revenue_per_host
FROM ({READINGS}) LEFT JOIN homes USING (host_id) GROUP BY month_year, lga_name
"""


def _corrected_report(entity: str) -> str:
    return f"""
    WITH monthly AS (
        SELECT {entity}, month_year, first_day, count(*) AS total_listings,
               count(*) FILTER (active) AS switched_on,
               count(*) FILTER (has_availability = 'f') AS switched_off,
               min(price) FILTER (active) AS min_price, max(price) FILTER (active) AS max_price,
               avg(price) FILTER (active) AS avg_price,
               median(price) FILTER (active) AS median_price,
               count(DISTINCT host_id) AS total_distinct_hosts,
               count(DISTINCT host_id) FILTER (host_superhost = 't') AS total_superhost_count,
               avg(review_scores_rating) FILTER (active) AS avg_rating,
               sum(nights) FILTER (active)::BIGINT AS total_number_of_stays,
               sum(price * nights) FILTER (active) / count(*) FILTER (active) AS avg_rev
        FROM ({CURRENT_ROWS}) GROUP BY ALL
    )
    SELECT * EXCLUDE (first_day, switched_on, switched_off),
           switched_on * 100 / total_listings AS active_listings_rate,
           total_superhost_count * 100 / nullif(total_distinct_hosts, 0) AS superhost_rate,
           switched_on * 100 / nullif(max(switched_on) OVER earlier, 0) - 100
               AS percentage_change_active,
           switched_off * 100 / nullif(max(switched_off) OVER earlier, 0) - 100
               AS percentage_change_inactive
    FROM monthly
    WINDOW earlier AS (PARTITION BY {entity} ORDER BY first_day
                       RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
    """


CORRECTED_NEIGHBOURHOOD_MART = _corrected_report(_PLACE)
CORRECTED_PROPERTY_MART = _corrected_report(_KIND)

CORRECTED_HOST_MART = f"""
SELECT month_year, lga_code, count(DISTINCT host_id) AS unique_hosts,
       sum(price * nights) FILTER (active)::BIGINT AS estimated_revenue,
       {_PER_HOST} AS estimated_revenue_per_host
FROM (SELECT *, {HOST_LGA} AS lga_code FROM ({CURRENT_ROWS})) GROUP BY month_year, lga_code
"""

MONTHLY_LISTING_FACT = f"""
SELECT listing_id, first_day AS month_start, host_id, {LISTING_LGA} AS lga_code,
       active AS is_active, price, if(active, nights, 0) AS booked_nights,
       if(active, price * nights, 0) AS revenue
FROM ({CURRENT_ROWS})
"""
