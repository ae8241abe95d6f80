"""Audits of loaded snapshots: data drift, rule violations, duplicates and unmatched place names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    lower,
    struct,
    trim,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType, StructField

from staymart.functions.measures import HORIZON_NIGHTS
from staymart.operators.joins import salted_left_join, union_by_name
from staymart.warehouse.current import KEY, PLACE_COLUMNS


def _profile_struct(position: int, field: StructField) -> Column:
    """Wrap a column's value in a common struct type so all columns can share one aggregation."""
    value = col(field.name)
    text = value if field.dataType == StringType() else lit(None)
    number = {LongType(): value, DateType(): unix_date(value)}.get(
        field.dataType, lit(None)
    )
    return struct(
        lit(position).alias("position"),
        text.cast("string").alias("text"),
        number.cast("bigint").alias("number"),
    )


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and ranges per column and month in one scan.

    Values are pre-aggregated before the shuffle, so low-cardinality columns add very little cost.
    """
    fields = [field for field in snapshots.schema if field.name != "month_year"]
    cells = inline(
        array(
            *(_profile_struct(position, field) for position, field in enumerate(fields))
        )
    )
    values_df = snapshots.select("month_year", cells)
    values_df = values_df.groupBy(*values_df.columns).count()
    is_null = col("text").isNull() & col("number").isNull()
    column_name = lit([field.name for field in fields])[col("position")]
    is_numeric = lit([field.dataType == LongType() for field in fields])[
        col("position")
    ]
    numeric_value = when(is_numeric, col("number"))
    return values_df.groupBy("month_year", column_name.alias("column_name")).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(length("text")).cast("bigint").alias("max_length"),
    )


def validation_rules() -> dict[str, Column]:
    """Return the snapshot rules the marts rely on, keyed by column. A null result is a failure."""
    rating = col("review_scores_rating")
    return {
        "listing_id": col("listing_id").isNotNull(),
        "host_id": col("host_id").isNotNull(),
        "has_availability": col("has_availability").isin("t", "f"),
        "price": col("price") > 0,
        "availability_30": col("availability_30").between(0, HORIZON_NIGHTS),
        "review_scores_rating": rating.isNull() | rating.between(0, 100),
    }


def apply_rules(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into valid and invalid rows, adding `failed_rules` to the invalid ones."""
    failures = [
        when(~rule.eqNullSafe(True), name) for name, rule in validation_rules().items()
    ]
    is_valid = coalesce(*failures).isNull()
    invalid_df = snapshots.filter(~is_valid).withColumn(
        "failed_rules", array_compact(array(*failures))
    )
    return snapshots.filter(is_valid), invalid_df


def count_rule_failures(valid_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count checked and failed rows per month and rule. The `all` rule fails if any other does."""
    failed_rules = col("failed_rules")
    failure_conditions = {
        name: array_contains(failed_rules, name) for name in validation_rules()
    }
    failure_conditions["all"] = failed_rules.isNotNull()
    counts = (
        union_by_name([invalid_df, valid_df])
        .groupBy("month_year")
        .agg(
            count("*").alias("checked_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )
    return counts.unpivot(
        ["month_year", "checked_rows"],
        list(failure_conditions),
        "rule_name",
        "failed_rows",
    ).select("month_year", "rule_name", "checked_rows", "failed_rows")


def find_duplicates(snapshots: DataFrame) -> DataFrame:
    """Find listings with multiple snapshots in a month and report which columns differ.

    Keys are counted first so that only the few duplicates are compared column by column.
    """
    value_cols = [name for name in snapshots.columns if name not in KEY]
    keyed_df = snapshots.filter(col("listing_id").isNotNull())
    duplicates = keyed_df.groupBy(*KEY).count().filter(col("count") > 1)
    versions = (
        salted_left_join(keyed_df, duplicates, KEY, "count")
        .dropna(subset="count")
        .distinct()
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    differing_cols = concat_ws(
        ",", *(when(has_conflict(name), name) for name in value_cols)
    )
    return versions.groupBy(*KEY).agg(
        F.max("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        differing_cols.alias("differing_columns"),
    )


def find_unmatched_places(
    snapshots: DataFrame, codes: DataFrame, suburbs: DataFrame
) -> DataFrame:
    """Return place names that match no LGA name, with row and host counts and the likely cause."""

    def is_in_lookup(name: Column, lookup_df: DataFrame, lookup_col: Column) -> Column:
        return name.isin(lookup_df.select(lookup_col).dropna())

    place = col("place_name")
    unmatched_df = (
        snapshots.unpivot("host_id", list(PLACE_COLUMNS), "column_name", "place_name")
        .withColumn("place_name", lower(place))
        .filter(place.isNotNull())
        .groupBy("column_name", "place_name")
        .agg(
            count("*").alias("row_count"), count_distinct("host_id").alias("host_count")
        )
        .join(
            codes.select(lower("lga_name").alias("place_name")),
            "place_name",
            "left_anti",
        )
    )
    cause = (
        when(is_in_lookup(trim(place), codes, trim(lower("lga_name"))), "white_space")
        .when(is_in_lookup(trim(place), suburbs, trim(lower("suburb_name"))), "suburb")
        .otherwise("unknown")
    )
    return unmatched_df.select(
        "column_name", "place_name", "row_count", "host_count", cause.alias("cause")
    )
