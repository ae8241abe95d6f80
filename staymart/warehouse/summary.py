"""Host counts and price statistics per group, shared by the published and corrected marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, expr, lit, when

from staymart.operators.quantiles import MEDIAN, with_cumulative_weights, quantile


def _mean_terms(value_col: str) -> tuple[Column, Column]:
    """Return a row's weighted mean numerator and denominator, both null if `value_col` is null.

    Doubles sum integers exactly up to 2**53, and to about 15 digits beyond. That is enough
    for a mean, and much cheaper than 38-digit decimals. Only a median needs exact weights.
    """
    weight = expr(f"if({value_col} IS NULL, NULL, double(weight))")
    return col(value_col) * weight, weight


def weighted_mean(value_col: str) -> Column:
    """Return the mean of `value_col`, weighted by the `weight` column."""
    weighted_value, weight = _mean_terms(value_col)
    return F.sum(weighted_value) / F.sum(weight)


def summarise(df: DataFrame, keys: Sequence[str], **sums: Column) -> DataFrame:
    """Aggregate rows with a `host_id`, `superhost` flag, `price`, `rating` and `weight` by `keys`.

    Returns `hosts`, `superhosts`, `min_price`, `max_price`, the weighted `avg_price`,
    `median_price` and `avg_rating`, and the total of each expression in `sums`.

    Distinct host counts need rows grouped by host, and the median needs them grouped by price. To
    compute the expensive input only once, each row is exploded into two, one per grouping set, for
    a single aggregation. The per-host aggregates then roll up into the histogram's null-price row.
    """
    rating_sum, rating_weight = _mean_terms("rating")
    sums |= {
        "weight": col("weight"),
        "rating_sum": rating_sum,
        "rating_weight": rating_weight,
    }
    by_host = col("by_host")
    by_price = ~by_host
    host_key = when(by_host, col("host_id"))
    price_key = when(by_price, col("price"))
    partial_aggs = (
        df.withColumn("by_host", explode(lit([True, False])))
        .groupBy(*keys, host_key.alias("host_id"), price_key.alias("price"))
        .agg(
            bool_or("superhost").alias("superhost"),
            *(
                F.sum(when(by_price, column)).alias(name)
                for name, column in sums.items()
            ),
        )
    )
    totals = [F.sum(name).alias(name) for name in sums]
    histogram = partial_aggs.groupBy(*keys, "price").agg(
        count("host_id").alias("hosts"),
        count(when(col("superhost"), col("host_id"))).alias("superhosts"),
        *totals,
    )
    return (
        with_cumulative_weights(histogram, keys, "price", "weight")
        .groupBy(*keys)
        .agg(
            F.sum("hosts").alias("hosts"),
            F.sum("superhosts").alias("superhosts"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            weighted_mean("price").alias("avg_price"),
            quantile("price", MEDIAN).alias("median_price"),
            (F.sum("rating_sum") / F.sum("rating_weight")).alias("avg_rating"),
            *totals,
        )
    )
