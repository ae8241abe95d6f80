"""A discrete-time hazard model of the probability that a listing is delisted next month."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    when,
)

from staymart.functions.measures import is_superhost, is_inactive, valid_booked_nights
from staymart.sources.scratch import materialise
from staymart.warehouse.current import (
    CurrentRows,
    previous_month_value,
    has_next_month,
    monthly_window,
)

INPUT_COLUMNS = (
    "host_superhost",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
)


def _feature_columns() -> dict[str, Column]:
    """Return a listing's feature expressions as of month end. Nulls are later imputed as 0."""
    listing_window = monthly_window("listing_id")
    reviews = col("number_of_reviews")
    rating = col("review_scores_rating")
    return {
        "switched_off": is_inactive(),
        "log_nights": log1p(valid_booked_nights()),
        "unrated": rating.isNull(),
        "rating_shortfall": when(rating.between(0, 100), 100 - rating),
        "review_band": floor(log1p(reviews)),
        "newly_reviewed": reviews > previous_month_value(reviews, listing_window),
        "absent_last_month": previous_month_value("month", listing_window).isNull(),
        "superhost": is_superhost(),
    }


def listing_months(current: CurrentRows) -> DataFrame:
    """Return each current row's feature array (`signals`) and next-month label (`delisted`)."""
    features = (
        coalesce(column.cast("double"), lit(0.0))
        for column in _feature_columns().values()
    )
    is_retained = has_next_month(monthly_window("listing_id"))
    return current.select(*INPUT_COLUMNS).select(
        "listing_id",
        "month",
        array(*features).alias("signals"),
        (~is_retained).alias("delisted"),
    )


def fit_risk(df: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on `listing_months` rows whose outcome is known.

    The features have low cardinality, so rows with identical features are aggregated into one
    weighted row, making the cost of a solver iteration independent of market size. A pseudo-count
    of 0.5 per class keeps the fit well defined when no listing, or every listing, is delisted.
    """
    delisting_rate = avg(col("delisted").cast("int"))
    aggregated = df.groupBy("signals").agg(
        delisting_rate.alias("label"), count("*").alias("count")
    )
    zero_features = array_repeat(lit(0.0), len(_feature_columns()))
    prior = df.sparkSession.range(1).select(zero_features, lit(0.5), lit(1))
    training_data = materialise(aggregated.union(prior)).withColumn(
        "features", array_to_vector("signals")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=1e-4
    )
    return estimator.fit(training_data)


def score_risk(df: DataFrame, model: GeneralizedLinearRegressionModel) -> DataFrame:
    """Add the predicted delisting probability to `listing_months` rows as a `risk` column."""
    scored = model.transform(df.withColumn("features", array_to_vector("signals")))
    return scored.select(*df.columns, col("prediction").alias("risk"))
