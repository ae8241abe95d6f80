"""Listing price models: a hedonic regression and the marginal price of guest capacity."""

from math import log

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    lit,
    ln,
    log1p,
    lower,
    regr_intercept,
    regr_r2,
    regr_slope,
    trim,
    when,
)

from staymart.functions.measures import is_active_with_valid_price
from staymart.sources.scratch import materialise
from staymart.warehouse.current import CurrentRows
from staymart.warehouse.marts import PROPERTY

PREDICTORS = (
    "listing_neighbourhood",
    *PROPERTY.entity,
    "number_of_reviews",
    "review_scores_rating",
)

# Fallback prediction when there is no training data.
DEFAULT_PRICE = 100
EPSILON = 1e-9


def _feature_tokens() -> Column:
    """Encode features as tokens such as `room=private room`, bucketing numbers to limit outliers."""

    def normalise(name: str) -> Column:
        return lower(trim(name))

    def bucketise(value: Column, max_bucket: int) -> Column:
        return when(value > max_bucket, max_bucket).when(value >= 0, floor(value))

    features = {
        "place": normalise("listing_neighbourhood"),
        "property": normalise("property_type"),
        "room": normalise("room_type"),
        "guests": bucketise(col("accommodates"), 16),
        "reviews": bucketise(log1p("number_of_reviews"), 6),
        "rating": bucketise(col("review_scores_rating") / 5, 21),
    }
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def fit_prices(df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ln(price) on the features of current rows with a positive price.

    Every month but the last has a fixed effect, so predictions are at the last month's price level.
    Rows with identical features are aggregated into one weighted row, which gives the same
    least-squares solution from far fewer rows. Every feature token gets a coefficient.
    """
    aggregated_df = materialise(
        df.filter(col("price") > 0)
        .groupBy("month", _feature_tokens().alias("traits"))
        .agg(avg(ln("price")).alias("label"), count("*").cast("double").alias("weight"))
    )
    (last_month,) = aggregated_df.agg(F.max("month")).first()
    month_token = when(col("month") < last_month, concat(lit("month="), "month"))
    train_df = aggregated_df.select(
        array_compact(array_append("traits", month_token)).alias("traits"),
        "label",
        "weight",
    )
    prior_df = df.sparkSession.range(1).select(
        array(), lit(log(DEFAULT_PRICE)), lit(EPSILON)
    )
    vocab_size = max(1, train_df.select(explode("traits")).distinct().count())
    vectoriser = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=vocab_size
    )
    regression = LinearRegression(weightCol="weight", regParam=1e-3)
    return Pipeline(stages=[vectoriser, regression]).fit(train_df.union(prior_df))


def suggest_prices(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each row's actual and predicted price. Tokens unseen in training are ignored."""
    scored_df = model.transform(df.withColumn("traits", _feature_tokens()))
    return scored_df.select(
        "listing_id", "price", exp("prediction").alias("predicted_price")
    )


def fit_capacity_slopes(current: CurrentRows) -> DataFrame:
    """Fit ln(price) = intercept + slope * guests per neighbourhood and room type.

    The fits use mergeable moments, so thousands of models need only one aggregation.
    """
    group_cols = "listing_neighbourhood", "room_type"
    df = current.select(*group_cols, "accommodates", "price", "has_availability")
    regression_cols = ln("price"), col("accommodates")
    regression_stats = {
        "intercept": regr_intercept(*regression_cols),
        "slope": regr_slope(*regression_cols),
        "r_squared": regr_r2(*regression_cols),
    }
    has_variance = (F.min("accommodates") < F.max("accommodates")) & (
        F.min("price") < F.max("price")
    )
    return (
        df.filter(is_active_with_valid_price() & (col("accommodates") > 0))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            has_variance.alias("varies"),
            *(
                when(F.abs(v) < EPSILON, 0.0).otherwise(v).alias(n)
                for n, v in regression_stats.items()
            ),
        )
        .filter("varies")
        .drop("varies")
    )
