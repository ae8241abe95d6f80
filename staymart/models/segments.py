"""Market segments: k-means on each listing's price, size, demand and reviews."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, ln, log1p, stddev_pop, when

from staymart.functions.measures import is_active_with_valid_price, valid_booked_nights
from staymart.sources.scratch import materialise
from staymart.warehouse.current import KEY, REVENUE_INPUTS, CurrentRows

# A standard deviation at or below this is treated as floating-point noise in a constant feature.
ZERO_SPREAD_TOLERANCE = 1e-12


def _mean_listing_features(current: CurrentRows) -> DataFrame:
    """Average each listing's features over the months in which all four are valid."""
    reviews = col("number_of_reviews")
    features = {
        "z_price": ln("price"),
        "z_accommodates": col("accommodates"),
        "z_nights": valid_booked_nights(),
        "z_reviews": when(reviews >= 0, log1p(reviews)),
    }
    df = current.select("accommodates", *REVENUE_INPUTS, "number_of_reviews", by=KEY)
    valid_df = (
        df.filter(is_active_with_valid_price())
        .withColumns(features)
        .dropna(subset=list(features))
    )
    return valid_df.groupBy("listing_id").agg(
        *(avg(name).alias(name) for name in features)
    )


def segment_listings(
    current: CurrentRows, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster listings and return their standardised features and zero-based `segment`."""
    features_df = materialise(_mean_listing_features(current))
    feature_cols = features_df.columns[1:]
    moments = features_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    if moments[0][0] is None:
        return features_df.withColumn("segment", lit(0).cast("bigint"))
    z_scores = {
        name: (
            (col(name) - mean) / stddev if stddev > ZERO_SPREAD_TOLERANCE else lit(0.0)
        )
        for name, (mean, stddev) in zip(feature_cols, moments)
    }
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    assembled_df = assembler.transform(features_df.withColumns(z_scores))
    model = KMeans(k=num_segments, seed=seed, tol=1e-2).fit(assembled_df)
    segment = col("prediction").cast("bigint").alias("segment")
    return model.transform(assembled_df).select(*features_df.columns, segment)
