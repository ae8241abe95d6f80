"""Jobs that fit a model to a market and return its estimates or holdout predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staymart.models import (
    badge_effect,
    delisting,
    forecasts,
    price_index,
    pricing,
    segments,
)
from staymart.models.seasons import seasonal_adjustment
from staymart.sources.market import Market
from staymart.sources.scratch import materialise
from staymart.sources.store import Warehouse
from staymart.warehouse.current import CurrentRows, load_current_rows


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on earlier months, save it, and score the latest month's listings."""
    current = load_current_rows(spark, data_dir)
    df = current.select("price", *pricing.PREDICTORS)
    latest_month = current.latest_month()
    model = pricing.fit_prices(df.filter(col("month") < latest_month))
    model.write().overwrite().save(Warehouse.of(spark).model_path("price_model"))
    return pricing.suggest_prices(df.filter(col("month") == latest_month), model)


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a delisting model, save it, and score the last month with a known outcome."""
    listing_months_df = materialise(
        delisting.listing_months(load_current_rows(spark, data_dir))
    )
    test_month = listing_months_df.agg(F.max("month") - 1).scalar()
    model = delisting.fit_risk(listing_months_df.filter(col("month") < test_month))
    model.write().overwrite().save(Warehouse.of(spark).model_path("delisting_risk"))
    scored_df = delisting.score_risk(
        listing_months_df.filter(col("month") == test_month), model
    )
    return scored_df.select("listing_id", "delisted", "risk")


def booked_nights_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active listing's nights one month ahead, holding out the latest month."""
    return forecasts.booked_nights(load_current_rows(spark, data_dir))


def neighbourhood_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue per neighbourhood with 80% and 95% prediction intervals."""
    return forecasts.forecast_neighbourhood_revenue(load_current_rows(spark, data_dir))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into eight segments that compete for similar guests."""
    return segments.segment_listings(load_current_rows(spark, data_dir))


def capacity_price_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal effect of guest capacity on price per neighbourhood and room type."""
    return pricing.fit_capacity_slopes(load_current_rows(spark, data_dir))


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbourhood's price index, controlling for changes in the listing mix."""
    return price_index.price_index(load_current_rows(spark, data_dir))


def superhost_badge_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of the superhost badge on a host's nights and revenue."""
    return badge_effect.estimate_badge_effect(load_current_rows(spark, data_dir))


def seasonally_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each neighbourhood's revenue for the archived years."""
    return seasonal_adjustment(CurrentRows(Market(spark, data_dir).earlier_years))
