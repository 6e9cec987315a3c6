"""Approximate reports: sketches and samples over the star or the staged rows."""

from pyspark.sql import DataFrame, SparkSession

from thali.operators import approx
from thali.plans.warehouse import Warehouse, star_for


def approx_clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate of the rows deduplication will keep, without running it."""
    wh = Warehouse.of(spark, data_dir)
    return approx.approx_distinct_keys(wh.raw, wh.raw_spellings)


def approx_distinct_dishes_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct dishes ordered per city."""
    return approx.approx_distinct_dishes_per_city(star_for(spark, data_dir))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 price per category."""
    return approx.approx_price_quantiles(star_for(spark, data_dir))


def approx_top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants with at least one percent of all orders, approximately counted."""
    return approx.approx_heavy_hitters(star_for(spark, data_dir))


def sampled_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders estimated from a one-percent sample of the fact."""
    return approx.sampled_monthly_orders(star_for(spark, data_dir))


def dish_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of dish names one edit apart, to support cleaning the dish dimension."""
    from thali.operators.spelling_clusters import dish_spelling_clusters as clusters
    return clusters(Warehouse.of(spark, data_dir).clean)


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings for unrated or NULL-rated orders from group means."""
    from thali.operators.demand import rating_imputation as impute
    return impute(star_for(spark, data_dir))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders per city forecast for four weeks after the last order date."""
    from thali.operators.demand import daily_demand_forecast as forecast
    return forecast(star_for(spark, data_dir))
