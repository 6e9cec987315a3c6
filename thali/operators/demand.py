"""Rating imputation and daily demand forecasts as grouped Spark aggregations.

Both are deliberately simple, explainable estimators built from group means,
so they run as a few hash aggregations and joins at any data size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.text import COLLATION, collated
from thali.operators.star import Star

# Most specific first: the first level with enough rated rows gives the estimate.
IMPUTATION_LEVELS = [
    ("restaurant_dish", ["restaurant_id", "dish_id"]),
    ("dish_price", ["dish_id", "price_band"]),
    ("dish", ["dish_id"]),
    ("restaurant_category", ["restaurant_id", "category_id"]),
    ("category_city_price", ["category_id", "city_key", "price_band"]),
    ("category_city", ["category_id", "city_key"]),
    ("category", ["category_id"]),
]

#: Prices within the same step of rupees are alike.
PRICE_STEP = 100


def _rated_rows(star: Star, collation: str = COLLATION) -> DataFrame:
    cities = star.dim_location.select("location_id", collated("city", collation).alias("city_key"))
    return star.fact.join(cities, "location_id").withColumn("price_band", F.floor(F.col("price_inr") / PRICE_STEP))


def rating_imputation(star: Star, min_support: int = 3, collation: str = COLLATION) -> DataFrame:
    """Predicted rating for each fact row that is unrated (0.0) or has a NULL rating.

    The prediction is the mean rating of rated rows (rating > 0) sharing the
    most specific group with at least ``min_support`` rated rows: restaurant
    and dish, dish and price, dish, restaurant and category, category, city and
    price, category and city, category, then all rows. ``basis`` names the group used.
    """
    rows = _rated_rows(star, collation)
    rated = rows.where(F.col("rating") > 0)
    targets = rows.where(F.col("rating").isNull() | (F.col("rating") == 0))
    out = targets
    preds, bases = [], []
    for name, keys in IMPUTATION_LEVELS:
        means = (rated.groupBy(*keys).agg(F.avg("rating").alias(f"m_{name}"), F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= min_support).drop("n"))
        out = out.join(means, keys, "left")
        preds.append(F.col(f"m_{name}"))
        bases.append(F.when(F.col(f"m_{name}").isNotNull(), F.lit(name)))
    # One number, aggregated by Spark: the fallback for rows no group covers.
    overall = rated.agg(F.avg("rating")).collect()[0][0]
    out = out.withColumn("m_all", F.lit(overall).cast("decimal(8,6)"))
    return out.select(
        "order_id", "restaurant_id", "dish_id",
        F.col("rating").alias("observed_rating"),
        F.round(F.coalesce(*preds, F.col("m_all")), 2).cast("decimal(4,2)").alias("predicted_rating"),
        F.coalesce(*bases, F.lit("all")).alias("basis"))


def daily_city_series(star: Star, collation: str = COLLATION) -> DataFrame:
    """Orders per city name and order date (dates without orders absent)."""
    per = star.fact.groupBy("location_id", "date_id").agg(F.count(F.lit(1)).alias("n"))
    named = (per.join(star.dim_location.select("location_id", "city"), "location_id")
             .join(star.dim_date.select("date_id", "full_date"), "date_id"))
    return (named.groupBy(collated("city", collation).alias("city_key"), "full_date")
            .agg(F.min("city").alias("city"), F.sum("n").alias("orders")))


def daily_demand_forecast(star: Star, horizon_days: int = 28, level_days: int = 56, prior_orders: float = 10.0,
                          collation: str = COLLATION) -> DataFrame:
    """Forecast daily orders per city for ``horizon_days`` after the last order date.

    forecast = level x weekday factor x month factor. The factors come from all
    cities together. The level is the city's orders of its last ``level_days``
    days (missing days count as zero) over the month factors of those days, as
    if ``prior_orders`` more orders had come at the city's long-run pace: cities
    with few orders stay near their long-run mean, busy ones follow recent days.
    """
    series = daily_city_series(star, collation)
    first, last = star.dim_date.agg(F.min("full_date"), F.max("full_date")).collect()[0]
    if last is None:
        return series.select("city", F.col("full_date").alias("forecast_date"),
                             F.lit(0.0).alias("forecast_orders")).limit(0)
    dates = series.groupBy("full_date").agg(F.sum("orders").alias("orders"))
    typical = F.lit(dates.agg(F.avg("orders")).collect()[0][0])
    weekdays = dates.groupBy(F.dayofweek("full_date").alias("dow")).agg((F.avg("orders") / typical).alias("dow_factor"))
    months = dates.groupBy(F.month("full_date").alias("moy")).agg((F.avg("orders") / typical).alias("moy_factor"))

    def calendar(start, end) -> DataFrame:
        """The days from ``start`` to ``end`` with their factors, 1 where no such weekday or month is known."""
        day = F.explode(F.sequence(start, end)).alias("day")
        return (star.dim_date.sparkSession.range(1).select(day)
                .withColumns({"dow": F.dayofweek("day"), "moy": F.month("day")})
                .join(weekdays, "dow", "left").join(months, "moy", "left")
                .select("day", F.coalesce("dow_factor", F.lit(1.0)).alias("dow_factor"),
                        F.coalesce("moy_factor", F.lit(1.0)).alias("moy_factor")))

    # The recent days' own season, which must not count again in the forecast: one number.
    season = F.lit(calendar(F.date_sub(F.lit(last), level_days - 1), F.lit(last)).agg(F.sum("moy_factor")).collect()[0][0])
    recent = F.sum(F.when(F.col("full_date") > F.date_sub(F.lit(last), level_days), F.col("orders")).otherwise(0))
    pace = F.sum("orders") / F.lit((last - first).days + 1)
    cities = series.groupBy("city_key").agg(
        F.min("city").alias("city"), ((recent + prior_orders) / (season + prior_orders / pace)).alias("level"))
    ahead = calendar(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon_days)).collect()
    days = F.array(*[F.struct(F.lit(d.day).alias("day"), F.lit(d.dow_factor * d.moy_factor).alias("factor")) for d in ahead])
    return (cities.select("city", "level", F.explode(days).alias("ahead"))
            .select("city", F.col("ahead.day").alias("forecast_date"),
                    F.round(F.col("level") * F.col("ahead.factor"), 2).alias("forecast_orders"))
            .orderBy("city", "forecast_date"))
