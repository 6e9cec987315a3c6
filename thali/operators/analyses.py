"""Business reports over the star schema.

Each report first aggregates the fact table by integer dimension ids (a hash
aggregation that combines map-side, so a hot restaurant or city costs one
partial row per task), and only then joins the dimension-sized result to its
dimension. Reports that merge dimension members by a name alone (cities
across states, states across locations) group those small results under the
collation. Sort ties break on the group name in code-point order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.dates import day_name
from thali.functions.display import exact_mean, percent
from thali.functions.text import COLLATION, collated
from thali.operators.star import Star

REVENUE_TYPE = "decimal(20,2)"


def _count():
    return F.count(F.lit(1))


def _by_date(star: Star) -> DataFrame:
    """Orders and revenue per date id, joined to the date dimension."""
    per_date = star.fact.groupBy("date_id").agg(_count().alias("n"), F.sum("price_inr").alias("rev"))
    return per_date.join(star.dim_date, "date_id")


def monthly_trend(star: Star) -> DataFrame:
    """Orders and revenue per calendar month, in calendar order."""
    return (_by_date(star).groupBy("year", "month", "month_name")
            .agg(F.sum("n").cast("long").alias("total_orders"),
                 F.sum("rev").cast(REVENUE_TYPE).alias("total_revenue"))
            .orderBy("year", "month"))


def quarterly_orders(star: Star) -> DataFrame:
    """Orders per quarter, by count ascending (not by time), ties by year and quarter."""
    return (_by_date(star).groupBy("year", "quarter").agg(F.sum("n").cast("long").alias("total_orders"))
            .orderBy("total_orders", "year", "quarter"))


def yearly_orders(star: Star) -> DataFrame:
    """Orders per calendar year."""
    return _by_date(star).groupBy("year").agg(F.sum("n").cast("long").alias("total_orders"))


def yearly_growth(star: Star) -> DataFrame:
    """Orders per year and the percentage change from the previous calendar year."""
    years = yearly_orders(star)
    prev = years.select((F.col("year") + 1).alias("year"), F.col("total_orders").alias("previous"))
    growth = F.round(
        F.try_divide((F.col("total_orders") - F.col("previous")).cast("decimal(22,2)") * F.lit(100),
                     F.col("previous").cast("decimal(22,2)")), 2).cast("decimal(10,2)")
    return (years.join(prev, "year", "left")
            .select("year", "total_orders", growth.alias("growth_pct")).orderBy("year"))


def day_of_week_orders(star: Star) -> DataFrame:
    """Orders per weekday name, Sunday first."""
    d = F.col("full_date")
    return (_by_date(star).groupBy(day_name(d).alias("day_name"), F.dayofweek(d).alias("dow"))
            .agg(F.sum("n").cast("long").alias("total_orders"))
            .orderBy("dow").select("day_name", "total_orders"))


def daily_orders(star: Star) -> DataFrame:
    """Orders and revenue per order date, dates without orders absent."""
    return (_by_date(star).select(F.col("full_date").alias("order_date"),
                                  F.col("n").cast("long").alias("total_orders"),
                                  F.col("rev").cast(REVENUE_TYPE).alias("total_revenue"))
            .orderBy("order_date"))


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Orders, active days and orders per active day for weekends and weekdays."""
    day_type = F.when(F.dayofweek("full_date").isin(1, 7), "weekend").otherwise("weekday")
    agg = (_by_date(star).groupBy(day_type.alias("day_type"))
           .agg(F.sum("n").cast("long").alias("total_orders"), F.count_distinct("full_date").alias("days")))
    return agg.select("day_type", "total_orders", "days",
                      F.round(F.col("total_orders").cast("decimal(22,2)") / F.col("days"), 2)
                      .cast("decimal(20,2)").alias("orders_per_day"))


def _by_location(star: Star) -> DataFrame:
    per_loc = star.fact.groupBy("location_id").agg(_count().alias("n"), F.sum("price_inr").alias("rev"))
    return per_loc.join(star.dim_location, "location_id")


def _merge_by_name(df: DataFrame, name: str, collation: str = COLLATION) -> DataFrame:
    """Merge dimension-sized rows whose ``name`` is equal under the collation."""
    return df.groupBy(collated(name, collation).alias("__k")).agg(
        F.min(name).alias(name), F.sum("n").alias("n"), F.sum("rev").alias("rev")).drop("__k")


def city_orders(star: Star, collation: str = COLLATION) -> DataFrame:
    """Orders per city name across states (no limit)."""
    return _merge_by_name(_by_location(star), "city", collation).select(
        "city", F.col("n").cast("long").alias("total_orders"))


def top_cities(star: Star, n: int = 10, collation: str = COLLATION) -> DataFrame:
    """The ``n`` cities with most orders; same-named cities of different states merge."""
    return city_orders(star, collation).orderBy(F.desc("total_orders"), "city").limit(n)


def state_revenue(star: Star, collation: str = COLLATION) -> DataFrame:
    """Revenue per state, largest first, NULL revenue last."""
    return (_merge_by_name(_by_location(star), "state", collation)
            .select("state", F.col("rev").cast(REVENUE_TYPE).alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), "state"))


def _running_share(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Share of the total and running share, ordered by measure descending then key.

    ``df`` is a small, already aggregated report; the window runs over it only.
    """
    total = F.sum(measure).over(Window.partitionBy())
    running = F.sum(measure).over(Window.orderBy(F.desc_nulls_last(measure), F.col(key))
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("__total", total).withColumn("__running", running)
            .withColumn("share_pct", percent(measure, "__total"))
            .withColumn("cumulative_pct", F.when(F.col(measure).isNotNull(), percent("__running", "__total")))
            .drop("__total", "__running"))


def state_revenue_share(star: Star, collation: str = COLLATION) -> DataFrame:
    """Each state's share of revenue and the running share from the largest state down."""
    return _running_share(state_revenue(star, collation), "state", "total_revenue").orderBy(
        F.desc_nulls_last("total_revenue"), "state")


def city_order_share(star: Star, collation: str = COLLATION) -> DataFrame:
    """Each city's share of orders and the running share from the busiest city down."""
    return _running_share(city_orders(star, collation), "city", "total_orders").orderBy(
        F.desc("total_orders"), "city")


def _by_member(star: Star, id_col: str, dim: DataFrame, name: str, alias: str) -> DataFrame:
    counts = star.fact.groupBy(id_col).agg(_count().alias(alias))
    return counts.join(dim, id_col).select(name, F.col(alias).cast("long").alias(alias))


def top_restaurants(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` restaurant names with most orders; branches of a chain count together."""
    return (_by_member(star, "restaurant_id", star.dim_restaurant, "restaurant_name", "total_order")
            .orderBy(F.desc("total_order"), "restaurant_name").limit(n))


def category_orders(star: Star) -> DataFrame:
    """Orders per category, most ordered first."""
    return (_by_member(star, "category_id", star.dim_category, "category", "total_order")
            .orderBy(F.desc("total_order"), "category"))


def dish_orders(star: Star) -> DataFrame:
    """Orders per dish name across restaurants, most ordered first."""
    return (_by_member(star, "dish_id", star.dim_dish, "dish_name", "order_count")
            .orderBy(F.desc("order_count"), "dish_name"))


def cuisine_performance(star: Star) -> DataFrame:
    """Orders and mean rating per category; unrated rows count as orders only."""
    agg = star.fact.groupBy("category_id").agg(_count().alias("total_orders"),
                                               exact_mean("rating").alias("avg_rating"))
    return (agg.join(star.dim_category, "category_id")
            .select("category", F.col("total_orders").cast("long"),
                    F.round("avg_rating", 2).cast("decimal(5,2)").alias("avg_rating"))
            .orderBy(F.desc("total_orders"), "category"))


BANDS = ["Under 100", "100 - 199", "200 - 299", "300 - 499", "500+"]


def price_band(price, contiguous: bool = False):
    """The price band label. By default the source system's integer bounds are
    kept, so 199.01-199.99, 299.01-299.99, 499.01-499.99 and NULL fall in
    ``500+``. ``contiguous`` uses half-open bands and NULL for a NULL price."""
    p = F.col(price) if isinstance(price, str) else price
    if contiguous:
        return (F.when(p.isNull(), F.lit(None).cast("string"))
                .when(p < 100, BANDS[0]).when(p < 200, BANDS[1]).when(p < 300, BANDS[2])
                .when(p < 500, BANDS[3]).otherwise(BANDS[4]))
    return (F.when(p < 100, BANDS[0]).when(p.between(100, 199), BANDS[1])
            .when(p.between(200, 299), BANDS[2]).when(p.between(300, 499), BANDS[3])
            .otherwise(BANDS[4]))


def price_range_distribution(star: Star, contiguous: bool = False) -> DataFrame:
    """Orders per price band, most orders first."""
    return (star.fact.groupBy(price_band("price_inr", contiguous).alias("price_range"))
            .agg(_count().alias("total_orders"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_last("price_range")))


def price_range_share(star: Star) -> DataFrame:
    """Share of orders per reference price band and the running share."""
    return _running_share(price_range_distribution(star), "price_range", "total_orders").orderBy(
        F.desc("total_orders"), "price_range")


def rating_distribution(star: Star) -> DataFrame:
    """Orders per exact rating value, highest first, NULL last."""
    return (star.fact.groupBy("rating").agg(_count().alias("total_orders"))
            .orderBy(F.desc_nulls_last("rating")))


def rating_vs_demand(star: Star) -> DataFrame:
    """Dishes grouped by whole-star mean rating with their mean orders per dish."""
    per_dish = (star.fact.groupBy("dish_id")
                .agg(_count().alias("orders"), exact_mean("rating").alias("mean_rating"))
                .where(F.col("mean_rating").isNotNull()))
    return (per_dish.groupBy(F.floor("mean_rating").cast("int").alias("rating_band"))
            .agg(F.count(F.lit(1)).alias("dishes"),
                 F.round(exact_mean("orders"), 2).cast("decimal(20,2)")
                 .alias("avg_orders_per_dish"))
            .orderBy("rating_band"))


def city_monthly_trend(star: Star, collation: str = COLLATION) -> DataFrame:
    """Orders and revenue per city name and calendar month."""
    per = (star.fact.groupBy("location_id", "date_id")
           .agg(_count().alias("n"), F.sum("price_inr").alias("rev"))
           .join(star.dim_location.select("location_id", "city"), "location_id")
           .join(star.dim_date.select("date_id", "year", "month"), "date_id"))
    merged = per.groupBy(collated("city", collation).alias("__k"), "year", "month").agg(
        F.min("city").alias("city_in_month"), F.sum("n").alias("n"), F.sum("rev").alias("rev"))
    # The shown spelling is the city's smallest over all its months, not per month.
    name = F.min("city_in_month").over(Window.partitionBy("__k"))
    return (merged.withColumn("city", name)
            .select("city", "year", "month", F.col("n").cast("long").alias("total_orders"),
                    F.col("rev").cast(REVENUE_TYPE).alias("total_revenue"))
            .orderBy("city", "year", "month"))


def top_dishes_per_category(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` most ordered dishes within each category."""
    counts = star.fact.groupBy("category_id", "dish_id").agg(_count().alias("total_orders"))
    named = (counts.join(star.dim_category, "category_id").join(star.dim_dish, "dish_id"))
    w = Window.partitionBy("category_id").orderBy(F.desc("total_orders"), F.col("dish_name"))
    return (named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("category", F.col("rank").cast("int"), "dish_name",
                    F.col("total_orders").cast("long"))
            .orderBy("category", "rank"))


def restaurant_scorecard(star: Star, collation: str = COLLATION) -> DataFrame:
    """Per restaurant name: orders, revenue, mean price, mean rating and distinct cities."""
    per = (star.fact.groupBy("restaurant_id", "location_id")
           .agg(_count().alias("n"), F.sum("price_inr").alias("rev"),
                F.count("price_inr").alias("n_price"), F.sum("rating").alias("sum_rating"),
                F.count("rating").alias("n_rating")))
    cities = star.dim_location.select("location_id", collated("city", collation).alias("city_key"))
    with_city = per.join(cities, "location_id")
    agg = with_city.groupBy("restaurant_id").agg(
        F.sum("n").alias("total_orders"), F.sum("rev").alias("rev"), F.sum("n_price").alias("n_price"),
        F.sum("sum_rating").alias("sum_rating"), F.sum("n_rating").alias("n_rating"),
        F.count_distinct("city_key").alias("cities"))
    avg_price = F.round(exact_mean("rev", "n_price"), 2)
    avg_rating = F.round(exact_mean("sum_rating", "n_rating"), 2)
    return (agg.join(star.dim_restaurant, "restaurant_id")
            .select("restaurant_name", F.col("total_orders").cast("long"),
                    F.col("rev").cast(REVENUE_TYPE).alias("total_revenue"),
                    avg_price.cast("decimal(11,2)").alias("avg_price"),
                    avg_rating.cast("decimal(5,2)").alias("avg_rating"),
                    F.col("cities").cast("long"))
            .orderBy(F.desc("total_orders"), "restaurant_name"))


def shared_city_names(star: Star, collation: str = COLLATION) -> DataFrame:
    """City names that occur with two or more distinct non-blank states."""
    per_loc = star.fact.groupBy("location_id").agg(_count().alias("n"))
    rows = per_loc.join(star.dim_location, "location_id")
    by_city = rows.groupBy(collated("city", collation).alias("__k")).agg(
        F.min("city").alias("city"),
        F.count_distinct(F.when(F.trim("state") != "", collated("state", collation))).alias("states"),
        F.sum("n").cast("long").alias("total_orders"))
    return by_city.where(F.col("states") >= 2).select("city", "states", "total_orders").orderBy("city")

