"""Orders and revenue at every level of place and time, with subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.text import COLLATION, canonical_spellings
from thali.operators.analyses import REVENUE_TYPE
from thali.operators.star import LOCATION_PARTS, Star

TIME_PARTS = ["year", "quarter", "month"]


def places_with_orders(star: Star, per_place: DataFrame, collation: str = COLLATION) -> DataFrame:
    """``location_id`` and its names, each spelled as its smallest variant among places with orders."""
    places = star.dim_location.join(per_place.select("location_id").distinct(), "location_id", "left_semi")
    for part in LOCATION_PARTS:
        spelled = canonical_spellings(places.select(part).distinct(), part, collation=collation)
        places = places.join(spelled, part).drop(part).withColumnRenamed("canon", part)
    return places


def sales_rollup(star: Star, collation: str = COLLATION) -> DataFrame:
    """Orders and revenue for all 16 pairs of a place level and a time level.

    Places go from all over states and cities to locations, times from all over
    years and quarters to months; columns below a row's level are NULL. The
    fact is read once and summed by location and month before any total is taken.
    """
    dates = star.dim_date.select("date_id", *TIME_PARTS)
    per_month = (star.fact.groupBy("location_id", "date_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price_inr").alias("revenue"))
                 .join(dates, "date_id").groupBy("location_id", *TIME_PARTS).agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue")))
    sales = per_month.join(places_with_orders(star, per_month, collation), "location_id")
    levels = [[F.col(c) for c in LOCATION_PARTS[:place] + TIME_PARTS[:time]] for place in range(4) for time in range(4)]
    return sales.groupingSets(levels, *LOCATION_PARTS, *TIME_PARTS).agg(
        F.sum("n").cast("long").alias("total_orders"), F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"))
