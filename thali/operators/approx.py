"""Approximate answers from one cheap pass over a large fact table.

All of these use mergeable summaries, so each task condenses its rows before
anything crosses the network: HyperLogLog sketches for distinct counts,
Greenwald-Khanna summaries (``percentile_approx``) for quantiles, and
Misra-Gries counters for frequent items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.text import COLLATION, collated
from thali.operators.cleaning import KEY_COLUMNS, with_duplicate_key
from thali.operators.star import Star


def approx_distinct_keys(raw: DataFrame, spellings: DataFrame = None, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct duplicate keys (the clean row count), without deduplicating."""
    keyed = with_duplicate_key(raw, spellings)
    return keyed.agg(F.approx_count_distinct(F.xxhash64(*KEY_COLUMNS), rsd).cast("long").alias("est_clean_rows"))


def approx_distinct_dishes_per_city(star: Star, lg_k: int = 14, collation: str = COLLATION) -> DataFrame:
    """Estimated distinct dishes per city name: one HLL sketch per location, unioned per city."""
    per_loc = star.fact.groupBy("location_id").agg(F.hll_sketch_agg("dish_id", lg_k).alias("sk"))
    cities = per_loc.join(star.dim_location.select("location_id", "city"), "location_id")
    return (cities.groupBy(collated("city", collation).alias("__k"))
            .agg(F.min("city").alias("city"), F.hll_union_agg("sk").alias("sk"))
            .select("city", F.hll_sketch_estimate("sk").cast("long").alias("est_dishes")))


def approx_price_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category."""
    q = F.percentile_approx("price_inr", [0.5, 0.9, 0.99], accuracy)
    per_cat = star.fact.groupBy("category_id").agg(q.alias("q"))
    return per_cat.join(star.dim_category, "category_id").select(
        "category", *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_hitters(star: Star, share: float = 0.01, tracked: int = 8192) -> DataFrame:
    """Restaurants with at least about ``share`` of all orders, with approximate counts, from one pass.

    The sketch tracks ``tracked`` restaurants in bounded memory. Its counts are
    off by less than five orders in ``tracked``, which the cutoff allows for.
    """
    found = star.fact.agg(F.count(F.lit(1)).alias("n"),
                          F.expr(f"approx_top_k(restaurant_id, {round(2 / share)}, {tracked})").alias("top"))
    return (found.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("n") * (share - 5 / tracked))
            .select(F.col("t.item").alias("restaurant_id"), F.col("t.count").alias("est_orders"))
            .join(star.dim_restaurant, "restaurant_id").select("restaurant_name", F.col("est_orders").cast("long")))


def sampled_monthly_orders(star: Star, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Monthly order estimate from a Bernoulli sample of fact rows (each row kept with ``fraction``)."""
    sample = star.fact.select("date_id").sample(withReplacement=False, fraction=fraction, seed=seed)
    per_date = sample.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"))
    scale = round(1 / fraction)
    return (per_date.join(star.dim_date, "date_id").groupBy("year", "month")
            .agg((F.sum("n") * F.lit(scale)).cast("long").alias("est_orders")).orderBy("year", "month"))
