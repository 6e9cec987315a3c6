"""Correct misspelled dish names by the far more frequent names one edit away."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.operators.spelling_clusters import best_neighbours, fold_name
from thali.operators.star import Star

#: A name is a misspelling if a name one edit away has this many times its orders.
MORE_ORDERS = 10


def orders_per_dish(star: Star) -> DataFrame:
    """Fact rows per normalised dish name."""
    per_dish = star.fact.groupBy("dish_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_dish.join(star.dim_dish, "dish_id").groupBy(fold_name("dish_name").alias("dish_key"))
            .agg(F.sum("n").cast("long").alias("total_orders")))


def follow(replaced: DataFrame) -> DataFrame:
    """``(name, other)`` with every chain of replacements followed to its end.

    Each round doubles the steps a name has taken. Orders grow along a chain by
    a constant factor, so the rounds grow with the logarithm of the logarithm
    of the number of orders.
    """
    while True:
        next_step = replaced.select(F.col("name").alias("other"), F.col("other").alias("further"))
        longer = replaced.join(next_step, "other", "left").select(
            "name", F.coalesce("further", "other").alias("other"), F.col("further").isNotNull().alias("moved")).checkpoint()
        replaced = longer.select("name", "other")
        if longer.where("moved").isEmpty():
            return replaced


def dish_name_correction(star: Star) -> DataFrame:
    """Each normalised dish name with orders, the name it should be, and its orders before correction."""
    dishes = orders_per_dish(star).checkpoint()
    misspelled = best_neighbours(dishes, "dish_key", "total_orders").where(F.col("other_weight") >= MORE_ORDERS * F.col("weight"))
    final = follow(misspelled.select("name", "other").checkpoint())
    return dishes.join(final.withColumnRenamed("name", "dish_key"), "dish_key", "left").select(
        "dish_key", F.coalesce("other", "dish_key").alias("corrected_key"), "total_orders")


def corrected_orders(star: Star, corrections: DataFrame) -> DataFrame:
    """The clean orders, misspelled dish names replaced by the dimension's spelling of the right one."""
    spelled = star.dim_dish.where("dish_name IS NOT NULL").groupBy(fold_name("dish_name").alias("corrected_key")).agg(
        F.min("dish_name").alias("right_name"))
    wrong = corrections.where("corrected_key <> dish_key").join(spelled, "corrected_key").select("dish_key", "right_name")
    names = star.clean.select("dish_name").where("dish_name IS NOT NULL").distinct().withColumn("dish_key", fold_name("dish_name"))
    return (star.clean.join(names.join(wrong, "dish_key").select("dish_name", "right_name"), "dish_name", "left")
            .withColumn("dish_name", F.coalesce("right_name", "dish_name")).select(star.clean.columns))
