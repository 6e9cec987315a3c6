"""Means are rounded once, from the exact quotient."""

from pyspark.sql import functions as F

from thali.functions.display import exact_mean, inr_plain
from thali.operators.kpis import average_price


def test_mean_just_below_half_a_paisa_rounds_down(spark):
    prices = spark.range(250_000).select(F.when(F.col("id") < 124_995, 0.01).otherwise(0).cast("decimal(10,2)").alias("price_inr"))
    assert average_price(prices).first()[0] == "0.00 INR"
    assert prices.agg(inr_plain(exact_mean("price_inr"))).first()[0] == "0.00 INR"


def test_floor_of_a_mean_just_below_four(spark):
    ratings = spark.range(250_000).select(F.when(F.col("id") == 0, 3.9).otherwise(4).cast("decimal(3,1)").alias("rating"))
    assert ratings.agg(F.floor(exact_mean("rating"))).first()[0] == 3
    assert ratings.where("false").agg(exact_mean("rating")).first()[0] is None
