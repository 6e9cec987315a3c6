"""Headline KPIs over the fact table: one row each, or all four in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.display import exact_mean, inr_millions, inr_plain


def _total_orders():
    return F.count(F.lit(1)).alias("total_orders")


def _total_revenue():
    return inr_millions(F.sum("price_inr")).alias("total_revenue")


def _average_price():
    return inr_plain(exact_mean("price_inr")).alias("average_price")


def _average_rating():
    return F.round(exact_mean("rating"), 2).cast("decimal(5,2)").alias("average_rating")


def total_orders(fact: DataFrame) -> DataFrame:
    """Number of fact rows; 0 for an empty fact."""
    return fact.agg(_total_orders())


def total_revenue(fact: DataFrame) -> DataFrame:
    """Price sum in millions as display text, e.g. ``1,234.57 INR Million``; NULL without prices."""
    return fact.agg(_total_revenue())


def average_price(fact: DataFrame) -> DataFrame:
    """Mean non-NULL price as display text, e.g. ``250.00 INR``; NULL without prices."""
    return fact.agg(_average_price())


def average_rating(fact: DataFrame) -> DataFrame:
    """Mean non-NULL rating, not weighted by rating count, rounded to two places."""
    return fact.agg(_average_rating())


def kpi_summary(fact: DataFrame) -> DataFrame:
    """All four KPIs from one aggregation over the fact table."""
    return fact.agg(_total_orders(), _total_revenue(), _average_price(), _average_rating())
