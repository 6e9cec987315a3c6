"""How long restaurant branches keep getting orders after their first month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.operators.star import Star

BRANCH = ["restaurant_id", "location_id"]


def restaurant_retention(star: Star) -> DataFrame:
    """Per month of first orders and number of months since: how many branches still had orders.

    A branch is a restaurant at one location. Every month up to the last one
    with orders appears, also those in which a cohort had none.
    """
    months = star.dim_date.select("date_id", (F.col("year") * 12 + F.col("month") - 1).alias("month_no"))
    active = star.fact.join(months, "date_id").groupBy(*BRANCH, "month_no").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("month_no").over(Window.partitionBy(*BRANCH))
    activity = active.withColumn("cohort", first).groupBy("cohort", "month_no").agg(
        F.count(F.lit(1)).alias("active_branches"), F.sum("n").alias("total_orders"))
    # One row for each pair of months from here on.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cohorts = (activity.withColumn("last", F.max("month_no").over(everything)).where("month_no = cohort")
               .select("cohort", F.col("active_branches").alias("branches"), F.explode(F.sequence("cohort", "last")).alias("month_no")))
    active_branches = F.coalesce("active_branches", F.lit(0)).cast("long")
    return cohorts.join(activity, ["cohort", "month_no"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month_no") - F.col("cohort")).cast("int").alias("months_since"), "branches", active_branches.alias("active_branches"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.round(active_branches.cast("decimal(19,0)") * 100 / F.col("branches"), 2).cast("decimal(5,2)").alias("retention_pct"))
