"""Reports and state over delivered order batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.dates import month_index, utc_date
from thali.functions.text import COLLATION, attach_canon, column_spellings

LISTING_PARTS = ["state", "city", "location", "restaurant_name", "dish_name"]
LISTING_KEYS = [f"_l_{p}" for p in LISTING_PARTS]


def delivery_lag_profile(deliveries: DataFrame) -> DataFrame:
    """Rows per whole days between order date and the UTC delivery date."""
    lag = F.datediff(utc_date("delivered_at"), F.col("order_date"))
    return (deliveries.where(F.col("order_date").isNotNull())
            .groupBy(lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("lag_days"))


def late_row_restatements(deliveries: DataFrame) -> DataFrame:
    """Per batch, the earlier calendar months it adds rows to, with the row counts."""
    late = month_index("order_date") < month_index(utc_date("delivered_at"))
    return (deliveries.where(F.col("order_date").isNotNull() & late)
            .groupBy("batch_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("late_rows"))
            .orderBy("batch_id", "year", "month"))


def listing_candidates(deliveries: DataFrame) -> DataFrame:
    """Delivered rows that can state a listing's rating, with trimmed listing parts."""
    rows = deliveries.where(F.col("rating").isNotNull())
    for p in LISTING_PARTS:
        rows = rows.where(F.col(p).isNotNull())
    return rows.select(*[F.trim(p).alias(p) for p in LISTING_PARTS], "rating", "rating_count",
                       F.col("delivered_at").alias("as_of"), "batch_id")


def latest_listings(candidates: DataFrame, spellings: DataFrame = None, collation: str = COLLATION) -> DataFrame:
    """One row per listing with the figures of its latest row.

    Latest means greatest ``as_of``, then ``batch_id``, then ``rating_count``
    (NULL lowest), then ``rating``. Each part shows its smallest spelling.
    Both choices are associative, so stored listings can be merged with new
    candidate rows and give the same result as a full recomputation.
    ``spellings`` are those of the listing parts, by default derived in one extra scan.
    """
    if spellings is None:
        spellings = column_spellings(candidates, LISTING_PARTS, collation=collation)
    keyed = attach_canon(candidates, spellings, LISTING_PARTS, LISTING_KEYS)
    latest = F.max(F.struct("as_of", "batch_id", "rating_count", "rating"))
    return (keyed.groupBy(*LISTING_KEYS).agg(latest.alias("latest"), *[F.min(p).alias(p) for p in LISTING_PARTS])
            .select(*LISTING_PARTS, "latest.rating", "latest.rating_count", "latest.as_of", "latest.batch_id"))
