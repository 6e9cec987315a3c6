"""Profiles of staged order rows: NULLs, blanks and spelling variants.

Both counters are a single aggregation: each task produces one partial row,
so the shuffle is one row per task whatever the data size. Sums (not
``count_if``) keep the source system's rule that a sum over no rows is NULL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.text import COLLATION, canonical_spellings
from thali.schemas import ORDER_COLUMNS, TEXT_COLUMNS

NULL_PROFILE_NAMES = {
    "state": "null_state", "city": "null_city", "order_date": "null_order_date",
    "restaurant_name": "null_restaurant", "location": "null_location", "category": "null_category",
    "dish_name": "null_dish", "price_inr": "null_price", "rating": "null_rating",
    "rating_count": "null_rating_count",
}
BLANK_PROFILE_NAMES = {
    "state": "blank_state", "city": "blank_city", "restaurant_name": "blank_restaurant",
    "location": "blank_location", "category": "blank_category", "dish_name": "blank_dish_name",
}


def null_profile(df: DataFrame, cols=ORDER_COLUMNS, names=None) -> DataFrame:
    """One row: the number of NULLs in each column."""
    names = names or NULL_PROFILE_NAMES
    return df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(names.get(c, f"null_{c}"))
                    for c in cols])


def blank_profile(df: DataFrame, cols=TEXT_COLUMNS, names=None) -> DataFrame:
    """One row: per text column, non-NULL values that are '' after removing outer spaces."""
    names = names or BLANK_PROFILE_NAMES
    return df.agg(*[F.sum(F.when(F.trim(F.col(c)) == "", 1).otherwise(0)).cast("long")
                    .alias(names.get(c, f"blank_{c}")) for c in cols])


def spelling_variants(df: DataFrame, cols=TEXT_COLUMNS, collation: str = COLLATION) -> DataFrame:
    """Names the warehouse treats as one that arrive in two or more raw spellings.

    Per column, non-NULL values group by their trimmed value under the
    collation. Each group with at least two distinct raw values is reported
    with its smallest trimmed spelling, the number of raw spellings and rows.
    """
    # Per (column, raw value) row counts first: the map-side combine keeps the
    # shuffle at one row per distinct value per task.
    pairs = (df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column_index"), F.col(c).alias("raw")) for i, c in enumerate(cols)
    ])).alias("p")).select("p.column_index", "p.raw").where(F.col("raw").isNotNull())
        .groupBy("column_index", "raw").agg(F.count(F.lit(1)).alias("n")))
    trimmed = pairs.withColumn("value", F.trim("raw"))
    canon_map = canonical_spellings(trimmed.select("column_index", "value").distinct(), "value",
                                    by=["column_index"], collation=collation)
    grouped = (trimmed.join(canon_map, ["column_index", "value"])
               .groupBy("column_index", "canon")
               .agg(F.count_distinct("raw").alias("spellings"), F.sum("n").alias("row_count"),
                    F.min("value").alias("name"))
               .where(F.col("spellings") >= 2))
    names = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("column_index") + 1)
    return grouped.select(names.alias("column_name"), "name", F.col("spellings").cast("long"),
                          F.col("row_count").cast("long"))
