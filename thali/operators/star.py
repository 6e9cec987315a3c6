"""Star schema: five dimensions, the fact table, the wide join and audits.

Dimensions are built from the distinct values of the clean table, so the
collated grouping they need stays dimension-sized. Each text dimension also
yields a *lookup*: every clean spelling mapped to its dimension id. The fact
build joins the clean rows to these lookups on binary equality, which Spark
broadcasts when a lookup is small and shuffles (with AQE skew splitting) when
it is not: dishes and restaurants grow with the data, so no broadcast is
forced.
"""

from collections import namedtuple
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.dates import month_name, week_sunday
from thali.functions.text import COLLATION, canonical_spellings
from thali.schemas import FACT_RATING_TYPE, STAR_JOIN_COLUMNS, TEXT_WIDTH_LIMITS

Star = namedtuple("Star", "clean dim_date dim_location dim_restaurant dim_category dim_dish fact")

# Text dimensions over one clean column: (dimension table, id column, clean column).
SINGLE_TEXT_DIMS = [
    ("dim_restaurant", "restaurant_id", "restaurant_name"),
    ("dim_category", "category_id", "category"),
    ("dim_dish", "dish_id", "dish_name"),
]
LOCATION_PARTS = ["state", "city", "location"]
LOCATION_KEYS = ["_c_state", "_c_city", "_c_location"]
# The fact load matches on these columns with plain equality, so a NULL in any drops the row.
FACT_KEY_COLUMNS = ["order_date", "state", "city", "restaurant_name", "location", "category", "dish_name"]


def date_members(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL order dates with their calendar attributes (no id yet)."""
    d = F.col("full_date")
    return (clean.where(F.col("order_date").isNotNull())
            .select(F.col("order_date").alias("full_date")).distinct()
            .select("full_date", F.year(d).alias("year"), F.month(d).alias("month"),
                    month_name(d).alias("month_name"), F.quarter(d).alias("quarter"),
                    F.dayofmonth(d).alias("day"), week_sunday(d).alias("week")))


def text_spellings(clean: DataFrame, column: str, collation: str = COLLATION) -> DataFrame:
    """Distinct spellings of one clean column with their canonical spelling (NULL kept)."""
    values = clean.select(F.col(column).alias("value")).distinct()
    return canonical_spellings(values, "value", collation=collation)


def text_members(spellings: DataFrame, column: str) -> DataFrame:
    """One member per canonical spelling; NULL forms its own member (no id yet)."""
    return spellings.select(F.col("canon").alias(column)).distinct()


def text_lookup(spellings: DataFrame, dim: DataFrame, id_col: str, column: str) -> DataFrame:
    """Every non-NULL clean spelling mapped to the id of its dimension member."""
    return (spellings.where(F.col("value").isNotNull())
            .join(dim.select(F.col(column).alias("canon"), id_col), "canon")
            .select(F.col("value").alias(column), id_col))


def location_triples(clean: DataFrame, collation: str = COLLATION) -> DataFrame:
    """Distinct clean (state, city, location) triples with the canonical key of each part."""
    triples = clean.select(*LOCATION_PARTS).distinct()
    keyed = triples
    for part, key in zip(LOCATION_PARTS, LOCATION_KEYS):
        sp = canonical_spellings(triples.select(F.col(part).alias("value")).distinct(), "value",
                                 collation=collation)
        keyed = keyed.join(sp.select(F.col("value").alias(part), F.col("canon").alias(key)), part, "left")
    return keyed


def location_members(triples: DataFrame) -> DataFrame:
    """One member per group of triples equal part by part; parts show their smallest spelling."""
    return triples.groupBy(*LOCATION_KEYS).agg(*[F.min(p).alias(p) for p in LOCATION_PARTS])


def location_lookup(triples: DataFrame, members: DataFrame) -> DataFrame:
    """Every clean triple without NULL parts mapped to its location id."""
    cond = [triples[k].eqNullSafe(members[k]) for k in LOCATION_KEYS]
    full = triples.where(F.col("state").isNotNull() & F.col("city").isNotNull()
                         & F.col("location").isNotNull())
    return full.join(members.select(*LOCATION_KEYS, "location_id"), cond).select(
        *[full[p] for p in LOCATION_PARTS], "location_id")


def fact_orders(clean_with_ids: DataFrame, dim_date: DataFrame, location: DataFrame,
                lookups: dict) -> DataFrame:
    """Swap natural keys for dimension ids and keep the three measures.

    ``clean_with_ids`` carries ``order_id``. Rows with a NULL date or text key
    drop out of the inner joins, as in the source system's load. ``lookups``
    maps each single-text dimension's id column to its lookup. Locations and
    restaurants, which grow most, come last: by then ids stand for the other texts,
    so that less is shuffled if they are too many to broadcast.
    """
    rows = clean_with_ids.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FACT_KEY_COLUMNS]))
    rows = rows.join(dim_date.select(F.col("full_date").alias("order_date"), "date_id"), "order_date")
    for id_col, column in (("category_id", "category"), ("dish_id", "dish_name")):
        rows = rows.join(lookups[id_col], column)
    rows = rows.join(location, LOCATION_PARTS).join(lookups["restaurant_id"], "restaurant_name")
    return rows.select(
        "order_id", "date_id", "price_inr", F.col("rating").cast(FACT_RATING_TYPE).alias("rating"),
        "rating_count", "location_id", "restaurant_id", "category_id", "dish_id")


def star_join(star: Star, *more: str) -> DataFrame:
    """The fact joined to all five dimensions, one wide row per order, each key once; ``more`` fact columns follow."""
    # The largest dimensions first, while the rows to shuffle are still narrow.
    wide = (star.fact
            .join(star.dim_restaurant, "restaurant_id")
            .join(star.dim_location, "location_id")
            .join(star.dim_dish, "dish_id")
            .join(star.dim_category, "category_id")
            .join(star.dim_date, "date_id"))
    return wide.select(*STAR_JOIN_COLUMNS, *more)


def key_violations(star: Star) -> DataFrame:
    """Eleven audit rows: repeated or NULL primary ids, fact keys without a dimension row."""
    spark = star.fact.sparkSession
    checks = []
    primaries = [("dim_date", "date_id", star.dim_date), ("dim_location", "location_id", star.dim_location),
                 ("dim_restaurant", "restaurant_id", star.dim_restaurant),
                 ("dim_category", "category_id", star.dim_category), ("dim_dish", "dish_id", star.dim_dish),
                 ("fact_orders", "order_id", star.fact)]
    for table, col, df in primaries:
        # NULL ids plus rows minus distinct non-NULL ids. Ids lie close together, so 64 of them share a word of bits.
        words = df.groupBy(F.expr(f"shiftright({col}, 6)")).agg(
            F.count(F.lit(1)).alias("n"), F.bit_or(F.expr(f"shiftleft(1L, cast({col} & 63 as int))")).alias("ids"))
        checks.append(words.agg(
            F.coalesce(F.sum(F.col("n") - F.coalesce(F.bit_count("ids"), F.lit(0))), F.lit(0)).alias("violations")
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit("primary").alias("rule"), "violations"))
    for table, col, df in primaries[:-1]:
        # Counted per id first, so that no fact rows are shuffled.
        orphans = (star.fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                   .join(df.select(col), col, "left_anti"))
        checks.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
            F.lit("fact_orders").alias("table_name"), F.lit(col).alias("column_name"),
            F.lit("foreign").alias("rule"), "violations"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "column_name", "rule", F.col("violations").cast("long"))


def width_violations(clean: DataFrame, limits: dict = None) -> DataFrame:
    """Per text column: its width limit and the count of longer values (in code points)."""
    limits = limits or TEXT_WIDTH_LIMITS
    agg = clean.agg(*[F.count_if(F.length(c) > F.lit(n)).alias(c) for c, n in limits.items()])
    stack = ", ".join(f"'{c}', {n}, `{c}`" for c, n in limits.items())
    return agg.selectExpr(f"stack({len(limits)}, {stack}) as (column_name, max_length, violations)").select(
        "column_name", F.col("max_length").cast("int"), F.col("violations").cast("long"))


def fact_drop_audit(clean: DataFrame) -> DataFrame:
    """Clean rows the fact load drops, by the first NULL key column (date first)."""
    reason = F.lit(None).cast("string")
    for c in reversed(FACT_KEY_COLUMNS):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return (clean.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("dropped_rows")))
