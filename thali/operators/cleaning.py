"""Profiling-independent cleaning: duplicate keys, deduplication, trimming.

The duplicate key of an order row is its ten columns normalised: the six
text columns and the date (as ``YYYY-MM-DD``) with NULL read as ``''`` and
outer U+0020 spaces removed; price, rating and rating count with NULL read
as 0. Text parts compare ignoring case and accents. To keep the fact-sized
shuffle on binary keys, each text part is replaced by its canonical spelling
(see :mod:`thali.functions.text`) before grouping.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.text import COLLATION, attach_canon, column_spellings
from thali.schemas import ORDER_COLUMNS, TEXT_COLUMNS

KEY_TEXT = ["_k_state", "_k_city", "_k_restaurant", "_k_location", "_k_category", "_k_dish"]
KEY_COLUMNS = KEY_TEXT[:2] + ["_k_date"] + KEY_TEXT[2:] + ["_k_price", "_k_rating", "_k_rating_count"]
# Where a key hash has its bit: one of 2^20 words of 64 bits, so that the map stays small whatever the number of rows.
HASH_WORD = "shiftrightunsigned(key_hash, 44)"
HASH_BIT = "cast(key_hash & 63 as int)"

# Display names of the normalised parts, in schema order.
CLEAN_PART_NAMES = [
    "state_clean", "city_clean", "order_date_clean", "restaurant_clean", "location_clean",
    "category_clean", "dish_clean", "price_clean", "rating_clean", "rating_count_clean",
]


def normalised_text(col: str):
    """A text column with NULL read as '' and outer spaces removed."""
    return F.trim(F.coalesce(F.col(col), F.lit("")))


def normalised_parts(df: DataFrame) -> dict:
    """The ten normalised parts, keyed by their display names (text not yet canonical)."""
    return {
        "state_clean": normalised_text("state"),
        "city_clean": normalised_text("city"),
        "order_date_clean": F.trim(F.coalesce(F.col("order_date").cast("string"), F.lit(""))),
        "restaurant_clean": normalised_text("restaurant_name"),
        "location_clean": normalised_text("location"),
        "category_clean": normalised_text("category"),
        "dish_clean": normalised_text("dish_name"),
        "price_clean": F.coalesce(F.col("price_inr"), F.lit(0).cast("decimal(10,2)")),
        "rating_clean": F.coalesce(F.col("rating"), F.lit(0).cast("decimal(3,1)")),
        "rating_count_clean": F.coalesce(F.col("rating_count"), F.lit(0)),
    }


def with_duplicate_key(df: DataFrame, spellings: DataFrame = None, collation: str = COLLATION) -> DataFrame:
    """Add the binary duplicate key columns ``KEY_COLUMNS`` to ``df``.

    ``spellings`` are canonical spellings of the normalised text columns; by
    default they are derived from ``df`` itself in one extra scan.
    """
    if spellings is None:
        spellings = column_spellings(df, TEXT_COLUMNS, normalise=normalised_text, collation=collation)
    keyed = attach_canon(df, spellings, TEXT_COLUMNS, KEY_TEXT, normalise=normalised_text)
    parts = normalised_parts(df)
    return keyed.withColumns({
        "_k_date": parts["order_date_clean"],
        "_k_price": parts["price_clean"],
        "_k_rating": parts["rating_clean"],
        "_k_rating_count": parts["rating_count_clean"],
    })


def key_digest():
    """The duplicate key as 16 bytes of its SHA-256 hash, to sort and shuffle rows without a second copy of their texts."""
    parts = [F.concat(F.length(k).cast("string"), F.lit(":"), F.col(k)) for k in KEY_TEXT]
    parts += [F.concat(F.lit("/"), F.col(k).cast("string")) for k in KEY_COLUMNS if k not in KEY_TEXT]
    return F.substring(F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256)), 1, 16)


def survivor_order():
    """Fewest NULLs first, then the ten columns ascending, text by code point, NULLs last."""
    nulls = sum(F.col(c).isNull().cast("int") for c in ORDER_COLUMNS)
    return [nulls.asc()] + [F.col(c).asc_nulls_last() for c in ORDER_COLUMNS]


def deduplicate_keyed(keyed: DataFrame, extra_order=()) -> DataFrame:
    """Keep the survivor of each duplicate key of an already keyed frame.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key even for a key
    that holds a large share of all rows.
    """
    w = Window.partitionBy("__key").orderBy(*extra_order, *survivor_order())
    return (keyed.withColumn("__key", key_digest()).withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn", "__key"))


def deduplicate(df: DataFrame, spellings: DataFrame = None, collation: str = COLLATION) -> DataFrame:
    """One row per duplicate key, the survivor, with its raw values unchanged."""
    keyed = with_duplicate_key(df, spellings, collation)
    return deduplicate_keyed(keyed).select(*ORDER_COLUMNS)


def with_key_hash(df: DataFrame, spellings: DataFrame, collation: str = COLLATION) -> DataFrame:
    """The order columns of ``df`` and ``key_hash``, 64 bits that rows with one duplicate key share."""
    return with_duplicate_key(df, spellings, collation).select(*ORDER_COLUMNS, F.xxhash64(*KEY_COLUMNS).alias("key_hash"))


def repeated_keys(hashed: DataFrame) -> DataFrame:
    """A bitmap, in words, of the key hashes that two or more rows hold; a few other hashes may share their bits."""
    # Dealt out before they are counted: most keys are held once, so counting first would only fill memory.
    again = (hashed.select("key_hash").repartition("key_hash").groupBy("key_hash")
             .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return (again.groupBy(F.expr(HASH_WORD).alias("__word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, {HASH_BIT})")).alias("__bits")))


def deduplicate_hashed(hashed: DataFrame, repeated: DataFrame, spellings: DataFrame,
                       collation: str = COLLATION) -> DataFrame:
    """As :func:`deduplicate`, for stored rows with their hashes and the stored bitmap of those that repeat.

    A row whose key occurs once stays where it is; only the others are sorted and shuffled.
    """
    marked = hashed.withColumn("__word", F.expr(HASH_WORD)).join(F.broadcast(repeated), "__word", "left")
    again = F.coalesce(F.expr(f"getbit(__bits, {HASH_BIT})") == 1, F.lit(False))
    return (marked.where(~again).select(*ORDER_COLUMNS)
            .unionByName(deduplicate(marked.where(again).select(*ORDER_COLUMNS), spellings, collation)))


def trim_text(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Strip outer U+0020 spaces from the text columns; blanks become '', NULL stays NULL."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def blank_to_null(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Turn values that are '' after trimming into NULL; other values are trimmed."""
    return df.withColumns({c: F.nullif(F.trim(F.col(c)), F.lit("")) for c in cols})


def duplicate_groups(df: DataFrame, spellings: DataFrame = None, collation: str = COLLATION) -> DataFrame:
    """Each duplicate key held by two or more rows, with its row count.

    Text parts show the code-point-smallest normalised spelling within the group.
    """
    keyed = with_duplicate_key(df, spellings, collation)
    parts = normalised_parts(df)
    text_parts = ["state_clean", "city_clean", "restaurant_clean", "location_clean",
                  "category_clean", "dish_clean"]
    same = [k for k in KEY_COLUMNS if k not in KEY_TEXT]
    grouped = (keyed.withColumns({p: parts[p] for p in text_parts})
               .groupBy(key_digest())
               .agg(F.count(F.lit(1)).alias("duplicate_count"), *[F.min(p).alias(p) for p in text_parts],
                    *[F.min(k).alias(k) for k in same])
               .where(F.col("duplicate_count") > 1))
    return grouped.select(
        "state_clean", "city_clean", F.col("_k_date").alias("order_date_clean"),
        "restaurant_clean", "location_clean", "category_clean", "dish_clean",
        F.col("_k_price").alias("price_clean"), F.col("_k_rating").alias("rating_clean"),
        F.col("_k_rating_count").alias("rating_count_clean"), "duplicate_count")


def distinct_key_count(df: DataFrame, spellings: DataFrame = None, collation: str = COLLATION) -> DataFrame:
    """One row: the number of distinct duplicate keys of ``df``."""
    keyed = with_duplicate_key(df, spellings, collation)
    return keyed.select(key_digest()).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))


def rows_removed(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows of ``before`` minus rows of ``after``."""
    signed = before.select(F.lit(1).alias("w")).unionByName(after.select(F.lit(-1).alias("w")))
    return signed.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("rows_removed"))
