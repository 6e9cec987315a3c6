"""Jobs over the staged order rows: scans, profiles, duplicates and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.jobs.oracle_sql import CLEAN_ROWS_CTE
from thali.operators import cleaning, profiling
from thali.plans.warehouse import Warehouse, clean_for
from thali.sources.orders import read_order_rows


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row and column, unchanged."""
    return read_order_rows(spark, data_dir)


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each of the ten staged columns."""
    return profiling.null_profile(read_order_rows(spark, data_dir))


def raw_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of empty or space-only values of each staged text column."""
    return profiling.blank_profile(read_order_rows(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised order values held by two or more staged rows."""
    wh = Warehouse.of(spark, data_dir)
    return cleaning.duplicate_groups(wh.raw, wh.raw_spellings)


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged row per duplicate key, raw values unchanged."""
    wh = Warehouse.of(spark, data_dir)
    return wh.deduplicated


def trim_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with outer spaces removed from the six text columns."""
    return cleaning.trim_text(read_order_rows(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean order table (deduplicated, trimmed), stored as ``orders_clean``."""
    return clean_for(spark, data_dir)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with blank text turned into NULL."""
    return cleaning.blank_to_null(clean_for(spark, data_dir))


def rows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many staged rows deduplication removed."""
    wh = Warehouse.of(spark, data_dir)
    return cleaning.rows_removed(wh.raw, wh.clean)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that arrive in several raw spellings but count as one."""
    return profiling.spelling_variants(read_order_rows(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_TEXT = ["state", "city", "restaurant_name", "location", "category", "dish_name"]
_ALL = ["state", "city", "order_date", "restaurant_name", "location", "category", "dish_name",
        "price_inr", "rating", "rating_count"]

RAW_SCAN_SQL = f"SELECT {', '.join(_ALL)} FROM order_rows"

RAW_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS {n}"
    for c, n in profiling.NULL_PROFILE_NAMES.items()) + " FROM order_rows"

RAW_BLANK_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(sum(CASE WHEN trim({c}, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS {n}"
    for c, n in profiling.BLANK_PROFILE_NAMES.items()) + " FROM order_rows"

DUPLICATE_GROUPS_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT min(trim(coalesce(state, ''), ' ')) AS state_clean, min(trim(coalesce(city, ''), ' ')) AS city_clean,
       k_date AS order_date_clean,
       min(trim(coalesce(restaurant_name, ''), ' ')) AS restaurant_clean,
       min(trim(coalesce(location, ''), ' ')) AS location_clean,
       min(trim(coalesce(category, ''), ' ')) AS category_clean,
       min(trim(coalesce(dish_name, ''), ' ')) AS dish_clean,
       k_price AS price_clean, k_rating AS rating_clean, k_rating_count AS rating_count_clean,
       CAST(count(*) AS BIGINT) AS duplicate_count
FROM keyed
GROUP BY k_state, k_city, k_date, k_restaurant, k_location, k_category, k_dish,
         k_price, k_rating, k_rating_count
HAVING count(*) > 1"""

DEDUPLICATE_ORDERS_SQL = "WITH " + CLEAN_ROWS_CTE + f"""
SELECT {', '.join(_ALL)} FROM ranked WHERE rn = 1"""

TRIM_TEXT_COLUMNS_SQL = "SELECT " + ", ".join(
    f"trim({c}, ' ') AS {c}" if c in _TEXT else c for c in _ALL) + " FROM order_rows"

CLEAN_ORDERS_SQL = "WITH " + CLEAN_ROWS_CTE + " SELECT * FROM clean"

BLANK_TO_NULL_SQL = "WITH " + CLEAN_ROWS_CTE + " SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in _TEXT else c for c in _ALL) + " FROM clean"

ROWS_REMOVED_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT CAST((SELECT count(*) FROM order_rows) - (SELECT count(*) FROM clean) AS BIGINT) AS rows_removed"""

SPELLING_VARIANTS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, min(trim({c}, ' ')) AS name, CAST(count(DISTINCT {c}) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS row_count
FROM order_rows WHERE {c} IS NOT NULL
GROUP BY lower(strip_accents(trim({c}, ' '))) HAVING count(DISTINCT {c}) >= 2""" for c in _TEXT)
