"""Jobs that build, store, join and audit the star schema."""

from pyspark.sql import DataFrame, SparkSession

from thali.jobs.oracle_sql import STAR_ROWS_CTE
from thali.operators import dish_names
from thali.operators import star as star_ops
from thali.plans.reports import store_reports
from thali.plans.warehouse import STAR_TABLES, Warehouse, build_star, star_for, table_counts
from thali.schemas import ORDER_SCHEMA
from thali.sources.orders import read_order_rows
from thali.sources.store import TableStore


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension: one row per order date with calendar attributes."""
    return star_for(spark, data_dir).dim_date


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension: one row per distinct (state, city, location)."""
    return star_for(spark, data_dir).dim_location


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant dimension: one row per restaurant name."""
    return star_for(spark, data_dir).dim_restaurant


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dimension: one row per menu category."""
    return star_for(spark, data_dir).dim_category


def dim_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dish dimension: one row per dish name across restaurants."""
    return star_for(spark, data_dir).dim_dish


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: dimension ids and the three measures per clean order."""
    return star_for(spark, data_dir).fact


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to all five dimensions."""
    return star_ops.star_join(star_for(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and foreign key audit of the star."""
    return star_ops.key_violations(star_for(spark, data_dir))


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean text values longer than the declared column widths."""
    return star_ops.width_violations(Warehouse.of(spark, data_dir).clean)


def fact_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows the fact load drops, by the key column that excluded them."""
    return star_ops.fact_drop_audit(Warehouse.of(spark, data_dir).clean)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the clean table, five dimensions and the fact; report their sizes.

    Each run writes a fresh set of tables and points the catalog at them, so
    a rerun replaces rather than appends.
    """
    wh = Warehouse(spark, data_dir)
    return table_counts(wh.star)


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star once and store all sixteen KPI and report tables."""
    wh = Warehouse(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir, "reports")
    return store_reports(wh.star, store)


def dish_name_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right name of every dish name with orders; the corrected clean orders are stored as ``orders_corrected``."""
    star = star_for(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir, "dish_names")
    corrections = store.write(dish_names.dish_name_correction(star), "dish_corrections")
    store.write(dish_names.corrected_orders(star, corrections), "orders_corrected", schema=ORDER_SCHEMA)
    return corrections


def warehouse_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged rows and the star in their declared tables and describe every column as stored."""
    store = TableStore.for_dataset(spark, data_dir, "dictionary")
    build_star(store.write(read_order_rows(spark, data_dir), "orders_raw", schema=ORDER_SCHEMA), store)
    return store.data_dictionary(["orders_raw", *STAR_TABLES])


# ---------------------------------------------------------------- reference SQL

_WIDTHS = {"state": 50, "city": 50, "restaurant_name": 200, "location": 200, "category": 200,
           "dish_name": 200}

WIDTH_VIOLATIONS_SQL = "WITH " + STAR_ROWS_CTE[len("WITH "):] + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM clean"
    for c, n in _WIDTHS.items())

FACT_DROP_AUDIT_SQL = STAR_ROWS_CTE + """,
reasons AS (
  SELECT CASE WHEN order_date IS NULL THEN 'order_date' WHEN state IS NULL THEN 'state'
              WHEN city IS NULL THEN 'city' WHEN restaurant_name IS NULL THEN 'restaurant_name'
              WHEN location IS NULL THEN 'location' WHEN category IS NULL THEN 'category'
              WHEN dish_name IS NULL THEN 'dish_name' END AS reason
  FROM clean)
SELECT reason, CAST(count(*) AS BIGINT) AS dropped_rows FROM reasons WHERE reason IS NOT NULL GROUP BY 1"""

KEY_VIOLATIONS_SQL = """
SELECT * FROM (VALUES
  ('dim_date', 'date_id', 'primary', 0), ('dim_location', 'location_id', 'primary', 0),
  ('dim_restaurant', 'restaurant_id', 'primary', 0), ('dim_category', 'category_id', 'primary', 0),
  ('dim_dish', 'dish_id', 'primary', 0), ('fact_orders', 'order_id', 'primary', 0),
  ('fact_orders', 'date_id', 'foreign', 0), ('fact_orders', 'location_id', 'foreign', 0),
  ('fact_orders', 'restaurant_id', 'foreign', 0), ('fact_orders', 'category_id', 'foreign', 0),
  ('fact_orders', 'dish_id', 'foreign', 0)
) AS t(table_name, column_name, rule, violations)"""

_STAR_COUNTS = STAR_ROWS_CTE + """,
counts AS (
  SELECT 'orders_clean' AS table_name, count(*) AS row_count FROM clean
  UNION ALL SELECT 'dim_date', count(DISTINCT order_date) FROM clean
  UNION ALL SELECT 'dim_location', count(*) FROM loc
  UNION ALL SELECT 'dim_restaurant', count(DISTINCT lower(strip_accents(restaurant_name)))
                    + max(CASE WHEN restaurant_name IS NULL THEN 1 ELSE 0 END) FROM clean
  UNION ALL SELECT 'dim_category', count(DISTINCT lower(strip_accents(category)))
                    + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FROM clean
  UNION ALL SELECT 'dim_dish', count(DISTINCT lower(strip_accents(dish_name)))
                    + max(CASE WHEN dish_name IS NULL THEN 1 ELSE 0 END) FROM clean
  UNION ALL SELECT 'fact_orders', count(*) FROM fact)
"""

STAR_SCHEMA_BUILD_SQL = _STAR_COUNTS + "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts"


def _report_bundle_sql() -> str:
    from thali.jobs import reports as r
    parts = {
        "total_orders": r.TOTAL_ORDERS_SQL, "total_revenue": r.TOTAL_REVENUE_SQL,
        "average_price": r.AVERAGE_PRICE_SQL, "average_rating": r.AVERAGE_RATING_SQL,
        "monthly_trend": r.MONTHLY_TREND_SQL, "quarterly_orders": r.QUARTERLY_ORDERS_SQL,
        "yearly_orders": r.YEARLY_ORDERS_SQL, "day_of_week_orders": r.DAY_OF_WEEK_ORDERS_SQL,
        "top_cities": r.TOP_CITIES_SQL, "state_revenue": r.STATE_REVENUE_SQL,
        "top_restaurants": r.TOP_RESTAURANTS_SQL, "category_orders": r.CATEGORY_ORDERS_SQL,
        "dish_orders": r.DISH_ORDERS_SQL, "cuisine_performance": r.CUISINE_PERFORMANCE_SQL,
        "price_range_distribution": r.PRICE_RANGE_DISTRIBUTION_SQL,
        "rating_distribution": r.RATING_DISTRIBUTION_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) AS r_{i}"
        for i, (name, sql) in enumerate(parts.items()))


REPORT_BUNDLE_SQL = _report_bundle_sql()
