"""Declared schemas of the order tables and of the star schema."""

from pyspark.sql import types as T

TEXT_COLUMNS = ["state", "city", "restaurant_name", "location", "category", "dish_name"]
ORDER_COLUMNS = [
    "state", "city", "order_date", "restaurant_name", "location",
    "category", "dish_name", "price_inr", "rating", "rating_count",
]

PRICE_TYPE = T.DecimalType(10, 2)
RATING_TYPE = T.DecimalType(3, 1)
FACT_RATING_TYPE = T.DecimalType(4, 2)

ORDER_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("dish_name", T.StringType()),
    T.StructField("price_inr", PRICE_TYPE),
    T.StructField("rating", RATING_TYPE),
    T.StructField("rating_count", T.IntegerType()),
])

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType(), False),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
])

DIM_LOCATION_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType(), False),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
])

DIM_RESTAURANT_SCHEMA = T.StructType([
    T.StructField("restaurant_id", T.LongType(), False),
    T.StructField("restaurant_name", T.StringType()),
])

DIM_CATEGORY_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType(), False),
    T.StructField("category", T.StringType()),
])

DIM_DISH_SCHEMA = T.StructType([
    T.StructField("dish_id", T.LongType(), False),
    T.StructField("dish_name", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("date_id", T.LongType()),
    T.StructField("price_inr", PRICE_TYPE),
    T.StructField("rating", FACT_RATING_TYPE),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("dish_id", T.LongType()),
])

STAR_SCHEMAS = {
    "orders_clean": ORDER_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_restaurant": DIM_RESTAURANT_SCHEMA,
    "dim_category": DIM_CATEGORY_SCHEMA,
    "dim_dish": DIM_DISH_SCHEMA,
    "fact_orders": FACT_SCHEMA,
}

# Columns of the wide star join: the fact's nine, then the dimension attributes.
STAR_JOIN_COLUMNS = [f.name for f in FACT_SCHEMA.fields] + [
    "full_date", "year", "month", "month_name", "quarter", "day", "week",
    "state", "city", "location", "restaurant_name", "category", "dish_name",
]

# Delivered order batches: the order columns behind a batch id and arrival time.
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("delivered_at", T.TimestampType())]
    + list(ORDER_SCHEMA.fields)
)

# Raw lines of delivered CSV files.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Widths the source system declares for the text columns (tightest per column).
TEXT_WIDTH_LIMITS = {
    "state": 50, "city": 50, "restaurant_name": 200,
    "location": 200, "category": 200, "dish_name": 200,
}
