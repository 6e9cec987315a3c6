"""Readers for the staged, delivered and landed order tables.

Each reader takes the folder that holds the tables as Parquet files
(``<folder>/<table>.parquet``) and selects columns by name, so Parquet column
pruning and predicate pushdown reach the scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.schemas import DELIVERY_SCHEMA, FEED_LINE_SCHEMA, ORDER_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged order file, typed: ten nullable columns, rows as loaded."""
    return _typed(spark.read.parquet(table_path(data_dir, "order_rows")), ORDER_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows delivered in numbered batches."""
    return _typed(spark.read.parquet(table_path(data_dir, "order_deliveries")), DELIVERY_SCHEMA)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per text line of each delivered CSV file."""
    return _typed(spark.read.parquet(table_path(data_dir, "feed_lines")), FEED_LINE_SCHEMA)


def scan_raw(spark: SparkSession, table: str) -> DataFrame:
    """Every row and column of a stored staging table, unchanged."""
    return spark.table(table)
