"""Stored jobs go on where they stopped, and notice replaced input."""

import os
import re
import uuid

import pytest

from thali.jobs import reports


@pytest.fixture
def folder(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    own = tmp_path / uuid.uuid4().hex
    spark.read.parquet(f"{source}/order_rows.parquet").limit(400).write.parquet(f"{own}/order_rows.parquet")
    rows = spark.read.parquet(f"{source}/order_deliveries.parquet")
    first = [r.batch_id for r in rows.select("batch_id").distinct().orderBy("batch_id").limit(6).collect()]
    rows.where(rows.batch_id.isin(first)).write.parquet(f"{own}/order_deliveries.parquet")
    return str(own)


def test_replaced_input_gives_new_results(spark, folder):
    before = reports.total_orders(spark, folder).first()[0]
    rows = spark.read.parquet(f"{folder}/order_rows.parquet").limit(100).collect()
    schema = spark.read.parquet(f"{folder}/order_rows.parquet").schema
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/order_rows.parquet")
    assert 0 < reports.total_orders(spark, folder).first()[0] < before
