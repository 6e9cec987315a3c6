"""Tables are created from their declarations and described as stored."""

import uuid

import pytest

from tests.fixture_rows import ROWS, fixture_df
from thali.plans.warehouse import STAR_TABLES, build_star
from thali.schemas import ORDER_SCHEMA, STAR_SCHEMAS
from thali.sources.store import TableStore


def test_dictionary_describes_declared_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"), database=f"thali_test_{uuid.uuid4().hex[:8]}")
    for _ in range(2):  # a rerun replaces the tables
        raw = store.write(fixture_df(spark), "orders_raw", schema=ORDER_SCHEMA)
        star = build_star(raw, store)
        found = store.data_dictionary(["orders_raw", *STAR_TABLES]).collect()
        schemas = {"orders_raw": ORDER_SCHEMA} | STAR_SCHEMAS
        assert [(r.table_name, r.position, r.column_name, r.data_type) for r in found] == [
            (t, i, f.name, f.dataType.simpleString()) for t in ["orders_raw", *STAR_TABLES] for i, f in enumerate(schemas[t], 1)]
        assert len(found) == 47
        nulls = {(r.table_name, r.column_name): r.null_count for r in found}
        assert nulls["orders_raw", "rating"] == sum(r[8] is None for r in ROWS)
        assert nulls["orders_clean", "city"] == star.clean.where("city IS NULL").count() == 1
        assert nulls["orders_raw", "category"] == 0
    wide = raw.selectExpr("* EXCEPT (price_inr)", "cast(123456789.5 AS decimal(12,2)) AS price_inr")
    with pytest.raises(Exception):
        store.write(wide, "orders_raw", schema=ORDER_SCHEMA).collect()
    assert not spark.catalog.tableExists(store.table_name("orders_raw"))
    spark.sql(f"DROP DATABASE {store.database} CASCADE")
