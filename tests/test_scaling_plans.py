"""Plans that must hold on large tables: few shuffles of order rows, few steps for a backlog, nothing large broadcast."""

import datetime as dt
import io
from contextlib import redirect_stdout
from decimal import Decimal as D

from pyspark.sql import functions as F

from thali.functions.text import ACCENTED, collated, column_spellings, folded
from thali.llm import hard_negatives
from thali.operators import cleaning
from thali.operators.cleaning import deduplicate, deduplicate_hashed, normalised_text, repeated_keys, with_key_hash
from thali.operators.star import Star, key_violations
from thali.schemas import DELIVERY_SCHEMA, ORDER_SCHEMA, TEXT_COLUMNS
from thali.sources.csv_records import read_csv_records
from thali.streaming.deliveries import (
    LISTING_TASKS, DailyWatermarkStream, daily_orders_with_watermark, listing_in_few_tasks,
)

ROWS = [("Goa", "Panaji", dt.date(2024, 1, 1), name, "Fort", "Sweets", "Peda", D("10.00"), D("4.0"), 3)
        for name in ("Café Uno", "cafe uno", " CAFE UNO ", "Straße", "strasse", "Bar")]


def _plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_folded_letters_are_equal_under_the_collation(spark):
    letters = spark.createDataFrame([(chr(c),) for c in range(1, 0x2000)], "c string")
    assert len(ACCENTED) > 100
    assert letters.where(collated("c") != collated(folded("c"))).count() == 0


def test_deduplication_shuffles_rows_once(spark, store):
    rows = spark.createDataFrame(ROWS, ORDER_SCHEMA)
    spellings = store.write(column_spellings(rows, TEXT_COLUMNS, normalise=normalised_text), "few_spellings", register=False)
    assert {r.value for r in spellings.collect()} == {"straße"}  # the rest needs no lookup
    kept = deduplicate(rows, spellings)
    assert kept.count() == 3
    assert _plan(kept).count("Exchange hashpartitioning") == 1


def test_only_rows_with_copies_are_sorted_and_shuffled(spark, store, monkeypatch):
    others = [("Goa", None, dt.date(2024, 1, 1), f"Bar {i}", "Fort", "Sweets", "Peda", D("10.00"), None, 3) for i in range(500)]
    rows = spark.createDataFrame(ROWS + others + others[:20], ORDER_SCHEMA)
    spellings = store.write(column_spellings(rows, TEXT_COLUMNS, normalise=normalised_text), "spellings", register=False)
    hashed = store.write(with_key_hash(rows, spellings), "hashed", register=False)
    repeated = store.write(repeated_keys(hashed), "repeated", register=False)
    shuffled = []
    by_key = cleaning.deduplicate_keyed
    monkeypatch.setattr(cleaning, "deduplicate_keyed", lambda keyed: shuffled.append(keyed.count()) or by_key(keyed))
    kept = deduplicate_hashed(hashed, repeated, spellings).collect()
    assert shuffled == [5 + 40]
    assert sorted(map(str, kept)) == sorted(map(str, deduplicate(rows, spellings).collect())) and len(kept) == 503


def test_key_audit_counts_without_shuffling_fact_rows(spark):
    ids = ["date_id", "location_id", "restaurant_id", "category_id", "dish_id"]
    dims = [spark.createDataFrame([(1,), (2,), (70,)], f"{c} long") for c in ids[:-1]]
    dims.append(spark.createDataFrame([(1,), (1,), (None,)], "dish_id long"))
    fact = spark.createDataFrame([(o, 1, 2, 70, d, 1) for o, d in [(-1, 1), (0, 3), (63, 3), (64, None), (64, 1), (None, 2), (None, 2)]],
                                 "order_id long, " + ", ".join(f"{c} long" for c in ids))
    audit = key_violations(Star(None, *dims, fact))
    found = {(r.table_name, r.column_name): r.violations for r in audit.where("violations > 0").collect()}
    assert found == {("dim_dish", "dish_id"): 2, ("fact_orders", "order_id"): 3, ("fact_orders", "category_id"): 2}
    assert "hashpartitioning(order_id" not in _plan(audit)


def test_csv_records_stay_in_place_and_are_joined_from_lines_twice_at_most(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h\na,b\n")
    plan = _plan(read_csv_records(spark, str(tmp_path)))
    assert plan.count("MapInArrow") == 2 and "SortMergeJoin" not in plan


def test_watermark_follows_batches_that_share_a_micro_batch(spark, store, tmp_path):
    start = dt.datetime(2024, 1, 1)
    days = [[20], [1, 15], [40, 13], [32, 33], [34]]
    rows = [("Goa", "Panaji", dt.date(2024, 1, 1) + dt.timedelta(d), "Bar", "Fort", "Sweets", "Peda", D("10.00"), D("4.0"), 3)
            for batch in days for d in batch]
    at = [(i, start + dt.timedelta(i)) for i, batch in enumerate(days) for _ in batch]
    values = dict(zip(ORDER_SCHEMA.fieldNames(), zip(*rows))) | dict(zip(("batch_id", "delivered_at"), zip(*at)))
    table = spark.createDataFrame(list(zip(*(values[f] for f in DELIVERY_SCHEMA.fieldNames()))), DELIVERY_SCHEMA)
    for i in range(len(days)):
        table.where(F.col("batch_id") == i).coalesce(1).write.parquet(f"{tmp_path}/in/unit={i}")
    stream = DailyWatermarkStream(store)
    assert stream.run(f"{tmp_path}/in/*/*.parquet", files_per_step=10)
    assert stream.dropped == 1 + 0 + 0 + 1 + 0
    assert sorted(stream.daily().collect()) == sorted(daily_orders_with_watermark(table).collect())


def test_landed_files_are_listed_in_few_tasks(spark):
    before = spark.conf.get(LISTING_TASKS)
    with listing_in_few_tasks(spark):
        assert int(spark.conf.get(LISTING_TASKS)) <= 4 * spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get(LISTING_TASKS) == before


def test_searched_pairs_are_never_broadcast(spark, monkeypatch):
    seen = []
    search = hard_negatives._search
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), (F.col("id") % 3).alias("label"),
                                      F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "_search", lambda *a: seen.append(a) or search(*a))
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 20 = 0"))
    found.collect()
    assert len(seen) == 2
    plan = _plan(found)
    assert "SortMergeJoin [block" in plan and "BroadcastHashJoin [block" not in plan
