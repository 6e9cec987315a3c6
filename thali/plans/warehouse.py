"""Build and store the clean table, the five dimensions and the fact table.

Every intermediate that is read more than once is written to the table store
and read back, so each later step starts from stored files: lineage stays
short, a lost executor recomputes one step, and Spark plans the next step
with real sizes (small lookups are broadcast by size, large ones shuffled).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.functions.text import COLLATION, column_spellings
from thali.operators.cleaning import deduplicate_hashed, normalised_text, repeated_keys, trim_text, with_key_hash
from thali.operators.ids import dense_ids
from thali.operators.star import (
    SINGLE_TEXT_DIMS, Star, date_members, fact_orders, location_lookup, location_members,
    location_triples, text_lookup, text_members, text_spellings,
)
from thali.schemas import (
    DIM_CATEGORY_SCHEMA, DIM_DATE_SCHEMA, DIM_DISH_SCHEMA, DIM_LOCATION_SCHEMA,
    DIM_RESTAURANT_SCHEMA, STAR_SCHEMAS, TEXT_COLUMNS,
)
from thali.sources.orders import read_order_rows
from thali.sources.store import TableStore, input_version

DIM_COLUMNS = {
    "dim_date": [f.name for f in DIM_DATE_SCHEMA.fields],
    "dim_location": [f.name for f in DIM_LOCATION_SCHEMA.fields],
    "dim_restaurant": [f.name for f in DIM_RESTAURANT_SCHEMA.fields],
    "dim_category": [f.name for f in DIM_CATEGORY_SCHEMA.fields],
    "dim_dish": [f.name for f in DIM_DISH_SCHEMA.fields],
}
STAR_TABLES = ["orders_clean", "dim_date", "dim_location", "dim_restaurant", "dim_category",
               "dim_dish", "fact_orders"]


def _store_table(store: TableStore, rows: DataFrame, name: str) -> DataFrame:
    return store.write(rows, name, schema=STAR_SCHEMAS[name])


def _deduplicated(raw: DataFrame, spellings: DataFrame, store: TableStore, collation: str) -> DataFrame:
    """One row per duplicate key of ``raw``; the keys are hashed once and stored beside the rows."""
    hashed = store.write(with_key_hash(raw, spellings, collation), "_orders_hashed", register=False)
    repeated = store.write(repeated_keys(hashed), "_repeated_keys", register=False)
    return deduplicate_hashed(hashed, repeated, spellings, collation)


def store_clean(raw: DataFrame, store: TableStore, collation: str = COLLATION) -> DataFrame:
    """Deduplicate and trim ``raw`` (ten order columns) and store it as ``orders_clean``."""
    spellings = store.write(
        column_spellings(raw, TEXT_COLUMNS, normalise=normalised_text, collation=collation),
        "_spellings_raw", register=False)
    return _store_table(store, trim_text(_deduplicated(raw, spellings, store, collation)), "orders_clean")


def _with_ids(store: TableStore, members: DataFrame, name: str, id_col: str) -> DataFrame:
    staged = store.write(members, f"_members_{name}", register=False)
    return dense_ids(staged, id_col)


def store_star(clean: DataFrame, store: TableStore, collation: str = COLLATION) -> Star:
    """Build the five dimensions and the fact table from a stored clean table."""
    dim_date = _store_table(store, _with_ids(store, date_members(clean), "dim_date", "date_id"), "dim_date")

    triples = store.write(location_triples(clean, collation), "_location_triples", register=False)
    loc_members = _with_ids(store, location_members(triples), "dim_location", "location_id")
    loc_members = store.write(loc_members, "_location_members", register=False)
    dim_location = _store_table(store, loc_members, "dim_location")
    # Stored lookups have a known size, so small ones are broadcast and the fact rows stay where they are.
    loc_lookup = store.write(location_lookup(triples, loc_members), "_lookup_location", register=False)

    dims, lookups = {}, {}
    for name, id_col, column in SINGLE_TEXT_DIMS:
        spellings = store.write(text_spellings(clean, column, collation), f"_spellings_{column}",
                                register=False)
        dim = _store_table(store, _with_ids(store, text_members(spellings, column), name, id_col), name)
        dims[name] = dim
        lookups[id_col] = store.write(text_lookup(spellings, dim, id_col, column), f"_lookup_{column}", register=False)

    fact = _store_table(store, fact_orders(dense_ids(clean, "order_id"), dim_date, loc_lookup, lookups),
                        "fact_orders")
    return Star(clean, dim_date, dim_location, dims["dim_restaurant"], dims["dim_category"],
                dims["dim_dish"], fact)


def build_star(raw: DataFrame, store: TableStore, collation: str = COLLATION) -> Star:
    """Clean ``raw`` and build the star, storing all seven tables in ``store``."""
    return store_star(store_clean(raw, store, collation), store, collation)


def table_counts(star: Star) -> DataFrame:
    """One row per stored star table with its row count."""
    parts = [getattr(star, attr).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, attr in zip(STAR_TABLES, Star._fields)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Warehouse:
    """The stored build over one input folder, made step by step on demand.

    One instance per session and version of the input files: the raw spelling map, the
    clean table and the star are each built once and then read from storage.
    """

    _instances: dict = {}
    _lock = threading.RLock()

    def __init__(self, spark: SparkSession, data_dir: str, collation: str = COLLATION):
        self.spark = spark
        self.data_dir = data_dir
        self.collation = collation
        self.store = TableStore.for_dataset(spark, data_dir, "star")
        self._spellings = self._deduplicated = self._clean = self._star = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, collation: str = COLLATION) -> "Warehouse":
        # Replaced input files lead to a new build.
        version = input_version(spark, data_dir, "order_rows")
        key = (spark.sparkContext.applicationId, data_dir, version, collation)
        with cls._lock:
            if key not in cls._instances:
                cls._instances[key] = cls(spark, data_dir, collation)
            return cls._instances[key]

    @property
    def raw(self) -> DataFrame:
        return read_order_rows(self.spark, self.data_dir)

    @property
    def raw_spellings(self) -> DataFrame:
        with self._lock:
            if self._spellings is None:
                self._spellings = self.store.write(
                    column_spellings(self.raw, TEXT_COLUMNS, normalise=normalised_text,
                                     collation=self.collation),
                    "_spellings_raw", register=False)
            return self._spellings

    @property
    def deduplicated(self) -> DataFrame:
        with self._lock:
            if self._deduplicated is None:
                self._deduplicated = _deduplicated(self.raw, self.raw_spellings, self.store, self.collation)
            return self._deduplicated

    @property
    def clean(self) -> DataFrame:
        with self._lock:
            if self._clean is None:
                self._clean = _store_table(self.store, trim_text(self.deduplicated), "orders_clean")
            return self._clean

    @property
    def star(self) -> Star:
        with self._lock:
            if self._star is None:
                self._star = store_star(self.clean, self.store, self.collation)
            return self._star


def star_for(spark: SparkSession, data_dir: str, collation: str = COLLATION) -> Star:
    """The star over ``data_dir``'s staged order rows, built once per session and input."""
    return Warehouse.of(spark, data_dir, collation).star


def clean_for(spark: SparkSession, data_dir: str, collation: str = COLLATION) -> DataFrame:
    """The stored clean table over ``data_dir``'s staged order rows."""
    return Warehouse.of(spark, data_dir, collation).clean
