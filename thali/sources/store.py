"""Where the warehouse keeps its tables.

Tables are Parquet folders under one run folder, registered as external
tables of a catalog database. The run folder lives in the shared folder the
cluster names in ``spark.checkpoint.dir`` (falling back to the SQL warehouse
folder), never on a machine-local path chosen here. Writing a table and
reading it back cuts the lineage, so a lost executor recomputes from stored
files instead of replaying the whole build.

Each build writes a fresh run folder and then points the catalog names at it.
Readers of an earlier build keep valid files, and a rerun replaces the tables
the catalog shows rather than appending to them.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, read from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short, stable name for an input folder."""
    base = re.sub(r"[^A-Za-z0-9]+", "_", os.path.basename(os.path.normpath(data_dir))).strip("_")
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{base or 'data'}_{digest}".lower()


def input_version(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Changes whenever a file of the named input tables does (name, size or time)."""
    found = []
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(path))
    return hashlib.sha1(repr(found).encode()).hexdigest()[:12]


class TableStore:
    """Parquet tables of one warehouse build, registered in a catalog database."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str, purpose: str = "warehouse") -> "TableStore":
        """A new run folder for a build over ``data_dir``."""
        tag = dataset_tag(data_dir)
        run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        location = f"{shared_root(spark)}/thali/{purpose}/{tag}/{run}"
        return cls(spark, location, database=f"thali_{purpose}_{tag}")

    @classmethod
    def lasting(cls, spark: SparkSession, data_dir: str, purpose: str, *tables: str) -> "TableStore":
        """The store of a job that goes on where an earlier run stopped, as long as the named tables have the same files."""
        version = input_version(spark, data_dir, *tables)
        return cls(spark, f"{shared_root(spark)}/thali/{purpose}/{dataset_tag(data_dir)}/{version}")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by=None, register: bool = True, schema: StructType | None = None) -> DataFrame:
        """Store ``df`` as table ``name`` and return it read back from storage.

        With a declared ``schema`` the table has its columns, and values are
        converted to their types; one that doesn't fit fails the write. A
        registered table is created from that declaration before it is filled,
        and leaves the catalog again if filling it fails.
        """
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if schema is not None and register and self.database and not partition_by:
            self.register(name, schema)
            try:
                df.write.insertInto(self.table_name(name), overwrite=True)
            except Exception:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")
                raise
            return self.read(name, schema)
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        if register and self.database:
            self.register(name, schema)
        # Partitioned or empty writes have no inferable schema: read with the written one.
        return self.read(name, schema=df.schema if partition_by else schema)

    def register(self, name: str, schema: StructType | None = None, folder: str | None = None) -> None:
        """Point catalog table ``database.name`` at its stored folder, or another, replacing any earlier one."""
        qualified = f"`{self.database}`.`{name}`"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.catalog.createTable(qualified, path=self.path(folder or name), source="parquet", schema=schema)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def data_dictionary(self, names: list[str]) -> DataFrame:
        """One row per column of the named catalog tables: position, type and number of NULLs as stored."""
        parts = []
        for name in names:
            table = self.spark.table(self.table_name(name))
            nulls = table.agg(F.array(*(F.struct(
                F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count_if(F.col(f.name).isNull()).alias("null_count")) for i, f in enumerate(table.schema, 1))).alias("columns"))
            parts.append(nulls.select(F.lit(name).alias("table_name"), F.inline("columns")))
        return reduce(DataFrame.unionByName, parts)

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)

    def exists(self, name: str) -> bool:
        """True once a write of table ``name`` has committed (unpartitioned writes)."""
        return self._fs_exists(self.path(name) + "/_SUCCESS")

    def has_data(self, name: str) -> bool:
        """True when the folder of table ``name`` exists (partitioned writes)."""
        return self._fs_exists(self.path(name))

    def table_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`" if self.database else name
