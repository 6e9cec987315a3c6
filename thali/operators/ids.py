"""Surrogate keys without a single-partition window.

A global ``row_number()`` funnels every row through one task. Instead, ids
are taken from a scan of stored files: each task numbers its rows
(``monotonically_increasing_id`` encodes the partition index in the high
bits and the row's position in the low 33 bits), and a tiny table of
per-partition row counts, one row per input split, turns that into dense ids
from ``start``. Stored files split the same way on every scan and a
re-executed task reads the same rows in the same order, so the ids are stable
across lost executors and repeated actions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def dense_ids(stored: DataFrame, id_col: str, start=1) -> DataFrame:
    """Add ``id_col``: distinct integers ``start, start+1, ...``, one per row.

    ``stored`` must be a plain scan of stored files (no shuffle in between),
    so that two scans see identical partitions. ``start`` may be a Column
    computed from a one-row DataFrame, or an int.
    """
    tagged = stored.withColumn("__mid", F.monotonically_increasing_id())
    counts = (stored.select(F.spark_partition_id().alias("__pid"))
              .groupBy("__pid").agg(F.count(F.lit(1)).alias("__n")))
    # One row per input split: bounded by the number of files and splits, not by rows.
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    start_col = start if not isinstance(start, int) else F.lit(start)
    return (tagged.withColumn("__pid", F.shiftright("__mid", 33).cast("int"))
            .join(F.broadcast(offsets), "__pid")
            .withColumn(id_col, (F.col("__offset") + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))
                                 + start_col).cast("long"))
            .drop("__mid", "__pid", "__offset"))
