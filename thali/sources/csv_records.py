"""Records of CSV files whose values may hold escaped line breaks, read in splits.

A line that ends in an odd number of backslashes escapes its own line break, so
the record goes on with the next line. Every task joins the lines of its splits
by themselves. It can't know whether the first record of a split began in the
split before, nor how an open last one ends: those two are handed on as edges.
Edges, a few rows for each split, are then joined in file order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE, EDGE, OPEN_EDGE = range(3)
_FIELDS = ["file_path", "landed_at", "split", "place", "kind", "line"]


def goes_on(lines: pa.Array) -> np.ndarray:
    """True for lines whose line break is escaped."""
    open_ = pc.ends_with(lines, "\\").to_numpy(zero_copy_only=False).astype(bool)
    for i in np.flatnonzero(open_):
        text = lines[i].as_py()
        open_[i] = (len(text) - len(text.rstrip("\\"))) % 2 == 1
    return open_


class _Split:
    """The records of one split, from its lines in order."""

    def __init__(self):
        self.place, self.first, self.started, self.pending = 0, True, 0, []

    def add(self, lines: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Text, place and kind of the records that end within ``lines``."""
        open_ = goes_on(lines)
        ends = np.flatnonzero(~open_)
        starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
        texts, places = lines.take(pa.array(ends)), self.place + starts
        joined = starts < ends
        if len(ends) and self.pending:
            joined[0], places[0] = True, self.started
        if joined.any():
            several = [self.pending * int(i == 0) + lines[int(starts[i]):int(ends[i]) + 1].to_pylist() for i in np.flatnonzero(joined)]
            texts = pc.replace_with_mask(texts, pa.array(joined), pa.array(["\n".join(s) for s in several], lines.type))
        kinds = np.full(len(ends), WHOLE)
        if len(ends):
            kinds[0] = EDGE if self.first else WHOLE
            self.first, self.pending = False, []
        rest = int(ends[-1]) + 1 if len(ends) else 0
        if rest < len(lines):
            self.started = self.started if self.pending else self.place + rest
            self.pending = self.pending + lines[rest:].to_pylist()
        self.place += len(lines)
        return texts, places, kinds

    def close(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The open record at the end of the split, if any."""
        n = int(bool(self.pending))
        return pa.array(["\n".join(self.pending)][:n], pa.string()), np.full(n, self.started), np.full(n, OPEN_EDGE)


def _records(edges: bool):
    """Join the lines of each split, whose rows arrive together and in order; give its edges or all other records."""
    def run(batches):
        split, key = None, None

        def rows(found):
            texts, places, kinds = found
            wanted = (kinds != WHOLE) == edges
            texts, places, kinds = texts.filter(pa.array(wanted)), places[wanted], kinds[wanted]
            same = lambda value, kind: pa.array([value], kind).take(pa.array(np.zeros(len(texts), np.int64)))
            path, landed, start = key
            return pa.RecordBatch.from_arrays(
                [same(path, pa.string()), same(landed, pa.timestamp("us", "UTC")), same(start, pa.int64()), pa.array(places, pa.int64()),
                 pa.array(kinds, pa.int32()), texts.cast(pa.string())], _FIELDS)

        for batch in batches:
            start = batch.column("split").to_numpy(zero_copy_only=False)
            path = batch.column("file_path").dictionary_encode().indices.to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(start) != 0) | (np.diff(path) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                here = tuple(batch.column(c)[int(a)].as_py() for c in ("file_path", "landed_at", "split"))
                if here != key:
                    if split:
                        yield rows(split.close())
                    split, key = _Split(), here
                yield rows(split.add(batch.column("line").slice(a, b - a)))
        if split:
            yield rows(split.close())
    return run


def read_csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of CSV files: ``file_path, line_no`` (of the first line, from 1), ``line, landed_at``.

    ``line`` holds the record's text as in the file, with its escaped line
    breaks. A record may span any number of lines and splits; one that is still
    open at the end of a file ends there.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))
    found = lambda edges: lines.mapInArrow(
        _records(edges), "file_path string, landed_at timestamp, split long, place long, kind int, line string")

    in_file = Window.partitionBy("file_path").orderBy("split")
    shifts = lines.groupBy("file_path", "split").agg(F.count(F.lit(1)).alias("n")).select(
        "file_path", "split", (F.sum("n").over(in_file) - F.col("n") + 1).alias("shift"))
    in_order = Window.partitionBy("file_path").orderBy("split", "place")
    goes_on_before = F.coalesce(F.lag("kind").over(in_order) == OPEN_EDGE, F.lit(False))
    piece = F.struct("split", "place", "line", "landed_at")
    across = (found(edges=True).withColumn("begins", (~goes_on_before).cast("int"))
              .withColumn("record", F.sum("begins").over(in_order))
              .groupBy("file_path", "record").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
              .select("file_path", F.col("pieces")[0]["landed_at"].alias("landed_at"), F.col("pieces")[0]["split"].alias("split"),
                      F.col("pieces")[0]["place"].alias("place"), F.array_join("pieces.line", "\n").alias("line")))
    whole = found(edges=False).select(across.columns)
    # One row for each split, so that records stay where they are.
    return whole.unionByName(across).join(F.broadcast(shifts), ["file_path", "split"]).select(
        "file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line", "landed_at")
