"""Remove passages that repeat anywhere in the corpus, by anchors and fingerprints.

A passage repeats when a string of ``length`` bytes that covers it also starts
elsewhere. Sorting all suffixes would tell, but only their first ``length``
bytes matter, so strings are put in buckets and compared there:

1. *Anchors.* Every string of ``length`` bytes points to one of its q-grams,
   the one with the smallest fingerprint. Equal strings point to equal q-grams
   at the same offset. Neighbouring strings mostly share theirs, so one row
   stands for a run of them. A q-gram found once ends the matter there.
2. *Whole runs.* Within a bucket, runs are told apart by the fingerprint of all
   bytes that their strings cover. Runs that share it repeat as a whole.
3. *Single strings.* Only where a bucket still holds different runs are the
   strings of each run told apart one by one, by the fingerprint of their bytes.
   Each different run takes part once, however often it occurs.

Buckets are not refined step by step through the buckets of later offsets: that
needs a row for every position and a shuffle for every doubling of the length.
Fingerprints have 64 bits and are taken in the task that holds the text, so no
position needs a global number.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm import words as W
from thali.llm.membership import Bitmap, packed_texts, unpack
from thali.llm.rows import text_key, whole_text

GRAM = 50
_LOW = np.uint64(0xFFFFFFFF)


def runs(texts: W.Texts, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """``(row, first, last, gram value, run value)``: runs of strings that point to one q-gram.

    ``first`` to ``last`` are the positions in the slice at which its strings start.
    """
    n = len(texts.data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums, at, width = W.plain_sums(texts.data), np.arange(n - gram + 1), length - gram + 1
    value = W.plain_hashes(sums, at, at + gram)
    # The smallest value of every window of q-grams, from running minima of blocks as wide as a window.
    grid = np.full(-(-len(at) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    grid[:len(at)] = (value & ~_LOW) | at.astype(np.uint64)
    grid = grid.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, 1).reshape(-1)
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].reshape(-1)
    start = np.arange(n - length + 1)
    pointer = (np.minimum(behind[start], ahead[start + width - 1]) & _LOW).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[start]
    inside = start + length <= texts.offsets[row + 1]
    change = np.ones(len(start) + 1, bool)
    change[1:-1] = (pointer[1:] != pointer[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    first, last = np.flatnonzero(inside & change[:-1]), np.flatnonzero(inside & change[1:])
    pointer = pointer[first]
    whole = W.mix(W.plain_hashes(sums, first, last + length) + (pointer - first).astype(np.uint64))
    return row[first], first, last, value[pointer], whole


def _buckets(length: int, gram: int):
    """How many runs of the texts fall into each bucket."""
    def run(batches):
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                bucket, n = np.unique(runs(texts, length, gram)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(n)], ["bucket", "n"])
    return run


def _found_runs(length: int, gram: int, shared):
    """Runs in buckets that others may share: bucket, run, and a place where it occurs."""
    def run(batches):
        for batch in batches:
            keys = batch.column("text_key")
            for texts in W.slices(batch.column("text")):
                row, first, last, bucket, whole = runs(texts, length, gram)
                hit = np.flatnonzero(shared.value.may_hold(bucket))
                _, once, count = np.unique(whole[hit], return_index=True, return_counts=True)
                once = hit[once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[once].view(np.int64)), pa.array(whole[once].view(np.int64)), pa.array(count),
                     keys.take(pa.array(texts.first_row + row[once])), pa.array(first[once] - texts.offsets[row[once]]),
                     pa.array(last[once] - first[once] + 1)], ["bucket", "run", "n", "text_key", "first", "strings"])
    return run


def _strings(length: int):
    """The strings of the runs that a text speaks for."""
    def run(batches):
        for batch in batches:
            data, offsets = W.text_column(unpack(batch.column("packed")))
            for row, spoken in enumerate(batch.column("runs").to_pylist()):
                sums = W.plain_sums(data[offsets[row]:offsets[row + 1]])
                count = np.array([r["strings"] for r in spoken])
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat([r["first"] for r in spoken], count) + at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(W.plain_hashes(sums, start, start + length).view(np.int64)),
                     pa.array(np.repeat(np.array([r["run"] for r in spoken], np.int64), count)), pa.array(at.astype(np.int16)),
                     pa.array(np.repeat([r["n"] == 1 for r in spoken], count))], ["string", "run", "at", "open"])
    return run


def _marked_runs(length: int, gram: int, repeated, single):
    """Runs that may repeat, of texts that may have no copy."""
    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(single.value.may_hold(batch.column("h").to_numpy(zero_copy_only=False))))
            for texts in W.slices(batch.column("text")):
                row, first, last, _, whole = runs(texts, length, gram)
                hit = np.flatnonzero(repeated.value.may_hold(whole))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(texts.first_row + row[hit])), pa.array(whole[hit].view(np.int64)),
                     pa.array(first[hit] - texts.offsets[row[hit]]), pa.array(last[hit] - first[hit] + 1)],
                    ["text_key", "run", "first", "strings"])
    return run


def _removed(length: int):
    """What is left of each text without the bytes that its repeated strings cover."""
    def run(batches):
        for batch in batches:
            data, offsets = W.text_column(unpack(batch.column("packed")))
            out = []
            for row, marks in enumerate(batch.column("marks").to_pylist()):
                text = data[offsets[row]:offsets[row + 1]]
                edge = np.zeros(len(text) + 1, np.int64)
                for m in marks:
                    if m["at"] is None:
                        edge[m["first"]] += 1
                        edge[m["first"] + m["strings"] - 1 + length] -= 1
                    else:
                        start = m["first"] + np.array(m["at"])
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                left = text[~gone].tobytes()
                out.append((int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("text_key"), *(pa.array(list(c)) for c in zip(*out))],
                                                 ["text_key", "n_removed", "n_spans", "kept_sha256"])
    return run


def remove_repeated(docs: DataFrame, length: int = 200, gram: int = GRAM, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc id, n_bytes, n_removed, n_spans, kept_sha256)`` for each row of ``docs``.

    Removed is every byte covered by a string of ``length`` UTF-8 bytes that
    also starts elsewhere in the corpus, in the same text included. The digest
    is that of the bytes that are left. Strings never cross documents. NULL
    counts as empty; texts shorter than ``length`` lose nothing; repeated rows
    and equal texts of at least ``length`` bytes lose everything. An empty
    table gives an empty result; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(text_key(text_col).alias("text_key"), whole_text(text_col).alias("text"))
    light = docs.select(F.col(id_col), text_key(text_col).alias("text_key"),
                        F.octet_length(whole_text(text_col)).cast("long").alias("n_bytes"),
                        F.sha2(whole_text(text_col), 256).alias("whole")).checkpoint()
    copies = light.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.first("n_bytes").alias("n_bytes"))

    shared = (texts.mapInArrow(_buckets(length, gram), "bucket long, n long").groupBy("bucket")
              .agg(F.sum("n").alias("n")).where("n > 1").select("bucket"))
    shared = context.broadcast(Bitmap(shared))
    # One row for each different run of a bucket that may have others.
    found = (texts.mapInArrow(_found_runs(length, gram, shared), "bucket long, run long, n long, text_key binary, first long, strings long")
             .groupBy("bucket", "run").agg(F.sum("n").alias("n"), F.min(F.struct("text_key", "first", "strings")).alias("place"))).checkpoint()
    mixed = (found.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 and least = 1").select("bucket", F.lit(True).alias("mixed")))
    repeated = found.join(mixed, "bucket", "left").where("mixed or n > 1").select("run", "n", "place.*", "mixed")

    spoken = repeated.where("mixed").groupBy("text_key").agg(F.collect_list(F.struct("run", "n", "first", "strings")).alias("runs"))
    strings = (packed_texts(texts, spoken, "text_key").dropDuplicates(["text_key"])
               .mapInArrow(_strings(length), "string long, run long, at short, open boolean").repartition("string"))
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    partly = strings.where("open").join(twice, "string").groupBy("run").agg(F.collect_list("at").alias("at"))
    marked = (repeated.where("n > 1").select("run", F.lit(None).cast("array<smallint>").alias("at"))
              .unionByName(partly)).checkpoint()

    single = copies.where((F.col("copies") == 1) & (F.col("n_bytes") >= length)).select("text_key")
    maps = (context.broadcast(Bitmap(marked.select("run"))),
            context.broadcast(Bitmap(single.select(F.xxhash64("text_key").alias("h")))))
    marks = (texts.select("text_key", F.xxhash64("text_key").alias("h"), "text")
             .mapInArrow(_marked_runs(length, gram, *maps), "text_key binary, run long, first long, strings long")
             .join(marked, "run").join(single, "text_key")
             .groupBy("text_key").agg(F.collect_list(F.struct("first", "strings", "at")).alias("marks")).checkpoint())
    changed = packed_texts(texts, marks, "text_key").mapInArrow(
        _removed(length), "text_key binary, n_removed long, n_spans long, kept_sha256 string")

    lost = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return (light.join(copies.select("text_key", "copies"), "text_key").join(changed, "text_key", "left").select(
        id_col, "n_bytes",
        F.when(lost, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(lost, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(lost, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "whole")).alias("kept_sha256")))
