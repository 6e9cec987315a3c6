"""Balanced shards by vector bin packing of bytes, tokens and rows.

Copies of one text form a group and go to one shard, so that a reader can drop
them locally. Groups are placed from the largest to the smallest, each where
the dot product of its share of (bytes, tokens, rows) with the shard's residual
capacity is highest.

Few groups can be large: at most ``3 * shards * FINE`` exceed one part in
``shards * FINE`` of a total, so these are placed first, together. All others
are dealt into blocks of bounded size that are packed at the same time, each
into its part of the capacity that the large groups left. A group too large
for an even result is split into pieces first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.llm.rows import text_bytes, text_key, word_count

#: Groups above 1 / (shards * SPLIT) of a total are split; above 1 / (shards * FINE) they are placed first.
SPLIT, FINE = 4, 500
BLOCK_GROUPS = 20_000
BLOCK_ROWS = 100_000
SIZES = ["bytes", "tokens", "rows"]


def place(sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """The shard of each group: the highest dot product with residual capacity, largest group first.

    ``sizes`` is (groups, dimensions), ``capacity`` (shards, dimensions). A
    shard whose bytes would overflow is taken only when all would.
    """
    left, shard = capacity.astype(float).copy(), np.zeros(len(sizes), np.int64)
    scale = np.maximum(capacity.sum(0), 1e-9)
    sizes, left = sizes / scale, left / scale
    for i in np.lexsort((-sizes.sum(1), -sizes[:, 0])):
        score = left @ sizes[i]
        fits = left[:, 0] >= sizes[i, 0]
        shard[i] = np.argmax(np.where(fits, score, -np.inf)) if fits.any() else np.argmax(left[:, 0])
        left[shard[i]] -= sizes[i]
    return shard


def _packed(groups: DataFrame, shards: int) -> DataFrame:
    """``groups`` (text_key, piece, bytes, tokens, rows) with a shard for each."""
    n, *total = groups.agg(F.count(F.lit(1)), *(F.sum(c) for c in SIZES)).first()
    if not n:
        return groups.select("text_key", "piece", F.lit(0).alias("shard"))
    total = np.array([float(t) for t in total])
    is_large = F.greatest(*(F.col(c) / F.lit(max(t, 1.0)) for c, t in zip(SIZES, total))) > 1 / (shards * FINE)
    large = groups.where(is_large).orderBy("text_key", "piece").toPandas()
    sizes = large[SIZES].to_numpy(float).reshape(-1, 3)
    large["shard"] = place(sizes, np.tile(total / shards, (shards, 1)))
    used = np.array([sizes[large["shard"] == s].sum(0) for s in range(shards)])
    room = np.maximum(total / shards - used, 0)
    room = room / np.maximum(room.sum(0), 1e-9)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["text_key", "piece"], ignore_index=True)
        own = block[SIZES].to_numpy(float)
        return block[["text_key", "piece"]].assign(shard=place(own, room * own.sum(0)))

    blocks = int(n // BLOCK_GROUPS + 1)
    small = (groups.where(~is_large).groupBy(F.pmod(F.xxhash64("text_key", "piece"), F.lit(blocks)))
             .applyInPandas(pack, "text_key binary, piece int, shard int"))
    if not len(large):
        return small
    rows = [(bytes(k), int(p), int(s)) for k, p, s in zip(large["text_key"], large["piece"], large["shard"])]
    return small.unionByName(groups.sparkSession.createDataFrame(rows, "text_key binary, piece int, shard int"))


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (0 to shards - 1).

    Bytes are those of the UTF-8 text plus one for its end, tokens are words.
    NULL texts count as empty and form one group with empty ones. A group too
    large for an even result is split by document id; rows that repeat both id
    and text stay together. An empty table gives an empty result. An input
    column named ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    by_id = F.xxhash64(F.col(id_col))
    rows = docs.select(text_key(text_col).alias("text_key"), by_id.alias("by_id"), text_bytes(text_col).alias("bytes"),
                       word_count(text_col).alias("tokens")).checkpoint()
    total = rows.agg(F.sum("bytes"), F.sum("tokens"), F.count(F.lit(1))).first()
    groups = rows.groupBy("text_key").agg(F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"),
                                          F.count(F.lit(1)).alias("rows"))
    share = F.greatest(*(F.col(c) / F.lit(float(max(t or 0, 1))) for c, t in zip(SIZES, total)))
    # At most 3 * shards * SPLIT groups can be this large, so this table is small whatever the input.
    split = (groups.withColumn("pieces", F.least("rows", F.ceil(share * shards * SPLIT)).cast("int"))
             .where("pieces > 1").select("text_key", "pieces").checkpoint())

    def pieced(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(split.toDF("__key", "__pieces")), "__key", "left").withColumn(
            "__piece", F.pmod("__by_id", F.coalesce("__pieces", F.lit(1))).cast("int"))

    rows = pieced(rows.withColumnsRenamed({"text_key": "__key", "by_id": "__by_id"}))
    items = rows.groupBy(F.col("__key").alias("text_key"), F.col("__piece").alias("piece")).agg(
        F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).checkpoint()
    placed = _packed(items, shards).toDF("__key", "__piece", "__shard").checkpoint()
    keyed = pieced(docs.withColumns({"__key": text_key(text_col), "__by_id": by_id}))
    return keyed.join(placed, ["__key", "__piece"]).select(*docs.columns, F.col("__shard").alias("shard"))


def numbered(sharded: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: the rows of each shard numbered from 0 without gaps.

    Rows are numbered in blocks of bounded size, and a block starts where the
    ones before it end, so a shard is never sorted in one task.
    """
    blocks = int(sharded.count() // BLOCK_ROWS + 1)
    dealt = sharded.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    counts = dealt.groupBy("shard", "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("shard", "__block").orderBy(*order)
    return (dealt.withColumn("__at", F.row_number().over(within)).join(starts, ["shard", "__block"])
            .withColumn("slot", F.col("__start") + F.col("__at") - 1).drop("__block", "__at", "__start"))
