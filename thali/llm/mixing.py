"""Mix sources to target weights by entropy balancing.

Every document gets a rate ``min(most, exp(b * size))``, with ``b`` of its
source: of all rates up to ``most`` that reach the source's token target, these
stay closest to taking each document once, in relative entropy. The convex dual
is solved by Newton steps, each one aggregation over the lengths that occur, for
all sources at once. Rates are then rounded to whole copies so that the tokens
taken follow the tokens wanted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.llm.rows import row_key, word_count

BLOCK_ROWS = 5_000
TOLERANCE = 1e-9


def source_targets(sources: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources`` (source, total, documents).

    Weights go to the sources in code point order, NULL last, and repeat. The
    targets share the sum of all totals by weight, but none exceeds ``most``
    times its source's total; what that leaves goes to the others by weight.
    """
    # Range partitions numbered from a stored table: sources are never ordered in one task.
    ranged = (sources.repartitionByRange(F.col("source").isNull(), F.col("source"))
              .sortWithinPartitions(F.col("source").isNull(), F.col("source"))
              .withColumn("__id", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("__id", 33)
    starts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)).alias("__start"))
    place = F.col("__start") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    weighted = (ranged.withColumn("__part", part).join(starts, "__part")
                .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                                   (place % len(weights) + 1).cast("int")))
                .select(*sources.columns, "weight").checkpoint())
    cap, total = F.col("total") * most, float(sources.agg(F.sum("total")).first()[0] or 0)
    level, capped = 0.0, None
    while True:  # each turn adds sources to those at their cap, or ends
        full = F.col("weight") * level >= cap
        n, used, weight = weighted.agg(F.count_if(full), F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
                                       F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n == capped or not weight:
            break
        capped, level = n, (total - used) / weight
    return weighted.select(*sources.columns, F.least(cap, F.col("weight") * level).alias("target"))


def document_rates(docs: DataFrame, sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` and ``rate`` to ``docs`` (source, size, ...), given ``sources`` (source, total, target).

    A source that is to give more than it has takes its long documents more
    often, one that is to give less takes them more rarely. Documents without
    words have rate 1, and all of a source without a target have rate 0.
    """
    # Rates depend on the length alone, so documents of equal length are counted once.
    lengths = docs.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # No length is under 1: at b = log(most) every document is at its cap, at b = 2 log(target / total) too little is taken.
    top, share = F.lit(float(np.log(most))), F.col("target") / F.col("total")
    dual = (sources.where("target > 0").select(
        F.col("source").alias("__source"), "target",
        F.when(share >= most * (1 - TOLERANCE), top).otherwise(0.0).alias("b"),
        F.least(2 * F.log(share), F.lit(0.0)).alias("low"), top.alias("high"), F.lit(float("inf")).alias("error")).checkpoint())
    tilt = F.col("b") * F.col("size")
    rate = F.exp(F.least(top, tilt))
    while (dual.agg(F.max("error")).first()[0] or 0.0) >= 1e-6:
        tokens = F.col("n") * F.col("size") * rate
        sums = (lengths.join(dual, F.col("source").eqNullSafe(F.col("__source")))
                .groupBy("__source", "target", "b", "low", "high")
                .agg(F.sum(tokens).alias("taken"), F.sum(F.when(tilt <= top, tokens * F.col("size")).otherwise(0.0)).alias("slope")))
        error = F.abs(F.col("taken") / F.col("target") - 1)
        short = F.col("taken") < F.col("target")
        # The logarithm of the tokens taken is nearly straight in b; a step that leaves the bounds halves them instead.
        step = F.when((F.col("slope") > 0) & (F.col("taken") > 0),
                      F.col("b") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope"))
        dual = (sums.select("__source", "target", "b", error.alias("error"), step.alias("step"),
                            F.when(short, F.col("b")).otherwise(F.col("low")).alias("low"),
                            F.when(short, F.col("high")).otherwise(F.col("b")).alias("high"))
                .select("__source", "target", F.when(F.col("error") < 1e-6, F.col("b"))
                        .when(F.col("step").between(F.col("low"), F.col("high")), F.col("step"))
                        .otherwise((F.col("low") + F.col("high")) / 2).alias("b"), "low", "high", "error").checkpoint())
    found = dual.select("__source", "target", "b")
    return (docs.join(found, F.col("source").eqNullSafe(F.col("__source")), "left")
            .select(*docs.columns, F.coalesce("target", F.lit(0.0)).alias("target"), F.when(F.col("b").isNotNull(), rate).otherwise(0.0).alias("rate")))


def whole_copies(size: np.ndarray, rate: np.ndarray, most: int) -> np.ndarray:
    """Copies of each document, so that ``sum(copies * size)`` comes near ``sum(rate * size)``.

    From the largest document to the smallest, a rate is rounded up or down,
    whichever brings the running sum closer; what remains is made up by single
    copies of documents that fit, up to ``most`` of each.
    """
    copies, due = np.zeros(len(size), np.int64), 0.0
    low, high = np.floor(rate + 1e-9), np.minimum(np.ceil(rate - 1e-9), most)
    for i in range(len(size)):
        due += rate[i] * size[i]
        copies[i] = low[i] if size[i] == 0 else min(max(round(due / size[i]), low[i]), high[i])
        due -= copies[i] * size[i]
    for i in range(len(size)):
        if 0 < size[i] < 2 * abs(due) and 0 <= copies[i] + np.sign(due) <= most:
            copies[i] += int(np.sign(due))
            due -= np.sign(due) * size[i]
    return copies


def mix_sources(docs: DataFrame, weights: tuple = (5, 2, 1), most: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Copies of each document: ``(doc id, row_key, source, size, source_size, target, rate, copies)``.

    Size is the number of words. One row per input row; documents without
    words are taken once, or not at all if their source has no words to give. NULL is a source
    of its own, repeated rows count separately, an empty table gives an empty
    result, and reruns agree. No document is taken more than ``most`` times.
    """
    sized = docs.select(F.col(id_col).alias("id"), row_key(text_col, id_col).alias("row_key"),
                        F.col(source_col).alias("source"), word_count(text_col).alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("documents"))
    sources = source_targets(sources, weights, float(most)).checkpoint()
    rated = document_rates(sized, sources, float(most))
    extent = sources.select(F.col("source").alias("__source"), F.col("total").alias("source_size"), "documents")
    rated = rated.join(extent, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)

    def rounded(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "row_key"], ascending=[False, True], ignore_index=True)
        return block.assign(copies=whole_copies(block["size"].to_numpy(float), block["rate"].to_numpy(float), most))

    rated = rated.withColumn("block", F.pmod(F.xxhash64("row_key"), blocks)).drop("documents")
    kind = docs.schema[id_col].dataType.simpleString()
    out = rated.groupBy("source", "block").applyInPandas(
        rounded, f"id {kind}, row_key binary, source string, size long, target double, rate double, "
                 "source_size long, block long, copies long")
    return out.drop("block").withColumnsRenamed({"id": id_col, "source": source_col})


def mixed(docs: DataFrame, weights: tuple = (5, 2, 1), most: int = 3, id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with all columns, each row repeated as often as ``mix_sources`` takes it (0 to ``most`` times)."""
    copies = (mix_sources(docs, weights, most, id_col, text_col, source_col)
              .groupBy(F.col("row_key").alias("__row"), F.col(source_col).alias("__source"))
              .agg(F.max("copies").alias("__copies")).where("__copies > 0"))
    keyed = docs.withColumn("__row", row_key(text_col, id_col))
    return (keyed.join(copies, (keyed["__row"] == copies["__row"]) & keyed[source_col].eqNullSafe(copies["__source"]))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns))
