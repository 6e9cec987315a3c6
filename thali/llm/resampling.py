"""Quality selection by importance resampling of hashed n-gram models.

Two generative models describe texts as bags of words and word pairs hashed to
``BUCKETS`` buckets: one of all documents, one of the target, documents
labelled good. The logarithm of a document's importance weight is the sum of
the log-ratio of the two over its n-grams. Adding Gumbel noise and keeping the
highest values draws documents without replacement in proportion to weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm import words as W
from thali.llm.rows import row_key

BUCKETS = 10_000
#: Labelled documents that the target model is fitted on, at most.
MOST_LABELLED = 20_000
SMOOTHING = 1.0
#: Rows among which the last selected value is found by sorting.
FEW = 10_000


def _ngrams(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    w = W.words(texts, W.WORDS_AND_SIGNS)
    pair = np.flatnonzero(w.row[1:] == w.row[:-1])
    pairs = W.mix(w.hash[pair] * np.uint64(3) + w.hash[pair + 1])
    return (np.concatenate((w.row, w.row[pair])),
            (np.concatenate((w.hash, pairs)) % np.uint64(BUCKETS)).astype(np.int64))


def ngram_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each bucket over all of ``docs``."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                total += np.bincount(_ngrams(texts)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(BUCKETS, SMOOTHING)
    counts[rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return np.log(counts / counts.sum())


def threshold_of_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest value of a column of doubles, found by narrowing quantiles."""
    (column,) = values.columns
    low, high, above = float("-inf"), float("inf"), 0
    while True:
        inside = values.where((F.col(column) >= low) & (F.col(column) <= high))
        n = inside.count()
        if n <= FEW or low == high:
            return inside.orderBy(F.desc(column)).limit(k - above).agg(F.min(column)).first()[0]
        share = 1 - (k - above) / n
        bounds = inside.agg(F.percentile_approx(column, [max(share - 0.01, 0.0), min(share + 0.01, 1.0)], 1000)).first()[0]
        new = max(low, bounds[0]), min(high, bounds[1])
        over, within = inside.agg(F.count_if(F.col(column) > new[1]), F.count_if(F.col(column).between(*new))).first()
        if (low, high) == new or not over < k - above <= over + within:
            return inside.orderBy(F.desc(column)).limit(k - above).agg(F.min(column)).first()[0]
        (low, high), above = new, above + over


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "quality", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``(doc id, log_weight, priority, kept)`` for each row of ``docs``.

    Keeps ``share`` of the rows; by default the share of good ones among the
    labels. The target model is fitted on at most ``most_labelled`` labelled
    documents, chosen by a hash of the id. The same seed gives the same draw.
    NULL and empty texts have weight 1 (logarithm 0); rows that repeat id and
    text share their noise, so they are kept or left together. An empty table
    gives an empty result; without good labels the target is the corpus itself.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_labelled).checkpoint())
    good, known = (int(x or 0) for x in chosen.agg(F.sum("label"), F.count(F.lit(1))).first())
    share = (good / known if known else 1.0) if share is None else share
    raw = ngram_model(docs, text_col)
    # At most most_labelled ids: small enough for every task.
    target = ngram_model(docs.join(F.broadcast(chosen.where("label = 1").select(F.col("id").alias(id_col))), id_col, "left_semi"),
                         text_col) if good else raw
    ratio = target - raw
    kind = docs.schema[id_col].dataType.simpleString()

    def weigh(batches):
        for batch in batches:
            weights = []
            for texts in W.slices(batch.column("text")):
                row, bucket = _ngrams(texts)
                weights.append(np.bincount(row, ratio[bucket], len(texts)).astype(float))
            if weights:
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row_key"), pa.array(np.concatenate(weights))],
                                                 ["id", "row_key", "log_weight"])

    uniform = (F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    weighed = (docs.select(F.col(id_col).alias("id"), row_key(text_col, id_col).alias("row_key"), F.col(text_col).alias("text"))
               .mapInArrow(weigh, f"id {kind}, row_key binary, log_weight double")
               .select("id", "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("priority")).checkpoint())
    k = round(share * weighed.count())
    least = threshold_of_largest(weighed.select("priority"), k) if k else float("inf")
    return weighed.withColumn("kept", F.col("priority") >= least).withColumnRenamed("id", id_col)
