"""Toxic passages as maximal scoring segments of token log-odds.

*Model.* From labelled documents, each word and each word beginning gets the
log-odds of appearing in toxic rather than in clean documents, with Dirichlet
priors centred on its frequency in both together. Those whose log-odds stand
out from their standard error are kept; every other word costs ``GAP``.

*Search.* One linear scan over the scores of a text finds all its maximal
scoring segments. Runs of ordinary words are one negative step, so the scan
only visits words of the model.

*Calibration.* The best of the segments of ``n`` clean words follows an
extreme-value law with ``P(S >= s) = 1 - exp(-K n exp(-decay s))``. A segment
counts ``decay * s - ln(K n)``, the log of how unexpected it is. The sum over
a text's significant segments becomes a probability by a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm import words as W
from thali.llm.rows import text_key

#: Labelled documents that a model is fitted on, at most.
MOST_LABELLED = 20_000
#: Words and beginnings in a model, at most: those with the strongest evidence.
MOST_FEATURES = 50_000
#: Pseudo-documents of the prior, standard errors and documents that a feature needs.
PRIOR, SURE, LEAST_DOCUMENTS = 1.0, 3.0, 3
#: Bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (5, 6, 7)
GAP = 0.1
_FILTER_BITS = 20


def _features(w: W.Words) -> list[np.ndarray]:
    """Fingerprints of each word and of its beginnings; a beginning longer than the word is 0."""
    found = [w.hash]
    for size in BEGINNINGS:
        end = np.minimum(w.start + size, w.end)
        own = W.span_hashes(w.sums, w.start, end) ^ np.uint64(size)
        found.append(np.where(w.end - w.start >= size, own, np.uint64(0)))
    return found


@dataclass
class Model:
    """Feature fingerprints in order, their log-odds, and the calibration."""
    feature: np.ndarray
    score: np.ndarray
    decay: float = 1.0
    k: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[self.feature & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def scores(self, w: W.Words) -> np.ndarray:
        """Log-odds of each word: the highest of its features, or -GAP for words without any."""
        best = np.full(len(w.hash), -GAP)
        if len(self.feature):
            for feature in _features(w):
                at = np.flatnonzero(self.known[feature & np.uint64((1 << _FILTER_BITS) - 1)])
                place = np.minimum(np.searchsorted(self.feature, feature[at]), len(self.feature) - 1)
                hit = self.feature[place] == feature[at]
                np.maximum.at(best, at[hit], self.score[place[hit]])
            # A word repeated right after itself says nothing new.
            again = np.flatnonzero((w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])) + 1
            best[again] = -GAP
        return best


def maximal_segments(score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, sum)`` of a sequence, in order, in linear time.

    No segment can be extended or cut to score more, and they don't overlap.
    """
    total = np.concatenate(([0.0], np.cumsum(score)))
    # Start, end, sum before, sum after, and the nearest earlier segment with a lower sum before.
    open_: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(score > 0).tolist():
        start, end, low, high = at, at + 1, total[at], total[at + 1]
        while True:
            k = len(open_) - 1
            while k >= 0 and open_[k][2] >= low:
                k = open_[k][4]
            if k < 0 or open_[k][3] >= high:
                break
            start, low = open_[k][0], open_[k][2]
            del open_[k:]
        open_.append((start, end, low, high, k))
    return [(a, b, float(high - low)) for a, b, low, high, _ in open_]


def segments_of(w: W.Words, model: Model):
    """``(row, words in the row, segments)`` for each row that has any."""
    score = model.scores(w)
    for row in np.unique(w.row[score > 0]).tolist():
        a, b = w.bounds[row], w.bounds[row + 1]
        yield row, int(b - a), [(int(a + s), int(a + e), x) for s, e, x in maximal_segments(score[a:b])]


def surprise(segments: list, n_words: int, model: Model) -> float:
    """Sum over significant segments of how unexpected each is among ``n_words`` clean words."""
    return sum(max(0.0, model.decay * s - np.log(max(model.k * n_words, 1e-9))) for *_, s in segments)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", most_labelled: int = MOST_LABELLED) -> Model:
    """A model from ``labels`` (id, 0 or 1) and the texts they belong to.

    At most ``most_labelled`` labelled documents are used, chosen by a hash of
    the id. Equal texts count once. Rows with a NULL id or label are left out.
    Without labels of both kinds, the model finds nothing.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_labelled).checkpoint())
    # At most most_labelled pairs of numbers: small enough for every task.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
              .join(F.broadcast(chosen), "id").withColumn("key", text_key())
              .dropDuplicates(["key"]).select("text", "label").checkpoint())

    def document_counts(batches):
        for batch in batches:
            label = batch.column("label").to_numpy()
            for texts in W.slices(batch.column("text")):
                w = W.words(texts, W.LETTERS)
                once = [W.mix(f) ^ (w.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for f in _features(w)]
                keep = [np.unique(o, return_index=True)[1] for o in once]
                feature = np.concatenate([f[k] for f, k in zip(_features(w), keep)])
                toxic = np.concatenate([label[texts.first_row + w.row[k]] for k in keep])
                feature, which = np.unique(feature, return_inverse=True)
                n, y = np.bincount(which), np.bincount(which, toxic).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(feature.view(np.int64)), pa.array(y), pa.array(n - y)], ["f", "toxic", "clean"])

    toxic, clean = (int(x or 0) for x in sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first())
    nothing = Model(np.zeros(0, np.uint64), np.zeros(0))
    if not toxic or not clean:
        return nothing
    counts = (sample.mapInArrow(document_counts, "f long, toxic long, clean long").where("f <> 0")
              .groupBy("f").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    odds = lambda n, total: F.log((F.col(n) + PRIOR * share) / (total + PRIOR - F.col(n) - PRIOR * share))
    error = F.sqrt(1 / (F.col("toxic") + PRIOR * share) + 1 / (F.col("clean") + PRIOR * share))
    found = (counts.where(F.col("toxic") >= LEAST_DOCUMENTS)
             .withColumn("score", odds("toxic", toxic) - odds("clean", clean))
             .withColumn("z", F.col("score") / error).where((F.col("z") > 0) & (F.col("score") * F.sqrt("toxic") > SURE))
             .where("score > 1").orderBy(F.desc("z"), "f").limit(MOST_FEATURES).select("f", "score").toPandas())
    feature = found["f"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(feature)
    return _calibrated(Model(feature[order], found["score"].to_numpy(float)[order]), sample)


def _calibrated(model: Model, sample: DataFrame) -> Model:
    """Fit the extreme-value law to the clean documents, then the logistic curve to all."""
    def best(batches):
        for batch in batches:
            label = batch.column("label").to_numpy()
            for texts in W.slices(batch.column("text")):
                w = W.words(texts, W.LETTERS)
                top, n = np.zeros(len(texts)), np.diff(w.bounds)
                scores = [[] for _ in range(len(texts))]
                for row, _, segments in segments_of(w, model):
                    scores[row] = [s for *_, s in segments]
                    top[row] = max(scores[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(label[texts.first_row:texts.first_row + len(texts)]), pa.array(n), pa.array(top), pa.array(scores, pa.list_(pa.float64()))],
                    ["label", "n", "top", "scores"])

    # As many rows as the bounded sample has, without texts.
    rows = sample.mapInArrow(best, "label int, n long, top double, scores array<double>").toPandas()
    clean = rows[(rows["label"] == 0) & (rows["n"] > 0)]
    hit = clean[clean["top"] > 0]
    # Maximum likelihood of an exponential tail, and K so that clean texts reach a positive score as often as seen.
    model.decay = float(np.clip(1 / max(hit["top"].mean(), 1e-9), 0.2, 2.0)) if len(hit) else 1.0
    model.k = float(max(len(hit), 1) / max(clean["n"].sum(), 1))
    x = np.array([surprise([(0, 0, s) for s in scores], n, model) for scores, n in zip(rows["scores"], rows["n"])])
    x, y, weight = np.log1p(x), rows["label"].to_numpy(float), np.zeros(2)
    design = np.stack([np.ones_like(x), x], 1)
    for _ in range(50):  # Newton steps of a logistic regression with a weak ridge, which keeps it convex
        p = 1 / (1 + np.exp(-design @ weight))
        gradient = design.T @ (y - p) - 1e-2 * weight
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
        weight += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    model.offset, model.slope = float(weight[0]), float(max(weight[1], 0))
    return model


def score_texts(column: pa.Array, model: Model) -> tuple[np.ndarray, list[list[dict]]]:
    """The probability of being toxic and the significant passages (byte ranges) of each text."""
    x, passages = np.zeros(len(column)), [[] for _ in range(len(column))]
    for texts in W.slices(column):
        w = W.words(texts, W.LETTERS)
        for row, n, segments in segments_of(w, model):
            x[texts.first_row + row] = surprise(segments, n, model)
            begin = texts.offsets[row]
            passages[texts.first_row + row] = [
                {"start": int(w.start[a] - begin), "end": int(w.end[b - 1] - begin), "score": s}
                for a, b, s in segments if surprise([(a, b, s)], n, model) > 0]
    return 1 / (1 + np.exp(-(model.offset + model.slope * np.log1p(x)))), passages


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc id, score, n_passages, passages)`` for each row of ``docs``.

    ``score`` is the probability that the text is toxic; ``passages`` holds
    the byte range and score of every significant passage. NULL and empty
    texts have no passages and the score of a text without any. Repeated rows
    score alike, an empty table gives an empty result, other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            score, passages = score_texts(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(score), pa.array([len(p) for p in passages], pa.int64()), pa.array(passages, pa.list_(passage))],
                ["id", "score", "n_passages", "passages"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double, n_passages long, passages array<struct<start: long, end: long, score: double>>")
            .withColumnRenamed("id", id_col))


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose score is below ``threshold``."""
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(text_col), model)[0] < threshold))
    return docs.mapInArrow(run, docs.schema)
