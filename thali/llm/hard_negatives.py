"""Hard negatives for contrastive training, by the threshold algorithm over sorted component lists.

Vectors are dealt into blocks of bounded size. A block keeps, for every
dimension, its rows in the order of that component. An anchor reads these lists
from the end that its own component's sign favours, scores every row it meets
by the whole inner product, and stops once no unread row can reach the best
ones found. Blocks and packs of anchors meet one pair at a time, so memory does
not depend on the size of either table; the best of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 14
PACK_ANCHORS = 128
#: Places of each list read at first; every later reading goes four times as deep.
FIRST_DEPTH = 16
SCALE = 256
_LIMIT = 2.0 ** 62


def whole_components(column: pa.Array) -> np.ndarray:
    """Vectors as rows of ``floor(256 * x)``; a shorter vector ends in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = np.clip(np.floor(values * SCALE), -_LIMIT, _LIMIT)
    return out


class Block:
    """Rows with their sorted component lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, order: np.ndarray):
        self.ids, self.labels, self.vectors, self.order = ids, labels, vectors, order

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window of scores, the rows and scores of the ``k`` best ``wanted`` rows within it.

        Higher scores come first, ties by id. Every returned array has one row
        number and one score per column.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        best = [np.zeros((2, 0), np.int64) for _ in windows]
        unread, depth = np.ones(n, bool), 0
        while depth < n:
            deeper = min(n, max(FIRST_DEPTH, 4 * depth))
            met = np.zeros(n, bool)
            met[self.order[up, n - deeper:n - depth]] = True
            met[self.order[down, depth:deeper]] = True
            if deeper == n:  # an anchor of zeros reads no list; all rows score zero
                met[:] = True
            rows = np.flatnonzero(met & unread & wanted)
            unread &= ~met
            depth = deeper
            scores = (self.vectors[rows] @ anchor).astype(np.int64)
            limit = (self.vectors[self.order[up, n - depth], up] @ anchor[up]
                     + self.vectors[self.order[down, depth - 1], down] @ anchor[down])
            done = True
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                found = np.concatenate((best[w], np.stack((rows[inside], scores[inside]))), axis=1)
                if found.shape[1] > k:
                    # Rows below the k-th score can't return; ties at it are settled by id.
                    found = found[:, found[1] >= np.partition(found[1], -k)[-k]]
                best[w] = found[:, np.lexsort((self.ids[found[0]], -found[1]))[:k]]
                done &= bool(limit < low or (best[w].shape[1] == k and limit < best[w][1, -1]))
            if done:
                break
        return best


def _pack_block(batches):
    """All rows of a partition as one row: a block and its sorted lists."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    vectors = whole_components(pa.concat_arrays(rows.column("vector").chunks))
    order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
    peak = int(np.abs(vectors).max(initial=0))
    small = next(t for t in (np.int16, np.int32, np.int64) if peak <= np.iinfo(t).max)
    binary = lambda a: pa.array([np.ascontiguousarray(a).tobytes()], pa.binary())
    yield pa.RecordBatch.from_arrays(
        [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([vectors.shape[1]], pa.int32()),
         binary(rows.column("id").to_numpy()), binary(rows.column("label").to_numpy()),
         binary(vectors.astype(small)), binary(order)],
        ["block", "width", "ids", "labels", "vectors", "places"])


def _pack_anchors(batches):
    """The anchors of a partition in packs of bounded size."""
    for batch in batches:
        for at in range(0, batch.num_rows, PACK_ANCHORS):
            part = batch.slice(at, PACK_ANCHORS)
            yield pa.RecordBatch.from_arrays([pa.array([part.to_struct_array().to_pylist()], _PACK)], ["anchors"])


_PACK_SQL = ("anchors array<struct<id: bigint, label: bigint, vector: array<double>, "
             "windows: array<struct<place: int, low: bigint, high: bigint>>>>")
_PACK = pa.list_(pa.struct([
    ("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float64())),
    ("windows", pa.list_(pa.struct([("place", pa.int32()), ("low", pa.int64()), ("high", pa.int64())])))]))


def _search(same_label: bool, k: int):
    """Search every (block, pack of anchors) for the best rows of each anchor's windows."""
    def run(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                get = lambda name: batch.column(name)[r]
                ids, labels = (np.frombuffer(get(c).as_py(), np.int64) for c in ("ids", "labels"))
                width, n = get("width").as_py(), len(ids)
                stored = get("vectors").as_py()
                vectors = np.frombuffer(stored, f"i{len(stored) // (n * width) if width else 8}").reshape(n, width)
                order = np.frombuffer(get("places").as_py(), np.int32).reshape(width, n)
                pack = get("anchors").values
                anchors = whole_components(pack.field("vector"))
                common = min(width, anchors.shape[1])
                anchors = np.pad(anchors[:, :common], ((0, 0), (0, width - common)))
                # Floating point is fastest and exact as long as every sum stays within its whole numbers.
                largest = width * int(np.abs(vectors.astype(np.int64)).max(initial=0)) * int(np.abs(anchors).max(initial=0))
                kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
                block, anchors = Block(ids, labels, vectors.astype(kind), order), anchors.astype(kind)
                out = []
                for a, anchor in enumerate(pack.to_pylist()):
                    wanted = (labels == anchor["label"]) == same_label
                    if same_label:
                        wanted &= ids != anchor["id"]
                    windows = anchor["windows"]
                    found = block.best(anchors[a], wanted, [(w["low"], w["high"]) for w in windows], k)
                    out += [(anchor["id"], w["place"], int(ids[i]), int(s)) for w, rows in zip(windows, found) for i, s in rows.T]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[c] for o in out], t) for c, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    ["anchor_id", "place", "id", "score"])
    return run


def _best(index: DataFrame, blocks: int, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of all blocks for each window of each anchor, ranked from 1."""
    packs = anchors.repartition(max(1, -(-anchors.count() // PACK_ANCHORS))).mapInArrow(
        _pack_anchors, _PACK_SQL)
    # Every pack is repeated for every block, which Spark can't foresee: it must not take the pairs for a small table to broadcast.
    units = packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).hint("merge").join(index.hint("merge"), "block")
    found = units.mapInArrow(_search(same_label, k), "anchor_id long, place int, id long, score long")
    best_first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers only."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where(
        "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(F.forall("vector", number))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score in between.

    A score is the inner product of ``floor(256 * x)`` components, exact while
    it fits 64 bits. An anchor's positives are the ``positives`` best other rows
    of its label; a negative scores from ``low_percent`` to ``high_percent`` of
    the positive. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    ``anchors`` has the columns of ``vectors`` and is searched against all of
    it. Rows without id, label or vector, or with a missing or infinite
    component, take no part. Ties go to the smaller id. Repeated rows each take
    a rank of their own; a repeated anchor is searched once, with its smallest
    label and vector. Shorter vectors count as ending in zeros. Anchors without
    positives and empty tables give no rows; other columns are ignored.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    index = usable(vectors, id_col, vector_col, label_col).repartition(blocks).mapInArrow(
        _pack_block, "block int, width int, ids binary, labels binary, vectors binary, places binary").checkpoint()
    chosen = usable(anchors, id_col, vector_col, label_col).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").checkpoint()

    everything = F.array(F.struct(F.lit(0).alias("place"), F.lit(-1 << 63).cast("long").alias("low"),
                                  F.lit((1 << 63) - 1).cast("long").alias("high")))
    same = _best(index, blocks, chosen.withColumn("windows", everything), True, positives).select(
        F.col("anchor_id").alias("id"), F.col("rank").alias("place"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()

    # Bounds in whole numbers: the first score not below, and the last not above, the wanted share.
    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    window = F.struct("place", F.ceil(share(low_percent)).cast("long").alias("low"),
                      F.floor(share(high_percent)).cast("long").alias("high"))
    searched = chosen.join(same.groupBy("id").agg(F.collect_list(window).alias("windows")), "id")
    other = _best(index, blocks, searched.select("id", "label", "vector", "windows"), False, negatives)
    return other.select("anchor_id", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        same.withColumnRenamed("id", "anchor_id"), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
