"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its distinct word shingles. Its signature keeps 16
bits of each of ``4 m`` minimum hashes, cut into ``m`` chunks of four. Two
signatures that differ in fewer than ``2 m`` places must, by the pigeonhole
principle, have a chunk with at most one difference, so every document is
filed once for each chunk and each place that may be wrong, under the other
three values. ``m`` is chosen so that a pair at the wanted similarity exceeds
that distance with a probability below ``MISS``. Sets whose sizes alone rule a
link out are filed apart.

A bucket of ``k`` documents is never turned into ``k * k`` pairs. Documents
with equal sets are one node. The pivot of a bucket is its node with the most
bucket mates overall, which in a group of copies is the one closest to all
others. Nodes are first compared with the pivots that most of their buckets have,
and joined into components. What is then
left are buckets that hold more than one component, mostly of documents that have a passage in common and little else.
Their nodes are filed anew under their rarest shingles, as many as two sets must
have for a link to be sure to share one, and those outside a shingle's largest
component are compared with its others. Pairs whose bitmap sketches differ in
more bits than a link allows their sets to differ are dropped, which loses none;
every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.llm import words as W
from thali.llm.membership import Bitmap, packed_texts, unpack
from thali.llm.rows import kept, row_key
from thali.operators.components import connected_components

MISS = 1e-5
#: Pivots that a node is compared with: those of most of its buckets.
NEAREST = 6
#: Bits of the sketch that tells how far apart two sets are at least.
SKETCH = 2048
#: A shingle is the rarer the fewer of these numbers of nodes it exceeds.
OFTEN = (1, 4, 16, 64, 256)
#: Set sizes within this factor share a class.
SIZE_STEP = 1.5


def chunk_count(similarity: float) -> int:
    """The fewest chunks for which a pair of this similarity is missed with probability < MISS."""
    for m in range(2, 64):
        n = 4 * m
        if sum(comb(n, k) * (1 - similarity) ** k * similarity ** (n - k) for k in range(2 * m, n + 1)) < MISS:
            return m
    raise ValueError(f"similarity {similarity} is too low for this index")


def _signatures(shingle_words: int, chunks: int):
    seeds = W.mix(np.arange(1, 4 * chunks + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for batch in batches:
            out = {"n_shingles": [], "node": [], "signature": []}
            for texts in W.slices(batch.column("text")):
                row, value = W.distinct(*W.shingles(W.words(texts), shingle_words))
                count = np.bincount(row, minlength=len(texts))
                first = np.searchsorted(row, np.flatnonzero(count))
                sets, signature = np.zeros((len(texts), 2), np.uint64), np.zeros((len(texts), len(seeds)), np.uint16)
                if len(row):
                    value = W.mix(value)
                    full = count > 0
                    sets[full, 0] = np.add.reduceat(value, first)
                    sets[full, 1] = np.add.reduceat(W.mix(value), first)
                    for k, seed in enumerate(seeds):
                        least = np.minimum.reduceat((value ^ (seed >> np.uint64(7))) * seed, first)
                        signature[full, k] = W.mix(least) & np.uint64(0xFFFF)
                bits = np.zeros((len(texts), SKETCH), bool)
                bits[row, value & np.uint64(SKETCH - 1)] = True
                out["n_shingles"].append(count)
                out["node"] += [r.tobytes() for r in sets]
                out["signature"] += [r.tobytes() + b.tobytes() for r, b in zip(signature, np.packbits(bits, 1))]
            if out["n_shingles"]:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("row_key"), pa.array(np.concatenate(out["n_shingles"]), pa.int64()),
                     pa.array(out["node"], pa.binary()), pa.array(out["signature"], pa.binary())],
                    ["id", "row_key", "n_shingles", "node", "signature"])
    return run


def _symbols(column: pa.Array, chunks: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimum hashes and the sketch of each signature."""
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return np.ascontiguousarray(raw[:, :8 * chunks]).view(np.uint16), raw[:, 8 * chunks:]


def _index_keys(chunks: int, similarity: float):
    """(key, node) for each chunk and each of its places that may differ, within a class of set sizes."""
    def size_class(n: np.ndarray) -> np.ndarray:
        return (np.log(n) / np.log(SIZE_STEP)).astype(np.int64)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            s = _symbols(batch.column("signature"), chunks)[0].astype(np.int64).reshape(-1, chunks, 4)
            keys = []
            for wrong in range(4):
                a, b, c = (s[:, :, i] for i in range(4) if i != wrong)
                keys.append(((np.arange(chunks) * 4 + wrong) << 48) | (a << 32) | (b << 16) | c)
            keys = np.stack(keys, 2).reshape(len(s), -1)
            nodes, size = batch.column("nid").to_numpy(), batch.column("n_shingles").to_numpy()
            # The smaller set of a link has at least this share of the larger, which is filed under all sizes down to it.
            own, least = size_class(size), size_class(np.maximum(size * (similarity - 0.005), 1))
            for down in range(int((own - least).max()) + 1):
                rows = own - down >= least
                filed = keys[rows] + ((own - down)[rows, None] << 56)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filed.reshape(-1)), pa.array(np.repeat(nodes[rows], 4 * chunks))], ["key", "nid"])
    return run


def _distances(chunks: int, similarity: float):
    """Keep pairs that differ in fewer than 2 * chunks places, and in no more shingles than a link allows."""
    allowed = (1 - similarity + 0.005) / (1 + similarity - 0.005)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                (a, bits_a), (b, bits_b) = (_symbols(batch.column(c), chunks) for c in ("sig_a", "sig_b"))
                far, apart = (a != b).sum(1), np.bitwise_count(bits_a ^ bits_b).sum(1, dtype=np.int64)
                near = (far < 2 * chunks) & (apart <= allowed * (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()))
                yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def _confirm(shingle_words: int, percent: int):
    """Keep pairs with 100 * |intersection| >= percent * |union| of their full shingle sets."""
    def run(batches):
        for batch in batches:
            (da, oa), (db, ob) = (W.text_column(unpack(batch.column(c))) for c in ("text_a", "text_b"))
            for row, end in W.row_ranges(np.diff(oa) + np.diff(ob)):
                sets = [(r << 52) | v.astype(np.int64) for r, v in (
                    W.distinct(*W.shingles(W.words(W.Texts(row, d[o[row]:o[end]], o[row:end + 1] - o[row])), shingle_words))
                    for d, o in ((da, oa), (db, ob)))]
                n = end - row
                both = np.bincount(np.intersect1d(*sets, assume_unique=True) >> 52, minlength=n)
                union = sum(np.bincount(s >> 52, minlength=n) for s in sets) - both
                yield batch.select(["a", "b"]).slice(row, n).filter(pa.array((100 * both >= percent * union) & (both > 0)))
    return run


def _node_shingles(shingle_words: int):
    """How many nodes of a batch hold each shingle."""
    def run(batches):
        for batch in batches:
            for texts in W.slices(unpack(batch.column("text"))):
                value, n = np.unique(W.distinct(*W.shingles(W.words(texts), shingle_words))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)], ["shingle", "n"])
    return run


def _rarest_shingles(shingle_words: int, percent: int, often):
    """The rarest shingles of each node, one more than a linked set may lack, and how many are as common or more so."""
    def run(batches):
        for batch in batches:
            nodes = batch.column("nid").to_numpy()
            for texts in W.slices(unpack(batch.column("text"))):
                row, value = W.distinct(*W.shingles(W.words(texts), shingle_words))
                level = sum(bitmap.value.may_hold(value).astype(np.int64) for bitmap in often)
                order = np.lexsort((W.mix(value), level, row))
                size = np.bincount(row, minlength=len(texts))
                place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                # A shingle of level 0 is in no other set.
                filed_at = (place <= np.repeat(size * (100 - percent) // 100, size)) & (level[order] > 0)
                filed = order[filed_at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[filed].view(np.int64)), pa.array(nodes[texts.first_row + row[filed]]),
                     pa.array(size[row[filed]]), pa.array((size[row] - place)[filed_at])], ["key", "nid", "size", "ahead"])
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of each document: ``(doc id, row_key, n_shingles, component_id)``, one row per input row.

    Words are split at ASCII white space and compared with A-Z in lower case.
    Texts of fewer than ``shingle_words`` words are one shingle. Documents
    are linked at a Jaccard similarity of ``similarity`` (whole per cents) or
    more, and grouped by these links; ``component_id`` is the smallest id of
    the group. NULL, empty and blank texts have no shingles and are linked
    with nothing: their component is their own id. Repeated rows share a
    group. An empty table gives an empty result; other columns are ignored.
    """
    return _grouped(docs, shingle_words, similarity, id_col, text_col).drop("component")


def _grouped(docs: DataFrame, shingle_words: int, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """``near_duplicates`` with ``component``, a number of the group that holds whatever the ids are; NULL without shingles."""
    spark, chunks, percent = docs.sparkSession, chunk_count(similarity), round(100 * similarity)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), row_key(text_col, id_col).alias("row_key"), F.col(text_col).alias("text"))
    signed = rows.mapInArrow(_signatures(shingle_words, chunks),
                             f"id {id_type}, row_key binary, n_shingles long, node binary, signature binary").checkpoint()
    nodes = (signed.where("n_shingles > 0").groupBy("node")
             .agg(F.min("id").alias("least_id"), F.min("row_key").alias("row_key"), F.min("signature").alias("signature"),
                  F.min("n_shingles").alias("n_shingles"))
             .withColumn("nid", F.monotonically_increasing_id()).checkpoint())

    keys = nodes.select("nid", "n_shingles", "signature").mapInArrow(_index_keys(chunks, similarity), "key long, nid long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keys.join(shared, "key").checkpoint()
    near = shared.select("nid").distinct().join(nodes, "nid")
    texts = (packed_texts(rows.select("row_key", "text"), near.select("nid", "row_key"), "row_key")
             .groupBy("nid").agg(F.first("packed").alias("text")).checkpoint())
    signatures = kept(near.select("nid", "n_shingles", "signature"))

    def within(pairs: DataFrame) -> DataFrame:
        side = lambda n: signatures.select(F.col("nid").alias(n), F.col("n_shingles").alias(f"n_{n}"), F.col("signature").alias(f"sig_{n}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_distances(chunks, similarity), "a long, b long")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda n: texts.select(F.col("nid").alias(n), F.col("text").alias(f"text_{n}"))
        return kept(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
                    .mapInArrow(_confirm(shingle_words, percent), "a long, b long"))

    def unsettled(links: DataFrame) -> DataFrame:
        """Nodes of buckets that hold several components of ``links``, with their component."""
        named = connected_components(links).toDF("nid", "component")
        members = (shared.join(named, "nid", "left")
                   .select("key", "nid", F.coalesce("component", "nid").alias("component"))).checkpoint()
        mixed = (members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                 .where("x < y").select("key"))
        return kept(members.join(mixed, "key").select("nid", "component").distinct())

    central = shared.groupBy("nid").agg(F.sum("n").alias("mates"))
    pivots = shared.join(central, "nid").groupBy("key").agg(F.max_by("nid", F.struct("mates", "nid")).alias("pivot"))
    pairs = (shared.join(pivots, "key").where("nid <> pivot").groupBy(F.col("nid").alias("a"), F.col("pivot").alias("b"))
             .agg(F.count(F.lit(1)).alias("n")).groupBy("a")
             .agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "b")), asc=False), 1, NEAREST).alias("nearest"))
             .select("a", F.explode("nearest").alias("p")).select("a", F.col("p.b").alias("b")))
    links = confirmed(within(pairs))
    left = unsettled(links)

    if not left.isEmpty():
        sets = texts.join(left, "nid", "left_semi").checkpoint()
        counts = (sets.select("text").mapInArrow(_node_shingles(shingle_words), "shingle long, n long")
                  .groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1").checkpoint())
        often = [spark.sparkContext.broadcast(Bitmap(counts.where(F.col("n") > n).select("shingle"))) for n in OFTEN]
        filed = kept(sets.mapInArrow(_rarest_shingles(shingle_words, percent, often), "key long, nid long, size long, ahead long")
                     .join(left, "nid"))
        sizes = filed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        largest = (sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                            F.count(F.lit(1)).alias("components")).where("components > 1"))
        outside = (filed.join(largest, "key").where("component <> largest")
                   .select(F.col("key").alias("shared"), F.col("nid").alias("a"), F.col("component").alias("ca"), F.col("size").alias("size_a"),
                           F.col("ahead").alias("ahead_a")))
        # From the first shingle that two sets share, both must go on for as long as a link needs.
        enough = f"{percent} * (size_a + size) <= {100 + percent} * least(ahead_a, ahead)"
        rest = (outside.join(filed, F.expr(f"shared = key and ca <> component and {enough}"))
                .select(F.least("a", "nid").alias("a"), F.greatest("a", "nid").alias("b")).distinct())
        links = links.unionByName(confirmed(within(rest)))

    named = kept(connected_components(links).toDF("nid", "component"))
    grouped = nodes.join(named, "nid", "left").select("node", "least_id", F.coalesce("component", "nid").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = grouped.join(smallest, "component").select("node", "component", "component_id")
    return (signed.join(groups, "node", "left")
            .select(F.col("id").alias(id_col), "row_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "component"))


def one_per_group(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, that are left when each group keeps one document.

    The one with the smallest id stays, one without an id only where no other
    has any. Ids need not be unique: only texts make a group. Rows without
    words have no duplicates and all stay, except rows that repeat both id and text.
    """
    found = _grouped(docs, shingle_words, similarity, id_col, text_col)
    grouped = found.where("n_shingles > 0").groupBy("component").agg(
        F.min_by("row_key", F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("row_key"))).alias("__row"))
    alone = found.where("n_shingles = 0").select(F.col("row_key").alias("__row"))
    stay = grouped.select("__row").unionByName(alone).distinct()
    first = Window.partitionBy("__row").orderBy(F.lit(1))
    return (docs.withColumn("__row", row_key(text_col, id_col)).join(stay, "__row")
            .withColumn("__copy", F.row_number().over(first)).where("__copy = 1").select(*docs.columns))
