"""Benchmark passages in documents, by SimHash of item-sized windows.

Every item of ``n`` words is compared with windows of ``n`` words. A window's
fingerprint is the SimHash of its shingles, weighted by their length. Items are
indexed by each of the fingerprint's ``BLOCKS`` blocks of eight bits: a window
within ``RADIUS`` bits of an item must agree with it in at least one block up
to ``RADIUS // BLOCKS`` bits, so looking up the near values of every block
finds all of them. The exact weighted similarity of the shingles decides.

A window can't be similar to an item unless its shingles of items weigh as much
as most of that item, so only such windows are fingerprinted. Items are taken in blocks of
bounded size, each of which is held against all documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm import words as W

BLOCKS = 8
#: Similarity 0.8 differs in 10 of 64 bits on average; 23 is more than four standard deviations above.
RADIUS = 23
ITEM_BLOCK_BYTES = 8 << 20
_POPCOUNT = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def _chained(w: W.Words, size: int) -> np.ndarray:
    """Fingerprint of the ``size`` words that begin at each word; meaningless across rows."""
    total = np.zeros(len(w.hash), np.uint64)
    for k in range(min(size, len(w.hash))):
        total[:len(total) - k] = total[:len(total) - k] * np.uint64(0xD6E8FEB86659FD93) + w.hash[k:]
    return W.mix(total)


def _weights(w: W.Words, size: int) -> np.ndarray:
    last = np.minimum(np.arange(len(w.end)) + size - 1, len(w.end) - 1)
    return np.maximum(w.end[last] - w.start, 1).astype(float)


def simhash(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Eight bytes: the sign of the weighted sum of each bit."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(float) * 2 - 1
    return np.packbits(weights @ bits > 0)


class ItemIndex:
    """Items of one block, by their number of words and by the blocks of their fingerprints."""

    def __init__(self, ids: list, texts: list[str], shingle_words: int, similarity: float):
        self.similarity, self.by_length = similarity, {}
        column, lengths = pa.array(texts, pa.string()), {}
        for part in W.slices(column):
            w = W.words(part, W.ALPHANUMERIC)
            for row in range(len(part)):
                a, b = w.bounds[row], w.bounds[row + 1]
                if b > a:
                    size = min(shingle_words, b - a)
                    value, weight = (f(w, size)[a:b - size + 1] for f in (_chained, _weights))
                    value, first = np.unique(value, return_index=True)
                    lengths.setdefault(int(b - a), []).append((ids[part.first_row + row], value, weight[first], simhash(value, weight[first])))
        for length, items in lengths.items():
            prints = np.array([i[3] for i in items])
            near = _POPCOUNT[np.arange(256, dtype=np.uint8)[:, None, None] ^ prints] <= RADIUS // BLOCKS
            self.by_length[length] = min(shingle_words, length), items, prints, near
        # Every shingle with the item lengths it belongs to, by shingle size.
        self.sizes = {}
        for size in {v[0] for v in self.by_length.values()}:
            pairs = sorted({(int(x), n) for n, v in self.by_length.items() if v[0] == size for i in v[1] for x in i[1]})
            self.sizes[size] = np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs])

    def find(self, texts: W.Texts):
        """``(row, item id, first word, words, similarity)``: the best window of each item in each row."""
        w = W.words(texts, W.ALPHANUMERIC)
        best: dict[tuple, tuple] = {}
        for size, (known, lengths) in self.sizes.items():
            if not len(w.hash):
                break
            value = _chained(w, size)
            at = np.searchsorted(known, value)
            last = w.bounds[w.row + 1] - size  # where the last shingle of the row begins
            hits = np.flatnonzero((known[np.minimum(at, len(known) - 1)] == value) & (np.arange(len(value)) <= last))
            if not len(hits):
                continue
            weight = _weights(w, size)
            owned = np.searchsorted(known, value[hits], "right")
            for length in np.unique(np.concatenate([lengths[a:b] for a, b in set(zip(at[hits].tolist(), owned.tolist()))])):
                self._windows(w, size, int(length), value, weight, hits, known, lengths, best)
        return [(row, item, *found) for (row, item), found in best.items()]

    def _windows(self, w, size, length, value, weight, hits, known, lengths, best):
        own = known[lengths == length]
        hits = hits[np.isin(value[hits], own)]
        span = length - size
        # Starts of windows that hold a hit, moved inside the row: the union of one range for each hit.
        first = w.bounds[w.row[hits]]
        last = np.maximum(w.bounds[w.row[hits] + 1] - length, first)
        covered = np.zeros(len(value) + 1, np.int64)
        np.add.at(covered, np.clip(hits - span, first, last), 1)
        np.add.at(covered, np.clip(hits, first, last) + 1, -1)
        starts = np.flatnonzero(np.cumsum(covered) > 0)
        ends = np.minimum(starts + span + 1, w.bounds[w.row[starts] + 1] - size + 1)
        held = np.zeros(len(value) + 1)
        held[hits + 1] = weight[hits]
        held = np.cumsum(held)
        _, items, prints, near = self.by_length[length]
        # What a window shares with an item weighs at least this share of the whole item.
        enough = held[ends] - held[starts] >= self.similarity * min(i[2].sum() for i in items) * (1 - 1e-9)
        for a, b in zip(starts[enough].tolist(), ends[enough].tolist()):
            mine, first = np.unique(value[a:b], return_index=True)
            mass = weight[a:b][first]
            own_print = simhash(mine, mass)
            found = near[own_print, :, np.arange(BLOCKS)].any(0)  # near in at least one block
            for i in np.flatnonzero(found & (_POPCOUNT[prints ^ own_print].sum(1) <= RADIUS)):
                item, values, weights, _ = items[i]
                both = mass[np.isin(mine, values, assume_unique=True)].sum()
                similarity = both / (mass.sum() + weights.sum() - both)
                key = int(w.row[a]), item
                if similarity >= self.similarity and similarity > best.get(key, (0, 0, 0.0))[2]:
                    best[key] = int(a - w.bounds[w.row[a]]), int(b - a + size - 1), float(similarity)


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """The items in pandas frames of about ITEM_BLOCK_BYTES."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES + 1)
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()


def _index(items: pd.DataFrame, shingle_words: int, similarity: float) -> ItemIndex:
    return ItemIndex(items["item"].tolist(), items["text"].tolist(), shingle_words, similarity)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``(doc id, item id, first_word, n_words, similarity)``: where documents hold benchmark items.

    One row per document row and item found, with its most similar window.
    Words are letters and digits, without regard to the case of A-Z or to
    punctuation. NULL, empty and wordless texts and items match nothing;
    repeated rows are reported again; empty tables give an empty result.
    """
    id_kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"{id_col} {id_kind}, {item_col} {item_kind}, first_word long, n_words long, similarity double"
    found = None
    for items in _item_blocks(benchmark, item_col, "text"):
        index = docs.sparkSession.sparkContext.broadcast(_index(items, shingle_words, similarity))

        def run(batches, index=index):
            for batch in batches:
                ids = batch.column("id")
                for texts in W.slices(batch.column("text")):
                    rows = index.value.find(texts)
                    if rows:
                        row, *columns = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array([texts.first_row + r for r in row])), *(pa.array(list(c)) for c in columns)],
                            [id_col, item_col, "first_word", "n_words", "similarity"])

        part = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                      text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no item of ``benchmark``."""
    for items in _item_blocks(benchmark, item_col, "text"):
        index = docs.sparkSession.sparkContext.broadcast(_index(items, shingle_words, similarity))

        def run(batches, index=index):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for texts in W.slices(batch.column(text_col)):
                    clean[[texts.first_row + r[0] for r in index.value.find(texts)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
