"""A bitmap of hashed keys, to leave most rows out before they are shuffled for a join.

The bitmap has a fixed size, so it can be given to every task whatever the
number of keys. It never leaves out a row that has its key; the more keys there
are, the more other rows pass, which the join that follows removes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


class Bitmap:
    def __init__(self, keys: DataFrame):
        """``keys``: one column of 64-bit hashes."""
        place = F.pmod(F.col(keys.columns[0]), F.lit(BITS)) + 1
        # Rows of 4 KB each for 32,768 bits: 4 MB at most.
        parts = keys.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
        self.bits = np.zeros(BITS // 8, np.uint8)
        for part in parts:
            found = np.frombuffer(bytes(part["bits"]), np.uint8)
            self.bits[(part["k"] - 1) * 4096:(part["k"] - 1) * 4096 + len(found)] = found

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.view(np.uint64) & np.uint64(BITS - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def pack(texts: pa.Array) -> pa.Array:
    """Each text as Zstandard-compressed bytes after its length; NULL as an empty text."""
    raw = [t.encode() for t in texts.fill_null("").to_pylist()]
    return pa.array([len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in raw], pa.binary())


def unpack(packed: pa.Array) -> pa.Array:
    return pa.array([pa.decompress(p[8:], int.from_bytes(p[:8], "little"), "zstd", asbytes=True) if p[:8] != bytes(8) else b""
                     for p in packed.to_pylist()], pa.large_binary()).cast(pa.large_string())


def packed_texts(texts: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``wanted`` (with column ``key``) joined to the packed text of a row of ``texts`` (key, text) with that key."""
    bitmap = texts.sparkSession.sparkContext.broadcast(Bitmap(wanted.select(F.xxhash64(key).alias("h"))))

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(bitmap.value.may_hold(batch.column("h").to_numpy(zero_copy_only=False))))
            yield pa.RecordBatch.from_arrays([batch.column(key), pack(batch.column("text"))], [key, "packed"])

    found = texts.select(key, F.xxhash64(key).alias("h"), "text").mapInArrow(run, f"{key} binary, packed binary")
    return wanted.join(found, key)
