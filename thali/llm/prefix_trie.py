"""The trie of conversation prefixes: which conversations begin alike, and what sharing their start saves.

Conversations are dealt into shards by ranges of their id. A shard indexes each
(position, turn) to the bitset of its conversations with that turn there, and
walks its trie depth first: a node's members intersected with the postings of
the next position are its children, their popcounts the members, and what no
posting takes are the conversations that end at the node. Shards then exchange
only nodes: each shard learns the totals of its own nodes, counts every node
once (in the shard of its smallest member) and adds up its subtrees.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm.rows import whole_text

#: A shard closes after the conversation that reaches either bound.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 15
ROOT = bytes(16)
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = pa.schema([
    ("shard", pa.int64()), ("place", pa.int32()), ("parent", pa.int32()), ("size", pa.int32()), ("depth", pa.int64()),
    ("node", pa.binary()), ("first", pa.int64()), ("members", pa.int64()), ("ended", pa.int64()), ("chars", pa.int64()),
    ("ends", pa.list_(pa.int64()))])
_NODE_SQL = ("shard long, place int, parent int, size int, depth long, node binary, first long, members long, ended long, "
             "chars long, ends array<long>")


def positions(bits: int) -> np.ndarray:
    """The places of the set bits, ascending."""
    if bits & (bits - 1) == 0:
        return np.array([bits.bit_length() - 1] if bits else [], np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8), bitorder="little"))


def shard_nodes(ids: np.ndarray, turns: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """The trie of one shard in depth-first order.

    ``ids`` ascend; ``turns`` has each conversation's turns as (digest, length).
    A node is (parent's place, size of its subtree, depth, prefix digest, first
    member, number of members, number ending here, length of its turn, ids that end here).
    """
    postings: dict[tuple[int, bytes], int] = {}
    ongoing = [0] * (max(map(len, turns), default=0) + 1)
    for c, own in enumerate(turns):
        for position, (digest, _) in enumerate(own):
            postings[position, digest] = postings.get((position, digest), 0) | 1 << c
            ongoing[position] |= 1 << c
    nodes = []
    stack = [(-1, 0, ROOT, (1 << len(ids)) - 1, 0)]
    while stack:
        parent, depth, prefix, members, chars = stack.pop()
        left = members & ongoing[depth]
        ends = members ^ left
        place = len(nodes)
        nodes.append([parent, 1, depth, prefix, int(ids[(members & -members).bit_length() - 1]), members.bit_count(),
                      ends.bit_count(), chars, ids[positions(ends)]])
        while left:
            digest, length = turns[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth, digest]
            left ^= child
            stack.append((place, depth + 1, hashlib.md5(prefix + digest).digest(), child, length))
    for node in reversed(nodes):
        if node[0] >= 0:
            nodes[node[0]][1] += node[1]
    return nodes


def _shards(batches):
    """Cut a partition, sorted by conversation and turn, into shards and return their nodes."""
    count, ids, turns, total = 0, [], [], 0

    def close():
        nodes = shard_nodes(np.array(ids, np.int64), turns)
        shard = TaskContext.get().partitionId() << 32 | count
        columns = [[shard] * len(nodes), range(len(nodes)), *zip(*nodes)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODE)], schema=_NODE)

    for batch in batches:
        for conversation, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conversation", "digest", "chars"))):
            if not ids or ids[-1] != conversation:
                if len(ids) >= SHARD_CONVERSATIONS or total >= SHARD_TURNS:
                    yield close()
                    count, ids, turns, total = count + 1, [], [], 0
                ids.append(conversation)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, chars))
                total += 1
    if ids:
        yield close()


def _subtrees(shard: pa.Table) -> pa.Table:
    """What a shard adds to the totals of its nodes; every node of the whole trie counts in one shard only."""
    shard = shard.sort_by("place")
    get = lambda name: shard.column(name).to_numpy()
    place, parent, first = get("place"), get("parent"), get("all_first")
    counted = get("first") == first

    def below(values):
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[place + get("size")] - sums[place]

    return pa.table({
        "node": shard.column("node"), "depth": shard.column("depth"), "conv_id": first,
        "parent_conv_id": pa.array(np.where(parent >= 0, first[parent], 0), mask=parent < 0),
        "n_convs": shard.column("all_members"),
        "n_children": np.bincount(parent[counted & (parent >= 0)], minlength=len(parent)).astype(np.int64),
        "n_leaves": below(counted & (get("all_ended") == get("all_members"))),
        "saved_tokens": below(np.where(counted, (get("all_members") - 1) * get("chars"), 0))})


def _end_digests(batches):
    """SHA-256 of each node's ending conversations, read in ascending order piece by piece."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends")):
            text = ",".join(map(str, ends.values.to_pylist())).encode()
            if key != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text)
            else:
                digest.update(b"," + text)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) to whole conversations.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns follow
    ``turn``, missing numbers first, ties by role and a digest
    of the text. Missing roles and texts are empty. ``conversations`` (column ``conv_id``) adds conversations that may have no turns.

    Returned per node: ``conv_id`` (smallest conversation that begins so),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in its subtree, itself included), ``saved_tokens``
    (characters of turns in its subtree that need not be processed again for
    the second and later conversations) and ``ends_sha256`` (digest of the ids
    of conversations that end here, ascending).

    Rows without a conversation id take no part. Repeated rows are turns of
    their own. Empty tables give no nodes; other columns are ignored.
    """
    text = whole_text("text")
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conversation"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.length(text).cast("long").alias("chars"), F.struct(role.alias("role"), F.xxhash64(text).alias("text")).alias("tie"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conversation")).distinct(), allowMissingColumns=True)
    nodes = (rows.where(F.col("conversation").isNotNull()).repartitionByRange("conversation")
             .sortWithinPartitions("conversation", F.col("digest").isNotNull(), F.asc_nulls_first("turn"), "tie")
             .select("conversation", "digest", "chars").mapInArrow(_shards, _NODE_SQL).checkpoint())

    totals = nodes.groupBy("node").agg(F.min("first").alias("all_first"), F.sum("members").alias("all_members"),
                                       F.sum("ended").alias("all_ended"))
    parts = nodes.drop("ends").join(totals, "node").groupBy("shard").applyInArrow(
        _subtrees, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    trie = parts.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    ends = (nodes.where("ended > 0").select("node", "ends").repartition("node")
            .sortWithinPartitions("node", F.get("ends", F.lit(0))).mapInArrow(_end_digests, "node binary, ends_sha256 string"))
    return trie.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
