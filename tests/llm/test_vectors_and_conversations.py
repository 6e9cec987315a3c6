"""Hard negatives, conversation tries and licence notices against brute force, on made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from thali.llm import hard_negatives
from thali.llm.hard_negatives import Block, mine_hard_negatives
from thali.llm.license_notices import PHRASES, scan_licenses
from thali.llm.prefix_trie import prefix_trie

VECTORS = "vec_id long, embedding array<double>, label int, score string, block string"


def best_by_sorting(rows, anchor, positives=5, negatives=10):
    """Rows a search must return for one anchor, from all scores sorted."""
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    scored = sorted(((-dot(v, anchor[1]), i, label) for i, v, label in rows if i != anchor[0] or label != anchor[2]))
    out = []
    for p, i, label in [s for s in scored if s[2] == anchor[2]][:positives]:
        near = [s for s in scored if s[2] != anchor[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
        out += [(anchor[0], i, k + 1, s[1], -p, -s[0]) for k, s in enumerate(near)]
    return out


def test_hard_negatives_match_sorted_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)  # several blocks
    pick = np.random.default_rng(5)
    rows = [(k, [float(x) for x in pick.integers(-9, 10, 6) / 16], int(pick.integers(3))) for k in range(300)]
    rows += [(300 + k, rows[7][1], k % 2) for k in range(40)]                       # many copies of one vector
    rows += [(400, [0.0] * 6, 1), (401, [0.5, 0.25], 1), (402, [3e5, -3e5, 1e5, 0.0, 0.0, 1.0], 2)]  # zeros, short, large
    odd = [(500, None, 1), (501, [0.1, None], 1), (502, [0.1, float("nan")], 2), (503, [float("inf")], 1), (504, [0.5], None), (None, [0.5], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], VECTORS)
    got = sorted(map(tuple, mine_hard_negatives(table, table.where("vec_id % 20 = 0 OR vec_id > 400")).collect()))
    whole = [(i, [int(np.floor(256 * x)) for x in v] + [0] * (6 - len(v)), label) for i, v, label in rows]
    want = [w for a in whole if a[0] % 20 == 0 or a[0] > 400 for w in best_by_sorting([r for r in whole if r[0] != a[0]] + [a], a)]
    assert got == sorted(want) and len(got) > 100
    assert mine_hard_negatives(table.where("false"), table.where("false")).count() == 0
    assert mine_hard_negatives(table, table.where("false")).count() == 0


def test_search_stops_before_reading_every_row():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                Counted.read += len(key)
            return super().__getitem__(key)

    n = 20_000
    vectors = np.random.default_rng(1).integers(-50, 50, (n, 3))
    vectors[:20] = 400
    order = np.argsort(vectors, axis=0).T
    block = Block(np.arange(n), np.zeros(n), vectors.view(Counted), order)
    (best,) = block.best(np.array([3, 2, 1]), np.ones(n, bool), [(-10**9, 10**9)], 10)
    assert best[0].tolist() == list(range(10)) and Counted.read < n // 10


def trie_by_dictionary(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in below if m}
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(m) == len(node) + 1 for m in below),
                     sum(m not in parents for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                     hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return rows


def test_prefix_trie_matches_dictionary(spark, monkeypatch):
    monkeypatch.setattr("thali.llm.prefix_trie.SHARD_CONVERSATIONS", 9)  # nodes meet across shards
    pick = random.Random(3)
    # Made-up turns: few different ones, so that conversations share their beginnings.
    talks = {c: [(pick.choice(["user", "bot"]), pick.choice(["hi", "é", "", "so"])) for _ in range(pick.randint(0, 4))] for c in range(120)}
    talks[120] = [("user", "long")] * 400
    talks |= {200 + k: talks[5] for k in range(60)}
    rows = [(c, t, role or None, text or None, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, *rest) for c, t, *rest in rows]       # missing numbers come first
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    order = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(order, prefix_trie(turns, ids).collect())) == sorted(map(order, trie_by_dictionary(talks)))
    spoken = {c: t for c, t in talks.items() if t}
    assert sorted(map(order, prefix_trie(turns).collect())) == sorted(map(order, trie_by_dictionary(spoken)))
    assert prefix_trie(turns.where("false")).count() == 0


def test_license_phrases_and_notices(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    texts = [None, "", "...", "word", apache, f"x {apache} y\n" * 3, "Apache license of version 2", "under MIT, or the MIT\nlicense!",
             "All rights reserved. ALL-RIGHTS reserved", "cc by cc by-nc 4.0", "éall rights reserved", "ccK by, all rights",
             "General public license " * 2000 + apache, "2 0 apache license version", "Version 3 of the GNU General Public License, version 3",
             "license", "permission is hereby granted, free of charge, to anyone"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, notices string, w string")
    docs = docs.unionByName(docs.where("doc_id = 4"))
    got = sorted(scan_licenses(docs).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(texts) + 1
    for r in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        want = {label: [k for k in range(len(words)) if words[k:k + len(p.split())] == p.split()] for p, label in PHRASES.items()}
        assert r.n_words == len(words)
        assert {p.label: p.places for p in r.phrases} == {label: at for label, at in want.items() if at}
    found = {r.doc_id: [n.label for n in r.notices] for r in got}
    assert {k: v for k, v in found.items() if v} == {
        4: ["apache-2.0"], 5: ["apache-2.0"] * 3, 7: ["mit"], 9: ["cc-by-nc-4.0"], 12: ["apache-2.0"], 14: ["gpl-3.0"], 16: ["mit"]}
    score = {r.doc_id: r.license_score for r in got}
    assert score[4] == 1 and 0 < score[16] < 1 and score[8] == 0.5 and score[0] == score[15] == 0
    assert scan_licenses(docs.where("false")).count() == 0
