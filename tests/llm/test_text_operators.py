"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from thali.llm import queries
from thali.llm.decontamination import benchmark_passages, without_benchmark
from thali.llm.mixing import mix_sources, mixed
from thali.llm.near_duplicates import near_duplicates, one_per_group
from thali.llm.personal_data import entities, find_personal_data, sanitised
from thali.llm.quality_rules import judge_documents
from thali.llm.repeated_passages import remove_repeated
from thali.llm.resampling import resample
from thali.llm.sharding import numbered, shard_documents
from thali.llm.toxicity import fit, maximal_segments, score_documents, without_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row_key string, size string, label int"
WORDS = [a + b for a in "ka lo mi nu re sa to vu".split() for b in "ba de fi go hu".split()]


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def frame(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", 0, 7, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "one", "One", "one two", "é" * 300, "a" * 70_000, prose(1, 20_000)]


@pytest.fixture(scope="module")
def documents(spark):
    base = [prose(k, 120) for k in range(12)]
    near = [t.replace(t.split()[40], "other", 1) for t in base[:5]]
    shared = prose(99, 60)
    texts = ODD + base + base[:3] + near + [prose(50 + k, 30) + " " + shared + " " + prose(70 + k, 30) for k in range(4)]
    docs = frame(spark, texts)
    return docs.unionByName(docs.where("doc_id in (1, 10)")).cache()


def shingle_set(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}


@pytest.mark.parametrize("size, similarity", [(3, 0.85), (5, 0.8)])
def test_near_duplicates_match_all_pairs(documents, size, similarity):
    sets = {r.doc_id: shingle_set(r.text, size) for r in documents.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= round(100 * similarity) * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates(documents, size, similarity).collect()
    assert len(got) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    left = one_per_group(documents, size, similarity)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in sets if group[i] == i)


def test_missing_and_repeated_ids_do_not_make_duplicates(spark):
    texts = [prose(300 + k, 60) for k in range(6)]
    ids = [None, None, None, 7, 7, 8]
    docs = spark.createDataFrame([*zip(ids, texts), (None, texts[5]), (None, texts[0])], "doc_id long, text string")
    left = one_per_group(docs).collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter(zip(ids, texts))


def test_repeated_passages_match_every_window(documents):
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    seen = Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    want = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        left = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]]) if t else b""
        want.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    assert sorted(map(tuple, remove_repeated(documents).collect())) == sorted(want)


def test_token_counts_match_the_library(spark, documents):
    from tokenizers import Tokenizer

    from thali.llm.token_counts import count_tokens, counter, default_vocabulary, longest_prefix
    library = Tokenizer.from_file(default_vocabulary())
    size = lambda t: len(library.encode(t or "", add_special_tokens=False))
    pick = random.Random(3)
    parts = ["a", "'s", "'", "'re", " ", "  ", "\n", "1", "!!", "é", "日本", " ", "<|endoftext|>", "the", " of", "́"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(500)]
    got = count_tokens(documents.select("doc_id", "text").union(
        spark.createDataFrame([(1000 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")), budget=20)
    texts = {r.doc_id: r.text for r in documents.collect()} | {1000 + k: t for k, t in enumerate(texts)}
    for r in got.collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), size(text)), text[:50]
        assert r.fits_bytes == len(text.encode()) or r.n_tokens > 20
    prefixes = counter(default_vocabulary()).prefixes("reading several words")
    assert [prefixes[k] for k in (0, 4, 7, 15, 21)] == [size("reading several words"[:k]) for k in (0, 4, 7, 15, 21)]
    assert longest_prefix(prefixes, int(prefixes[-1])) == 21


def test_line_rules(spark, documents):
    menu = "Home | News | Sports | Contact | Help\n" * 12 + "Short end."
    mixture = prose(5, 80) + "\nAll rights reserved.\n" + prose(6, 40)
    docs = documents.select("doc_id", "text", "size").union(spark.createDataFrame(
        [(100, menu, ""), (101, mixture, ""), (102, "so it goes " * 40, "")], "doc_id long, text string, size string"))
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    for r in got.values():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        three = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(three)
        covered = {k + j for k, t in enumerate(three) if often[t] > 1 for j in range(3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert got[101].kept and "rights" not in got[101].clean_text
    assert not got[100].kept and not got[102].kept and not got[0].kept


def test_personal_data(spark):
    # Names and numbers are made up for the test; the card number is a published test number.
    mail = "write to Wilmarana at ana@mail.example about"
    texts = [None, "", f"{mail} {prose(1, 9)}", f"{prose(2, 9)} said Wilmarana of ana@mail.example {prose(3, 9)}",
             "card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25, call +1 (555) 010-9999", "1" * 50_000, "a@" * 20_000,
             *(prose(20 + k, 400) for k in range(4))]
    assert [(t[s:e]) for t in texts[4:5] for s, _, e in entities(t)] == [
        "4111 1111 1111 1111", "10.0.0.25", "+1 (555) 010-9999"]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [texts[3][t.start:t.end] for t in got[3].terms] == ["Wilmarana"]
    clean = {r.doc_id: r.text for r in sanitised(docs).collect()}
    assert "Wilmarana" not in clean[2] and "[EMAIL]" in clean[2] and "4111" not in clean[4]
    assert clean[0] is None and clean[5] == texts[5]


def test_revealing_terms_are_masked_wherever_they_occur(spark):
    # Names and addresses are made up for the test.
    far = [f"{prose(400 + k, 60)} Zorvandel {prose(410 + k, 60)} mail bo@post.example {prose(420 + k, 20)}" for k in range(3)]
    near = [f"{prose(430 + k, 9)} Quillemar at ana@mail.example {prose(440 + k, 70)} quillemar é Quillemar" for k in range(3)]
    texts = far + near + [f"{prose(450, 20)} é Quillemar, {prose(451, 20)}", *(prose(500 + k, 80) for k in range(80))]
    docs = frame(spark, texts)
    got = {r.doc_id: [texts[r.doc_id][t.start:t.end] for t in r.terms] for r in find_personal_data(docs).collect()}
    assert got == {k: ["Zorvandel"] if k < 3 else ["Quillemar", "quillemar", "Quillemar"] if k < 6 else ["Quillemar"] if k == 6 else []
                   for k in range(len(texts))}
    clean = [r.text.lower() for r in sanitised(docs).collect()]
    assert len(clean) == len(texts) and not any("zorvandel" in t or "quillemar" in t for t in clean)


def test_passages_of_a_benchmark(spark, documents):
    item = prose(77, 60)
    edited = item.replace(item.split()[20], "changed", 1)
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(
        [(200, f"{prose(8, 30)} {item.upper()} {prose(9, 30)}"), (201, f"{prose(8, 200)}\n{edited}")], "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(78, 30))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, items).collect()}
    assert set(got) == {(200, 1), (201, 1)}
    assert got[200, 1].similarity == 1 and got[200, 1].first_word == 30 and got[201, 1].similarity < 1
    assert sorted(r.doc_id for r in without_benchmark(docs, items).collect()) == sorted(
        r.doc_id for r in docs.collect() if r.doc_id < 200)


def test_shards_are_even_and_keep_copies_together(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    got = numbered(shard_documents(documents, 3), ["doc_id"]).collect()
    assert len(got) == documents.count()
    for s in range(3):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert len({(texts[r.doc_id] or "", r.shard) for r in got}) == len({t or "" for t in texts.values()})


def test_mixing_reaches_targets(spark):
    sources = [None if i % 4 == 3 else f"s{i % 4}" for i in range(400)]
    docs = frame(spark, [prose(i, 5 + i % 60) if i % 50 else None for i in range(400)], sources)
    got = mix_sources(docs).collect()
    assert len(got) == 400 and all(0 <= r.copies <= 3 for r in got)
    total = sum(r["size"] for r in got)
    for source, weight in (("s0", 5), ("s1", 2), ("s2", 1), (None, 5)):
        own = [r for r in got if r.source == source]
        assert abs(own[0].target - total * weight / 13) < 1e-6 * total
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 0.01 * own[0].target
        # Rates reach the target by themselves and are one exponential of the length, up to the cap.
        assert abs(sum(r.rate * r["size"] for r in own) - own[0].target) <= 1e-5 * own[0].target
        tilts = [np.log(r.rate) / r["size"] for r in own if r["size"] and r.rate < 2.999]
        assert np.ptp(tilts) < 1e-9 and len({round(r.rate, 6) for r in own}) > 5
    assert Counter(r.doc_id for r in mixed(docs).collect()) == Counter({r.doc_id: r.copies for r in got if r.copies})


def brute_segments(score):
    """Maximal scoring segments by their definition: the best segment, then those left and right of it."""
    best = max(((sum(score[a:b]), a - b, a, b) for a in range(len(score)) for b in range(a + 1, len(score) + 1)), default=(0, 0, 0, 0))
    total, _, a, b = best
    if total <= 0:
        return []
    return brute_segments(score[:a]) + [(a, b)] + [(b + s, b + e) for s, e in brute_segments(score[b:])]


def test_segments_match_their_definition():
    pick = random.Random(4)
    for _ in range(300):
        score = [pick.choice([-3.1, -1.3, -0.4, 0.7, 1.9, 2.6]) + pick.random() / 99 for _ in range(pick.randint(0, 14))]
        assert [(a, b) for a, b, _ in maximal_segments(np.array(score))] == brute_segments(score)


def test_toxicity_and_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = queries.read(spark, folder, "labels").select("doc_id", "toxic", "quality")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic = scored["toxic"] == 1
    assert (scored["predicted"][toxic] == 1).mean() > 0.8 and (scored["predicted"][~toxic] == 1).mean() < 0.01
    drawn = queries.quality_sample(spark, folder).join(labels, "doc_id").toPandas()
    good = drawn["quality"] == 1
    assert drawn["kept"][good].mean() > 0.95 and drawn["kept"][~good].mean() < 0.1


def test_odd_rows_and_empty_tables(spark, documents):
    labels = spark.createDataFrame([(9, 1), (10, 0), (None, 1), (11, None)], "doc_id long, toxic int")
    model = fit(documents, labels)
    assert score_documents(documents, model).count() == documents.count()
    assert without_toxic(documents, model).columns == documents.columns
    assert resample(documents, labels.withColumnRenamed("toxic", "quality"), share=0.5).where("kept").count() >= documents.count() // 2
    none = documents.where("false")
    for result in (near_duplicates(none), remove_repeated(none), judge_documents(none), find_personal_data(none), mix_sources(none),
                   shard_documents(none), resample(none, labels.withColumnRenamed("toxic", "quality")), score_documents(none, fit(none, labels)),
                   benchmark_passages(none, none.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.count() == 0


def test_fingerprints_of_regular_words_differ(spark):
    from thali.llm import words as W
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a      # 1,024 letters each, alike up to the last bit of a sum modulo a power of two
    data = np.frombuffer((a + b + a).encode(), np.uint8)
    n = len(a)
    one, two, again = W.span_hashes(W.prefix_sums(data), np.array([0, n, 2 * n]), np.array([n, 2 * n, 3 * n]))
    assert one == again != two

    from tokenizers import Tokenizer

    from thali.llm.token_counts import count_tokens, default_vocabulary
    library = Tokenizer.from_file(default_vocabulary())
    got = {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame([(0, a), (1, b)], "doc_id long, text string")).collect()}
    assert got == {k: len(library.encode(t, add_special_tokens=False)) for k, t in enumerate((a, b))}


def test_segment_scan_is_linear():
    """Doubling a text about doubles the time, also where many small segments stay open."""
    import time

    def seconds(n):
        score = np.tile([1.0] + [-0.9 / 20] * 20, n // 21)
        start = time.perf_counter()
        maximal_segments(score - 1e-3)
        return time.perf_counter() - start

    seconds(21_000)
    assert min(seconds(840_000) for _ in range(3)) < 16 * min(seconds(210_000) for _ in range(3))


def test_passages_match_every_window(spark):
    """Every window of an item's length, compared word by word; repeated words and short texts included."""
    pick = random.Random(8)
    items = [prose(600 + k, pick.choice([8, 110, 150])) for k in range(12)] + [" ".join(["so", "it", "goes"] * 9), prose(620, 3)]
    texts = []
    for k in range(120):
        words = items[k % len(items)].split()
        for _ in range(pick.choice([0, 0, 1, 1, 2])):
            words[pick.randrange(len(words))] = "changed"
        texts.append(" ".join([prose(700 + k, pick.choice([0, 1, 30])), *words, *pick.choice([[], ["again"] * 12, prose(800 + k, 30).split()])]))

    def shingles(words):
        size = min(5, len(words))
        return {tuple(words[k:k + size]): len(" ".join(words[k:k + size])) for k in range(len(words) - size + 1)}

    split = lambda t: re.findall("[a-z]+", t.lower())
    clear, never = set(), set()
    for d, text in enumerate(texts):
        words = split(text)
        for i, item in enumerate(items):
            own, n, best = shingles(split(item)), len(split(item)), 0
            if len(words) < n:
                continue
            for at in range(len(words) - n + 1):
                window = shingles(words[at:at + n])
                both = sum(x for s, x in window.items() if s in own)
                best = max(best, both / (sum(window.values()) + sum(own.values()) - both))
            # The operator weighs bytes with punctuation, so results near the threshold may differ.
            clear |= {(d, i)} if best >= 0.83 else set()
            never |= {(d, i)} if best < 0.77 else set()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert clear - found == set() and found & never == set()
    assert len(clear) > 40


def test_links_between_size_classes(spark):
    """Sets of 26 and 39 shingles share two thirds, the least for their sizes."""
    words = prose(900, 43).replace(".", "").split()
    words = [f"{w}{k}" for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words[:30])), (2, " ".join(words))], "doc_id long, text string")
    assert {(r.n_shingles, r.component_id) for r in near_duplicates(docs, 5, 0.65).collect()} == {(26, 1), (39, 1)}
