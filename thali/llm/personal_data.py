"""Personal data, and the terms near it that would give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. The corpus shows which terms go along with each such *entity*: a
term that occurs near one entity, or in the same texts, in several separate
contexts, and hardly anywhere else, reveals that entity even after the entity
itself is masked. How much it reveals is the share of the entity's information that the
term carries, ``1 + log P(entity | term) / -log P(entity)``: 1 for a term that
only ever occurs with it, 0 for one that tells nothing. Terms above a
threshold are reported wherever they occur, also far from the entity and in
texts without one, to be generalised or, above a second one, removed.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm import words as W
from thali.llm.membership import Bitmap
from thali.llm.rows import row_key

KINDS = ["email", "ip", "card", "phone", "term"]
#: Terms on either side of an entity that may reveal it, and the separate contexts that this takes.
WINDOW = 6
LEAST_CONTEXTS = 2
GENERALISE, REMOVE = 0.8, 0.95
#: Terms that may share so many texts with an entity by chance, were there as many terms as texts.
CHANCE = 0.01

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The same letters as in W.LETTERS, so that terms have the fingerprints of words.
_TERM = re.compile("[A-Za-z\x80-\U0010ffff]{3,}")
_DIGITS = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points of all personal data, by start and kind.

    Matches of a kind are leftmost and don't overlap; one that fails its check
    (parts up to 255, Luhn, number of digits) is dropped and not tried again.
    """
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        # Everything before an @ that can belong to a name does, so no start needs to be tried twice.
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGITS.findall(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def _near(text: str, start: int, end: int, reach: int = 200) -> list[tuple[int, int]]:
    """Spans of the WINDOW terms on either side of an entity, whole words within ``reach`` characters."""
    left = [m.span() for m in _TERM.finditer(text, max(0, start - reach), start) if m.start() > start - reach or m.start() == 0]
    right = [m.span() for m in _TERM.finditer(text, end, end + reach) if m.end() < end + reach or m.end() == len(text)]
    return left[-WINDOW:] + right[:WINDOW]


def _scan(batches):
    """Entities of each text with the context they stand in, and the terms near them."""
    for batch in batches:
        all_spans, places, terms = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            spans = entities(text or "")
            for start, _, end in spans:
                free = [text[a:b] for a, b in _near(text, start, end) if not any(s < b and a < e for s, _, e in spans)]
                places.append((row, text[start:end].lower(), len(free)))
                terms += free
            all_spans.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
        hashes = [W.words(t, W.LETTERS).hash for t in W.slices(pa.array(terms, pa.string()))]
        hashes, at, near = np.concatenate([*hashes, np.zeros(0, np.uint64)]), 0, [[] for _ in all_spans]
        for row, entity, n in places:
            own, at = hashes[at:at + n], at + n
            # Copies of a passage are one context: they share its least pair of neighbouring terms.
            pairs = W.mix(own[:-1] * np.uint64(3) + own[1:])
            context = int(pairs.min().view(np.int64)) if len(pairs) else 0
            name = int.from_bytes(hashlib.blake2b(entity.encode(), digest_size=8).digest(), "little", signed=True)
            near[row].append({"entity": name, "context": context, "terms": own.view(np.int64).tolist()})
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_key"), pa.array(all_spans, pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")]))),
             pa.array(near, pa.list_(pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("terms", pa.list_(pa.int64()))])))],
            ["id", "row_key", "spans", "near"])


def _occurrences(batches):
    """How often each word of letters occurs, and in how many texts."""
    for batch in batches:
        for texts in W.slices(batch.column("text")):
            w = W.words(texts, W.LETTERS)
            if not len(w.row):
                continue
            order = np.argsort(w.hash, kind="stable")  # rows stay in order within a word
            value, row = w.hash[order], w.row[order]
            new = np.concatenate(([True], value[1:] != value[:-1]))
            first = np.flatnonzero(new)
            new[1:] |= row[1:] != row[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[first].view(np.int64)), pa.array(np.diff(np.append(first, len(value)))),
                 pa.array(np.add.reduceat(new.astype(np.int64), first))], ["term", "n", "texts"])


def _characters(texts: W.Texts) -> np.ndarray:
    """The number of code points before each byte."""
    return np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))


def _contexts(w: W.Words) -> np.ndarray:
    """The context of each word: the least pair of neighbours within WINDOW words."""
    n, none = len(w.row), np.iinfo(np.uint64).max
    pair, least = np.full(n, none), np.full(n, none)
    pair[:-1] = np.where(w.row[1:] == w.row[:-1], W.mix(w.hash[:-1] * np.uint64(3) + w.hash[1:]), none)
    for k in range(-WINDOW, WINDOW):
        at = np.arange(max(0, -k), min(n, n - k))
        least[at] = np.where(w.row[at + k] == w.row[at], np.minimum(least[at], pair[at + k]), least[at])
    return least


def _rare_terms(rows, rare):
    """The rare terms of the given rows outside their entities, each with its context."""
    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(rows.value.may_hold(batch.column("h").to_numpy(zero_copy_only=False))))
            plain = []
            for text in batch.column("text").to_pylist():
                parts, at = [], 0
                for start, _, end in entities(text or ""):
                    parts += [text[at:start], " "]
                    at = max(at, end)
                plain.append("".join(parts) + (text or "")[at:])
            for texts in W.slices(pa.array(plain, pa.string())):
                w, before = W.words(texts, W.LETTERS), _characters(texts)
                kept = np.flatnonzero(rare.value.may_hold(w.hash) & (before[w.end] - before[w.start] >= 3))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(pa.array(texts.first_row + w.row[kept])), pa.array(w.hash[kept].view(np.int64)),
                     pa.array(_contexts(w)[kept].view(np.int64))], ["row_key", "term", "context"])
    return run


def _places(terms):
    """Where the given terms stand in each text, outside its entities."""
    def run(batches):
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                w = W.words(texts, W.LETTERS)
                hit = np.flatnonzero(terms.value.may_hold(w.hash))
                before, free = _characters(texts), np.ones(len(hit), bool)
                row = w.row[hit]
                start, end = (before[x[hit]] - before[texts.offsets[row]] for x in (w.start, w.end))
                for r in np.unique(row):
                    text = texts.data[texts.offsets[r]:texts.offsets[r + 1]].tobytes().decode()
                    taken = np.zeros(len(text) + 1, np.int64)
                    for a, _, b in entities(text):
                        taken[a + 1:b + 1] = 1
                    taken, own = np.cumsum(taken), slice(*np.searchsorted(row, (r, r + 1)))
                    free[own] = taken[end[own]] == taken[start[own]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(pa.array(texts.first_row + row[free])), pa.array(w.hash[hit][free].view(np.int64)),
                     pa.array(start[free].astype(np.int32)), pa.array(end[free].astype(np.int32))], ["row_key", "term", "start", "end"])
    return run


def revealing_terms(found: DataFrame, rows: DataFrame) -> DataFrame:
    """``(term, disclosure)`` of the terms that reveal an entity by GENERALISE or more.

    ``found`` has the entities near terms of each row (row_key, near), ``rows``
    all texts of the corpus (row_key, text). A term goes along with an entity
    within WINDOW terms of it, or anywhere in the same texts.
    """
    spark, total = rows.sparkSession, float(found.count())
    near = found.select("row_key", F.explode("near").alias("near")).select("row_key", "near.*")
    named = near.groupBy("row_key", "entity").agg(F.min("context").alias("around"))
    held = named.groupBy("entity").agg(F.count(F.lit(1)).alias("in_texts"), F.bit_xor(F.xxhash64("row_key")).alias("which")).checkpoint()
    occurs = (rows.select("text").mapInArrow(_occurrences, "term long, n long, texts long")
              .groupBy("term").agg(F.sum("n").alias("occurs"), F.sum("texts").alias("texts")).checkpoint())

    pairs = (near.select("entity", "context", F.explode("terms").alias("term")).groupBy("entity", "term", "context")
             .agg(F.count(F.lit(1)).alias("n")).groupBy("entity", "term")
             .agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("together")).where(F.col("contexts") >= LEAST_CONTEXTS))
    information = F.log(F.greatest(F.lit(total) / F.col("in_texts"), F.lit(2.0)))
    by_window = (pairs.join(occurs, "term").join(held, "entity")
                 .select("term", (1 + F.log(F.least(F.col("together") / F.col("occurs"), F.lit(1.0))) / information).alias("disclosure")))

    # Entities of the same texts share those texts with the same terms, so one stands for all of them.
    information = F.log(F.lit(total) / F.col("in_texts"))
    several = (held.where((F.col("in_texts") >= LEAST_CONTEXTS) & (F.col("in_texts") < total))
               .groupBy("in_texts", "which").agg(F.min("entity").alias("entity"))
               .select("entity", information.alias("information"),
                       # A term of more texts than this can't reveal the entity, even if it is in all of the entity's.
                       (F.col("in_texts") * F.exp((1 - GENERALISE) * information)).alias("most")))
    several = named.join(several, "entity").checkpoint()
    rare = occurs.where(F.col("texts").between(LEAST_CONTEXTS, several.agg(F.max("most")).first()[0] or 0.0)).select("term", "texts")
    bitmaps = [spark.sparkContext.broadcast(Bitmap(keys)) for keys in (several.select(F.xxhash64("row_key").alias("h")), rare.select("term"))]
    terms = (rows.select("row_key", F.xxhash64("row_key").alias("h"), "text")
             .mapInArrow(_rare_terms(*bitmaps), "row_key binary, term long, context long")
             .groupBy("row_key", "term").agg(F.min("context").alias("context")).join(rare, "term"))
    # Copies of a text are no evidence: both the entity and the term must stand in different contexts.
    apart = (F.min("context") < F.max("context")) & ((F.min("around") < F.max("around")) | (F.max("around") == 0))
    by_text = (several.join(terms, "row_key").where("texts <= most").groupBy("entity", "term", "information", "texts")
               .agg(F.count(F.lit(1)).alias("together"), apart.alias("apart"))
               .where(F.col("apart") & (F.col("together") * F.col("information") >= F.log(F.lit(total / CHANCE))))
               .select("term", (1 + F.log(F.least(F.col("together") / F.col("texts"), F.lit(1.0))) / F.col("information")).alias("disclosure")))
    return (by_window.unionByName(by_text).where(F.col("disclosure") >= GENERALISE)
            .groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc id, row_key, spans, terms)`` for each row of ``docs``.

    ``spans`` are the entities (start, kind as an index of KINDS, end),
    ``terms`` all places of terms that reveal an entity of the corpus, with
    their disclosure; positions are code points. NULL and empty texts have
    none. Repeated rows each get their spans, an empty table gives an empty
    result, other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), row_key(text_col, id_col).alias("row_key"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_scan, f"id {kind}, row_key binary, spans array<struct<start: int, kind: int, end: int>>, near "
                                   "array<struct<entity: long, context: long, terms: array<long>>>").checkpoint()
    revealing = revealing_terms(found, rows).checkpoint()
    bitmap = docs.sparkSession.sparkContext.broadcast(Bitmap(revealing.select("term")))
    terms = (rows.select("row_key", "text").mapInArrow(_places(bitmap), "row_key binary, term long, start int, end int")
             .join(revealing, "term").groupBy("row_key")
             .agg(F.sort_array(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end", "disclosure"))).alias("terms")))
    return found.join(terms, "row_key", "left").select(
        F.col("id").alias(id_col), "row_key", "spans",
        F.coalesce("terms", F.array().cast("array<struct<start: int, kind: int, end: int, disclosure: double>>")).alias("terms"))


def mask(text: str, spans: list, terms: list) -> str:
    """``text`` with entities as ``[KIND]`` and revealing terms as ``[TERM]``, or removed where they reveal nearly all."""
    cuts = [(s["start"], s["end"], f"[{KINDS[s['kind']].upper()}]") for s in spans]
    cuts += [(t["start"], t["end"], "" if t["disclosure"] >= REMOVE else "[TERM]") for t in terms]
    out, at = [], 0
    for start, end, put in sorted(cuts):
        if end > at:  # spans of two kinds can overlap: what is left of the second goes too
            out += [text[at:start], put if start >= at else ""]
            at = end
    return "".join(out) + text[at:]


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all rows and columns, and personal data and terms that reveal it masked in every text."""
    found = (find_personal_data(docs, id_col, text_col).where((F.size("spans") > 0) | (F.size("terms") > 0)).dropDuplicates(["row_key"])
             .select(F.col("row_key").alias("__row"), F.col("spans").alias("__spans"), F.col("terms").alias("__terms")))

    @F.udf("string")
    def masked(text, spans, terms):
        return mask(text, spans, terms) if spans or terms else text

    return (docs.withColumn("__row", row_key(text_col, id_col)).join(found, "__row", "left")
            .withColumn(text_col, masked(text_col, "__spans", "__terms"))
            .select(*docs.columns))
