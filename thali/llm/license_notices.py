"""Licence notices in texts, by a positional index of their rarest words; Spark expressions only.

The index lists, for each notice, the rarest words of its mandatory phrases
with their positions. A text looks up its words in it; every hit proposes the
place where the notice would begin, places on which all of a notice's rare
words agree are kept, and the mandatory phrases are then compared word by word.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.llm.quality_rules import bound
from thali.llm.rows import whole_text

#: What separates words: all ASCII characters but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that count wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices as published by the licences; phrases in brackets must stand word for word.
NOTICES = [
    ("agpl", "under the terms of the [gnu affero general public license]"),
    ("apache-2.0", "licensed under the [apache license version 2 0]"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification are permitted"),
    ("cc-by-4.0", "licensed under [cc by 4 0]"),
    ("cc-by-nc-4.0", "licensed under [cc by nc 4 0]"),
    ("cc-by-sa-4.0", "licensed under [cc by sa 4 0]"),
    ("cc0", "[no copyright] this work is dedicated to the [public domain]"),
    ("gpl-2.0", "licensed under the [gnu general public license version 2]"),
    ("gpl-3.0", "licensed under the [gnu general public license version 3]"),
    ("isc", "[permission to use copy modify and or distribute this software] for any purpose"),
    ("lgpl", "under the terms of the [gnu lesser general public license]"),
    ("mit", "released under the [mit license]"),
    ("mit", "[permission is hereby granted free of charge] to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the [mozilla public license] v 2 0"),
    ("unlicense", "this is [free and unencumbered software released into the public domain]"),
]
#: Rare words of each notice that have to agree on its place.
RARE_WORDS = 2
#: Score of a text that holds one of the plain phrases but no notice.
PHRASE_SCORE = 0.5


class Index:
    """Notices as constant columns: rare words with their postings, mandatory phrases and word weights."""

    def __init__(self, notices: list[tuple[str, str]]):
        plain = [re.sub(r"[\[\]]", "", text).split() for _, text in notices]
        texts = Counter(w for words in plain for w in set(words))
        weight = lambda w: math.log(1 + len(notices) / texts[w])
        entries, postings, needed = [], {}, set()
        for n, ((label, text), words) in enumerate(zip(notices, plain)):
            phrases = [{"at": len(re.sub(r"[\[\]]", "", text[:m.start()]).split()), "size": len(m[1].split()), "text": m[1]}
                       for m in re.finditer(r"\[(.*?)\]", text)]
            total = sum(map(weight, words))
            entries.append({"label": label, "phrases": phrases,
                            "words": [{"at": k, "word": w, "part": weight(w) / total} for k, w in enumerate(words)]})
            required = [(p["at"] + k, w) for p in phrases for k, w in enumerate(p["text"].split())]
            rare = sorted(required, key=lambda r: (-weight(r[1]), -len(r[1]), r[0]))[:RARE_WORDS]
            needed.add(max((word for _, word in rare), key=len))
            for at, word in rare:
                postings.setdefault(word, []).append({"notice": n, "at": at})
        constant = lambda value, schema: F.from_json(F.lit(json.dumps(value)), schema)
        # A text without any of these holds no notice: the longest rare word of each, as short ones are common in other languages.
        self.needed = constant(sorted(needed), "array<string>")
        self.postings = constant(postings, "map<string, array<struct<notice: int, at: int>>>")
        self.notices = constant(entries, "array<struct<label: string, phrases: array<struct<at: int, size: int, text: string>>, "
                                         "words: array<struct<at: int, word: string, part: double>>>>")


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other, in order."""
    first, *rest = phrase.split()
    same = lambda i: F.array_join(F.slice(words, i + 2, len(rest)), " ") == " ".join(rest)
    at = F.transform(words, lambda w, i: F.when(w == first, i))
    return F.filter(at, lambda i: i.isNotNull() & same(i))


def notices_in(words: Column, index: Index) -> Column:
    """The notices of a text, as (label, share of the notice's words found in place)."""
    found = F.transform(words, lambda w, i: F.struct(i.alias("i"), F.element_at(index.postings, w).alias("found")))
    starts = F.sort_array(F.flatten(F.transform(F.filter(found, lambda h: h["found"].isNotNull()), lambda h: F.transform(
        h["found"], lambda p: F.struct(p["notice"].alias("notice"), (h["i"] - p["at"]).alias("start"))))))

    def agreed(ordered: Column) -> Column:
        # Each rare word proposes a place once, so as many equal entries in a row are all of them.
        return F.filter(ordered, lambda s, k: F.coalesce(F.get(ordered, k + RARE_WORDS - 1) == s, F.lit(False)))

    def checked(place: Column) -> Column:
        notice = F.get(index.notices, place["notice"])
        stands = lambda p: F.array_join(F.slice(words, F.greatest(place["start"] + p["at"], F.lit(0)) + 1, p["size"]), " ") == p["text"]
        part = lambda w: F.when(F.get(words, place["start"] + w["at"]) == w["word"], w["part"]).otherwise(0.0)
        share = F.aggregate(notice["words"], F.lit(0.0), lambda total, w: total + part(w), lambda total: F.round(total, 6))
        return F.when(F.forall(notice["phrases"], stands), F.struct(notice["label"].alias("label"), share.alias("share")))

    return F.filter(F.transform(bound(starts, agreed), checked), lambda c: c.isNotNull())


def scan_licenses(docs: DataFrame, text_col: str = "text", notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """All rows and columns of ``docs`` with the licence notices of each whole text.

    Words are runs of letters and digits, A-Z read as a-z. Added: ``n_words``;
    ``phrases``, the word positions of each plain phrase with its label;
    ``notices``, each notice found with the share of its words in place; and
    ``license_score``, the largest share, or at least 0.5 where a plain phrase
    stands. NULL and empty texts have no words and score 0. Repeated rows are
    judged alike, an empty table gives an empty result, and input columns with
    the added names are replaced.
    """
    added = ["n_words", "phrases", "notices", "license_score"]
    docs = docs.drop(*(c for c in added if c != text_col))
    index = Index(notices)
    starters = F.array(*(F.lit(p.split()[0]) for p in PHRASES))
    # The Kelvin sign is the one other character whose lower case is an ASCII letter: keep it apart.
    lower = F.lower(F.replace(whole_text(text_col), F.lit("K"), F.lit("Å")))

    def scanned(words: Column) -> Column:
        phrases = F.array(*(F.struct(F.lit(label).alias("label"), phrase_places(words, phrase).alias("places"))
                            for phrase, label in PHRASES.items()))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.when(F.arrays_overlap(words, starters), F.filter(phrases, lambda p: F.size(p["places"]) > 0)).alias("phrases"),
            F.when(F.arrays_overlap(words, index.needed), notices_in(words, index)).alias("notices"))

    found = docs.withColumn("__found", bound(F.array_remove(F.split(lower, BETWEEN), ""), scanned))
    none = lambda c: F.coalesce(F.col(f"__found.{c}"), F.array())
    return (found.withColumns({"n_words": F.col("__found.n_words"), "phrases": none("phrases"), "notices": none("notices")})
            .withColumn("license_score", F.greatest(
                F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)),
                F.when(F.size("phrases") > 0, PHRASE_SCORE).otherwise(0.0)))
            .select(*docs.columns, *added))
