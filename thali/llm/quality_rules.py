"""Line-first quality rules, as Spark column expressions only.

Lines are judged before documents: a line fails when it looks like navigation,
symbol noise, shouting, a stuck word, boilerplate or a long line
without a sentence. Failed lines are removed, and a document is rejected when its text
as a whole is too short or repeats itself, or when removing lines took too
much of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.llm.rows import whole_text

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Phrases of notices that web pages repeat.
BOILERPLATE = (r"(?i)all rights reserved|licensed under|released under|terms of (use|service)|privacy policy"
               r"|accept (all )?cookies|copyright (\(c\)|©|[0-9]{4})|subscribe to our|sign up for our")
MIN_WORDS = 50
MOST_REPEATED = 0.5
LEAST_LEFT = 0.5
FRAGMENT_WORDS = 12


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the array."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - 3),
                           lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def covered(places: Column) -> Column:
        # Windows three words long that begin at these places, counted without their overlap.
        return F.aggregate(
            F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        same = lambda w, k: F.coalesce(F.get(ordered, k)["w"] == w["w"], F.lit(False))
        twice = F.filter(ordered, lambda w, k: F.when(k > 0, same(w, k - 1)).otherwise(F.lit(False)) | same(w, k + 1))
        return bound(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda w, k: F.struct(w.alias("w"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bound(ordered, repeats))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 4, 0).otherwise(bound(bound(hashed, windows), count)).cast("long")


def line_fails(line: Column) -> Column:
    """True for lines that are not prose. Blank lines pass."""
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    navigation = line.contains("|") & (count(r"\|") >= 3)
    noise = line.rlike(r"[#*$%&<>]{2}") & (count(r"[#*$%&<>]{2,}") >= 3)
    shouting = line.contains("!!") & (count("!!") >= 3)
    stuck = line.rlike(r"(?:^|\s)(\S{1,40})(?:\s+\1){3}(?=\s|$)")
    fragment = ~line.rlike("[.!?…。]") & (count(r"\S+") >= FRAGMENT_WORDS)
    return navigation | noise | shouting | stuck | line.rlike(BOILERPLATE) | fragment


def judge_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with their counts, the cleaned text and the verdict.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` (the text without
    failed lines), ``share_left`` (of its characters) and ``kept``. NULL and
    empty texts have zero counts and are rejected as too short. Repeated rows
    are judged alike, an empty table gives an empty result, and input columns
    with the added names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "share_left", "kept"]
    docs = docs.drop(*(c for c in added if c != text_col))
    text = whole_text(text_col)
    split = docs.withColumns({
        "__words": F.array_remove(F.split(text, SPACE), ""), "__lines": F.split(text, "\n")})
    counted = split.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bound(F.filter("__lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                             lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")),
        "clean_text": F.array_join(F.filter("__lines", lambda line: ~line_fails(line)), "\n")})
    return (counted.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
        "share_left": F.length("clean_text") / F.greatest(F.length(text), F.lit(1))})
        .withColumn("kept", ~F.col("base_failed") & (F.col("share_left") >= LEAST_LEFT))
        .select(*docs.columns, *added))
