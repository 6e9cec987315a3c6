"""Text comparison that ignores case and accents, without collated shuffles.

Names in the order data are equal when they are equal at Unicode primary
strength (``Cafe Uno`` equals ``café uno``; tabs and punctuation still count).
Spark's ``UNICODE_CI_AI`` collation implements that comparison, but grouping
or joining a fact-sized table on collated strings is sort based and cannot be
broadcast. Instead, each column's *distinct* values (a dimension-sized set)
are grouped under the collation once, and every value is mapped to its
canonical spelling: the code-point-smallest member of its group. Fact-sized
work then joins and groups on that binary canonical string.

Most spellings differ only in Latin letters' case and accents, which
:func:`folded` removes row by row. Only the values that it leaves apart from
their group need a lookup, so keys for a fact-sized table cost no shuffle.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def _accented() -> dict[str, str]:
    """Small Latin letters with accents and their plain letters; not those on l, which forms one letter with a following dot."""
    parts = {c: unicodedata.normalize("NFD", c) for c in map(chr, range(0xC0, 0x250))}
    return {c: p[0] for c, p in parts.items()
            if p[0] in "abcdefghijkmnopqrstuvwxyz" and len(p) > 1 and all(unicodedata.combining(m) for m in p[1:])}


ACCENTED = _accented()


def space_trim(col) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def collated(col, collation: str = COLLATION) -> Column:
    """The column compared under ``collation``."""
    return F.collate(F.col(col) if isinstance(col, str) else col, collation)


def folded(col) -> Column:
    """The column in lower case without accents on Latin letters: equal results are equal names, not always the reverse."""
    lower = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.when(F.octet_length(lower) == F.length(lower), lower).otherwise(
        F.translate(lower, "".join(ACCENTED), "".join(ACCENTED.values())))


def canonical_spellings(values: DataFrame, value_col: str = "value", by=(),
                        collation: str = COLLATION) -> DataFrame:
    """Map each distinct value to the code-point-smallest value equal to it.

    ``values`` holds distinct strings (NULL allowed, it maps to NULL), optionally
    within groups ``by``. Returns ``by + [value_col, "canon"]``. The window runs
    over distinct values only, so its collated sort stays dimension-sized.
    """
    w = Window.partitionBy(*[F.col(b) for b in by], collated(value_col, collation))
    return values.select(*by, F.col(value_col), F.min(F.col(value_col)).over(w).alias("canon"))


def column_spellings(df: DataFrame, columns, normalise=None, collation: str = COLLATION) -> DataFrame:
    """Canonical spellings of several text columns' folded values from one scan of ``df``.

    Returns ``column_index, value, canon`` for each distinct folded value that
    isn't its own canonical spelling. ``normalise`` maps a column to the value to
    canonicalise (default: the column as is). The distinct step aggregates
    map-side, so the shuffle carries at most one row per distinct value per task.
    """
    normalise = normalise or (lambda c: F.col(c))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column_index"), folded(normalise(c)).alias("value"))
        for i, c in enumerate(columns)
    ])).alias("p")).select("p.column_index", "p.value").distinct()
    return canonical_spellings(pairs, "value", by=["column_index"], collation=collation).where("value <> canon")


def attach_canon(df: DataFrame, spellings: DataFrame, columns, keys, normalise=None) -> DataFrame:
    """Add a canonical-spelling column ``keys[i]`` for each of ``columns[i]``.

    ``spellings`` is the output of :func:`column_spellings` for the same column
    order. A folded value that it doesn't list is its own key. Each lookup is an
    equi-join on binary strings; store ``spellings`` first, so that Spark knows
    its size and broadcasts it when it is small. NULL values keep a NULL key.
    """
    normalise = normalise or (lambda c: F.col(c))
    out = df
    for i, (c, k) in enumerate(zip(columns, keys)):
        probe = f"__probe_{i}"
        lookup = spellings.where(F.col("column_index") == i).select(
            F.col("value").alias(probe), F.col("canon").alias("__canon"))
        out = (out.withColumn(probe, folded(normalise(c))).join(lookup, probe, "left")
               .withColumn(k, F.coalesce("__canon", probe)).drop(probe, "__canon"))
    return out
