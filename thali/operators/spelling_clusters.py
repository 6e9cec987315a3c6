"""Group dish names one edit apart into spelling clusters.

Two normalised names of at least six characters are linked when their
optimal-string-alignment distance is at most one. Links are found without
comparing names pairwise:

* substitution at position ``i``: both names, with character ``i`` deleted,
  give the same string. Names sharing (deleted string, ``i``) are
  linked to the smallest of them, so a large group costs one link per member;
* insertion or deletion: a name with one character deleted equals another
  name (an equi-join of deletion variants with the names);
* adjacent swap: a name with characters ``i, i+1`` swapped equals another
  name (an equi-join again).

Clusters are the connected components of this graph. Its links are stored
once, without groups of a single name.
"""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.operators.components import connected_components

MIN_LENGTH = 6


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trim U+0020 spaces, lower-case, then drop combining marks after canonical decomposition."""
    def fold(s):
        if s is None:
            return None
        d = unicodedata.normalize("NFD", s.strip(" ").lower())
        return "".join(c for c in d if not unicodedata.combining(c))
    return names.map(fold)


def dish_keys(clean: DataFrame) -> DataFrame:
    """Distinct normalised dish names of non-NULL, non-blank clean dish names."""
    names = clean.select("dish_name").where(F.col("dish_name").isNotNull() & (F.trim("dish_name") != "")).distinct()
    return names.select(fold_name("dish_name").alias("dish_key")).distinct()


def deletions(keys: DataFrame) -> DataFrame:
    """Each long name with one character deleted, in every way: ``dish_key, i, variant``."""
    return keys.where(F.length("dish_key") >= MIN_LENGTH).select("*", F.explode(F.sequence(F.lit(1), F.length("dish_key"))).alias("i")).select(
        "*", F.concat(F.expr("substring(dish_key, 1, i - 1)"), F.expr("substring(dish_key, i + 1)")).alias("variant"))


def moved_or_missing(keys: DataFrame, dels: DataFrame) -> DataFrame:
    """Pairs ``src, dst`` of long names, one of which lacks a character of the other or has two neighbours swapped."""
    long_keys = keys.where(F.length("dish_key") >= MIN_LENGTH).select("dish_key")
    names = long_keys.select(F.col("dish_key").alias("other"))
    # Insertions and deletions: a deletion variant that is itself a name.
    indel = dels.join(names, dels.variant == names.other).select(F.col("dish_key").alias("src"), F.col("other").alias("dst"))
    # Adjacent swaps.
    swaps = long_keys.select(
        "dish_key", F.explode(F.sequence(F.lit(1), F.length("dish_key") - 1)).alias("i")
    ).select("dish_key", F.concat(
        F.expr("substring(dish_key, 1, i - 1)"), F.expr("substring(dish_key, i + 1, 1)"),
        F.expr("substring(dish_key, i, 1)"), F.expr("substring(dish_key, i + 2)")).alias("swapped"))
    return indel.unionByName(swaps.join(names, (swaps.swapped == names.other) & (swaps.dish_key != names.other)).select(
        F.col("dish_key").alias("src"), F.col("other").alias("dst")))


def _edges(keys: DataFrame) -> DataFrame:
    dels = deletions(keys)
    # Substitutions: every name of a group (variant, position) is linked to the group's smallest.
    least = dels.groupBy("variant", "i").agg(F.min("dish_key").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    group_edges = dels.join(least, ["variant", "i"]).select(F.col("dish_key").alias("src"), "dst")
    return group_edges.unionByName(moved_or_missing(keys, dels))


def best_neighbours(weighted: DataFrame, key: str, weight: str) -> DataFrame:
    """For each name, the heaviest name one edit away, ties to the smallest: ``name, weight, other, other_weight``.

    Names without such neighbours, and those heavier than all of them, may be missing.
    """
    names = weighted.select(F.col(key).alias("dish_key"), F.col(weight).alias("weight"))
    dels = deletions(names)
    rank = lambda w, name: F.struct((-F.col(w)).alias("lighter"), F.col(name).alias("other"))
    # Of names that differ in one character, each needs only the group's heaviest.
    heaviest = dels.groupBy("variant", "i").agg(F.min(rank("weight", "dish_key")).alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1")
    replaced = dels.join(heaviest, ["variant", "i"]).where("best.other <> dish_key").select(F.col("dish_key").alias("name"), "weight", "best")
    pairs = moved_or_missing(names, dels)
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    weigh = lambda end, w: names.select(F.col("dish_key").alias(end), F.col("weight").alias(w))
    moved = both.join(weigh("src", "weight"), "src").join(weigh("dst", "w"), "dst").select(
        F.col("src").alias("name"), "weight", rank("w", "dst").alias("best"))
    return replaced.unionByName(moved).groupBy("name", "weight").agg(F.min("best").alias("best")).select(
        "name", "weight", "best.other", (-F.col("best.lighter")).alias("other_weight"))


def dish_spelling_clusters(clean: DataFrame) -> DataFrame:
    """One row per normalised dish name: its cluster key (smallest name) and cluster size."""
    keys = dish_keys(clean).checkpoint()
    found = connected_components(_edges(keys)).toDF("dish_key", "component")
    named = keys.join(found, "dish_key", "left").select("dish_key", F.coalesce("component", "dish_key").alias("cluster_key"))
    sizes = named.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("cluster_size"))
    return named.join(sizes, "cluster_key").select("dish_key", "cluster_key", "cluster_size")
