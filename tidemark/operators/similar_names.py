"""Names that differ by a few typing errors, without comparing all pairs.

Each edit changes at most two of a name's pairs of neighbouring letters.  So two names within
``EDITS`` edits share one of the ``2 * EDITS + 1`` pairs that come first in any order common to
all names.  The order is from rare to frequent: a word that a third of all names hold brings no
two of them together.  Names too short for this bound are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _letter_pairs(name: Column) -> Column:
    """The pairs of neighbouring letters of a name; the n-th repeat of one is a pair of its own."""
    at = F.sequence(F.lit(1), F.greatest(F.char_length(name) - 1, F.lit(1)))
    pairs = F.transform(at, lambda i: F.substring(name, i, F.lit(2)))
    return F.transform(pairs, lambda p, i: F.concat(p, F.size(F.filter(F.slice(pairs, 1, i + 1),
                                                                       lambda q: q == p)).cast("string")))


def _probes(names: DataFrame, rarity: DataFrame, edits: int) -> DataFrame:
    """(scope, name, probe): the rarest letter pairs of each name, and an empty one if it is short."""
    first = F.slice(F.array_sort(F.collect_list(F.struct("n", "pair"))), 1, 2 * edits + 1)
    rare = (names.select("scope", "name", F.explode(_letter_pairs(F.col("name"))).alias("pair"))
            .join(rarity, "pair").groupBy("scope", "name").agg(first.alias("first"))
            .select("scope", "name", F.explode("first.pair").alias("probe")))
    short = names.where(F.char_length("name") <= 2 * edits + 1).select("scope", "name", F.lit("").alias("probe"))
    return rare.union(short)


def nearest_names(names: DataFrame, offered: DataFrame, edits: int = EDITS) -> DataFrame:
    """(scope, name, suggestion, distance) for each name of ``names`` (scope, name): the names that
    ``offered`` has in the same scope at the smallest edit distance, if it is at most ``edits``.

    The distance counts characters inserted, deleted or replaced.  Ties are all returned, and
    repeated and null names count once and never."""
    names, offered = (df.select("scope", "name").where("name is not null").distinct() for df in (names, offered))
    rarity = (names.union(offered).select(F.explode(_letter_pairs(F.col("name"))).alias("pair"))
              .groupBy("pair").agg(F.count("*").alias("n")))
    pairs = (_probes(names, rarity, edits)
             .join(_probes(offered, rarity, edits).withColumnRenamed("name", "suggestion"), ["scope", "probe"])
             .select("scope", "name", "suggestion").distinct())
    near = pairs.withColumn("distance", F.levenshtein("name", "suggestion", edits)).where("distance >= 0")
    least = near.groupBy("scope", "name").agg(F.min("distance").alias("distance"))
    return near.join(least, ["scope", "name", "distance"]).select("scope", "name", "suggestion", "distance")
