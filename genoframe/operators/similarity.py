"""For each set the most similar other set, exactly, without comparing all pairs.

The similarity of two sets is the number of items they share over the number in either.
Items are split by how many sets hold them:

* Sets that share a *rare* item are found through a list of its holders, whose length is
  bounded.  Their shared items are counted in full.
* Pairs that share only *common* items could be nearly all pairs.  Sets with the same
  common items differ only in size for such a pair, so of these just the two smallest can be
  a best match.  A set is compared with them only if its common items could still beat or
  equal the best match found so far, and only through so many of its rarest common items
  that any good enough match must hold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import materialize


def _similarity(shared: Column, a: Column, b: Column) -> Column:
    return shared / (a + b - shared)


def _best(pairs: DataFrame) -> DataFrame:
    """The most similar partner of each ``key``; ties go to the smallest partner."""
    ranked = F.struct((-F.col("similarity")).alias("_s"), F.col("match_key"), F.col("n_shared"))
    return (pairs.groupBy("key").agg(F.min(ranked).alias("best"))
            .select("key", F.col("best.match_key").alias("match_key"), F.col("best.n_shared").alias("n_shared"),
                    (-F.col("best._s")).alias("similarity")))


def rare_pairs(members: DataFrame) -> DataFrame:
    """``(a, b, n)``: pairs of keys with the number of rare items that both hold."""
    holders = members.groupBy("item").agg(F.collect_list("key").alias("keys")).filter(F.size("keys") > 1)
    first = holders.select("keys", F.explode("keys").alias("a"))
    return (first.select("a", F.explode("keys").alias("b")).filter(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))


def nearest_sets(members: DataFrame, key: str, item: str, common: int = 50) -> DataFrame:
    """``(key, size, match_key, n_shared, similarity)`` for every set of distinct ``(key, item)`` rows.

    A set that shares nothing with any other has no ``match_key``, 0 shared items and
    similarity 0.  Ties go to the smallest key.  Items in more than ``common`` sets count as common.
    """
    members = materialize(members.select(F.col(key).alias("key"), F.col(item).alias("item")))
    held = members.groupBy("item").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    # Numbers follow the order of a range sort: the rarest common item has the smallest.
    numbered = materialize(held.filter(F.col("held") > common).orderBy("held").withColumn("number", F.monotonically_increasing_id()))
    often = members.join(numbered.select("item", "number"), "item").groupBy("key").agg(F.array_sort(F.collect_list("number")).alias("often"))
    sets = materialize(members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).join(often, "key", "left")
                       .withColumn("often", F.coalesce("often", F.array().cast("array<bigint>"))))

    rare = rare_pairs(members.join(held.filter(F.col("held") <= common).select("item"), "item"))
    a, b = (sets.select(F.col("key").alias(s), F.col("size").alias("size_" + s), F.col("often").alias("often_" + s)) for s in "ab")
    shared = F.col("n") + F.size(F.array_intersect("often_a", "often_b"))
    both = (rare.join(a, "a").join(b, "b").withColumn("n_shared", shared)
            .withColumn("similarity", _similarity(F.col("n_shared"), F.col("size_a"), F.col("size_b"))))
    sides = F.array(F.struct(F.col("a").alias("key"), F.col("b").alias("match_key")),
                    F.struct(F.col("b").alias("key"), F.col("a").alias("match_key")))
    found = materialize(_best(both.select(F.explode(sides).alias("pair"), "n_shared", "similarity").select("pair.*", "n_shared", "similarity")))

    # Sets with the same common items: only the two smallest can be the best match of another through these alone.
    alike = Window.partitionBy("often").orderBy("size", "key")
    smallest = (sets.filter(F.size("often") > 0).withColumn("_r", F.row_number().over(alike)).filter("_r <= 2")
                .select(F.col("key").alias("match_key"), F.col("size").alias("match_size"), F.col("often").alias("theirs")))
    # At least this many shared items are needed to equal the best match so far.
    needed = F.greatest(F.lit(1), F.ceil(F.coalesce("similarity", F.lit(0.0)) * F.col("size") - 1e-6).cast("int"))
    open_sets = (sets.join(found.select("key", "similarity"), "key", "left").withColumn("needed", needed)
                 .filter(F.size("often") >= F.col("needed")))
    probes = open_sets.select("key", F.explode(F.slice("often", F.lit(1), F.size("often") - F.col("needed") + 1)).alias("number"))
    met = probes.join(smallest.select("match_key", F.explode("theirs").alias("number")), "number").select("key", "match_key").distinct()
    through_common = (met.filter(F.col("key") != F.col("match_key")).join(sets, "key").join(smallest, "match_key")
                      .withColumn("n_shared", F.size(F.array_intersect("often", "theirs")).cast("bigint"))
                      .withColumn("similarity", _similarity(F.col("n_shared"), F.col("size"), F.col("match_size"))))
    columns = ["key", "match_key", "n_shared", "similarity"]
    best = _best(found.select(columns).unionByName(through_common.select(columns)))
    return sets.select("key", "size").join(best, "key", "left").select(
        F.col("key").alias(key), "size", "match_key", F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"))
