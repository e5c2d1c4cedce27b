"""Co-occurrence graphs: genes linked by shared samples, and their connected components.

Two genes are linked when at least ``min_shared`` samples carry both.  Counting
co-occurrence over every gene pair of every sample is quadratic in the genes of
a sample.  Two exact steps avoid most pairs:

* Components only need enough links to join their genes.  Each gene is first
  paired with the most widespread gene of each of its samples, which takes one pair
  per sample and gene.  Where those links hold, most genes already share one large
  component, and further pairs are formed only between genes of different components.
* Those pairs are limited by prefix filtering.  Order all samples by how many genes
  they carry, rarest first, and keep for a gene carried by ``n`` samples only its
  ``n - min_shared + 1`` rarest ones.  Two genes that share ``min_shared`` samples
  must meet in one of these.

Every candidate pair is verified by counting its shared samples.

Components come from min-label propagation: every gene starts with its own
name and repeatedly takes the smallest label among itself and its neighbours, and
then the label of the gene that this label names, until nothing changes.  Each gene
ends with the smallest gene name of its component, after few rounds even in a long
chain.  Every round is checkpointed to the shared checkpoint folder to keep
the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import broadcast_if_small, materialize


def rare_groups(pairs: DataFrame, min_shared: int, item: str, group: str) -> DataFrame:
    """The ``(group, item)`` rows on which any two items that share ``min_shared`` groups must meet."""
    freq = broadcast_if_small(pairs.groupBy(group).agg(F.count(F.lit(1)).alias("_f")))
    per_item = Window.partitionBy(item)
    ranked = (pairs.join(freq, group).withColumn("_n", F.count(F.lit(1)).over(per_item))
              .withColumn("_r", F.row_number().over(per_item.orderBy("_f", group))))
    return (ranked.filter((F.col("_n") >= min_shared) & (F.col("_r") <= F.col("_n") - min_shared + 1))
            .select(group, item))


def verified_links(candidates: DataFrame, pairs: DataFrame, min_shared: int, item: str, group: str) -> DataFrame:
    """The candidate pairs ``(a, b)`` whose items share at least ``min_shared`` groups."""
    left = pairs.select(F.col(item).alias("a"), F.col(group).alias("_g"))
    right = pairs.select(F.col(item).alias("b"), F.col(group).alias("_g"))
    return (candidates.join(left, "a").join(right, ["b", "_g"]).groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("n_shared")).filter(F.col("n_shared") >= min_shared).select("a", "b"))


def hub_candidates(pairs: DataFrame, min_shared: int, item: str, group: str) -> DataFrame:
    """Pairs of each item with the most widespread item of each of its groups."""
    spread = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_shared)
    often = pairs.join(spread, item)
    hubs = often.groupBy(group).agg(F.max_by(item, F.struct("_n", item)).alias("b"))
    return often.join(hubs, group).filter(F.col(item) != F.col("b")).select(F.col(item).alias("a"), "b").distinct()


def candidates_between(pairs: DataFrame, components: DataFrame, min_shared: int, item: str, group: str) -> DataFrame:
    """Pairs that may be linked and lie in different components.

    One side is always outside the largest component, so its items are never paired with each other.
    """
    largest = components.orderBy(F.desc("component_size"), "component").limit(1).select(F.col("component").alias("_largest"))
    placed = materialize(rare_groups(pairs, min_shared, item, group).join(components.select(item, "component"), item)
                         .join(F.broadcast(largest), F.col("component") == F.col("_largest"), "left"))
    a = placed.filter(F.col("_largest").isNull()).select(group, F.col(item).alias("a"), F.col("component").alias("_ca"))
    b = placed.select(group, F.col(item).alias("b"), F.col("component").alias("_cb"), "_largest")
    return (a.join(b, group).filter(F.col("_largest").isNotNull() | (F.col("_ca") < F.col("_cb")))
            .select("a", "b").distinct())


def shared_group_components(pairs: DataFrame, min_shared: int = 3, item: str = "gene",
                            group: str = "sample_id") -> DataFrame:
    """Components of the items linked by ``min_shared`` common groups: ``item, component, component_size``."""
    pairs = materialize(pairs.select(group, item).distinct())
    first = verified_links(hub_candidates(pairs, min_shared, item, group), pairs, min_shared, item, group)
    found = materialize(connected_components(pairs.select(item), first, item))
    more = verified_links(candidates_between(pairs, found, min_shared, item, group), pairs, min_shared, item, group)
    joined = found.filter(F.col(item) != F.col("component")).select(F.col(item).alias("a"), F.col("component").alias("b"))
    return connected_components(pairs.select(item), joined.unionByName(more), item)


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "gene") -> DataFrame:
    """``vertex, component, component_size``: component is the smallest vertex in it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both)
    labels = materialize(vertices.select(F.col(vertex).alias("v")).distinct()
                         .withColumn("label", F.col("v")))
    while True:
        offers = (both.join(labels.select(F.col("v").alias("b"), F.col("label").alias("offer")), "b")
                  .groupBy(F.col("a").alias("v")).agg(F.min("offer").alias("offer")))
        updated = (labels.join(offers, "v", "left")
                   .select("v", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("before")))
        further = labels.select(F.col("v").alias("label"), F.col("label").alias("further"))
        updated = materialize(updated.join(further, "label").select(
            "v", F.least("label", "further").alias("label"), (F.least("label", "further") < F.col("before")).alias("changed")))
        if updated.filter("changed").limit(1).count() == 0:
            labels = updated.drop("changed")
            break
        labels = updated.drop("changed")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias(vertex), F.col("label").alias("component"), "component_size"))
