"""Groups of products that are bought together far more than chance suggests.

The products of the catalog are the nodes of a graph. Two are linked when clearly more orders hold both than their popularity
alone explains, and the link weighs the orders beyond that. Groups are found by raising modularity: the weight of links
inside groups less what the same products would have inside by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.baskets import product_co_purchase_pairs
from shoplens.sources.storage import saved
from shoplens.tables import Tables

JOB = "product_communities"


def _links(pairs: DataFrame, certainty: float) -> DataFrame:
    """Links (a, b, weight) in both directions between products more often together than chance explains."""
    both = pairs.select(F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b"), "orders") for x, y in (("product_a", "product_b"), ("product_b", "product_a"))])))
    met = both.groupBy("a").agg(F.sum("orders").alias("met"))
    total = met.agg(F.sum("met").alias("total"))
    chance = both.join(met, "a").join(met.select(F.col("a").alias("b"), F.col("met").alias("met_b")), "b").join(F.broadcast(total))
    chance = chance.withColumn("chance", F.col("met") * F.col("met_b") / F.col("total"))
    # square roots of counts spread by one half, whatever the count
    clear = 2 * (F.sqrt("orders") - F.sqrt("chance")) > certainty
    return chance.filter(clear).select("a", "b", (F.col("orders") - F.col("chance")).alias("weight"))


def _settle(links: DataFrame, rounds: int) -> DataFrame:
    """Group (node, label) the nodes of ``links``: in each round, half of them join the neighbouring group they fit best.

    Half, drawn by hash, so that two neighbours don't swap groups for ever. Ends when every node is where it fits best.
    """
    nodes = links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength"))
    labels = saved(nodes.withColumn("label", F.col("node")), JOB)
    total = labels.agg(F.sum("strength")).first()[0]
    for number in range(rounds):
        sizes = labels.groupBy("label").agg(F.sum("strength").alias("size"))
        near = links.filter("a <> b").join(labels.select(F.col("node").alias("b"), "label"), "b")
        pull = near.groupBy(F.col("a").alias("node"), "label").agg(F.sum("weight").alias("pull"))
        stay = labels.select("node", "label", F.lit(0.0).alias("pull"))  # a node may have no link into its own group
        pull = pull.unionByName(stay).groupBy("node", "label").agg(F.sum("pull").alias("pull"))
        choice = pull.join(sizes, "label").join(labels.select("node", "strength", F.col("label").alias("own")), "node")
        others = F.col("size") - F.when(F.col("label") == F.col("own"), F.col("strength")).otherwise(0.0)
        gain = F.round(F.col("pull") - F.col("strength") * others / F.lit(total), 6)
        # of equal gains the group the node is in, then the smallest label
        best = F.max(F.struct(gain.alias("gain"), (F.col("label") == F.col("own")).alias("stays"), (-F.col("label")).alias("label")))
        chosen = choice.groupBy("node", "strength", "own").agg(best.alias("best"))
        moves = (F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0) & ~F.col("best.stays")
        label = F.when(moves, -F.col("best.label")).otherwise(F.col("own")).alias("label")
        labels = saved(chosen.select("node", "strength", label, (~F.col("best.stays")).alias("restless")), JOB)
        if labels.filter("restless").isEmpty():
            break
    return labels.select("node", "label")


def product_communities(t: Tables, certainty: float = 4.0, rounds: int = 40) -> DataFrame:
    """The group of every product: ``community_id`` (its smallest product id), ``products`` in it and ``inside_share``.

    ``inside_share`` is the part of the product's links, by weight, that stays inside its group. A product bought with no
    other one more than chance explains is a group of its own, with a share of null. ``certainty`` is how many standard
    deviations above chance a pair must be.

    When products have settled, groups become the nodes and settle in turn, until none merge. Links are at most
    the pairs of the catalog, which does not grow with the orders; they are summed where they are read, so a product
    linked with all others fills no single task.
    """
    links = saved(_links(product_co_purchase_pairs(t, min_orders=1), certainty), JOB)
    groups = links.select(F.col("a").alias("product_id"), F.col("a").alias("label")).distinct()
    level = links
    while not level.filter("a <> b").isEmpty():
        found = _settle(level, rounds)
        groups = groups.withColumnRenamed("label", "node").join(found, "node").select("product_id", "label")
        if found.count() == found.select("label").distinct().count():
            break
        ends = [found.select(F.col("node").alias(end), F.col("label").alias("to_" + end)) for end in ("a", "b")]
        level = level.join(ends[0], "a").join(ends[1], "b").groupBy(F.col("to_a").alias("a"), F.col("to_b").alias("b")).agg(F.sum("weight").alias("weight"))
        level = saved(level, JOB)
    groups = saved(groups, JOB)

    inside = links.join(groups.select(F.col("product_id").alias("a"), F.col("label").alias("of_a")), "a")
    inside = inside.join(groups.select(F.col("product_id").alias("b"), F.col("label").alias("of_b")), "b")
    kept = F.sum(F.when(F.col("of_a") == F.col("of_b"), F.col("weight")).otherwise(0.0)) / F.sum("weight")
    shares = inside.groupBy(F.col("a").alias("product_id")).agg(kept.alias("inside_share"))
    named = groups.groupBy("label").agg(F.min("product_id").alias("community_id"), F.count(F.lit(1)).alias("products"))
    return t.products.select("product_id").join(groups.join(named, "label").join(shares, "product_id"), "product_id", "left").select(
        "product_id",
        F.coalesce("community_id", "product_id").alias("community_id"),
        F.coalesce("products", F.lit(1).cast("long")).alias("products"),
        "inside_share",
    )
