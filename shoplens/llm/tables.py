"""Saved intermediate tables, size-checked broadcasts and connected groups, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.storage import run_folder, reliable_checkpoint

BROADCAST_ROWS = 2_000_000  # narrow rows (an id or two); about 100 MB as a hash table


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but later readers fetch only the
    columns they need, and a lost executor costs a re-read, not a re-run.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of a query when it ends, not when the driver next collects garbage.

    For operators of many steps that save each step's result, so that the disk holds one step's shuffles at a time.
    """
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option)
    spark.conf.set(option, "true")
    try:
        yield
    finally:
        spark.conf.set(option, before)


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with plain names for all columns but those ``used``, so that none clashes with an operator's own.

    Columns stay in their order; ``toDF`` with the old names brings these back.
    """
    return df.toDF(*[c if c in used else "other_%d" % i for i, c in enumerate(df.columns)])


def join_ids(df: DataFrame, ids: DataFrame, on, how: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join to a narrow table, broadcast only after counting that it is small; else a shuffled join."""
    if ids.limit(max_rows + 1).count() <= max_rows:
        return df.join(F.broadcast(ids), on, how)
    return df.join(ids, on, how)


def _minimum_of_neighbours(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(least.withColumn("low", F.least("a", "low")), "a")


def connected_groups(links: DataFrame) -> DataFrame:
    """Connected groups of an undirected graph: rows (node, root), root being the group's smallest node.

    ``links`` has two columns of node ids in either order. Alternating
    large-star and small-star steps rewire every node to the smallest one it
    can see; each step is a grouped minimum and a join, so a node with very
    many links is combined before the shuffle and split by the skew join. Only
    nodes that have a link to another node are returned.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()
    edges, before = reliable_checkpoint(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _minimum_of_neighbours(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = _minimum_of_neighbours(large.distinct())
        small = reduce(
            DataFrame.union,
            [
                lower.select("a", F.col("low").alias("b")),
                lower.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")),
            ],
        )
        edges = reliable_checkpoint(small.distinct())
