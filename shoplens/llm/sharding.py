"""Shuffle rows uniformly into shards of exact size.

The rows start in hash partitions. How many rows go from each partition to
each shard is drawn first, from the multivariate hypergeometric distribution,
so the counts are those of a uniform shuffle of the whole table and every
shard comes out exactly as large as planned. Each partition then orders its
rows at random and deals them out by those counts, and each shard orders what
it got at random again. Only the matrix of counts passes the driver. Large shards are made
of blocks with known places, so that no task orders more than ``block_rows`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import set_aside

SHARDS = 40
BLOCK_ROWS = 1_000_000
_BLOCKS = "partition int, shard_ends array<long>, block_ends array<array<long>>"


def shard_sizes(rows: int, shards: int) -> list[int]:
    """``rows`` split into counts at most one apart, the larger ones first."""
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def communication_matrix(partitions: Sequence[int], targets: Sequence[int], seed: int) -> np.ndarray:
    """Rows that go from each partition to each target, as a uniform shuffle would send them."""
    draw = np.random.default_rng(seed)
    left = np.array(targets, dtype=np.int64)
    matrix = np.zeros((len(partitions), len(targets)), dtype=np.int64)
    for i, rows in enumerate(partitions):
        matrix[i] = draw.multivariate_hypergeometric(left, rows, method="marginals") if rows else 0
        left -= matrix[i]
    return matrix


def _passed(ends: Column, row: Column) -> Column:
    """How many of the increasing ``ends`` are at or below ``row``."""
    return F.size(F.filter(ends, lambda end: end <= row))


def sharded(rows: DataFrame, shards: int = SHARDS, *, seed: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shard sizes differ by one row at most. The place of a row depends only on
    the table's contents, the seed and the number of shuffle partitions, so
    reruns agree; rows equal in all columns are interchangeable. Nulls are
    values like any other, and an empty table stays empty. Input columns named
    ``shard`` or ``slot`` are replaced; others are kept as they are.
    """
    rows = rows.drop("shard", "slot")
    columns, rows = rows.columns, set_aside(rows)
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spot = F.xxhash64(F.lit(seed), *rows.columns)
    placed = rows.withColumn("_spot", spot).withColumn("_partition", F.pmod("_spot", F.lit(partitions)).cast("int"))
    counts = {r[0]: r[1] for r in placed.groupBy("_partition").count().collect()}  # one row per partition
    held = [counts.get(i, 0) for i in range(partitions)]
    blocks = [shard_sizes(size, max(1, -(-size // block_rows))) for size in shard_sizes(sum(held), shards)]
    matrix = communication_matrix(held, [size for shard in blocks for size in shard], seed)

    cuts = np.cumsum([len(shard) for shard in blocks])
    plan = []
    for i, row in enumerate(matrix):
        ends = np.split(np.cumsum(row), cuts[:-1])
        plan.append((i, [int(e[-1]) for e in ends], [e.tolist() for e in ends]))
    plan = spark.createDataFrame(plan, _BLOCKS).withColumnRenamed("partition", "_partition")
    block_starts = F.array(*[F.array(*[F.lit(int(s)) for s in np.cumsum([0, *shard[:-1]])]) for shard in blocks])

    by_chance = Window.partitionBy("_partition").orderBy(F.hash(F.lit(seed), "_spot"), "_spot")
    dealt = placed.withColumn("_row", F.row_number().over(by_chance) - 1).join(plan, "_partition")
    dealt = dealt.withColumn("shard", _passed(F.col("shard_ends"), F.col("_row")))
    dealt = dealt.withColumn("_block", _passed(F.element_at("block_ends", F.col("shard") + 1), F.col("_row")))
    again = Window.partitionBy("shard", "_block").orderBy(F.xxhash64(F.lit(seed + 1), "_spot"), "_spot")
    start = F.element_at(F.element_at(block_starts, F.col("shard") + 1), F.col("_block") + 1)
    slot = (F.row_number().over(again) - 1 + start).cast("long")
    return dealt.withColumn("slot", slot).select(*rows.columns, "shard", "slot").toDF(*columns, "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with the size and checksum of its text."""
    documents = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text")
    return sharded(documents).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
