"""Global positions and equal-count tiles without a single-task window.

``ROW_NUMBER() OVER (ORDER BY ...)`` and ``NTILE(k) OVER (ORDER BY ...)`` with
no partition send every row to one task. Here the rows are range-partitioned
on the full sort key (value and a unique tie-break key, so even a value shared
by a third of all rows is spread over many tasks), sorted inside each
partition and numbered there. One small table of per-partition counts, at most
one row per partition, gives each partition its offset; it is broadcast back.

The numbered rows are checkpointed before the counts are taken, so that the
range boundaries, which Spark draws from a sample, are fixed once and both uses
see the same numbering even if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.storage import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    *,
    position: str = "position",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` 1..N in the order given (which must be a total order).

    With ``total`` set, also add the row count N as that column.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_row", F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
        .drop("_mid")
    )
    numbered = reliable_checkpoint(numbered)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: an unpartitioned window over it is a few hundred rows at most.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(
        position, F.col("_offset") + F.col("_row") + F.lit(1)
    )
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_part", "_row", "_offset", "_total")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile 1..tiles of a 1-based position among ``total`` rows, as NTILE assigns it.

    With q = N div k and r = N mod k, the first r tiles hold q + 1 rows and the
    rest q rows.
    """
    k = F.lit(tiles)
    q = F.floor(total / k)
    r = total - q * k
    big = r * (q + 1)
    return F.when(position <= big, F.ceil(position / (q + 1))).otherwise(
        r + F.ceil((position - big) / q)
    ).cast("long")


def global_tiles(
    df: DataFrame,
    order: Sequence[Column],
    tiles: int,
    *,
    tile: str = "tile",
    partitions: int | None = None,
) -> DataFrame:
    """Cut all rows, in the given total order, into ``tiles`` equal-count tiles."""
    ranked = global_positions(df, order, position="_pos", total="_cnt", partitions=partitions)
    return ranked.withColumn(tile, tile_of(F.col("_pos"), F.col("_cnt"), tiles)).drop("_pos", "_cnt")


def global_running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    *,
    position: str = "position",
    running: str = "running",
    grand: str = "grand",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` 1..N, the running sum of ``value`` in that order, and the ``grand`` total.

    Each range partition sums its own rows in order; a small table of
    per-partition counts and sums supplies what comes before it. Null values
    add nothing.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_row", F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
        .drop("_mid")
    )
    numbered = reliable_checkpoint(numbered)
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = numbered.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    sums = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(value), F.lit(0)).alias("_s")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"),
        F.sum("_s").over(Window.partitionBy()).alias(grand),
    )
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(position, F.col("_off_n") + F.col("_row") + F.lit(1)).withColumn(
        running, F.col("_off_s") + F.col("_local")
    ).drop("_part", "_row", "_local", "_off_n", "_off_s")
