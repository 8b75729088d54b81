"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words; a document's expected number of
copies is its source's target over its size. Walking through a source and
adding up expected copies from one random offset, a document is emitted once
for every whole number the running sum passes. Every copy count is then the
expected one rounded up or down, and a source's total stays within about one
document of its target.

The running sum is distributed: a source is cut into buckets of rows, a small
table of bucket counts tells where each bucket starts, and rows are numbered
inside their bucket only. Buckets are walked by size, up and down in turn, so
neighbouring documents are alike and the rounding hardly moves the total.

A text that makes up much of its source's target could still upset it. Such long texts, of which a source
has a bounded number, get whole copies first, and the others are sampled at the rate that then remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import join_ids, saved, set_aside
from shoplens.operators.positions import global_positions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
_NEW = ("mix_size", "mix_source_size", "mix_target", "mix_copies")
LONG_SHARE = 0.01  # of its source's target: longer texts are dealt with one by one
MOST_LONG = 2_000  # a text counts as long only above this part of its source, which bounds how many there are
BUCKET_ROWS = 500  # at least; more when the corpus has more rows than the cluster has tasks for


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times the size of all sources. No target exceeds ``most`` times
    its source; what is cut off goes to the others by weight.
    """
    ranked = global_positions(sizes, [F.col("source").isNull(), F.col("source")])
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    ranked = saved(ranked.select("source", "source_size", turn.alias("_weight"), cap.alias("_cap")), "source_weights")
    level, total = 0.0, None
    while True:  # raise the level until the sources below their cap take up all that is left
        full = F.col("_cap") <= F.col("_weight") * level
        sums = ranked.agg(F.sum("source_size"), F.sum(F.when(full, F.col("_cap"))), F.sum(F.when(~full, F.col("_weight")))).first()
        total = budget * (sums[0] or 0)
        if not sums[2]:
            break
        higher = (total - (sums[1] or 0.0)) / sums[2]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.withColumn("target", F.least("_cap", F.col("_weight") * F.lit(level))).drop("_weight", "_cap")


def _long_texts(texts: DataFrame, plans: DataFrame) -> DataFrame:
    """Whole copies of each long text: (``_source``, ``long_id``, ``long_size``, ``long_rows``, ``long_copies``).

    From the longest on, each is taken the rate rounded up or down, whichever brings the words taken so far closer to what
    is wanted. Equal ids of equal size count as one entry.
    """
    least = F.greatest(F.col("mix_target") * LONG_SHARE, F.col("mix_source_size") / MOST_LONG)
    long = join_ids(texts, plans, "_source", "inner").filter(F.col("mix_size") > least)
    rows = long.groupBy("_source", "doc_id", "mix_size", "_rate").agg(F.count("*").alias("rows"))
    entries = F.sort_array(F.collect_list(F.struct(F.col("mix_size").alias("size"), F.col("doc_id").alias("id"), "rows")), asc=False)
    start = F.struct(F.lit(0.0).alias("surplus"), F.array().cast("array<int>").alias("copies"))

    def take(state: Column, entry: Column, rate: Column) -> Column:
        words = (entry.size * entry.rows).cast("double")
        copies = F.least(F.ceil(rate), F.greatest(F.floor(rate), F.round(rate - state.surplus / words))).cast("int")
        return F.struct((state.surplus + (copies - rate) * words).alias("surplus"), F.concat(state.copies, F.array(copies)).alias("copies"))

    taken = rows.groupBy("_source", "_rate").agg(entries.alias("entries"))
    copies = F.aggregate("entries", start, lambda state, entry: take(state, entry, F.col("_rate")))
    each = taken.select("_source", F.explode(F.arrays_zip("entries", copies.copies.alias("copies"))).alias("e"))
    return each.select(
        "_source",
        F.col("e.entries.id").alias("long_id"),
        F.col("e.entries.size").alias("long_size"),
        F.col("e.entries.rows").alias("long_rows"),
        F.col("e.copies").alias("long_copies"),
    )


def copy_counts(
    documents: DataFrame,
    *,
    weights: Sequence[float] = WEIGHTS,
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Add to each document how often the mix takes it.

    The size of a text is its number of words (null: 0). New columns:
    ``mix_size``, ``mix_source_size`` and ``mix_target`` (words of the
    document's source, and how many the mix wants of it) and ``mix_copies``, from 0 to
    ``most`` rounded up. A null ``source`` is a source of its own. Reruns give the
    same counts; input columns named like the new ones are replaced. Rows that tie in size and repeat an id may swap theirs.
    """
    documents = documents.drop(*_NEW)
    columns, documents = documents.columns, set_aside(documents, "doc_id", "source", "text")
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    docs = documents.withColumn("mix_size", F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long"))
    docs = docs.withColumn("_source", source).withColumn("_spot", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("mix_size")))

    texts = saved(docs.select(F.col("source").cast("string").alias("source"), "_source", "doc_id", "mix_size", "_spot"), "text_sizes")
    sizes = texts.groupBy("source", "_source").agg(F.sum("mix_size").alias("source_size"), F.count("*").alias("rows"))
    sizes = saved(sizes, "source_sizes")
    every = sizes.agg(F.sum("rows")).first()[0] or 0
    bucket_rows = max(BUCKET_ROWS, every // (4 * partitions))
    plans = source_targets(sizes.select("source", "source_size"), weights, budget, most)
    plans = plans.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).join(sizes.select("_source", "rows"), "_source")
    plans = saved(
        plans.select(
            "_source",
            F.col("source_size").alias("mix_source_size"),
            F.col("target").alias("mix_target"),
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("_rate"),
            F.ceil(F.col("rows") / bucket_rows).alias("_buckets"),
        ),
        "source_plans",
    )
    long = saved(_long_texts(texts, plans), "long_texts")
    words = F.col("long_size") * F.col("long_rows")
    settled = long.groupBy("_source").agg(F.sum(words).alias("held"), F.sum(words * F.col("long_copies")).alias("taken"))
    left = F.try_divide(F.col("mix_target") - F.coalesce("taken", F.lit(0)), F.col("mix_source_size") - F.coalesce("held", F.lit(0)))
    rate = F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.coalesce(left, F.lit(0.0))))
    plans = saved(plans.join(settled, "_source", "left").withColumn("_rate", rate).drop("held", "taken"), "source_plans")

    def placed(rows: DataFrame) -> DataFrame:
        """Rows with their source's plan, their bucket and, for long texts, their copies."""
        rows = join_ids(rows, plans, "_source", "inner").withColumn("_bucket", F.pmod("_spot", "_buckets"))
        same = F.col("doc_id").eqNullSafe(F.col("long_id")) & (F.col("mix_size") == F.col("long_size")) & (F.col("_source") == F.col("_long_source"))
        return join_ids(rows, long.withColumnRenamed("_source", "_long_source"), same, "left")

    # Where each bucket starts in its source: one row per bucket, a few per task of the cluster.
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed(texts).groupBy("_source", "_bucket").agg(F.count_if(F.col("long_copies").isNull()).alias("_n"))
    starts = saved(starts.select("_source", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), "bucket_starts")

    docs = placed(docs)
    by_size = F.when(F.col("_bucket") % 2 == 0, F.col("mix_size")).otherwise(-F.col("mix_size"))
    order = Window.partitionBy("_source", "_bucket").orderBy(F.col("long_copies").isNotNull(), by_size, "_spot", "doc_id")
    row = F.row_number().over(order)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1 << 20)) / (1 << 20)
    passed = F.floor(offset + F.col("_rate") * F.col("_at")) - F.floor(offset + F.col("_rate") * (F.col("_at") - 1))
    return (
        join_ids(docs.withColumn("_row", row), starts, ["_source", "_bucket"], "inner")
        .withColumn("_at", F.col("_start") + F.col("_row"))
        .withColumn("mix_copies", F.coalesce("long_copies", F.least(passed, F.ceil("_rate"))).cast("int"))
        .select(*documents.columns, *_NEW)
        .toDF(*columns, *_NEW)
    )


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``copy_counts`` says, with the columns given."""
    columns, documents = documents.columns, set_aside(documents, "doc_id", "source", "text")
    counted = copy_counts(documents, **options)
    copies = F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))
    return counted.withColumn("copy", copies).select(*documents.columns).toDF(*columns)


def words_taken_by_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``, the words that the default mix takes from it."""
    counted = copy_counts(spark.read.parquet(folder + "/documents.parquet"))
    return counted.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
        F.col("mix_copies").alias("copies"),
    )
