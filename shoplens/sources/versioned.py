"""A Parquet table updated by whole versions, with a commit log, for merges and upserts.

Plain Parquet has no update statement. A versioned table is a folder of data
versions, each written in full to a fresh sub-folder, plus a commit log of
one JSON record per version naming its data folder and the increments it
applied. Readers take the newest committed version; a version whose commit
record was never written (the job stopped first) is simply not visible, so a
restart redoes exactly the uncommitted work. Commit records are appended by a
Spark job, whose output committer publishes them only on success.

An upsert may keep the table in ranges of its key. Such a version holds only the
ranges that changed, and readers take each range from the newest version that has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.storage import reliable_checkpoint

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("increments", T.ArrayType(T.StringType())),
        T.StructField("ranges", T.ArrayType(T.LongType())),  # key ranges it holds; null: the whole table
    ]
)


def _log_path(target: str) -> str:
    return target.rstrip("/") + "/_commits"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def commit_log(spark: SparkSession, target: str) -> DataFrame:
    """All commit records of the table (empty when nothing is committed yet)."""
    path = _log_path(target)
    if not _exists(spark, path):
        return spark.createDataFrame([], _LOG_SCHEMA)
    return spark.read.schema(_LOG_SCHEMA).json(path)


def _folders(spark: SparkSession, target: str) -> dict[int | None, str]:
    """Where the current rows are, by key range; a table not kept in ranges has one folder, under None."""
    folders: dict[int | None, str] = {}
    for r in commit_log(spark, target).orderBy("version").collect():  # one row per version
        data = "%s/%s" % (target.rstrip("/"), r.data)
        if r.ranges is None:
            folders = {None: data}
        else:
            folders.pop(None, None)
            folders |= {n: "%s/key_range=%d" % (data, n) for n in r.ranges}
    return folders


def committed_increments(spark: SparkSession, target: str) -> set[str]:
    """Ids of all increments applied by committed versions (one small column of the log)."""
    log = commit_log(spark, target).select(F.explode("increments").alias("i")).distinct()
    return {r.i for r in log.collect()}


def read_current(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest committed version, or None when the table has none."""
    folders = _folders(spark, target)
    if not folders:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*folders.values())


def commit(spark: SparkSession, target: str, df: DataFrame, increments: Sequence[str] = (), ranges: Sequence[int] | None = None) -> int:
    """Write ``df`` as the next version and record it; returns the new version number.

    With ``ranges``, ``df`` holds only those key ranges, numbered in its column ``key_range``.
    """
    version = (commit_log(spark, target).agg(F.max("version")).first()[0] or 0) + 1
    data = "v%08d-%s" % (version, uuid.uuid4().hex)
    writer = df.write if ranges is None else df.write.partitionBy("key_range")
    writer.parquet(target.rstrip("/") + "/" + data)
    record = spark.createDataFrame([(version, data, list(increments), ranges)], _LOG_SCHEMA)
    record.coalesce(1).write.mode("append").json(_log_path(target))
    return version


def content_columns(df: DataFrame) -> list:
    """Aggregates ``rows`` and ``hash`` that change when rows are added, removed or changed."""
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("hash")]


def content_id(df: DataFrame) -> str:
    """A short text that identifies the rows of ``df``, in any order."""
    return "%s:%s" % tuple(df.agg(*content_columns(df)).first())


def update_in_place(spark: SparkSession, target: str, change: Callable[[DataFrame], DataFrame], note: str) -> DataFrame:
    """Replace the table by ``change(current)`` as a new version, once per ``note``.

    A change already recorded under the same ``note`` is not applied again.
    """
    if note not in committed_increments(spark, target):
        current = read_current(spark, target)
        if current is None:
            raise ValueError("table %s has no committed version" % target)
        commit(spark, target, change(current), [note])
    return read_current(spark, target)


def _merged(current: DataFrame | None, latest: DataFrame, key: str) -> DataFrame:
    if current is None:
        return latest
    return current.join(latest.select(key), key, "left_anti").unionByName(latest.select(*current.columns))


def _merge_ranges(spark: SparkSession, target: str, latest: DataFrame, key: str, size: int, increments: Sequence[str]) -> None:
    number = F.floor(F.col(key) / F.lit(size)).cast("long").alias("key_range")
    folders = _folders(spark, target)
    if None in folders:  # not in ranges so far: all of it moves into them
        latest = _merged(read_current(spark, target), latest, key)
        folders = {}
    latest = reliable_checkpoint(latest)
    touched = sorted(r.key_range for r in latest.select(number).distinct().collect())
    held = [folders[n] for n in touched if n in folders]
    rows = _merged(spark.read.schema(latest.schema).parquet(*held) if held else None, latest, key)
    # in key order, a task writes one range or two, and a reader can skip row groups by key
    commit(spark, target, rows.repartitionByRange(key).withColumn("key_range", number), increments, touched)


def upsert_increments(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    sequence: Sequence[str],
    key: str,
    *,
    increment_col: str = "increment",
    batch_size: int | None = None,
    stop_after_batches: int | None = None,
    range_size: int | None = None,
) -> DataFrame:
    """Merge increments into the table by ``key``, in the order of ``sequence``.

    ``updates`` holds the rows of all increments with their id in
    ``increment_col``. Increments already committed are skipped, so a rerun or
    a restart resumes after the last committed one. Pending increments are
    merged ``batch_size`` at a time (all at once by default): within a batch
    the row of the latest increment wins for each key, then the table keeps its
    rows whose key the batch does not name and takes the batch's rows.
    ``stop_after_batches`` ends the run early, as a stop between batches would.

    With ``range_size`` the table is kept in ranges of that many values of an integer ``key``, and a batch rewrites only
    the ranges that it has rows for.
    """
    done = committed_increments(spark, target)
    pending = [str(i) for i in sequence if str(i) not in done]
    step = batch_size or max(len(pending), 1)
    columns = [c for c in updates.columns if c != increment_col]
    batches = 0
    for start in range(0, len(pending), step):
        if stop_after_batches is not None and batches >= stop_after_batches:
            break
        batch = pending[start : start + step]
        order = spark.createDataFrame(list(enumerate(batch)), "seq long, inc string")
        rows = updates.withColumn("_inc", F.col(increment_col).cast("string")).join(
            F.broadcast(order), F.col("_inc") == F.col("inc")
        )
        newest = F.max(F.struct("seq", *columns)).alias("_r")
        latest = rows.groupBy(key).agg(newest).select("_r.*").drop("seq")
        if range_size is None:
            commit(spark, target, _merged(read_current(spark, target), latest, key), batch)
        else:
            _merge_ranges(spark, target, latest, key, range_size, batch)
        batches += 1
    current = read_current(spark, target)
    if current is None:
        return spark.createDataFrame([], updates.drop(increment_col).schema)
    return current
