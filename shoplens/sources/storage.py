"""Where jobs keep intermediate and output data.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so a lost executor or a restarted driver finds
the data again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Where none is named, a folder under the session's warehouse location, which
    is shared storage on a cluster too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shoplens").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return "%s/shoplens/runs/%s/%s" % (shared_root(spark), job, uuid.uuid4().hex)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of ``job`` over the tables in ``source``: the same on every run, so that runs resume or replace."""
    return "%s/shoplens/jobs/%s/%s" % (shared_root(spark), job, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (one job) and cut its lineage.

    The checkpoint files survive the loss of any executor, and every later
    use reads the same rows.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of ``job`` and read it back.

    For steps repeated many times: a checkpoint keeps the conditions that Spark has derived about its columns, and they
    multiply from step to step until planning takes longer than the work.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def versions(spark: SparkSession, paths) -> tuple:
    """(path, length, modification time) of each file or folder named, one metadata call each.

    A folder's time changes when files are added, replaced or removed in it. Used to
    remember checks made on a dataset until it changes.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in sorted(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((p, -1, -1))
            continue
        status = fs.getFileStatus(path)
        out.append((p, status.getLen(), status.getModificationTime()))
    return tuple(out)
