"""Reading and writing the six commerce tables.

Tables are read under their declared schemas, never inferred: the stored
schema is checked first, from file metadata only, and a missing table, a
missing column or a column of another type is an error naming the table.
Writes replace a dataset as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.functions.labels import month_label
from shoplens.sources.storage import versions
from shoplens.tables import SCHEMAS, Tables, schema_of


# Text formats write timestamps with microseconds and an offset, so they read back exactly.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_TEXT_FORMATS = ("json", "csv")
# CSV keeps padding and line breaks inside values as stored.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


class TableSchemaError(ValueError):
    """A stored table is missing or does not match its declared schema."""


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    folder = folder.rstrip("/")
    return "%s/%s.parquet" % (folder, table) if fmt == "parquet" else "%s/%s" % (folder, table)


def _check_schema(stored, table: str) -> None:
    types = {f.name: f.dataType for f in stored.fields}
    for field in schema_of(table).fields:
        if field.name not in types:
            raise TableSchemaError("%s: missing column %s" % (table, field.name))
        if types[field.name] != field.dataType:
            raise TableSchemaError(
                "%s: column %s is %s, declared %s"
                % (table, field.name, types[field.name].simpleString(), field.dataType.simpleString())
            )


# Stored schemas already read, by path and version: checked once until the dataset changes.
_STORED_SCHEMAS: dict[tuple, object] = {}


def _stored_schema(spark: SparkSession, path: str, fmt: str):
    key = (fmt, versions(spark, [path]))
    if key not in _STORED_SCHEMAS:
        # footer metadata only: no data is scanned here
        _STORED_SCHEMAS[key] = spark.read.format(fmt).load(path).schema
    return _STORED_SCHEMAS[key]


def _check_fields(spark: SparkSession, path: str, table: str, fmt: str) -> None:
    """Check the field names of a text table: the header of a CSV, in order, or the keys of JSON rows."""
    declared = schema_of(table).fieldNames()
    if fmt == "csv":
        stored = spark.read.options(**_CSV_OPTIONS).csv(path).columns
        if stored and stored != declared:
            raise TableSchemaError("%s: columns are %s, declared %s" % (table, ", ".join(stored), ", ".join(declared)))
    elif fmt == "json":
        rows = spark.read.text(path)
        for part in (rows.limit(1000), rows):  # all rows only if some column is in none of the first
            keys = {r[0] for r in part.select(F.explode(F.json_object_keys("value"))).distinct().collect()}
            missing = [c for c in declared if c not in keys]
            if not missing or not keys:
                return
        raise TableSchemaError("%s: missing column %s" % (table, ", ".join(missing)))


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table under its declared schema, after checking the stored schema."""
    path = table_path(folder, table, fmt)
    declared = schema_of(table)
    try:
        if fmt in ("parquet", "orc"):
            _check_schema(_stored_schema(spark, path, fmt), table)
            return spark.read.format(fmt).schema(declared).load(path)
        reader = spark.read.format(fmt).schema(declared)
        if fmt in _TEXT_FORMATS:
            reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        if fmt == "csv":
            reader = reader.options(**_CSV_OPTIONS).option("mode", "FAILFAST")
        elif fmt == "json":
            reader = reader.option("mode", "FAILFAST")
        _check_fields(spark, path, table, fmt)
        rows = reader.load(path)
        try:
            rows.limit(100).collect()  # FAILFAST: the first rows must have the declared types
        except (PySparkException, Py4JJavaError) as exc:
            raise TableSchemaError("%s: a value is not of its declared type in %s (%s)" % (table, path, exc)) from exc
        return rows
    except AnalysisException as exc:
        raise TableSchemaError("%s: cannot read %s (%s)" % (table, path, exc)) from exc


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet", register: bool = False) -> Tables:
    """The six tables of ``folder``, each read and checked on first use.

    With ``register`` all six are read now and exposed to SQL by their names.
    """
    if register:
        frames = {name: read_table(spark, folder, name, fmt) for name in SCHEMAS}
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
        return Tables.from_table_names(frames)
    return Tables(loader=lambda name: read_table(spark, folder, name, fmt))


def row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count of stored rows (repeats included).

    Each count is a global aggregate with map-side partial counts; the union
    of one-row results is tiny.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_row_counts(t: Tables) -> DataFrame:
    """Stored rows of each commerce table."""
    return row_counts(t.by_table_name())


def write_tables(t: Tables, folder: str, fmt: str = "parquet") -> DataFrame:
    """Bulk-load the six tables into ``folder``, one dataset per table, replacing earlier content.

    Returns one row per table with the number of rows written, counted from
    the written datasets.
    """
    spark = t.customers.sparkSession
    for name, df in t.by_table_name().items():
        writer = df.write.mode("overwrite").format(fmt)
        if fmt in _TEXT_FORMATS:
            writer = writer.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        if fmt == "csv":
            writer = writer.options(**_CSV_OPTIONS)
        elif fmt == "json":
            writer = writer.option("ignoreNullFields", False)
        writer.save(table_path(folder, name, fmt))
    written = {name: read_table(spark, folder, name, fmt) for name in SCHEMAS}
    return row_counts(written)


def export_results(reports: Mapping[str, Callable[[], DataFrame]], folder: str) -> DataFrame:
    """Write each report as JSON lines under ``folder/<report>``, null fields written explicitly.

    Each report is one overwrite job: Spark's output committer moves the task
    files into place only when the whole job succeeds, so a failed run leaves
    no half-written report, and a rerun replaces the earlier output. Returns
    one row per report with its row count, read back from the written files.
    """
    written = []
    spark = None
    for name, build in reports.items():
        df = build()
        spark = df.sparkSession
        path = "%s/%s" % (folder.rstrip("/"), name)
        df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
        written.append((name, path))
    parts = [
        spark.read.text(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        for name, path in written
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_sales_by_month(sales: DataFrame, folder: str) -> DataFrame:
    """Write sales lines partitioned by order month (``month=yyyy-MM``); report each month's content.

    Dynamic partition overwrite replaces only the months present in ``sales``;
    other months already in ``folder`` stay. Returns, per stored month, the
    number of lines and their exact revenue, read back from the dataset.
    """
    spark = sales.sparkSession
    with_month = sales.withColumn("month", month_label("order_date"))
    (
        with_month.hint("rebalance", F.col("month"))  # large months are split over several tasks and files
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(folder)
    )
    stored = spark.read.schema(with_month.schema).parquet(folder)
    return stored.groupBy("month").agg(
        F.count("item_id").alias("lines"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"),
    )


def write_partitioned(df: DataFrame, folder: str, by: list[str]) -> DataFrame:
    """Write ``df`` partitioned by the columns ``by``, replacing only the partitions present.

    Returns the number of rows stored per partition, read back from the dataset.
    """
    spark = df.sparkSession
    (
        df.hint("rebalance", *[F.col(c) for c in by])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(folder)
    )
    stored = spark.read.schema(df.schema).parquet(folder)
    return stored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
