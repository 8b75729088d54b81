"""Run one shoplens job by name and save its result.

    spark-submit shoplens/cli.py category_profitability hdfs:///shop/current hdfs:///reports/cat --format parquet

The session comes from spark-submit (master, checkpoint folder, shuffle
partitions); the job reads the six tables from the input folder and its result
is written to the output folder, replacing what a previous run wrote there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shoplens import jobs


def job_names() -> list[str]:
    """Names of all runnable jobs: public functions of :mod:`shoplens.jobs` taking (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a shoplens job and save its result.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the six shop tables")
    parser.add_argument("output", help="folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("shoplens-" + args.job).getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
