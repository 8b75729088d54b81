"""From raw documents to token files, in five stages.

Texts in no known language go; of each group of near copies one document
stays; documents that hold benchmark items go; sources are mixed to their
target weights; and what is left is written as token records. ``run`` saves
each stage's result in the cluster's shared folder before the next one reads
it, so a failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.contamination import without_leaks
from shoplens.llm.language_id import in_known_language
from shoplens.llm.mixing import mixed
from shoplens.llm.near_copies import keep_one_of_each_group
from shoplens.llm.tables import saved
from shoplens.llm.token_files import token_digests


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language, and those without a letter."""
    return in_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark in ``sf_dir``."""
    return without_leaks(docs, spark.read.parquet(sf_dir + "/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its target share of words."""
    return mixed(docs)


def token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return the place, length and checksum of each record."""
    return token_digests(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each_group),
    ("benchmark", decontaminated),
    ("mix", mixed_sources),
    ("tokens", token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; the result describes the token records."""
    docs = spark.read.parquet(sf_dir + "/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
