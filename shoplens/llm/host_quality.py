"""Quality rules judged per text and per host.

Each text is measured in one pass (words, symbols, repeated lines, repeated
passages) and fails if it is too short or mostly repeats itself. Hosts are
then judged by how many of their texts fail. A host with few texts says
little, so its rate is shrunk towards that of all hosts: a beta prior is
fitted to the observed rates, and a host's rate is the mean of its posterior.
Texts of a host above ``max_host_rate`` go, whatever their own measures say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import join_ids, saved
from shoplens.llm.words import Words, mix, slices, windows

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
MAX_HOST_RATE = 0.5
MAX_PRIOR_TEXTS = 1000.0  # a prior never outweighs so many texts, even if all hosts are alike

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(mask, dtype=np.int64))[offsets])


def _repeated_lines(words: Words) -> np.ndarray:
    breaks = np.flatnonzero(words.raw == 0x0A)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    ends = np.append(starts[1:], len(words.raw))
    ends = ends - np.isin(ends - 1, breaks)  # without the line break
    starts, ends = starts[ends > starts], ends[ends > starts]
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(words.offsets, starts, "right") - 1
    lines = mix(words.hasher(starts, ends) + text.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    count = len(words.offsets) - 1
    return np.bincount(text, minlength=count) - np.bincount(text[first], minlength=count)


def _repeated_words(words: Words) -> np.ndarray:
    grams, text = windows(words.hashes(), WINDOW), words.text_of()
    inside = np.flatnonzero(text[: len(grams)] == text[WINDOW - 1 :]) if len(grams) else np.zeros(0, np.int64)
    keys = mix(grams[inside] + text[inside].astype(np.uint64))
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = inside[count[which] > 1]
    step = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(step, again, 1)
    np.add.at(step, again + WINDOW, -1)
    return np.bincount(text[np.cumsum(step[:-1]) > 0], minlength=len(words.first) - 1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column(2)):
            part = batch.slice(start, stop - start)
            words = Words(part.column(2))
            inside = np.zeros(len(words.raw) + 1, dtype=np.int8)
            inside[words.starts] += 1
            inside[words.ends] -= 1
            letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (words.raw & 0xC0 != 0x80)  # first bytes of characters
            measures = (
                np.diff(words.first),
                _per_text(letters, words.offsets),
                _per_text(_SYMBOL[words.raw], words.offsets),
                _repeated_lines(words),
                _repeated_words(words),
            )
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *[pa.array(m.astype(np.int64)) for m in measures]],
                names=["doc_id", "host", *_MEASURES],
            )


def judged_hosts(texts: DataFrame, max_host_rate: float) -> DataFrame:
    """One row per host of ``texts`` (``host``, ``base_failed``): ``host_rate``, shrunk, and ``host_failed``.

    The prior's mean and weight match the mean and variance of the hosts' true rates: what few texts per host add to
    the variance by chance is taken off first, so many small hosts do not pass for very different ones.
    """
    hosts = texts.filter("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("texts"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    hosts = saved(hosts, "host_failures")
    rate = F.col("failed") / F.col("texts")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("texts"))).first()
    mean = mean or 0.0
    variance = max(0.0, (variance or 0.0) - mean * (1 - mean) * (chance or 0.0))
    weight = MAX_PRIOR_TEXTS if not variance else min(MAX_PRIOR_TEXTS, max(1.0, mean * (1 - mean) / variance - 1))
    shrunk = (F.col("failed") + F.lit(mean * weight)) / (F.col("texts") + F.lit(weight))
    return hosts.select("host", shrunk.alias("host_rate"), (shrunk > max_host_rate).alias("host_failed"))


def judged_texts(documents: DataFrame, *, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict of every row.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier line),
    ``n_repeat_words`` (words in 5-word passages found twice or more in the text),
    ``base_failed``, ``kept`` and ``host_rate``. A null or blank text has no
    words and fails; a row without a host is judged by its own measures only.
    """
    columns = [F.col("doc_id"), F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text")]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = "doc_id %s, host string, %s" % (id_type, ", ".join(m + " long" for m in _MEASURES))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    texts = saved(documents.select(*columns).mapInArrow(_measure, schema).withColumn("base_failed", failed), "text_measures")
    judged = join_ids(texts, judged_hosts(texts, max_host_rate), "host", "left")
    kept = ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    return judged.select("doc_id", *_MEASURES, "base_failed", kept.alias("kept"), "host_rate")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``, whose ``source`` is its host."""
    return judged_texts(spark.read.parquet(folder + "/documents.parquet"))
