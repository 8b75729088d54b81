"""Find benchmark items that leaked into documents, verbatim or edited.

Word 3-grams of the benchmark are seeds. A first pass counts in how many
documents each occurs; an item keeps the grams that are rare in the corpus
and, wherever it has none, the rarest gram of every few, so common phrases
start few alignments and no stretch of an item is left without a seed.
Documents that hold a good part of an item, its verbatim and edited copies, do
not count for its grams, so an item keeps its seeds however widely it leaked. A
second pass looks the seeds up in every document and aligns the words around
each hit with the item (Smith-Waterman), which tolerates replaced, added and
missing words. An item counts as leaked when the alignment reaches
``min_score`` of what a verbatim copy scores.

The benchmark goes to the tasks in blocks of bounded size, one pair of passes
each, so neither a broadcast nor the driver holds more than one block. No
document text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import join_ids, saved, set_aside
from shoplens.llm.words import ALPHANUMERIC, Words, slices, windows

SEED_WORDS = 3
WINDOW = 3  # an item keeps at least the rarest of every 3 neighbouring grams
RARE_SHARE = 0.001  # a gram found in at most this share of the documents is rare
COPY_SHARE = 0.2  # a document with this share of an item's grams, and two at least, is taken for a copy of it
GRAM_ITEMS = 64  # copies are looked for among so many of the items that share a gram
BLOCK_BYTES = 32_000_000  # benchmark text handled at once
MATCH, MISMATCH, GAP = 2, -1, 1
_FILTER_BITS = 22


def _folded(column: pa.Array) -> Words:
    return Words(pc.utf8_lower(column.cast(pa.large_string())), inside=ALPHANUMERIC)


class Seeds:
    """Grams of a block of benchmark items, sorted by hash, with a bit filter in front of the search."""

    def __init__(self, grams: np.ndarray, item: np.ndarray, at: np.ndarray):
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.at = grams[order], item[order], at[order]
        self._maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._maybe[self._slot(grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word position, first seed, end of seeds) for each gram of the texts that is a seed."""
        grams = windows(hashes, SEED_WORDS)
        spot = np.flatnonzero(self._maybe[self._slot(grams)])
        low = np.searchsorted(self.grams, grams[spot], "left")
        high = np.searchsorted(self.grams, grams[spot], "right")
        text = np.searchsorted(words.first, spot, "right")
        keep = (high > low) & (spot + SEED_WORDS <= words.first[text])
        return spot[keep], low[keep], high[keep]


class Items:
    """A block of benchmark items as word hashes, ``first[i]:first[i + 1]`` being those of item i."""

    def __init__(self, ids: list[int], texts: pa.Array):
        words = _folded(texts)
        self.ids, self.hashes, self.first = np.array(ids, dtype=np.int64), words.hashes(), words.first
        grams = windows(self.hashes, SEED_WORDS)
        item = words.text_of()[: len(grams)]
        inside = np.arange(len(grams)) + SEED_WORDS <= self.first[item + 1]
        self.grams, self.item = grams[inside], item[inside]
        self.at = np.flatnonzero(inside) - self.first[self.item]

    def all_seeds(self) -> Seeds:
        """Every distinct gram of each item once."""
        order = np.lexsort((self.item, self.grams))
        grams, item = self.grams[order], self.item[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (item[1:] != item[:-1]))[: len(order)]
        return Seeds(grams[new], item[new], self.at[order][new])

    def rare_seeds(self, counts: dict[int, int], documents: int) -> Seeds:
        found = np.array([counts.get(g, 0) for g in self.grams.view(np.int64).tolist()], dtype=np.int64)
        keep = found <= max(1, RARE_SHARE * documents)
        for start in range(WINDOW):  # every run of WINDOW grams keeps its rarest one
            for low in range(start, len(found) - WINDOW + 1, WINDOW):
                if self.item[low] == self.item[low + WINDOW - 1]:
                    keep[low + int(np.argmin(found[low : low + WINDOW]))] = True
        short = np.bincount(self.item, minlength=len(self.ids)) < WINDOW
        keep |= short[self.item]
        return Seeds(self.grams[keep], self.item[keep], self.at[keep])


def _outside_copies(text: np.ndarray, low: np.ndarray, high: np.ndarray, seeds: Seeds, grams_of: np.ndarray) -> np.ndarray:
    """Whether each gram (seeds ``low`` to ``high``) of a text is there without a copy of an item that holds it."""
    width = np.minimum(high - low, GRAM_ITEMS)
    each = np.repeat(np.arange(len(low)), width)
    item = seeds.item[np.arange(len(each)) - np.repeat(np.cumsum(width) - width, width) + low[each]]
    _, pair, held = np.unique(text[each] * len(grams_of) + item, return_inverse=True, return_counts=True)
    copied = held[pair] >= np.maximum(2, COPY_SHARE * grams_of[item])
    outside = np.ones(len(low), dtype=bool)
    outside[each[copied]] = False
    return outside


def _count_seeds(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    seeds = shared.value
    grams_of = np.bincount(seeds.item)
    total = np.zeros(len(seeds.grams), dtype=np.int64)
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            words = _folded(batch.column(1).slice(start, stop - start))
            spot, low, high = seeds.find(words, words.hashes())
            if not len(spot):
                continue
            text = np.searchsorted(words.first, spot, "right")
            _, once = np.unique(text * len(total) + low, return_index=True)
            text, low, high = text[once], low[once], high[once]
            total += np.bincount(low[_outside_copies(text, low, high, seeds, grams_of)], minlength=len(total))
    hit = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"gram": pa.array(seeds.grams[hit].view(np.int64)), "found": pa.array(total[hit])})


def alignment_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of each row of ``items`` against the same row of ``passages`` (word hashes).

    Rows are padded with 0 in ``items`` and 1 in ``passages``, which match nothing.
    """
    rows, width = passages.shape
    slope = np.arange(width, dtype=np.int32) * GAP
    above = np.zeros((rows, width + 1), dtype=np.int32)
    best = np.zeros(rows, dtype=np.int32)
    for k in range(items.shape[1]):
        step = np.where(passages == items[:, k, None], np.int32(MATCH), np.int32(MISMATCH))
        here = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] - GAP), 0)
        here = np.maximum.accumulate(here + slope, axis=1) - slope  # gaps along the passage
        above[:, 1:] = here
        np.maximum(best, here.max(axis=1), out=best)
    return best


def _gather(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, fill: int) -> np.ndarray:
    at = low[:, None] + np.arange(max(1, int((high - low).max())))
    inside = at < high[:, None]
    return np.where(inside, hashes[np.where(inside, at, 0)], np.uint64(fill))


def _leaks(batches: Iterator[pa.RecordBatch], shared, min_score: float) -> Iterator[pa.RecordBatch]:
    items, seeds = shared.value
    length = np.diff(items.first)
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            words = _folded(batch.column(1).slice(start, stop - start))
            hashes = words.hashes()
            spot, low, high = seeds.find(words, hashes)
            if not len(spot):
                continue
            # One row per (hit, seed); the item would begin at word ``begin`` of the slice.
            each = np.repeat(np.arange(len(spot)), high - low)
            seed = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]
            item, begin = seeds.item[seed], spot[each] - seeds.at[seed]
            text = np.searchsorted(words.first, spot[each], "right") - 1
            order = np.lexsort((begin, item, text))
            text, item, begin = text[order], item[order], begin[order]
            # Hits of one item that would begin within a quarter of its length belong to one passage.
            fresh = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(begin) > length[item[1:]] // 4))
            head = np.flatnonzero(fresh)
            tail = np.append(head[1:], len(fresh)) - 1
            text, item = text[head], item[head]
            room = length[item] // 4 + 2
            left = np.maximum(begin[head] - room, words.first[text])
            right = np.minimum(begin[tail] + length[item] + room, words.first[text + 1])
            score = np.zeros(len(head))
            by_size = np.argsort(right - left, kind="stable")
            at = 0
            while at < len(by_size):  # passages of like size together, about a million cells a row at most
                take = by_size[at : at + 4000]
                take = take[: max(1, int(1_000_000 // (right - left)[take].max()))]
                at += len(take)
                score[take] = alignment_scores(
                    _gather(items.hashes, items.first[item[take]], items.first[item[take] + 1], 0),
                    _gather(hashes, left[take], right[take], 1),
                ) / (MATCH * length[item[take]])
            leaked = np.flatnonzero(score >= min_score)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0).take(pa.array(text[leaked] + start)),
                    "item_id": pa.array(items.ids[item[leaked]]),
                    "score": pa.array(score[leaked]),
                    "first_word": pa.array(left[leaked] - words.first[text[leaked]]),
                }
            )


def leaked_items(documents: DataFrame, benchmark: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Benchmark items found in documents: one row per (doc_id, item_id).

    Returns ``doc_id``, ``item_id``, ``score`` (1.0 for a verbatim copy) and
    ``first_word``, the word of the document near which the best copy begins.
    Case, punctuation and white space are ignored. Null and empty texts, and
    items of fewer than three words, match nothing; rows that repeat an id are
    reported once. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tests = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    tests = tests.filter("item_id IS NOT NULL AND text IS NOT NULL")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    n_documents = documents.count()
    found = spark.createDataFrame([], "doc_id long, item_id long, score double, first_word long")
    for block in range(blocks):
        part = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        items = Items(part.column("item_id").to_pylist(), part.column("text").combine_chunks())
        counting = spark.sparkContext.broadcast(items.all_seeds())
        counts = texts.mapInArrow(partial(_count_seeds, shared=counting), "gram long, found long")
        counts = {r.gram: r.found for r in counts.groupBy("gram").agg(F.sum("found").alias("found")).toLocalIterator()}
        shared = spark.sparkContext.broadcast((items, items.rare_seeds(counts, n_documents)))
        leaks = texts.mapInArrow(
            partial(_leaks, shared=shared, min_score=min_score), "doc_id long, item_id long, score double, first_word long"
        )
        found = found.union(saved(leaks, "benchmark_leaks"))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max_by("first_word", F.struct("score", -F.col("first_word"))).alias("first_word"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark item was found, otherwise as given.

    A row without a doc_id cannot be named in the findings and stays.
    """
    leaked = leaked_items(documents, benchmark, **options).select("doc_id").distinct()
    rows = set_aside(documents, "doc_id")
    return join_ids(rows, saved(leaked, "leaked_documents"), "doc_id", "left_anti").select(*rows.columns).toDF(*documents.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``, both read from ``folder``."""
    return leaked_items(spark.read.parquet(folder + "/documents.parquet"), spark.read.parquet(folder + "/benchmark.parquet"))
