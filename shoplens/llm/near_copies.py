"""Exact Jaccard self-join of documents on word shingles, with signature trees.

Two documents link when their sets of distinct word 5-grams overlap by at
least ``threshold`` (Jaccard). The join runs in four steps:

1. Every text becomes a sketch: its set size, a fingerprint of the whole set,
   its ``KEYS`` smallest shingle hashes and a 2,048-bit map of its shingles.
   Equal sets collapse to one representative before anything is compared.
2. Representatives meet under small hashes they share. Each leaves out its most
   common ones (``spare_keys``), so texts that only have a widely used passage in common
   seldom meet. A pair at the threshold shares more hashes than that, but for a chance below ``MISSED``;
   as all order hashes alike, one of those is then left on both sides.
3. Under each hash, a signature tree is walked against itself. A node holds the
   OR of its members' bit maps and their size range, which bound the overlap
   of any two members; node pairs below the required overlap are dropped whole.
   Only documents that keep a possible partner go on.
4. Their full shingle sets are read, the same walk checks the overlap exactly,
   and pairs already connected are skipped, so a large group of near copies
   yields a spanning set of links instead of all its pairs.

The holders of a hash that more than ``BLOCK`` representatives share are dealt into blocks, so no task holds an
unbounded group. As each hash deals anew and pairs may meet under two hashes, the blocks of one
large group mostly become linked. Documents of different blocks are compared afterwards where
the links found by then leave the holders of a hash unconnected, after a split by size that parts no possible pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import connected_groups, join_ids, saved, set_aside
from shoplens.llm.words import Words, mix, slices, windows

KEYS = 32
MISSED = 1e-10
BITS = 2048
BLOCK = 1000
FANOUT = 8
ALL, CROWDED = -1, -2  # in place of a block's number: the whole meeting, or one block of a crowded one

_PLACE = ["unit", "key", "rep", "root", "block"]
_SKETCH = "doc_id long, n_shingles long, set_sum long, set_xor long, keys array<long>, bits binary"


def spare_keys(threshold: float) -> int:
    """How many of its ``KEYS`` hashes a document can do without: two at the threshold share more, but for a chance of ``MISSED``."""
    chance, shared = 0.0, -1
    while chance <= MISSED:
        shared += 1
        chance += comb(KEYS, shared) * threshold**shared * (1 - threshold) ** (KEYS - shared)
    return max(0, shared - 1)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice."""
    words = Words(column, lower=True)
    hashes = words.hashes()
    grams = windows(hashes, size)
    for start, stop in zip(words.first[:-1], words.first[1:], strict=True):
        if stop - start >= size:
            yield np.unique(grams[start : stop - size + 1])
        elif stop > start:  # fewer words than a shingle: the whole sequence is one
            yield windows(hashes[start:stop], int(stop - start)) ^ np.uint64(stop - start)
        else:
            yield np.zeros(0, dtype=np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch], size: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """Sketch each text; with ``whole``, add its full set as packed 64-bit hashes."""
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            part = batch.slice(start, stop - start)
            sets = list(_shingle_sets(part.column(1), size))
            counts = np.array([len(s) for s in sets], dtype=np.int64)
            bits = np.zeros((len(sets), BITS), dtype=np.uint8)
            bits[np.repeat(np.arange(len(sets)), counts), (mix(np.concatenate(sets)) % np.uint64(BITS)).astype(np.int64)] = 1
            small = [s[:KEYS] for s in sets]
            columns = {
                "doc_id": part.column(0),
                "n_shingles": pa.array(counts),
                "set_sum": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                "set_xor": pa.array(np.array([np.bitwise_xor.reduce(s) for s in sets], dtype=np.uint64).view(np.int64)),
                "keys": pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, small)]).astype(np.int32), np.concatenate(small).view(np.int64)
                ),
                "bits": pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary()),
            }
            if whole:
                columns["shingles"] = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all rows of a unit (first column) are in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(unit, unit[-1]))
        if cut or held and held[-1].column(0)[-1].as_py() != unit[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


class SignatureTree:
    """Documents under one shared hash, as nodes with OR-combined bit maps and size ranges."""

    def __init__(self, sizes: np.ndarray, keys: list[list[int]], bits: np.ndarray, key: int, turns: int, threshold: float):
        # A union is (a + b - overlap), so J >= t needs overlap >= t / (1 + t) * (a + b).
        self.share = threshold / (1 + threshold) - 1e-12
        self.order = np.argsort(sizes, kind="stable")
        self.sizes, self.bits = sizes[self.order], bits[self.order]
        self.keys = [frozenset(keys[i]) for i in self.order]
        self.key, self.turns = key, turns
        slack = self.sizes - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.levels = [(self.bits, self.sizes, self.sizes, slack)]
        while len(self.levels[-1][0]) > FANOUT:
            maps, low, high, slack = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, at, axis=0),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(slack, at),
                )
            )

    def _possible(self, level: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether members of nodes x and y can overlap enough."""
        maps, low, high, slack = self.levels[level]
        needed = self.share * (low[x] + low[y])
        most = np.minimum(high[x], high[y])
        alive = most >= needed
        for part in np.array_split(np.flatnonzero(alive), len(x) // 100_000 + 1):
            i, j = x[part], y[part]
            if level:
                common = np.bitwise_count(maps[i] & maps[j]).sum(axis=1, dtype=np.int64)
                bound = common + np.minimum(slack[i], slack[j])
            else:  # every bit that only one side has set stands for a shingle the other lacks
                bound = np.minimum(
                    high[i] - np.bitwise_count(maps[i] & ~maps[j]).sum(axis=1, dtype=np.int64),
                    high[j] - np.bitwise_count(maps[j] & ~maps[i]).sum(axis=1, dtype=np.int64),
                )
            alive[part] = bound >= needed[part]
        return alive

    def their_turn(self, i: int, j: int) -> bool:
        """Whether the pair is looked at under this hash: it is among the ``turns`` smallest that both hold."""
        return sum(k < self.key for k in self.keys[i] & self.keys[j]) < self.turns

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of member pairs (sorted positions, x < y) that may reach the threshold."""
        top = len(self.levels) - 1
        n = len(self.levels[top][0])
        x, y = np.triu_indices(n, 0 if top else 1)
        todo = [(top, x, y)]
        while todo:
            level, x, y = todo.pop()
            alive = self._possible(level, x, y)
            x, y = x[alive], y[alive]
            if not len(x):
                continue
            if not level:
                yield x, y
                continue
            below = len(self.levels[level - 1][0])
            for part in np.array_split(np.arange(len(x)), len(x) // 2000 + 1):
                i = (x[part, None, None] * FANOUT + np.arange(FANOUT)[None, :, None]).repeat(FANOUT, 2).ravel()
                j = (y[part, None, None] * FANOUT + np.arange(FANOUT)[None, None, :]).repeat(FANOUT, 1).ravel()
                keep = (i < below) & (j < below) & ((i < j) if level == 1 else (i <= j))
                todo.append((level - 1, i[keep], j[keep]))


def _trees(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[tuple[SignatureTree, pa.Table]]:
    for table in _whole_units(batches):
        unit = table.column(0).to_numpy()
        ends = np.flatnonzero(np.append(unit[1:] != unit[:-1], True)) + 1
        sizes = table.column("n_shingles").to_numpy()
        keys = table.column("keys").to_pylist()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(len(unit), -1)
        shared, blocks = table.column("key").to_numpy(), table.column("block").to_numpy()
        start = 0
        for end in ends:
            if end - start > 1:
                turns = 2 if blocks[start] == CROWDED else 1
                tree = SignatureTree(sizes[start:end], keys[start:end], bits[start:end], int(shared[start]), turns, threshold)
                yield tree, table.slice(start, end - start)
            start = end


def _open_pairs(tree: SignatureTree, table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Possible pairs of a tree that no link connects yet and that have not met in their own block."""
    root, block = (table.column(c).to_numpy()[tree.order] for c in ("root", "block"))
    for x, y in tree.pairs():
        fresh = (root[x] != root[y]) & ((block[x] != block[y]) | (block[x] < 0))
        yield x[fresh], y[fresh]


def _members_with_partner(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for tree, table in _trees(batches, threshold):
        found = np.zeros(len(tree.sizes), dtype=bool)
        for x, y in _open_pairs(tree, table):
            for i, j in zip(x.tolist(), y.tolist(), strict=True):
                if not (found[i] and found[j]) and tree.their_turn(i, j):
                    found[i] = found[j] = True
        if found.any():
            chosen = table.select(_PLACE).take(tree.order[found])
            yield from chosen.combine_chunks().to_batches()


def _spanning_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for tree, table in _trees(batches, threshold):
        blobs = table.column("shingles").to_pylist()
        sets = [np.frombuffer(blobs[i], dtype=np.uint64) for i in tree.order]
        reps = table.column("rep").to_numpy()[tree.order]
        group = np.arange(len(sets))
        links = []
        for x, y in _open_pairs(tree, table):
            for i, j in zip(x.tolist(), y.tolist(), strict=True):
                if group[i] == group[j] or not tree.their_turn(i, j):
                    continue
                a, b = len(sets[i]), len(sets[j])
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common >= threshold * (a + b - common) - 1e-9:
                    group[group == group[j]] = group[i]
                    links.append((reps[i], reps[j]))
        if links:
            a, b = np.array(links, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _meetings(reps: DataFrame, threshold: float) -> DataFrame:
    """Hashes under which representatives meet: (rep, size, key, n), n being how many hold the hash, two at least."""
    held = reps.select("rep", "n_shingles", F.explode("keys").alias("key"))
    shared = held.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    spare = F.least(F.lit(spare_keys(threshold)), F.ceil(F.first("n_shingles") * threshold - 1e-9) - 1).cast("int")
    common_first = F.sort_array(F.collect_list(F.struct("n", "key")), asc=False)
    own = held.join(shared, "key").groupBy("rep").agg(common_first.alias("own"), spare.alias("spare"), F.first("n_shingles").alias("size"))
    own = own.select("rep", "size", F.explode(F.slice("own", F.col("spare") + 1, F.lit(KEYS))).alias("own")).select("rep", "size", "own.key")
    return own.join(own.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "key")


def _block(place: str) -> Column:
    return F.pmod(F.xxhash64("rep", place), F.ceil(F.col("n") / BLOCK)).cast("int")


def _in_blocks(meetings: DataFrame) -> DataFrame:
    """Units of work in which the members of each block of a meeting are compared."""
    kind = F.when(F.col("n") > BLOCK, CROWDED).otherwise(ALL)
    return meetings.select(F.xxhash64("key", _block("key")).alias("unit"), "key", "rep", F.col("rep").alias("root"), kind.alias("block"))


def _across_blocks(meetings: DataFrame, links: DataFrame, threshold: float) -> DataFrame | None:
    """Units for pairs from different blocks, for hashes whose holders the links do not connect; None if all are connected."""
    crowded = meetings.filter(F.col("n") > BLOCK)
    if crowded.isEmpty():
        return None
    roots = connected_groups(links).withColumnRenamed("node", "rep")
    crowded = saved(join_ids(crowded, roots, "rep", "left").withColumn("root", F.coalesce("root", "rep")), "crowded_meetings")
    apart = crowded.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    apart = crowded.join(apart.select("key"), "key").withColumn("block", _block("key")).drop("n")
    # Sizes of a pair differ by less than one range, so they are in the same or in neighbouring ones.
    size_range = F.floor(F.log("size") / F.lit(log(1 / threshold) + 1e-9))
    places = apart.withColumn("place", F.explode(F.array(F.xxhash64("key", size_range), F.xxhash64("key", size_range + 1))))
    counted = places.groupBy("place").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    places = saved(places.join(counted.select("place", "n"), "place").withColumn("part", _block("place")), "unconnected_meetings")
    if places.isEmpty():
        return None
    other = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / BLOCK).cast("int") - 1))
    both = F.xxhash64("place", F.least("part", "other"), F.greatest("part", "other"))
    return places.withColumn("other", other).select(both.alias("unit"), "key", "rep", "root", "block")


def _by_unit(rows: DataFrame) -> DataFrame:
    return rows.select("unit", *[c for c in rows.columns if c != "unit"]).repartition("unit").sortWithinPartitions("unit")


def _links(units: DataFrame, sketch: DataFrame, texts: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """Links (a, b) that connect all near copies of each unit."""
    kept = units.groupBy("rep").agg(F.collect_set("key").alias("keys"))
    members = saved(
        _by_unit(units.join(sketch.drop("keys").join(kept, "rep"), "rep")).mapInArrow(
            partial(_members_with_partner, threshold=threshold), "unit long, key long, rep long, root long, block int"
        ),
        "possible_partners",
    )
    wanted = join_ids(texts, members.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    whole = wanted.mapInArrow(partial(_sketches, size=shingle, whole=True), _SKETCH + ", shingles binary")
    whole = whole.select(F.col("doc_id").alias("rep"), "n_shingles", "bits", "shingles")
    ready = members.join(whole, "rep").join(kept, "rep")
    return _by_unit(ready).mapInArrow(partial(_spanning_links, threshold=threshold), "a long, b long")


def near_copy_groups(documents: DataFrame, *, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """Group documents connected by links of Jaccard similarity ``threshold`` or more.

    Reads ``doc_id`` and ``text`` and returns, for every input row, ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id`` (the smallest doc_id
    it can reach by links, itself included). Words are lower-cased in A-Z only.
    A text with fewer words than a shingle has its whole word sequence as one
    shingle; a null or blank text has an empty set and links with nothing.
    Rows repeating a doc_id are one document for grouping. A row without a
    doc_id links with nothing and gets a null component. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(partial(_sketches, size=shingle, whole=False), _SKETCH), "shingle_sketches")

    same = ["n_shingles", "set_sum", "set_xor"]
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("rep"), F.count("*").alias("rows")).filter("rows > 1")
    first = saved(first.drop("rows"), "repeated_sets")
    copies = saved(join_ids(filled.select("doc_id", *same), first, same, "inner").filter("doc_id <> rep"), "equal_shingle_sets")
    reps = join_ids(filled, copies.drop("rep"), ["doc_id", *same], "left_anti").withColumnRenamed("doc_id", "rep")

    meetings = saved(_meetings(reps, threshold), "shingle_meetings")
    sketch = reps.select("rep", "n_shingles", "keys", "bits")
    links = saved(_links(_in_blocks(meetings), sketch, texts, threshold, shingle), "near_copy_links")
    rest = _across_blocks(meetings, links, threshold)
    if rest is not None:
        links = links.union(saved(_links(rest, sketch, texts, threshold, shingle), "near_copy_links"))

    groups = connected_groups(links.union(copies.select("doc_id", "rep")))
    return (
        join_ids(sketches.select("doc_id", "n_shingles"), groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    )


def keep_one_of_each_group(documents: DataFrame, **options) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    Columns and rows are otherwise as given; options are those of ``near_copy_groups``.
    """
    groups = near_copy_groups(documents, **options)
    extra = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    rows = set_aside(documents, "doc_id")
    return join_ids(rows, saved(extra, "extra_copies"), "doc_id", "left_anti").select(*rows.columns).toDF(*documents.columns)


def documents_by_near_copy_group(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every row of ``documents`` in ``folder``, at a similarity of 0.8 on word 5-grams."""
    return near_copy_groups(spark.read.parquet(folder + "/documents.parquet"))
