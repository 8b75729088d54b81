"""A Merkle manifest of a document table: proof that each document is in it, unchanged.

Every document is a leaf, every eight neighbours of one language make a node,
and so on up to one root per language and one for the table.

A leaf's place is its rank among the document ids of its language. It comes from bitmaps, not from
a sort: each language's ids are set as bits in 64-bit words, which tasks merge with OR before
and after the shuffle; 64 words make a page, which keeps only its non-empty words and a directory of
the bits set before each. The rank is then the documents in earlier pages, plus a directory entry,
plus the bits below the id's own in its word.

Each level is then a table of slot arrays, keyed by language and number, with up to eight
nodes each, and an eighth as long as the one below. Proofs are handed down the same
tables from the root: a node's proof is what stands beside it, followed by its parent's proof. A
language that is down to one node passes it on unchanged until the others are.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import join_ids, saved
from shoplens.operators.positions import global_positions, global_running_total

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PAGES_BROADCAST = 20_000  # pages of a bitmap, up to 1 KB each
GROUPS_BROADCAST = 100_000
_WORD_BITS, _PAGE_BITS = 6, 12  # bits of an id within its word and its page
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEPS = "array<struct<before:string,after:string>>"


def _same_group() -> Column:
    return F.col("group").eqNullSafe(F.col("of"))


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts), 256)


def _framed(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(fields: Sequence[Column]) -> Column:
    """Digest of a row's fields, each as its length in bytes, a colon and its value, or ``-`` for null."""
    return digest(*[_framed(f) for f in fields])


def _below(bit: Column) -> Column:
    """A mask of the bits below number ``bit`` (0 to 63)."""
    return F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit.cast("int")))


def bitmap_pages(ids: DataFrame) -> DataFrame:
    """Compressed bitmaps of (group, id) rows.

    One row per group and page of 4,096 ids: ``filled`` marks its non-empty words, ``words`` are these
    words, ``ranks`` the bits set in the page before each word and in all, and ``earlier`` the ids of the group in earlier pages.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("id", F.lit(64)).cast("int"))
    words = ids.groupBy("group", F.shiftright("id", _WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits"))
    entry = F.struct(F.pmod("word", F.lit(64)).cast("int").alias("at"), "bits")
    pages = words.groupBy("group", F.shiftright("word", _PAGE_BITS - _WORD_BITS).alias("page")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("word", F.lit(64)).cast("int"))).alias("filled"),
        F.sum(F.bit_count("bits")).alias("size"),
    )
    ranks = F.aggregate(
        "entries",
        F.array(F.lit(0).cast("long")),
        lambda ranks, e: F.concat(ranks, F.array(F.element_at(ranks, -1) + F.bit_count(e.bits))),
    )
    order = [F.col("group"), F.col("page")]
    placed = global_running_total(pages.withColumn("ranks", ranks), order, "size", running="through")
    starts = placed.groupBy("group").agg(F.min(F.col("through") - F.col("size")).alias("start"))
    earlier = F.col("through") - F.col("size") - F.col("start")
    return join_ids(placed, starts.withColumnRenamed("group", "of"), _same_group(), "inner", GROUPS_BROADCAST).select(
        "group", "page", "filled", F.col("entries.bits").alias("words"), "ranks", earlier.alias("earlier")
    )


def rank_of(number: Column) -> Column:
    """Ids of the page's group below ``number``, which lies in the page of this row of ``bitmap_pages``."""
    word, bit = F.pmod(F.shiftright(number, _WORD_BITS), F.lit(64)), F.pmod(number, F.lit(64))
    at = F.bit_count(F.col("filled").bitwiseAND(_below(word))).cast("int") + 1
    return F.col("earlier") + F.element_at("ranks", at) + F.bit_count(F.element_at("words", at).bitwiseAND(_below(bit)))


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``position``, from 0, of each row among those of its ``group`` in ascending order of ``id``.

    A bitmap holds an id once. If ids of a group repeat or are null, rows are numbered by a distributed sort on id (null first)
    and ``node`` instead.
    """
    seen = rows.select("group", "id").filter("id IS NOT NULL")
    pages = saved(bitmap_pages(seen), "bitmap_pages")
    if pages.agg(F.sum(F.element_at("ranks", -1))).first()[0] == rows.count():
        names = [F.col(c) for c in rows.columns]
        here = _same_group() & (F.shiftright("id", _PAGE_BITS) == F.col("page"))
        return join_ids(rows, pages.withColumnRenamed("group", "of"), here, "inner", PAGES_BROADCAST).select(
            *names, rank_of(F.col("id")).alias("position")
        )
    placed = global_positions(rows, [F.col(c) for c in ("group", "id", "node")], position="place")
    starts = placed.groupBy("group").agg(F.min("place").alias("start")).withColumnRenamed("group", "of")
    return join_ids(placed, starts, _same_group(), "inner", GROUPS_BROADCAST).select(
        *rows.columns, (F.col("place") - F.col("start")).alias("position")
    )


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce (group, position, node, row) to one (group, node) each; also return the slot arrays of every level, leaves first."""
    sizes = saved(nodes.groupBy("group").agg(F.max("position").alias("last")), "manifest_sizes")
    nodes = join_ids(nodes, sizes.withColumnRenamed("group", "of"), _same_group(), "inner", GROUPS_BROADCAST).drop("of")
    last, levels = sizes.agg(F.max("last")).first()[0] or 0, []
    while last or not levels:
        entry = F.struct("position", *[c for c in nodes.columns if c in ("node", "row")])
        slots = nodes.groupBy("group", F.floor(F.col("position") / FANOUT).alias("slot")).agg(
            F.first("last").alias("last"), F.sort_array(F.collect_list(entry)).alias("entries")
        )
        levels.append(saved(slots, "manifest_level"))
        node = F.when(F.col("last") == 0, F.col("entries.node")[0]).otherwise(F.sha2(F.array_join("entries.node", ""), 256))
        nodes = levels[-1].select("group", F.col("slot").alias("position"), F.floor(F.col("last") / FANOUT).alias("last"), node.alias("node"))
        last //= FANOUT
    return levels, nodes.select("group", "node")


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """(row, node, proof) of every lowest node, given the (group, proof) of the groups' roots.

    A proof is a list of steps from the node up, each with what stands before and after it in its slot array.
    """
    proofs = above.withColumn("position", F.lit(0).cast("long"))
    for slots in reversed(levels):
        up = proofs.select(F.col("group").alias("of"), F.col("position").alias("number"), F.col("proof").alias("above"))
        each = slots.join(up, _same_group() & (F.col("slot") == F.col("number"))).select("*", F.posexplode("entries").alias("at", "entry"))
        step = F.struct(
            F.array_join(F.slice("entries.node", F.lit(1), F.col("at")), "").alias("before"),
            F.array_join(F.slice("entries.node", F.col("at") + 2, F.lit(FANOUT)), "").alias("after"),
        )
        proofs = each.select("group", "entry.*", F.when(F.col("last") == 0, F.col("above")).otherwise(F.concat(F.array(step), "above")).alias("proof"))
    return proofs.select("row", "node", "proof")


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, node, lambda below, step: digest(step.before, below, step.after))


def manifest(documents: DataFrame, *carried: str) -> DataFrame:
    """Leaf, roots and proof of every document.

    Reads ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, any of which may be null. Returns for each row ``doc_id``,
    ``lang``, ``leaf``, ``subroot`` (its language's), ``root`` and ``proof``, to be checked with ``folded``, and the columns named in
    ``carried``; other columns are ignored. Leaves ascend by doc_id within a language, null first, then by digest; every
    repeated row is a leaf of its own. Languages ascend bytewise, null first. An empty table has no rows and no root.
    """
    lang, doc_id = F.col("lang").cast("string"), F.col("doc_id").cast("long")
    row = F.struct(doc_id.alias("doc_id"), lang.alias("lang"), *[F.col(c) for c in carried])
    fields = leaf([F.col(f) for f in FIELDS])
    leaves = saved(documents.select(lang.alias("group"), doc_id.alias("id"), fields.alias("node"), row.alias("row")), "manifest_leaves")
    levels, subroots = _levels(saved(ranked(leaves).drop("id"), "manifest_places"))

    languages = global_positions(saved(subroots, "manifest_subroots"), [F.col("group")], position="place")
    nodes = languages.select(F.lit(0).alias("group"), (F.col("place") - 1).alias("position"), "node", F.struct(F.col("group").alias("lang")).alias("row"))
    top, roots = _levels(nodes)
    upper = _proofs(top, roots.select("group", F.array().cast(_STEPS).alias("proof")))
    root = roots.agg(F.first("node")).first()[0]
    known = saved(upper.select(F.col("row.lang").alias("group"), F.col("node").alias("subroot"), "proof"), "manifest_roots")

    proofs = _proofs(levels, known.select("group", "proof")).select("row.*", F.col("node").alias("leaf"), F.lit(root).alias("root"), "proof")
    whole = join_ids(
        proofs, known.select(F.col("group").alias("of"), "subroot"), F.col("lang").eqNullSafe(F.col("of")), "inner", GROUPS_BROADCAST
    )
    return whole.select("doc_id", "lang", "leaf", "subroot", "root", "proof", *[c for c in carried if c not in ("doc_id", "lang")])


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of every row of ``documents`` in ``folder``, checked against copies of which some were altered.

    A copy whose doc_id has a CRC-32 that 3 divides comes with its text in lower case (A-Z). ``folded_root`` is what the copy and the
    original proof give, and ``verified`` says whether that is the root.
    """
    documents = spark.read.parquet(folder + "/documents.parquet")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(altered, F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    copy = leaf([text if f == "text" else F.col(f) for f in FIELDS])
    found = manifest(documents.withColumn("copy", copy), "copy").withColumn("folded_root", folded(F.col("copy"), F.col("proof")))
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
