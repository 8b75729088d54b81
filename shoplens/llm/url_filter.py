"""Judge URLs by a few rules and a long list of blocked addresses.

Rules name a host and the start of a path, cover subdomains, and the longest
that fits decides. All other URLs are looked up in the list, in canonical
form. A blocked Bloom filter stands in front: each listed URL sets one bit in
each of the eight words of one block, so a lookup reads a single block. The
filter has a block for every ``URLS_PER_BLOCK`` listed URLs, so it stays as selective on a long
list; it is broadcast up to ``BLOCKS_BROADCAST`` blocks, and beyond that each URL is brought to its
block by a join. Only URLs that pass it take part in the exact join, which
removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import join_ids, saved

URLS_PER_BLOCK = 48  # in 512 bits: about 1% false positives
BLOCKS_BROADCAST = 1 << 18  # 20 MB, for 12 million URLs
WORDS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?i)^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null or a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, port, fragment, trailing slash or tracking parameters; null without a host."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":\d*$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING)))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), tail))


def _bits(url: Column) -> list[Column]:
    """The bit a URL sets in each word of its block: six bits of a hash each."""
    spread = F.xxhash64(url, F.lit("bits"))
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(WORDS)
    ]


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the column ``listed_url``: at most ``blocks`` rows (``block``, ``w0`` to ``w7``)."""
    rows = listed.select(_block(F.col("listed_url"), blocks).alias("block"), *[b.alias("w%d" % i) for i, b in enumerate(_bits(F.col("listed_url")))])
    return rows.groupBy("block").agg(*[F.bit_or("w%d" % i).alias("w%d" % i) for i in range(WORDS)])


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (verdict, ``host/path``) rules that fits, as a struct of ``rule`` and ``verdict``; else null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):  # later ones, the longer, take precedence
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def judged_urls(pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``): ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``blocked`` has one column of URLs in any form. Where no rule fits (``rule`` is
    null), a URL is ``block`` if its canonical form is listed, else ``allow``; so
    are null URLs and those without a host. Repeated rows are judged alike; other columns are ignored.
    """
    url = F.col("url").cast("string")
    listed = blocked.select(canonical_url(F.col(blocked.columns[0]).cast("string")).alias("listed_url"))
    listed = saved(listed.filter("listed_url IS NOT NULL").distinct(), "blocked_urls")
    pages = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical_url(url).alias("_url"))
    pages = pages.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    blocks = listed.count() // URLS_PER_BLOCK + 1
    words = saved(bloom_filter(listed, blocks), "url_filter")
    filtered = join_ids(pages.withColumn("block", _block(F.col("_url"), blocks)), words, "block", "left", BLOCKS_BROADCAST)
    hits = [F.col("w%d" % i).bitwiseAND(bit) != 0 for i, bit in enumerate(_bits(F.col("_url")))]
    maybe = F.coalesce(F.col("_rule").isNull() & F.col("_url").isNotNull() & reduce(Column.__and__, hits), F.lit(False))
    filtered = filtered.select("page_id", "host", "path", "_rule", "_url", maybe.alias("_maybe"))
    found = filtered.filter("_maybe").join(listed, F.col("_url") == F.col("listed_url"), "left")
    judged = found.drop("_maybe").unionByName(filtered.filter("NOT _maybe").drop("_maybe").withColumn("listed_url", F.lit(None).cast("string")))
    by_list = F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_list).alias("verdict"))
