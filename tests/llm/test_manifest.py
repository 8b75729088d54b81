"""The manifest against a tree built in plain Python, with null and repeated ids, and lone languages."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, group string, position string, node int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else "%d:%s" % (len(str(v).encode()), v) for v in row[:5]])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def expected(rows):
    """(doc_id, leaf, subroot, root, siblings) of each row."""
    names = sorted({r[2] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    order = {n: sorted((r for r in rows if r[2] == n), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for n in names}
    trees = {n: levels([leaf(r) for r in order[n]]) for n in names}
    top = levels([trees[n][-1][0] for n in names])
    for k, name in enumerate(names):
        for place, row in enumerate(order[name]):
            beside = []
            for tree, at in ((trees[name], place), (top, k)):
                for level in tree[:-1]:
                    start = at // 8 * 8
                    beside += level[start:at] + level[at + 1 : start + 8]
                    at //= 8
            yield row[0], leaf(row), trees[name][-1][0], top[-1][0], "".join(beside)


def made_up(ids, languages):
    return [
        (i, (None, "web", "é")[i % 3], languages[i * i % len(languages)], i % 5 or None, (None, "", "Text %d 漢" % i)[i % 7 % 3], "a", "b", 1)
        for i in ids
    ]


SPREAD = made_up([*range(-70, 200), *range(5_000, 9_000, 37), 2**40, -(2**40), 2**62], ["en", "de", None, "Ö", "en", "en"])


@pytest.mark.parametrize(
    "rows",
    [
        SPREAD,
        SPREAD + SPREAD[:9] * 3 + [(None, None, "en", None, None, "", "", 1)] * 2 + [(5, "other", "en", 1, "same id", "", "", 1)],
        made_up(range(30), ["l%d" % i for i in range(20)]) + [(77, None, "alone", 1, "x", "", "", 1)],
        made_up([3], ["en"]),
        made_up(range(8), ["en"]),
        made_up(range(9), ["en"]),
    ],
    ids=["spread", "repeated", "languages", "one", "eight", "nine"],
)
def test_manifest_equals_plain_tree(spark, rows):
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), "node")
    whole = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.proof)) for r in whole]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    assert all(r.folded == r.root and r.node == 1 for r in whole)


def test_altered_text_does_not_verify(spark):
    documents = spark.createDataFrame(SPREAD[:40], SCHEMA)
    other = manifest.leaf([F.concat("text", F.lit("!")) if f == "text" else F.col(f) for f in manifest.FIELDS])
    found = manifest.manifest(documents.withColumn("other", other), "other", "text")
    rows = found.withColumn("ok", manifest.folded(F.col("other"), F.col("proof")) == F.col("root")).collect()
    assert len(rows) == 40 and all(r.ok == (r.text is None) for r in rows)


def test_no_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
