"""Find accounts of one person across channels despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import join_large, row_count

MAX_EDITS = 2
PLACES = 50  # where an account meets customers, about
_WHITE = " \t\n\r\f\x0b\u00a0\u3000"


def _person(df: DataFrame, key: str) -> DataFrame:
    """``key``, and the name and email as compared, where neither is missing; ``local`` is the email up to its @."""
    name, email = (F.lower(F.btrim(F.col(c), F.lit(_WHITE))) for c in ("name", "email"))
    rows = df.select(key, name.alias("name"), email.alias("email")).filter("name <> '' AND email <> ''")
    return rows.withColumn("local", F.substring_index("email", "@", 1))


def _halves(text: str, shifts: range) -> tuple[Column, Column]:
    """First halves and second halves of a text, as cut in texts longer by each of ``shifts``."""
    size = F.char_length(text)
    lengths = [F.greatest(size + s, F.lit(0)) for s in shifts]
    cuts = [F.floor(n / 2).cast("int") for n in lengths]
    heads = F.array(*[F.left(F.col(text), c) for c in cuts])
    tails = F.array(*[F.right(F.col(text), (n - c).cast("int")) for n, c in zip(lengths, cuts, strict=True)])
    return F.array_distinct(heads), F.array_distinct(tails)


def _meetings(people: DataFrame, key: str, edits: int) -> DataFrame:
    """Rows (key, meet): hashes under which this account meets accounts within MAX_EDITS.

    Name and email are cut in halves. Two edits leave two of these four pieces
    untouched, so each pair of pieces is a place to meet. One side allows for the cut lying elsewhere (``edits`` more or fewer
    characters); the other side passes 0.
    """
    shifts = range(-edits, edits + 1)
    name, local = _halves("name", shifts), _halves("local", shifts)

    def both(kind: int, a: Column, b: Column) -> Column:
        return F.flatten(F.transform(a, lambda x: F.transform(b, lambda y: F.xxhash64(F.lit(kind), x, y))))

    lengths = F.array(*[F.char_length("email") + s for s in shifts])
    whole = [both(0, F.array("name"), lengths), F.array(F.xxhash64(F.lit(1), "local"))]
    mixed = [both(2 + 2 * i + j, a, b) for i, a in enumerate(name) for j, b in enumerate(local)]
    return people.select(key, F.explode(F.array_distinct(F.concat(*whole, *mixed))).alias("meet"))


def link_similar_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer behind each marketplace account, allowing for ``MAX_EDITS`` typing errors in name and email together.

    Names and emails are compared without case and outer white space; an edit inserts, deletes or replaces one
    character. Returns ``account_id``, ``customer_id`` of the closest match (the smallest id of equally close ones) and
    ``edits``; accounts without a match have no row.

    Accounts are compared only with customers that share two untouched halves of name and email (the part before the @).
    A match is missed only if one of its edits is to the @ itself and another changes the name.
    """
    left, right = _person(accounts, "account_id"), _person(customers, "customer_id")
    # of customers with equal name and email only the smallest id can be an answer
    right = right.groupBy("name", "email", "local").agg(F.min("customer_id").alias("customer_id"))
    rows = max(PLACES * row_count(accounts), 6 * row_count(customers))
    met = join_large(_meetings(left, "account_id", MAX_EDITS), _meetings(right, "customer_id", 0), "meet", rows=rows)
    pairs = met.select("account_id", "customer_id").distinct()
    theirs = right.select("customer_id", F.col("name").alias("their_name"), F.col("email").alias("their_email"))
    compared = pairs.join(left, "account_id").join(theirs, "customer_id")
    edits = F.levenshtein("name", "their_name") + F.levenshtein("email", "their_email")
    best = compared.withColumn("edits", edits.cast("long")).filter(F.col("edits") <= MAX_EDITS).groupBy("account_id").agg(
        F.min(F.struct("edits", "customer_id")).alias("best")
    )
    return best.select("account_id", "best.customer_id", "best.edits")
