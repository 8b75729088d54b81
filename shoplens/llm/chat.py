r"""Format conversations as training examples, one per assistant turn.

Every assistant turn is an example of its own: all turns before it are its
context, and only the reply itself is trained on. Written out in full, the
examples of a conversation repeat its opening again and again, which grows
with the square of its length. Here each turn is formatted once, and an
example is the stretch of its conversation's formatted text from the start to
the end of the reply: ``context_chars`` says where the reply's turn begins and
``loss_start`` and ``loss_end`` which characters of that turn are trained on.
``training_examples`` has a row per example and ``example_texts`` joins them into whole texts where those are wanted.

A turn reads ``<|im_start|>role\ntext<|im_end|>\n``. Inside roles and texts
``<|`` cannot occur: a backslash is put after the ``<``, and one more where
backslashes stand there already, so the original comes back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import join_ids, saved
from shoplens.operators.positions import global_running_total

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
_TURN = re.compile(re.escape(START) + "([^\n]*)\n(.*)" + re.escape(END), re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parsed_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescaped(role).replace("%0A", "\n").replace("%25", "%"), unescaped(text)


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Format every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and mark the replies.

    Returns ``conv_id``, ``position`` (from 0, by turn; equal turns by role, then
    text), ``formatted``, ``context_chars``, and for an assistant turn ``loss_start`` and
    ``loss_end``, offsets in ``formatted``; all counts are characters. Null roles
    and texts are empty. Repeated rows stay; rows without a conv_id form one conversation. Other columns are ignored.

    Turns are numbered by a distributed sort, so a conversation of any length is spread over many tasks.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    head = F.concat(F.lit(START), escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))), F.lit("\n"))
    trained = role == TRAINED_ROLE
    rows = turns.select("conv_id", "turn", head.alias("_head"), escaped(text).alias("_body"), trained.alias("trained")).select(
        "conv_id",
        "turn",
        F.concat("_head", "_body", F.lit(END)).alias("formatted"),
        F.when(F.col("trained"), F.length("_head")).alias("loss_start"),
        F.when(F.col("trained"), F.length("_head") + F.length("_body")).alias("loss_end"),
    )
    rows = rows.withColumn("chars", F.length("formatted"))
    placed = global_running_total(rows, [F.col(c) for c in ("conv_id", "turn", "formatted")], "chars", running="through")
    starts = placed.groupBy(F.col("conv_id").alias("of")).agg(
        F.min("position").alias("first"), F.min(F.col("through") - F.col("chars")).alias("start")
    )
    return join_ids(placed, starts, F.col("conv_id").eqNullSafe(F.col("of")), "inner").select(
        "conv_id",
        (F.col("position") - F.col("first")).alias("position"),
        "formatted",
        (F.col("through") - F.col("chars") - F.col("start")).alias("context_chars"),
        "loss_start",
        "loss_end",
    )


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn of ``formatted_turns``: ``conv_id``, ``position``, ``context_chars``, ``loss_start``, ``loss_end``.

    The example's text is its conversation's formatted text from the start on; its first ``context_chars`` characters are the turns
    before, and only those from ``loss_start`` to ``loss_end`` are trained on.
    """
    spans = [(F.col("context_chars") + F.col(c)).alias(c) for c in ("loss_start", "loss_end")]
    return formatted.filter("loss_start IS NOT NULL").select("conv_id", "position", "context_chars", *spans)


def example_texts(formatted: DataFrame) -> DataFrame:
    """Whole text of each example: ``conv_id``, ``position``, ``text``, ``loss_start``, ``loss_end`` (offsets in ``text``).

    The result repeats contexts, so its size grows with the square of a conversation's length.
    """
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        formatted.withColumn("text", F.array_join(F.collect_list("formatted").over(so_far), ""))
        .filter("loss_start IS NOT NULL")
        .select("conv_id", "position", "text", *[(F.col("context_chars") + F.col(c)).alias(c) for c in ("loss_start", "loss_end")])
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest conversations from rows sorted by conversation and position, holding one row at a time."""
    current, state, done = None, None, []

    def finished() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def close() -> None:
        turns, said, trained, learnt, chars = state
        done.append((current, turns, said.hexdigest(), trained, learnt.hexdigest(), chars))

    for batch in batches:
        for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state is None or conv != current:
                if state is not None:
                    close()
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parsed_turn(formatted)
            state[0] += 1
            state[1].update(("%s\n%s\n" % (role, text)).encode("utf-8", "surrogatepass"))
            if start is not None:
                reply = unescaped(formatted[start:end])
                state[2] += len(reply)
                state[3].update(reply.encode("utf-8", "surrogatepass"))
            state[4] += len(formatted)
        if done:
            yield finished()
            done = []
    if state is not None:
        close()
        yield finished()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Write the formatted conversations and their examples, read both back and digest what they hold, one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, each
    followed by a line break), ``loss_chars`` and ``loss_sha256`` (all text trained on, in
    order, as the examples' loss spans mark it) and ``formatted_chars``. A digest covers a conversation in order, so one task
    reads each, holding a single turn at a time.
    """
    written = saved(formatted_turns(turns.withColumn("conv_id", F.col("conv_id").cast("long"))), "formatted_conversations")
    examples = saved(training_examples(written), "training_examples")
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("position") == F.col("reply"))
    spans = examples.select(
        F.col("conv_id").alias("of"), F.col("position").alias("reply"), *[(F.col(c) - F.col("context_chars")).alias(c) for c in ("loss_start", "loss_end")]
    )
    rows = written.drop("loss_start", "loss_end").join(spans, same, "left").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
