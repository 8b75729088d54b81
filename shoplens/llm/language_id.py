"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
computed by a forward pass over its bytes; a text scores the product over its
words. Piece probabilities are learned from labelled texts by a few rounds of
expectation maximisation, whose expected counts come from the same pass run in
both directions.

Words are scored in batches with numpy, each distinct word once per task.
Letter runs of more than ``CHUNK`` bytes are scored in chunks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from shoplens.llm.tables import join_ids, saved, set_aside
from shoplens.llm.words import SpanHasher, Words, slices

ROUNDS = 3
CHUNK = 32
LONGEST_PIECE = 12
OTHER_BYTE = 1e-6  # probability of a byte that no piece covers, alike for all languages
PRIOR_COUNT = 0.05
CONFIDENT_WORDS = 20  # longer texts are scored as if they had so many words, so the score stays a measure of mixture
FOREIGN_FIT = 3.0  # a text this far below the usual log probability per letter (20 times less likely) is in no known language
CACHE_WORDS = 1_000_000
_FILTER_BITS = 20

LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


class Pieces:
    """Lower-case letter pieces of a vocabulary file, found by the hash of their bytes."""

    def __init__(self, path: str):
        vocabulary = SentencePieceProcessor(model_file=path)
        pieces = {vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())}
        bare = {p.removeprefix("▁") for p in pieces}
        texts = sorted(p for p in bare if p.isalpha() and p == p.lower() and len(p.encode()) <= LONGEST_PIECE)
        # Places in the count table: 2 i for piece i inside a word, 2 i + 1 for it at a word's start.
        allowed = np.array([(p in pieces, "▁" + p in pieces) for p in texts])
        spans = np.cumsum([0] + [len(p.encode()) for p in texts])
        hashes = SpanHasher(np.frombuffer("".join(texts).encode(), dtype=np.uint8))(spans[:-1], spans[1:])
        order = np.argsort(hashes)
        self.hashes, self.allowed = hashes[order], allowed[order]
        self._maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._maybe[self._slot(hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are pieces, and which pieces."""
        at = np.flatnonzero(self._maybe[self._slot(hashes)])
        piece = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[piece] == hashes[at]
        return at[same], piece[same]


class LanguageModel:
    """Piece probabilities, ``[2 * pieces, languages]``, with the scoring passes."""

    def __init__(self, pieces: Pieces, languages: list[str], counts: np.ndarray | None = None):
        self.pieces, self.languages = pieces, languages
        allowed = pieces.allowed.reshape(-1, 1)
        if counts is None:
            counts = np.ones((len(allowed), len(languages)))
        smooth = np.where(allowed, counts + PRIOR_COUNT, 0.0)
        self.chance = smooth / smooth.sum(axis=0)

    def forward(self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, steps: list | None = None) -> list[np.ndarray]:
        """Summed probability of the first j bytes, for each j and the spans (longest first) that are so long."""
        length = ends - starts
        reach = [np.ones((len(starts), len(self.languages)))]
        for j in range(1, int(length[0]) + 1 if len(length) else 1):
            n = int(np.searchsorted(-length, -j, "right"))
            here = reach[j - 1][:n] * OTHER_BYTE
            for i in range(max(0, j - LONGEST_PIECE), j):
                row, piece = self.pieces.find(hasher(starts[:n] + i, starts[:n] + j))
                place = 2 * piece + (i == 0)
                here[row] += reach[i][row] * self.chance[place]
                if steps is not None:
                    steps.append((i, j, row, place))
            reach.append(here)
        return reach

    def log_chances(self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        order = np.argsort(starts - ends, kind="stable")
        length = (ends - starts)[order]
        out = np.zeros((len(starts), len(self.languages)))
        for j, reached in enumerate(self.forward(hasher, starts[order], ends[order])):
            done = np.flatnonzero(length[: len(reached)] == j)
            out[order[done]] = np.log(reached[done])
        return out

    def expected_counts(self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, given how often each language has each span."""
        order = np.argsort(starts - ends, kind="stable")
        starts, ends, weights = starts[order], ends[order], weights[order]
        steps: list[tuple] = []
        reach = self.forward(hasher, starts, ends, steps)
        length = ends - starts
        rest = [np.zeros_like(r) for r in reach]  # summed probability of what follows byte j
        counts = np.zeros_like(self.chance)
        for j in range(len(reach) - 1, 0, -1):
            rest[j][length[: len(reach[j])] == j] = 1.0
            while steps and steps[-1][1] == j:
                i, _, row, place = steps.pop()
                onward = self.chance[place] * rest[j][row]
                rest[i][row] += onward
                total = self._total(reach, length, row)
                np.add.at(counts, place, weights[row] * reach[i][row] * onward / total)
            rest[j - 1][: len(rest[j])] += OTHER_BYTE * rest[j]
        return counts

    @staticmethod
    def _total(reach: list[np.ndarray], length: np.ndarray, row: np.ndarray) -> np.ndarray:
        out = np.empty((len(row), reach[0].shape[1]))
        for j in np.unique(length[row]):
            at = length[row] == j
            out[at] = reach[j][row[at]]
        return out


def _letter_words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letter runs of the texts, long ones in chunks: words, starts, ends, text of each."""
    words = Words(pc.utf8_lower(column.cast(pa.large_string())), inside=LETTERS)
    parts = (words.ends - words.starts + CHUNK - 1) // CHUNK
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(words.starts, parts) + nth * CHUNK
    return words, starts, np.minimum(starts + CHUNK, np.repeat(words.ends, parts)), np.repeat(words.text_of(), parts)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            words, starts, ends, text = _letter_words(batch.column(1).slice(start, stop - start))
            languages = np.array(batch.column(0).slice(start, stop - start).to_pylist(), dtype=object)
            names, code = np.unique(languages.astype(str), return_inverse=True)
            keys = words.hasher(starts, ends) ^ code[text].astype(np.uint64)
            _, first, count = np.unique(keys, return_index=True, return_counts=True)
            raw = words.raw.tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array(names[code[text[first]]].tolist(), pa.string()),
                    "word": pa.array([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], pa.binary()),
                    "n": pa.array(count),
                }
            )


def _expected(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model = shared.value
    code = {name: k for k, name in enumerate(model.languages)}
    total = np.zeros_like(model.chance)
    for batch in batches:
        for low in range(0, batch.num_rows, 50_000):
            part = batch.slice(low, 50_000)
            spans = part.column(1).to_pylist()
            ends = np.cumsum([len(w) for w in spans])
            starts = ends - [len(w) for w in spans]
            weights = np.zeros((len(spans), len(model.languages)))
            weights[np.arange(len(spans)), [code[x] for x in part.column(0).to_pylist()]] = part.column(2).to_numpy()
            total += model.expected_counts(SpanHasher(np.frombuffer(b"".join(spans), np.uint8)), starts, ends, weights)
    place, language = np.nonzero(total)
    yield pa.RecordBatch.from_pydict({"place": pa.array(place), "language": pa.array(language), "n": pa.array(total[place, language])})


def _some_of_each_language(rows: DataFrame, documents: int) -> DataFrame:
    """About ``documents`` rows of each ``lang``, one text at least."""
    place = F.shiftrightunsigned(F.xxhash64("text"), 1)  # evenly spread from 0 to 2^63
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("least"))
    share = F.when(F.col("n") > documents, documents / F.col("n")).otherwise(1.0)
    limits = saved(sizes.select("lang", F.greatest("least", (share * 2.0**63).cast("long")).alias("last")), "language_sizes")
    return join_ids(rows, limits, "lang", "inner").filter(place <= F.col("last")).select("lang", "text")


def train(labelled: DataFrame, vocabulary: str, *, documents: int | None = None, rounds: int = ROUNDS) -> LanguageModel | None:
    """Learn piece probabilities from ``text`` and ``lang``; None if no row has both.

    Learns from all rows. With ``documents``, it learns from about so many of each
    language, chosen by a hash of the text, and from all rows of a language that has fewer.
    """
    spark = labelled.sparkSession
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    if documents is not None:
        rows = _some_of_each_language(rows, documents)
    words = rows.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = saved(words, "language_words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    if not languages:
        return None
    model = LanguageModel(Pieces(vocabulary), languages)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        counts = np.zeros_like(model.chance)
        sums = words.mapInArrow(partial(_expected, shared=shared), "place long, language long, n double")
        found = sums.groupBy("place", "language").agg(F.sum("n").alias("n")).toPandas()  # pieces x languages at most
        counts[found.place, found.language] = found.n
        model = LanguageModel(model.pieces, languages, counts)
    return model


def _identify(batches: Iterator[pa.RecordBatch], shared, text_at: int, kept: int) -> Iterator[pa.RecordBatch]:
    model = shared.value
    known = np.zeros(0, np.uint64)
    scores = np.zeros((0, len(model.languages)), np.float32)
    names = np.array([*model.languages, "und"], dtype=object)
    for batch in batches:
        for start, stop in slices(batch.column(text_at)):
            part = batch.slice(start, stop - start)
            column = part.column(text_at)
            words, starts, ends, text = _letter_words(column)
            hashes, first, which = np.unique(words.hasher(starts, ends), return_index=True, return_inverse=True)
            if len(known) > CACHE_WORDS:
                known, scores = known[:0], scores[:0]
            at = np.searchsorted(known, hashes)
            new = np.ones(len(hashes), dtype=bool)
            inside = at < len(known)
            new[inside] = known[at[inside]] != hashes[inside]
            fresh = model.log_chances(words.hasher, starts[first[new]], ends[first[new]])
            known, scores = np.insert(known, at[new], hashes[new]), np.insert(scores, at[new], fresh, axis=0)
            each = scores[np.searchsorted(known, hashes)][which]
            total = np.zeros((len(column), len(model.languages)))
            for k in range(len(model.languages)):
                total[:, k] = np.bincount(text, weights=each[:, k], minlength=len(column))
            chars = np.cumsum(np.append(0, (words.raw & 0xC0) != 0x80))
            letters = np.bincount(text, weights=chars[ends] - chars[starts], minlength=len(column))
            fit = total.max(axis=1) / np.maximum(1, letters)
            total *= np.minimum(1.0, CONFIDENT_WORDS / np.maximum(1, np.bincount(text, minlength=len(column))))[:, None]
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            best = chance.argmax(axis=1)
            score = chance.max(axis=1) / chance.sum(axis=1)
            readable = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    *part.columns[:kept],
                    pa.array(names[np.where(readable, best, -1)].tolist(), pa.string()),
                    pa.array(np.where(readable, score, 0.0)),
                    pa.array(fit),
                ],
                names=[*part.schema.names[:kept], "_lang_pred", "_score", "_fit"],
            )


def identify(documents: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred``, ``score`` (0 to 1) and ``fit``, from ``text`` alone.

    The score compares the known languages with each other; ``fit``, the mean log
    probability of a letter in the predicted one, tells whether it is any of them.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. Ties go to the first language in code point order.
    """
    columns = ["`%s`" % c.replace("`", "``") for c in keep]
    texts = documents.select(*columns) if "text" in keep else documents.select(*columns, "text")
    if model is None:
        return texts.select(*columns, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"))
    fields = texts.schema.fields[: len(keep)]
    schema = StructType([*fields, StructField("_lang_pred", StringType()), StructField("_score", DoubleType()), StructField("_fit", DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)
    task = partial(_identify, shared=shared, text_at=texts.columns.index("text"), kept=len(keep))
    return texts.mapInArrow(task, schema).withColumnsRenamed({"_lang_pred": "lang_pred", "_score": "score", "_fit": "fit"})


def is_held_out(doc_id: str) -> Column:
    """True for the quarter of documents kept for measuring accuracy; rows without an id are not."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def _trained_on(documents: DataFrame, vocabulary: str | None) -> LanguageModel | None:
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return train(documents.filter(~is_held_out("doc_id")), vocabulary)


def predicted_languages(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Learn from the documents that are not held out, then identify all.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``. Without a ``vocabulary``
    file, ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names is used.
    """
    model = _trained_on(documents, vocabulary)
    return identify(documents, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def _usual_fits(documents: DataFrame, model: LanguageModel | None) -> dict[str, float]:
    """The median ``fit`` of all held-out texts, for each language that has some."""
    rows = documents.filter(is_held_out("doc_id") & F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = rows.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    found = identify(rows, model, keep=("lang",)).filter("lang = lang_pred")
    return {r.lang: r.fit for r in found.groupBy("lang").agg(F.percentile_approx("fit", 0.5).alias("fit")).collect()}


def in_known_language(documents: DataFrame, vocabulary: str | None = None, *, min_score: float = 0.5) -> DataFrame:
    """The documents that are text in one of the languages learned from them, otherwise as given.

    Texts without a letter go, texts whose best language scores below ``min_score``,
    and texts that fit it far worse than held-out texts of that language do.
    """
    model = _trained_on(documents, vocabulary)
    usual = _usual_fits(documents, model)
    rows = set_aside(documents, "text")
    found = identify(rows, model, keep=tuple(rows.columns))
    found = found.filter((F.col("lang_pred") != "und") & (F.col("score") >= min_score))
    if usual:
        fits = F.create_map(*[F.lit(x) for pair in usual.items() for x in pair])
        found = found.filter(F.col("fit") >= F.coalesce(fits[F.col("lang_pred")], F.lit(min(usual.values()))) - FOREIGN_FIT)
    return found.select(*rows.columns).toDF(*documents.columns)


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents`` in ``folder``."""
    return predicted_languages(spark.read.parquet(folder + "/documents.parquet"))
