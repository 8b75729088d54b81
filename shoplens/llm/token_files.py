"""Write token ids as length-delimited binary records and read them back.

A data file is a row of frames: the payload's length (8 bytes) and its masked
checksum (4), then the payload and its masked checksum (4), all little-endian.
The checksum is CRC-32, rotated right by 15 bits plus 0xA282EAD8, so that a
checksum stored inside a payload does not verify itself. A payload is the
document's id (8 bytes), a flag byte (bytes per token id, plus 128 if the
document has no id) and the token ids.

Beside it an index file holds 16 bytes per frame, its byte offset and the
number of token ids before it in the file, for reads in any order.

Files go straight to the shared folder from the tasks. Each attempt writes
files of its own name, and only the files that successful tasks report are in
the returned table, so a lost executor leaves at most unused files behind.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.files import file_system
from shoplens.llm.tables import saved
from shoplens.llm.words import Words, slices
from shoplens.sources.storage import run_folder

_HEAD, _DOC = struct.Struct("<QI"), struct.Struct("<qB")
_NO_ID = 128
_MARK = "§"  # parts words that are encoded together
_TOGETHER = 5_000  # words encoded in one call
_INDEX_ENTRY = 16
READ_FRAMES = 20_000


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class CachedEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Token ids are then those of the words in a row, and each distinct word is
    encoded once. The cache starts afresh at ``most`` words.
    """

    def __init__(self, path: str, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self._tokenizer, self._most = Tokenizer.from_file(path), most
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._mark = self._encode([_MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self._known, self._start, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_some(self, words: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids in a row and counts of a few words, encoded as one text.

        Plain words, of letters only, end where a word-end token stands; others are parted by a mark.
        """
        ids = np.array(self._encode([" ".join(words) if plain else (" %s " % _MARK).join([*words, ""])])[0], dtype=np.uint32)
        if plain:
            ends = np.flatnonzero(self._ends_word[ids])
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=-1)
        elif len(self._mark) == 1:
            ends = np.flatnonzero(ids == self._mark[0])
            if len(ends) == len(words) and not any(_MARK in w for w in words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        each = self._encode(words)  # the parts cannot be told apart
        return np.array([i for ids in each for i in ids], dtype=np.uint32), np.array([len(ids) for ids in each], dtype=np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, and where each word's ids start and how many they are."""
        letters = np.array([w.isalpha() for w in words])
        starts, counts, pieces, at = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for plain in (True, False):
            chosen = np.flatnonzero(letters == plain)
            for low in range(0, len(chosen), _TOGETHER):
                some = chosen[low : low + _TOGETHER]
                ids, count = self._encode_some([words[i] for i in some], plain)
                starts[some], counts[some] = at + np.cumsum(count) - count, count
                pieces.append(ids)
                at += len(ids)
        return np.concatenate(pieces), starts, counts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text starts (and the last one ends)."""
        words = Words(texts)
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self._known) > self._most:
            self._forget()
        at = np.searchsorted(self._known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != hashes[inside]
        if new.any():
            raw = words.raw.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            ids, starts, counts = self._encode_words([raw[a:b].decode("utf-8", "replace") for a, b in spans])
            starts += len(self._ids)
            self._ids = np.concatenate([self._ids, ids])
            self._start = np.insert(self._start, at[new], starts)
            self._count = np.insert(self._count, at[new], counts)
            self._known = np.insert(self._known, at[new], hashes[new])
            at = np.searchsorted(self._known, hashes)
        start, count = self._start[at][which], self._count[at][which]
        ends = np.cumsum(count)
        out = self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)]
        return out, np.append(0, ends)[words.first]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> CachedEncoder:
    """One encoder per Python worker, so that its words are known to the next task too."""
    return CachedEncoder(path)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = None
    part = TaskContext.get().partitionId()
    name = "part-%06d-%s" % (part, uuid.uuid4().hex)
    store, path = file_system(folder)
    frames = tokens = offset = 0
    data = index = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if data is None:
            encoder = shared_encoder(tokenizer)
            store.create_dir(path, recursive=True)
            data = store.open_output_stream("%s/%s.records" % (path, name))
            index = store.open_output_stream("%s/%s.index" % (path, name))
        for start, stop in slices(batch.column(1)):
            ids, first = encoder(batch.column(1).slice(start, stop - start))
            wide = len(ids) and int(ids.max()) > 0xFFFF or end_id > 0xFFFF
            kind, width = (np.dtype("<u4"), 4) if wide else (np.dtype("<u2"), 2)
            ids, end = ids.astype(kind), np.array([end_id], dtype=kind).tobytes()
            doc_ids = batch.column(0).slice(start, stop - start).to_pylist()
            out, entries = [], []
            for doc, a, b in zip(doc_ids, first[:-1].tolist(), first[1:].tolist(), strict=True):
                flag = width | (_NO_ID if doc is None else 0)
                payload = b"".join((_DOC.pack(doc or 0, flag), ids[a:b].tobytes(), end))
                size = struct.pack("<Q", len(payload))
                out += [size, struct.pack("<I", masked_checksum(size)), payload, struct.pack("<I", masked_checksum(payload))]
                entries += [offset, tokens]
                offset += len(payload) + _HEAD.size + 4
                tokens += b - a + 1
            frames += len(doc_ids)
            data.write(b"".join(out))
            index.write(np.array(entries, dtype="<u8").tobytes())
    if data is not None:
        data.close()
        index.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "frames": [frames], "tokens": [tokens]})


def read_frames(folder: str, file: str, first: int, count: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, token ids before it in the file, token ids) of ``count`` frames from number ``first`` on.

    Raises ValueError when a length or a payload does not match its checksum.
    """
    store, path = file_system(folder)
    with store.open_input_file("%s/%s.index" % (path, file)) as index:
        index.seek(first * _INDEX_ENTRY)
        entries = np.frombuffer(index.read(count * _INDEX_ENTRY), dtype="<u8").reshape(-1, 2).tolist()
    with store.open_input_file("%s/%s.records" % (path, file)) as handle:
        handle.seek(entries[0][0])
        data = pa.BufferReader(b"") if not entries else pa.input_stream(handle, buffer_size=4_000_000)
        for _, before in entries:
            head = data.read(_HEAD.size)
            size, check = _HEAD.unpack(head)
            if masked_checksum(head[:8]) != check:
                raise ValueError("damaged length in %s/%s.records" % (path, file))
            payload = data.read(size)
            if masked_checksum(payload) != int.from_bytes(data.read(4), "little"):
                raise ValueError("damaged record in %s/%s.records" % (path, file))
            doc, flag = _DOC.unpack_from(payload)
            kind = "<u4" if flag & 4 else "<u2"
            yield None if flag & _NO_ID else doc, before, np.frombuffer(payload, dtype=kind, offset=_DOC.size)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Encode every text (null: empty) with the tokenizer file and write it with ``end_id`` added.

    Documents are range-partitioned by ``doc_id`` and each partition is one
    data file in ascending order (no id first). The tokenizer must drop white
    space. Returns a saved table with one row per file: ``folder``, ``file``,
    ``frames``, and ``start``, the token ids in all files before it.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = saved(
        ordered.mapInArrow(
            partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id), "part long, file string, frames long, tokens long"
        ),
        "token_files",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select(F.lit(folder).alias("folder"), "file", "frames", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in batch.to_pylist():
            rows = [
                (doc, span["start"] + before, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                for doc, before, ids in read_frames(span["folder"], span["file"], span["first"], span["count"])
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )


def read_digests(files: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("frames") - 1, F.lit(READ_FRAMES).cast("long")))
    spans = files.select("*", first.alias("first")).withColumn("count", F.least(F.lit(READ_FRAMES), F.col("frames") - F.col("first")))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spans.repartition(tasks).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token files in the shared folder and return what reading them back gives.

    Without a ``tokenizer`` file, ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names is used.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_folder(documents.sparkSession, "token_records")
    return read_digests(write_token_files(documents, folder, tokenizer))


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token files of every row of ``documents`` in ``folder``."""
    return token_digests(spark.read.parquet(folder + "/documents.parquet"))
