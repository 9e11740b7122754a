"""Token ids as compressed byte planes.

Documents are encoded in the order of their ids, each followed by an end id, and written as
Parquet files whose rows are chunks of ``CHUNK_IDS`` ids. A chunk's 32-bit ids are transposed
into four byte planes, each compressed with zstandard: the high planes are almost constant
and shrink to nothing. Beside its planes a chunk row holds its place (``shard``, ``chunk``,
``first``) and the documents in it, so the narrow columns are the chunk index: read without
``planes``, they tell which rows hold a document or a range of ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.common import fingerprint
from paystream.streaming.runner import new_run_dir

CHUNK_IDS = 65_536
END_ID = 2
# Texts encoded at a time, in characters, pieces kept with their ids, and new pieces encoded in one call.
BATCH_CHARS = 4_000_000
CACHED_PIECES = 1_000_000
LONGEST_CACHED = 64
PIECES_AT_ONCE = 10_000
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

CHUNK_SCHEMA = ("shard int, chunk int, first long, n_ids int, planes array<binary>, "
                "documents array<struct<ordinal: long, doc_id: long, at: int, n: int, whole: boolean>>")
# A byte-level vocabulary never merges across the start of a run " word" or of a white-space run,
# nor from a letter or digit to the ASCII punctuation after it.
PIECES = re.compile(r" ?[^\W_]++(?=[!-/:-@\[-`{-~])| ?\S+|\s+(?!\S)|\s+")
# White space on which regular-expression dialects differ; texts with it are encoded whole.
RARE_SPACES = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")


class Encoder:
    """Encodes texts with a tokenizers file; ids of frequent pieces are looked up, not computed again."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # These are found before a text is divided, so texts that hold one are encoded whole.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        kind = str(self.tokenizer.pre_tokenizer)
        self.by_piece = (self.tokenizer.normalizer is None and kind.startswith("ByteLevel")
                         and "use_regex=True" in kind and "add_prefix_space=False" in kind)
        self.ids: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """As ``_encode``, but a call gives the ids of many pieces, and which piece each id is of."""
        out = []
        for k in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[k:k + PIECES_AT_ONCE]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            data = np.asarray(found.ids, "<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(np.asarray(found.word_ids, np.int64), minlength=len(some)))).tolist()
            out += [data[a:b] for a, b in zip([0, *ends], ends)]
        return out

    def _look_up(self, words: list[str], whole: set[str]) -> list[bytes]:
        """The ids of distinct words; those not met before are divided into pieces, unless they are in ``whole``."""
        found = list(map(self.ids.get, words))
        if len(self.ids) > CACHED_PIECES:
            self.ids = {w: ids for w, ids in zip(words, found) if ids is not None}
        new = [k for k, ids in enumerate(found) if ids is None]
        pieces = [[words[k]] if words[k] in whole else PIECES.findall(words[k]) for k in new]
        unknown = list(set(chain.from_iterable(pieces)).difference(self.ids))
        self.ids.update(zip(unknown, self._encode_pieces(unknown)))
        for k, p in zip(new, pieces):
            found[k] = b"".join(map(self.ids.__getitem__, p))
        for piece in unknown:
            if len(piece) > LONGEST_CACHED:
                del self.ids[piece]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return self._encode(texts)
        parts = [t.encode() for t in texts]
        data = np.frombuffer(b"".join(parts), np.uint8)
        if not len(data):
            return parts
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]])
        # A word starts at the space before it, if there is one. Other white space stays with the word before.
        first = np.zeros(len(data) + 1, bool)
        first[:-2] = (data[:-1] == 32) & ~SPACE[data[1:]]
        first[ends - 1] = False  # the next byte is another text's; for an empty text this is set again below
        whole = [k for k, t in enumerate(texts) if RARE_SPACES.search(t) or any(a in t for a in self.added)]
        for k in whole:
            first[starts[k]:ends[k]] = False
        first[starts] = first[-1] = True
        bounds = np.flatnonzero(first)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        known = self._look_up(words.dictionary.to_pylist(), {texts[k] for k in whole})
        ids = pa.array(known, pa.large_binary()).take(words.indices)
        _, places, joined = ids.buffers()
        at = np.frombuffer(places, np.int64)[np.searchsorted(bounds, ends)].tolist()
        joined = memoryview(joined)
        return [bytes(joined[a:b]) for a, b in zip([0, *at], at)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The byte planes of 32-bit ids, lowest byte first, each compressed."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(p.tobytes()) for p in np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.ascontiguousarray(np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], axis=1)).view("<u4").ravel()


def text_batches(batches: Iterable[pa.RecordBatch], limit: int = BATCH_CHARS) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of about ``limit`` characters, from batches with the columns id and text."""
    ids, texts, n = [], [], 0
    for batch in batches:
        for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
            t = t.as_py() or ""
            ids.append(i)
            texts.append(t)
            n += len(t)
            if n >= limit:
                yield ids, texts
                ids, texts, n = [], [], 0
    if texts:
        yield ids, texts


# What a chunk knows of each document in it: its number in the shard, where its part starts and how long it is.
DOCUMENT = [pa.field("ordinal", pa.int64()), pa.field("doc_id", pa.int64()), pa.field("at", pa.int32()), pa.field("n", pa.int32()), pa.field("whole", pa.bool_())]


def _chunks(tokenizer: str, end_id: int, chunk_ids: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()),
                            ("planes", pa.list_(pa.binary())), ("documents", pa.list_(pa.struct(DOCUMENT)))])
        shard, end = TaskContext.get().partitionId(), np.asarray([end_id], "<u4").tobytes()
        held, documents, room, chunk, ordinal = [], [], chunk_ids * 4, 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            inside = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*documents), DOCUMENT)], fields=DOCUMENT)
            values = [[shard], [chunk], [chunk * chunk_ids], [len(ids)], [to_planes(ids)]]
            columns = [pa.array(v, f.type) for v, f in zip(values, schema)]
            return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), inside)], schema=schema)

        for ids, texts in text_batches(batches):
            for doc_id, data in zip(ids, encoder(tokenizer).encode(texts)):
                data, at = data + end, 0
                while at < len(data):
                    part = data[at:at + room]
                    documents.append((ordinal, doc_id, chunk_ids - room // 4, len(part) // 4, len(part) == len(data)))
                    held.append(part)
                    at, room = at + len(part), room - len(part)
                    if not room:
                        yield row()
                        held, documents, room, chunk = [], [], chunk_ids * 4, chunk + 1
                ordinal += 1
        if held:
            yield row()

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, chunk_ids: int = CHUNK_IDS) -> None:
    """Encodes every text and writes the chunks to ``path``, in ascending order of the ids.

    Null texts count as empty: just the end id. Null ids come first. Rows with equal ids follow
    in a fixed order that depends on their texts. An empty table gives an empty folder of chunks.
    Spark commits each task's file when it is complete, so a lost executor leaves no half shard.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), fingerprint(id_col, text_col).alias("spread"))
    ordered = rows.repartitionByRange("id", "spread").sortWithinPartitions("id", "spread").select("id", "text")
    ordered.mapInArrow(_chunks(tokenizer, end_id, chunk_ids), CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's part of a chunk: its checksum if it is whole, else its ids."""
    schema = pa.schema([("shard", pa.int32()), ("ordinal", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n", pa.int64()),
                        ("crc", pa.int64()), ("part", pa.binary())])
    for batch in batches:
        for k in range(batch.num_rows):
            ids = from_planes(batch.column("planes")[k].as_py())
            ordinal, doc_id, at, n, whole = batch.column("documents")[k].values.flatten()
            parts = [(ids[a:a + m], w) for a, m, w in zip(at.to_pylist(), n.to_pylist(), whole.to_pylist())]
            yield pa.RecordBatch.from_arrays([
                pa.repeat(batch.column("shard")[k], len(parts)), ordinal, doc_id, pc.add(at.cast(pa.int64()), batch.column("first")[k]), n.cast(pa.int64()),
                pa.array([zlib.crc32(p) if w else None for p, w in parts], pa.int64()),
                pa.array([None if w else p.tobytes() for p, w in parts], pa.binary())], schema=schema)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """The chunk index: where each chunk starts in the whole sequence, without reading any ids."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path).select("shard", "chunk", "first", "n_ids", "documents")
    return chunks.join(_shard_starts(chunks), "shard").select("shard", "chunk", (F.col("base") + F.col("first")).alias("start"), "n_ids", "documents")


def _shard_starts(chunks: DataFrame) -> DataFrame:
    """``base``: the ids in all earlier shards; a row per written file."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.groupBy("shard").agg(F.sum("n_ids").alias("total")).select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document as written: ``doc_id, start, n_tokens, ids_crc32``.

    Chunks are read independently. Of a document that spans chunks the parts meet by its
    number, so any order and any split of the files will do.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    parts = F.transform(F.sort_array(F.collect_list(F.when(F.col("part").isNotNull(), F.struct("at", "part")))), lambda p: p["part"])
    joined = F.crc32(F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)))
    rows = (
        chunks.mapInArrow(_documents, "shard int, ordinal long, doc_id long, at long, n long, crc long, part binary")
        .groupBy("shard", "ordinal")
        .agg(F.first("doc_id").alias("doc_id"), F.min("at").alias("at"), F.sum("n").alias("n_tokens"), F.coalesce(F.max("crc"), joined).alias("ids_crc32"))
    )
    return rows.join(_shard_starts(chunks.select("shard", "n_ids")), "shard").select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes the token files of ``docs`` to a new folder of the shared storage and reads them back."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer, id_col, text_col)
    return read_documents(docs.sparkSession, path)
