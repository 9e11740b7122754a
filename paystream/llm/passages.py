"""Removes passages that an earlier document already has, by seeds that are extended both ways.

Of every window of as many words as a passage needs, the short run of words with the smallest
hash is its anchor. Neighbouring windows mostly share their anchor, so a text has few, and
equal passages always have equal ones. The windows around an anchor make a stretch. Grouping
stretches by anchor finds the seeds: anchors of more than one document. Inside a shared
passage the stretches are equal too, and the first document that has a stretch settles all
its windows at once. Only around anchors whose stretches differ, as at the ends of a passage,
each window is looked up by itself. Windows that overlap join into maximal repeats.

A passage that very many documents share costs each of them the same few rows; documents are
never paired with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.common import SPACES, stored
from paystream.llm.shingles import mixed, text_slices, word_hashes

BLANKS = " \t\n\x0b\f\r"
# Words of an anchor.
ANCHOR = 5
# Windows that are hashed at a time.
WINDOWS_AT_ONCE = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: Column) -> Column:
    """The words between ASCII white space; none for null."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) > 0, F.split(inner, SPACES)).otherwise(F.array().cast("array<string>"))


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _FACTOR + words[k:n + k]
    return mixed(total)


def _windows(lists: pa.ListArray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For every window of the texts, a part at a time: its text, first word, words and anchor."""
    words = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    for first in range(0, len(words) - width + 1, WINDOWS_AT_ONCE):
        part = words[first:first + WINDOWS_AT_ONCE + width - 1]
        short = _runs(part, ANCHOR)
        start = np.arange(first, first + len(part) - width + 1)
        anchor = short[:len(start)].copy()
        for k in range(1, width - ANCHOR + 1):
            np.minimum(anchor, short[k:k + len(start)], out=anchor)
        text = np.searchsorted(ends, start, side="right")
        whole = start + width <= ends[text]
        yield text[whole], start[whole], part, anchor[whole]


def _lists(owner: np.ndarray, n: int, *values: np.ndarray) -> list[pa.ListArray]:
    """Arrays of values, in order of their owners, as one list for each of ``n`` owners."""
    ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(v)) for v in values]


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``words``, a list of word hashes, in place of ``text``."""
    for batch in batches:
        rest = batch.drop_columns("text")
        for first, texts in text_slices(batch.column("text")):
            text, words = word_hashes(texts, any_case=False)
            yield rest.slice(first, len(texts)).append_column("words", _lists(text, len(texts), words.view(np.int64))[0])


def _flat(find: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``find`` over texts, with a row for each element of the lists that follow ``id`` and ``row``."""
    def flat(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in find(_hashed(batches)):
            text = pc.list_parent_indices(batch.column(2))
            columns = [*(c.take(text) for c in batch.columns[:2]), *(c.flatten() for c in batch.columns[2:])]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
    return flat


def _anchors(width: int):
    """The stretches of each text: anchor, a hash of the windows, the first window's place and the number of windows."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = np.cumsum(batch.column("words").value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
            before = np.concatenate([[0], before])
            offset = 0
            for text, start, part, anchor in _windows(batch.column("words"), width):
                new = np.ones(len(text), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                window = _runs(part, width)[start - offset]
                offset += WINDOWS_AT_ONCE
                # A sum will do: equal stretches are to have the same windows, in whatever order.
                stretch = np.add.reduceat(window, at) if len(at) else window
                values = anchor[at].view(np.int64), stretch.view(np.int64), start[at] - before[text[at]], np.diff(at, append=len(text))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("row"), *_lists(text[at], batch.num_rows, *values)],
                    names=["id", "row", "anchors", "stretches", "starts", "sizes"])
    return find


def _extensions(width: int):
    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = np.unique(batch.column("seeds").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            before = np.cumsum(batch.column("words").value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
            before = np.concatenate([[0], before])
            offset = 0
            for text, start, part, anchor in _windows(batch.column("words"), width):
                seeded = seeds[np.minimum(np.searchsorted(seeds, anchor), len(seeds) - 1)] == anchor
                text, start = text[seeded], start[seeded]
                window = _runs(part, width)[start - offset].view(np.int64)
                offset += WINDOWS_AT_ONCE
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("row"), *_lists(text, batch.num_rows, window, start - before[text])],
                    names=["id", "row", "windows", "starts"])
    return extend


def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Maximal repeats: for each ``row`` that has any, the first words (``starts``) and ends (``ends``) of its spans.

    ``texts`` has an ``id``, a ``row`` that tells different texts of one id apart, and ``text``. A
    word is in a span if it is in a window of ``width`` words that a text of a smaller id has too.
    Texts without an id are left out.
    """
    stretches = texts.where(F.col("id").isNotNull()).mapInArrow(
        _flat(_anchors(width)), "id long, row long, anchor long, stretch long, start long, size long")
    alike, around = Window.partitionBy("anchor", "stretch"), Window.partitionBy("anchor")
    # Both windows and the grouping by anchor share one shuffle.
    seeds = (
        stretches.repartition("anchor").withColumn("known", F.min("id").over(alike) < F.col("id"))
        .withColumn("differ", (F.min("stretch").over(around) < F.max("stretch").over(around)) & (F.min("id").over(around) < F.max("id").over(around)))
        .where(F.col("known") | F.col("differ")).select("row", "anchor", "known", "start", "size")
    )
    seeds = stored(seeds, "passage-seeds")
    # The first documents with a stretch have all windows that any document has.
    open_seeds = seeds.where(~F.col("known")).groupBy("row").agg(F.collect_set("anchor").alias("seeds"))
    windows = texts.join(open_seeds, "row").select("id", "row", "text", "seeds").mapInArrow(
        _flat(_extensions(width)), "id long, row long, window long, start long")
    repeats = windows.withColumn("first", F.min("id").over(Window.partitionBy("window"))).where(F.col("first") < F.col("id"))
    found = seeds.where("known").select("row", "start", "size").unionByName(repeats.select("row", "start", F.lit(1).cast("long").alias("size")))
    places = F.transform(F.collect_set(F.struct("start", "size")), lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))
    starts = found.groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(places))).alias("at"))
    at = F.col("at")
    opens = F.filter(at, lambda x, k: (k == 0) | (x > F.get(at, k - 1) + width))
    closes = F.filter(at, lambda x, k: (k == F.size(at) - 1) | (F.get(at, k + 1) > x + width))
    return starts.select("row", opens.alias("starts"), F.transform(closes, lambda x: x + width).alias("ends"))


def _outside(words: Column, starts: Column, ends: Column) -> Column:
    """The words outside the spans."""
    zero = F.array(F.lit(0).cast("long"))
    gaps = F.arrays_zip(F.concat(zero, ends).alias("a"), F.concat(starts, F.array(F.size(words).cast("long"))).alias("b"))
    return F.flatten(F.transform(gaps, lambda g: F.slice(words, (g["a"] + 1).cast("int"), (g["b"] - g["a"]).cast("int"))))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13) -> DataFrame:
    """Documents without the passages of ``width`` or more words that a document with a smaller id has.

    One row per input row: the id, ``n_words``, ``n_removed``, the removed spans as ``starts`` and
    ``ends`` (counted in words, from 0), and ``text``, the words that stay, joined by one space. Passages are judged on the
    texts as given, so what one document loses still counts against later ones.

    Words are what ASCII white space divides, compared as they are. Null and blank texts have
    none. Texts with one id never count against each other, and rows without an id lose nothing
    and take nothing. Ids are whole numbers; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    spans = repeated_spans(rows, width)
    none = F.array().cast("array<long>")
    # A one-element array binds the words to a name, so that they are split once.
    with_words = rows.join(spans, "row", "left").select("id", F.array(F.struct(
        words_of(F.col("text")).alias("words"), F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"))).alias("one"))
    report = F.transform("one", lambda d: F.struct(
        F.size(d["words"]).cast("long").alias("n_words"),
        F.aggregate(F.zip_with(d["starts"], d["ends"], lambda a, b: b - a), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        d["starts"].alias("starts"), d["ends"].alias("ends"), F.concat_ws(" ", _outside(d["words"], d["starts"], d["ends"])).alias("text")))
    return with_words.select(F.col("id").alias(id_col), F.inline(report))
