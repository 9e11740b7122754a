"""Benchmark decontamination: find training passages that hold test items.

The test items form an inverted index with BM25 weights, scaled so that an item scores 1
against itself. Every passage of every document is a query. Postings are kept in blocks of
items with each term's largest weight in the block, so that most passages are ruled out by
adding up these maxima and only blocks that may hold an item above the threshold are scored
(block-max WAND). What is retrieved counts as a leak if the document also repeats the word
sequences of both the item's question and its answer.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import stored

K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach.
THRESHOLD = 0.6
# Share of the word sequences of the question, and of the answer, that the passage must repeat.
OVERLAP = 0.5
SEQUENCE = 5
BLOCK_ITEMS = 4
# Items that are indexed at a time; more are searched for in further scans of the documents.
ITEMS_AT_ONCE = 20_000
# The shortest passage; passages are at least twice as long as the longest item, and overlap by half.
PASSAGE_WORDS = 64

# Passages of a text that are searched for at a time: the bounds of all blocks for them fit in memory.
PASSAGES_AT_ONCE = 256

# Different words of which a task remembers the term.
REMEMBERED = 500_000

_marks = re.compile(r"\W+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return [w for t in (text or "").lower().split() if (w := _marks.sub("", t))]


class Terms(dict):
    """The term number of a word as it is written in a text, -1 for words that no item has."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, written: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[written] = number = self.numbers.get(_marks.sub("", written), -1)
        return number

    def __reduce__(self):
        return Terms, (self.numbers,)


def _sequences(words: list[str]) -> set[tuple[str, ...]]:
    n = min(SEQUENCE, len(words))
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()


@dataclass
class ItemIndex:
    """An inverted index over test items, in order of their place; blocks are runs of BLOCK_ITEMS places."""

    ids: list
    halves: list[tuple[set, set]]  # word sequences of question and answer
    terms: Terms
    postings: list[tuple[np.ndarray, np.ndarray]]  # for each term: items and weights
    starts: np.ndarray  # where each term's blocks begin in the next two; common terms have none
    blocks: np.ndarray
    maxima: np.ndarray  # the term's largest weight in the block
    rest: np.ndarray  # for each block: the most that common terms can add to one item
    passage: int


@dataclass(frozen=True)
class ItemStatistics:
    """What BM25 weights need to know of all test items, also of those in other indexes."""

    items: int
    mean_words: float
    most_words: int
    holders: dict[str, int]  # for each term of the index: how many of all items hold it


def build_index(items: list[tuple], known: ItemStatistics) -> ItemIndex:
    """An index of (id, question, answer); items without words are left out."""
    parts = [(i, words_of(q), words_of(a)) for i, q, a in items]
    parts = [p for p in parts if p[1] or p[2]]
    counts = [Counter(q + a) for _, q, a in parts]
    holders = known.holders
    numbers = {t: k for k, t in enumerate(sorted(holders))}
    # Terms that many items hold say little: they enter the bounds as one sum for each block.
    common = {t for t, n in holders.items() if n > max(1, known.items // 10)}
    lists: list[list] = [[] for _ in numbers]
    highest: list[dict] = [{} for _ in numbers]
    rest = np.zeros(-(-len(parts) // BLOCK_ITEMS))
    for item, c in enumerate(counts):
        weights = {t: np.log(1 + (known.items - holders[t] + 0.5) / (holders[t] + 0.5)) * tf * (K1 + 1)
                   / (tf + K1 * (1 - B + B * c.total() / known.mean_words)) for t, tf in c.items()}
        own, block = sum(weights.values()), item // BLOCK_ITEMS
        for t, w in weights.items():
            lists[numbers[t]].append((item, w / own))
            if t not in common:
                highest[numbers[t]][block] = max(w / own, highest[numbers[t]].get(block, 0.0))
        rest[block] = max(rest[block], sum(w for t, w in weights.items() if t in common) / own)
    return ItemIndex(
        [p[0] for p in parts], [(_sequences(q), _sequences(a)) for _, q, a in parts], Terms(numbers),
        [(np.array([i for i, _ in p]), np.array([w for _, w in p])) for p in lists],
        np.cumsum([0, *map(len, highest)]), np.array([b for h in highest for b in h], np.int64), np.array([w for h in highest for w in h.values()], float),
        rest, max(PASSAGE_WORDS, 2 * known.most_words))


def search(index: ItemIndex, written: list[str], threshold: float = THRESHOLD) -> Iterator[tuple[int, int, float]]:
    """(first word, item, score) for each passage of a text and each item that it scores ``threshold`` or more against.

    Long texts are searched in slices, which share the half passage where they meet.
    """
    half = index.passage // 2
    for first in range(0, max(1, len(written) - half), PASSAGES_AT_ONCE * half):
        for at, item, score in _search_slice(index, written[first:first + (PASSAGES_AT_ONCE + 1) * half], threshold):
            yield first + at, item, score


def _search_slice(index: ItemIndex, written: list[str], threshold: float) -> Iterator[tuple[int, int, float]]:
    known = np.fromiter(map(index.terms.__getitem__, written), np.int64, len(written))
    place = np.flatnonzero(known >= 0)
    term, half, n_blocks = known[place], index.passage // 2, len(index.rest)
    n = max(1, -(-len(written) // half) - 1)
    # The blocks of all words' terms, one after another. Passage k covers the halves k and k + 1;
    # a word that repeats adds to the bound each time, which only raises it.
    lengths = index.starts[term + 1] - index.starts[term]
    at = np.arange(lengths.sum()) + np.repeat(index.starts[term] - np.cumsum(lengths) + lengths, lengths)
    cell = np.repeat(place // half * n_blocks, lengths) + index.blocks[at]
    bounds = np.bincount(cell, index.maxima[at], (n + 1) * n_blocks).reshape(n + 1, n_blocks)
    may_hold = bounds[:n] + bounds[1:] + index.rest >= threshold - 1e-9
    for k in np.flatnonzero(may_hold.any(1)).tolist():
        found = np.unique(known[k * half:k * half + index.passage])
        if not (lists := [index.postings[t] for t in found if t >= 0]):
            continue
        items, weights = np.concatenate([p[0] for p in lists]), np.concatenate([p[1] for p in lists])
        inside = may_hold[k][items // BLOCK_ITEMS]
        scores = np.bincount(items[inside], weights[inside])
        for item in np.flatnonzero(scores >= threshold).tolist():
            yield k * half, item, float(scores[item])


def _overlap(wanted: set, held: set) -> float:
    return len(wanted & held) / len(wanted) if wanted else 1.0


def leaks_in(index: ItemIndex, text: str | None) -> dict[int, tuple[float, float, float]]:
    """For each item that the text holds: score, share of the question, share of the answer; the best passage counts."""
    written, found = (text or "").lower().split(), {}
    if not written or not index.ids:
        return found
    for first, item, score in search(index, written):
        passage = words_of(" ".join(written[first:first + index.passage]))
        question, answer = index.halves[item]
        shares = [_overlap(part, {tuple(passage[k:k + n]) for k in range(len(passage) - n + 1)}) for part in (question, answer)
                  for n in [len(next(iter(part))) if part else 1]]
        if min(shares) >= OVERLAP:
            found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
    return found


def question_and_answer(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item, question, answer`` of items given as one text: its first and its second half of words."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"\s+", " ")), " ")
    half = F.ceil(F.size("words") / 2).cast("int")
    return benchmark.select(F.col(id_col).alias("item"), words.alias("words")).select(
        "item", F.array_join(F.slice("words", F.lit(1), half), " ").alias("question"),
        F.array_join(F.slice("words", half + 1, F.size("words")), " ").alias("answer"))


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term of each item once, and a row without a term that has the item's number of words."""
    for batch in batches:
        parts, terms, lengths = [], [], []
        for part, question, answer in zip(*(batch.column(c).to_pylist() for c in ("part", "question", "answer"))):
            if words := words_of(question) + words_of(answer):
                held = [None, *set(words)]
                parts += [part] * len(held)
                terms += held
                lengths += [len(words)] + [None] * (len(held) - 1)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(terms, pa.string()), pa.array(lengths, pa.int64())], names=["part", "term", "words"])


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The test items that documents hold: one row per document and item.

    ``items`` has ``item``, ``question`` and ``answer``. Columns: the document's id, ``item_id``,
    ``score`` (1: as the item itself), ``question_overlap`` and ``answer_overlap``.

    Items are indexed ``at_once`` at a time, so an index has a fixed bound however many there are,
    and every document is searched for each index. Weights and passages depend on all items, so
    results are the same for any ``at_once``. Null and empty texts hold nothing, items
    without words are ignored, a missing question or answer needs no overlap, repeated rows give
    repeated results, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select("item", "question", "answer").distinct()
    parts = max(1, -(-items.count() // at_once))
    items = stored(items.withColumn("part", F.pmod(F.xxhash64("item", "question", "answer"), F.lit(parts)).cast("int")), "test-items")
    terms = stored(items.mapInArrow(_item_terms, "part int, term string, words long"), "test-item-terms")
    n_items, mean_words, most_words = terms.where(F.col("term").isNull()).agg(F.count("*"), F.avg("words"), F.max("words")).first()
    holders = terms.where(F.col("term").isNotNull()).groupBy("term").agg(F.count("*").alias("n"))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, item_id {items.schema['item'].dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    found = None
    for k in range(parts):
        held = holders.join(terms.where(F.col("part") == k).select("term"), "term", "left_semi").collect()
        known = ItemStatistics(n_items, mean_words or 0.0, most_words or 0, dict(map(tuple, held)))
        index = build_index(sorted(map(tuple, items.where(F.col("part") == k).drop("part").collect()), key=str), known)
        leaks = rows.mapInArrow(_searching(docs.sparkSession.sparkContext.broadcast(index), id_col), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _searching(shared, id_col: str):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            out = defaultdict(list)
            for k, text in enumerate(batch.column("text")):
                for item, (score, question, answer) in leaks_in(index, text.as_py()).items():
                    for name, value in (("at", k), ("item_id", index.ids[item]), ("score", score), ("question_overlap", question), ("answer_overlap", answer)):
                        out[name].append(value)
            if out:
                ids = batch.column("id").take(pa.array(out.pop("at")))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, out.values())], names=[id_col, *out])
    return find


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no test item."""
    return docs.join(find_leaks(docs, items, id_col, text_col).select(id_col).distinct(), id_col, "left_anti")
