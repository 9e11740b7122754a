"""Language-model scores with stupid backoff, from counts over the whole corpus.

S(w | v) is count(v w) / count(v) if another document has the words v w, and else 0.4 times
the share of w among all words. A document's score is the mean logarithm over its words.

Words are counted by their 64-bit hashes in a partitioned table. Those that make up a fixed
share of all words are few, however large the corpus, and sent to every task. A pair of such
words is one 64-bit key that holds both words' places among them, so most pairs of all documents
are shuffled once, as narrow rows partitioned by key, and meet their counts there. Each other
word is shuffled once too, alone and with its neighbours, and meets its own count and those of its
pairs in one task: it is rare, so these are few rows. Pairs that make up
a fixed share of all pairs are few too; they are counted beforehand and scored where they occur,
so no key gathers more than a small share of the rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.common import fingerprint, stored
from paystream.llm.shingles import mixed, text_slices, word_hashes

BACKOFF = 0.4
# A word is common if it is more than one in so many words, so there are fewer common ones than this.
COMMON_ONE_IN = 2**21
# A pair is frequent if it is more than one in so many pairs, so there are fewer frequent ones than this.
FREQUENT_ONE_IN = 2**17
# What a rare word stands next to. RARE is added if its neighbour is rare too.
ALONE, BEFORE_COMMON, AFTER_COMMON, RARE = 0, 1, 2, 2


@dataclass(frozen=True)
class Counts:
    """What every task knows: the number of all words, and common words and frequent pairs (sorted) with their counts."""

    total: int
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    @property
    def log_unit(self) -> float:
        """The backoff score of a word that occurs once."""
        return float(np.log(BACKOFF / max(self.total, 1)))


def _pairs(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of each word; for each pair, where its first word is among them, and a hash."""
    text, words = word_hashes(texts)
    first = np.flatnonzero(text[1:] == text[:-1])
    return text, words, first, mixed(words[first] * np.uint64(3) + words[first + 1])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and of those pairs that are frequent among the ones counted together."""
    for batch in batches:
        for _, part in text_slices(batch.column("text"), 4_000_000):
            _, words, _, key = _pairs(part)
            values, n = np.unique(key, return_counts=True)
            often = n > max(1, len(key) / FREQUENT_ONE_IN)
            words, times = np.unique(words, return_counts=True)
            for keys, counts, pair in ((words, times, False), (values[often], n[often], True)):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), pair)), pa.array(counts)], names=["key", "pair", "n"])


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in the sorted ones, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _frequent_counts(shared):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value
        totals = np.zeros(len(keys), np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column("text")):
                at, there = _find(keys, _pairs(part)[3])
                totals += np.bincount(at[there], minlength=len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(totals)], names=["key", "n"])
    return count


def _per_document(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of the columns (the text, then keys) occurs first, in their order, and how often."""
    order = np.lexsort(columns[::-1])
    changes = np.ones(len(order), bool)
    if len(order):
        changes[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
    first = np.flatnonzero(changes)
    return order[first], np.diff(first, append=len(order))


def _base(shared):
    """Each text's words and its score so far: common words by backoff, and frequent pairs."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start, part in text_slices(batch.column("text")):
                text, words, first, key = _pairs(part)
                at, common = _find(known.words, words)
                log_count = np.zeros(len(words))
                log_count[common] = np.log(known.word_counts[at[common]])
                total = np.bincount(text, known.log_unit + log_count, len(part))
                # Both words of a frequent pair are common.
                at, there = _find(known.pairs, key)
                at, first = at[there], first[there]
                once, n = _per_document(text[first], at)
                others = known.pair_counts[at[once]] - n
                first, n, others = first[once][others > 0], n[others > 0], others[others > 0]
                total += np.bincount(text[first], n * (np.log(others) - log_count[first] - log_count[first + 1] - known.log_unit), len(part))
                rows = batch.slice(start, len(part))
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("spread"), pa.array(np.bincount(text, minlength=len(part)), pa.int64()), pa.array(total)],
                                                 names=["id", "spread", "n_words", "total"])
    return score


def _common_pairs(shared):
    """Pairs of common words that are not frequent; the key holds the places of both words."""
    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            spread = batch.column("spread").to_numpy()
            for start, part in text_slices(batch.column("text")):
                text, words, first, key = _pairs(part)
                at, common = _find(known.words, words)
                first = first[common[first] & common[first + 1] & ~_find(known.pairs, key)[1]]
                key = at[first] * len(known.words) + at[first + 1]
                once, n = _per_document(text[first], key)
                yield pa.RecordBatch.from_arrays([pa.array(spread[start + text[first[once]]]), pa.array(n.astype(np.int32)), pa.array(key[once])],
                                                 names=["spread", "n", "key"])
    return explode


def _common_gains(shared):
    """How much pairs of common words exceed the backoff to their second word."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        log_counts = np.log(known.word_counts)
        for batch in batches:
            key, n, others = (batch.column(c).to_numpy() for c in ("key", "n", "others"))
            first, second = np.divmod(key, max(len(log_counts), 1))
            gain = np.log(others) - log_counts[first] - log_counts[second] - known.log_unit
            yield pa.RecordBatch.from_arrays([batch.column("spread"), pa.array(n * gain)], names=["spread", "gain"])
    return score


def _rare_words(shared):
    """Words that are not common, alone and with each neighbour.

    ``role`` says what ``other`` is: a common neighbour's place, or another rare one's hash.
    """
    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            spread = batch.column("spread").to_numpy()
            for start, part in text_slices(batch.column("text")):
                text, words, first, key = _pairs(part)
                at, common = _find(known.words, words)
                rare, hashes = ~common, words.view(np.int64)
                before, after = first[rare[first]], first[rare[first + 1]] + 1
                alone = np.flatnonzero(rare)
                word = np.concatenate([alone, before, after])
                other = np.concatenate([alone, before + 1, after - 1])
                role = np.repeat([ALONE, BEFORE_COMMON, AFTER_COMMON], [len(alone), len(before), len(after)])
                role[len(alone):] += RARE * rare[other[len(alone):]]
                value = np.where(role == ALONE, 0, np.where(common[other], at[other], hashes[other]))
                once, n = _per_document(text[word], hashes[word], role, value)
                word = word[once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spread[start + text[word]]), pa.array(n.astype(np.int32)), pa.array(hashes[word]), pa.array(role[once].astype(np.int8)), pa.array(value[once])],
                    names=["spread", "n", "word", "role", "other"])
    return explode


def _rare_gains(shared):
    """Backoff scores of rare words, and how much pairs that hold one exceed the backoff to their second word.

    A pair of two rare words comes twice, once with each word's count.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        log_counts = np.log(known.word_counts)
        for batch in batches:
            role, other, n, count, others = (batch.column(c).to_numpy() for c in ("role", "other", "n", "count", "others"))
            log_count = np.log(count)
            gain = np.where(role == ALONE, log_count, -log_count)
            pair = (role != ALONE) & (role != AFTER_COMMON + RARE)
            gain[pair] += np.log(others[pair]) - known.log_unit
            common = (role == BEFORE_COMMON) | (role == AFTER_COMMON)
            gain[common] -= log_counts[other[common]]
            yield pa.RecordBatch.from_arrays([batch.column("spread"), pa.array(n * gain)], names=["spread", "gain"])
    return score


def fluency(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", common_one_in: int = COMMON_ONE_IN) -> DataFrame:
    """How likely each text is under the rest of the corpus: the id, ``n_words`` and ``score``.

    ``score`` is the mean natural logarithm of S over the words; the first word of a text backs
    off. Counts of pairs leave out the document itself, so it cannot vouch for its own text.
    ``common_one_in`` bounds the words whose counts every task holds; scores do not depend on it.

    Null and empty texts have no words and a null score. Rows that repeat an id and its text count
    as documents of their own, and get equal scores. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), fingerprint(id_col, text_col).alias("spread"))
    texts = rows.select("text")
    counted = stored(texts.mapInArrow(_counted, "key long, pair boolean, n long").groupBy("key", "pair").agg(F.sum("n").alias("n")), "word-counts")
    words = counted.where(~F.col("pair"))
    total = words.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") > F.lit(total / common_one_in)
    common = words.where(is_common).select("key", "n").toArrow()
    hashes = common.column("key").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    # A frequent pair occurs often enough for both its words to be common.
    often = counted.where(F.col("pair") & (F.col("n") > F.lit(total / min(FREQUENT_ONE_IN, common_one_in)))).select("key").toArrow()
    frequent = np.sort(often.column("key").to_numpy().view(np.uint64))
    totals = texts.mapInArrow(_frequent_counts(spark.sparkContext.broadcast(frequent)), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(frequent), np.int64)
    counts[np.searchsorted(frequent, totals.column("key").to_numpy().view(np.uint64))] = totals.column("n").to_numpy()
    # Everything here has fixed bounds: common_one_in words, and FREQUENT_ONE_IN pairs.
    shared = spark.sparkContext.broadcast(Counts(total, hashes[order], common.column("n").to_numpy()[order], frequent, counts))

    others = (F.sum("n").over(Window.partitionBy("key")) - F.col("n")).alias("others")
    keyed = rows.select("text", "spread")
    pairs = keyed.mapInArrow(_common_pairs(shared), "spread long, n int, key long").select("*", others).where(F.col("others") > 0)
    # A rare word's rows meet in one task, which holds its own count (its rows alone come first) and those of its pairs.
    neighbours = Window.partitionBy("word").orderBy("role", "other")
    rare = keyed.mapInArrow(_rare_words(shared), "spread long, n int, word long, role byte, other long").select(
        "*", F.sum(F.when(F.col("role") == ALONE, F.col("n"))).over(neighbours.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
        (F.sum("n").over(neighbours.rangeBetween(Window.currentRow, Window.currentRow)) - F.col("n")).alias("others"))
    rare = rare.where((F.col("role") == ALONE) | (F.col("others") > 0)).mapInArrow(_rare_gains(shared), "spread long, gain double")
    gains = pairs.mapInArrow(_common_gains(shared), "spread long, gain double").unionByName(rare).groupBy("spread").agg(F.sum("gain").alias("gain"))
    base = rows.mapInArrow(_base(shared), f"id {docs.schema[id_col].dataType.simpleString()}, spread long, n_words long, total double")
    base = base.withColumn("copies", F.count("*").over(Window.partitionBy("spread")))
    return base.join(gains, "spread", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.when(F.col("n_words") > 0, (F.col("total") + F.coalesce("gain", F.lit(0.0)) / F.col("copies")) / F.col("n_words")).alias("score"))
