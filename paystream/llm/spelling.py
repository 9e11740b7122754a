"""Groups spelling variants: words of a corpus that one letter more, less or other tells apart.

Letters are reduced to a few symbols. Words one edit apart then have reduced forms that are
equal or one edit apart, so each word's reduced form is looked up together with its whole
one-edit neighbourhood among the reduced forms of all words. A reduced alphabet keeps that
neighbourhood small; the words found are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import stored

# Runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Symbols of the reduced alphabet. More of them make fewer false finds and larger neighbourhoods.
SYMBOLS = 8
# Letters whose neighbours are made at a time.
LETTERS_AT_ONCE = 200_000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_SYMBOL = np.random.default_rng(11).integers(1, 2**64, SYMBOLS, np.uint64)


def lower_a_to_z(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    # Without capitals beyond ASCII, the much faster lower() does the same.
    return F.when(text.rlike(r"[^\x00-\x7Fß-ÿ]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run of letters in each text, A-Z in lower case: the id and ``word``. Null texts have none."""
    runs = F.regexp_extract_all(lower_a_to_z(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


class _Letters:
    """The letters of several words in one array, with hashes of the reduced words."""

    def __init__(self, words: list[str]):
        self.code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.length = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.symbol = (self.code % SYMBOLS).astype(np.uint8)
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.power = _powers(_FACTOR, int(self.length.max(initial=0)))[np.arange(len(self.code)) - self.start[self.word]]
        # Sums before each letter; a word's hash is a polynomial in its symbols.
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SYMBOL[self.symbol] * self.power)])
        self.reduced = self.sums[self.start + self.length] - self.sums[self.start]

    def neighbours(self, first: int, after: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words and hashes of what one edit of the letters from ``first`` makes of the reduced words.

        Every edit is made at one of its ends: the longer word loses a letter, and a symbol is
        replaced by a higher one. All words together so have their full neighbourhoods.
        """
        word, symbol, power = self.word[first:after], self.symbol[first:after], self.power[first:after]
        # Of equal symbols in a row, only the last is deleted: the results are the same.
        ends = np.append(self.symbol, 255)[first + 1:after + 1] != symbol
        ends |= np.append(self.word, -1)[first + 1:after + 1] != word
        k = np.flatnonzero(ends) + first
        before = self.sums[k] - self.sums[self.start[self.word[k]]]
        behind = self.reduced[self.word[k]] - (self.sums[k + 1] - self.sums[self.start[self.word[k]]])
        yield self.word[k], before + behind * np.uint64(_INVERSE)
        for other in range(1, SYMBOLS):
            lower = symbol < other
            yield word[lower], self.reduced[word[lower]] + (_SYMBOL[other] - _SYMBOL[symbol[lower]]) * power[lower]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _word_batches(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, _Letters]]:
    """Parts of a batch with about ``LETTERS_AT_ONCE`` letters each."""
    ends = np.cumsum([len(w) for w in batch.column("word").to_pylist()], dtype=np.int64)
    first = 0
    while first < len(ends):
        after = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + LETTERS_AT_ONCE)) + 1
        part = batch.slice(first, after - first)
        yield part, _Letters(part.column("word").to_pylist())
        first = after


def _reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each word the hash of its reduced form, and a bit for each letter that it has an odd number of."""
    for batch in batches:
        for part, letters in _word_batches(batch):
            odd = np.bitwise_xor.reduceat(np.uint64(1) << (letters.code.astype(np.uint64) & np.uint64(63)), letters.start)
            new = [pa.array(letters.reduced.view(np.int64)), pa.array(odd.view(np.int64))]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], names=["word", "n", "id", "reduced", "letters"])


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbourhood of each reduced word, without itself."""
    for batch in batches:
        for part, letters in _word_batches(batch):
            for first in range(0, len(letters.code), LETTERS_AT_ONCE):
                for word, key in letters.neighbours(first, min(first + LETTERS_AT_ONCE, len(letters.code))):
                    of = part.select(["id", "letters"]).take(pa.array(word))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *of.columns], names=["key", "id", "letters"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of distinct words that one inserted, deleted or replaced code point tells apart.

    ``vocabulary`` has distinct, non-empty words (``word``) and their counts (``n``). Each pair
    comes once, as ``word``, ``n``, ``other`` and ``other_n``.
    """
    numbered = vocabulary.select("word", "n").withColumn("id", F.monotonically_increasing_id())
    words = stored(stored(numbered, "words").mapInArrow(_reduce, "word string, n long, id long, reduced long, letters long"), "words")
    around = (
        words.select("word", "id", "letters").mapInArrow(_edit, "key long, id long, letters long").withColumn("same", F.lit(False))
        .unionByName(words.select(F.col("reduced").alias("key"), "id", "letters", F.lit(True).alias("same")))
    )
    found = words.select(F.col("reduced").alias("key"), F.col("id").alias("other_id"), F.col("letters").alias("other_letters"))
    # One edit changes the number of at most two letters. Words that reduce alike find each other twice.
    pairs = around.join(found, "key").where(
        (F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2) & (~F.col("same") | (F.col("id") < F.col("other_id"))))
    first = words.select("id", "word", "n")
    second = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return (
        pairs.select("id", "other_id").join(first, "id").join(second, "other_id")
        .where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows each word's ``form`` to the last one: ``word`` and ``root``. Forms must not lead in a circle.

    Every round doubles the steps taken, so the rounds are few however long the chains are.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left"), "spelling-roots")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, word_col: str = "word", shortest: int = 5, fewest: int = 3, ratio: int = 2) -> DataFrame:
    """Counts words and finds the usual spelling of each.

    ``words`` has one row per occurrence; null and empty words and other columns are ignored. Words of
    at least ``shortest`` code points that occur at least ``fewest`` times are compared. One row per such word:

    - ``n``: its occurrences; ``n_near``: how many others are one edit away;
    - ``form``: the most frequent of those (of equally frequent ones the first in code-point
      order), if it is at least ``ratio`` times as frequent, else null; ``form_n``: its occurrences;
    - ``root``: where forms lead to in the end, or the word itself.
    """
    counted = words.where(F.length(word_col) >= max(shortest, 1)).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= fewest), "vocabulary")
    pairs = stored(near_words(vocabulary), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    chosen = stored(
        vocabulary.join(best, "word", "left").select(
            "word", F.when(enough, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = last_forms(chosen.where(F.col("form").isNotNull()))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
