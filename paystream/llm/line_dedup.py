"""Line deduplication by aligning every document with all earlier ones.

Documents are aligned on runs of consecutive lines that are just long enough to count as a
repeat. A block of lines that two documents share, however long, is covered by such runs, so
looking up each run's first holder finds every shared block: in any order, as often as it
occurs, and without comparing documents two by two. A run that very many documents share
takes one row of each. The runs that an earlier document has go from the later one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import fingerprint, stored

# Words of a block that is removed.
BLOCK_WORDS = 6
# Characters of scripts without spaces between words (Thai, Lao, Tibetan, Burmese, Khmer, Chinese, Japanese); two count as a word.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u312f\u31a0-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]")


def half_words(line: str) -> int:
    """The length of a line in half words."""
    spaced, characters = UNSPACED.subn(" ", line)
    return 2 * len(spaced.split()) + characters


def line_runs(text: str | None, block_words: int = BLOCK_WORDS) -> Iterator[tuple[int, list[int]]]:
    """A hash of each shortest run of lines with enough words, and the places of its lines.

    Runs are the shortest from their first line on, or the shortest up to their last one: together
    these cover each line of any longer block. Lines without words are passed over.
    """
    places, hashes, sizes = [], [], []
    unspaced = UNSPACED.search(text or "")
    start = total = 0
    for place, line in enumerate((text or "").split("\n")):
        if not (words := line.split()):
            continue
        places.append(place)
        hashes.append(xxhash.xxh3_64_intdigest(" ".join(words)))
        sizes.append(half_words(line) if unspaced else 2 * len(words))
        total += sizes[-1]
        first = start
        while total >= 2 * block_words:
            total -= sizes[start]
            start += 1
        for k in range(first, start) if start > first else range(max(start - 1, 0), start):
            run = hashes[k:]
            yield (run[0] if len(run) == 1 else xxhash.xxh3_64_intdigest(np.array(run, np.uint64).tobytes())) - 2**63, places[k:]


def _runs(block_words: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, runs = [], []
            for k, text in enumerate(batch.column("text")):
                found = {run for run, _ in line_runs(text.as_py(), block_words)}
                owner += [k] * len(found)
                runs += found
            at = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("spread").take(at), pa.array(runs, pa.int64())], names=["id", "spread", "run"])
    return find


def _without(block_words: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text, runs, gone = text.as_py(), set(runs.as_py() or ()), set()
                if runs:
                    gone.update(place for run, places in line_runs(text, block_words) if run in runs for place in places)
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                texts.append(text)
                counts.append(len(gone))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=["id", "text", "removed"])
    return cut


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every text without the blocks of lines that an earlier document has: the id, the text and ``removed_lines``.

    A block is one or more lines that follow each other in both documents, lines without words
    aside, and have ``block_words`` words or more together; where a script has no spaces, two
    characters count as a word. A document is earlier if its id is
    smaller; null ids come first. Lines are equal if they have the same words. Repeats inside one
    document stay, and of each repeated block the first document keeps it. Null texts stay null,
    and a text may become empty. Rows that repeat an id and its text are one document and all get
    the same result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), fingerprint(id_col, text_col).alias("spread"))
    id_type = docs.schema[id_col].dataType.simpleString()
    runs = stored(rows.mapInArrow(_runs(block_words), f"id {id_type}, spread long, run long"), "line-runs")
    # Most runs occur once. The others are stored, so that a join with a very common run can be split.
    holders = stored(
        runs.groupBy("run").agg(F.min(F.struct("id", "spread")).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
        .select("run", F.col("first.spread").alias("first")), "line-holders")
    cuts = runs.join(holders, "run").where(F.col("spread") != F.col("first")).groupBy("spread").agg(F.collect_set("run").alias("runs"))
    return rows.join(stored(cuts, "line-cuts"), "spread", "left").select("id", "text", "runs").mapInArrow(
        _without(block_words), f"id {id_type}, text string, removed long").select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), F.col("removed").alias("removed_lines"))
