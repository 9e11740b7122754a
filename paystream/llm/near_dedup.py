"""Near duplicates: an exact Jaccard join of shingle sets by PartEnum signatures.

Sets are grouped into bands by size. Two sets of a band, or of neighbouring bands, that are
similar enough differ in a limited number of shingles. The domain of shingles is cut into
more parts than that, so such sets agree in a whole part and share its signature. Documents
that share a signature are candidates, and comparing their sets decides.

Passages that very many documents share would make candidates of documents that have nothing
else in common. So the parts leave out frequent shingles: a limit on all differences is also
one on those among the rest. Documents that have too little besides frequent shingles get
signatures over the whole domain too, and meet there. Parts that are empty in both sets agree
without telling anything, so there are spare parts, and sets with more empty ones than that
are cut anew by another hash. No similar pair is lost either way.

Candidates are not paired one by one. Texts that share signatures are gathered in cells, and a
cell's texts are compared all at once, by multiplying the matrix of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import WORD, stored
from paystream.llm.components import connected_components
from paystream.llm.shingles import mixed, shingle_sets, text_slices

# A shingle is frequent if more than one in so many texts hold it.
FREQUENT_ONE_IN = 1500
# Times that the whole domain is cut anew for sets that leave too many of its parts empty.
CUTS = 4
# Texts that are compared with each other at once, and shingles that are counted at a time.
CELL = 400
SHINGLES_AT_ONCE = 4096


@dataclass(frozen=True)
class Band:
    """The signatures of one size band: ``parts`` of the domain, of which more than ``spare`` agree for similar sets."""

    number: int
    smallest: int
    largest: int
    parts: int
    spare: int


@lru_cache(maxsize=10_000)
def band(number: int, percent: int) -> Band:
    smallest = 1 if number == 0 else band(number - 1, percent).largest + 1
    largest = max(smallest, smallest * 100 // percent)
    # |A| + |B| - 2 |A and B| for the least overlap allowed, with both sets as large as the band has them.
    needed, spare = 2 * largest * (100 - percent) // (100 + percent) + 1, 0
    # As many spare parts as the smallest sets are likely to leave empty.
    for _ in range(20 if needed > 1 else 0):
        empty = (needed + spare) * exp(-smallest * percent / 100 / (needed + spare))
        spare = ceil(empty + 2 * sqrt(empty))
    return Band(number, smallest, largest, needed + spare, spare)


@lru_cache(maxsize=100_000)
def bands_of(size: int, percent: int) -> tuple[Band, ...]:
    """The set's own band, and the next ones that a similar set may be in."""
    number = 0
    while band(number, percent).largest < size:
        number += 1
    found = [band(number, percent)]
    while 100 * size >= percent * (after := band(found[-1].number + 1, percent)).smallest:
        found.append(after)
    return tuple(found)


def _part_signatures(text: np.ndarray, shingles: np.ndarray, bands: list[Band | None], kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A signature for each part of each text's domain that holds some of its shingles.

    Returns the signatures' texts, the signatures, and the texts that leave too many parts empty.
    ``bands`` has each text's band, or None for texts to leave out.
    """
    parts = np.array([b.parts if b else 0 for b in bands], np.uint64)
    spare = np.array([b.spare if b else 0 for b in bands])
    number = np.array([b.number if b else 0 for b in bands], np.uint64)
    used = parts[text] > 0
    text, shingles = text[used], shingles[used]
    part = ((shingles >> np.uint64(32)) * parts[text]) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (text[1:] != text[:-1])])[:len(part)])
    owner = text[first]
    sparse = np.flatnonzero((parts > 0) & (parts.astype(np.int64) - np.bincount(owner, minlength=len(bands)) > spare))
    if not len(first):
        return owner, np.zeros(0, np.uint64), sparse
    salt = mixed(part[first] + (number[owner] << np.uint64(40)) + np.uint64(kind << 60))
    return owner, mixed(np.add.reduceat(mixed(shingles), first) ^ salt), sparse


def _cut_anew(text: np.ndarray, shingles: np.ndarray, bands: list[Band | None], kind: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of the texts that have a band, hashed again and sorted."""
    used = np.array([b is not None for b in bands])[text]
    text, shingles = text[used], mixed(shingles[used] + np.uint64(kind))
    order = np.lexsort((shingles, text))
    return text[order], shingles[order]


def signatures(text: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets of several texts, and the texts they belong to, in order.

    Similar sets have a signature in common, whatever ``frequent`` (sorted) holds.
    """
    rare = np.ones(len(shingles), bool)
    if len(frequent):
        rare = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] != shingles
    every = [bands_of(int(n), percent) if n else () for n in sizes]
    owners, out = [], []
    for level in range(max(map(len, every), default=0)):
        bands = [b[level] if len(b) > level else None for b in every]
        for kind in range(CUTS + 1):
            chosen = (text[rare], shingles[rare]) if kind == 0 else _cut_anew(text, shingles, bands, kind)
            owner, found, sparse = _part_signatures(*chosen, bands, kind)
            owners.append(owner)
            out.append(found)
            if not len(sparse):
                break
            left = set(sparse.tolist())
            bands = [b if k in left else None for k, b in enumerate(bands)]
        # The very few sets that no cut can tell meet under one signature of their band.
        owners.append(sparse)
        out.append(mixed(np.array([bands[k].number + (CUTS + 1 << 60) for k in sparse], np.uint64)))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner, found = np.concatenate(owners), np.concatenate(out)
    order = np.argsort(owner, kind="stable")
    return owner[order], found[order]


def frequent_shingles(texts: DataFrame, width: int, one_in: int = FREQUENT_ONE_IN) -> np.ndarray:
    """Shingles that more than one in ``one_in`` texts hold: at most ``one_in`` times as many as a text has shingles.

    What is frequent overall is frequent in some slice of the texts, so slices report only what is
    frequent in them, and Spark adds that up. A shingle near the limit may be missed; that is
    harmless, since any choice of frequent shingles gives the same links.
    """
    def frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.concatenate([np.zeros(0, np.uint64), *(shingle_sets(part, width)[1] for _, part in text_slices(batch.column("text")))])
            values.sort()
            # In order, a value that occurs more than so many times equals the one so many places on.
            most = max(1, batch.num_rows // one_in)
            often = np.unique(values[most:][values[most:] == values[:-most]])
            counts = np.searchsorted(values, often, side="right") - np.searchsorted(values, often)
            yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    reported = texts.select("text").mapInArrow(frequent, "shingle long, n long")
    least = F.greatest(F.lit(3), F.lit(texts.count()) / one_in)
    found = reported.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > least).select("shingle").toArrow().column("shingle")
    return np.sort(found.to_numpy().view(np.uint64))


def _signed(width: int, percent: int, frequent: np.ndarray):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node")
            for start, part in text_slices(batch.column("text")):
                text, shingles = shingle_sets(part, width)
                owner, found = signatures(text, shingles, np.bincount(text, minlength=len(part)), percent, frequent)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(part)))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([nodes.slice(start, len(part)), lists], names=["node", "signatures"])
    return sign


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of ``signature`` and ``node``, so the first node of each signature is its smallest."""
    # Of the last row so far: its signature, the first node that has it, and whether no other row had it before.
    last, centre, alone = None, 0, False
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, node = batch.column("signature").to_numpy(), batch.column("node").to_numpy()
        new = np.append(last is None or signature[0] != last, signature[1:] != signature[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        centres = np.where(first < 0, centre, node[first])
        # The first node of a signature follows once there is a second.
        second = ~new & np.append(alone, new[:-1])
        last, centre, alone = signature[-1], centres[-1], new[-1]
        columns = [(signature, signature), (centres, centres), (node, centres)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a[~new], b[second]])) for a, b in columns], names=["signature", "centre", "node"])


def shared_signatures(texts: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Each ``signature`` that several texts have, with each ``node`` that has it and the smallest of them (``centre``).

    Most signatures belong to one text, so counting them before they meet would only fill memory.
    They are made once, moved once and read in order, which takes little memory for any number of texts.
    """
    occurrences = (
        texts.mapInArrow(_signed(width, percent, frequent), "node long, signatures array<long>")
        .select(F.explode("signatures").alias("signature"), "node")
    )
    ordered = occurrences.repartition("signature").sortWithinPartitions("signature", "node")
    return ordered.mapInArrow(_shared, "signature long, centre long, node long")


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets of distinct shingles, the first one that a chain of similar sets leads to.

    Counts all common shingles at once, as a product of the matrix of sets and shingles with itself.
    """
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    held = np.bincount(column)[column] > 1
    owner, column = owner[held], (np.cumsum(new[held]) - 1)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        part = slice(*np.searchsorted(column, [first, first + SHINGLES_AT_ONCE]))
        matrix = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
        matrix[owner[part], column[part] - first] = 1
        common += matrix @ matrix.T
    similar = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)
    np.fill_diagonal(similar, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(similar, group, len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def _compare_cells(width: int, percent: int):
    """Compares the texts of each cell with each other. Rows come in order of ``centre`` and ``cell``."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, sets = None, [], []
        links: list[tuple[int, int]] = []

        def finish() -> None:
            if len(nodes) > 1:
                group = similar_groups(sets, percent)
                links.extend((nodes[k], nodes[g]) for k, g in enumerate(group.tolist()) if k != g)

        for batch in batches:
            keys = list(zip(batch.column("centre").to_pylist(), batch.column("cell").to_pylist(), batch.column("node").to_pylist()))
            for start, part in text_slices(batch.column("text")):
                text, shingles = shingle_sets(part, width)
                found = np.split(shingles, np.cumsum(np.bincount(text, minlength=len(part)))[:-1])
                for (centre, cell, node), values in zip(keys[start:start + len(part)], found):
                    if (centre, cell) != current:
                        finish()
                        current, nodes, sets = (centre, cell), [], []
                    nodes.append(node)
                    sets.append(values)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], _LINKS)
            links.clear()
        finish()
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], _LINKS)
    return compare


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links_in_cells(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between similar texts of one cell. ``members`` has ``centre``, ``cell`` and ``node``."""
    placed = members.join(texts.hint("merge"), "node").select("centre", "cell", "node", "text")
    ordered = placed.repartition("centre", "cell").sortWithinPartitions("centre", "cell")
    return stored(ordered.mapInArrow(_compare_cells(width, percent), "a long, b long"), "near-links")


def equal_texts(texts: DataFrame) -> DataFrame:
    """For each ``node`` whose text a smaller one has too, the smallest such (``first``). Nodes with several texts are left out."""
    hashed = texts.select("node", F.xxhash64("text").alias("same"))
    single = hashed.groupBy("node").agg(F.min("same").alias("same"), F.max("same").alias("last")).where("same = last")
    first = hashed.groupBy("same").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return stored(single.select("node", "same").join(first, "same").where("node != first").select("node", "first"), "equal-texts")


def similar_texts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all similar texts, directly or in steps. ``texts`` has a ``node`` for each ``text``.

    Of equal texts only one is compared. Texts that share a signature belong to the group of the
    smallest node that has it. Groups are dealt at random into cells of about ``CELL`` texts, each
    with that smallest node, and all texts of a cell are compared at once. That joins most of what
    is similar. Only where signatures still connect texts that are not joined, the cells of a
    large group are compared with each other.
    """
    equal = equal_texts(texts)
    frequent = frequent_shingles(texts, width)
    joined = shared_signatures(texts, width, percent, frequent)
    # The smallest node of a signature is also the first of those with its text.
    buckets = stored(joined.join(equal, "node", "left").select("signature", "centre", F.coalesce("first", "node").alias("node")), "near-buckets")
    members = buckets.select("centre", "node").distinct()
    sizes = members.groupBy("centre").agg(F.count("*").alias("n")).select("centre", F.ceil(F.col("n") / CELL).alias("cells"), (F.col("n") > 1).alias("several"))
    members = stored(members.join(sizes, "centre").where("several").drop("several")
                     .withColumn("cell", F.pmod(F.xxhash64("node", "centre"), "cells")), "near-members")
    distinct_texts = texts.join(members.select("node").distinct().hint("merge"), "node", "left_semi").withColumn("same", F.xxhash64("text"))
    compared = stored(distinct_texts.dropDuplicates(["node", "same"]).drop("same"), "near-texts")
    every = F.when(F.col("node") == F.col("centre"), F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).otherwise(F.array("cell"))
    links = _links_in_cells(members.select("centre", "node", F.explode(every).alias("cell")), compared, width, percent)
    links = links.unionByName(equal.select(F.col("node").alias("a"), F.col("first").alias("b")))

    large = members.where("cells > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links)
    open_buckets = (
        buckets.join(large.select("centre", "node", "cells", "cell"), ["centre", "node"])
        .join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    unsettled = open_buckets.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = stored(open_buckets.join(unsettled.select("signature"), "signature", "left_semi").select("centre", "node", "cells", "cell").distinct(), "near-open")
    # Each pair of cells is one new cell.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("other")
    pairs = left.select("centre", "node", "cells", "cell", other).where("cell != other").select(
        "centre", "node", (F.least("cell", "other") * F.col("cells") + F.greatest("cell", "other")).alias("cell"))
    return links.unionByName(_links_in_cells(pairs, compared, width, percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by similar texts: one row per input row with the id, ``n_shingles`` and ``component_id``.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles
    is at least ``percent`` / 100; ``component_id`` is the smallest id that links lead to.

    Null, empty and blank texts have no shingles and are linked with nothing. Rows that repeat an
    id are one document, which has the links of all its texts. Null ids are linked with nothing
    and get a null component. Ids are whole numbers; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = rows.where(F.col("id").isNotNull() & F.col("text").rlike(WORD)).withColumnRenamed("id", "node")
    groups = connected_components(similar_texts(texts, width, percent))
    return _sized(rows, width).join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _sized(rows: DataFrame, width: int) -> DataFrame:
    """The number of shingles of each text."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in text_slices(batch.column("text")):
                text, _ = shingle_sets(part, width)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(start, len(part)), pa.array(np.bincount(text, minlength=len(part)), pa.int64())],
                                                 names=["id", "n_shingles"])
    return rows.mapInArrow(count, "id long, n_shingles long")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those documents that links lead from to one with a smaller id."""
    dropped = near_duplicates(docs, id_col, text_col, width, percent).where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")
