"""Document quality by pairwise ranking.

A Bradley-Terry model: the probability that one document is preferred to another is the
logistic function of the difference of their scores. Scores are linear in n-gram
frequencies and measures of repetition, and learned from pairs of a good and a bad document. The cut is a quantile of
the scores: as large a share of documents falls below it as of the labelled ones is bad.

Every labelled document takes part. They are dealt at random into groups, each group's ranking is
learned in a task, and the model is the mean of these rankings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import ceil
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm import ngrams
from paystream.llm.common import stored

# Labelled documents that are ranked together, about.
GROUP_SIZE = 1000
# A group has about one in so many documents of the rarer label, at least; where it is rarer, its documents join several groups.
RARER_ONE_IN = 20
PAIRS_PER_ROW = 8
# Distances at which a word may repeat an earlier one.
DISTANCES = (1, 2, 3, 4)
# How much more a measure of repetition counts than one n-gram when fitting.
REPETITION_SCALE = 16
# The score at the cut.
ACCEPTED = 0.7


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # n-gram buckets x 1
    repetition: np.ndarray  # a weight for each measure of repetition
    cut: float
    slope: float


def repetition(text: str) -> np.ndarray:
    """The share of words equal to the word 1 to 4 places before, and the share of lines seen before."""
    words, lines = text.split(), text.split("\n")
    same = [sum(map(eq, words, words[d:])) / max(len(words), 1) for d in DISTANCES]
    return np.array([*same, 1 - len(set(lines)) / len(lines)])


def features(text: str) -> np.ndarray:
    return np.concatenate([ngrams.frequencies(text.encode("utf-8", "replace")), repetition(text)])


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                      group_size: int = GROUP_SIZE, bad_share: float | None = None) -> QualityModel:
    """Learns from all documents with a label (1 good, 0 bad); only the text is an input.

    ``bad_share`` is the quantile of the cut; by default the share of bad ones among all labelled documents.
    Without documents of both labels there is nothing to rank, and every document is accepted. Of
    documents that repeat an id, the smallest text is learned from, and the lowest score counts for the cut.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("id is not null")
    labelled = stored(labels.where(labels[label_col].isin(0, 1)).select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label"))
                      .distinct().join(texts.select("id"), "id", "left_semi"), "quality-labels")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros((ngrams.BUCKETS, 1), np.float32), np.zeros(len(DISTANCES) + 1), -1.0, 1.0)
    n = sum(counts.values())
    w = _mean_ranking(texts, labelled, counts, max(1, round(n / group_size)))
    model = QualityModel(w[:ngrams.BUCKETS, None].astype(np.float32), w[ngrams.BUCKETS:], 0.0, 1.0)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_raw_scores(batch.column("text"), model))], names=["id", "raw"])

    scored = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, raw double").groupBy("id").agg(F.min("raw").alias("raw"))
    scores = stored(scored.join(labelled, "id").select("label", "raw"), "quality-scores")
    below = min(int((counts[0] / n if bad_share is None else bad_share) * n * (1 + 1e-9)), n - 1)
    # Midway between the last score below the cut and the next one.
    cut = (_score_at(scores, max(below - 1, 0)) + _score_at(scores, below)) / 2
    good, bad = (_median(scores.where(F.col("label") == label), counts[label]) for label in (1, 0))
    return replace(model, cut=cut, slope=8 / max(abs(good - bad), 1e-9))


def _mean_ranking(texts: DataFrame, labelled: DataFrame, counts: dict[int, int], groups: int) -> np.ndarray:
    """The mean of the weights that the groups learn. A group's texts and labels meet in one task, and texts are moved once."""
    rarer = min(counts, key=counts.get)
    copies = min(groups, ceil(sum(counts.values()) / RARER_ONE_IN / counts[rarer]))

    def group(copy: int) -> Column:
        return ((F.pmod(F.xxhash64("id"), F.lit(groups)) + copy) % groups).alias("group")

    placed, members = texts.select(group(0), "id", "text"), labelled.select(group(0), "id", "label")
    if copies > 1:
        again, others = labelled.where(F.col("label") == rarer), F.explode(F.array(*map(group, range(1, copies)))).alias("group")
        placed = placed.unionByName(texts.join(again, "id").select(others, "id", "text"))
        members = members.unionByName(again.select(others, "id", "label"))
    learned = members.groupBy("group").cogroup(placed.groupBy("group")).applyInArrow(_group_ranking, "feature int, weight double, pairs long")
    mean = learned.groupBy("feature").agg((F.sum(F.col("weight") * F.col("pairs")) / F.sum("pairs")).alias("weight")).toArrow()
    w = np.zeros(ngrams.BUCKETS + len(DISTANCES) + 1)
    w[mean.column("feature").to_numpy()] = mean.column("weight").to_numpy()
    return w


def _group_ranking(members: pa.Table, texts: pa.Table) -> pa.Table:
    """The weight of each feature in the ranking of a group, and how many documents of the rarer label it is learned from."""
    texts = texts.filter(pc.is_in(texts.column("id"), members.column("id").combine_chunks()))
    smallest: dict = {}
    for key, text in zip(texts.column("id").to_pylist(), texts.column("text").to_pylist()):
        smallest[key] = min((t for t in (smallest.get(key), text) if t is not None), default=None)
    # A fixed order, so that the same rows always give the same model.
    rows = sorted((features(smallest[key] or "").astype(np.float32).tobytes(), label)
                  for key, label in zip(members.column("id").to_pylist(), members.column("label").to_pylist()))
    marks = np.array([label for _, label in rows])
    good, bad = np.flatnonzero(marks == 1), np.flatnonzero(marks == 0)
    if not len(good) or not len(bad):
        return pa.table({"feature": pa.array([], pa.int32()), "weight": pa.array([], pa.float64()), "pairs": pa.array([], pa.int64())})
    w = _ranking(np.stack([np.frombuffer(v, np.float32) for v, _ in rows]), good, bad)
    return pa.table({"feature": pa.array(np.arange(len(w), dtype=np.int32)), "weight": pa.array(w, pa.float64()),
                     "pairs": pa.array(np.full(len(w), min(len(good), len(bad))))})


def _ranking(vectors: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Weights of the features, learned from random pairs of a good and a bad row."""
    x, _, divisor = ngrams.scaled(vectors)
    x[:, ngrams.BUCKETS:] *= REPETITION_SCALE
    divisor[ngrams.BUCKETS:] /= REPETITION_SCALE
    x *= 8
    rng, n = np.random.default_rng(5), PAIRS_PER_ROW * len(x)
    better, worse = good[rng.integers(len(good), size=n)], bad[rng.integers(len(bad), size=n)]
    # The weights are a sum of rows, so how much each row adds is learned instead, from the rows' products with each other.
    products = x @ x.T

    def gradient(parts: np.ndarray) -> np.ndarray:
        """Of the mean of log(1 + exp(worse - better)) over the pairs, with a small decay."""
        s = products @ parts
        pull = 1 / (1 + np.exp(np.clip(s[better] - s[worse], -30, 30))) / n
        return (np.bincount(worse, pull, len(s)) - np.bincount(better, pull, len(s)) + 1e-5 * parts).astype(np.float32)

    return x.T @ ngrams.descend(gradient, np.zeros(len(x), np.float32)) * 8 / divisor


def _median(scores: DataFrame, n: int) -> float:
    upper = _score_at(scores, n // 2)
    return upper if n % 2 else (_score_at(scores, n // 2 - 1) + upper) / 2


def _score_at(scores: DataFrame, rank: int) -> float:
    """The score that ``rank`` others come before, found by counting the scores in ever narrower ranges."""
    low, high = scores.agg(F.min("raw"), F.max("raw")).first()
    while low < high:
        place = F.floor((F.col("raw") - low) / (high - low) * 1000).alias("place")
        ranges = scores.where(F.col("raw").between(low, high)).groupBy(place).agg(F.count("*"), F.min("raw"), F.max("raw")).collect()
        for _, n, low, high in sorted(ranges):
            if rank < n:
                break
            rank -= n
    return low


def _raw_scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    def score(text: str) -> float:
        return ngrams.linear_scores(text.encode("utf-8", "replace"), model.weights)[0] + repetition(text) @ model.repetition

    return np.array([score(t.as_py() or "") for t in texts], float)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text: the id, ``score`` (0 to 1; ``ACCEPTED`` at the cut) and ``accepted``.

    Null texts count as empty; an empty text gets the score of the single space it is read as.
    Repeated rows get equal results; other columns are ignored.
    """
    shift = np.log(ACCEPTED / (1 - ACCEPTED))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _raw_scores(batch.column("text"), model)
            p = 1 / (1 + np.exp(-np.clip(model.slope * (raw - model.cut) + shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(p, pa.float64()), pa.array(raw >= model.cut, pa.bool_())],
                                             names=[id_col, "score", "accepted"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double, accepted boolean")


def keep_accepted(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is accepted, with all their columns and without a shuffle."""
    place = docs.columns.index(text_col)

    def accepted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_raw_scores(batch.column(place), model) >= model.cut, pa.bool_()))

    return docs.mapInArrow(accepted, docs.schema)
