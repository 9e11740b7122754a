"""Hashed byte n-gram frequencies, and linear scores over them, for whole texts.

The frequency vector of a text is the mean of its n-grams' unit vectors, so the score of a
linear model is the mean of the weights that the text's n-grams look up. It takes one pass
over the bytes, whatever the text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
LENGTHS = (1, 2, 3)
# Bytes handled at a time.
SLICE = 1 << 18


def gram_slices(text: bytes, lengths: tuple[int, ...] = LENGTHS, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's n-grams; the text is padded with a space at both ends."""
    data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    for at in range(0, len(data), SLICE):
        for n in lengths:
            part = data[at:at + SLICE + n - 1]
            if len(part) >= n:
                h = np.full(len(part) - n + 1, n, np.uint32)
                for k in range(n):
                    h = (h ^ part[k:len(part) - n + 1 + k]) * np.uint32(0x01000193)
                yield (h ^ (h >> np.uint32(15))) % np.uint32(buckets)


def frequencies(text: bytes) -> np.ndarray:
    counts = sum((np.bincount(g, minlength=BUCKETS) for g in gram_slices(text)), np.zeros(BUCKETS))
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def linear_scores(text: bytes, weights: np.ndarray) -> np.ndarray:
    """``frequencies(text) @ weights``, looking up only the n-grams that occur; weights: buckets x outputs."""
    counts = sum((np.bincount(g, minlength=BUCKETS) for g in gram_slices(text)), np.zeros(BUCKETS))
    used = np.flatnonzero(counts)
    return counts[used] @ weights[used] / max(counts.sum(), 1)


def _vectors(features: Callable[[str], np.ndarray]):
    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py() or "").astype(np.float32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], names=["label", "vector"])
    return vectors


def labelled_vectors(rows: DataFrame, per_label: int, features: Callable[[str], np.ndarray]) -> tuple[np.ndarray, list]:
    """Feature vectors and labels of at most ``per_label`` rows of each label, for fitting a model.

    ``rows`` has ``id``, ``text`` and ``label``. Rows are chosen by a hash of id and text: the
    narrow keys are ranked first, and only the chosen rows' texts are turned into vectors.
    """
    keyed = rows.withColumn("spread", F.xxhash64("id", "text"))
    order = Window.partitionBy("label").orderBy("spread")
    chosen = keyed.select("label", "spread").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label)
    chosen = chosen.select("spread").distinct()
    # At most per_label rows a label, so the side is small enough to send to every task.
    return collected_vectors(keyed.join(F.broadcast(chosen), "spread", "left_semi").select("label", "text"), features)


def collected_vectors(sample: DataFrame, features: Callable[[str], np.ndarray]) -> tuple[np.ndarray, list]:
    """Feature vectors and labels of a small sample with ``text`` and ``label``."""
    got = sample.mapInArrow(_vectors(features), sample.select("label").schema.simpleString()[7:-1].replace(":", " ") + ", vector binary").toArrow()
    if not got.num_rows:
        return np.zeros((0, 1), np.float32), []
    # A fixed order, so that the same rows always give the same model.
    pairs = sorted(zip(got.column("vector").to_pylist(), got.column("label").to_pylist()))
    return np.stack([np.frombuffer(v, np.float32) for v, _ in pairs]), [label for _, label in pairs]


def minimise(features: np.ndarray, slope: Callable[[np.ndarray], np.ndarray], outputs: int, steps: int = 300,
             rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Weights (features x outputs) that minimise a convex loss of the scores ``features @ weights``.

    ``slope`` gives the loss's derivative for the scores. Accelerated gradient descent.
    """
    def gradient(w: np.ndarray) -> np.ndarray:
        return features.T @ slope(features @ w).astype(np.float32) + decay * w

    return descend(gradient, np.zeros((features.shape[1], outputs), np.float32), steps, rate)


def descend(gradient: Callable[[np.ndarray], np.ndarray], w: np.ndarray, steps: int = 300, rate: float = 0.5) -> np.ndarray:
    """Accelerated gradient descent from ``w``."""
    ahead, before = w, w
    for k in range(steps):
        w = ahead - rate * gradient(ahead)
        ahead, before = w + k / (k + 3) * (w - before), w
    return w


def scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors with each feature centred and divided by its deviation, then by the number of features' root; the centre and the divisor."""
    centre, spread = vectors.mean(0), vectors.std(0)
    divisor = (spread + 0.1 * spread.mean() + 1e-12) * np.sqrt(vectors.shape[1])
    return (vectors - centre) / divisor, centre, divisor


def has_letter(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"\p{L}")
