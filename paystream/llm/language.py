"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit a binary classifier over n-gram
frequencies learns which languages have it set. A text gets the language whose codeword
loses least against all the classifiers' margins, weighted by how well each classifier
tells its two groups apart; a close runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paystream.llm import ngrams

# Labelled rows of each language that the classifiers are fitted on, at most.
ROWS_PER_LANGUAGE = 500
# Up to this many languages, the code has every way to split them; beyond, random splits.
EXHAUSTIVE = 5
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # buckets x bits
    offsets: np.ndarray  # bits
    trust: np.ndarray  # bits


def codewords(n: int) -> np.ndarray:
    """Codewords of -1 and 1 for ``n`` languages; each column splits them into two groups."""
    if n <= 1:
        return np.ones((n, 1))
    if n <= EXHAUSTIVE:
        columns = [[1 if (k >> i) & 1 else -1 for i in range(n)] for k in range(1, 2 ** (n - 1))]
        return np.array(columns).T
    rng, bits = np.random.default_rng(11), int(np.ceil(10 * np.log2(n)))
    tries = [rng.permuted(np.tile([1, -1], (bits, (n + 1) // 2))[:, :n], axis=1).T for _ in range(50)]
    apart = lambda c: ((c[:, None] != c[None]).sum(2) + bits * np.eye(n)).min()
    return max(tries, key=apart)


def _bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _frequencies(text: str) -> np.ndarray:
    return ngrams.frequencies(_bytes(text))


def fit_language_model(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from at most ``per_language`` rows of each non-null language; only the text is an input."""
    labelled = rows.where(rows[label_col].isNotNull() & ngrams.has_letter(rows[text_col]))
    vectors, labels = ngrams.labelled_vectors(
        labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"), labelled[label_col].alias("label")), per_language, _frequencies)
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((ngrams.BUCKETS, 1), np.float32), np.full(1, 4.0), np.ones(1))
    place = np.array([languages.index(x) for x in labels])
    target = codes[place].astype(np.float32)
    # Each language counts alike, however many rows it has.
    share = (1 / np.bincount(place)[place] / len(languages)).astype(np.float32)[:, None]
    x, centre, divisor = ngrams.scaled(vectors)
    w = ngrams.minimise(x * 8, lambda s: -target * share / (1 + np.exp(np.clip(target * s, -30, 30))), codes.shape[1], decay=1e-5) * 8
    margins = x @ w
    trust = (np.sign(margins) == target).mean(0)
    w = w / divisor[:, None]
    return LanguageModel(languages, codes, w.astype(np.float32), -(centre @ w), np.clip(2 * trust - 1, 0.01, 1))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[str, float]:
    """The language that loses least, and its share of belief among all languages."""
    loss = (np.log1p(np.exp(np.clip(-model.codes * margins, -30, 30))) * model.trust).sum(1) / model.trust.sum()
    belief = np.exp(-(loss - loss.min()) * min(model.codes.shape[1], 8))
    best = int(np.argmin(loss))
    return model.languages[best], float(belief[best] / belief.sum())


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: the id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts if the model
    learned no language. Repeated rows get equal results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model) if model.weights.nbytes > 1 << 20 else None

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value if shared else model
        for batch in batches:
            found = []
            for text, letters in zip(batch.column("text"), batch.column("letters").to_pylist()):
                if not letters or not m.languages:
                    found.append((UNKNOWN, 0.0))
                else:
                    scores = ngrams.linear_scores(_bytes(text.as_py()), m.weights) + m.offsets
                    found.append(decode(m, scores))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] == UNKNOWN or f[1] < AMBIGUOUS_BELOW for f in found], pa.bool_())], names=[id_col, "lang_pred", "score", "ambiguous"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), ngrams.has_letter(docs[text_col]).alias("letters"))
    return rows.mapInArrow(predict, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean")
