"""Spelling variants and repeated passages against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa

from paystream.llm import passages, spelling

SCHEMA = "doc_id long, text string, id long, row long, word string, n long"


def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, 7, "x", 1) for i, t in texts], SCHEMA)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcéÉß") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    words = []
    for w in base:
        words += [w] * rng.randrange(1, 40)
        for _ in range(6):
            k = rng.randrange(len(w))
            words += [rng.choice([w[:k] + w[k + 1:], w[:k] + rng.choice("abcÉz") + w[k:], w[:k] + "a" + w[k + 1:]])] * rng.randrange(1, 20)
    words += ["y" * 3000, "y" * 2999] * 3 + ["y" * 3000] * 5
    words += [w for k, n in enumerate((3, 7, 15, 31, 63)) for w in ["m" * (20 + k)] * n]  # each leads to the next
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    form, around = {}, {w: [x for x in counts if near(w, x)] for w in counts}
    for w in counts:
        best = min(around[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    rows = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n long")
    got = {tuple(r) for r in spelling.spelling_variants(rows).collect()}
    assert got == {(w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}
    assert sum(f is not None for f in form.values()) > 20 and any(form[w] and root(w) != form[w] for w in form)
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = [(1, "Éa ÉA İK KelvinK x2y"), (2, None), (3, ""), (4, "PLAIN Words, plain")]
    got = sorted((r.doc_id, r.word) for r in spelling.text_words(docs(spark, texts)).collect())
    assert got == sorted([(1, "Éa"), (1, "Éa"), (1, "k"), (1, "kelvin"), (1, "x"), (1, "y"), (4, "plain"), (4, "words"), (4, "plain")])


def test_long_texts_are_hashed_in_parts(monkeypatch):
    """The windows and anchors found don't depend on how many are hashed at a time."""
    rng = random.Random(2)
    texts = [[rng.randrange(2**60) for _ in range(n)] for n in (5, 300, 0, 13, 40, 12)]
    ids = [pa.array(range(len(texts)), pa.int64())] * 2
    batch = pa.RecordBatch.from_arrays([*ids, pa.array(texts, pa.list_(pa.int64()))], names=["id", "row", "words"])
    found = []
    for at_once in (16, 500_000):
        monkeypatch.setattr(passages, "WINDOWS_AT_ONCE", at_once)
        anchors = {(r["row"], a) for b in passages._anchors(13)([batch]) for r in b.to_pylist() for a in r["anchors"]}
        seeds = [sorted(a for i, a in anchors if i == k)[::2] for k in range(len(texts))]
        seeded = batch.append_column("seeds", pa.array(seeds, pa.list_(pa.int64())))
        windows = sorted((r["row"], s, w) for b in passages._extensions(13)([seeded]) for r in b.to_pylist() for s, w in zip(r["starts"], r["windows"]))
        found.append((anchors, windows))
    assert found[0] == found[1] and 0 < len(found[0][1]) < 288 + 1 + 28


def test_shared_passages_have_equal_stretches():
    """Only at its ends does a passage need its windows looked up one by one."""
    rng = random.Random(6)
    shared = [rng.randrange(2**60) for _ in range(400)]
    texts = [[rng.randrange(2**60) for _ in range(n)] + shared + [rng.randrange(2**60) for _ in range(30)] for n in (20, 57)]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2])] * 2 + [pa.array(texts, pa.list_(pa.int64()))], names=["id", "row", "words"])
    first, second = (set(zip(r["anchors"], r["stretches"])) for b in passages._anchors(13)([batch]) for r in b.to_pylist())
    anchors = {a for a, _ in first} & {a for a, _ in second}
    # An anchor of 5 words can be in a window across an end at 8 places of each end.
    assert len(anchors) > 50 and len(first & second) >= len(anchors) - 16


def test_repeated_passages(spark):
    rng = random.Random(8)
    shared = [[rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(n)] for n in (12, 13, 14, 40, 13, 25)]
    texts = [(None, " ".join(shared[3])), (0, None), (1, " \n\t"), (2, "few words")]
    for i in range(3, 40):
        parts = [rng.choice(shared)[rng.randrange(3):] if rng.random() < 0.5 else [f"w{rng.randrange(500)}" for _ in range(rng.randrange(9))]
                 for _ in range(rng.randrange(1, 9))]
        texts.append((i, rng.choice([" ", " \n"]).join(w for p in parts for w in p)))
    texts += [texts[9], (12, " ".join(shared[3])), (50, "same " * 40), (51, "same " * 14), (52, "Same " * 14)]
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    first = {}
    for i, w in split:
        for k in range(len(w) - 12 if i is not None else 0):
            window = tuple(w[k:k + 13])
            first[window] = min(i, first.get(window, i))
    expected = []
    for i, w in split:
        gone = {k + j for k in range(len(w) - 12) for j in range(13) if i is not None and first[tuple(w[k:k + 13])] < i}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and sum(e[2] for e in expected) > 200
    assert passages.remove_repeated_passages(docs(spark, texts).limit(0)).count() == 0
