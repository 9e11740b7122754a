"""The corpus operators on small rows with nulls, empty texts, ties, repeated rows and extra columns. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paystream.llm import exact_dedup, fluency, language, leaks, line_dedup, mixing, near_dedup, privacy, quality, token_store
from paystream.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string, row string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x", "y", "z") for i, t, lang, source in rows], SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("aeiou") + rng.choice("bdfgkl") + rng.choice("aeiou") + rng.choice("mnprst") + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    base = words(120, 1)
    near = base[:60] + ["changed"] + base[61:]
    rows = [(5, " ".join(base), "en", "b"), (2, " ".join(near), "en", "a"), (9, "  ".join(base), "en", None), (7, None, None, None), (8, "", "de", "a"),
            (11, " \n\t", "de", "a"), (12, "One", "en", "b"), (13, "one", "en", "b"), (13, "one", "en", "b"), (None, "null id", "en", "a"),
            (20, " ".join(words(3000, 2)), "en", "b"), (21, "x" * 20_000, None, "c")]
    return rows, table(spark, rows)


def norm(t):
    return re.sub(r"[\x20\x09-\x0D]+", " ", t or "")


def test_exact_duplicates(odd):
    rows, docs = odd
    for digest in (F.md5, lambda c: F.substring(F.md5(c), 1, 1)):  # the second makes texts collide
        got = exact_dedup.exact_duplicates(docs, digest=digest).collect()
        assert len(got) == len(rows)
        for r in got:
            mine = {hashlib.sha256(norm(t).encode()).hexdigest() for i, t, *_ in rows if i == r.doc_id}
            group = [i for i, t, *_ in rows if hashlib.sha256(norm(t).encode()).hexdigest() == r.text_sha256]
            assert r.text_sha256 in mine and r.group_size == len(group)
            assert r.keep_id == min((i for i in group if i is not None), default=None) and r.kept == (r.doc_id == r.keep_id)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def shingles(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize("cell", [3, 400])  # with 3, groups are split and their cells compared with each other
def test_near_duplicates_equal_brute_force(spark, odd, monkeypatch, cell):
    monkeypatch.setattr(near_dedup, "CELL", cell)
    rng, rows = random.Random(3), list(odd[0])
    for k in range(60):  # chains of edited copies, around the threshold
        text = rows[rng.randrange(len(rows))][1] or "empty no more"
        w = text.split() or ["a"]
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = f"new{k}"
        rows.append((100 + k, " ".join(w), "en", "a"))
    rows = [r for r in rows if r[0] is not None]
    for width, percent in ((4, 85), (5, 80), (1, 50)):
        sets = {i: shingles(t, width) for i, t, *_ in rows}
        component = {i: i for i in sets}
        links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        for _ in sets:
            for a, b in links:
                component[a] = component[b] = min(component[a], component[b])
        got = near_dedup.near_duplicates(table(spark, rows), width=width, percent=percent).collect()
        assert sorted(tuple(r) for r in got) == sorted((i, len(sets[i]), component[i]) for i, *_ in rows)


def test_near_duplicates_of_nothing(odd):
    assert near_dedup.near_duplicates(odd[1].limit(0)).count() == 0
    assert {r.component_id for r in near_dedup.near_duplicates(odd[1].where("doc_id is null")).collect()} == {None}


def test_shared_signatures_are_made_and_moved_once(spark, capsys):
    rows = [(k, " ".join(words(30, k % 40) + words(1, k))) for k in range(100)]
    texts = spark.createDataFrame(rows, "node long, text string")
    none = np.zeros(0, np.uint64)
    shared = near_dedup.shared_signatures(texts, 4, 80, none)
    shared.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan and "Join" not in plan
    holders = {}
    for batch in near_dedup._signed(4, 80, none)([pa.RecordBatch.from_pydict({"node": [k for k, _ in rows], "text": [t for _, t in rows]})]):
        for node, found in zip(batch.column("node").to_pylist(), batch.column("signatures").to_pylist()):
            for signature in found:
                holders.setdefault(signature, []).append(node)
    expected = [(s, min(nodes), node) for s, nodes in holders.items() if len(nodes) > 1 for node in nodes]
    assert expected and sorted(map(tuple, shared.collect())) == sorted(expected)


def test_signatures_shared_across_batches():
    rows = [(1, 4), (2, 3), (2, 5), (2, 8), (3, 1), (4, 2), (4, 2), (5, 9)]
    for size in range(1, 9):
        batches = [pa.RecordBatch.from_pylist([{"signature": s, "node": n} for s, n in rows[k:k + size]]) for k in range(0, len(rows), size)]
        got = [tuple(r.values()) for b in near_dedup._shared(batches) for r in b.to_pylist()]
        assert sorted(got) == [(2, 3, 3), (2, 3, 5), (2, 3, 8), (4, 2, 2), (4, 2, 2)]


def test_mixture(spark, odd):
    rows, docs = odd
    weights = spark.createDataFrame([("a", 1), ("b", 3), (None, 2), ("c", 5)], "source string, weight int")
    got = mixing.mixture_report(docs, weights, block_words=16).collect()
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got)
    targets = {r.source: r.target for r in got}
    assert abs(sum(targets.values()) - total) < 1e-6
    assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-9 for r in got)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 0.5 + 1e-9
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixture_report(docs, weights, block_words=16).collect()))
    mixed = mixing.mix_documents(docs, weights, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in got)
    assert mixing.mixture_report(docs.limit(0), weights).count() == 0


def test_permutation_hits_each_block_once(spark):
    for n in (1, 2, 37, 256):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(1), F.lit(2)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(n))


def test_tokens_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = [(30, "a  b   c \n d\t\te\r\n\n f's   ", None, None), (31, "thin space\x1c \x85 end", None, None)]
    extra.append((32, "it's, 'twas x_1,2.5 l'e\u0301te\u0301,'t--'ll \u2167.\u0663's a,'s b", None, None))
    extra.append((33, "one<|endoftext|> two <|endoftext|>", None, None))
    docs = table(spark, odd[0] + extra)
    token_store.write_tokens(docs, str(tmp_path / "t"), path, chunk_ids=1000)
    got = sorted(token_store.read_documents(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in odd[0] + extra}
    assert [r.doc_id for r in got] == sorted((i for i, *_ in odd[0] + extra), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes()))
        start += r.n_tokens
    index = token_store.token_index(spark, str(tmp_path / "t"))
    assert index.agg(F.sum("n_ids")).first()[0] == start and "planes" not in index.columns


def test_encoder_gives_the_ids_of_whole_texts():
    """Texts are made up, of parts on whose borders words and white space meet in every way."""
    encoder = token_store.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = ["a", "be", " ", " ", "  ", "\n", "\t", "é", "'s", ",", "_", "7", "\x1c", "\u3000", "<|endoftext|>", " word", "\r\n", "日本", "x" * 70]
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20)]
        assert encoder.encode(texts) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(["", ""]) == [b"", b""] and encoder.encode([]) == []


def test_new_words_are_encoded_together():
    encoder = token_store.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, made = encoder.tokenizer, []

    class Counted:
        def encode(self, *args, **options):
            made.append(1)
            return tokenizer.encode(*args, **options)

        def encode_batch_fast(self, texts, **options):
            made.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    text = " ".join(f"w{k}x" for k in range(5000))
    assert encoder.encode([text]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert len(made) < 10


def test_languages_on_held_out_texts(spark):
    rng = random.Random(4)
    kinds = {"aa": "the of and with into from", "bb": "der die und nicht für über", "cc": "les des une être où ça"}
    rows = [(k, " ".join(rng.choices(kinds[lang].split(), k=rng.randrange(5, 60))), lang, None) for k in range(300) for lang in [rng.choice(sorted(kinds))]]
    model = language.fit_language_model(table(spark, rows[:200]))
    got = {r.doc_id: r for r in language.identify_language(table(spark, rows[200:] + [(900, None, None, None), (901, "12 !", None, None)]), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in rows[200:]) >= 97
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    empty = language.fit_language_model(table(spark, rows[:5]).limit(0))
    assert language.identify_language(table(spark, rows[:1]), empty).first().lang_pred == "und"


def test_quality_on_held_out_texts(spark):
    rows = [(k, " ".join(words(40, k)) if k % 4 else " ".join(w + "$$$" for w in words(40, k)), None, None) for k in range(240)]
    labelled = table(spark, rows).withColumn("quality", (F.col("doc_id") % 4 > 0).cast("int"))
    labels = labelled.where("doc_id < 160").select("doc_id", "quality")
    model = quality.fit_quality_model(labelled, labels)
    odd_rows = table(spark, [(900, None, None, None), (901, "", None, None)])
    got = {r.doc_id: r for r in quality.score_quality(labelled.where("doc_id >= 160").select("doc_id", "text").union(odd_rows.select("doc_id", "text")), model).collect()}
    assert all(got[k].accepted == (k % 4 > 0) for k in range(160, 240)) and got[900].score == got[901].score
    assert quality.keep_accepted(labelled, model).columns == labelled.columns
    assert quality.fit_quality_model(labelled.limit(0), labels).cut == quality.fit_quality_model(labelled, labels.limit(0)).cut == -1.0
    # Repeated documents, null ids and labels without a document change nothing.
    odd_labels = labels.union(labelled.selectExpr("doc_id + 5000", "0")).union(labelled.selectExpr("null", "1"))
    again = quality.fit_quality_model(labelled.select("doc_id", "text").union(labelled.select("doc_id", "text")).union(odd_rows.select("doc_id", "text")), odd_labels)
    assert again.cut == model.cut and (again.weights == model.weights).all()


def test_quality_learns_from_every_labelled_text(spark):
    # Invented texts, most of them good; marks are a matter of degree, so scores of both labels overlap.
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choices(["fine", "words", "spam$"], [4, 4, 1 + k % 7], k=12)), None, None) for k in range(3000)]
    docs = table(spark, rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 7 < 5).cast("int").alias("quality"))
    model = quality.fit_quality_model(docs, labels)
    scored = quality.score_quality(docs, model).join(labels, "doc_id")
    raw = sorted(quality._raw_scores(pa.array([t for _, t, *_ in rows]), model))
    n_bad = labels.where("quality = 0").count()
    assert model.cut == pytest.approx((raw[n_bad - 1] + raw[n_bad]) / 2, abs=1e-12)
    means = {r.quality: r.score for r in scored.groupBy("quality").agg(F.avg("score").alias("score")).collect()}
    assert means[1] > means[0] + 0.1


def test_quality_with_few_bad_texts_ranks_them_in_several_groups(spark):
    rows = [(k, " ".join(w + "$$$" * (k % 100 == 7) for w in words(20, k)), None, None) for k in range(400)]
    docs = table(spark, rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 100 != 7).cast("int").alias("quality"))
    model = quality.fit_quality_model(docs, labels, group_size=40)
    assert {r.doc_id for r in quality.score_quality(docs, model).where("not accepted").collect()} == {7, 107, 207, 307}


def test_leaks(spark):
    items = [(k, " ".join(words(30, 1000 + k))) for k in range(40)] + [(98, None), (99, "")]
    split = leaks.question_and_answer(spark.createDataFrame(items, "item_id long, text string"))
    filler = words(900, 5)
    rows = [(k, " ".join(filler[:k * 20] + t.split() + filler[k * 20:]), None, None) for k, t in items[:40]]
    rows += [(500, " ".join(filler), None, None), (501, None, None, None), (502, " ".join(items[3][1].split()[:15]), None, None)]
    for at_once in (1000, 15):
        got = leaks.find_leaks(table(spark, rows), split, at_once=at_once).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(k, k) for k in range(40)]
    assert leaks.find_leaks(table(spark, rows), split.limit(0)).count() == 0


def test_leaks_do_not_depend_on_the_size_of_an_index(spark):
    rng, vocabulary = random.Random(4), words(300, 2)
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(15, 45)))) for k in range(120)]
    # Each document holds a part of an item, so many scores are near the threshold.
    rows = [(k, " ".join(rng.choices(vocabulary, k=80) + t.split()[:rng.randrange(8, 45)]), None, None) for k, t in items]
    split = leaks.question_and_answer(spark.createDataFrame(items, "item_id long, text string"))
    one, four, twelve = ({(r.doc_id, r.item_id): r.score for r in leaks.find_leaks(table(spark, rows), split, at_once=n).collect()} for n in (120, 30, 10))
    assert 20 < len(one) < 120 and four == pytest.approx(one) and twelve == pytest.approx(one)


def test_long_texts_are_searched_in_slices(monkeypatch):
    items = [(k, " ".join(words(20, k)), "") for k in range(12)]
    held = Counter(w for _, t, _ in items for w in set(t.split()))
    index = leaks.build_index(items, leaks.ItemStatistics(12, 20.0, 20, dict(held)))
    for length in (0, 31, 32, 33, 64, 65, 640, 1000):
        text = (" ".join(t + " between" * 37 for _, t, _ in items) + " ").split() * 2
        whole = list(leaks.search(index, text[:length]))
        with monkeypatch.context() as patch:
            patch.setattr(leaks, "PASSAGES_AT_ONCE", 3)
            assert [(a, i, pytest.approx(s)) for a, i, s in whole] == list(leaks.search(index, text[:length]))
        assert bool(whole) == (length > 20)


def test_leaks_of_a_repeated_item(spark):
    text = " ".join(words(30, 7))
    split = leaks.question_and_answer(spark.createDataFrame([(1, text), (2, text)], "item_id long, text string"))
    rows = [(1, " ".join(["nothing"] * 300), None, None), (2, " ".join(["nothing"] * 300 + [text]), None, None)]
    assert sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(table(spark, rows), split).collect()) == [(2, 1), (2, 2)]


def test_repeated_lines(spark):
    shared = [" ".join(words(9, 50 + k)) for k in range(4)]
    rows = [(1, "\n".join(["first of all", *shared]), None, None), (2, "\n".join([shared[0], shared[1], "only here", shared[3]]), None, None),
            (3, "short\nonly here", None, None), (4, None, None, None), (5, shared[2], None, None), (5, shared[2], None, None)]
    got = sorted(line_dedup.remove_repeated_lines(table(spark, rows)).collect(), key=lambda r: r.doc_id)
    assert [(r.text, r.removed_lines) for r in got] == [(rows[0][1], 0), ("only here", 3), (rows[2][1], 0), (None, 0), ("", 1), ("", 1)]


def test_repeated_lines_in_any_number_and_order(spark):
    one, two = (" ".join(words(9, 60 + k)) for k in range(2))
    texts = {1: [one, two], 2: [one, "own", one, two, one], 3: [two, "mine", one]}
    got = line_dedup.remove_repeated_lines(table(spark, [(k, "\n".join(t), None, None) for k, t in texts.items()])).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {1: (f"{one}\n{two}", 0), 2: ("own", 4), 3: ("mine", 2)}


def test_repeated_verse_and_lines_without_spaces(spark):
    verse, line, short = "one two\nthree\n\nfour five\nsix", "春天的花开在山谷里面很美", "春天的花"
    texts = {1: f"{verse}\nend", 2: f"own\n{verse}", 3: f"{line}\n1\n{short}", 4: f"own\n{line}\n2\n{short}"}
    got = line_dedup.remove_repeated_lines(table(spark, [(k, t, None, None) for k, t in texts.items()])).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {1: (texts[1], 0), 2: ("own\n", 4), 3: (texts[3], 0), 4: (f"own\n2\n{short}", 1)}


def test_every_common_block_of_lines_goes(spark):
    rng = random.Random(6)
    texts = [[" ".join([rng.choice("abc")] * rng.choice((1, 1, 2, 4, 7))) for _ in range(rng.randrange(12))] for _ in range(40)]
    expected = {}
    for n, text in enumerate(texts):
        gone = set()
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                if len(" ".join(text[a:b]).split()) >= 6 and any(t[k:k + b - a] == text[a:b] for t in texts[:n] for k in range(len(t))):
                    gone.update(range(a, b))
        expected[n] = ("\n".join(line for k, line in enumerate(text) if k not in gone), len(gone))
    got = line_dedup.remove_repeated_lines(table(spark, [(n, "\n".join(t), None, None) for n, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == expected and any(n for _, n in expected.values())


def test_fluency_equals_the_formula(spark):
    texts = {1: "a b c a b", 2: "a b d", 3: None, 4: "c"}
    got = {r.doc_id: r for r in fluency.fluency(table(spark, [(i, t, None, None) for i, t in texts.items()])).collect()}
    # 9 words; the other text has "a b" once, and "a" occurs 3 times.
    backoff = {w: np.log(0.4 * n / 9) for w, n in {"a": 3, "b": 3, "c": 2, "d": 1}.items()}
    assert got[2].score == pytest.approx((backoff["a"] + np.log(2 / 3) + backoff["d"]) / 3)
    assert got[1].score == pytest.approx((2 * backoff["a"] + 2 * np.log(1 / 3) + backoff["c"]) / 5)
    assert got[3].score is None and got[4].score == pytest.approx(backoff["c"])


def test_fluency_counts_each_word_by_itself(spark):
    # Two words whose hashes begin with the same 21 bits.
    seen, names = {}, [f"w{k}" for k in range(20_000)]
    for name, place in zip(names, (word_hashes(names)[1] >> np.uint64(43)).tolist()):
        if place in seen:
            break
        seen[place] = name
    rng = random.Random(8)
    texts = [[rng.choice(["a", "b", "c", "d", "e", seen[place]]) for _ in range(rng.randrange(1, 9))] for _ in range(30)] + [[name, "a", name, "b"]]
    single, total = Counter(w for t in texts for w in t), sum(map(len, texts))
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    for common_one_in in (2**21, 6, 1):
        got = {r.doc_id: r.score for r in fluency.fluency(table(spark, [(k, " ".join(t), None, None) for k, t in enumerate(texts)]), common_one_in=common_one_in).collect()}
        for k, t in enumerate(texts):
            own = Counter(zip(t, t[1:]))
            logs = [np.log((pairs[v, w] - own[v, w]) / single[v] if pairs[v, w] > own[v, w] else 0.4 * single[w] / total) for v, w in zip([None, *t], t)]
            assert got[k] == pytest.approx(np.mean(logs))


def test_surrogates(spark):
    # Invented people, addresses and numbers.
    rows = [(1, "Dear Mr. John Smith, a.b@mail1.example.com, +1 (017) 555-7713", None, None), (2, "A.B@MAIL1.EXAMPLE.COM and 1 017 555 7713, Mrs Jane Roe", None, None),
            (3, None, None, None), (4, "nothing here", None, None)] + [(10 + k, f"card {4463724287860000 + k}", None, None) for k in range(50)]
    got = {r.doc_id: r for r in privacy.replace_personal_data(table(spark, rows), "key").collect()}
    one, two = got[1].text, got[2].text
    assert re.fullmatch(r"Dear Mr\. [A-Z]\w+ [A-Z]\w+, [a-z]\.[a-z]@example\.\w+, \+1 \(\d{3}\) \d{3}-\d{4}", one) and "John" not in one
    assert two.split()[0].lower() == one.split(", ")[1] and re.sub(r"\D", "", two) == re.sub(r"\D", "", one)
    assert two.split("Mrs ")[1].split()[0] in privacy.GIVEN["latin", "f"]
    assert got[3].text is None and got[4].text == "nothing here"
    cards = {got[10 + k].text for k in range(50)}
    assert len(cards) == 50 and not cards & {t for _, t, *_ in rows}


def test_more_short_addresses_than_letters(spark):
    # Invented addresses.
    rows = [(k, f"a@host{k}.example", None, None) for k in range(200)]
    got = {r.text for r in privacy.replace_personal_data(table(spark, rows), "key").collect()}
    assert len(got) == 200 and all(re.fullmatch(r"[a-z]@([0-9a-f]+\.)?example\.(com|net|org)", t) for t in got)


def test_all_mentions_of_a_person_and_more_phone_forms(spark):
    # Invented people and numbers.
    rows = [(1, "Mr. John Smith came. John Smith left, and Mr. Smith's dog; SMITH, Smithson", None, None), (2, "Mrs. Smith", None, None),
            (3, "+14155550123 or 01 23 45 67 89 or +33 1 23 45 67 89", None, None)]
    rows += [(10 + k, f"Mr. {name} Smith", None, None) for k, name in enumerate("Al Bo Cy Di Ed Fy Gus Hal Ian Jim Ken Lou".split())]
    got = {r.doc_id: r for r in privacy.replace_personal_data(table(spark, rows), "key").collect()}
    given, surname = re.match(r"Mr\. (\S+) (\w+) came", got[1].text).groups()
    assert got[1].text == f"Mr. {given} {surname} came. {given} {surname} left, and Mr. {surname}'s dog; {surname.upper()}, Smithson" and got[1].replaced == 4
    assert got[2].text == f"Mrs. {surname}" and surname != "Smith" and given != "John"
    assert re.fullmatch(r"\+\d{11} or \d\d( \d\d){4} or \+\d\d \d( \d\d){4}", got[3].text) and got[3].replaced == 3
    assert not set(got[3].text.split(" or ")) & set(rows[2][1].split(" or "))
    assert len({got[10 + k].text for k in range(12)}) == 12
