"""Quality rules and benchmark search against plain Python versions of their definitions."""

import hashlib
import pickle
import random
import re
from collections import Counter

from gymlytics.llm import decontamination, jobs
from gymlytics.llm.decontamination import Patterns, find_contamination
from gymlytics.llm.quality import judge_quality


def quality_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            n < 50 or 100 * len(inside) > 50 * n)


def test_quality_figures_of_stored_documents(spark, documents_folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{documents_folder}/documents.parquet").collect()}
    for r in jobs.text_quality(spark, documents_folder).collect():
        assert tuple(r)[1:7] == quality_figures(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_quality_of_good_and_bad_texts(spark):
    good = " ".join(f"the plan{i} of day{i} was{i} good{i} and read{i} by all{i}" for i in range(30))
    noisy = " ".join(f"word{i}### $$$" for i in range(100))
    rows = [(1, good), (2, noisy), (3, None), (4, ""), (5, "a b c " * 40), (6, "\n".join(["x y", "x y", " ", " "])), (1, good)]
    df = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, n_words int")
    out = judge_quality(df)
    got = sorted((r.doc_id, r.n_words, r.n_dup_lines, r.kept) for r in out.collect())
    assert got == [(1, 300, 0, True), (1, 300, 0, True), (2, 200, 0, False), (3, 0, 0, False), (4, 0, 0, False),
                   (5, 120, 0, False), (6, 4, 1, False)]
    assert judge_quality(df.limit(0)).count() == 0


def test_quality_of_texts_in_further_languages(spark):
    texts = {
        "Russian": ("Вчера {} мы долго гуляли по берегу реки и говорили о новой книге", True),
        "Greek": ("Χθες {} περπατήσαμε πολλή ώρα δίπλα στο ποτάμι και μιλήσαμε για το βιβλίο", True),
        "Arabic": ("مشينا أمس {} طويلا على ضفة النهر وتحدثنا عن الكتاب الجديد", True),
        "Hindi": ("कल {} हम नदी के किनारे देर तक चले और नई किताब पर बात की", True),
        "Turkish": ("Dün {} nehir kıyısında uzun süre yürüdük ve yeni bir kitap hakkında konuştuk", True),
        "Polish": ("Wczoraj {} długo spacerowaliśmy nad rzeką i rozmawialiśmy o nowej książce", True),
        "no sentences": ("cheap{} shoes outlet sneakers discount", False),
    }
    rows = [(name, " ".join(w if n % 3 else f"{w}{i}" for i in range(30) for n, w in enumerate(text.format(i).split())))
            for name, (text, _) in texts.items()]
    got = {r.name: r.kept for r in judge_quality(spark.createDataFrame(rows, "name string, text string")).collect()}
    assert got == {name: kept for name, (_, kept) in texts.items()}


def contamination(text, items):
    def cut(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))

    words, hit, found = cut(text), set(), set()
    for item, item_text in items:
        of = cut(item_text)
        size = min(13, len(of))
        windows = {tuple(of[i:i + size]) for i in range(len(of) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} - {"None"}
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            len(hit) > 0 and 20 * len(hit) >= len(words))


def test_contamination_of_stored_documents(spark, documents_folder):
    docs = spark.read.parquet(f"{documents_folder}/documents.parquet").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{documents_folder}/benchmark.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, documents_folder).collect()}
    assert got == {r.doc_id: contamination(r.text, items) for r in docs}
    assert any(r[-1] for r in got.values()) and not all(r[-1] for r in got.values())


def test_contamination_by_short_overlapping_and_odd_items(spark):
    alphabet = " ".join("abcdefghijklmnopqrstuvwxyz")
    items = [(10, alphabet), (9, "X y"), (8, None), (7, " ,. "), (None, "q"), (6, "é ü"), (6, "é ü"), (5, "a a a")]
    texts = [alphabet, "x Y x y", None, "", "É ü", "é ü", "a a a a b", "nothing", "c " + alphabet[:25] + " z", alphabet * 3]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in find_contamination(docs, benchmark).collect():
        expected = contamination(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, len(r["items"]), r.contaminated) == (*expected[:3], expected[4]), r.text
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_benchmarks_of_several_blocks(spark, monkeypatch):
    """Few different words, so that windows recur within items, across items and across blocks."""
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 1500)
    rng = random.Random(3)
    phrases = [" ".join(rng.choices(["a", "b", "É", "of the"], k=9)) for _ in range(30)]
    text = lambda n: ", ".join(rng.choices(phrases, k=n))
    items = [(i, text(rng.randrange(1, 6))) for i in range(40)] + [(90, "a b"), (91, None)]
    texts = [text(rng.randrange(12)) for _ in range(60)] + [None, "a"]
    got = find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = contamination(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, hashlib.sha256(",".join(r["items"]).encode()).hexdigest(), r.contaminated) == (
            *expected[:2], *expected[3:]), r.text


def test_search_tables_stay_near_the_size_of_their_texts():
    rng = random.Random(4)
    items = [(str(i), " ".join(f"w{rng.randrange(10**5)}" for _ in range(400))) for i in range(300)]
    assert len(pickle.dumps(Patterns(items))) < 8 * sum(len(text) for _, text in items)
