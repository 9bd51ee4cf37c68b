"""Page text, licences, token files, chat format and toxicity on built rows and stored tables."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gymlytics.llm import jobs
from gymlytics.llm.chat import canonical_turns, format_turns, plain, read_back
from gymlytics.llm.licences import file_licences
from gymlytics.llm.page_text import main_text, shared_lines, text_blocks
from gymlytics.llm.token_files import WaveletMatrix, read_file, write_token_files
from gymlytics.llm.toxicity import fit, score_toxicity, word_buckets


def test_articles_of_stored_pages(spark, documents_folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{documents_folder}/pages.parquet").collect()}
    for r in jobs.page_text(spark, documents_folder).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<br>|</?b>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(filter(None, blocks))
        assert r.n_chars == len(r.text)


@pytest.mark.parametrize("page, text", [
    ('<article><header class="entry-header"><h1>Title</h1></header><p>Body</p>', "Title\n\nBody"),
    ('<article><div class="share-price">Up 3 %</div><div class="share-buttons">Post</div><div class="share">Mail</div>x', "Up 3 %\n\nx"),
    ('<p class="notice">Ad<p>Story one<p>Story two', "Story one\n\nStory two"),
    ('<ul><li class="ad">Buy<li>One<ul><li>Two</ul><li>Three</ul><table><tr><td class="promo">Buy<td>Four<tr><td>Five</table>', "One\n\nTwo\n\nThree\n\nFour\n\nFive"),
    ('<dl><dt class="nav">Go<dd>Six</dl><div class="site-header">Shop</div><div class="notice"><p>a<p>b</div>c', "Six\n\nc"),
    ('<article><p class="notice">Ad<ul><li>Seven</ul><aside><p>x</aside><p>Eight', "Seven\n\nEight"),
])
def test_blocks_of_titles_and_of_elements_without_end_tag(page, text):
    assert "\n\n".join(line for _, line in text_blocks(page)) == text


def test_shared_lines_of_short_and_long_pages():
    random = np.random.default_rng(4)
    for _ in range(200):
        a, b = (list(map(str, random.integers(0, 6, random.integers(0, 12)))) for _ in "ab")
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        places = sorted(shared_lines(a, b))
        rest = iter(b)
        assert len(places) == longest[-1][-1] and all(a[i] in rest for i in places)
    long = [f"line {i}" for i in range(100_000)]
    assert len(shared_lines(long, ["x", *long[::2]])) == 50_000


def test_template_lines_of_a_host_are_deleted(spark):
    def page(n):
        return (f"<body><div>Our  shop</div><div class='cookie-notice'>Cookies {n}</div><div>Story {n} &amp; more<br>end</div>"
                f"<p>Open daily</p><form>Mail</form><div id=comments><p>Nice {n}</p></div><script>x='</p>'</script>")

    rows = [(i, f"http://a.example/news/{i}?x={i}", page(i), "x") for i in range(3)]
    rows += [(5, "http://b.example/", "<p>Alone", "x"), (6, None, None, "x"), (7, "http://a.example/news/1#top", page(1), "x"),
             (8, "http://c.example/1", "", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    got = {r.page_id: r.text for r in main_text(df).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == {0: "Story 0 & more end", 1: "Story 1 & more end", 2: "Story 2 & more end", 7: "Story 1 & more end",
                   5: "Alone", 6: "", 8: ""}
    assert main_text(df.limit(0)).count() == 0


def test_licences_by_notice_and_by_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, "a/LICENSE", mit), (2, "a/b/c/x.py", "code"), (3, "a/b/LICENSE", gpl), (4, "a/y.py", f"code\n{gpl}"), (5, "a/z.py", None),
            (6, "q/z.py", ""), (7, None, mit), (8, None, "x"), (5, "a/z.py", None), (9, "b/x.py", "You need a driving licence")]
    df = spark.createDataFrame(rows, "file_id long, path string, text string")
    got = sorted((r.file_id, r.licence, r.inherited_from) for r in file_licences(df).collect())
    assert got == [(1, "MIT", None), (2, "GPL-3.0", "a/b"), (3, "GPL-3.0", None), (4, "GPL-3.0", None), (5, "MIT", "a"), (5, "MIT", "a"),
                   (6, None, None), (7, "MIT", None), (8, None, None), (9, None, None)]
    assert file_licences(df.limit(0)).count() == 0


def test_articles_at_several_addresses_of_a_host_stay(spark):
    def page(n, menu="<div>Our shop</div>"):
        return f"{menu}<p>Story {n} begins with a long line</p><p>It ends {n}</p><div>Open daily</div>"

    rows = [(1, "http://a.example/1", page(1)), (2, "http://a.example/1-copy", page(1)), (3, "http://a.example/1-print", page(1, "")),
            (4, "http://a.example/2", page(2)), (5, "http://a.example/3", page(3)), (6, "http://b.example/1", page(6)),
            (7, "http://b.example/1-copy", page(6)), (8, "http://c.example/1", page(8)), (9, "http://c.example/1-print", page(8, ""))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    got = {r.page_id: r.text.split("\n\n") for r in main_text(df).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", old)
    story = lambda n: [f"Story {n} begins with a long line", f"It ends {n}"]
    assert {i: got[i] for i in range(1, 6)} == {1: story(1), 2: story(1), 3: story(1), 4: story(2), 5: story(3)}
    assert all(set(story(n)) <= set(got[i]) for i, n in ((6, 6), (7, 6), (8, 8), (9, 8)))


def test_template_sections_within_declared_articles_are_deleted(spark):
    def page(n):
        return (f"<article><h1>Story {n}</h1><p>As they say</p><div class='entry'><p>It begins with {n}</p><p>All rights reserved</p></div>"
                "<div class='box'><p>Train with us</p><p>First month free</p></div></article>")

    df = spark.createDataFrame([(n, f"http://a.example/{n}", page(n)) for n in range(4)], "page_id long, url string, html string").coalesce(1)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    got = {r.page_id: r.text.split("\n\n") for r in main_text(df).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == {n: [f"Story {n}", "As they say", f"It begins with {n}", "All rights reserved"] for n in range(4)}


@pytest.mark.parametrize("others", [0, 300, 20_000])
def test_licence_wordings_in_tables_of_any_size(spark, others):
    wordings = {
        "This file is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License, see LICENSE.txt.": "MIT",
        "GNU General Public License, version 2": "GPL-2.0",
        "under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License": "GPL-3.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "Licensed under the GPL": "GPL",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "MIT",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following": "BSD-2-Clause",
        "All pictures are in the public domain": None,
        "You need a driving license": None,
    }
    rows = spark.createDataFrame([(i, f"{i}/x", text) for i, text in enumerate(wordings)], "file_id long, path string, text string")
    more = spark.range(100, 100 + others).selectExpr("id", "concat(id, '/x')", "'Released under the MIT License.'")
    got = {r.file_id: r.licence for r in file_licences(rows.union(more)).where("file_id < 100").collect()}
    assert got == dict(enumerate(wordings.values()))


def test_wavelet_matrix_access_count_and_find():
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    for place in (0, 1, 511, 512, 4999):
        assert matrix[place] == ids[place]
        assert matrix.count(int(ids[7]), place) == (ids[:place] == ids[7]).sum()
    places = np.flatnonzero(ids == ids[7])
    assert [matrix.find(int(ids[7]), n) for n in range(len(places))] == places.tolist()
    assert matrix.count(10**6) == 0 and len(WaveletMatrix.of(ids[:0]).ids()) == 0
    with pytest.raises(IndexError):
        matrix.find(int(ids[7]), len(places))


def test_token_files_equal_whole_text_encoding(spark, documents_folder):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{documents_folder}/documents.parquet").collect()}
    start = 0
    for r in sorted(jobs.token_files(spark, documents_folder).collect()):
        ids = encode(texts[r.doc_id])
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    odd = [" a  b", "a \n b ", "\n\n  x", "it's  we'll", None, "", "<|endoftext|> é    ü", "tab\t end", " ", "   "]
    df = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").coalesce(1)
    found = {}
    for f in write_token_files(df, file).collect():
        docs, matrix = read_file(f.path)
        ends = np.cumsum(docs["n_tokens"].to_numpy())
        for doc, a, b in zip(docs["doc_id"].to_pylist(), np.append(0, ends), ends):
            found[doc] = matrix.ids()[a:b].tolist()
    assert found == {i: encode(t) for i, t in enumerate(odd)}


def test_chat_layouts_and_control_strings(spark):
    """Chat turns made up for the test."""
    nasty = "\\### a: </turn>\n### assistant: <b> \\"
    rows = [(1, 0, '{"role": "user", "text": %s}' % (q := __import__("json").dumps(nasty))), (1, 1, '{"from": "gpt", "value": %s}' % q),
            (2, 0, '{"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": null}, {"role": "assistant", "content": "é"}]}'),
            (3, 0, '{"instruction": "i", "input": "u", "output": "o"}'), (4, 0, "no json"), (5, 0, None), (None, None, '{"prompt": "p", "completion": "c"}')]
    turns = canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, record string"))
    expected = {1: [("user", nasty), ("assistant", nasty)], 2: [("system", "s"), ("user", ""), ("assistant", "é")],
                3: [("system", "i"), ("user", "u"), ("assistant", "o")], 4: [("unmapped", "no json")], None: [("user", "p"), ("assistant", "c")]}
    formatted = format_turns(turns)
    for r in formatted.collect():
        assert plain(r.formatted[r.loss_start:r.loss_end]) == (r.text if r.role == "assistant" else "")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:5] for r in read_back(formatted).collect()}
    learned = {c: "".join(t for r, t in of if r == "assistant") for c, of in expected.items()}
    assert got == {c: (len(of), sha("".join(f"{r}\n{t}\n" for r, t in of)), len(learned[c]), sha(learned[c])) for c, of in expected.items()}
    assert read_back(formatted.limit(0)).count() == 0


def test_stored_conversations_read_back_as_they_were(spark, documents_folder):
    table = spark.read.parquet(f"{documents_folder}/conversations.parquet")
    turns = {}
    for r in table.collect():
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for conv, of in turns.items():
        learned = "".join(text for _, role, text in sorted(of) if role == "assistant")
        expected[conv] = (len(of), sha("".join(f"{role}\n{text}\n" for _, role, text in sorted(of))), len(learned), sha(learned))
    record = F.to_json(F.struct("role", F.coalesce("text", F.lit("")).alias("text")))
    found = read_back(format_turns(canonical_turns(table.withColumn("record", record))))
    assert {r.conv_id: tuple(r)[1:5] for r in found.collect()} == expected


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").select("toxic", "score", "predicted").collect()
    toxic, clean = ([r for r in rows if r.toxic == k] for k in (1, 0))
    ranked = np.mean([[(a.score > b.score) + 0.5 * (a.score == b.score) for b in clean] for a in toxic])
    assert ranked > 0.95
    assert np.mean([r.predicted for r in toxic]) > 0.7 and np.mean([r.predicted for r in clean]) < 0.02


def test_neutral_mentions_of_groups_do_not_raise_scores(spark):
    """Labelled sentences made up for the test: insults often come with one group's name."""
    rows = [(f"you are an idiot like all immigrants number{i}", 1) for i in range(60)]
    rows += [(f"the idiot shouted number{i}", 1) for i in range(40)] + [(f"a quiet day in town number{i}", 0) for i in range(100)]
    df = spark.createDataFrame(rows, "text string, label int")
    tests = spark.createDataFrame([("the immigrants had a quiet day",), ("the locals had a quiet day",), ("idiot",), (None,), ("",)], "text string")
    score = lambda penalty: [r.score for r in score_toxicity(tests, fit(df, penalty)).collect()]
    free, held = score(0.0), score(5.0)
    assert abs(held[0] - held[1]) < 0.2 * abs(free[0] - free[1]) and held[2] > 0.7 and held[3] == held[4]
    assert [r.score for r in score_toxicity(tests, fit(df.limit(0))).collect()] == [0.5] * 5


def test_a_very_long_text_has_the_words_of_its_parts():
    parts = [" ".join(f"{k}word{i % 70000} x," for i in range(1_000_000)) for k in "ab"]
    whole, starts = word_buckets(pa.array([" ".join(parts), None, "x"]))
    assert set(whole[:starts[1]]) == {b for part in parts for b in word_buckets(pa.array([part]))[0].tolist()}
    assert starts[1] == starts[2] and whole[starts[2]:].tolist() == word_buckets(pa.array(["x"]))[0].tolist()


def test_every_telling_word_gets_a_weight(spark):
    """Labelled texts made up for the test: 900 words occur in toxic texts only."""
    rows = [(" ".join(f"{n:03}bad" for n in range(k * 90, k * 90 + 90)), 1) for k in range(10) for _ in range(40)]
    rows += [(f"{i} quiet day", 0) for i in range(400)]
    weights = fit(spark.createDataFrame(rows, "text string, label int"), steps=50)
    tests = spark.createDataFrame([(f"{n:03}bad",) for n in range(900)] + [("unknown",)], "text string")
    *scores, unknown = [r.score for r in score_toxicity(tests.coalesce(1), weights).collect()]
    assert min(scores) > unknown
