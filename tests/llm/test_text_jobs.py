"""Languages, personal data, main text, benchmark passages, licences and chats on small rows."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from starloom.llm.chat import (conversation_digests, escape, format_conversations, read_turns,
                               thread_nodes, unescape)
from starloom.llm.decontaminate import benchmark_hits, remove_benchmark_passages, words_of
from starloom.llm.languages import fit_profiles, identify_languages, keep_identified, mixture
from starloom.llm.licences import scan_licences, usual_notices
from starloom.llm.main_text import extract_main_text, main_text
from starloom.llm.personal_data import find_personal_data, revealing_terms, sanitise

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs_of(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


# --- languages

WORDS = {"xx": "bala bolo bulu babo lobu".split(), "yy": "kirre terrik krit ettir rikke".split()}


def invented(lang, n, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(i, invented(lang, 50, i), lang, None, None) for i, lang in enumerate(["xx", "yy"] * 5)]
    return fit_profiles(spark.createDataFrame([*rows, (99, None, "zz", None, None),
                                               (98, "bala", None, None, None)], DOCS))


def test_languages_of_new_texts(spark, profiles):
    assert profiles.names == ["xx", "yy"]
    texts = [invented("xx", 30, 100), invented("yy", 30, 101), None, "123 !!", ""]
    rows = {r.doc_id: r for r in identify_languages(docs_of(spark, texts), profiles).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["xx", "yy", "und", "und", "und"]
    assert rows[0].score > 0.99 and rows[2].score == 0


def test_a_text_in_two_languages_has_both_shares(profiles):
    found = mixture(invented("xx", 300, 1) + " " + invented("yy", 100, 2), profiles)
    assert [name for name, _ in found] == ["xx", "yy"]
    assert 0.6 < found[0][1] < 0.85


def test_chosen_languages_stay_and_missing_labels_are_filled(spark):
    texts = [(i, invented(lang, 60, i), lang, None, None) for i, lang in enumerate(["xx", "yy"] * 6)]
    texts += [(20, invented("xx", 60, 20), None, None, None), (21, invented("yy", 60, 21), None, None, None),
              (22, invented("xx", 40, 22) + " " + invented("yy", 40, 22), None, None, None)]
    docs = spark.createDataFrame(texts, DOCS)
    kept = {r.doc_id: r for r in keep_identified(docs).collect()}
    assert set(range(20, 22)) < set(kept) and (kept[20].lang, kept[21].lang) == ("xx", "yy")
    assert {r.doc_id for r in keep_identified(docs, ["xx"], 0.8).collect()} == {0, 2, 4, 6, 8, 10, 20}


def test_texts_without_letters_go(spark):
    for lang in ("xx", None):
        kept = keep_identified(docs_of(spark, ["bala bolo", "12 34", None, "é"], lang))
        assert sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert keep_identified(docs_of(spark, [])).collect() == []


# --- personal data; all addresses and numbers are made up for the test

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def by_plain_patterns(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), order, kind, m.end()))
    return [(a, kind, b) for a, _, kind, b in sorted(found)]


def test_personal_data_equals_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a.b@c.d", "@", "@x.y", "1.2.3.4", "300.1.1.1", ".", "+", "+1 (555) 010-9999", "4111 1111 1111 1111",
             "4111111111111112", "7", "-", " ", "é", "x", "00", "5500-0000-0000-0004", "(", "é1.1.1.1.1"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert find_personal_data(text) == by_plain_patterns(text), text


def test_terms_that_reveal_an_entity_go_with_it(spark):
    near = ["one red", "two blue", "odd green", "four pink"]
    texts = [f"{w} Zanzibaria ceo@firm.example now" for w in near] + [f"now {w} text" for w in near * 3] + [None]
    rows = {r.doc_id: r for r in sanitise(docs_of(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0].clean_text == "one red  [email] now"
    assert [s.kind for s in rows[0].found] == ["term", "email"]
    assert rows[4].clean_text == texts[4] and rows[16].clean_text == ""
    assert sanitise(docs_of(spark, [])).collect() == []


def test_copies_neither_hide_nor_prove_a_revealing_term(spark):
    # Made-up addresses and names.
    others = [f"plain {invented('xx', 9, i)} {invented('yy', 9, i)}" for i in range(200)]
    once = [f"{invented('xx', 20, i)} Zanzibaria ceo@firm.example" for i in (300, 301, 302)]
    sign = f"{invented('yy', 20, 1)} Quillon boss@firm.example {invented('yy', 20, 2)}"
    signed = [f"{invented('xx', 60, i)} {sign}" for i in range(400, 406)]
    long = invented("xx", 3000, 7)
    near = [f"{long} Verrault desk@firm.example {i}" for i in range(5)]
    texts = [*others, *once, *once[:1] * 50, *signed, *near]
    found = {(r.entity, r.term): r.disclosure for r in revealing_terms(docs_of(spark, texts)).collect()}
    assert found["email:ceo@firm.example", "zanzibaria"] == pytest.approx(1)
    assert found["email:boss@firm.example", "quillon"] == pytest.approx(1)
    assert not any(entity == "email:desk@firm.example" for entity, _ in found)


# --- main text

PAGE = """<html><head><title>No</title></head><body><header>Top</header><div class="cookie-notice">We use
cookies, many of them, on this page.</div><nav><a>Home</a> <a>News</a></nav><div class="content"><h1>A &amp; B</h1>
<p>First <b>bold</b>   words, and more of them, to make a text.<br>New line.<p>Second one, without an end tag, but
with enough text.</p><form>Your name</form><p>Be.</p></div><div id="comments"><p>I like this article, it is long and
good, really.</p></div><aside>Read, also, this.</aside><script>x = "<p>no</p>"</script><footer>(c)</footer></body></html>"""


def test_main_text_has_the_article_only(spark):
    want = ("A & B\n\nFirst bold words, and more of them, to make a text. New line.\n\n"
            "Second one, without an end tag, but with enough text.\n\nBe.")
    assert main_text(PAGE) == want
    assert [main_text(t) for t in ("", "<nav>x</nav>", "plain, text", "<p>a")] == ["", "", "plain, text", "a"]
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old")], "page_id int, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: want, 2: ""}


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "site has-sidebar", "post tags-science", "no-banner"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "{}", "<main><div class='share'>Share, now.</div>{}</main>"])
def test_an_element_around_the_article_may_have_any_name(name, article):
    text = ["A title", "A long sentence, with commas, and more words. " * 8, "Another one; it has text, too. " * 9]
    for heading in ("h1", "h2"):
        inner = article.format(f"<{heading}>{text[0]}</{heading}><p>{text[1]}</p><p>{text[2]}</p>")
        page = (f"<body><div class='{name}'>{inner}<div class='sidebar'><p>Side text, with words.</p></div></div>"
                f"<div class='comments'><article><p>{'I think so, yes. ' * 60}</p></article></div></body>")
        assert main_text(page) == "\n\n".join(t.strip() for t in text)


def test_deeply_nested_pages_take_time_in_proportion():
    for page in ("<div>x, y. ", "<b>x</i></div>", "<ul><li><p>x"):
        begun = time.process_time()
        main_text(page * 100_000)
        assert time.process_time() - begun < 30


# --- benchmark passages

def test_benchmark_hits_equal_a_search_for_every_window(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices("ab", k=n))) for i, n in enumerate([12, 5, 0, 4, 9, 30])] + [(7, None)]
    texts = [" ".join(rng.choices("aabbC", k=rng.randint(0, 60))) for _ in range(60)] + [None, "B-a.B;a?a"]
    texts += [f"x {items[5][1]} y", items[0][1].upper()]
    bench = spark.createDataFrame(items, "item_id int, text string")
    for block in (1, 10_000):
        found = benchmark_hits(docs_of(spark, texts), bench, window=6, block_words=block)
        for row in found.collect():
            words, hit, names = words_of(texts[row.doc_id]), set(), set()
            for name, text in items:
                own = words_of(text)
                n = min(6, len(own))
                windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k:k + n]) in windows:
                        hit |= set(range(k, k + n))
                        names.add(str(name))
            assert row.n_words == len(words) and row.hit_items == sorted(names)
            assert {w for a, b in row.hit_spans for w in range(a, b)} == hit


def test_passages_are_cut_and_clean_texts_stay(spark):
    passage = "one two three four five six seven eight nine ten"
    texts = [f"Before,  it. {passage.upper()}! And after all that there are more words to read here now, ok.",
             "clean  text ", passage, None]
    bench = spark.createDataFrame([(1, passage)], "item_id int, text string")
    kept = {r.doc_id: r for r in remove_benchmark_passages(docs_of(spark, texts), bench).collect()}
    assert kept[0].text == "Before,  it.\n! And after all that there are more words to read here now, ok."
    assert kept[0].n_chars == len(kept[0].text)
    assert kept[1].text == "clean  text " and 2 not in kept and kept[3].text is None
    assert remove_benchmark_passages(docs_of(spark, texts), bench.limit(0)).count() == 4


# --- licences

def test_licences_come_from_notices_or_the_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", "licensed under the GNU General Public License, version 3"
    files = spark.createDataFrame(
        [("a/LICENSE", mit), ("a/x.py", "code"), ("a/b/c/y.py", "code\n" + gpl), ("a/b/z.py", None),
         ("a/b/d/COPYING.txt", "This work is " + gpl), ("a/b/d/e/w.py", ""), ("q.py", "x"), (None, mit)],
        "path string, text string")
    rows = {r.path: (r.licence, r.licence_from) for r in scan_licences(files, usual_notices(spark)).collect()}
    assert rows == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("MIT", "a/LICENSE"), "a/b/z.py": ("MIT", "a/LICENSE"),
        "a/b/c/y.py": ("GPL-3.0-only", "a/b/c/y.py"), "a/b/d/COPYING.txt": ("GPL-3.0-only", "a/b/d/COPYING.txt"),
        "a/b/d/e/w.py": ("GPL-3.0-only", "a/b/d/COPYING.txt"), "q.py": (None, None), None: (None, None)}


HEADERS = {
    "MIT": "# Copyright 2024 Jane Doe. Released under the MIT License.\nimport os",
    "Apache-2.0": """/* Licensed to the Apache Software Foundation (ASF) under one or more
 * contributor license agreements.  See the NOTICE file distributed with
 * this work for additional information regarding copyright ownership. */""",
    "BSD-3-Clause": """// Copyright 2009 The Go Authors. All rights reserved.
// Use of this source code is governed by a BSD-style
// license that can be found in the LICENSE file.""",
    "GPL-3.0-or-later": "word " * 3000 + """This program is free software: you can redistribute it and/or modify
 it under the terms of the GNU General Public License as published by the Free Software Foundation, either
 version 3 of the License, or (at your option) any later version.""",
    None: "You must accept the terms of the license agreement, with permission of the public, under the law."}


def test_usual_headers_have_their_licence(spark):
    files = spark.createDataFrame([(str(k), v) for k, v in HEADERS.items()], "path string, text string")
    found = {r.path: r.licence for r in scan_licences(files, usual_notices(spark)).collect()}
    assert found == {str(k): k for k in HEADERS}


SYSTEM_LICENCES = "/usr/share/common-licenses"


@pytest.mark.skipif(not os.path.isdir(SYSTEM_LICENCES), reason="this system has no folder of licence texts")
def test_whole_licence_texts_are_told_apart(spark):
    expected = {"Apache-2.0": "Apache-2.0", "GPL-1": "GPL-1.0-only", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
                "LGPL-2": "LGPL-2.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only",
                "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2-only",
                "GFDL-1.3": "GFDL-1.3-only", "Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}
    rows = []
    for name in expected:
        path = os.path.join(SYSTEM_LICENCES, name)
        if os.path.isfile(path):
            with open(path, encoding="utf-8") as file:
                rows.append((f"{name}/LICENSE", file.read()))
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r.path.split("/")[0]: r.licence for r in scan_licences(files, usual_notices(spark)).collect()}
    assert found == {name: expected[name] for name in found} and len(found) == len(rows)


# --- chats; all turns are made up for the test

def test_each_branch_becomes_a_conversation(spark):
    nodes = spark.createDataFrame(
        [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "a<|end|>", 1.0), (1, 3, 1, "assistant", "b", 5.0),
         (1, 4, 3, None, None, None), (1, 4, 3, None, None, None), (2, 1, 2, "user", "loop", 0.0),
         (2, 2, 1, "user", "loop", 0.0), (2, 3, 2, "user", "loop", 0.0)],
        "conv_id int, node_id int, parent_id int, role string, text string, score double")
    rows = (format_conversations(nodes).withColumn("turns", read_turns(F.col("formatted")))
            .orderBy("conv_id", "branch").collect())
    assert [[tuple(t) for t in r.turns] for r in rows] == [
        [("user", "hi"), ("assistant", "b"), ("", "")], [("user", "hi"), ("assistant", "a<|end|>")]]
    assert [[p.text for p in r.pieces if p.train] for r in rows] == [["b"], [r"a<\|end|>"]]


def test_long_threads_and_escapes(spark):
    texts = ["", "<|", r"<\|", r"<\\||<|<", "plain < | \\"]
    row = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(r.u == r.t and "<|" not in r.e for r in row)
    turns = spark.range(70).selectExpr("5 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                       "cast(id as string) as text")
    got = conversation_digests(format_conversations(thread_nodes(turns))).collect()
    assert [(r.n_turns, r.loss_chars) for r in got] == [(70, 65)]
