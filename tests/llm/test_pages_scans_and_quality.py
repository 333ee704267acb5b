"""Page text, licence scan, benchmark passages, quality model and the whole corpus run."""

import html
import os
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from frames import data_dir
from llm_rows import rows_of, texts_of
from panelcast.llm import benchmark_leaks, license_scan, page_text, quality_model


def test_page_text_of_stored_pages(spark):
    pages = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet"))
    found = {row["page_id"]: row for row in page_text.extract_main_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", page["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        text = "\n\n".join(b for b in blocks if b)
        assert (found[page["page_id"]]["text"], found[page["page_id"]]["n_chars"]) == (text, len(text))


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("no markup at all", "no markup at all"), ("<p>cut short <b>he", "cut short he"),
    ("<script>if (a<b) x('<p>no</p>')</script><p>a &lt;b&gt; &amp;\n c&#233;</p>", "a <b> & cé"),
    ("<nav><ul><li>Menu</ul></nav><h1>Title</h1><p>First.<p>Second.<div class='ad'>Buy</div><p>Third.<footer>Foot</footer>",
     "Title\n\nFirst.\n\nSecond.\n\nThird."),
    ("<div class='cookie-notice'><p>We use cookies</p></div><main><header><h1>T</h1></header><p>Body</p>"
     "<aside>See also</aside><form>Mail <input></form></main><section id=comments><p>First!</p></section>", "T\n\nBody"),
    ("<article><p>One</p><div class='comments'><p>Nice</p></div></article>", "One"),
    ("<div class=sidebar><p>Links</p></div>", ""),
    ("<p data-x=it's>One</p><p title = 'a>b'>Two</p><p>Isn't it?</p>", "One\n\nTwo\n\nIsn't it?"),
    ("<p>Short start.</p><nav><p>A<p>B<p>C<p>D</nav><p>" + "long " * 99 + "</p>", "Short start.\n\n" + ("long " * 99).strip()),
])
def test_page_text_of_made_up_pages(page, text):
    assert page_text.main_text(page) == text


def test_windows_find_the_article_of_pages_that_name_none():
    story = ["Title"] + ["Some words of a made-up story. " * 5] * 2 + ["No.", "Yes.", "See ", "The end."]
    links = "".join(f"<div><a href=/{n}>Topic number {n}</a></div>" for n in range(6))
    page = f"<div>Welcome</div>{links}" + "".join(f"<p>{p}</p>" for p in story) + links + "<div>Since 1999</div>"
    want = "\n\n".join(p.strip() for p in story)
    assert page_text.main_text(page) == want
    assert page_text.main_text(page, window=99) != want


@pytest.mark.parametrize("part", ["<b>x</p>", "<div>x</b>", "<a href='", "<p a=b'>x", "<!-- x", "<x", "&amp", "<title>"])
def test_long_broken_pages_take_seconds(part):
    started = time.monotonic()
    page_text.main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 20


def test_pages_with_missing_values(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>a", "y")],
                                  "page_id long, url string, html string, text string")
    assert rows_of(page_text.extract_main_text(pages)) == sorted([(1, None, "", 0), (None, "u", "a", 1)], key=repr)
    assert page_text.extract_main_text(pages.limit(0)).collect() == []


def test_license_words_and_base_phrases(documents):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    found = {row["doc_id"]: row for row in license_scan.scan_licenses(documents).collect()}
    for doc_id, text in texts_of(documents):
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        base = [(i, label) for i in range(len(words)) for phrase, label in phrases.items()
                if tuple(words[i:i + len(phrase)]) == phrase]
        row = found[doc_id]
        assert (row["n_words"], row["base_starts"]) == (len(words), [i for i, _ in base])
        assert row["base_labels"] == sorted({label for _, label in base})
        assert set(row["base_labels"]) <= set(row["labels"]) and 0 <= row["score"] <= 1


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", ["mit"]), ("SPDX-License-Identifier: Apache-2.0", ["apache"]),
    ("licensed under the GNU Lesser General Public License v2.1", ["lgpl"]), ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
    ("We met under the bridge; he had no license to drive.", []), ("", []),
    ("CC Attribution 4.0", ["cc-by"]), ("CC Attribution 4.0, driver license", ["cc-by"]), ("Apache-2.0", ["apache"]),
    ("It is MIT licensed.", ["mit"]), ("GPLv3 licensed", ["gpl"]), ("the MIT Licence", ["mit"]),
    ("you can redistribute it under the terms of the GNU Affero General Public License, version 3", ["agpl"]),
])
def test_stronger_rules_suppress_what_lies_within(text, labels):
    assert sorted({label for _, _, label, _ in license_scan.detections(license_scan.words_of(text))}) == labels


def test_no_gate_hides_a_rule_and_nested_matches_go():
    # Made-up texts: signature words in random order, so that rules match and overlap in many ways.
    rng = np.random.default_rng(5)
    parts = ["apache 2 0", "the apache license", "licensed under", "under the", "gnu", "gpl", "lesser", "general public license",
             "version 3", "cc", "by nc", "attribution", "noncommercial", "cc by", "bsd", "3 clause", "license", "public domain",
             "released into", "the", "mit", "licensed", "all rights reserved", "copyright 2020", "mozilla public license"]
    for _ in range(300):
        words = " ".join(rng.choice(parts, 30))
        every = [(*m.span(), r.label, r.priority) for r in license_scan.rules() for m in r.pattern.finditer(words)]
        kept = []
        for match in sorted(every, key=lambda m: (-m[3], m[0] - m[1])):
            if not any(a <= match[0] and match[1] <= b for a, b, _, _ in kept):
                kept.append(match)
        assert license_scan.detections(words) == kept


@settings(max_examples=1500, deadline=None)
@given(st.data())
def test_every_match_contains_a_gate_word(data):
    rule = data.draw(st.sampled_from(license_scan.rules()))
    core = rule.pattern.pattern.removeprefix("(?<![^ ])").removesuffix("(?![^ ])")
    match = data.draw(st.from_regex(re.compile(core, re.ASCII), fullmatch=True))
    assert not rule.gates.isdisjoint(match.split(" "))


def test_long_license_lists_take_seconds():
    started = time.monotonic()
    found = license_scan.detections(license_scan.words_of("See the MIT License. " * 80_000))
    assert len(found) == 80_000 and time.monotonic() - started < 20


def test_rules_are_many_and_gated():
    assert len(license_scan.rules()) > 200
    priorities = [rule.priority for rule in license_scan.rules()]
    assert priorities == sorted(priorities, reverse=True)


def test_benchmark_passages_of_stored_documents(spark, stored_documents):
    items = spark.read.parquet(os.path.join(data_dir("sf0.01"), "benchmark.parquet"))
    letters = {row["item_id"]: benchmark_leaks.squeeze(row["text"]) for row in items.collect()}
    want = {(doc_id, item_id) for doc_id, text in texts_of(stored_documents) for item_id, item in letters.items()
            if item in benchmark_leaks.squeeze(text)}
    found = benchmark_leaks.find_benchmark_leaks(stored_documents, items).collect()
    assert want and {(row["doc_id"], row["item_id"]) for row in found if row["edits"] == 0} == want
    texts = dict(texts_of(stored_documents))
    for row in found:
        passage = benchmark_leaks.squeeze(texts[row["doc_id"]][row["start"]:row["end"]])
        assert row["edits"] or passage == letters[row["item_id"]]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_passages_are_found_where_they_lie():
    # Made-up item with random edits, between made-up sentences.
    rng = np.random.default_rng(3)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    for _ in range(60):
        item = "".join(rng.choice(letters, 160))
        index = benchmark_leaks.ItemIndex([(8, item), (9, "short"), (10, None)], 0.05)
        edited = list(item)
        for _ in range(int(index.edits[0])):
            at = int(rng.integers(len(edited)))
            edited[at:at + int(rng.integers(2))] = rng.choice(letters, int(rng.integers(2))).tolist()
        text = "".join(rng.choice(letters, 90)) + " - " + "".join(edited) + " - " + "".join(rng.choice(letters, 70))
        (item_id, start, end, edits), = index.find(text)
        assert item_id == 8 and edits == distance(item, benchmark_leaks.squeeze(text[start:end]).decode())
        assert edits <= index.edits[0]


@pytest.mark.parametrize("item", ["0" * 300 + "".join(f"{n}x" for n in range(90)), "the answer is " + "0" * 300, "0" * 300])
def test_long_runs_of_one_character_take_seconds(item):
    index = benchmark_leaks.ItemIndex([(1, item)], 0.05)
    started = time.monotonic()
    runs = index.find("0" * 200_000)
    assert time.monotonic() - started < 20
    assert bool(runs) == (index.edits[0] >= len(benchmark_leaks.squeeze(item)) - 300)
    assert (1, 0) in [passage[::3] for passage in index.find("0" * 5000 + "! " + item + ". And more.")]


def test_no_items_and_no_texts(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "some passage of a made-up benchmark")], "item_id long, text string")
    assert benchmark_leaks.find_benchmark_leaks(odd_documents, items.limit(0)).count() == 0
    assert benchmark_leaks.find_benchmark_leaks(no_documents, items).count() == 0
    assert benchmark_leaks.drop_leaking_documents(odd_documents, items).count() == odd_documents.count()


def test_quality_of_held_out_documents(spark, stored_documents):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    docs = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet"))
    scored = quality_model.score_documents(docs, quality_model.fit_quality_model(docs, labels))
    rows = scored.join(labels, "doc_id").filter(quality_model.is_held_out(F.col("doc_id"))).select("score", "quality").collect()
    good = np.array([r["score"] for r in rows if r["quality"] == 1])
    bad = np.array([r["score"] for r in rows if r["quality"] == 0])
    assert (good[:, None] > bad).mean() > 0.99
    assert (good >= 0.7).mean() > 0.97 and (bad < 0.7).mean() > 0.9


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_prior_is_estimated_without_labels_of_bad_texts(prior):
    # Made-up scores: good texts around 1, bad ones around -2.
    rng = np.random.default_rng(7)
    good = rng.random(6000) < prior
    estimate = quality_model.estimate_prior(rng.normal(1, 1, 4000), np.where(good, rng.normal(1, 1, 6000), rng.normal(-2, 1, 6000)))
    assert abs(estimate - prior) < 0.05


def test_labels_of_bad_texts_change_nothing(spark, stored_documents):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet"))
    every, good = (quality_model.fit_quality_model(stored_documents, rows) for rows in (labels, labels.filter("quality = 1")))
    np.testing.assert_allclose(every.weights, good.weights, atol=1e-3)
    assert abs(every.bias - good.bias) < 1e-3


def test_quality_without_labels_keeps_everything(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(odd_documents, labels)
    assert quality_model.keep_good_documents(odd_documents, model).count() == odd_documents.count()
    assert quality_model.score_documents(no_documents, model).count() == 0


def test_corpus_stages_filter_rows_and_keep_columns(spark, stored_documents):
    docs, folder = stored_documents, data_dir("sf0.01")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
        docs = spark.createDataFrame(kept.toPandas(), docs.schema)
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == 5 and sizes[-1] > 0.5 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
