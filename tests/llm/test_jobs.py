"""Corpus jobs on small tables, with odd rows. All texts are made up for these tests."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest

import corpus_pipeline
from starmart.llm import (
    benchmarks,
    language,
    lines,
    packing,
    quality,
    rules,
    simhash,
    urls,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, row string, key string"
CLASHING = ["n_words", "row", "key", "history", "crawl-date", "meta.url"]


def prose(seed: int, words: int, line: int = 12) -> str:
    """Invented words with a line break now and then."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(words)]
    return " ".join(w + ("\n" if k % line == line - 1 else "") for k, w in enumerate(made)).replace("\n ", "\n").strip()


def table(spark, texts: dict):
    rows = [(k, t, "en", "s", len(t or ""), "x", "y", "z") for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, blank and long texts, repeated rows and ids, and clashing names."""
    text = prose(1, 80)
    rows = [(1, text, "en", "s", 9, "x", "y", "z")] * 2 + [
        (1, prose(2, 70), None, "s", None, None, None, None), (None, text, "en", None, 1, "x", "y", "z"),
        (None, None, None, None, None, None, None, None), (2, "", "en", "s", 0, "x", "y", "z"),
        (3, " \n\t\n", "en", "s", 4, "x", "y", "z"), (4, "a " * 60_000, "en", "s", 1, "x", "y", "z"),
        (5, "x" * 400_000, "en", "s", 1, "x", "y", "z"), (6, "日本語 текст 12", "ja", "s", 1, "x", "y", "z")]
    return spark.createDataFrame(rows, DOCUMENTS).selectExpr(
        "*", "n_words history", "n_words `crawl-date`", "n_words `meta.url`")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, prose(7, 30)), (2, None), (3, "two words"), (None, prose(8, 30))], "item_id long, text string")


def test_repeated_lines(spark):
    one = "alpha beta gamma delta epsilon zeta"
    docs = table(spark, {
        1: f"{one}\nshort line", 2: f"{one}\nnew words here", 3: "alpha beta CHANGED delta epsilon zeta\nother line",
        4: "alpha beta gamma delta epsilon zeta eta", 5: "beta alpha gamma delta epsilon zeta", 6: "short lime"})
    found = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line, r.distance) for r in lines.repeated_lines(docs).collect()}
    assert found == {(2, 0): (1, 0, 0), (3, 0): (1, 0, 1), (4, 0): (1, 0, 1)}
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert kept[1] == f"{one}\nshort line" and kept[2] == "new words here" and kept[4] == ""


def test_near_duplicates_and_hot_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)  # many blocks per key
    text = prose(3, 400)
    near = {100 + k: text + f" {prose(900 + k, 1)}" for k in range(60)}
    docs = table(spark, {1: text, 2: text, **near, 500: prose(4, 300), 501: ""})
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in rows}
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed, group[a] = changed or low < group[a], min(low, group[a])
    assert {r.doc_id: r.component_id for r in rows} == group


def test_unrelated_texts_under_one_id_all_stay(spark):
    one, two, three = (prose(400 + k, 300) for k in range(3))
    rows = [(1, one), (2, one), (2, two), (2, three), (2, three), (3, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept) == sorted([(1, one), (2, two), (2, three)])


def test_leaks_verbatim_and_edited(spark, items):
    item = prose(7, 30)
    words = item.split()
    edited = " ".join([*words[:1], "changed", *words[2:]])
    docs = table(spark, {1: f"{prose(20, 50)} {item.upper()} {prose(21, 9)}", 2: f"{prose(22, 40)} {edited}",
                         3: prose(23, 200), 4: " ".join(words[:15])})
    assert {(r.doc_id, r.item_id) for r in benchmarks.benchmark_leaks(docs, items).collect()} == {(1, 1), (2, 1)}
    assert {r.doc_id for r in benchmarks.drop_leaking_documents(docs, items).collect()} == {3, 4}


def test_leaks_of_items_that_share_text(spark, monkeypatch):
    text = prose(300, 60).split()
    edited = " ".join([*text[:30], "changed", *text[31:]])
    shared = spark.createDataFrame([(k, " ".join(text)) for k in range(4)] + [(9, prose(301, 60))], "item_id long, text string")
    docs = table(spark, {1: f"{prose(302, 50)} {edited} {prose(303, 50)}", 2: prose(304, 90)})
    for size in (benchmarks.PASS_BYTES, 600):  # in one pass and in several
        monkeypatch.setattr(benchmarks, "PASS_BYTES", size)
        found = benchmarks.benchmark_leaks(docs, shared).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, k) for k in range(4)}
        assert {round(r.similarity, 2) for r in found} == {0.84}
        weights = [x for index in benchmarks.item_passes(shared, benchmarks.runs_of_many_items(shared)) for x in index.weight]
        assert set(weights) == {0.25, 1.0}


def test_batches_are_full_and_hold_every_token(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_RUN", 10)
    lengths = spark.createDataFrame([(k, 1 + k * 37 % 900) for k in range(300)], "doc_id long, n_tokens long")
    rows = packing.pack_sequences(lengths, max_length=256, buckets=4, batch_tokens=1024).collect()
    assert sum(r.n_tokens for r in rows) == sum(1 + k * 37 % 900 for k in range(300))
    assert len({(r.bucket, r.batch, r.slot) for r in rows}) == len(rows)
    for bucket in {r.bucket for r in rows}:
        own = [r for r in rows if r.bucket == bucket]
        room = 1024 // bucket
        assert max(r.batch for r in own) == (len(own) - 1) // room
        assert all(r.n_tokens <= bucket and r.slot < room for r in own)


def test_lists_count_as_they_stood_at_the_fetch(spark):
    day = [datetime(2024, 1, d) for d in range(1, 10)]
    edits = [("spam", "bad.example", True, day[1]), ("spam", "bad.example", False, day[4]), ("spam", None, True, day[0]),
             ("adult", "a.bad.example", True, day[6]), ("adult", "a.bad.example", True, day[7])]
    entries = spark.createDataFrame(edits, "list string, domain string, listed boolean, at timestamp")
    pages = [(k, u, t) for k, (u, t) in enumerate([
        ("http://bad.example/x", day[0]), ("http://bad.example/x", day[1]), ("https://u:p@A.bad.example.:80/", day[3]),
        ("http://bad.example/x", day[4]), ("http://a.bad.example", day[8]), ("http://notbad.example", day[2]), (None, day[2]),
        ("http://bad.example", None)])]
    captures = spark.createDataFrame(pages, "page_id int, url string, fetched_at timestamp")
    found = {r.page_id: [x["list"] for x in r.blocked_by] for r in urls.judge_captures(captures, entries).collect()}
    assert found == {0: [], 1: ["spam"], 2: ["spam"], 3: [], 4: ["adult"], 5: [], 6: [], 7: []}


def test_models_on_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = [r for r in quality.document_quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in scored) >= 0.95 * len(scored)
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    named = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in named) >= 0.98 * len(named)


def test_pipeline_keeps_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0


def test_rules_equal_a_plain_version(spark):
    """Limits and verdicts from the counts, for groups of one document up to hundreds."""
    rng = random.Random(12)
    rows = []
    for k in range(900):
        lang, source = rng.choice(["en", "en", "en", "de", None]), rng.choice("aaaab")
        words = rng.randint(40, 400)
        noise = rng.choice([0, 0, 0, 0.1, 0.9])
        rows.append((k, lang, source, words, words * rng.randint(3, 8), int(words * noise), int(words * rng.random() * noise),
                     rng.randint(1, 9), int(3 * noise), int(words * noise)))
    names = ["n_words", "word_chars", "n_symbols", "n_repeat_words", "n_lines", "n_dup_lines", "n_upper"]
    counts = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names))
    docs = [dict(zip(["doc_id", "lang", "source", *names], r)) for r in rows]

    def limit(group, part, whole, width, slack):
        bins = sorted(int(d[part] / d[whole] / width) for d in group)
        low, middle = (bins[math.ceil(share * len(bins) - 1e-9) - 1] for share in (0.1, 0.5))
        return (middle + 1 + rules.SPREADS * (middle - low)) * width + slack

    def mean(own, n, wider):
        return (own * n + wider * rules.PRIOR_DOCUMENTS) / (n + rules.PRIOR_DOCUMENTS)

    allowed = {}
    for lang, source in {(d["lang"], d["source"]) for d in docs}:
        wide = [d for d in docs if d["lang"] == lang]
        own = [d for d in wide if d["source"] == source]
        for name, how in rules.MEASURES.items():
            allowed[lang, source, name] = mean(limit(own, *how), len(own), mean(limit(wide, *how), len(wide), limit(docs, *how)))
    want = {d["doc_id"]: d["n_words"] >= 50 and 2 * d["n_repeat_words"] <= d["n_words"] and all(
        d[part] / d[whole] <= allowed[d["lang"], d["source"], name] for name, (part, whole, _, _) in rules.MEASURES.items()) for d in docs}
    found = {r.doc_id: r.kept for r in rules.verdicts(counts, rules.fences(counts)).collect()}
    assert found == want and 100 < sum(want.values()) < 800
