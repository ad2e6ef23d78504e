"""Ranked search, source mixing and periodic runs against brute force; all texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing, periodic_runs, ranked_search

SCHEMA = "doc_id long, text string, source string, size long, place long, n long, words string, rank int"


@pytest.fixture(scope="module")
def texts():
    """Texts of few words, with copies, ties, repeats and odd ones."""
    rng = random.Random(5)
    found = {i: " ".join(f"W{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(1, 90))) for i in range(400)}
    found |= {i: found[7] for i in range(400, 560)}
    found |= {i: " ".join(["go on"] * (i % 9) + ["stop, then"]) + "\n\tEnd" for i in range(560, 600)}
    return found | {600: None, 601: "", 602: " \n ", 603: "é É\u00a0é", 604: "w1 " * 30_000, 605: "...", 606: "w1-W2_w1"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with sources of very different sizes and columns whose names are used within."""
    sources = [None, "a", "B", "b", "Ä"]
    rows = [(i, text, "hot" if i % 3 else sources[i % 5], 1, 2, 3, "x", 4) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", lowered)


def best_by_formula(texts, queries, top):
    counts = {i: Counter(terms(text)) for i, text in texts.items()}
    documents = sum(1 for c in counts.values() if c)
    length = sum(map(Counter.total, counts.values()))
    having = Counter(word for c in counts.values() for word in c)
    found = []
    for item, text in queries.items():
        scores = []
        for i, c in counts.items():
            factor = 50 + 50 * c.total() * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * having[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 20 * factor)) for w in set(terms(text)) if w in c)
            scores += [(-score, i)] if score else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return found


def test_search_equals_scoring_every_document(spark, docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "TOGETHER", 3)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 5)
    queries = {1: "W1 w2", 2: texts[7], 3: "w59 unknown", 4: "unknown", 5: None, 6: "É go", 7: "", 8: "end STOP w3"}
    items = spark.createDataFrame([*queries.items(), (1, "W1 w2"), (1, "w2")], "item_id int, text string")
    for top in (5, 50, 1000):
        got = sorted(map(tuple, ranked_search.search_documents(docs, items, top).collect()))
        assert got == best_by_formula(texts, queries, top)
    assert ranked_search.search_documents(no_docs, items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def test_search_leaves_out_subtrees_that_cannot_win():
    rng = np.random.default_rng(2)
    sizes = np.full(4000, 4)
    words = np.sort(rng.integers(0, 5, 4000) * 8 + np.arange(4)[:, None] * 2, axis=0).T.ravel()
    tree = ranked_search.DocumentTree(np.arange(4000), np.full(4000, 100), sizes, words, np.ones(16_000, np.int64))
    search = ranked_search.Search(np.array([[9.0], [5.0]]), np.array([0, -1, 1] + [-1] * 60), 10)
    scored = []
    monitored, search._score = search._score, lambda *args: (scored.append(args[1]), monitored(*args))
    search.visit(tree)
    assert len(search.scores[0]) == 10
    assert 0 < sum(leaf.last - leaf.first for leaf in scored) < 2000


def test_targets_share_the_excess_of_small_sources(spark):
    sizes, weights = [10, 1000, 0, 500, 4000], [3.0, 1.0, 2.0, 3.0, 1.0]
    rows = [(str(i) if i else None, size, weight) for i, (size, weight) in enumerate(zip(sizes, weights))]
    got = {r["source"]: r["target"] for r in mixing.set_targets(
        spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()}
    limited, expected = set(), {}
    while True:
        rest = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in limited)
        free = sum(w for i, w in enumerate(weights) if i not in limited)
        expected = {i: 2 * sizes[i] if i in limited else rest * weights[i] / free for i in range(5)}
        above = {i for i in expected if i not in limited and expected[i] > 2 * sizes[i]}
        if not above:
            break
        limited |= above
    assert got == pytest.approx({str(i) if i else None: target for i, target in expected.items()})


def test_permutations_hold_every_number_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        found = mixing.permuted(np.arange(size), size, 5)
        assert sorted(found.tolist()) == list(range(size))
    assert mixing.permuted(np.arange(1000), 1000, 6).tolist() != mixing.permuted(np.arange(1000), 1000, 5).tolist()


def test_mix_takes_the_targets_and_no_word_more_than_twice(docs, no_docs, texts):
    rows = mixing.count_mixed_words(docs).collect()
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes = {i: len(words_of(text)) for i, text in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and len(rows) == len(texts)
    for source in set(sources.values()):
        own = [r for r in rows if sources[r["doc_id"]] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.5
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(mixing.count_mixed_words(docs.repartition(3)).collect())
    assert mixing.count_mixed_words(no_docs).count() == 0


def test_shards_hold_the_words_of_their_slots(spark, docs, texts):
    placed = mixing.place_documents(docs.where("doc_id < 600")).cache()
    targets = placed.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("target", F.col("source_size") * 1.0)
    slots = mixing.draw_slots(targets, block=100, shard_blocks=8).cache()
    stretches = mixing.fill_slots(placed, slots, block=100)
    mixed = mixing.mixed_texts(docs.where("doc_id < 600"), stretches).collect()
    found = Counter(word for r in mixed for word in words_of(r["text"]))
    assert found == Counter(word for i, text in texts.items() if i < 600 for word in words_of(text))
    assert max(len(r["text"].split()) for r in mixed) == 100
    per_shard = Counter(r["shard"] for r in mixed)
    assert len(per_shard) > 5 and max(per_shard.values()) < 40


def runs_by_comparison(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_equal_comparing_all_words(docs, no_docs):
    rng = random.Random(8)
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choices("abc", k=rng.randrange(1, 5)) * rng.randrange(1, 9) + rng.choices("abcdefgh", k=rng.randrange(4))
        got = periodic_runs.find_runs([word.encode() for word in words]).tolist()
        assert [(start, period, length) for start, length, period in got] == runs_by_comparison(words)


def test_collapsed_texts_and_their_summaries(docs, no_docs, texts):
    got = {r["doc_id"]: r for r in periodic_runs.summarise_runs(docs).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = words_of(text)
        runs = runs_by_comparison(words) if doc_id != 604 else [(0, 1, 30_000)]
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        start, period, length = min(runs, key=lambda r: (-r[2] / r[1], r[0], r[1]), default=(None,) * 3)
        row = got[doc_id]
        assert tuple(row)[1:] == (
            len(runs), start, length, period, 1000 * length // period if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert periodic_runs.summarise_runs(no_docs).count() == 0
