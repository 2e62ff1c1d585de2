"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from hotcube.llm import ranked_search
from hotcube.llm.ranked_search import benchmark_documents, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(texts, items, best=10):
    counts = {doc: Counter(terms(t)) for doc, t in texts if terms(t)}
    holders = Counter(t for c in counts.values() for t in c)
    n_documents, n_terms = len(counts), sum(c.total() for c in counts.values())
    result = []
    for item, text in items:
        scored = []
        for doc, own in counts.items():
            m = 25 + 75 * own.total() * n_documents // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1)))
                        * (1000000000 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text) if own[t])
            if score > 0:
                scored.append((-score, doc))
        result += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:best])]
    return sorted(result)


def made_up_texts(seed, n):
    """Invented texts whose words are very unequally common, with copies, and missing, empty and odd ones."""
    draw = random.Random(seed)
    texts = [None, "", " .,; ", "W1 w1-W1", "É é ß Ünï", "w0 " * 3000]
    for _ in range(n):
        texts.append(" ".join(f"{draw.choice('wW')}{int(2 ** (draw.random() * 9))}" for _ in range(draw.randrange(1, 80))))
        if draw.random() < 0.2:
            texts.append(texts[-1])
    return list(enumerate(texts))


@pytest.mark.parametrize("per_pass", [2000, 7])
def test_search_equals_scoring_all(spark, monkeypatch, per_pass):
    monkeypatch.setattr(ranked_search, "PASS_QUERIES", per_pass)
    texts = made_up_texts(1, 400)
    items = [(k, t) for k, t in made_up_texts(2, 12)] + [(99, "nowhere"), (100, texts[30][1])]
    got = best_documents(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(5),
                         spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain(texts, items)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (7, "a c", 2), (7, "a c", 2), (8, "d", 3)], "doc_id bigint, text string, score int")
    items = spark.createDataFrame([(None, "A"), ("x", "d"), ("x", "c")], "item_id string, text string")
    got = sorted((r.item_id or "", r.rank, r.doc_id) for r in best_documents(docs, items).collect())
    assert got == [("", 1, 7), ("", 2, 7), ("x", 1, 7), ("x", 1, 8), ("x", 2, 7)]
    assert best_documents(docs.limit(0), items).count() == 0 and best_documents(docs, items.limit(0)).count() == 0


def test_the_query_over_a_folder(spark, scratch):
    texts, items = made_up_texts(3, 40), [(5, "w2 w3 w100"), (6, None)]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(tuple(r) for r in benchmark_documents(spark, scratch).collect()) == plain(texts, items)
