"""Removal of repeated passages against a plain count of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from hotcube.llm.repeated_passages import document_passages, without_repeated_passages


def plain(texts, window):
    words = [[w for w in (t or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w] for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    result = []
    for own in words:
        gone = {k for i in range(len(own) - window + 1) if counts[tuple(own[i : i + window])] > 1 for k in range(i, i + window)}
        result.append((len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return result


def made_up_corpus(seed, n=120, vocabulary=400):
    """Invented texts that share passages of many lengths, with copies, missing, empty and monotonous ones."""
    draw = random.Random(seed)

    def some(k):
        return [f"w{draw.randrange(vocabulary)}" for _ in range(k)]

    passages = [some(draw.choice([6, 8, 9, 30])) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", "a " * 50, "Ünï code  x\ny", "a " * 9 + "b"]
    for _ in range(n):
        text = some(draw.randrange(1, 60))
        if draw.random() < 0.6:
            at = draw.randrange(len(text))
            text[at:at] = draw.choice(passages)
        texts.append(draw.choice([" ", "  ", "\n"]).join(text))
        if draw.random() < 0.1:
            texts.append(texts[-1])
    return texts


@pytest.mark.parametrize("window, phrase, crowded", [(8, 3, 20_000), (8, 3, 2), (9, 2, 0), (35, 5, 20_000)])
def test_removal_equals_a_plain_count(spark, window, phrase, crowded):
    texts = made_up_corpus(window)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(frame, window, phrase, crowded).collect()}
    assert got == dict(enumerate(plain(texts, window)))


def test_repeated_rows_missing_ids_and_other_columns(spark):
    long = " ".join(f"x{k}" for k in range(40))
    rows = [(1, long, 0), (1, long, 0), (None, "y " + long, 1), (2, " ".join(f"z{k}" for k in range(400_000)), 2)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, key int")
    got = without_repeated_passages(frame).collect()
    assert sorted((r.n_words, r.n_removed) for r in got) == [(40, 40), (40, 40), (41, 40), (400_000, 0)]
    assert without_repeated_passages(frame.limit(0)).count() == 0


def test_the_query_over_a_folder(spark, scratch):
    passage = " ".join(f"p{k}" for k in range(36))
    texts = [f"only here {passage} end", f"{passage} other", None, "short"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in document_passages(spark, scratch).collect()}
    kept = ["only here end", "other", "", "short"]
    assert got == {k: (n, n - len(kept[k].split()), hashlib.sha256(kept[k].encode()).hexdigest()) for k, n in enumerate([39, 37, 0, 1])}
