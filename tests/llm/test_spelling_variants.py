"""Spelling variants against comparing all words with all."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hotcube.llm.spelling_variants import near_words, spelling_variants, variants_of_words, word_counts


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def made_up_words(seed, n=150, letters="abcdeéÿÀ"):
    """Invented words, each with some variants at a distance of one or two letters."""
    draw = random.Random(seed)
    words = set()
    for _ in range(n):
        word = [draw.choice(letters) for _ in range(draw.randrange(7, 12))]
        words.add("".join(word))
        for _ in range(3):
            k = draw.randrange(len(word))
            word[k : k + draw.randrange(2)] = draw.choice(["", *letters])
            if len(word) >= 6:
                words.add("".join(word))
    return sorted(words | {"a" * k for k in range(6, 12)})


@pytest.mark.parametrize("letters, crowded", [("abcdeéÿÀ", 100), ("abc", 100), ("abc", 1)])
def test_near_words_equal_a_full_comparison(spark, letters, crowded):
    words = made_up_words(1, letters=letters)
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string"), crowded).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_forms_and_roots(spark):
    words = {"colour": 1000, "colourr": 100, "colourrs": 10, "colouurrs": 2, "coloun": 100, "colouns": 1000, "single": 9}
    rows = variants_of_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert got == {
        "colour": (None, "colour", 1000, 2, None), "colourr": ("colour", "colour", 100, 2, 1000),
        "colourrs": ("colourr", "colour", 10, 2, 100), "colouurrs": ("colourrs", "colour", 2, 1, 10),
        "coloun": ("colouns", "colouns", 100, 2, 1000), "colouns": (None, "colouns", 1000, 1, None),
        "single": (None, "single", 9, 0, None),
    }


def test_word_counts_equal_a_plain_count(spark):
    draw = random.Random(5)
    pieces = ["Ünïque", "École", "×mal÷", "naïveté", "straße", "STRASSE", "ŝarĝo", "Ça", "日本", "\u0080letter", "cÃ¿de"]
    texts = [None, "", "É", "a" * 100_000] + [draw.choice(["", " ", "1", "—", "\n"]).join(draw.choices(pieces, k=30)) for _ in range(60)]
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = {r.word: r.n for r in word_counts(frame, 6, 2).collect()}
    assert got == {w: n for w, n in runs.items() if len(w) >= 6 and n >= 2}


def test_texts_with_a_frequent_and_a_rare_spelling(spark):
    frame = spark.createDataFrame([("Committee " * 30 + "comittee " * 5, 1), ("seldom " * 4, 2), (None, 3)], "text string, word int")
    got = {(r.word, r.form, r.root, r.n) for r in spelling_variants(frame).collect()}
    assert got == {("committee", None, "committee", 30), ("comittee", "committee", "committee", 5)}
    assert spelling_variants(frame.filter(F.lit(False))).count() == 0
