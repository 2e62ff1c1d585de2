"""Operations on single texts, against plain Python versions of them."""

import gzip
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from hotcube.llm import (
    benchmark_overlap, byte_pairs, fingerprints, language, language_model, license_scan, near_duplicates, toxicity,
    url_rules, warc,
)
from hotcube.llm.text_arrays import span_hashes

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def made_up_texts(seed, n, words=40, vocabulary=60):
    """Invented texts of random words, with copies, near copies, and missing or empty ones."""
    draw = random.Random(seed)
    texts = [None, "", "  \n", "Ünï çode", "one"]
    for _ in range(n):
        text = [f"w{draw.randrange(vocabulary)}" for _ in range(draw.randrange(1, words))]
        texts.append(" ".join(text))
        if draw.random() < 0.5:
            text[draw.randrange(len(text))] = "edited"
            texts += [" ".join(text).upper(), texts[-1]]
    return texts


def test_optional_and_replaceable_wording(spark):
    templates = {"x": ["Licensed under <<beginOptional>>the <<beginOptional>>very<<endOptional>> <<endOptional>>X License"],
                 "c": ["Copyright <<var;name=who;words=1-3>> All rights reserved"]}
    texts = ["licensed under X-license.", "Licensed under the very X License", "Licensed under very X License", None, "",
             "copyright A B all rights reserved", "copyright all rights reserved", "copyright a b c d all rights reserved"]
    found = rows(spark, texts).select("doc_id", license_scan.license_matches(F.col("text"), templates).alias("m"))
    got = {r.doc_id: [(m.label, m.start, m.end) for m in r.m.matches] for r in found.collect()}
    assert got == {0: [("x", 0, 4)], 1: [("x", 0, 6)], 2: [], 3: [], 4: [], 5: [("c", 0, 6)], 6: [], 7: []}


def test_full_license_wording():
    """License texts with the invented holder "Ann Example", some of them altered."""
    automaton = license_scan.TemplateAutomaton(license_scan.LICENSE_NOTICES)
    labels = lambda text: {m[0] for m in automaton.matches(license_scan.words_of(text.encode()))}
    filled = {name: re.sub("<<beginOptional>>|<<endOptional>>", " ", re.sub("<<var.*?>>", "Ann Example", notice))
              for name, notice in (("bsd", license_scan.BSD_NOTICE), ("mit-notice", license_scan.MIT_NOTICE))}
    for name, text in filled.items():
        assert labels(f"before {text} after") == {name}
        for wording in ("copyright notice", "PARTICULAR PURPOSE"):
            assert labels(text.replace(wording, wording + " except on Sundays")) == set()
        assert labels(text[: len(text) // 2]) == set()
    two_conditions = re.sub("(?s)All advertising.*permission\\.", "", filled["bsd"]).replace("3. 4.", "").replace("3.", "")
    assert "advertising" not in two_conditions and labels(two_conditions.replace("1.", "*").replace("2.", "*")) == {"bsd"}


def test_templates_of_any_length():
    """An invented license of 5,000 words with a gap, and repeated places where it could begin."""
    words = [f"w{k % 700}" for k in range(5000)]
    notice = " ".join([*words[:2000], "<<var;name=who;words=1-3>>", *words[2000:]])
    automaton = license_scan.TemplateAutomaton({"long": [notice]})
    text = [word.encode() for word in ["w0", *words[:2000], "a", "b", *words[2000:], "w0"]]
    assert automaton.matches(text) == [("long", 1, 5003, 5000)]
    assert automaton.matches(text[:-2]) == []


def test_licenses_of_documents_against_every_place(spark, scratch):
    draw = random.Random(12)
    parts = ["GNU", "general", "public LICENSE", "gnu-general/public license", "Apache", "apache license", "CC", "by", "cc by", "MIT", "mit\nlicense", "é"]
    texts = [None, "", "!", *(" ".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(60)), "x " * 200_000 + "MIT License"]
    rows(spark, [*texts, texts[5]]).withColumn("found", F.lit("a clashing name")).write.parquet(f"{scratch}/documents.parquet")
    phrases = {"gpl": b"gnu general public license", "apache": b"apache license", "cc-by": b"cc by", "mit": b"mit license"}
    got = license_scan.document_licenses(spark, scratch).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = WORD.findall(([*texts, texts[5]][row.doc_id] or "").lower().encode())
        places = [(i, label) for label, phrase in phrases.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_tokens_equal_those_of_the_public_library(spark):
    tokens = byte_pairs.read_vocabulary(byte_pairs.vocabulary_path())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    texts = [None, "", " ", "it's  we'll\n\n x", "naïve café 12½ ²", "日本語 текст", "a" * 500, "\x00 \x1c b", "xyzzyplugh" * 30]
    encoded = byte_pairs.encode_documents(spark, rows(spark, texts), tokens).collect()
    for row in encoded:
        assert row.ids == public.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")


def test_encoding_and_decoding_share_one_python_worker(spark):
    tokens = byte_pairs.read_vocabulary(byte_pairs.vocabulary_path())
    texts = rows(spark, [None, "", *[f"text {k} naïve 日本語" for k in range(1200)]]).coalesce(1)
    together = byte_pairs.encode_documents(spark, texts, tokens)
    assert together._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    ids = texts.select("doc_id", byte_pairs.encode(spark, F.col("text"), tokens).alias("ids"))
    apart = ids.select("doc_id", "ids", byte_pairs.decode(spark, F.col("ids"), tokens).alias("decoded"))
    assert sorted(together.collect()) == sorted(apart.collect())


def test_every_character_is_split_as_the_public_library_does(spark):
    tokens = byte_pairs.read_vocabulary(byte_pairs.vocabulary_path())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f" {c}'t{c}1a" for c in characters[k : k + 5000]) for k in range(0, len(characters), 5000)]
    for row in byte_pairs.encode_documents(spark, rows(spark, texts), tokens).select("doc_id", "ids").collect():
        assert row.ids == public.encode_ordinary(texts[row.doc_id])


def test_texts_of_an_unlearnt_language_are_rejected(spark):
    """Invented languages that share their letters and differ in the pairs that they form."""
    def language_of(seed):
        draw = random.Random(seed)
        syllables = ["".join(draw.choices("abcdefghijklmnop", k=2)) for _ in range(25)]
        return lambda: " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(60))
    make = {f"l{seed}": language_of(seed) for seed in range(4)}
    labelled = [(lang, make[lang]()) for lang in ("l0", "l1", "l2") for _ in range(200)]
    models = language.learn_languages(spark.createDataFrame(labelled, "lang string, text string"), 150)
    new = [(lang, make[lang]()) for lang in make for _ in range(50)]
    judged = spark.createDataFrame(new, "lang string, text string").select(
        "lang", language.predict_language(spark, F.col("text"), models).alias("p")).collect()
    for row in judged:
        assert row.p.rejected == (row.lang == "l3") and (row.p.rejected or row.p.lang == row.lang)


def test_language_of_new_texts(spark):
    draw = random.Random(1)
    make = {"ab": lambda: " ".join("".join(draw.choices("abcde", k=5)) for _ in range(30)),
            "xy": lambda: " ".join("".join(draw.choices("vwxyz", k=5)) for _ in range(30))}
    labelled = spark.createDataFrame([(lang, make[lang]()) for lang in make for _ in range(60)] + [(None, "q"), ("ab", None)],
                                     "lang string, text string")
    models = language.learn_languages(labelled, 40)
    texts = [make["ab"](), make["xy"]().upper(), None, "12 !", "", "jkmnopq " * 40]
    got = rows(spark, texts).select(language.predict_language(spark, F.col("text"), models).alias("p")).collect()
    assert [r.p.lang for r in got[:5]] == ["ab", "xy", "und", "und", "und"]
    assert [r.p.rejected for r in got] == [False, False, True, True, True, True]
    rare = spark.createDataFrame([(f"rare{k}", f"{chr(0x4E00 + k)} " * 30) for k in range(12)], "lang string, text string")
    assert {f"rare{k}" for k in range(12)} <= set(language.learn_languages(labelled.unionByName(rare), 40).languages)
    unknown = language.learn_languages(labelled.limit(0))
    assert rows(spark, ["abc"]).select(language.predict_language(spark, F.col("text"), unknown).alias("p")).first().p.lang == "und"


def test_learning_toxicity_sends_one_state_a_pass(spark, monkeypatch):
    texts = spark.createDataFrame([(f"w{k} w{k % 7}", k % 2) for k in range(60)], "text string, toxic int")
    gathered, gather = [], type(texts).toArrow
    monkeypatch.setattr(type(texts), "toArrow", lambda self: gathered.append(gather(self)) or gathered[-1])
    assert toxicity.learn_toxicity(texts, passes=2)
    assert [table.num_rows for table in gathered] == [1, 1]


def test_toxic_words_are_learnt(spark):
    draw = random.Random(2)
    texts = [(" ".join(f"w{draw.randrange(300)}" for _ in range(30)) + " badword" * (k % 3 == 0), int(k % 3 == 0)) for k in range(600)]
    model = toxicity.learn_toxicity(spark.createDataFrame(texts, "text string, toxic int"))
    scored = rows(spark, ["w1 w2 BADWORD, w3", "w1 w2 w3", None, ""]).select(toxicity.toxicity_score(spark, F.col("text"), model).alias("s"))
    scores = [r.s for r in scored.collect()]
    assert scores[0] > 0.5 > max(scores[1:]) and scores[2] == scores[3]
    assert toxicity.learn_toxicity(spark.createDataFrame([], "text string, toxic int")) is None


def test_url_rules_against_a_plain_loop(spark):
    urls = ["http://A.Example.com/en/x?q", "https://www.example.com/en/", "http://example.com", "ftp://b.net/es/1#x", "http://net/fr/",
            "no scheme/en/", None, "", "http://badexample.com/en/", "http://x.example.com/enx", "http://x.org/en/", "http://A.Example.com/en/x?q"]
    rules = [*url_rules.URL_RULES, ("block", "org", "/e")]
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in
           url_rules.url_verdicts(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert len(got) == len(set(urls))
    for url in urls:
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert got[url] == (host, path, best[1], best[2])


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_against_all_pairs(spark, size):
    texts = made_up_texts(3, 60)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(texts)))
    for _ in group:
        for i, one in enumerate(sets):
            for k, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    group[i] = group[k] = min(group[i], group[k])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(rows(spark, texts), size=size).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_texts_compared_already_are_not_left_over(spark):
    """Every text was compared with its band's head; of the others only 5 and 6 are in different groups."""
    met = spark.createDataFrame([(1, 2, 1), (2, 5, 4), (2, 6, 4), (3, 7, 1), (3, 8, 1)], "band long, id long, head long")
    grouped = spark.createDataFrame([(7, 7), (8, 7)], "id long, label long")
    assert sorted(tuple(r) for r in near_duplicates._apart(met, grouped).collect()) == [(5, 5), (6, 6)]


def test_leftover_candidates_hold_every_link(spark):
    """Of all pairs of similar texts, none is missing among those that may be compared late."""
    texts = [t for t in made_up_texts(4, 40) if t and len(t.split()) > 1]
    labelled = rows(spark, texts).select(F.col("doc_id").alias("id"), "text", F.col("doc_id").alias("label"))
    found = {(r.u, r.v) for r in near_duplicates._possible_links(labelled, 2, 80).collect()}
    sets = [{tuple(w[i : i + 2]) for i in range(len(w) - 1)} for w in (t.lower().split() for t in texts)]
    links = {(i, k) for k in range(len(sets)) for i in range(k) if 100 * len(sets[i] & sets[k]) >= 80 * len(sets[i] | sets[k])}
    assert links and links <= found


def test_benchmark_passages_against_every_window(spark):
    draw = random.Random(5)
    items = [" ".join(f"w{draw.randrange(9)}" for _ in range(n)) for n in (20, 15, 13, 4, 1)] + [None, " !"]
    texts = [None, "", "w1 " * 30, *(" ".join(f"w{draw.randrange(9)}" for _ in range(30)) for _ in range(20)),
             "x y " + items[0].upper().replace(" ", ", ") + " z " + items[3], items[1][3:]]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(items)] + [(None, "x y")], "item_id bigint, text string")
    documents = rows(spark, texts).withColumn("overlap", F.lit("a clashing name"))
    for row in benchmark_overlap.benchmark_matches(documents, benchmark).collect():
        words, hit, names = WORD.findall((texts[row.doc_id] or "").lower().encode()), set(), set()
        for k, item in [*enumerate(items), (None, "x y")]:
            own = WORD.findall((item or "").encode())
            n = min(len(own), 13)
            for i in range(len(own) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == own[i : i + n]:
                        hit.update(range(at, at + n))
                        names.add(None if k is None else str(k))
        assert (row.overlap.n_words, row.overlap.n_hit) == (len(words), len(hit))
        assert {m["item"] for m in row.overlap.matches} == names


def test_fingerprints_of_texts_and_their_neighbours(spark):
    texts = ["the quick brown fox jumps over the lazy dog " * 3, None, "", "short", "short", "é" * 40]
    got = {r.doc_id: r for r in fingerprints.with_next_text(rows(spark, texts)).select("*", fingerprints.compared_with_edits(
        F.col("text"), F.col("next_text")).alias("c")).collect()}
    assert [got[k].next_text for k in range(6)] == [t or "" for t in [*texts[1:], texts[0]]]
    assert [bool(got[k].c.fingerprint) for k in range(6)] == [True, False, False, True, True, True]
    assert [got[k].c.near_next for k in range(5)] == [0, 1, 0, 1, 0]
    assert len({got[k].c.fingerprint for k in (3, 4)}) == 1
    part = "".join(chr(97 + random.Random(k).randrange(26)) for k in range(4000))
    pair = spark.createDataFrame([(part, part + part[::-1] * 3)], "a string, b string")
    inside = fingerprints.containment(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    assert pair.select(inside.alias("c")).first().c > 0.98


def plain_fingerprint(text):
    """Distinct hashes below the limit of all runs of 16 bytes, one run at a time."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts = range(max(len(data) - 15, 1)) if len(data) else []
    hashes = [int(span_hashes(data, np.array([k]), np.array([min(k + 16, len(data))]))[0]) for k in starts]
    low = [h for h in hashes if h < 2**61]
    return {h >> 29 for h in low} or {h >> 32 for h in sorted(hashes)[:1]}


def test_documents_beside_their_edited_texts(spark, scratch):
    texts = [t or "" for t in made_up_texts(8, 25)] + ["é" * 7, "日本語" * 30]
    rows(spark, texts).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, scratch).collect()}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for k, text in enumerate(texts):
        after, quarter = texts[(k + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        own, others = plain_fingerprint(text), [plain_fingerprint(edited), plain_fingerprint(after)]
        assert (got[k].n_chars, got[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert {int(got[k].fingerprint[i : i + 8], 16) for i in range(0, len(got[k].fingerprint), 8)} == own
        assert [got[k].near_edited, got[k].near_next] == pytest.approx([alike(own, other) for other in others])


class PlainModel:
    """Backoff over all n-grams of up to three words, from dictionaries; "" is the end of a text."""

    def __init__(self, texts):
        self.counts, self.after = Counter(), defaultdict(set)
        for text in texts:
            words = ["", *(text or "").lower().split(), ""]
            for i in range(1, len(words)):
                for gram in {(words[i],), tuple(words[i - 1 : i + 1]), tuple(words[max(i - 2, 0) : i + 1])}:
                    self.counts[gram] += 1
                    self.after[gram[:-1]].add(gram[-1])
        self.events = sum(self.counts[w,] for w in self.after[()]) + len(self.after[()]) + 1

    @cache
    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / self.events
        if self.counts[*context, word]:
            return (self.counts[*context, word] - 0.5) / self.counts[context]
        return self.price(context) * self.probability(context[1:], word)

    @cache
    def price(self, context):
        seen = self.after.get(context, ())
        left = 1 - sum((self.counts[*context, w] - 0.5) / self.counts[context] for w in seen)
        return left / (1 - sum(self.probability(context[1:], w) for w in seen)) if seen else 1

    def score(self, text):
        words = ["", *(text or "").lower().split(), ""]
        return sum(math.log10(self.probability(tuple(words[max(i - 2, 0) : i]), words[i])) for i in range(1, len(words)))


def test_likeness_of_short_texts_with_an_edited_end(spark):
    """Invented texts of 120 letters, of which the first three quarters stay."""
    draw = random.Random(11)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    pairs = [(kept + letters(30), kept + letters(30)) for kept in (letters(90) for _ in range(200))]
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = [r.near for r in spark.createDataFrame(pairs, "a string, b string").select(near.alias("near")).collect()]
    assert min(got) > 0 and sum(got) / len(got) == pytest.approx(75 / 135, abs=0.05)


def test_model_probabilities_add_up_to_one(spark):
    """After any beginning, over all known words, the end of the text, and one unseen word."""
    texts = ["a b c", "a b d", "a b c", "b c a", "d", None]
    model = PlainModel(texts)
    begins = [(), ("a",), ("a", "b"), ("unseen", "b"), ("b", "c"), ("d", "d")]
    for begin in begins:
        context = ("", *begin)[-2:]
        assert sum(model.probability(context, w) for w in ["a", "b", "c", "d", "", "unseen"]) == pytest.approx(1, abs=1e-6)
    new = [" ".join([*begin, w]) for begin in begins for w in ["a", "b", "c", "d", "", "unseen"]]
    scored = language_model.text_scores(rows(spark, texts + new), F.col("doc_id") < len(texts)).collect()
    assert len(scored) == len(texts + new)
    for row in scored:
        assert row.lm.score == pytest.approx(model.score((texts + new)[row.doc_id]), abs=1e-9)


def test_model_has_rare_words_and_ngrams_of_a_large_corpus(spark):
    """Invented texts of more than 100,000 tokens, most of whose n-grams occur once or twice."""
    texts = made_up_texts(3, 4000, words=60, vocabulary=3000)
    model = PlainModel(t for k, t in enumerate(texts) if k % 5)
    assert model.events > 110_000
    scored = language_model.text_scores(rows(spark, texts), F.col("doc_id") % 5 > 0).collect()
    assert len(scored) == len(texts)
    for row in scored:
        words = [*(texts[row.doc_id] or "").lower().split(), ""]
        assert (row.lm.n_tokens, row.lm.n_known) == (len(words), sum(model.counts[w,] > 0 for w in words))
        assert row.lm.base == pytest.approx(sum(math.log10(model.probability((), w)) for w in words), abs=1e-8)
        assert row.lm.score == pytest.approx(model.score(texts[row.doc_id]), abs=1e-8)


def test_model_reads_long_texts_in_strips_and_keeps_other_columns(spark):
    """Texts longer than a strip, repeated and missing ones, beside columns with the names that the model uses."""
    texts = made_up_texts(6, 30, words=900, vocabulary=40) + ["a " * 5000, "a " * 5000, None]
    model = PlainModel(t for k, t in enumerate(texts) if k % 3)
    names = ["score", "keys", "learnt", "contexts", "own_0", "a.b", "lm"]
    documents = rows(spark, texts).select("*", *(F.struct(F.col("doc_id").alias("at")).alias(n) for n in names))
    scored = language_model.text_scores(documents, F.col("doc_id") % 3 > 0)
    assert scored.columns == ["doc_id", *names]
    got = scored.collect()
    assert len(got) == len(texts)
    for row in got:
        assert all(row[n].at == row.doc_id for n in names[:-1])
        assert row.lm.score == pytest.approx(model.score(texts[row.doc_id]), rel=1e-9)
    nothing = language_model.text_scores(rows(spark, texts).limit(0), F.lit(True))
    assert nothing.collect() == []


def test_scores_of_documents(spark, scratch):
    texts = made_up_texts(7, 60)
    rows(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    held_out = [zlib.crc32(str(k).encode()) % 7 == 2 for k in range(len(texts))]
    model = PlainModel(t for t, out in zip(texts, held_out) if not out)
    got = language_model.document_scores(spark, scratch).collect()
    assert len(got) == len(texts)
    for row in got:
        words = [*(texts[row.doc_id] or "").lower().split(), ""]
        known = sum(model.counts[w,] > 0 for w in words)
        total = sum(model.counts[w,] for w in model.after[()])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[row.doc_id], len(words), known, total)
        base = sum(math.log10((model.counts[w,] + 1) / (total + len(model.after[()]) + 1)) for w in words)
        assert (row.base_score, row.score) == pytest.approx((base, model.score(texts[row.doc_id])), abs=1e-8)


def test_warc_records_of_odd_responses(spark, scratch):
    page = b"<title>T &amp; U</title><script>no()</script><p>One<b>two</b><br>three <a href='/x?a=1&amp;b=2'>l</a>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: s\r\n\r\n" + page
    head = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
            b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: " + str(len(http)).encode() + b"\r\n\r\n")
    records = [bytearray(head + http + b"\r\n\r\n"), None, bytearray(b""), bytearray(b"WARC/1.0\r\nWARC-Type: request\r\n\r\n"),
               bytearray(b"WARC/1.0\r\nWARC-Type: response\r\n\r\n")]
    derived = warc.derive_records(spark.createDataFrame(list(enumerate(records)), "page_id bigint, record binary"))
    got = derived.orderBy("page_id", F.desc("record_type")).collect()
    assert [r.problem for r in got] == [None, None, "no WARC record", "no WARC record", "no response", "no identifier"]
    assert got[1].text == "T & U\nOnetwo\nthree l" and got[1].refers_to == "<urn:uuid:1>" and got[1].source_digest == "sha1:ABC"
    assert "http-server: s" in got[0].text and "outlink: /x?a=1&b=2" in got[0].text
    warc.write_warc(derived, os.path.join(scratch, "out"))
    written = b"".join(open(os.path.join(scratch, "out", f), "rb").read() for f in os.listdir(os.path.join(scratch, "out")) if f.startswith("part"))
    assert sorted(written.decode().split("WARC/1.1\r\n")[1:]) == sorted(r.record[10:] for r in got[:2])


def test_warc_headers_and_codings_of_responses():
    """Responses made up for the test, some of them damaged on purpose."""
    page = "<p>Grüße</p>".encode() * 3000
    text = "\n".join(["Grüße"] * 3000)
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(part), part) for part in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    noise = random.Random(1).randbytes(20000).hex().encode()
    damaged = gzip.compress(page + noise)[:-9000]

    def derived(payload, *headers):
        http = "\r\n".join(["HTTP/1.1 200 OK", "Set-Cookie: a=1", "Set-Cookie: b=2", "X-Empty:", *headers]).encode() + b"\r\n\r\n" + payload
        head = ("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Truncated: length\r\n"
                f"WARC-IP-Address: 192.0.2.1\r\nContent-Length: {len(http)}\r\n\r\n")
        return warc.derived_records(head.encode() + http + b"\r\n\r\n")

    metadata, conversion = derived(chunks, "Transfer-Encoding: chunked", "Content-Encoding: gzip")
    for line in ("http-set-cookie: a=1", "http-set-cookie: b=2", "http-x-empty: ", "source-warc-truncated: length", "source-warc-ip-address: 192.0.2.1"):
        assert f"{line}\r\n" in metadata["text"]
    assert (conversion["text"], conversion["problem"]) == (text, None)
    for coding, payload in (("deflate", zlib.compress(page)), ("deflate", zlib.compress(page)[2:-4]), ("x-gzip", packed + gzip.compress(b"")),
                            ("br", pa.compress(page, "brotli", asbytes=True)), ("zstd", pa.compress(page, "zstd", asbytes=True))):
        assert [(r["text"], r["problem"]) for r in derived(payload, f"Content-Encoding: {coding}")[1:]] == [(text, None)]
    for header, payload, problem in (("Content-Encoding: gzip", page, "no gzip data"), ("Transfer-Encoding: chunked", page, "no chunks"),
                                     ("Content-Encoding: gzip", damaged, "gzip data ends early")):
        metadata, conversion = derived(payload, header)
        assert metadata["problem"] == conversion["problem"] == problem and conversion["text"].startswith(text)
    assert derived(page, "Content-Encoding: made-up")[1]["problem"] == "unknown coding made-up"


def test_damaged_pages_take_no_longer():
    whole = "<title>A &amp; B</title><!-- no --><p>one<script>x</SCRIPT >two<br>three <b>four</b><a class=x href='/y'>five</a>"
    assert warc.page_text(whole).split("\n") == ["A & B", "one two", "three fourfive"]
    assert (warc._title(whole), warc._links(whole)) == ("A &amp; B", ["/y"])
    for unclosed in ("<script>", "<!--", "<a ", "<title>", "<b", "<br"):
        page = unclosed * (3_000_000 // len(unclosed))
        for page in (page, page + ">", page + "<br>"):
            began = time.perf_counter()
            warc.page_text(page), warc._title(page), warc._links(page)
            assert time.perf_counter() - began < 20
