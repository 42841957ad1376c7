"""Phrase mining against a plain count of every phrase. All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from gavel.llm import phrases


def brute_force(docs, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = {}
    for (lang, p), a in frequent.items():
        if any(la == lang and len(q) > len(p) and 100 * b >= 80 * a
               and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
               for (la, q), b in frequent.items()):
            continue
        score, k = min((2000000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
        out.setdefault(lang, []).append(
            (-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i, p.decode(), -a, l, r, totals[lang], -score) for lang, found in out.items()
            for i, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


def test_phrases_are_those_of_a_plain_count(spark):
    rng = random.Random(3)
    vocabulary = ["The", "the", "of", "ÄRA", "ära", "x\x1cy", "new", "york", "city", "hall", "a", "𝒳", "é"]
    docs = [(None, "en"), ("", None), (" \t ", "en"), ("one", "fr"), ("a a a a a a a.a a", None), ("...", "de")]
    for i in range(300):
        words = rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randrange(60))
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "; "]) for w in words)
        docs.append((text + "new york city hall" * (i % 3), rng.choice(["en", "fr", None, "und"])))
    docs += docs[:40]
    df = spark.createDataFrame(docs, "text string, lang string").repartition(5)
    for least, top in ((5, 40), (30, 2000)):
        got = {tuple(r) for r in phrases.collocations(df, least, top).collect()}
        assert got == brute_force(docs, least, top) and got


def test_phrases_do_not_depend_on_the_size_of_shards(monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdef", k=50)) + ". " + " ".join(rng.choices("ab", k=900)) for _ in range(9)]

    def counted():
        total = Counter()
        for _, ids, words in phrases.shards([pd.DataFrame({"lang": "en", "text": texts})]):
            for size, at, n in phrases.phrase_counts(np.append(ids, 0), 4):
                total.update({" ".join(words[ids[i:i + size]]): int(c) for i, c in zip(at, n)})
        return total

    whole = counted()
    monkeypatch.setattr(phrases, "SHARD_BYTES", 64)
    assert counted() == whole and len(whole) > 100


def test_no_documents_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string, phrase int")).count() == 0


def test_pairs_are_added_up_over_tasks(spark):
    from gavel.llm.phrases import frequent_pairs

    # Texts made up for the test: "a b" occurs 300 times, "c d" 299 times.
    docs = spark.createDataFrame([("en", "a b. c d")] * 299 + [("en", "a b")], "lang string, text string").repartition(5)
    bits = [int(frequent_pairs(docs, least).view("uint8").astype(bool).sum()) for least in (299, 300, 301)]
    assert bits == [2, 1, 0]
