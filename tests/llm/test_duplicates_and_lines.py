import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm import decontamination, line_templates, near_duplicates
from gavel.llm.base import mix, settled, words
from gavel.llm.components import components


def prose(rng, n):
    """Made-up words, unlike any other text."""
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def similarity(a, b):
    def shingles(text):
        w = words(text)
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))

    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_signatures_estimate_the_weighted_similarity():
    rng, agree, true = np.random.default_rng(5), [], []
    for turn in range(60):
        keys = mix(rng.integers(0, 2 ** 62, 50).astype(np.uint64))
        a, b = rng.integers(1, 9, 50), rng.integers(1, 40, 50)
        best = near_duplicates.signatures(np.repeat([0, 1], 50), np.concatenate([keys, keys]),
                                          np.concatenate([a, b]), 2)
        agree.append((best[0] == best[1]).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree) - np.mean(true)) < 0.02


def test_classes_are_those_of_brute_force(spark):
    rng, texts = random.Random(6), [None, "", "!!", "one two", "one two", "One, two."]
    for _ in range(12):
        base = prose(rng, rng.choice([30, 80, 200])).split()
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    want = {i: i for i in range(len(texts))}
    for i in range(3, len(texts)):
        for j in range(3, i):
            if similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = {k: low if v == high else v for k, v in want.items()}
    assert got == want
    kept = near_duplicates.keep_one_of_each_class(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_pairs_in_crowded_buckets_are_found(spark):
    rng = random.Random(12)
    base, texts = prose(rng, 104).split(), []
    for i in range(150):  # many texts, most of them a little too far from each other
        w = list(base)
        for k in rng.sample(range(4, 100, 5), 3):
            w[k] = prose(rng, 1)
        texts.append(" ".join(w))
        if i % 10 == 0:
            texts.append(" ".join([*w[:-1], "end"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    sets = docs.select("key", near_duplicates.shingle_set("text").alias("elements"))
    members = docs.selectExpr("key", "key div 3 as class")
    pairs = near_duplicates._by_rare_shingles(members, sets, 0.8).distinct()
    found = {(min(r), max(r)) for r in near_duplicates._alike(pairs, sets, 0.8).collect()}
    want = {(i, j) for j in range(len(texts)) for i in range(j) if i // 3 != j // 3 and similarity(texts[i], texts[j]) >= 0.8}
    assert want and found == want and len(want) < len(texts) ** 2 / 4


def test_texts_that_differ_a_little_too_much_do_not_meet(spark):
    rng = random.Random(15)
    base, texts = prose(rng, 104).split(), []
    for _ in range(60):
        w = list(base)
        for k in rng.sample(range(4, 100, 5), 3):
            w[k] = prose(rng, 1)
        texts.append(" ".join(w))
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    sets = docs.select("key", near_duplicates.shingle_set("text").alias("elements"))
    first = near_duplicates._first_shingles(docs.selectExpr("key", "key as class"), sets, 0.8)
    assert first.count() >= 60 and first.where("short").isEmpty()
    assert first._jdf.queryExecution().sparkPlan().toString().count("Join") == 1  # shingles are counted without a join


def test_one_of_repeated_rows_is_kept(spark):
    rng = random.Random(13)
    a, b, c = (prose(rng, 40) for _ in range(3))
    rows = [(1, a)] * 5 + [(None, b)] * 4 + [(2, b), (3, c), (4, None), (4, None), (None, "!"), (None, "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = near_duplicates.keep_one_of_each_class(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(1, a), (None, b), (3, c), (4, None), (4, None), (None, "!"), (None, "!")])
    assert near_duplicates.near_duplicate_classes(docs).where("kept").count() == len(kept)


@pytest.mark.parametrize("in_task", [10, 250_000])
def test_components_of_paths_and_stars(spark, monkeypatch, in_task):
    monkeypatch.setattr("gavel.llm.components.LINKS_IN_TASK", in_task)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_few_links_stay_in_one_partition(spark, monkeypatch):
    parts = []

    def counted(df):
        out = settled(df)
        parts.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr("gavel.llm.components.settled", counted)
    components(spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long"))
    assert len(parts) > 2 and set(parts[1:]) == {1}


def test_settled_rows_leave_no_exchange_on_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def exchanged():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = exchanged()
    rows = settled(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    for _ in range(50):
        if not exchanged() - before:
            break
        time.sleep(0.2)
    assert not exchanged() - before
    assert {tuple(r) for r in rows.collect()} == {(k, 100) for k in range(10)}


def test_passages_with_substitutions_are_found(spark):
    rng = random.Random(7)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 13, 12, 7, 5, 4])] + [(9, None)]
    rows = [(100, None), (101, ""), (102, prose(rng, 300))]
    for item, text in items[:-1]:
        w = text.split()
        for k in range(0, len(w), 7):
            if len(w) >= 10:
                w[k] = "other"
        rows.append((item, f"{prose(rng, 20)} {' '.join(w).upper()} {prose(rng, 20)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(5)]
    assert all(r.start == 20 for r in found)
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_any_two_words_of_an_item_may_differ():
    rng = random.Random(11)
    for n in (10, 11, 12, 13):
        item = prose(rng, n)
        block = decontamination.Items([(1, item)])
        for pair in combinations(range(n), 2):
            w = ["other" if i in pair else x for i, x in enumerate(item.split())]
            found = block.search(f"{prose(rng, 20)} {' '.join(w)} {prose(rng, 20)}")
            assert [(f["start"], f["matched"]) for f in found] == [(20, n - 2)], (n, pair)


def test_recurring_lines_go_and_copies_keep_theirs(spark):
    rng, rows = random.Random(8), []
    notice = "This notice was printed for reader number"
    for i in range(30):
        rows.append((i, f"{prose(rng, 12)}\n{notice} {i}\n{prose(rng, 9)}", "own"))
    copied = "\n".join(prose(rng, 8) for _ in range(4))
    rows += [(100 + i, copied, "copy") for i in range(30)]
    rows += [(200, None, "null"), (201, "", "empty"), (202, f"{notice} 7", "only"), (None, "no id", "id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = line_templates.drop_recurring_lines(docs).collect()
    assert len(got) == len(rows)
    texts = {r.doc_id: (r.text, r.n_dropped, r.lines) for r in got}
    for doc, text, kind in rows:
        if kind == "own":
            first, _, last = text.split("\n")
            assert texts[doc] == (f"{first}\n{last}", 1, kind)
        else:
            assert texts[doc] == (text, 0, kind)


def test_a_group_of_copies_shields_no_line(spark):
    rng, footer = random.Random(14), "Read our terms before you print this page"
    pages = [f"{prose(rng, 12)}\n{prose(rng, 9)}" for _ in range(40)]
    copied = [prose(rng, 30) for _ in range(4)]
    for _ in range(100):  # each with a word edited in two of its lines
        lines = [x.split() for x in copied]
        for line in rng.sample(lines, 2):
            line[rng.randrange(30)] = prose(rng, 1)
        pages.append("\n".join(map(" ".join, lines)))
    docs = spark.createDataFrame([(i, f"{p}\n{footer}") for i, p in enumerate(pages)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == dict(enumerate(pages))
