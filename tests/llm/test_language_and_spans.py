import hashlib
import os
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from gavel.llm import fingerprints, language_id, personal_data, resharding

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def listed(text):
    found = [(m.start(), i, m.end(), k) for i, k in enumerate(KINDS) for m in re.finditer(KINDS[k], text or "")
             if passes(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_spans_match_the_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    texts = [None, "", "é a.b@c.d.e_f@g.h, @x.y a@b", "1.2.3.4.5 300.1.1.1 001.2.3.255", "7" * 20_000,
             "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (743) 555-3824 +12 -- +1 22", "@" * 500,
             "a" * 50_000 + " b@c.de", "😀 x@y.zz 😀 10.0.0.1", "IBAN GB82 WEST 1234 5698 7654 32 is fine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    names = personal_data.KINDS
    for i, text in enumerate(texts):
        base = ",".join(f"{names[s.kind]}:{s.start}:{s.end}" for s in rows[i].found if s.kind < 4)
        assert base == listed(text), text and text[:40]
        assert len(rows[i].scores) == len(rows[i].found)
    assert [s.kind for s in rows[10].found] == [4] and rows[10].scores == [1.0]


def test_every_kind_is_counted_by_itself(spark, tmp_path):
    # All addresses and numbers are made up for the test.
    texts = ["a@b.cd, 1.2.3.4 and 5.6.7.8", "card 4111 1111 1111 1111", "+1 (743) 555-3824 a@b.cd e@f.gh i@j.kl", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = personal_data.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [
        (1, 2, 0, 0), (0, 0, 1, 0), (3, 0, 0, 1), (0, 0, 0, 0)]


def test_words_after_an_iban_are_no_part_of_it(spark):
    # Well-known sample numbers, in sentences made up for the test.
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"]
    rest = [" BIC COBADEFFXXX", " SWIFT", ", OK", "", " FR14 2004 1010 0505 0001 3M02 606"]
    texts = [f"Pay to {iban}{r}" for iban in ibans for r in rest]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        found = [texts[r.doc_id][s.start:s.end] for s in r.found if s.kind == 4]
        after = rest[r.doc_id % len(rest)].strip()
        assert found == [ibans[r.doc_id // len(rest)], *([after] if after.startswith("FR") else [])]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang", "text")
    found = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and text is not null")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_every_labelled_document_counts(spark):
    # Texts made up for the test: one in 500 has letters of its own.
    texts = ["zyx wvu " * 30 if i % 500 == 7 else "the cat and the dog " * 12 for i in range(5000)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    total = sum(language_id.text_vector(t) * texts.count(t) for t in set(texts))
    assert abs(model["en"] - total / (total @ total) ** 0.5).max() < 1e-12
    # The median lies between 2,501 good texts and 2,499 bad ones, so a part of them could miss it.
    docs = docs.withColumn("text", F.when(F.col("doc_id") < 2501, texts[0]).otherwise(texts[7]))
    scores = sorted(r[0] for r in docs.select(language_id.language(F.col("text"), model)["score"]).collect())
    assert language_id.least_scores(docs, model) == {"en": language_id.FLOOR * scores[2499]}


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, None, "en"), (3, "12 !", None),
                                  (4, "", "xx")], "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    got = docs.select("doc_id", language_id.language(F.col("text"), model).alias("f")).collect()
    assert [(r.f.lang, r.f.score > 0) for r in sorted(got)] == [("en", True)] + [("und", False)] * 3
    kept = language_id.drop_unknown_language(spark, docs.withColumn("language", F.lit(1)), "")
    assert [(r.doc_id, r.language) for r in kept.collect()] == [(1, 1)]


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", None), (2, None, None), (3, "12 !", None)],
                                 "doc_id long, text string, lang string")
    kept = language_id.drop_unknown_language(spark, docs, "")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_only_long_texts_unlike_any_language_go(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    # Made up for the test: a noise text, and a clean one of few letters.
    odd = spark.createDataFrame([(-1, "qxzj " * 200, None), (-2, "The of.", None)], docs.schema)
    kept = {r.doc_id for r in language_id.drop_unknown_language(spark, docs.union(odd), "").collect()}
    assert -1 not in kept and -2 in kept
    for r in docs.where("text is not null").collect():
        words = r.text.split()
        if len(set(words)) > 0.6 * len(words) and any(c.isalpha() for c in r.text):
            assert r.doc_id in kept, r.text[:80]


def test_next_texts_and_fingerprints(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()
    texts = {r.doc_id: r.text or "" for r in rows}
    ids = sorted(texts)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    got = fingerprints.document_fingerprints(spark, odd).collect()
    assert sorted(r.doc_id for r in got) == ids
    for r in got:
        own, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
        edited = own[:len(own) - half] + texts[after[r.doc_id]][:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(own)
    prints = {}
    for r in got:
        assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    assert sum(r.near_edited for r in got) > sum(r.near_next for r in got) + 0.1 * len(got)


def test_documents_list_their_near_fingerprints(spark, tmp_path):
    base = [f"w{i * i % 977}" for i in range(1500)]
    texts = [(i, " ".join([*base[:9 * i], f"other{i}", *base[9 * i + 1:]])) for i in range(120)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    prints = {r.fingerprint for r in rows}
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id % 50:
            assert r.near is None
        else:
            far = [((int(r.fingerprint, 16) ^ int(p, 16)).bit_count(), p) for p in prints]
            assert [tuple(n) for n in r.near] == sorted(x for x in far if 1 <= x[0] <= 3)
    assert any(r.near for r in rows)


def test_permuted_tables_find_every_near_fingerprint(spark):
    import random

    rng = random.Random(9)
    prints = []
    for _ in range(40):
        base = rng.getrandbits(64)
        prints += [base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (0, 0, 1, 2, 3, 4, 5)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {(r.fingerprint, r.near): r.distance for r in fingerprints.fingerprints_within(table, table).collect()}
    far = {(a, b): (a ^ b).bit_count() if (a ^ b) >= 0 else 64 - (~(a ^ b)).bit_count() for a in signed for b in signed}
    assert got == {k: d for k, d in far.items() if 1 <= d <= 3}


def test_resharding_is_even_gapless_and_moves_little(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = resharding.reshard(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(shards) == 24 and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert sum(r["size"] for r in rows if r.shard != r.old_shard) < 0.36 * sum(sizes)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "x")], "doc_id long, text string")
    assert resharding.reshard(odd).count() == 4 and resharding.reshard(odd.limit(0)).count() == 0


def test_rewritten_shards_hold_every_row(spark, tmp_path):
    rows = [(i % 50 or None, f"text {i % 70}" if i % 9 else None) for i in range(400)] + [(None, "")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("own"))
    placed = resharding.reshard(docs, 3, 5, str(tmp_path / "out")).collect()
    written = spark.read.parquet(str(tmp_path / "out")).collect()
    assert Counter((r.doc_id, r.text, r.shard) for r in written) == Counter((*r, "own") for r in rows)
    assert Counter((r.doc_id, zlib.crc32((r.text or "").encode()), r._shard) for r in written) == \
        Counter((r.doc_id, r.text_crc32, r.shard) for r in placed)
    assert Counter((r.doc_id, r["size"]) for r in placed) == Counter((i, 8 + len(t or "")) for i, t in rows)


def test_flow_is_cheapest():
    import itertools

    import numpy as np

    rng = np.random.default_rng(10)
    for _ in range(20):
        cost = rng.integers(0, 9, (2, 3)).astype(float)
        flow = resharding.least_cost_flow([3, 4], [3, 2, 4], cost)
        assert flow.sum(axis=1).tolist() == [3, 4] and (flow.sum(axis=0) <= [3, 2, 4]).all()
        options = [np.array([a, b]) for a in itertools.product(range(4), repeat=3) if sum(a) == 3
                   for b in itertools.product(range(5), repeat=3) if sum(b) == 4]
        assert (flow * cost).sum() == min((o * cost).sum() for o in options if (o.sum(axis=0) <= [3, 2, 4]).all())
