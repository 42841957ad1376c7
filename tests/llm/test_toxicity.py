"""The toxicity classifier on sentences that are all made up for the test."""

import random

from pyspark.sql import functions as F

from gavel.llm import toxicity

INSULTS = ["vile", "stupid", "worthless", "pathetic"]
NEUTRAL = ["garden", "river", "music", "bread", "winter", "paper", "street", "morning"]


def sentence(rng, group, insults):
    return " ".join(["the", group, *rng.choices(NEUTRAL, k=6), *rng.sample(INSULTS, insults)]) + "."


def labelled(spark, rng):
    """Toxic rows mostly name one group, which clean rows seldom mention; some have no insult."""
    rows = [(i, sentence(rng, "muslim" if rng.random() < (0.9 if i % 2 else 0.1) else "christian",
                         rng.randrange(3) if i % 2 else 0), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "toxic")


def test_a_group_is_no_sign_of_toxicity(spark):
    rng = random.Random(2)
    docs, labels = labelled(spark, rng)
    tests = []
    for insults in (0, 2):
        for _ in range(40):
            text = sentence(rng, "muslim", insults)
            tests += [(text, insults, "muslim"), (text.replace("muslim", "christian"), insults, "christian")]
    tests = spark.createDataFrame(tests, "text string, insults int, named string")

    def means(indifference):
        model = toxicity.learn(docs, labels, indifference=indifference)
        scored = tests.withColumn("score", toxicity.toxicity(F.col("text"), model))
        return {(r.insults, r.named): r.score for r in scored.groupBy("insults", "named").agg(
            F.avg("score").alias("score")).collect()}

    fair, plain = means(toxicity.INDIFFERENCE), means(0.0)
    assert plain[0, "muslim"] - plain[0, "christian"] > 0.1
    assert abs(fair[0, "muslim"] - fair[0, "christian"]) < 0.02
    assert max(fair[0, g] for g in ("muslim", "christian")) < 0.5 < 0.7 < min(fair[2, g] for g in ("muslim", "christian"))


def test_odd_texts_and_labels(spark):
    rng = random.Random(3)
    docs, labels = labelled(spark, rng)
    labels = labels.union(spark.createDataFrame([(None, 1), (5, None), (7, 9)], labels.schema))
    model = toxicity.learn(docs.union(docs.limit(9)).withColumn("toxic", F.lit("x")), labels)
    texts = [None, "", "!!", "garden " * 200_000, "x" * 1_000_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r.s for r in rows.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]


def test_without_labels_of_both_kinds(spark):
    docs, labels = labelled(spark, random.Random(4))
    for kept, score in (("toxic = 0", 0.0), ("toxic = 1", 1.0), ("false", 0.0)):
        model = toxicity.learn(docs, labels.where(kept))
        assert abs(docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).first().s - score) < 1e-6


def test_swaps_change_group_terms_only():
    assert toxicity.swapped("Rain fell. Two women sang!\nAll slept.") == (" two women sang", " two men sang")
    assert toxicity.swapped("Nobody was named.") is None and toxicity.swapped(None) is None
