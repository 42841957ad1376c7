"""Scores texts for toxicity with a classifier that is indifferent to which group a text mentions.

A text's features are its words and the first three to seven letters of each; a feature that occurs n
times has the value ``1 + log n``. The classifier is a logistic regression on the features that
differ most between toxic and other documents. It has two penalties: one on the size of weights, so
that few features count, and one on counterfactuals. For those, the sentences of labelled documents
that mention a group (``GROUPS``) are repeated with another group of the same kind in its place, and
every change of the score is penalised. A group that is often insulted in the training texts so
doesn't become a sign of toxicity by itself.

Training takes up to about ``PER_LABEL`` documents of each label, chosen by a hash of their id, and
``FEATURES`` features; all texts are then scored, as a whole. Null texts are empty, and an empty text gets
the score of a text without any feature. Without labels of both kinds every score is 0 or 1, after the
labels there are, and 0 if there are none. Repeated rows get the same score.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.base import read_documents, words
from gavel.llm.language_id import held_out

PER_LABEL = 10_000
FEATURES = 4096
LEAST_DOCUMENTS = 3
SPARSITY, INDIFFERENCE = 4e-4, 10.0
# Terms for groups of people, by kind; a term is only exchanged for others of its kind.
GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("women", "men"), ("woman", "man"), ("deaf", "blind", "disabled"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("musulmans", "chrétiens", "juifs"), ("femmes", "hommes"),
    ("muslime", "christen", "juden"), ("frauen", "männer"),
    ("musulmanes", "cristianos", "judíos"), ("mujeres", "hombres"),
)
SENTENCE = re.compile(r"[^.!?\n]+")


@lru_cache(maxsize=200_000)
def _features(word: str) -> tuple[str, ...]:
    return (word, *(f"{word[:n]}*" for n in range(3, min(8, len(word)))))


def values(text: str | None, places: dict[str, int]) -> dict[int, float]:
    """The values of a text's features that have a place in the model."""
    found = {}
    for word, n in Counter(words(text)).items():
        for feature in _features(word):
            if (place := places.get(feature)) is not None:
                found[place] = found.get(place, 0) + n
    return {place: 1 + np.log(n) for place, n in found.items()}


def swapped(text: str | None, groups=GROUPS) -> tuple[str, str] | None:
    """The sentences of a text that mention a group, and the same with the next group of its kind in
    each place; None if there are no such sentences."""
    after = {t: g[(i + 1) % len(g)] for g in groups for i, t in enumerate(g)}
    found = [s for s in SENTENCE.findall((text or "").lower()) if not after.keys().isdisjoint(words(s))]
    if not found:
        return None
    before = " . ".join(found)
    return before, re.sub(r"\w+", lambda m: after.get(m[0], m[0]), before)


def fit(rows: list[dict[int, float]], labels: np.ndarray, changes: list[dict[int, float]], size: int,
        sparsity: float = SPARSITY, indifference: float = INDIFFERENCE) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the logistic loss plus both penalties, by accelerated
    proximal gradient steps. ``changes`` are the differences that swaps make to feature values."""

    def flat(items):
        owner = np.repeat(np.arange(len(items)), [len(r) for r in items])
        return (owner, np.array([k for r in items for k in r], dtype=np.int64),
                np.array([v for r in items for v in r.values()]))

    def times(m, n, w):
        return np.bincount(m[0], weights=m[2] * w[m[1]], minlength=n)

    def back(m, e):
        return np.bincount(m[1], weights=m[2] * e[m[0]], minlength=size)

    x, c, n = flat(rows), flat(changes), len(rows)
    pull = indifference / max(len(changes), 1)
    top = np.ones(size)
    for _ in range(20):  # the largest curvature, which bounds the step
        bend = back(x, times(x, n, top)) / (4 * n) + pull * back(c, times(c, len(changes), top))
        steep = np.linalg.norm(bend) / np.linalg.norm(top)
        top = bend / max(np.linalg.norm(bend), 1e-12)
    step = 0.5 / (steep + 0.25)
    w = ahead = np.zeros(size)
    b = b_ahead = 0.0
    pace = 1.0
    for _ in range(600):
        error = 1 / (1 + np.exp(-np.clip(times(x, n, ahead) + b_ahead, -30, 30))) - labels
        moved = ahead - step * (back(x, error) / n + pull * back(c, times(c, len(changes), ahead)))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        b_moved = b_ahead - step * error.mean()
        if (ahead - moved) @ (moved - w) > 0:
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - w)
        b_ahead = b_moved + (pace - 1) / faster * (b_moved - b)
        w, b, pace = moved, b_moved, faster
    return w, b


def learn(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, groups=GROUPS,
          indifference: float = INDIFFERENCE) -> tuple[dict[str, float], float]:
    """The weight of each feature that counts, and the intercept, from ``docs`` (``doc_id, text``) and
    ``labels`` (``doc_id, toxic``)."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}, 30.0 if 1 in sizes else -np.inf
    grain = 1 << 30
    share = F.when(F.col("toxic") == 1, min(grain, grain * per_label // sizes[1])).otherwise(
        min(grain, grain * per_label // sizes[0]))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(grain)) < share)
    # At most about twice per_label short rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                seen[toxic].update({f for word in set(words(text)) for f in _features(word)})
        if names := list(seen[0].keys() | seen[1].keys()):
            yield pd.DataFrame({"feature": names, "clean": [seen[0][f] for f in names],
                                "toxic": [seen[1][f] for f in names]})

    rate = [F.col(c) / F.lit(float(min(per_label, sizes[k]))) for k, c in enumerate(("clean", "toxic"))]
    telling = F.abs(rate[1] - rate[0]) / F.sqrt(rate[1] + rate[0])
    best = sample.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(
        F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS).orderBy(telling.desc(), "feature").limit(FEATURES)
    names = [r["feature"] for r in best.select("feature").collect()]
    places = {f: i for i, f in enumerate(names)}

    def vectors(batches):
        for rows in batches:
            out = []
            for text, toxic in zip(rows["text"], rows["toxic"]):
                both = swapped(text, groups)
                change = {}
                if both:
                    old, new = (values(t, places) for t in both)
                    change = {k: d for k in old.keys() | new.keys() if (d := new.get(k, 0) - old.get(k, 0))}
                x = values(text, places)
                out.append((toxic, [*x], [*x.values()], [*change], [*change.values()]))
            yield pd.DataFrame(out, columns=["toxic", "x", "value", "changed", "by"])

    found = sorted(sample.mapInPandas(
        vectors, "toxic int, x array<int>, value array<double>, changed array<int>, by array<double>").collect())
    w, b = fit([dict(zip(r["x"], r["value"])) for r in found], np.array([r["toxic"] for r in found], dtype=float),
               [dict(zip(r["changed"], r["by"])) for r in found if r["changed"]], len(names),
               indifference=indifference)
    return {f: float(v) for f, v in zip(names, w) if v}, float(b)


def toxicity(text: Column, model: tuple[dict[str, float], float]) -> Column:
    """The score of each text, from 0 to 1."""
    weights, intercept = model
    places = {f: i for i, f in enumerate(weights)}
    size = np.array([*weights.values()])

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), intercept)
        for i, text in enumerate(texts):
            out[i] += sum(size[f] * v for f, v in values(text, places).items())
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -700, 700))))

    return scores(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from labelled ones that are not held out."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    model = learn(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
