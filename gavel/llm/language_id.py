"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, drawn from its code point. A trigram's vector is
the product of its letters' vectors, each permuted (rotated) by its place, so that the order of
letters matters; a text's vector is the sum of its trigrams' vectors; a language's prototype is
the sum over its training texts. A text gets the language whose prototype has the largest cosine
with its own vector.

Prototypes are learned from every labelled document, where it is read; only the sums travel. Every
document is then classified by its whole text. Texts that are null or have no letter are ``und`` with score 0. Ties go to the first
language in alphabetical order.

To keep only text in a known language, a cosine is judged against those of labelled documents that
training never saw: a text goes if its cosine is less than ``FLOOR`` of the median of its language,
taken over all of them.
At 0.5, 165 of 10,000 documents in four languages went, and all of them were words or phrases
repeated over and over; running prose stayed. Texts of fewer than ``LEAST_LETTERS`` letters have low
cosines however clean they are, so they always stay, and so does every text with letters when there
are no labels to learn from.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.base import mix, read_documents, unused

DIMENSIONS = 1024
LETTERS = 4096
UNKNOWN = "und"
FLOOR, LEAST_LETTERS = 0.5, 200


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """For each of three places, the permuted vectors of all letters. Code points share
    ``LETTERS`` vectors, far more than any alphabet has letters; row 0 is the word break."""
    bits = mix(np.arange(LETTERS * DIMENSIONS // 64, dtype=np.uint64))
    signs = np.unpackbits(bits.view(np.uint8)).reshape(LETTERS, DIMENSIONS)
    base = signs.astype(np.int8) * 2 - 1
    return np.stack([np.roll(base, 2 - place, axis=1) for place in range(3)])


def text_vector(text: str | None) -> np.ndarray | None:
    """The bundle of a text's trigrams, as whole numbers; None if it has no letter."""
    if not text:
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _is_letter()[points]
    if not letter.any():
        return None
    codes = np.where(letter, 1 + points % (LETTERS - 1), 0).astype(np.int64)
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    grams, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:],
                              return_counts=True)
    out, vectors = np.zeros(DIMENSIONS), _letter_vectors()
    for i in range(0, len(grams), 4096):
        g = grams[i:i + 4096]
        bound = (vectors[0][g // LETTERS ** 2] * vectors[1][g // LETTERS % LETTERS]
                 * vectors[2][g % LETTERS])
        out += counts[i:i + 4096].astype(np.float32) @ bound.astype(np.float32)
    return out


def learn(docs: DataFrame) -> dict[str, np.ndarray]:
    """A prototype for each value of ``lang``, from all documents that have one."""

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"]):
                if (v := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + v
        if sums:
            yield pd.DataFrame({"lang": list(sums), "v": [v.tolist() for v in sums.values()]})

    sums = (docs.where(F.col("lang").isNotNull()).select("lang", "text")
            .mapInPandas(bundle, "lang string, v array<double>")
            .select("lang", F.posexplode("v").alias("place", "x")).groupBy("lang", "place").agg(F.sum("x").alias("x")))
    model: dict[str, np.ndarray] = {}
    for lang, place, x in sums.collect():  # whole numbers, so the order of adding doesn't matter
        model.setdefault(lang, np.zeros(DIMENSIONS))[place] = x
    return {k: v / np.linalg.norm(v) for k, v in sorted(model.items()) if v.any()}


def language(text: Column, model: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>`` for a text column; the score is the cosine, at least 0."""
    names = [*model, UNKNOWN]
    prototypes = np.array([*model.values()]).reshape(len(model), DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        found, scores = [], []
        for text in texts:
            v = text_vector(text) if len(prototypes) else None
            if v is None or not v.any():
                found.append(UNKNOWN)
                scores.append(0.0)
            else:
                near = prototypes @ v / np.linalg.norm(v)
                found.append(names[int(np.argmax(near))])
                scores.append(float(np.clip(near.max(), 0, 1)))
        return pd.DataFrame({"lang": found, "score": scores})

    return guess(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = read_documents(spark, root)
    model = learn(docs.where(~held_out()))
    found = language(F.col("text"), model)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("f")).select(
        "doc_id", "held_out", F.col("f.lang").alias("lang_pred"), F.col("f.score").alias("score"))


def least_scores(docs: DataFrame, model: dict[str, np.ndarray]) -> dict[str, float]:
    """For each language, ``FLOOR`` of the median score of all labelled documents in it."""
    long = docs.where(F.col("lang").isin([*model]) & (F.length("text") >= LEAST_LETTERS))
    medians = long.select(language(F.col("text"), model).alias("f")).groupBy("f.lang").agg(
        F.percentile_approx("f.score", 0.5).alias("median")).collect()
    return {r["lang"]: FLOOR * r["median"] for r in medians}


def drop_unknown_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in a known language: those without any letter go, and long ones that are
    unlike every language."""
    docs, lettered = docs.where(F.col("text").rlike(r"\p{L}")), F.regexp_replace("text", r"\P{L}+", "")
    model = learn(docs.where(~held_out()))
    least = least_scores(docs.where(held_out()), model) if model else {}
    if not least:
        return docs
    name = unused(docs, "language")
    floor = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col(f"{name}.lang")]
    known = (F.col(f"{name}.score") >= F.coalesce(floor, F.lit(0.0))) | (F.length(lettered) < LEAST_LETTERS)
    return docs.withColumn(name, language(F.col("text"), model)).where(known).drop(name)
