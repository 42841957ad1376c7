"""Phrases of two to four words that belong together, mined for each language.

Texts are lower-cased (A-Z only) and split at punctuation and line ends into pieces, and those at
blanks into words; a phrase never crosses a piece. Every task indexes its texts shard by shard with
the Burrows-Wheeler transform over word ids: the occurrences of a phrase are an interval of rows in
the order of suffixes, a word to its left leads to another interval through the transform, and a word
to its right splits it. Extending all intervals at once lists every phrase of a shard with its count,
and counts are added up across shards.

Most word pairs are too rare to be part of a result. A first pass counts pairs in ``PAIR_BUCKETS``
hash buckets, and the index leaves out pairs whose bucket stays below the least count. A bucket counts
at least what each of its pairs does, so no phrase is lost, and counts are exact whatever the hashes.
The buckets are a bitmap of fixed size (16 MB), however large the corpus.

Null texts are empty, and documents without a language belong to ``und``. Repeated rows count each
time. Without documents, or without frequent phrases, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.base import mix, read_documents, settled

WORDS = 4
LEAST_COUNT = 30
TOP = 2000
CONTAINED_PERCENT = 80
PAIR_BUCKETS = 1 << 27
PART = 1 << 16  # successive buckets that are added up together
SHARD_BYTES = 12_000_000
BREAK = b"."
CODES = bytes(ord(BREAK) if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c
              for c in range(256))


def _portions(text: str) -> Iterator[bytes]:
    """The text in pieces marked by ``BREAK``, about ``SHARD_BYTES`` at a time."""
    data, at = text.encode().translate(CODES), 0
    while at < len(data):
        end = data.find(BREAK, at + SHARD_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """``lang, ids, words`` of successive texts: each word's number, 0 for a break (also at both
    ends), and the word of each number."""

    def indexed(open_texts):
        for lang, texts in open_texts.items():
            data = BREAK + BREAK.join(texts) + BREAK
            found = pa.array(data.replace(BREAK, b" . ").split(), pa.binary()).dictionary_encode()
            # The first word is a break, so breaks have number 0.
            yield lang, found.indices.to_numpy(), np.array(found.dictionary.cast(pa.string()), dtype=object)

    waiting, size = {}, 0
    for rows in batches:
        for lang, text in zip(rows["lang"], rows["text"]):
            for part in _portions(text):
                waiting.setdefault(lang, []).append(part)
                size += len(part)
                if size >= SHARD_BYTES:
                    yield from indexed(waiting)
                    waiting, size = {}, 0
    yield from indexed(waiting)


def _pair_buckets(lang: str, ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The bucket of each word with the one before it, from the second word on; -1 at breaks."""
    names = mix(pd.util.hash_array(words, categorize=False)
                + pd.util.hash_array(np.array([lang], dtype=object), categorize=False))
    buckets = (mix(mix(names)[ids[:-1]] + names[ids[1:]]) % np.uint64(PAIR_BUCKETS)).astype(np.int64)
    return np.where((ids[:-1] > 0) & (ids[1:] > 0), buckets, -1)


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the buckets that hold at least ``least`` pairs.

    A shard's counts travel as arrays, one for each part of the buckets, which takes a few bytes for a
    bucket. A shard's count matters only up to ``least``."""
    kind = np.min_scalar_type(least)

    def count(batches):
        for shard in shards(batches):
            buckets, n = np.unique(_pair_buckets(*shard), return_counts=True)
            buckets, n = buckets[buckets >= 0], np.minimum(n, least)[buckets >= 0].astype(kind)
            if len(buckets):
                parts, starts = np.unique(buckets // PART, return_index=True)
                places = np.split((buckets % PART).astype(np.uint16), starts[1:])
                yield pd.DataFrame({"part": parts, "places": [x.tobytes() for x in places],
                                    "n": [x.tobytes() for x in np.split(n, starts[1:])]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part, found in rows.groupby("part"):
            n = np.bincount(np.frombuffer(b"".join(found["places"]), np.uint16),
                            np.frombuffer(b"".join(found["n"]), kind), PART)
            out.append((part, np.packbits(n >= least, bitorder="little").tobytes()))
        return pd.DataFrame(out, columns=["part", "bits"])

    parts = docs.mapInPandas(count, "part int, places binary, n binary") \
        .groupBy(F.shiftright("part", 3)).applyInPandas(add, "part int, bits binary")
    out = np.zeros((PAIR_BUCKETS // PART, PART // 8), dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        out[part] = np.frombuffer(bits, dtype=np.uint8)
    return out.ravel()


def suffix_order(ids: np.ndarray, depth: int) -> np.ndarray:
    """All positions, ordered by the ``depth`` words from there on."""
    rank, span, order = ids.astype(np.int64), 1, np.argsort(ids, kind="stable")
    while span < depth:
        pair = rank * (rank.max() + 1)
        pair[:-span] += rank[span:]
        order = np.argsort(pair, kind="stable")
        rank[order] = np.cumsum(np.diff(pair[order], prepend=-1) != 0)
        span *= 2
    return order


def phrase_counts(ids: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size from 2 to ``depth``, a place where each distinct phrase starts, and its count.
    ``ids`` has a break at both ends.

    ``found`` tells each row's interval, 0 for none. Phrases grow to the right and to the left in
    turn."""
    order = suffix_order(ids, depth)
    before = ids[order - 1]
    longer = np.argsort(before, kind="stable")  # for each row, that of the suffix without its first word
    found = ids[order]
    for size in range(2, depth + 1):
        if size % 2:
            added, found = before[longer], found[longer]
        else:
            added = ids[np.minimum(order + size - 1, len(ids) - 1)]
        inside = (added > 0) & (found > 0)
        starts = inside.copy()
        starts[1:] &= (added[1:] != added[:-1]) | (found[1:] != found[:-1])
        found = np.where(inside, np.cumsum(starts), 0)
        yield size, order[starts], np.bincount(found, minlength=1)[1:]


def counted_phrases(docs: DataFrame, least: int = LEAST_COUNT, depth: int = WORDS) -> DataFrame:
    """``lang, size, phrase, a``: how often each phrase of up to ``depth`` words occurs, for all that
    occur at least ``least`` times. The row of size 0 counts the language's words."""
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bits = docs.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def count(batches):
        for lang, ids, words in shards(batches):
            n = np.bincount(ids, minlength=len(words))
            out = [(0, [""], [len(ids) - n[0]]), (1, words[1:], n[1:])]
            pairs = _pair_buckets(lang, ids, words)
            frequent = (pairs >= 0) & (bits.value[pairs >> 3] >> (pairs & 7) & 1 > 0)
            after, ahead = np.append(False, frequent), np.append(frequent, False)
            kept = np.flatnonzero(after | ahead)
            ids = np.append(np.insert(ids[kept], np.flatnonzero(~after[kept]), 0), 0)
            if len(kept):
                for size, at, n in phrase_counts(ids, depth):
                    names = words[ids[at]]
                    for i in range(1, size):
                        names = names + " " + words[ids[at + i]]
                    out.append((size, names, n))
            for size, names, n in out:
                if len(n):
                    yield pd.DataFrame({"lang": lang, "size": size, "phrase": names, "a": n})

    return texts.mapInPandas(count, "lang string, size int, phrase string, a long") \
        .groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, depth: int = WORDS) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where that gives the lowest score, ``2,000,000 a /
    (l + r)`` rounded down, ``l`` and ``r`` being the counts of its parts. Phrases go if a longer one
    around them is nearly as frequent (``CONTAINED_PERCENT``). As counts fall with length, it is
    enough to look at phrases longer by one word."""
    counts = settled(counted_phrases(docs, least, depth))
    phrases = counts.where("size > 1")

    def first(n):
        return F.expr(f"substring_index(phrase, ' ', {n})")

    around = phrases.where("size > 2").select(
        "lang", F.explode(F.array(first("size - 1"), first("1 - size"))).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * CONTAINED_PERCENT))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", first("k").alias("left"), first("k - size").alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("a").alias(n)),
                         ["lang", side])
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The leading phrases of every language in the documents."""
    return collocations(read_documents(spark, root))
