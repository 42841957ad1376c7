"""Near-duplicate classes by weighted MinHash over five-word shingles.

A document is a multiset of shingles. Its signature comes from Poisson processes: each shingle's
weight axis is cut at 1, 2, 4, 8, ... into blocks, every block has a process of points whose rate
is the block's width, a point counts if it lies below the shingle's weight, and each of the
signature's places keeps the earliest point that chose it. Two signatures then agree in a place
with the probability of the multisets' weighted Jaccard similarity. Points are drawn in order of
time and a process stops as soon as it can't improve its document's signature, so most shingles
cost one draw.

Signatures are cut into bands, and documents that share a band's hash (a bucket) are compared
exactly. Work stays linear in a bucket's size: first each document is compared with a random pivot
of each of its buckets, which settles large groups. In buckets that still hold several classes, every two
documents of different classes are compared if there are up to ``TABLE`` documents. Those of larger
buckets are put together by their rarest shingles: two documents of at least ``similarity`` share
one among the first few of each, so no such pair is missed, and most others never meet. Links of at
least ``similarity`` join documents to classes. Only documents with different word sequences are compared; copies share
one entry throughout.

A document of fewer than five words is one shingle; null texts and texts without words are alone
in their classes. Equal word sequences are always one class. Of a class, just one row is kept, also
if rows are repeated or have no id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.base import SHINGLE_WORDS, join_rows, mix, read_documents, settled, words
from gavel.llm.components import components

BANDS, ROWS = 24, 4
PLACES = BANDS * ROWS
SIMILARITY = 0.8
PIVOT_ROUNDS = 2
TABLE = 32
SLICE_WORDS = 100_000  # sketched at a time, which takes about 30 MB


def _slices(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of successive texts, and how many words each text has."""
    flat, sizes = [], []
    for text in texts:
        w = words(text)
        flat += w
        sizes.append(len(w))
        if len(flat) > SLICE_WORDS:
            yield pd.util.hash_array(np.array(flat, dtype=object), categorize=False), np.array(sizes)
            flat, sizes = [], []
    if sizes:
        hashes = pd.util.hash_array(np.array(flat, dtype=object), categorize=False) if flat else []
        yield np.array(hashes, dtype=np.uint64), np.array(sizes)


def _shingles(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of one text and how often each occurs."""
    n = max(1, len(hashes) - SHINGLE_WORDS + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(hashes))):
        out = mix(out) + hashes[i:i + n]
    return np.unique(mix(out), return_counts=True)


def signatures(owner: np.ndarray, keys: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """An ``n`` x ``PLACES`` array of earliest times; ``owner`` tells each key's document."""
    top = np.frexp(weights - 1.0)[1] * (weights > 1)  # the last block that a weight reaches into
    of = np.repeat(np.arange(len(keys)), top + 1)
    block = np.arange(len(of)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    floor = np.where(block > 0, 2.0 ** (block - 1), 0.0)
    width, owner, reach = np.maximum(floor, 1.0), owner[of], weights[of] - floor
    state = mix(keys[of] + mix(block.astype(np.uint64)))
    time = np.zeros(len(of))
    best, worst = np.full((n, PLACES), np.inf), np.full(n, np.inf)
    while len(state):
        state = mix(state)
        time = time - np.log1p(-((state >> np.uint64(11)) * 2.0 ** -53)) / width
        live = time < worst[owner]
        state, time, width, owner, reach = (x[live] for x in (state, time, width, owner, reach))
        draw = mix(~state)
        place = (draw % np.uint64(PLACES)).astype(np.int64)
        counts = np.floor((draw >> np.uint64(32)) * 2.0 ** -32 * width) < reach
        np.minimum.at(best, (owner[counts], place[counts]), time[counts])
        rows = np.unique(owner)
        worst[rows] = best[rows].max(axis=1)
    return best


def sketch(text: Column) -> Column:
    """``struct<key, bands>``: a digest of the word sequence and the hashes of the signature's
    bands; both null for a text without words."""

    @F.pandas_udf("key binary, bands array<long>")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        out = []
        for hashes, sizes in _slices(texts):
            ends = np.cumsum(sizes)
            sets = [_shingles(hashes[e - s:e]) if s else (np.zeros(0, np.uint64), np.zeros(0, int))
                    for s, e in zip(sizes, ends)]
            owner = np.repeat(np.arange(len(sets)), [len(k) for k, _ in sets])
            best = signatures(owner, np.concatenate([k for k, _ in sets]),
                              np.concatenate([w for _, w in sets]), len(sets))
            rows = best.view(np.uint64).reshape(len(sets), BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
            for r in range(ROWS):
                bands = mix(bands) + rows[:, :, r]
            bands = mix(bands).view(np.int64)
            for i, (s, e) in enumerate(zip(sizes, ends)):
                placed = mix(hashes[e - s:e] + mix(np.arange(s, dtype=np.uint64)))
                key = np.array([placed.sum(), mix(~placed).sum()], dtype=np.uint64).tobytes()
                out.append((key, bands[i].tolist()) if s else (None, None))
        return pd.DataFrame(out, columns=["key", "bands"])

    return sketches(text)


def shingle_set(text: Column) -> Column:
    """The shingle multiset as a set of numbers: the k-th occurrence of a shingle is an element
    of its own, so set operations give multiset results."""

    @F.arrow_udf("array<int>")
    def sets(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0, dtype=np.int32)]
        for hashes, sizes in _slices(text.as_py() for text in texts):
            for s, e in zip(sizes, np.cumsum(sizes)):
                keys, n = _shingles(hashes[e - s:e])
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                out.append((mix(np.repeat(keys, n) + mix(nth)) >> np.uint64(32)).astype(np.uint32).view(np.int32))
        return pa.ListArray.from_arrays(np.cumsum([len(s) for s in out], dtype=np.int32), np.concatenate(out))

    return sets(text)


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose multisets have the similarity."""
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    least = F.lit(similarity) * (F.size("sa") + F.size("sb") - shared)
    short = F.least(F.size("sa"), F.size("sb")) < F.lit(similarity) * F.greatest(F.size("sa"), F.size("sb"))
    return both.where(~short).where(shared >= least).select("a", "b")


def _first_shingles(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The shingles ``e`` that come so early in a member's set, from rare to common, that enough others
    can follow them for a similar set. ``left`` counts the set's shingles from there on; ``short`` marks
    those that are early enough for a similar set of at least the same size."""
    each = members.join(sets, "key").select("key", "class", F.explode("elements").alias("e"))
    each = each.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("e")))
    ordered = each.groupBy("key", "class").agg(F.sort_array(F.collect_list(F.struct("n", "e"))).alias("all"))
    size = F.size("all")
    first = F.slice("all", F.lit(1), (size - F.ceil(size * similarity - 1e-6) + 1).cast("int"))
    left = F.col("size") - F.col("place")
    return ordered.select("key", "class", size.alias("size"), F.posexplode(first).alias("place", "s")).where("s.n > 1") \
        .select("key", "class", "s.e", left.alias("left"), "size",
                (left * (1 + similarity) >= F.col("size") * 2 * similarity - 1e-6).alias("short"))


def _by_rare_shingles(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of different classes among ``members`` (``key, class``), with every pair that
    has the similarity. Two similar sets share a shingle that is among the first of both, and the
    smaller set has it among its very first, so sets that only differ too much hardly ever meet."""
    early = settled(_first_shingles(members, sets, similarity))
    # A shingle's largest class is only joined with its other classes, never with itself.
    main = early.groupBy("e", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("e").agg(
        F.max_by("class", "n").alias("main"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    early = early.join(main.select("e", "main"), "e").withColumn("in_main", F.col("class") == F.col("main"))
    meets = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = early.where("short").select("e", "key", "class", "left", "size", F.explode(meets).alias("in_main"))
    large = early.select("e", "in_main", *[F.col(c).alias(f"other_{c}") for c in ("key", "class", "left", "size")])
    enough = F.least("left", "other_left") * (1 + similarity) >= (F.col("size") + F.col("other_size")) * similarity - 1e-6
    once = F.struct("size", "key") < F.struct(F.col("other_size").alias("size"), F.col("other_key").alias("key"))
    return small.join(large, ["e", "in_main"]).where(once & enough & (F.col("class") != F.col("other_class"))).select(
        F.col("key").alias("a"), F.col("other_key").alias("b"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_hash, class_id, kept`` for every row; ``class_id`` is the class's least
    ``doc_id`` and ``kept`` marks the row that stands for it."""
    rows = settled(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               F.monotonically_increasing_id().alias("row"), sketch(F.col("text")).alias("s"))
                   .select("doc_id", "text_hash", "row", "s.*"))
    entries = rows.where("key is not null").groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash", "row")).alias("first"), F.first("bands").alias("bands"))
    buckets = entries.select("key", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = settled(buckets.join(crowded, "bucket").select("bucket", "key", "n"))
    wanted = entries.join(members.select("key").distinct(), "key").select(
        "key", "first.doc_id", "first.text_hash")
    texts = join_rows(docs.select("doc_id", "text"), wanted, "inner")
    sets = settled(texts.select("key", shingle_set(F.col("text")).alias("elements"))
                   .dropDuplicates(["key"]))

    links = None
    for turn in range(PIVOT_ROUNDS + 1):
        if turn:
            known = components(links)
            links = known.toDF("a", "b")  # stars say the same as the links and settle faster
            here = members.join(known, members["key"] == known["node"], "left").select(
                "bucket", "key", "n", F.coalesce("component", "key").alias("class"))
        else:
            here = members.withColumn("class", F.col("key"))
        if turn < PIVOT_ROUNDS:
            pivot = here.groupBy("bucket").agg(
                F.min(F.struct(F.xxhash64("key", "bucket", F.lit(turn)).alias("h"), "key", "class")).alias("p"))
            pairs = here.join(pivot, "bucket").where(F.col("class") != F.col("p.class")).select(
                F.col("key").alias("a"), F.col("p.key").alias("b"))
        else:
            mixed = here.groupBy("bucket").agg(F.min("class").alias("x"), F.max("class").alias("y"))
            here = settled(here.join(mixed.where("x <> y"), "bucket").select("bucket", "key", "n", "class"))
            small = here.where(F.col("n") <= TABLE).drop("n")
            pairs = small.join(small.toDF("bucket", "b", "other"), "bucket").where(F.col("class") < F.col("other")) \
                .select(F.col("key").alias("a"), "b")
            large = here.where(F.col("n") > TABLE).select("key", "class").distinct()
            pairs = pairs.union(_by_rare_shingles(large, sets, similarity))
        new = _alike(pairs.distinct(), sets, similarity)
        links = settled(new if links is None else links.union(new))

    known = components(links)
    classed = entries.join(known, entries["key"] == known["node"], "left").select(
        "key", "first", F.coalesce("component", "key").alias("class"))
    heads = classed.groupBy("class").agg(F.min("first").alias("head"))
    heads = classed.join(heads, "class").select("key", "head")
    return rows.join(heads, "key", "left").select(
        "doc_id", "text_hash",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        (F.col("key").isNull() | (F.col("row") == F.col("head.row"))).alias("kept"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, root)).select("doc_id", "class_id", "kept")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without their near duplicates: one of each class stays."""
    found = near_duplicate_classes(docs).groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("stays"), F.min("kept").alias("alone"))
    found = settled(found.where("not alone").drop("alone"))
    repeated = found.where("stays").drop("stays")
    kept = join_rows(docs, found.drop("stays"), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.union(join_rows(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
