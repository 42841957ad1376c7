"""Dropping lines that recur across documents, by a tree of line templates.

As in log parsing, a line goes down a tree of fixed depth: by its number of tokens, then by its
leading tokens, with every token that holds a digit read as a variable. In a leaf, lines belong
to one template if the rest of them agrees, or, when that rest is long enough, if one of its two
interleaved halves agrees: any one field may then vary without being known as a variable. Each
line has thus up to three template hashes, and templates are found by counting, never by
gathering the lines of a leaf.

A template is dropped if it recurs in at least ``min_documents`` documents that differ from each
other, where a group of copies counts once, however large it is. Documents are told apart by all of
their other lines: each has ``PLACES`` least hashes of neighbouring words, and those that agree in
``SHARED`` of them are copies, also if some words of every line were edited. Lines that only copies
share thus stay, for the near-duplicate step to choose one of them.

Lines of fewer than three tokens are never templates. A document that would lose every line
keeps them all: to drop whole documents is the task of other steps. Null texts stay null.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.base import join_rows, mix, read_documents, settled, unused

DEPTH = 3
HALVED = 8
MIN_DOCUMENTS = 10
PLACES, SHARED = 5, 3
FACTORS = mix(np.arange(PLACES, dtype=np.uint64)) | np.uint64(1)
FIELD = re.compile(r"\S*\d\S*")


def _tokens(line: str) -> list[str]:
    return (FIELD.sub("*", line) if re.search(r"\d", line) else line).split()


def line_hashes(text: Column) -> Column:
    """``struct<least, other, at, lines, sources, templates>``: a text's least hashes, the least ones
    of its other lines (0 for none), and the lines they are from; then a line's number, the first
    line equal to it, and one of its template hashes."""

    @F.pandas_udf("least array<long>, other array<long>, at array<int>, "
                  "lines array<int>, sources array<int>, templates array<long>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            lines = [(i, t) for i, line in enumerate((text or "").split("\n")) if (t := _tokens(line))]
            if not lines:
                out.append(([], [], [], [], [], []))
                continue
            number = np.array([i for i, _ in lines], dtype=np.int32)
            size = np.array([len(t) for _, t in lines])
            start = np.cumsum(size) - size
            flat = np.array([x for _, t in lines for x in t], dtype=object)
            place = np.arange(len(flat)) - np.repeat(start, size)
            word = pd.util.hash_array(flat, categorize=False)
            own = mix(word + mix(place))
            whole = np.add.reduceat(own, start) + mix(size)
            halves = []
            for side in (0, 1):
                seen = (place < DEPTH) | (place % 2 == side)
                part = np.add.reduceat(np.where(seen, own, np.uint64(0)), start)
                halves.append(mix(part + mix(size + (1 + side << 32)))[size - DEPTH >= HALVED])
            whole, long = mix(whole), number[size - DEPTH >= HALVED]
            enough = size >= DEPTH
            _, first, same = np.unique(whole, return_index=True, return_inverse=True)
            source = number[first][same]
            pairs = mix(word + mix(np.where(place > 0, np.roll(word, 1), np.uint64(0))))
            least = np.stack([np.minimum.reduceat(pairs * f, start)[first] for f in FACTORS])
            order = np.argsort(least, axis=1)
            ranked = np.take_along_axis(least, order, axis=1).view(np.int64)
            out.append((ranked[:, 0], ranked[:, 1] if len(first) > 1 else np.zeros(PLACES, np.int64),
                        number[first][order[:, 0]], np.concatenate([number[enough], long, long]),
                        np.concatenate([source[enough], *[source[size - DEPTH >= HALVED]] * 2]),
                        np.concatenate([whole[enough], *halves]).view(np.int64)))
        return pd.DataFrame(out, columns=["least", "other", "at", "lines", "sources", "templates"])

    return parse(text)


def recurring_templates(parsed: DataFrame, min_documents: int) -> DataFrame:
    """The templates that recur in enough documents, copies counted once. Texts that agree in some
    ``SHARED`` places meet under a key; a text counts if it is the least under all of its keys."""
    seen = parsed.select("text_hash", "least", "other", "at", F.explode(
        F.array_distinct(F.arrays_zip("sources", "templates"))).alias("t")).select("*", F.col("t.templates").alias("template"))
    often = seen.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
    places = [F.when(F.get("at", F.lit(i)) == F.col("t.sources"), F.get("other", F.lit(i)))
              .otherwise(F.get("least", F.lit(i))) for i in range(PLACES)]
    chosen = list(combinations(range(PLACES), SHARED))
    keys = F.array(*[F.xxhash64(F.lit(n), *[F.get("places", F.lit(i)) for i in c]) for n, c in enumerate(chosen)])
    met = seen.join(often.select("template"), "template").select("template", "text_hash", F.array(*places).alias("places")) \
        .select("template", "text_hash", F.explode(keys).alias("key"))
    least = met.groupBy("template", "key").agg(F.min("text_hash").alias("text_hash"))
    apart = least.groupBy("template", "text_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= len(chosen))
    return apart.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents).select("template")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                         dropped: str = "n_dropped") -> DataFrame:
    """``docs`` with the text free of recurring lines; ``dropped`` counts the lines that went."""
    parsed = settled(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                 line_hashes(F.col("text")).alias("p")).select("doc_id", "text_hash", "p.*"))
    recurring = recurring_templates(parsed, min_documents)
    lines = parsed.select("doc_id", "text_hash", F.explode(F.arrays_zip("lines", "templates")).alias("l")) \
        .select("doc_id", "text_hash", F.col("l.lines").alias("line"), F.col("l.templates").alias("template"))
    went = unused(docs, "lines")
    gone = lines.join(recurring, "template").groupBy("doc_id", "text_hash").agg(
        F.collect_set("line").alias(went))
    left = unused(docs, "left")

    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), went)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The lines are bound as an array's only element, so that a text is split once.
    rest = F.get(F.transform(F.array(F.split("text", "\n")), without), F.lit(0))
    changed = F.col(went).isNotNull() & (F.trim(left) != "")
    return join_rows(docs, gone, "left").withColumn(left, F.when(F.col(went).isNotNull(), rest)).select(
        *[F.when(changed, F.col(left)).otherwise(F.col(c)).alias(c) if c == "text" else F.col(c)
          for c in docs.columns],
        F.when(changed, F.size(went)).otherwise(0).alias(dropped))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return drop_recurring_lines(read_documents(spark, root).select("doc_id", "text"))


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without recurring lines; ``n_chars`` follows the text."""
    dropped = unused(docs, "n_dropped")
    out = drop_recurring_lines(docs, dropped=dropped)
    if "n_chars" in docs.columns:
        size = F.when(F.col(dropped) > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return out.drop(dropped)
