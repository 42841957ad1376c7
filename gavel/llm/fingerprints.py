"""SimHash fingerprints of documents, with DataFrame operations alone.

A text's terms are its pairs of neighbouring words. Each term's hash votes on 64 bits, once for
every time the term occurs, and a bit of the fingerprint is set if most votes are for it. Texts
with many terms in common so have fingerprints that differ in few bits. Votes are counted eight
bits to a number, in blocks of 127 terms so that no count runs over, and the blocks are added.

Fingerprints within a Hamming radius are found exactly with permuted tables: 64 bits are cut into
``radius + 3`` blocks; two fingerprints within the radius agree in at least three of them, so they
meet in one of the tables whose keys are three blocks.

Null texts count as empty. A text without a word has the fingerprint 0.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.base import read_documents, settled

BLOCK = 127
SEARCHED = 50  # every so many ids, a document's near fingerprints are searched for
EACH_EIGHTH = 0x0101010101010101


def fingerprint(text: Column) -> Column:
    """The SimHash of a text column, as a long."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    terms = F.zip_with(hashes, F.slice(hashes, F.lit(2), F.greatest(F.size(hashes), F.lit(1))),
                       lambda a, b: F.xxhash64(a, b))

    def vote(counts: Column, h: Column) -> Column:
        return F.array(*[counts[i] + F.shiftright(h, i).bitwiseAND(F.lit(EACH_EIGHTH)) for i in range(8)])

    def majority(terms: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(terms), F.lit(1)), F.lit(BLOCK))
        zero = F.array(*[F.lit(0).cast("long")] * 8)
        return F.transform(starts, lambda s: F.aggregate(F.slice(terms, s, F.lit(BLOCK)), zero, vote))

    # One-element arrays bind a value, so that it is computed once for all 64 bits.
    def decide(x: Column) -> Column:
        bits = F.lit(0).cast("long")
        for bit in range(64):
            lane, shift = bit % 8, bit // 8 * 8
            votes = F.aggregate(x["blocks"], F.lit(0).cast("long"), lambda t, b: t + F.shiftright(
                b[lane], shift).bitwiseAND(F.lit(255)))
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits.bitwiseOR(F.when(votes * 2 > x["n"], F.lit(value)).otherwise(F.lit(0).cast("long")))
        return bits

    counted = F.transform(F.array(terms), lambda t: F.struct(F.size(t).alias("n"), majority(t).alias("blocks")))
    return F.get(F.transform(counted, decide), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def fingerprints_within(queries: DataFrame, table: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``fingerprint, near, distance`` of a query's fingerprint and a different one of the
    table, at most ``radius`` bits apart. Equal fingerprints are one entry on either side."""
    edges = [64 * i // (radius + 3) for i in range(radius + 4)]
    masks = [sum((1 << b) - (1 << a) for a, b in pick) for pick in combinations(list(zip(edges, edges[1:])), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        own = F.col("fingerprint")
        keys = F.array(*[F.struct(F.lit(i).alias("i"), own.bitwiseAND(F.lit(m)).alias("bits"))
                         for i, m in enumerate(signed)])
        return df.select("fingerprint").distinct().select(own.alias(name), F.explode(keys).alias("key"))

    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    return keyed(queries, "fingerprint").join(keyed(table, "near"), "key") \
        .where(distance.between(1, radius)).select("fingerprint", "near", distance.alias("distance")).distinct()


def with_next(docs: DataFrame, columns: list[str], n_buckets: int) -> DataFrame:
    """Add ``next_<column>`` of the next row by ``doc_id``; the last row's next is the first.

    Rows are dealt to ranges of ids, whose bounds are ids themselves. A range's first row is also
    sent to the range before, so each row finds its next one without a second exchange."""
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))  # missing ids come first
    cuts = [i / n_buckets for i in range(n_buckets)]
    low, marks = docs.select(place.alias("p")).agg(
        F.min("p"), F.percentile_approx("p", cuts, 100 * n_buckets)).first()
    bounds = sorted({low, *(marks or [])} - {None}) or [0]
    width = max(1, int(len(bounds) ** 0.5))
    every = F.array(*map(F.lit, bounds))
    heads = F.array(*map(F.lit, bounds[::width]))
    rows = docs.select("*", place.alias("_place"))
    above = (F.size(F.filter(heads, lambda b: b <= F.col("_place"))) - 1) * width
    rows = rows.withColumn("_above", above)
    within = F.size(F.filter(F.slice(every, F.col("_above") + 1, F.lit(width)), lambda b: b <= F.col("_place")))
    rows = rows.withColumn("_bucket", F.col("_above") + within - 1)
    own = F.struct(F.col("_bucket").alias("bucket"), F.lit(False).alias("copy"))
    back = F.struct(F.pmod(F.col("_bucket") - 1, F.lit(len(bounds))).alias("bucket"), F.lit(True).alias("copy"))
    first = F.get(every, F.col("_bucket")) == F.col("_place")
    rows = rows.withColumn("_at", F.explode(F.when(first, F.array(own, back)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.bucket").orderBy("_at.copy", "_place", *columns)
    return rows.select(*docs.columns, "_at", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]) \
        .where("not _at.copy").drop("_at")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, beside those of a half-edited text and of the next document.

    The edited text has its second half replaced by the start of the next document; the two
    likenesses show how well fingerprints tell an edited copy from an unrelated text. For ids that
    ``SEARCHED`` divides, ``near`` lists all other fingerprints within the radius, the nearest first;
    it is null for the rest."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, root).select("doc_id", fingerprint(text).alias("print"), text.alias("text"))
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = with_next(docs, ["print", "text"], n_buckets).withColumn("n_chars", F.length("text"))
    edited = F.expr("concat(left(text, n_chars - n_chars div 2), left(next_text, cast(n_chars div 2 as int)))")
    both = both.select("doc_id", "n_chars", "print", "next_print", edited.alias("edited"))
    both = both.select("*", fingerprint(F.col("edited")).alias("edited_print"))
    out = settled(both.select(
        "doc_id", "print", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[F.lower(F.lpad(F.hex(a), 16, "0")).alias(b)
          for a, b in (("print", "fingerprint"), ("edited_print", "edited_fingerprint"))],
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next")))
    searched = F.col("doc_id") % SEARCHED == 0
    prints = out.select(F.col("print").alias("fingerprint"))
    one = F.struct("distance", F.lower(F.lpad(F.hex("near"), 16, "0")).alias("fingerprint"))
    near = fingerprints_within(out.where(searched).select(F.col("print").alias("fingerprint")), prints) \
        .groupBy(F.col("fingerprint").alias("print")).agg(F.sort_array(F.collect_list(one)).alias("near"))
    none = F.expr("cast(array() as array<struct<distance:int,fingerprint:string>>)")
    return out.join(near, "print", "left").withColumn(
        "near", F.when(searched, F.coalesce("near", none))).drop("print")
