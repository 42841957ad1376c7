"""Token sequences in a random training order, in shards of fixed stride.

Documents are tokenised one after the other, each with an end token, and the stream of a task is
cut into sequences of ``length`` ids; only a task's last sequence is padded. The sequences are
written once, counted, and so numbered from 0. A keyed Feistel network over the next even number
of bits permutes the numbers; a result beyond the last number goes through it again until it
falls inside, which keeps the permutation exact. The result is the sequence's slot: no sort of
random keys, no gaps, no collisions, and any slot can be computed alone.

Slots are dealt by range to shards. A shard file holds its sequences in order, each in the same
number of bytes, so a trainer reads sequentially and resumes at slot ``s`` by seeking to byte
``s % shard_rows * stride`` of shard ``s // shard_rows``.

Null texts count as empty ones: an end token. Equal rows are separate documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.base import mix, read_documents, shared_folder
from gavel.llm.tokens import codec, tokenizer_file

LENGTH, SHARD_ROWS, END, PAD, ROUNDS = 1024, 8192, 50256, 0, 6


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 to ``n - 1`` sends each index."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + mix(np.array([key % 2 ** 64], dtype=np.uint64)))
    out = np.asarray(index, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def slot(index: Column, n: int, key: int) -> Column:
    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, key))

    return place(index)


def token_sequences(docs: DataFrame, path: str, length: int = LENGTH, end_id: int = END) -> DataFrame:
    """``part, at, n_tokens, doc_ids, ids``: each task's stream of tokens in sequences, with the
    documents that they hold parts of; ``ids`` are little-endian 16-bit numbers."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, part, at = codec(path), TaskContext.get().partitionId(), 0
        ids, owners, size = [], [], 0

        def full(last: bool = False) -> list[tuple]:
            nonlocal ids, owners, size, at
            flat = np.concatenate(ids) if ids else np.zeros(0, dtype="<u2")
            ends, out = np.cumsum([len(i) for i in ids]), []
            stop = len(flat) if last else len(flat) // length * length
            for start in range(0, stop, length):
                piece = flat[start:start + length]
                here = slice(*np.searchsorted(ends, (start, start + len(piece) - 1), side="right") + (0, 1))
                padded = np.pad(piece, (0, length - len(piece)), constant_values=PAD)
                out.append((part, at, len(piece), owners[here], padded.tobytes()))
                at += 1
            rest = int(np.searchsorted(ends, stop, side="right"))
            ids, owners, size = [flat[stop:ends[rest]], *ids[rest + 1:]] if rest < len(ids) else [], \
                owners[rest:], len(flat) - stop
            return out

        names = ["part", "at", "n_tokens", "doc_ids", "ids"]
        for rows in batches:
            for doc, text in zip(rows["doc_id"], rows["text"]):
                own = np.array([*coder.ids(text or ""), end_id])
                if own.max() > 0xFFFF:
                    raise ValueError("token ids over 65,535 don't fit 16 bits")
                ids.append(own.astype("<u2"))
                owners.append(None if pd.isna(doc) else int(doc))
                size += len(own)
                if size >= 1024 * length:
                    yield pd.DataFrame(full(), columns=names)
        yield pd.DataFrame(full(last=True), columns=names)

    return docs.select("doc_id", "text").mapInPandas(
        cut, "part int, at long, n_tokens int, doc_ids array<long>, ids binary")


def in_training_order(docs: DataFrame, path: str, key: int, length: int = LENGTH,
                      shard_rows: int = SHARD_ROWS) -> DataFrame:
    """All sequences with their ``slot`` and ``shard``, one partition for each shard, in order."""
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/sequences-{uuid.uuid4().hex}"
    token_sequences(docs, path, length).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote sequences, small enough to be sent to every task.
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    n = rows.count()
    placed = rows.join(F.broadcast(parts), "part").withColumn("slot", slot(F.col("before") + F.col("at"), n, key))
    shards = max(1, -(-n // shard_rows))
    return placed.select("slot", F.expr(f"cast(slot div {shard_rows} as int)").alias("shard"),
                         "n_tokens", "doc_ids", "ids") \
        .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")


def write_shards(ordered: DataFrame, folder: str) -> None:
    """One file per ``shard=N`` folder. Each sequence is followed by two zero bytes, so the
    stride is ``2 * length + 2`` bytes on any storage that Spark writes to."""
    ordered.select("shard", F.col("ids").cast("string").alias("value")) \
        .write.partitionBy("shard").option("lineSep", "\0\0").text(folder)


def read_shard(data: bytes, length: int = LENGTH) -> np.ndarray:
    """The sequences of a shard file, a row each."""
    return np.frombuffer(data, dtype="<u2").reshape(-1, length + 1)[:, :length]


def documents_in_training_order(spark: SparkSession, root: str) -> DataFrame:
    """Every sequence of the documents at its place in the training order."""
    return in_training_order(read_documents(spark, root), tokenizer_file("byte_bpe_50k.json"), key=17)
