"""Packing documents into training sequences by vector best fit.

Every document becomes its token ids and an end token. One that is longer than a sequence is
cut into full pieces, the first of which takes the rest. Pieces are then dealt, by a hash, to
groups of a few thousand, and each group is packed by itself, longest piece first: a sequence
has three capacities (tokens, documents, attention cost), a piece goes only where all three
allow it, and among those sequences it takes the one whose weighted residual is least after
the piece is in, or whose residual agrees best with the piece's needs by dot product. The
number of groups follows the number of documents, so no group grows with the table, and at most
one part-filled sequence per group is lost against packing everything together.

Null texts are packed as empty ones: an end token. Equal rows are separate documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.llm.base import read_documents
from gavel.llm.tokens import codec, tokenizer_file

GROUP_DOCUMENTS = 4096
DOCUMENTS_AT_ONCE = 256  # tokenized before their pieces leave the task's memory
PIECE = [T.StructField("piece", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]]
IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = n % size or min(n, size)
    return [(0, first), *((s, size) for s in range(first, n, size))] if n else []


def pieces_of(rows: pa.RecordBatch, path: str, size: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of the rows' texts, those of a few documents at a time."""
    coder = codec(path)
    for first in range(0, len(rows), DOCUMENTS_AT_ONCE):
        some, found, all_ids = rows.slice(first, DOCUMENTS_AT_ONCE), [], []
        for row, text in enumerate(some["text"]):
            ids = np.array([*coder.ids(text.as_py() or ""), end_id], dtype="<u4")
            all_ids.append(ids)
            found += [(row, i, s, n, zlib.crc32(ids[s:s + n])) for i, (s, n) in enumerate(cut(len(ids), size))]
        row, piece, start, length, digest = np.array(found).T
        out = {"doc_id": some["doc_id"].take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
               "length": length, "ids_crc32": digest}
        if with_ids:
            ends = np.cumsum([0, *length], dtype=np.int32)
            out["ids"] = pa.ListArray.from_arrays(ends, np.concatenate(all_ids).astype(np.int32))
        yield pa.RecordBatch.from_pydict(out)


def token_pieces(docs: DataFrame, path: str, size: int, end_id: int, with_ids: bool = True) -> DataFrame:
    """``doc_id`` and the place, digest and, if asked for, token ids of every document's pieces."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield from pieces_of(rows, path, size, end_id, with_ids)

    schema = T.StructType([docs.schema["doc_id"], *PIECE, *([IDS] if with_ids else [])])
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(needs: np.ndarray, capacity: np.ndarray, weights: np.ndarray,
             measure: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset (in the first dimension) of each item, taken in the given order.
    ``needs`` has a row per item; each fits an empty bin."""
    low = needs.min(axis=0) if len(needs) else capacity
    scale = weights / np.square(capacity, dtype=float)
    free = np.empty((len(needs), len(capacity)))
    names = np.empty(len(needs), dtype=np.int64)
    opened = used = 0
    bins, offsets = np.empty(len(needs), dtype=np.int64), np.empty(len(needs), dtype=np.int64)
    for i, need in enumerate(needs):
        left = free[:opened] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            if measure == "norm":
                best = fits[np.argmin(np.square(left[fits]) @ scale)]
            else:
                best = fits[np.argmax(free[fits] @ (scale * need))]
        else:
            best = opened
            free[best], names[best] = capacity, used
            opened, used = opened + 1, used + 1
        bins[i], offsets[i] = names[best], capacity[0] - free[best, 0]
        free[best] -= need
        if (free[best] < low).any():  # nothing more can fit: the last open bin takes its place
            opened -= 1
            free[best], names[best] = free[opened], names[opened]
    return bins, offsets


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Rows sorted by ``_group``, a group at a time. They stay in Arrow arrays: as lists, token ids
    take ten times the memory."""

    def parts() -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ends = np.flatnonzero(np.diff(rows["_group"].to_numpy(), append=-1)) + 1
            yield from (rows.slice(a, b - a) for a, b in pairwise([0, *ends]))

    for group, rows in groupby(parts(), lambda part: part["_group"][0].as_py()):
        yield group, pa.Table.from_batches(rows)


def pack(pieces: DataFrame, n_groups: int, keys: Sequence[str], tokens: int, documents: int,
         attention: int, weights: Sequence[float] = (1.0, 0.001, 0.001),
         measure: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``. ``attention`` bounds the
    sum of squared lengths. ``keys`` order equal lengths, so a repeated task packs alike."""
    capacity = np.array([tokens, documents, attention], dtype=float)
    if attention < tokens ** 2 and pieces.where(F.col("length") ** 2 > attention).head(1):
        raise ValueError("a piece costs more attention than a sequence allows")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, rows in groups_of(batches):
            order = rows.select(["length", *keys]).to_pandas().sort_values(
                ["length", *keys], ascending=[False, *[True] * len(keys)]).index.to_numpy()
            n = rows["length"].to_numpy()[order].astype(float)
            bins, offsets = np.empty((2, len(n)), dtype=np.int64)
            bins[order], offsets[order] = best_fit(np.stack([n, np.ones_like(n), n * n], axis=1), capacity,
                                                   np.array(weights), measure)
            yield from rows.drop_columns("_group").append_column(
                "sequence_id", pa.array((group << 32) + bins)).append_column("offset", pa.array(offsets)).to_batches()

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    group = F.pmod(F.xxhash64(*keys), F.lit(n_groups)).alias("_group")
    return pieces.select("*", group).repartition("_group").sortWithinPartitions("_group").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, path: str, tokens: int = 1024, documents: int = 1024,
                   end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """One row per piece of every document, with its place in a sequence."""
    n_groups = 1 + docs.count() // GROUP_DOCUMENTS
    rows = token_pieces(docs, path, tokens, end_id, with_ids)
    return pack(rows, n_groups, ["doc_id", "piece", "ids_crc32"], tokens, documents, tokens ** 2)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens."""
    return pack_documents(read_documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def pack_all(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)
