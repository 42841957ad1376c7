"""Exact token counts of texts of any length, in memory that a text's length doesn't raise.

A long text is encoded in chunks that overlap. In the overlap both encodings are searched for
a boundary that is stable: a place where the tokenizer starts a new word whatever stands before
it, and where neither encoding has a token that reaches across. Up to that boundary the left
chunk's tokens count, from there on the right one's, and the sum is the count of the whole text.
A chunk ends just past such a place, so a very long word is in one chunk and encoded once. Where
tokens reach across every boundary of an overlap, it is widened, twice as far each time.

Null and empty texts have no tokens. Rows that repeat are counted each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.base import read_documents
from gavel.llm.tokens import codec, tokenizer_file

CHUNK, OVERLAP = 32_768, 256


def _splice(left, right, left_text: str, right_text: str, shared: int, coder) -> tuple | None:
    """The first stable boundary in the ``shared`` code points that end the left chunk and
    start the right one: how many tokens the left has before it and the right has before it."""
    lead = len(left_text) - shared
    base = coder.width(left_text[:lead])
    # The last characters are left out: what follows the left chunk could change them.
    for m in coder.breaks.finditer(right_text, 1, max(1, shared - OVERLAP // 4)):
        at = coder.width(right_text[: m.start()])
        counts = []
        for (starts, ends), here in ((left, base + at), (right, at)):
            n = int(np.searchsorted(starts, here, side="left"))
            if n and ends[n - 1] > here:
                break
            counts.append(n)
        if len(counts) == 2:
            return tuple(counts)
    return None


def _chunk_end(text: str, least: int, coder, overlap: int) -> int:
    """Where a chunk of at least ``least`` code points ends: past a possible boundary, so that
    no word is encoded twice for want of one."""
    found = coder.breaks.search(text, least)
    return min(len(text), found.start() + overlap) if found else len(text)


def count_tokens_of(text: str | None, coder, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    if not text:
        return 0
    if coder.spans is None or len(text) <= chunk + overlap:
        return len(coder.ids(text))
    total, start, end = 0, 0, _chunk_end(text, chunk, coder, overlap)
    left, skipped = coder.spans(text[:end]), 0
    while end < len(text):
        shared = 2 * overlap
        while True:
            begin = max(start, end - shared)
            stop = _chunk_end(text, end + max(chunk, shared), coder, overlap)
            right = coder.spans(text[begin:stop])
            found = _splice(left, right, text[start:end], text[begin:stop], end - begin, coder)
            if found and found[0] >= skipped:
                total += found[0] - skipped
                break
            if begin == start:  # no boundary in the whole left chunk: it grows instead
                found = (0, skipped)
                break
            shared *= 2
        start, end, left, skipped = begin, stop, right, found[1]
    return total + len(left[0]) - skipped


def token_count(text: Column, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """The number of tokens of a text column, without begin, end or other added tokens."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        coder = codec(path)
        return pd.Series([count_tokens_of(t, coder, chunk, overlap) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of
    ``limit`` tokens. Reads two columns and shuffles nothing."""
    return read_documents(spark, root).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
