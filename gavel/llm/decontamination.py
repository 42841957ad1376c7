"""Finding passages of benchmark items in documents, substitutions included.

Two fixed masks look at six words out of eight and skip the others. Of any thirteen words in a
row, at least one placement of a mask avoids every choice of two substituted words, so a passage
with up to two in thirteen exchanged is still hit. In ten to twelve words these masks have too few
placements for that, so two shorter ones look at items of such lengths as well. The masks' hashes over the benchmark are
matched with those over each document; around a hit the two texts are laid on each other, and
the passage counts if some thirteen words in a row agree in eleven places. Items of five to
twelve words must agree as a whole, with a fifth of their words free to differ from ten words
on. Shorter items say too little to be searched for.

The benchmark is taken in blocks of a bounded number of words, each sent to the tasks in turn, so
it may grow without a limit; documents are never shuffled. Null texts have no passages, an item
that occurs in several places of a document is reported once, at its best place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.base import mix, read_documents, settled, words

MASKS = ("11101011", "11001111")
SHORT_MASKS = ("111011", "11010011")
WINDOW, SHORTEST, FREE = 13, 5, 2
FREE_FROM = 10  # words from which some are free to differ
BLOCK_WORDS = 500_000
FOUND = "item_id long, start int, words int, matched int"


def _needed(length: int) -> tuple[int, int]:
    """How many words in a row are compared for an item of this length, and how many of them
    must agree."""
    span = min(WINDOW, length)
    return span, span - (FREE if span >= FREE_FROM else 0)


class Items:
    """Seeds of one block of the benchmark."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.ids, texts = [], []
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            if len(ids) >= SHORTEST:
                self.ids.append(item)
                texts.append(np.array(ids, dtype=np.int64))
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([*texts, np.zeros(1, dtype=np.int64)])
        owner = np.repeat(np.arange(len(texts)), self.sizes)
        lengths = sorted({*self.sizes.tolist()})
        masks = {m: (FREE_FROM, max(lengths, default=0)) for m in MASKS}
        if any(FREE_FROM <= n < WINDOW for n in lengths):
            masks |= {m: (FREE_FROM, WINDOW - 1) for m in SHORT_MASKS}
        masks |= {"1" * n: (n, n) for n in lengths if n < FREE_FROM}  # the whole of an item
        self.seeds = []
        for mask, (least, most) in masks.items():
            at, seeds = self.hashes(self.words, mask)
            inside = (at + len(mask) <= (self.starts + self.sizes)[owner[at]])
            inside &= (self.sizes[owner[at]] >= least) & (self.sizes[owner[at]] <= most)
            order = np.argsort(seeds[inside], kind="stable")
            self.seeds.append((mask, seeds[inside][order], at[inside][order]))
        self.owner = owner

    @staticmethod
    def hashes(ids: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
        """Places where all words that the mask looks at are known, and their hashes."""
        looks = [i for i, c in enumerate(mask) if c == "1"]
        n = max(0, len(ids) - len(mask) + 1)
        known = np.ones(n, dtype=bool)
        for i in looks:
            known &= ids[i:i + n] > 0
        at = np.flatnonzero(known)
        out = np.zeros(len(at), dtype=np.uint64)
        for i in looks:
            out = mix(out + ids[at + i].astype(np.uint64))
        return at, out

    def search(self, text: str | None) -> list[dict]:
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words(text)], dtype=np.int64)
        if len(ids) < SHORTEST or not len(self.sizes):
            return []
        lays = []
        for mask, seeds, places in self.seeds:
            at, own = self.hashes(ids, mask)
            low, high = (np.searchsorted(seeds, own, side) for side in ("left", "right"))
            n = high - low
            if n.any():
                which = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                item = self.owner[places[which]]
                lays.append(np.stack([item, np.repeat(at, n) - places[which] + self.starts[item]]))
        found: dict[int, dict] = {}
        for item, lay in np.unique(np.concatenate(lays, axis=1), axis=1).T if lays else []:
            first, last = max(0, lay), min(len(ids), lay + self.sizes[item])
            span, least = _needed(self.sizes[item])
            own = self.words[self.starts[item] + first - lay: self.starts[item] + last - lay]
            agree = np.concatenate(([0], np.cumsum(ids[first:last] == own)))
            if len(agree) > span and (agree[span:] - agree[:-span]).max() >= least \
                    and agree[-1] > found.get(item, {"matched": 0})["matched"]:
                found[item] = {"item_id": self.ids[item], "start": int(first),
                               "words": int(self.sizes[item]), "matched": int(agree[-1])}
        return [found[i] for i in sorted(found)]


def blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Items]:
    """The benchmark ``(item_id, text)`` in parts of about ``block_words`` words."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    n = 1 + size // block_words
    for i in range(n):
        yield Items(items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).collect())


def passages(text: Column, items: Items) -> Column:
    """The items of a block of which a text holds a passage: an array of structs."""

    @F.pandas_udf(f"array<struct<{FOUND.replace(', ', ',').replace(' ', ':')}>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([items.search(t) for t in texts])

    return search(text)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds a passage of: where the item would
    start in the document's words, its length, and how many of its words agree."""
    out = None
    for items in blocks(benchmark):
        found = docs.select("doc_id", F.explode(passages(F.col("text"), items)).alias("f")) \
            .select("doc_id", "f.*")
        out = found if out is None else out.union(found)
    return out


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that leaked into each document."""
    return leaked_items(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    for i, items in enumerate(blocks(spark.read.parquet(f"{root}/benchmark.parquet"))):
        docs = (settled(docs) if i else docs).where(F.size(passages(F.col("text"), items)) == 0)
    return docs
