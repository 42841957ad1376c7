"""Moving documents to new shards with the fewest bytes moved.

Documents lie in old shards, each made of blocks. The sizes of the old shards and the capacities
of the new ones are a transport problem: a minimum-cost flow tells how many bytes go from each
old shard to each new one, where bytes that stay cost nothing. Blocks are then chosen, largest
first, to fill those amounts. Only block sizes come to the driver, and their number is set by
parameters, not by the data.

Blocks are hash ranges of the text, so equal texts move together. A large block is split, by the
text as far as that goes. Only a text whose copies would fill a good part of a shard by themselves
is dealt by ``doc_id``, so that shards can still be even.

Null texts are in the same block and have no bytes but the fixed ones. Repeated rows get slots of
their own. With no documents there are no moves.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.base import read_documents, settled, shared_folder, unused

OLD_SHARDS, NEW_SHARDS = 16, 24
BLOCKS = 256  # in each old shard
PART, HOT = 0.01, 0.5  # of a new shard: larger blocks are split by text, larger texts by id
FIXED_BYTES = 8
FILE_BYTES = 512 << 20  # of text in a file of a new shard, about
KEYS = ["old_shard", "block", "part_by_text", "part_by_id"]


def least_cost_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Amounts from each source to each sink that place all of the supply at the least cost, by
    successive shortest paths in the residual network."""
    m, n = len(supply), len(capacity)
    flow, left, room = np.zeros((m, n), dtype=np.int64), np.array(supply), np.array(capacity)
    while left.any():
        far = np.full(m + n, np.inf)
        far[:m][left > 0] = 0
        back = np.full(m + n, -1)
        for _ in range(m + n):  # Bellman-Ford: an amount that was placed may be taken back
            out = far[:m, None] + cost
            best = out.argmin(axis=0)
            better = out[best, np.arange(n)] < far[m:] - 1e-9
            far[m:][better], back[m:][better] = out[best, np.arange(n)][better], best[better]
            home = np.where(flow > 0, far[None, m:] - cost, np.inf)
            best = home.argmin(axis=1)
            closer = home[np.arange(m), best] < far[:m] - 1e-9
            far[:m][closer], back[:m][closer] = home[np.arange(m), best][closer], m + best[closer]
            if not better.any() and not closer.any():
                break
        sink = int(np.where(room > 0, far[m:], np.inf).argmin())
        path, node = [], m + sink
        while back[node] >= 0:
            path.append((int(back[node]), node))
            node = int(back[node])
        amount = min([left[node], room[sink], *(flow[b, a - m] for a, b in path if a >= m)])
        for a, b in path:
            if a < m:
                flow[a, b - m] += amount
            else:
                flow[b, a - m] -= amount
        left[node] -= amount
        room[sink] -= amount
    return flow


def assign_blocks(blocks: list[tuple[tuple, int]], flow: np.ndarray) -> dict[tuple, int]:
    """A new shard for each block ``((old shard, ...), bytes)``: the largest first, each to where
    most of its old shard's flow is still to come; then small blocks even out the rest."""
    due, out = flow.astype(float), {}
    total, members = np.zeros(flow.shape[1]), defaultdict(list)
    for name, size in sorted(blocks, key=lambda b: (-b[1], b[0])):
        new = int(due[name[0]].argmax())
        due[name[0], new] -= size
        total[new] += size
        out[name] = new
        members[new].append((size, name))
    for _ in range(len(blocks)):
        high, low = int(total.argmax()), int(total.argmin())
        gap = total[high] - total[low]
        fit = [m for m in members[high] if 0 < m[0] < gap]
        if not fit:
            break
        size, name = move = min(fit, key=lambda m: (abs(m[0] - gap / 2), m[1]))
        members[high].remove(move)
        members[low].append(move)
        out[name] = low
        total[high] -= size
        total[low] += size
    return out


class Moves(NamedTuple):
    """Where blocks go. The tables are small: their length depends on parameters, not on the data."""

    splits: list[tuple[str, DataFrame]]  # the hash that splits large blocks, and their numbers of parts
    plan: DataFrame  # each block's new shard, and how many documents of other blocks come before it
    touched: list[int]  # new shards that gain or lose documents
    total: int  # bytes


def _hashes(old_shards: int) -> list[Column]:
    """What a document's block follows from."""
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    return [F.pmod(digest, F.lit(old_shards)).cast("int").alias("old_shard"),
            F.pmod(F.shiftright(digest, 20), F.lit(BLOCKS)).cast("int").alias("block"),
            F.shiftrightunsigned(digest, 32).alias("by_text"), F.xxhash64("doc_id").alias("by_id")]


def _in_parts(rows: DataFrame, keys: list[str], by: str, parts: DataFrame) -> DataFrame:
    """Add the part, by the hash ``by``, of every block that is split; 0 for the others."""
    return rows.join(F.broadcast(parts), keys, "left").withColumn(
        f"part_{by}", F.coalesce(F.pmod(by, "parts"), F.lit(0)).cast("int")).drop("parts")


def _large_blocks(rows: DataFrame, keys: list[str], share: float) -> DataFrame:
    """The blocks with more than ``share`` of the bytes or of the rows, and how many parts they need."""
    sizes = rows.groupBy(*keys).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sums = {k: sum(r[k] for r in sizes) for k in ("size", "n")}
    parts = [(*r[:-2], 1 + int(max(r[k] / (share * sums[k]) for k in sums))) for r in sizes]
    return rows.sparkSession.createDataFrame(
        [p for p in parts if p[-1] > 1], ", ".join(f"{k} int" for k in [*keys, "parts"]))


def plan_moves(rows: DataFrame, old_shards: int, new_shards: int) -> Moves:
    """The new shard of every block of ``rows``, which have hashes and a ``size``."""
    keys, splits = KEYS[:2], []
    for by, share in (("by_text", PART), ("by_id", HOT)):
        splits.append((by, _large_blocks(rows, keys, share / new_shards)))
        rows = _in_parts(rows, keys, *splits[-1])
        keys = [*keys, f"part_{by}"]
    sizes = [(tuple(r[:4]), r["size"], r["n"]) for r in rows.groupBy(*keys).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()]

    supply = np.zeros(old_shards, dtype=np.int64)
    for block, size, _ in sizes:
        supply[block[0]] += size
    even = np.diff(np.arange(new_shards + 1) * int(supply.sum()) // new_shards)
    cost = 1.0 - np.eye(old_shards, new_shards)
    placed = assign_blocks([r[:2] for r in sizes], least_cost_flow(supply.tolist(), even.tolist(), cost))
    before, plan = defaultdict(int), []
    for block, _, n in sorted(sizes):
        plan.append((*block, placed[block], before[placed[block]]))
        before[placed[block]] += n
    moved = [(block[0], shard) for block, shard in placed.items() if block[0] != shard]
    plan = rows.sparkSession.createDataFrame(
        plan, ", ".join(f"{k} int" for k in [*keys, "shard"]) + ", before long")
    return Moves(splits, plan, sorted({s for pair in moved for s in pair}), int(supply.sum()))


def _placed(rows: DataFrame, moves: Moves) -> DataFrame:
    """``rows``, which have hashes, with their blocks, new shards and the blocks' first slots."""
    for n, (by, parts) in enumerate(moves.splits):
        rows = _in_parts(rows, KEYS[:2 + n], by, parts)
    return rows.join(F.broadcast(moves.plan), KEYS)


def rewrite(docs: DataFrame, moves: Moves, old_shards: int, folder: str) -> None:
    """Write the new shards that gain or lose documents, as ``shard=N`` folders (``_shard=N`` if the
    documents have a column of that name); a shard whose documents all stay, and which gets no others,
    is left as it is. A row's shard follows from its hashes, so texts are exchanged only once."""
    files = 1 + moves.total // (FILE_BYTES * max(1, len(moves.touched)))
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), *_hashes(old_shards))
    _placed(rows, moves).where(F.col("shard").isin(moves.touched)) \
        .repartition(max(1, files * len(moves.touched)), "shard", F.pmod("row", F.lit(files))) \
        .select("doc.*", F.col("shard").alias(unused(docs, "shard"))) \
        .write.partitionBy(unused(docs, "shard")).parquet(folder)


def reshard(docs: DataFrame, old_shards: int = OLD_SHARDS, new_shards: int = NEW_SHARDS,
            folder: str | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, old_shard, shard, slot`` for every document. ``slot`` numbers a new
    shard's documents from 0. With a ``folder``, the new shards are written there."""
    text = F.coalesce("text", F.lit(""))
    rows = settled(docs.select(
        "doc_id", (F.octet_length(text) + FIXED_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), *_hashes(old_shards)))
    moves = plan_moves(rows, old_shards, new_shards)
    if folder:
        rewrite(docs, moves, old_shards, folder)
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy("doc_id", "text_crc32"))
    return _placed(rows, moves).withColumn("rank", rank).select(
        "doc_id", "size", "text_crc32", "old_shard", "shard",
        (F.col("before") + F.col("rank") - 1).alias("slot"))


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents moved from 16 shards by text hash to 24 shards of nearly equal bytes, which are
    written to a new folder in the session's shared one."""
    placed = reshard(read_documents(spark, root), folder=f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")
