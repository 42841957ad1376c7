"""The rating store: an append-only Parquet table of outcomes, partitioned by scope.

Every run appends its outcomes (failures included) under a new ``run_seq`` and never rewrites
earlier rows. The current rating of an id is derived when read (see
:mod:`gavel.operators.store_views`), so a later accepted rating replaces an earlier one
without an update in place. Partitioning by scope lets a run read only its own scope.

Rows carry the id of their commit, and readers only take those of finished commits (see
:mod:`gavel.sources.commits`). A plain Parquet table of outcomes is a store without commits.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources.commits import CommitLog, Snapshot
from gavel.sources.schemas import RATING_LOG
from gavel.sources.tables import read_existing

LOG_COLUMNS = [f.name for f in RATING_LOG.fields]
STORED = T.StructType([*RATING_LOG.fields, T.StructField("commit_id", T.StringType())])


class RatingStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = CommitLog(spark, self.path)

    def _rows(self, seen: Snapshot, folder: str = "") -> DataFrame:
        """The outcomes that count, of the whole store or a ``folder`` in it."""
        out = self.spark.createDataFrame([], RATING_LOG)
        for generation in sorted({seen.generation, *seen.commits}):
            root = self.commits.folder(generation)
            rows = read_existing(self.spark, root + folder, STORED, basePath=root)
            if rows is not None:
                counts = F.col("commit_id").isin(seen.commits.get(generation, []))
                if generation == seen.generation:
                    counts |= F.col("commit_id").isNull()
                out = out.unionByName(rows.where(counts).select(*LOG_COLUMNS))
        return out

    def read(self) -> DataFrame:
        """All stored outcomes; empty (with the store schema) before the first write."""
        return self._rows(self.commits.snapshot())

    def scope_rows(self, scope: str) -> DataFrame:
        """The outcomes of one scope, read from that scope's folder only, so the cost of
        opening the store does not grow with the number of scopes in it."""
        rows = self._rows(self.commits.snapshot(), f"/scope={partition_escape(scope)}")
        return rows.where(F.col("scope") == F.lit(scope))

    def ok_ids(self, scope: str) -> DataFrame:
        """Distinct ids with an accepted rating under ``scope``."""
        return scan_ratings(self.scope_rows(scope), scope)

    def next_run_seq(self, scope: str) -> int:
        """One above the scope's highest run number, 1 for a new scope (a small aggregate over
        one scope partition)."""
        row = self.scope_rows(scope).agg(F.max("run_seq").alias("m")).collect()[0]
        return 1 if row["m"] is None else int(row["m"]) + 1

    def append(self, outcomes: DataFrame, scope: str, run_seq: int) -> None:
        """Append outcomes as one commit, all or nothing. Rows without an id cannot be looked up and
        are not stored."""
        rows = outcomes.where(F.col("id").isNotNull()).select(
            F.col("id").cast("string").alias("id"),
            F.lit(scope).alias("scope"),
            F.col("row_idx").cast("long").alias("row_idx"),
            F.lit(int(run_seq)).cast("long").alias("run_seq"),
            "status",
            F.col("score").cast("double").alias("score"),
            "response",
            "error",
            F.current_timestamp().alias("written_at"),
        )
        # Written by the tasks that made them: a shuffle here could lose paid model calls. Each
        # scope's folder is a target of its own, so runs of different scopes can write at once.
        generation, commit = self.commits.snapshot().generation, uuid.uuid4().hex
        rows.select(*LOG_COLUMNS, F.lit(commit).alias("commit_id")).drop("scope").write.mode("append").parquet(
            f"{self.commits.folder(generation)}/scope={partition_escape(scope)}")
        self.commits.commit(generation, commit)

    def append_runs(self, outcomes: DataFrame) -> None:
        """Append outcomes of several scopes at once (``scope`` column), each scope under its
        next run number: one above its highest stored run, 1 for a new scope. The per-scope
        maxima are one row per scope (bounded by the configuration table) and are broadcast."""
        top = self.read().groupBy("scope").agg(F.max("run_seq").alias("_top"))
        rows = outcomes.where(F.col("id").isNotNull()).join(F.broadcast(top), "scope", "left")
        rows = rows.select(
            F.col("id").cast("string").alias("id"),
            "scope",
            F.col("row_idx").cast("long").alias("row_idx"),
            (F.coalesce(F.col("_top"), F.lit(0)) + F.lit(1)).cast("long").alias("run_seq"),
            "status",
            F.col("score").cast("double").alias("score"),
            "response",
            "error",
            F.current_timestamp().alias("written_at"),
        )
        self.append_log(rows)

    def append_log(self, rows: DataFrame) -> None:
        """Append rows that have all of the store's columns as one commit, all or nothing."""
        generation, commit = self.commits.snapshot().generation, uuid.uuid4().hex
        write_log(rows, self.commits.folder(generation), "append", commit)
        self.commits.commit(generation, commit)

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace what the store holds now by ``change`` of it, at once, while readers and writers go on:
        they see the old rows or the new ones, and commits made meanwhile stay.
        ``rewrite(store_views.compact)`` compacts the store."""
        seen, generation = self.commits.snapshot(), self.commits.new_generation()
        write_log(change(self._rows(seen)), self.commits.folder(generation), "errorifexists")
        self.commits.replace(seen, generation)


# Characters Spark escapes as %XX in partition folder names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}


def partition_escape(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def write_log(rows: DataFrame, path: str, mode: str, commit: str | None = None) -> None:
    """Write rating-log rows partitioned by scope. Those of a store's ``commit`` count once it is finished.

    The rows are rebalanced by scope first, so each scope folder gets a few files of a
    reasonable size instead of one per upstream task; adaptive execution splits a scope too
    large for one task."""
    out = rows.select(*LOG_COLUMNS, *([F.lit(commit).alias("commit_id")] if commit else [])).hint("rebalance", "scope")
    out.write.mode(mode).partitionBy("scope").parquet(path)


def scan_ratings(log: DataFrame, scope: str) -> DataFrame:
    """Distinct ids that have an outcome with status exactly 'ok' under ``scope``."""
    return (
        log.where((F.col("scope") == F.lit(scope)) & (F.col("status") == F.lit("ok")))
        .select("id")
        .distinct()
    )
