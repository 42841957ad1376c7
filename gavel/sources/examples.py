"""Scanning example tables: pick a dataset (or every scope's dataset), its files, its split.

Example tables hold one row per record of a dataset file, as loaded, with ``dataset``,
``split``, ``file_name`` and ``file_pos``. A record loaded more than once appears as exact
copies sharing ``(file_name, file_pos)``; every scan collapses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_KEY = ("file_name", "file_pos")


def value_columns(df: DataFrame) -> list[str]:
    """Every column but the load time, which differs between copies of one record."""
    return [c for c in df.columns if c != "loaded_at"]


def dataset_rows(examples: DataFrame, dataset: str, files: Sequence[str] = ()) -> DataFrame:
    """Rows of one dataset (and its listed files), as loaded: copies not yet collapsed."""
    df = examples.where(F.col("dataset") == F.lit(dataset))
    if files:
        df = df.where(F.col("file_name").isin(list(files)))
    return df


def selected_rows(examples: DataFrame, dataset: str, files: Sequence[str] = (),
                  split: str = "train") -> DataFrame:
    """:func:`scan_dataset` then :func:`select_split`, with the split and id flags taken from
    the rows as loaded, and ``_has_ids`` kept for positions and ids."""
    return select_split(scan_dataset(examples, dataset, files), split=split, keep_flags=True,
                        flags_from=dataset_rows(examples, dataset, files))


def scan_dataset(examples: DataFrame, dataset: str, files: Sequence[str] = ()) -> DataFrame:
    """Rows of one dataset (exact, case-sensitive name), only the listed files when ``files``
    is non-empty, one row per ``(file_name, file_pos)``, load time dropped.

    Both predicates are literals, so they reach the Parquet scan as pushed filters."""
    df = dataset_rows(examples, dataset, files)
    return df.select(*value_columns(df)).dropDuplicates(["dataset", *FILE_KEY])


def scan_for_scopes(examples: DataFrame, scopes: DataFrame, collapse: bool = True) -> DataFrame:
    """Every scope's rows at once: the scope's dataset, limited to its file list when that is
    non-empty, one row per ``(scope, file_name, file_pos)``.

    ``scopes`` is the configuration table (fixed size), so it is broadcast; each example row
    meets only the scopes of its own dataset and no pairs are formed beyond those."""
    cfg = F.broadcast(scopes.select("scope", "dataset", F.col("files").alias("_files")))
    df = examples.select(*value_columns(examples)).join(cfg, "dataset")
    df = df.where((F.size("_files") == 0) | F.array_contains("_files", F.col("file_name")))
    df = df.drop("_files")
    return df.dropDuplicates(["scope", *FILE_KEY]) if collapse else df


def select_split(df: DataFrame, group: str = "dataset", split: str = "train",
                 keep_flags: bool = False, flags_from: DataFrame | None = None) -> DataFrame:
    """Keep the ``split`` rows of each group when it has any; keep every row of a group whose
    rows all have a null split; otherwise keep nothing. Case matters.

    The per-group flags come from a small aggregate joined back on the group key; with
    ``keep_flags`` the column ``_has_ids`` (any non-null id in the group) is kept for
    :func:`gavel.operators.positions.assign_ids`. The flags only depend on values that
    copies of a record share, so ``flags_from`` may give the rows before copies collapse,
    which spares that aggregate its own shuffle."""
    aggs = [
        F.max(F.coalesce((F.col("split") == F.lit(split)), F.lit(False))).alias("_has_split"),
        F.max(F.col("split").isNotNull()).alias("_has_any_split"),
    ]
    if "id" in df.columns:
        aggs.append(F.max(F.col("id").isNotNull()).alias("_has_ids"))
    # One row per group (a dataset or a scope): broadcast, so a hot group is never gathered.
    source = df if flags_from is None else flags_from
    flags = F.broadcast(source.groupBy(group).agg(*aggs))
    out = df.join(flags, group).where(
        (F.col("_has_split") & (F.col("split") == F.lit(split))) | ~F.col("_has_any_split")
    )
    out = out.drop("_has_split", "_has_any_split")
    if not keep_flags and "_has_ids" in out.columns:
        out = out.drop("_has_ids")
    return out
