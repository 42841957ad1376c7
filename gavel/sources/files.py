"""Load raw dataset files (JSON Lines, CSV or Parquet) as an example table.

The result has the example-table layout: ``dataset``, ``split``, ``file_name``, ``file_pos``
(the 0-based place of the record in its file), the record's own columns, and ``loaded_at``.

Parquet files carry a row index in their metadata. For JSON Lines and CSV the place of a
record is rebuilt from how Spark reads a file: a file is cut into blocks, each block is read
by one task in file order, and a task reads its blocks one after another. So each row is
tagged with its file, its block's start offset and an id that rises within the task; the
rows of each block are counted (one small row per block), a window over a file's blocks
gives the rows before each block, and the place is that count plus the row's rank inside
its block. Only the table of blocks passes through the window; no file is ever gathered
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Blocks broadcast at most: each is a file name and three numbers.
BROADCAST_BLOCK_LIMIT = 500_000

# Split names as they appear in dataset file names such as "train-00001-of-00800.jsonl".
SPLIT_PATTERN = r"(?:^|/)(train|test|validation)[-_.]"


def split_of(file_name) -> F.Column:
    """The split named by a file name, or null when the name carries none."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    found = F.regexp_extract(col, SPLIT_PATTERN, 1)
    return F.when(found != F.lit(""), found)


def load_files(spark: SparkSession, paths: Sequence[str], dataset: str, fmt: str = "json",
               schema: T.StructType | None = None, options: dict | None = None,
               file_name_root: str | None = None) -> DataFrame:
    """Read the files of one dataset (a fixed ``schema`` is strongly advised: no inference
    pass over the data) and add the example-table columns. ``file_name`` is the file's path
    relative to ``file_name_root`` when given, else its full path."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load(list(paths))
    value_cols = [c for c in raw.columns if c not in ("dataset", "split", "file_name", "file_pos")]
    path = F.col("_metadata.file_path")
    if file_name_root:
        # The metadata path is a URI ("file:/...", "s3://bucket/..."); cut at the root's path.
        prefix = file_name_root.split("://", 1)[-1].removeprefix("file:").rstrip("/") + "/"
        at = F.locate(prefix, path)
        path = F.when(at > 0, path.substr(at + F.lit(len(prefix)), F.lit(1 << 30))).otherwise(path)
    if fmt == "parquet":
        placed = raw.select(*value_cols, path.alias("file_name"),
                            F.col("_metadata.row_index").alias("file_pos"))
    else:
        placed = _positions_from_blocks(raw, value_cols, path)
    return placed.select(
        F.lit(dataset).alias("dataset"), split_of("file_name").alias("split"), "file_name",
        F.col("file_pos").cast("long").alias("file_pos"), *value_cols,
        F.current_timestamp().alias("loaded_at"),
    )


def _positions_from_blocks(raw: DataFrame, value_cols: list[str], path: F.Column) -> DataFrame:
    tagged = raw.select(
        *value_cols, path.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = tagged.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_name", "_block", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per file block (about one per 128 MB read): broadcast after a size check.
    if blocks.limit(BROADCAST_BLOCK_LIMIT + 1).count() <= BROADCAST_BLOCK_LIMIT:
        blocks = F.broadcast(blocks)
    placed = tagged.join(blocks, ["file_name", "_block"])
    return placed.select(
        *value_cols, "file_name",
        (F.col("_before") + F.col("_mid") - F.col("_first")).alias("file_pos"))
