"""Dense positions, ids, slices, a repeatable shuffle and commit chunks.

Positions are global ranks within a group (a dataset or a scope). They are computed without
a window over the whole group: rows are ranked inside small buckets that follow from the order
columns' values (a stretch of a file, a range of hashes), and a row's position is its place in its
bucket plus the count of the group's rows in earlier buckets. Only the table of bucket counts
passes through a window over the group.

Order columns without such buckets, like conversation names, are range-partitioned instead (see
:func:`dense_positions`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.sources.examples import FILE_KEY, dataset_rows, selected_rows

DEFAULT_SEED = 4
SPAN = 1 << 16  # successive positions ranked by one task at a time
MARKS = 1 << 18  # numbers of 64 bits that mark wanted keys: a few MB, whatever the input


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    """Range partitions for ranking: as given, else the larger of the session's shuffle
    partitions and the cluster's cores, so every core ranks a slice of the keys."""
    if num_partitions:
        return int(num_partitions)
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and read it back from stable storage: a reliable checkpoint in the
    session's checkpoint folder, or (when none is set) a Parquet table in the work folder.
    Later uses see exactly the same rows, even after an executor is lost; a cache could be
    recomputed differently."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    from gavel.plans.store_reports import work_root

    path = f"{work_root(spark)}/gavel-tmp/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def dense_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                    name: str = "row_idx", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row within its group by ``order_cols``.

    ``group_cols + order_cols`` must be unique (ties would be ranked arbitrarily). Only those
    key columns are ranked: they are range-partitioned and sorted, tagged with their partition
    and place, and materialised once (see :func:`materialize`), so the per-partition counts
    and the tags come from the same rows. A group larger than a partition is spread over many
    tasks, and only the table of spans (at most one row per partition and group) passes
    through a window; it is broadcast. The positions are joined back on the keys; when ``df``
    is already hash-partitioned on exactly those keys (as after deduplicating on them), the
    wide rows are not shuffled again."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    n = _partitions(df, num_partitions)
    tagged = (
        df.select(*keys)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "positions").withColumn("_part", F.shiftright("_mid", 33))
    spans = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.select(
        *group_cols, "_part", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    ranked = tagged.join(F.broadcast(spans), [*group_cols, "_part"]).select(
        *keys, (F.col("_before") + F.col("_mid") - F.col("_first")).alias(name)
    )
    return df.join(ranked, keys)


def bucket_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                     buckets: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 0-based rank of each row within its group by ``order_cols``, which must be
    unique there.

    ``buckets`` are values that never fall as ``order_cols`` rise. Rows are ranked inside their
    bucket, and the group's rows in earlier buckets are added, so no task ever holds a group and
    nothing has to be sampled or stored first. Every column of ``df`` is shuffled: pass keys, and
    join wide columns afterwards (see :func:`with_records`)."""
    marks = [f"_bucket_{i}" for i in range(len(buckets))]
    df = df.withColumns(dict(zip(marks, buckets)))
    on = [*group_cols, *marks]
    earlier = Window.partitionBy(*group_cols).orderBy(*marks).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).select(
        *on, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*on).orderBy(*order_cols)) - 1
    return df.withColumn("_place", place).join(starts, on).withColumn(
        name, F.col("_before") + F.col("_place")).drop(*marks, "_before", "_place")


def span_of(column: str, span: int = SPAN) -> Column:
    """The bucket of a whole number: ``span`` successive values share one."""
    return F.floor(F.col(column) / F.lit(int(span)))


def assign_ids(selected: DataFrame, group: str = "dataset", name_col: str = "dataset",
               span: int = SPAN) -> DataFrame:
    """Add ``row_idx`` (dense, 0-based, by file name and place in the file within ``group``) and a
    string ``id``.

    A group that has any non-null native id keeps its ids unchanged (a null stays null);
    otherwise the id is ``<dataset>.<row_idx>``. Expects the ``_has_ids`` flag from
    :func:`gavel.sources.examples.select_split` (``keep_flags=True``) or computes it."""
    df = selected
    if "_has_ids" not in df.columns:
        if "id" in df.columns:
            flags = df.groupBy(group).agg(F.max(F.col("id").isNotNull()).alias("_has_ids"))
            df = df.join(F.broadcast(flags), group)
        else:
            df = df.withColumn("_has_ids", F.lit(False)).withColumn("id", F.lit(None).cast("string"))
    df = bucket_positions(df, [group], FILE_KEY, [F.col("file_name"), span_of("file_pos", span)], "row_idx")
    generated = F.concat(F.col(name_col), F.lit("."), F.col("row_idx").cast("string"))
    return df.withColumn(
        "id", F.when(F.col("_has_ids"), F.col("id").cast("string")).otherwise(generated)
    ).drop("_has_ids")


def numbered_keys(examples: DataFrame, dataset: str, files: Sequence[str] = ()) -> DataFrame:
    """The selected examples of a dataset (its train split, its listed files) as keys: ``dataset,
    split, file_name, file_pos, id, row_idx``. No other column is read."""
    keys = [c for c in ("dataset", "split", *FILE_KEY, "id") if c in examples.columns]
    return assign_ids(selected_rows(examples.select(*keys), dataset, files))


def with_records(examples: DataFrame, keys: DataFrame, dataset: str,
                 files: Sequence[str] = ()) -> DataFrame:
    """``keys`` (from :func:`numbered_keys`, filtered as needed) with the other columns of their
    records; repeated loads of a record collapse after the join has dropped the rest."""
    keys = materialize(keys, "keys")
    rows = dataset_rows(examples, dataset, files).drop("dataset", "split", "id", "loaded_at")
    return wanted_rows(rows, keys, FILE_KEY).join(keys, list(FILE_KEY)).dropDuplicates(list(FILE_KEY))


def wanted_rows(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose ``on`` columns are not in ``keys``, dropped where they are
    read, so that a join with ``keys`` shuffles little else than its result.

    The least and greatest value of each column go to the scan, which skips files and row groups outside
    them. Then a bit for each key's hash, of ``64 * MARKS``, is looked up in a broadcast table of fixed
    size. Rows that share a bit with a key stay, so the join is still needed. ``keys`` is read three
    times with that join and should be stored."""
    ends = keys.agg(*[f(c).alias(f"{n}_{c}") for c in on for n, f in (("min", F.min), ("max", F.max))]).first()
    low, high = ([ends[f"{n}_{c}"] for c in on] for n in ("min", "max"))
    for i, c in enumerate(on):
        rows = rows.where(F.col(c).between(F.lit(low[i]), F.lit(high[i])))
        if low[i] != high[i]:
            break  # later columns only narrow the rows of one value
    place = F.pmod(F.xxhash64(*on), F.lit(MARKS)).alias("_place")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({', '.join(on)}), 58) as int))")
    marks = keys.select(place, bit.alias("_bit")).groupBy("_place").agg(F.bit_or("_bit").alias("_bits"))
    return rows.withColumn("_place", place).join(F.broadcast(marks), "_place").where(
        F.col("_bits").bitwiseAND(bit) != 0).drop("_place", "_bits")


def slice_bounds(offset: int = -1, last_index: int = -1):
    """(lower, upper) bounds of the half-open slice, None meaning open; None for both when no
    slice applies. Negative values mean no bound, never counting from the end."""
    if not (offset > 0 or last_index >= 0):
        return None, None
    return max(offset, 0), (last_index if last_index >= 0 else None)


def slice_rows(df: DataFrame, offset: int = -1, last_index: int = -1) -> DataFrame:
    """Keep positions in ``[offset, last_index)``; bounds past the end clamp by themselves and
    an inverted range keeps nothing. A plain predicate on ``row_idx``, so it never gathers rows
    into one partition."""
    lo, hi = slice_bounds(offset, last_index)
    if lo is not None and lo > 0:
        df = df.where(F.col("row_idx") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("row_idx") < F.lit(hi))
    return df


def shuffle_key(seed: int = DEFAULT_SEED):
    """A hash of the seed, id and position: the same for any partitioning or file split."""
    return F.xxhash64(F.lit(int(seed)), F.col("id"), F.col("row_idx"))


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``shuffle_pos``: a permutation of 0..n-1 within each group, ordered by
    :func:`shuffle_key` (ties broken by ``row_idx``). Which rows exist never changes."""
    keyed = df.withColumn("_shuffle_key", shuffle_key(seed))
    if not group_cols:
        keyed = keyed.withColumn("_all", F.lit(0))
        group = ["_all"]
    else:
        group = list(group_cols)
    out = bucket_positions(keyed, group, ["_shuffle_key", "row_idx"],
                           [F.shiftright("_shuffle_key", 48)], "shuffle_pos")
    return out.drop("_shuffle_key", *(["_all"] if not group_cols else []))


def chunk_rows(df: DataFrame, chunk_size: int, by: str = "row_idx",
               group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``chunk``: rank by ``by`` (a whole number, unique within the group) divided by
    ``chunk_size``, rounded down; every chunk but the last holds ``chunk_size`` rows."""
    if chunk_size <= 0:
        raise ValueError("chunk_size must be positive")
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
        group = ["_all"]
    else:
        group = list(group_cols)
    ranked = bucket_positions(df, group, [by], [span_of(by)], "_rank")
    out = ranked.withColumn("chunk", F.expr(f"_rank div {int(chunk_size)}"))
    return out.drop("_rank", *(["_all"] if not group_cols else []))
