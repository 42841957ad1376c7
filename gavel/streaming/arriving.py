"""Rate instruction examples as the files of a dataset arrive.

The example table is read as a stream with its fixed schema. Streaming deduplication on
``(file_name, file_pos)`` keeps, in the checkpoint, the key of every record already taken,
so a record loaded again or arriving late is judged at most once, across restarts too.
Each micro-batch is one rating run of the scope:

1. drop rows whose id already has an accepted rating in the store (read at the batch's
   start, so it sees every earlier batch's commits);
2. validate, build prompts, judge the valid rows in the model stage;
3. write the batch's outcomes to ``<out>/batch_id=N`` (reused, not judged again, when the
   batch is replayed after a failure), then append them to the store under run number
   ``first_run + N`` unless that run is already there.

Both writes are single Spark jobs that commit all or nothing, so a stop at any point neither
loses nor repeats committed outcomes. The store keeps ``file_pos`` as the position column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.judges import JudgeFactory
from gavel.operators import prompts, records
from gavel.plans.rating import ScopeConfig, judge_chunk
from gavel.sources.store import RatingStore
from gavel.sources.tables import TableSet, read_existing

STREAM_OUTCOME_COLUMNS = ["id", "file_name", "file_pos", "status", "score", "response", "error"]

_START = T.StructType([T.StructField("first_run", T.LongType())])


def _first_run(spark: SparkSession, store: RatingStore, scope: str, base: str) -> int:
    """The run number of batch 0, fixed when the stream first starts and kept beside its
    checkpoint, so a restart numbers its batches as before."""
    path = f"{base}/first_run"
    found = read_existing(spark, path, _START)
    row = found.first() if found is not None else None
    if row:
        return int(row["first_run"])
    first = store.next_run_seq(scope)
    spark.createDataFrame([(first,)], _START).coalesce(1).write.mode("overwrite").parquet(path)
    return first


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def rate_arriving_files(spark: SparkSession, root: str, store: RatingStore, cfg: ScopeConfig,
                        factory: JudgeFactory, base: str, once: bool = True,
                        max_files_per_trigger: int | None = None,
                        num_partitions: int | None = None) -> DataFrame:
    """Run (or resume, with the same ``base`` folder) the arriving-files rating stream of an
    instruction scope; with ``once`` it processes what has arrived and stops. Returns every
    outcome the stream has committed."""
    cfg.check()
    t = TableSet(spark, root)
    tokens = prompts.template_tokens(t.read("prompt_tokens"), cfg.template)
    first_run = _first_run(spark, store, cfg.scope, base)
    out_path = f"{base}/outcomes"
    num_partitions = num_partitions or spark.sparkContext.defaultParallelism

    rows = t.stream("instruct_examples", max_files_per_trigger).where(
        F.col("dataset") == F.lit(cfg.dataset))
    if cfg.files:
        rows = rows.where(F.col("file_name").isin(list(cfg.files)))
    if cfg.split is not None:
        rows = rows.where(F.col("split") == F.lit(cfg.split))
    rows = rows.select("file_name", "file_pos", "id", "instruction", "input", "output")
    rows = rows.dropDuplicates(["file_name", "file_pos"])

    def batch(df: DataFrame, batch_id: int) -> None:
        target = f"{out_path}/batch_id={int(batch_id)}"
        run_seq = first_run + int(batch_id)
        if not _exists(spark, target):
            pending = df.join(store.ok_ids(cfg.scope), "id", "left_anti")
            pending = records.validate_instruct(pending.withColumn("row_idx", F.col("file_pos")))
            judged = prompts.judge_rows(pending, cfg.rubric, records.INSTRUCT)
            judged = prompts.format_model_prompt(judged, cfg.template, tokens)
            staged = judged.select("id", "file_name", "file_pos", "row_idx", "valid", "reason",
                                   F.when(F.col("valid"), F.col("prompt")).alias("prompt"))
            result = judge_chunk(staged, factory, cfg, num_partitions, keep=("file_name", "file_pos"))
            result.select(*STREAM_OUTCOME_COLUMNS, "row_idx").write.mode("overwrite").parquet(target)
        committed = spark.read.parquet(target).drop("file_name", "file_pos").where("id is not null")
        stored = store.scope_rows(cfg.scope).where(F.col("run_seq") == F.lit(run_seq))
        if not stored.isEmpty():  # a commit may have been cut short: only what it lacks is added
            committed = committed.exceptAll(stored.select(*committed.columns))
        if not committed.isEmpty():
            store.append(committed, cfg.scope, run_seq)

    writer = (rows.writeStream.foreachBatch(batch)
              .option("checkpointLocation", f"{base}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if not once:
        return None
    query.awaitTermination()
    found = read_existing(spark, out_path, outcome_schema())
    if found is None:
        return spark.createDataFrame([], outcome_schema())
    return found.select(*STREAM_OUTCOME_COLUMNS)


def outcome_schema() -> T.StructType:
    return T.StructType([
        T.StructField("id", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("file_pos", T.LongType()), T.StructField("status", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
    ])


def new_stream_base(spark: SparkSession, scope: str) -> str:
    from gavel.plans.store_reports import work_root

    return f"{work_root(spark)}/gavel-streams/arriving-{scope}-{uuid.uuid4().hex}"

