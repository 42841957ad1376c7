"""The generation stage: send prompts to the judge model across the cluster.

This is the only Python stage of a rating job. It is a ``mapInPandas`` over Arrow batches:
the judge backend is loaded once per Python worker, rows are regrouped to the backend's group
size across batch boundaries, and the last partial group is judged too. Replies leave the task
a group or so at a time, so it never holds those of a whole batch. Column pruning and
every filter happen before it (Spark does not push filters through it), and its output is
written once per chunk, so a model call is never repeated by a second action.
"""

from __future__ import annotations

import pandas as pd
from pyspark.resource import ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.judges import GenerationSettings, JudgeFactory, load_judge

BATCHED, ROWWISE = "batched", "rowwise"
MODES = (BATCHED, ROWWISE)
ROWS_AT_ONCE = 128  # judged, or one group if that is more, before their replies leave the task's memory

GENERATED_FIELDS = [
    T.StructField("raw", T.StringType(), True),
    T.StructField("finished", T.BooleanType(), True),
    T.StructField("error", T.StringType(), True),
]


def _error_text(exc: BaseException) -> str:
    text = f"{type(exc).__name__}: {exc}".strip()
    return text or "generation failed"


def _one(judge, prompt, settings, check_finished):
    try:
        res = judge.generate([prompt], settings)
        if len(res) != 1:
            raise RuntimeError(f"backend returned {len(res)} replies for 1 prompt")
        text, finished = res[0]
        return text, (bool(finished) if check_finished and finished is not None else None), None
    except Exception as exc:
        return None, None, _error_text(exc)


def _judge_group(judge, prompts, settings):
    """Judge one group; if the group call fails, judge its rows one by one so that only the
    failing rows carry an error."""
    try:
        res = judge.generate(list(prompts), settings)
        if len(res) != len(prompts):
            raise RuntimeError(f"backend returned {len(res)} replies for {len(prompts)} prompts")
        return [(t, None if f is None else bool(f), None) for t, f in res]
    except Exception:
        return [_one(judge, p, settings, True) for p in prompts]


def _attach(pdf: pd.DataFrame, results) -> pd.DataFrame:
    out = pdf.reset_index(drop=True).copy()
    out["raw"] = pd.Series([r[0] for r in results], dtype=object)
    out["finished"] = pd.Series([r[1] for r in results], dtype=object)
    out["error"] = pd.Series([r[2] for r in results], dtype=object)
    return out


def _batched_fn(factory: JudgeFactory, settings: GenerationSettings, gpus: int = 0):
    size = max(int(settings.group_size), 1)
    together = size * max(1, ROWS_AT_ONCE // size)

    def run(batches):
        judge = None
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            full = (len(pdf) // size) * size
            for first in range(0, full, together):
                # Loaded on the first rows, so a task with no rows never loads a model.
                judge = judge or load_judge(factory, gpus)
                rows = pdf.iloc[first:min(first + together, full)]
                prompts, results = rows["prompt"].tolist(), []
                for start in range(0, len(rows), size):
                    results.extend(_judge_group(judge, prompts[start:start + size], settings))
                yield _attach(rows, results)
            carry = pdf.iloc[full:].copy()  # a slice would keep the whole batch in memory
        if carry is not None and len(carry):
            judge = judge or load_judge(factory, gpus)
            yield _attach(carry, _judge_group(judge, carry["prompt"].tolist(), settings))

    return run


def _rowwise_fn(factory: JudgeFactory, settings: GenerationSettings, gpus: int = 0):
    def run(batches):
        judge = None
        for pdf in batches:
            if not len(pdf):
                continue
            judge = judge or load_judge(factory, gpus)
            for start in range(0, len(pdf), ROWS_AT_ONCE):
                rows = pdf.iloc[start:start + ROWS_AT_ONCE]
                yield _attach(rows, [_one(judge, p, settings, False) for p in rows["prompt"]])

    return run


_SHIPPED_KEY = "spark.gavel.library.shipped"


def ship_library(spark) -> None:
    """Make this package importable in the Python workers, once per application.

    The model stage's functions and the judge factory are pickled by reference, so the
    workers import :mod:`gavel`. The package is zipped in memory, written through the Hadoop
    file system into the shared work folder (the checkpoint folder when the session names
    one) and registered with ``addPyFile``; Spark hands it to every executor."""
    if spark.conf.get(_SHIPPED_KEY, None) == "true":
        return
    import io
    import os
    import uuid
    import zipfile

    import gavel
    from gavel.plans.store_reports import work_root

    pkg = os.path.dirname(os.path.abspath(gavel.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(pkg):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc = spark.sparkContext
    jvm = sc._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/gavel-lib/gavel-{uuid.uuid4().hex}.zip")
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target.toString())
    spark.conf.set(_SHIPPED_KEY, "true")


def try_loading(spark, factories) -> None:
    """Load each judge once on an executor, so that one which can't be loaded fails the job
    before any model call."""
    ship_library(spark)
    for factory in factories:
        def load(batches, factory=factory):
            for batch in batches:
                load_judge(factory)
                yield batch

        spark.range(1, numPartitions=1).mapInPandas(load, "id long").count()


def whole_groups(df: DataFrame, size: int, tasks: int) -> DataFrame:
    """The rows dealt to ``tasks`` tasks in whole groups of ``size``, so that only one group is smaller.

    Rows are numbered by their place in their partition and a count of the partitions before it, which
    reads no texts. If partitions come out differently the second time, some groups are smaller, but
    every row stays."""
    part = df.select(F.spark_partition_id().alias("part")).groupBy("part").count()
    start, starts = 0, []
    for row in part.orderBy("part").collect():  # a row for each partition
        starts.append((row["part"], start))
        start += row["count"]
    starts = df.sparkSession.createDataFrame(starts, "_part int, _start long")
    placed = df.withColumns({"_part": F.spark_partition_id(),
                             "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    number = F.col("_place") + F.coalesce("_start", F.lit(0))
    return placed.join(F.broadcast(starts), "_part", "left").withColumn(
        "_task", (F.floor(number / size) % tasks).cast("int")).repartitionById(tasks, "_task") \
        .drop("_part", "_place", "_start", "_task")


def gpu_profile(spark, gpus_per_task: int = 1):
    """A resource profile that asks for GPUs, for the model stage only; None where Spark doesn't hand out
    GPUs (``spark.executor.resource.gpu.amount``)."""
    if int(spark.conf.get("spark.executor.resource.gpu.amount", "0")) < gpus_per_task:
        return None
    return ResourceProfileBuilder().require(TaskResourceRequests().cpus(1).resource("gpu", gpus_per_task)).build


def generate(df: DataFrame, factory: JudgeFactory, mode: str = BATCHED,
             settings: GenerationSettings | None = None, num_partitions: int | None = None,
             spread_by: str | None = None, gpus: int = 0) -> DataFrame:
    """Add ``raw``, ``finished`` and ``error`` to every row of ``df`` (which needs ``prompt``).

    One output row per input row. ``batched`` sends groups of ``settings.group_size`` prompts
    and checks ``finished``; ``rowwise`` sends one prompt at a time and leaves ``finished``
    null. Prompts are never truncated. ``num_partitions`` spreads the rows over that many model tasks,
    in whole groups or (``rowwise``) hashed on ``spread_by`` when given; the generated columns of ``df``,
    if present, are replaced. With ``gpus``, each task gets a GPU of its own: from Spark where it hands
    them out, else there are as many tasks as GPUs."""
    if mode not in MODES:
        raise ValueError(f"unknown generation mode {mode!r}; known: {', '.join(MODES)}")
    settings = settings or GenerationSettings()
    ship_library(df.sparkSession)
    base = df.drop(*[f.name for f in GENERATED_FIELDS if f.name in df.columns])
    profile = gpu_profile(df.sparkSession) if gpus else None
    if gpus and profile is None:
        num_partitions = gpus
    if num_partitions and mode == BATCHED:
        base = whole_groups(base, max(settings.group_size, 1), int(num_partitions))
    elif num_partitions:
        base = (base.repartition(int(num_partitions), spread_by) if spread_by
                else base.repartition(int(num_partitions)))
    schema = T.StructType(list(base.schema.fields) + GENERATED_FIELDS)
    fn = (_batched_fn if mode == BATCHED else _rowwise_fn)(factory, settings, gpus)
    return base.mapInPandas(fn, schema, profile=profile)


def judge_batched(df: DataFrame, factory: JudgeFactory, settings: GenerationSettings | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    return generate(df, factory, BATCHED, settings, num_partitions)


def judge_rowwise(df: DataFrame, factory: JudgeFactory, settings: GenerationSettings | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    return generate(df, factory, ROWWISE, settings, num_partitions)
