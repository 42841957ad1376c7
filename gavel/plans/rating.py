"""The rating job: select a scope's examples, skip rated ids, judge the rest, store outcomes.

    scan -> split -> positions and ids -> slice -> skip rated -> validate -> prompts -> stage
    per chunk: read chunk -> model stage -> echo, score, status -> one append to the store

The pending set is written to a staging table once, at the start, so the store snapshot that
decides what is pending is fixed even while this run appends to the store, and the model stage
reads materialised rows instead of recomputing the selection. A chunk reaches the store in one commit,
all or nothing. Chunks that are judged in seconds share a commit, so that the time of a run depends on
its rows and not on the number of its chunks. Running again with the same staging folder judges the
staged rows that the store lacks. A fresh run (new staging folder) re-reads the store and so retries
every earlier failure and skips every accepted id.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions import templates
from gavel.judges import GenerationSettings, JudgeFactory, judge_for
from gavel.operators import generation, outcomes, positions, prompts, records
from gavel.operators.store_views import rerun_candidates
from gavel.sources.files import load_files
from gavel.sources.schemas import OUTCOME
from gavel.sources.store import RatingStore
from gavel.sources.tables import TableSet, read_existing

LAYOUTS = ("alpaca", "chat", "roleplay", "turns")
OUTCOME_COLUMNS = [f.name for f in OUTCOME.fields]
COMMIT_ROWS = 100_000  # positions that one commit covers unless a run says otherwise
COMMIT_SECONDS = 30  # work that a stop may lose beyond a chunk; quick chunks share commits of up to about this
TASK_PROMPTS = 2_048
INSTRUCT_RECORD = T.StructType([T.StructField(c, T.StringType())
                                for c in ("id", "instruction", "input", "output")])


@dataclass(frozen=True)
class ScopeConfig:
    """One rating configuration (a row of the scope table).

    In place of a built-in name, ``layout`` takes a function from example rows to records with
    ``instruction``, ``input`` and ``output``; ``rubric`` one from records to judge rows with
    ``instruction`` and ``input``; and ``template`` one from those two columns to the prompt's
    text, which the cue for the model's reasoning follows. ``template`` may also be a text with
    ``{instruction}`` and ``{input}`` in it."""

    scope: str
    dataset: str
    split: str | None = None
    files: tuple = ()
    layout: str | Callable[[DataFrame], DataFrame] = "alpaca"
    rubric: str | Callable[[DataFrame], DataFrame] = "assistant"
    template: str | Callable[[Column, Column], Column] = "alpaca"
    model: str = ""
    mode: str = "batched"
    group_size: int = 128
    temperature: float = 0.7
    top_p: float = 0.1
    top_k: int = 40
    max_reply_tokens: int = 300

    @classmethod
    def from_row(cls, row) -> "ScopeConfig":
        d = row.asDict()
        return cls(
            scope=d["scope"], dataset=d["dataset"], split=d.get("split"),
            files=tuple(d.get("files") or ()), layout=d["layout"], rubric=d["rubric"],
            template=d["template"], model=d.get("model") or "", mode=d["mode"],
            group_size=int(d.get("group_size") or 1), temperature=float(d["temperature"]),
            top_p=float(d["top_p"]), top_k=int(d["top_k"]),
            max_reply_tokens=int(d["max_reply_tokens"]),
        )

    @classmethod
    def load(cls, scopes: DataFrame, scope: str) -> "ScopeConfig":
        rows = scopes.where(F.col("scope") == F.lit(scope)).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"scope {scope!r} is {'unknown' if not rows else 'not unique'}")
        return cls.from_row(rows[0])

    def check(self) -> "ScopeConfig":
        """Refuse unknown names before any data is read or any model is called."""
        if not callable(self.layout) and self.layout not in LAYOUTS:
            raise ValueError(f"unknown layout {self.layout!r}; known: {', '.join(LAYOUTS)}")
        prompts.check_rubric(self.rubric)
        templates.check_template(self.template)
        if self.mode not in generation.MODES:
            raise ValueError(f"unknown mode {self.mode!r}")
        return self

    def settings(self) -> GenerationSettings:
        return GenerationSettings().with_(
            max_reply_tokens=self.max_reply_tokens, temperature=self.temperature,
            top_p=self.top_p, top_k=self.top_k,
            group_size=self.group_size if self.mode == generation.BATCHED else 1,
        )


# ------------------------------------------------------------------ selection per layout

def _table_for(cfg: ScopeConfig) -> str:
    if callable(cfg.layout):
        raise ValueError("a run with its own record parser needs its examples too")
    if cfg.layout == "alpaca":
        return "commit_examples" if cfg.rubric == "commitpack" else "instruct_examples"
    return {"chat": "chat_examples", "roleplay": "roleplay_examples", "turns": "turn_rows"}[cfg.layout]


def parse_layout(rows: DataFrame, cfg: ScopeConfig) -> tuple[DataFrame, str]:
    """Example rows as records of the scope's layout, and the records' kind."""
    if callable(cfg.layout):
        return cfg.layout(rows), records.INSTRUCT
    if cfg.layout == "alpaca":
        if cfg.rubric == "commitpack":
            return records.commit_to_instruct(rows), "commit"
        return rows, records.INSTRUCT
    rows = records.normalize(rows)
    if cfg.layout == "roleplay":
        return rows.withColumn("bio", F.col("model_char.description")), records.ROLEPLAY
    return rows, records.CHAT


def validate(df: DataFrame, kind: str, rubric: str) -> DataFrame:
    """Add ``valid`` and ``reason``. A record without an id cannot be stored, so a null id is
    a bad record for every kind."""
    null_id = [(F.col("id").isNull(), "null id")]
    if kind == records.INSTRUCT:
        checks = records.instruct_checks()
    elif kind == "commit":
        checks = null_id + [(F.col("instruction").isNull(), "null message"),
                            (F.col("output").isNull(), "null new code")]
    else:
        need_reply = not (kind == records.ROLEPLAY and rubric == "rp")
        checks = null_id + records.chat_checks(F.col("messages"), need_model_reply=need_reply)
    return records.with_validity(df, checks)


def pending_examples(tables: TableSet, store: RatingStore | None, cfg: ScopeConfig,
                     offset: int = -1, last_index: int = -1, only_ids: DataFrame | None = None,
                     examples: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Selected, sliced examples whose id has no accepted rating under the scope (null ids are
    kept; they become bad records), validated.

    Positions count the rows of the dataset's selected split (its listed files, or all), in
    order of file name then place in the file; turn-per-row data counts conversations in
    order of ``conv_ref``. All of this runs on keys; only the rows left are read with their
    texts."""

    def wanted(keys: DataFrame) -> DataFrame:
        keys = positions.slice_rows(keys, offset, last_index)
        if store is not None:
            keys = keys.join(store.ok_ids(cfg.scope), "id", "left_anti")
        if only_ids is not None:
            keys = keys.join(only_ids.select("id").distinct(), "id", "left_semi")
        return keys

    raw = examples if examples is not None else tables.read(_table_for(cfg))
    if cfg.layout == "turns":
        turns, key = raw.where(F.col("dataset") == F.lit(cfg.dataset)), ["dataset", "conv_ref"]
        keys = positions.dense_positions(turns.select(*key).distinct(), ["dataset"], ["conv_ref"])
        keys = wanted(keys.withColumn(
            "id", F.concat(F.col("dataset"), F.lit("."), F.col("row_idx").cast("string"))))
        keys = positions.materialize(keys, "keys")
        turns = positions.wanted_rows(turns, keys, key)
        recs = records.group_turns(turns.join(keys.select(*key), key, "left_semi")).join(keys, key)
        return validate(recs, records.CHAT, cfg.rubric), records.CHAT
    keys = wanted(positions.numbered_keys(raw, cfg.dataset, cfg.files))
    recs, kind = parse_layout(positions.with_records(raw, keys, cfg.dataset, cfg.files), cfg)
    return validate(recs, kind, cfg.rubric), kind


def with_prompts(df: DataFrame, kind: str, cfg: ScopeConfig, tokens: dict) -> DataFrame:
    """Add the model ``prompt`` for valid rows (null for invalid ones)."""
    judged = prompts.judge_rows(df, cfg.rubric, kind)
    judged = prompts.format_model_prompt(judged, cfg.template, tokens)
    return judged.withColumn("prompt", F.when(F.col("valid"), F.col("prompt")))


# ------------------------------------------------------------------ staging and commits

def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) or pass a staging folder")
    return root.rstrip("/")


def new_staging(spark: SparkSession, label: str) -> str:
    return f"{checkpoint_root(spark)}/gavel-runs/{label}-{uuid.uuid4().hex}"


# Pending rows of a run as staged: in folders of whole chunks, about ``COMMIT_ROWS`` rows each.
STAGED = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("shuffle_pos", T.LongType()),
    T.StructField("chunk", T.LongType()),
])

MANIFEST = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("run_seq", T.LongType()),
])


def _read_manifest(spark: SparkSession, staging: str):
    found = read_existing(spark, f"{staging}/manifest", MANIFEST)
    return found.first() if found is not None else None


def _unkeyed(staged: DataFrame) -> DataFrame:
    """The outcomes of staged rows without an id, which are all bad records."""
    return staged.where(F.col("id").isNull()).select(
        "scope", "id", "row_idx", F.lit(outcomes.BAD_RECORD).alias("status"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("string").alias("response"),
        F.col("reason").alias("error"))


@dataclass
class RunResult:
    """Where a run's outcomes are and how to read them."""

    spark: SparkSession
    store: RatingStore
    scope: str
    run_seq: int
    staging: str
    committed_now: list = field(default_factory=list)

    def prompts(self) -> DataFrame:
        """The model prompt of every pending row of this run; null for bad records."""
        return self.spark.read.schema(STAGED).parquet(f"{self.staging}/pending").select(
            "id", "row_idx", "prompt")

    def outcomes(self) -> DataFrame:
        """This run's outcomes: stored rows of its run number, plus bad records without an id
        (which the store cannot hold), from the staged pending rows."""
        stored = self.store.scope_rows(self.scope).where(F.col("run_seq") == F.lit(self.run_seq))
        stored = stored.select(*OUTCOME_COLUMNS)
        staged = self.spark.read.schema(STAGED).parquet(f"{self.staging}/pending")
        return stored.unionByName(_unkeyed(staged).drop("scope"))


def judge_chunk(rows: DataFrame, factory: JudgeFactory, cfg: ScopeConfig,
                num_partitions: int | None, keep: tuple = (), gpus: int = 0) -> DataFrame:
    """Outcomes of staged rows: valid rows go through the model stage, invalid rows become bad
    records without reaching it. Columns named in ``keep`` are carried through."""
    keep = list(keep)
    valid = rows.where(F.col("valid")).select("id", "row_idx", "prompt", *keep)
    gen = generation.generate(valid, factory, cfg.mode, cfg.settings(), num_partitions, "row_idx", gpus)
    judged = outcomes.classify(gen, trim=cfg.mode == generation.ROWWISE)
    # A failed generation always carries a reason, even when the backend gave none.
    judged = judged.withColumn("error", F.when(
        F.col("status") == F.lit(outcomes.ERROR), F.coalesce(F.col("error"), F.lit("no reply"))
    ).otherwise(F.col("error"))).select(*OUTCOME_COLUMNS, *keep)
    bad = rows.where(~F.col("valid")).select(
        *keep, "id", "row_idx", F.lit(outcomes.BAD_RECORD).alias("status"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("string").alias("response"),
        F.col("reason").alias("error"),
    )
    return judged.unionByName(bad)


def model_tasks(n_prompts: int, group_size: int, parallelism: int) -> int:
    """Tasks for so many prompts: none gets less than a group while others wait, all cores work
    when there are groups enough, and a lost task repeats about ``TASK_PROMPTS`` calls at most."""
    groups = -(-n_prompts // max(group_size, 1))
    return max(1, min(groups, max(parallelism, -(-n_prompts // TASK_PROMPTS))))


def chunks_together(last: int, seconds: float) -> int:
    """How many chunks to judge and commit next, after ``last`` of them took so many seconds."""
    if seconds * 4 < COMMIT_SECONDS:
        return last * 4
    return last if seconds <= COMMIT_SECONDS else max(1, last // 4)


def rate_scope(spark: SparkSession, tables: TableSet | None, store: RatingStore,
               scope: str | ScopeConfig, factory: JudgeFactory | Mapping[str, JudgeFactory], *,
               offset: int = -1, last_index: int = -1, shuffle: bool = False,
               seed: int = positions.DEFAULT_SEED, chunk_size: int | None = None,
               staging: str | None = None, max_chunks: int | None = None,
               only_ids: DataFrame | None = None, num_partitions: int | None = None,
               examples: DataFrame | None = None, gpus: int = 0) -> RunResult:
    """Rate every pending example of a scope and append the outcomes to the store.

    ``factory`` builds the judge; given several by model name, the scope's model decides, and a
    judge of another model than the scope's is refused. ``examples`` replaces the layout's table,
    for instance with files read by :func:`gavel.sources.files.load_files`.

    ``chunk_size`` splits the pending rows into chunks of that many (by position, or by shuffled
    position when ``shuffle``); without it a chunk covers ``COMMIT_ROWS`` positions. A run that is
    stopped loses the chunk at work, or several if together they take about ``COMMIT_SECONDS``.
    ``max_chunks`` stops after that many chunks in this call, and calling again with the same
    ``staging`` folder judges the staged rows that the store lacks, also those of a chunk whose
    commit was cut short. ``only_ids`` limits the run to those ids (used to retry failures).
    ``num_partitions`` sets the model stage's tasks (default: see :func:`model_tasks`). With ``gpus``,
    each copy of the model has a GPU to itself. ``tables`` may be None for a :class:`ScopeConfig` with
    ``examples``; special tokens are then empty."""
    cfg = scope if isinstance(scope, ScopeConfig) else ScopeConfig.load(tables.read("judge_scopes"), scope)
    factory = judge_for(cfg.check().model, factory)
    staging = staging or new_staging(spark, cfg.scope)
    manifest = _read_manifest(spark, staging)
    if manifest is None:
        own = callable(cfg.template) or templates.is_text(cfg.template)
        tokens = {} if own or tables is None else prompts.template_tokens(
            tables.read("prompt_tokens"), cfg.template)
        pend, kind = pending_examples(tables, store, cfg, offset, last_index, only_ids, examples)
        staged = with_prompts(pend, kind, cfg, tokens).select(
            F.lit(cfg.scope).alias("scope"), "id", "row_idx", "valid", "reason", "prompt")
        if shuffle:
            staged = positions.shuffle_rows(staged, seed)
        else:
            staged = staged.withColumn("shuffle_pos", F.lit(None).cast("long"))
        by = "shuffle_pos" if shuffle else "row_idx"
        if chunk_size:
            staged = positions.chunk_rows(staged, chunk_size, by)
        else:
            staged = staged.withColumn("chunk", positions.span_of(by, COMMIT_ROWS))
        run_seq = store.next_run_seq(cfg.scope)
        # Rows of a folder meet before they are written, so that it has few files.
        chunks = max(1, COMMIT_ROWS // (chunk_size or COMMIT_ROWS))
        staged = staged.withColumn("part", positions.span_of("chunk", chunks))
        staged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part") \
            .parquet(f"{staging}/pending")
        spark.createDataFrame([(cfg.scope, run_seq)], MANIFEST).coalesce(1) \
            .write.mode("overwrite").parquet(f"{staging}/manifest")
    else:
        run_seq = int(manifest["run_seq"])

    pending = spark.read.schema(STAGED).parquet(f"{staging}/pending")
    if manifest is not None:
        stored = store.scope_rows(cfg.scope).where(F.col("run_seq") == F.lit(run_seq)).select("row_idx")
        # Rows without an id are never stored; they are read from the staging folder.
        pending = pending.where("id is not null").join(stored.distinct(), "row_idx", "left_anti")
    sizes = pending.groupBy("chunk").agg(F.count_if("valid").alias("n")).orderBy("chunk").collect()
    result = RunResult(spark, store, cfg.scope, run_seq, staging)
    left, together = sizes[:max_chunks], 1
    while left:
        now, left, began = left[:together], left[together:], time.monotonic()
        rows = pending.where(F.col("chunk").between(now[0]["chunk"], now[-1]["chunk"]))
        tasks = num_partitions or model_tasks(sum(r["n"] for r in now), cfg.settings().group_size,
                                              spark.sparkContext.defaultParallelism)
        store.append(judge_chunk(rows, factory, cfg, tasks, gpus=gpus), cfg.scope, run_seq)
        result.committed_now += [r["chunk"] for r in now]
        together = chunks_together(together, time.monotonic() - began)
    return result


def rate_scopes(spark: SparkSession, tables: TableSet, store: RatingStore,
                judges: Mapping[str, JudgeFactory], at_once: int = 8) -> DataFrame:
    """Rate every scope of the scope table, each with the judge of the model it names; ``at_once``
    scopes run side by side, since most are too small to fill a cluster. Every scope is checked
    and every judge loaded before the first model call. Returns ``scope, model`` and the outcome
    columns."""
    scopes = [ScopeConfig.from_row(r).check() for r in tables.read("judge_scopes").toLocalIterator()]
    needed = {cfg.model: judge_for(cfg.model, judges) for cfg in scopes}
    generation.try_loading(spark, needed.values())
    with ThreadPoolExecutor(at_once) as pool:
        runs = list(pool.map(lambda cfg: rate_scope(spark, tables, store, cfg, judges), scopes))
    ran = F.broadcast(spark.createDataFrame(
        [(r.scope, r.run_seq, cfg.model) for r, cfg in zip(runs, scopes)],
        "scope string, run_seq long, model string"))
    columns = ["scope", "model", *OUTCOME_COLUMNS]
    stored = store.read().join(ran, ["scope", "run_seq"]).select(*columns)
    if not runs:
        return stored
    staged = spark.read.schema(STAGED).option("recursiveFileLookup", "true").parquet(
        *[f"{r.staging}/pending" for r in runs])
    return stored.unionByName(_unkeyed(staged).join(ran, "scope").select(*columns))


def files_as_table(spark: SparkSession, folder: str, dataset: str, fmt: str = "json",
                   schema: T.StructType = INSTRUCT_RECORD) -> DataFrame:
    """A dataset's files as an example table, parsed once: the table is stored with the staged rows of runs."""
    path = new_staging(spark, "examples")
    load_files(spark, [folder], dataset, fmt, schema, file_name_root=folder).write.parquet(path)
    return spark.read.parquet(path)


def rate_files(spark: SparkSession, tables: TableSet, store: RatingStore, folders: Mapping[str, str],
               factory: JudgeFactory, schema: T.StructType = INSTRUCT_RECORD, fmt: str = "json",
               at_once: int = 8, **options) -> dict[str, RunResult]:
    """Rate datasets straight from their files: ``folders`` names each dataset's folder. Every
    dataset is a scope of its own in the store, and ``at_once`` of them run side by side;
    ``options`` are further :class:`ScopeConfig` fields."""

    def rate(dataset: str) -> RunResult:
        examples = files_as_table(spark, folders[dataset], dataset, fmt, schema)
        cfg = ScopeConfig(scope=dataset, dataset=dataset, **options)
        return rate_scope(spark, tables, store, cfg, factory, examples=examples)

    generation.try_loading(spark, [factory])
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(folders, pool.map(rate, folders)))


def retry_failed(spark: SparkSession, tables: TableSet, store: RatingStore, scope: str | ScopeConfig,
                 factory: JudgeFactory, **kwargs) -> RunResult:
    """Judge again the selected examples whose every stored outcome under the scope is a
    failure; ids with any accepted outcome are never judged again."""
    cfg = scope if isinstance(scope, ScopeConfig) else ScopeConfig.load(tables.read("judge_scopes"), scope)
    log = store.scope_rows(cfg.scope)
    candidates = rerun_candidates(log).select("id")
    return rate_scope(spark, tables, store, cfg, factory, only_ids=candidates, **kwargs)


def retry_until_settled(spark: SparkSession, tables: TableSet, store: RatingStore,
                        scope: str | ScopeConfig, factory: JudgeFactory, max_rounds: int = 3,
                        **kwargs) -> DataFrame:
    """Round 1 rates the scope; each later round retries the ids that only failed, until a
    round has no failures or ``max_rounds`` rounds ran. One row per pending id of round 1:
    final status (ok if any round gave ok, else the last status), the latest ok score, and
    how many rounds judged it."""
    if max_rounds < 1:
        raise ValueError("max_rounds must be positive")
    cfg = scope if isinstance(scope, ScopeConfig) else ScopeConfig.load(tables.read("judge_scopes"), scope)
    staging = kwargs.pop("staging", None)
    runs = [rate_scope(spark, tables, store, cfg, factory, staging=staging, **kwargs)]
    while len(runs) < max_rounds:
        failures = runs[-1].outcomes().where(
            (F.col("status") != outcomes.OK) & F.col("id").isNotNull()
        ).limit(1).count()
        if failures == 0:
            break
        again = f"{staging}/retry-{len(runs)}" if staging else None
        runs.append(retry_failed(spark, tables, store, cfg, factory, staging=again, **kwargs))
    seqs = [r.run_seq for r in runs]
    rows = store.scope_rows(cfg.scope).where(F.col("run_seq").isin(seqs))
    is_ok = F.col("status") == F.lit(outcomes.OK)
    order = F.struct("run_seq", "row_idx")
    agg = rows.groupBy("id").agg(
        F.max(is_ok.cast("int")).alias("_ok"),
        F.max_by("status", order).alias("_last_status"),
        F.max_by(F.when(is_ok, F.col("score")), F.when(is_ok, order)).alias("score"),
        F.countDistinct("run_seq").cast("int").alias("rounds"),
    )
    return agg.select(
        "id",
        F.when(F.col("_ok") == 1, F.lit(outcomes.OK)).otherwise(F.col("_last_status")).alias("final_status"),
        "score", "rounds",
    )
