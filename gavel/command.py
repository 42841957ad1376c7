"""Rate a dataset's files from the shell.

    python -m gavel.command org/data s3://bucket/data --store s3://bucket/ratings \\
        --judge vllm:org/judge-13b@main --gpus 2

The files are JSON Lines, CSV or Parquet. Every outcome goes to the rating store; running the same command
again judges only what has no rating yet. Other settings of the rating give ratings of their own.
``--judge`` names an engine and its model, ``dryrun`` for a trial without a model, or a factory of your own
as ``package.module:name``.
"""

from __future__ import annotations

import argparse
import hashlib
import importlib
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from gavel.functions import rubrics, templates
from gavel.judges import JudgeFactory
from gavel.judges.dryrun import DryRunFactory
from gavel.judges.engines import TransformersFactory, VllmFactory
from gavel.operators import generation
from gavel.plans.rating import INSTRUCT_RECORD, RunResult, ScopeConfig, files_as_table, rate_scope
from gavel.sources import schemas
from gavel.sources.store import RatingStore

RECORDS = {
    "alpaca": INSTRUCT_RECORD,
    "chat": T.StructType([schemas.CHAT_EXAMPLES[c] for c in ("id", "messages")]),
    "roleplay": T.StructType([schemas.ROLEPLAY_EXAMPLES[c] for c in ("id", "messages", "model_char")]),
}
ENGINES = {"vllm": VllmFactory, "transformers": TransformersFactory,
           "dryrun": lambda model: DryRunFactory(faults=False, model=model)}


def judge_named(name: str) -> JudgeFactory:
    """The judge that a word of the command names."""
    lead, _, rest = name.partition(":")
    if lead in ENGINES:
        if not rest and lead != "dryrun":
            raise argparse.ArgumentTypeError(f"{lead} needs a model: {lead}:org/name")
        return ENGINES[lead](rest)
    try:
        return getattr(importlib.import_module(lead), rest)
    except (ImportError, AttributeError, ValueError) as e:
        raise argparse.ArgumentTypeError(f"no judge {name!r}; engines: {', '.join(ENGINES)}") from e


def template_named(name: str) -> str:
    if name not in templates.TEMPLATES and not templates.is_text(name):
        raise argparse.ArgumentTypeError(
            f"no template {name!r}; known: {', '.join(templates.TEMPLATES)}, or a text with {{instruction}}")
    return name


def parser() -> argparse.ArgumentParser:
    out = argparse.ArgumentParser(prog="gavel", description="Rate a dataset's files with a judge model.",
                                  allow_abbrev=False)
    out.add_argument("dataset", help="name of the dataset, used in ids")
    out.add_argument("folder", help="where its files are")
    out.add_argument("--store", required=True, help="folder of the rating store")
    out.add_argument("--judge", required=True, type=judge_named, help="engine:model, dryrun or module:factory")
    out.add_argument("--gpus", type=int, default=0, help="copies of the model, each with a GPU of its own")
    out.add_argument("--template", type=template_named, default=templates.DEFAULT_TEMPLATE,
                     help="name, or a text with {instruction} and {input}")
    out.add_argument("--layout", choices=RECORDS, default="alpaca")
    out.add_argument("--rubric", choices=rubrics.RUBRICS, default="assistant")
    out.add_argument("--format", choices=("json", "csv", "parquet"), default="json")
    out.add_argument("--file", action="append", default=[], help="rate this file only; may be repeated")
    out.add_argument("--mode", choices=generation.MODES, default=generation.BATCHED)
    out.add_argument("--group-size", type=int, default=128)
    out.add_argument("--offset", type=int, default=-1)
    out.add_argument("--last-index", type=int, default=-1, help="first position that is not rated")
    out.add_argument("--shuffle", action="store_true")
    return out


def main(words: Sequence[str] | None = None) -> RunResult:
    """Run the command that ``words`` (default: those of the shell) give."""
    args = parser().parse_args(words)
    spark = SparkSession.builder.appName("gavel").getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(f"{args.store}/_work")
    settings = {"dataset": args.dataset, "files": tuple(args.file), "layout": args.layout, "rubric": args.rubric,
                "template": args.template, "model": getattr(args.judge, "model", ""), "mode": args.mode,
                "group_size": args.group_size}
    key = hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()[:16]
    cfg = ScopeConfig(scope=f"{args.dataset}-{key}", **settings).check()
    examples = files_as_table(spark, args.folder, args.dataset, args.format, RECORDS[args.layout])
    run = rate_scope(spark, None, RatingStore(spark, args.store), cfg, args.judge, examples=examples,
                     offset=args.offset, last_index=args.last_index, shuffle=args.shuffle, gpus=args.gpus)
    counts = run.outcomes().groupBy("status").count().orderBy("status").collect()
    print(f"{args.dataset}:", ", ".join(f"{r['count']} {r['status']}" for r in counts) or "nothing to rate")
    return run


if __name__ == "__main__":
    main()
