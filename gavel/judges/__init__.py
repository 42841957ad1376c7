"""Judge backends: what the generation stage calls to turn prompts into replies.

A backend is any object with

    generate(prompts: list[str], settings: GenerationSettings) -> list[Generation]

returning one :class:`Generation` per prompt, in order. The job receives a *factory*: a
picklable zero-argument callable that builds the backend. The factory runs on the executors,
once per Python worker (the loaded model is cached), so a model is never shipped from the
driver. A factory may carry a ``cache_key`` attribute; otherwise its ``repr`` is the key.

Adapters for inference engines are in :mod:`gavel.judges.engines`; they import their engine
lazily, so this package imports without them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Callable, NamedTuple, Protocol


class Generation(NamedTuple):
    """One reply: its text and whether it finished before the reply limit (None if the
    backend does not say)."""

    text: str | None
    finished: bool | None = True


@dataclass(frozen=True)
class GenerationSettings:
    """Sampling settings handed to the backend. Defaults are those of a rating run."""

    max_reply_tokens: int = 300
    temperature: float = 0.7
    top_p: float = 0.1
    top_k: int = 40
    presence_penalty: float = 0.1
    frequency_penalty: float = 1.12
    repetition_penalty: float = 1.18
    token_budget: int = 4096
    group_size: int = 128

    def with_(self, **changes) -> "GenerationSettings":
        return replace(self, **{k: v for k, v in changes.items() if v is not None})


class Judge(Protocol):
    def generate(self, prompts: list[str], settings: GenerationSettings) -> list[Generation]:
        ...


JudgeFactory = Callable[[], Judge]

_LOADED: dict = {}
_GPUS: list[str] = []


def judge_for(model: str, judges: JudgeFactory | Mapping[str, JudgeFactory]) -> JudgeFactory:
    """The factory for a scope's ``model``: the one of that name, or the only one given, unless
    that says it is another model. Ratings of one model never pass for those of another."""
    if isinstance(judges, Mapping):
        if model not in judges:
            raise ValueError(f"no judge for model {model!r}; known: {', '.join(sorted(judges))}")
        return judges[model]
    named = getattr(judges, "model", None)
    if model and named and named != model:
        raise ValueError(f"the scope names model {model!r}, the judge is {named!r}")
    return judges


def task_gpus() -> list[str]:
    """The addresses of the GPUs that the backend being built may use, none if the run asked for none."""
    return list(_GPUS)


def _assigned(gpus: int) -> list[str]:
    from pyspark import TaskContext

    task = TaskContext.get()
    if task is not None and "gpu" in task.resources():
        return list(task.resources()["gpu"].addresses)
    # Spark doesn't hand out GPUs here: a stage has as many tasks as GPUs, and each takes its own.
    return [str(task.partitionId() % gpus)] if task is not None and gpus else []


def load_judge(factory: JudgeFactory, gpus: int = 0) -> Judge:
    """The backend for ``factory``, built at most once per Python worker process and GPU.

    A factory that raises is not caught: a model that cannot load fails the task, and after
    Spark's retries the job, instead of marking every row as failed."""
    _GPUS[:] = _assigned(gpus)
    key = (getattr(factory, "cache_key", None) or repr(factory), *_GPUS)
    judge = _LOADED.get(key)
    if judge is None:
        judge = factory()
        _LOADED[key] = judge
    return judge
