"""Judges for tests: count their calls in a Spark accumulator and fail on marked prompts."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle

from gavel.judges import Generation


class MarkedFailure(RuntimeError):
    pass


class CountingJudge:
    def __init__(self, calls, prompts, fail_marker, unfinished_marker, score):
        self.calls, self.prompts = calls, prompts
        self.fail_marker, self.unfinished_marker, self.score = fail_marker, unfinished_marker, score

    def generate(self, prompts, settings):
        self.calls.add(1)
        self.prompts.add(len(prompts))
        out = []
        for p in prompts:
            if self.fail_marker and self.fail_marker in p:
                raise MarkedFailure("marked prompt")
            score = self.score
            for marker, value in (("SCORE-ONE", "1"), ("SCORE-FOUR", "4")):
                if marker in p:
                    score = value
            out.append(Generation(f" fine.\nScore: {score}",
                                  not (self.unfinished_marker and self.unfinished_marker in p)))
        return out


@dataclass(frozen=True)
class CountingFactory:
    """Each factory has its own accumulators: ``calls`` (model calls) and ``prompts``
    (prompts sent, retries included)."""

    calls: object
    prompts: object
    fail_marker: str | None = "FAIL-ME"
    unfinished_marker: str | None = None
    score: str = "3"
    key: str = ""

    @property
    def cache_key(self):
        # Never reuse a judge across tasks: each task must count into its own copy of the
        # accumulators, or its updates are not reported.
        import uuid

        return ("counting", uuid.uuid4().hex)

    def __call__(self):
        return CountingJudge(self.calls, self.prompts, self.fail_marker, self.unfinished_marker,
                             self.score)


def counting_factory(spark, **kwargs) -> CountingFactory:
    import uuid

    sc = spark.sparkContext
    return CountingFactory(sc.accumulator(0), sc.accumulator(0), key=uuid.uuid4().hex, **kwargs)


@dataclass(frozen=True)
class BrokenFactory:
    """A model that cannot load."""

    def __call__(self):
        raise OSError("weights not found")


# Workers do not have the tests folder on their path: ship this module's classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
