"""A deterministic judge for dry runs.

It answers every prompt without a model, from a hash of the prompt, so a whole rating job
(selection, prompts, the model stage, outcome classification and the store) can be run and
timed before any GPU is paid for, and so that tests can state exactly what each row gets.
Its scores say nothing about quality.

Let ``h`` be the first 8 hex digits of the MD5 of the UTF-8 prompt, as an integer, and
``n = 2 + (h div 20) mod 9``. The normal reply is ``" Checked.\\nScore: "`` followed by
``n / 2`` written as 1, 1.5, ..., 5. With ``faults`` on, ``h mod 20`` picks a failure:

    0  raises an error          -> error
    1  normal reply, unfinished -> unfinished
    2  " No verdict."           -> no_score
    3  echoes the prompt first  -> ok (the echo is stripped)

A judge with a ``model`` name begins its own words with that name and a newline.

The same ``h`` is ``cast(conv(substr(md5(prompt), 1, 8), 16, 10) as bigint)`` in Spark SQL,
so expected outcomes can be written as SQL.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from gavel.judges import Generation, GenerationSettings


class DryRunError(RuntimeError):
    """The failure a faulty dry-run judge raises for some prompts."""


def prompt_hash(prompt: str) -> int:
    return int(hashlib.md5(prompt.encode("utf-8")).hexdigest()[:8], 16)


def normal_reply(h: int) -> str:
    n = 2 + (h // 20) % 9
    value = f"{n // 2}" if n % 2 == 0 else f"{n // 2}.5"
    return " Checked.\nScore: " + value


class DryRunJudge:
    def __init__(self, faults: bool = False, model: str = ""):
        self.faults, self.lead = faults, f"{model}\n" if model else ""
        self.calls = 0

    def reply(self, prompt: str) -> Generation:
        h = prompt_hash(prompt)
        normal = self.lead + normal_reply(h)
        if self.faults:
            kind = h % 20
            if kind == 0:
                raise DryRunError("dry-run judge failed on purpose")
            if kind == 1:
                return Generation(normal, False)
            if kind == 2:
                return Generation(self.lead + " No verdict.", True)
            if kind == 3:
                return Generation(prompt + normal, True)
        return Generation(normal, True)

    def generate(self, prompts: list[str], settings: GenerationSettings) -> list[Generation]:
        self.calls += 1
        return [self.reply(p) for p in prompts]


@dataclass(frozen=True)
class DryRunFactory:
    """Picklable factory for :class:`DryRunJudge`."""

    faults: bool = False
    model: str = ""

    @property
    def cache_key(self):
        return ("dry-run", self.faults, self.model)

    def __call__(self) -> DryRunJudge:
        return DryRunJudge(self.faults, self.model)
