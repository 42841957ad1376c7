"""Judge-model prompt templates.

A template wraps one judge-table row (instruction, optional input) in the sections and special
tokens a judge model was trained on, and ends with the cue ``Reasoning:`` so the model starts
with its reasoning. Special-token texts come from the prompt-token table at plan time; a
missing or null token counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

CUE = "Reasoning:"


@dataclass(frozen=True)
class Template:
    """Pieces of a prompt; ``{name}`` placeholders are special tokens.

    prompt = head + instruction + [input_sep + input] + tail + CUE
    The input part is left out when the input is null or empty.
    """

    head: str
    input_sep: str
    tail: str


TEMPLATES = {
    "alpaca": Template(
        head="{bos_token}### Instruction:\n",
        input_sep="\n\n### Input:\n",
        tail="\n\n### Response:\n",
    ),
    "chatml": Template(
        head="{im_start}system\nYou are a careful reviewer of training data.{im_end}\n{im_start}user\n",
        input_sep="\n\n",
        tail="{im_end}\n{im_start}assistant\n",
    ),
    "vicuna": Template(
        head="{bos_token}A chat between a user and an assistant that reviews training data.{sep_token}USER: ",
        input_sep="\n\n",
        tail="{sep_token}ASSISTANT: ",
    ),
}

DEFAULT_TEMPLATE = "alpaca"


class _Tokens(dict):
    def __missing__(self, key):
        return ""


def fill(text: str, tokens: dict) -> str:
    return text.format_map(_Tokens({k: (v or "") for k, v in tokens.items()}))


def is_text(template) -> bool:
    """True for a template given as text, which has a place for the instruction."""
    return isinstance(template, str) and template not in TEMPLATES and "{instruction}" in template


def from_text(text: str, instruction: Column, input_: Column) -> Column:
    """``text`` with the columns at ``{instruction}`` and ``{input}``; a null input is empty. Braces in the
    columns stay as they are, and ``{{`` stands for one in the text."""
    columns, parts = {"instruction": instruction, "input": F.coalesce(input_, F.lit(""))}, []
    for literal, name, spec, conversion in Formatter().parse(text):
        parts.append(F.lit(literal))
        if name is not None:
            if name not in columns or spec or conversion:
                raise ValueError(f"unknown place {{{name}}} in the template; known: {{instruction}}, {{input}}")
            parts.append(columns[name])
    return F.concat(*parts)


def check_template(template) -> None:
    """Refuse an unknown template before any data is read."""
    if is_text(template):
        from_text(template, F.lit(""), F.lit(""))
    elif not callable(template) and template not in TEMPLATES:
        raise ValueError(f"unknown prompt template {template!r}; known: {sorted(TEMPLATES)}, "
                         "or a text with {instruction} and {input}")


def model_prompt(template: str, tokens: dict, instruction: Column, input_: Column) -> Column:
    """The full model prompt for one judge-table row; a template may be a function of the two."""
    if is_text(template):
        return F.concat(from_text(template, instruction, input_), F.lit(CUE))
    if callable(template):
        return F.concat(template(instruction, input_), F.lit(CUE))
    check_template(template)
    t = TEMPLATES[template]
    with_input = input_.isNotNull() & (input_ != F.lit(""))
    middle = F.when(with_input, F.concat(F.lit(fill(t.input_sep, tokens)), input_)).otherwise(F.lit(""))
    return F.concat(F.lit(fill(t.head, tokens)), instruction, middle, F.lit(fill(t.tail, tokens) + CUE))
