"""Column builders for request text, judge replies and scores."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (the Unicode white-space set); trimming with
# this set behaves like str.strip().
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# The score a judge reply carries: "Score: " or "score: " (one space) and a digit 0 to 5,
# optionally ".5". The first match anywhere in the reply wins; it is not anchored.
SCORE_PATTERN = r"[sS]core: ([0-5](\.5)?)"

# A stated score in a free form: "score" in any case, a colon among spaces and asterisks, a number.
STATED_SCORE_PATTERN = r"[sS][cC][oO][rR][eE][ *]*:[ *:]*([0-9]+(?:\.[0-9]+)?)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def merge_request(instruction, input_) -> Column:
    """Request text: the instruction, then a blank line and the input when the input is
    neither null nor empty. White-space-only input is kept; nothing is trimmed or escaped.
    A null instruction gives null."""
    instruction, input_ = _c(instruction), _c(input_)
    return F.when(
        input_.isNull() | (input_ == F.lit("")), instruction
    ).otherwise(F.concat(instruction, F.lit("\n\n"), input_))


def trim_unicode(col) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.btrim(_c(col), F.lit(UNICODE_WHITESPACE))


def strip_echo(raw, prompt, trim=False) -> Column:
    """Remove an exact copy of the prompt from the front of a reply (binary comparison).

    A near copy is not an echo. ``trim`` may be a bool or a boolean Column; when true the
    result is also stripped of Unicode white space (the row-wise generation path)."""
    raw, prompt = _c(raw), _c(prompt)
    cut = F.when(
        raw.startswith(prompt), raw.substr(F.length(prompt) + F.lit(1), F.length(raw) + F.lit(1))
    ).otherwise(raw)
    if isinstance(trim, bool):
        return trim_unicode(cut) if trim else cut
    return F.when(trim, trim_unicode(cut)).otherwise(cut)


def extract_score(response) -> Column:
    """The first ``Score: N`` in the reply as a double in {0, 0.5, ..., 5.5}; null when there
    is none or the reply is null."""
    return F.regexp_extract(_c(response), SCORE_PATTERN, 1).try_cast("double")


def last_stated_score(response) -> Column:
    """The number at the last place where a reply states a score, however that is written:
    ``**Score:** 4``, ``SCORE: 4.75``, ``Score:4``. Null when there is none, the reply is null, or the
    number is above 5.5 (10 is no score, rather than a 1)."""
    found = F.regexp_extract_all(_c(response), F.lit(STATED_SCORE_PATTERN), F.lit(1))
    number = F.try_element_at(found, F.lit(-1)).try_cast("double")
    return F.when(number <= F.lit(5.5), number)
