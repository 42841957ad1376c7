"""Repairs the order of turns in conversations with the cheapest edits.

A sound conversation may start with a system turn, and then user and assistant take turns, the
assistant having the last word; one without turns is sound too. ``repair`` keeps (K), deletes (D) or gives
a new role (R) to each turn, and inserts (I) empty ones, so that the sum of costs is least. Blank turns
and repeats of earlier ones are always deleted; keeping one that breaks off costs something.

The choice is a shortest path through a lattice with a node for each number of turns read and
each role that came last. It is found by auction: every node has a price, a path grows to the neighbour
where cost and price are least, and where that costs more than the node's price says, the price rises and the path shrinks
by a node. Starting from each node, last turns first and each turn's prices from the next one's, all prices end as exact costs to the end, so the edits
of the cheapest ways are those that lose nothing by the prices. Of these the alphabetically least is taken.

The lattice needs a letter for each turn, the size of the list of edits itself, and no texts. Texts pass
through the tasks as a sorted stream, one turn at a time, so the length of a conversation doesn't matter.

Turns are in order of ``turn``, nulls first; those of equal number by role and a hash of the text. Null
texts are blank. A null or unknown role can't be kept. Rows without a ``conv_id`` are a conversation.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.base import settled

KEEP, DROP, NEW_ROLE, INSERT, BROKEN_OFF = 0, 3, 2, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)  # what came last
SPAN = 4096
BLANKS = " \t\n\v\f\r"


def _next(state: int) -> int:
    """Who has to speak next, apart from a system turn at the start."""
    return ASSISTANT if state == USER else USER


def edits(code: str, state: int) -> list[tuple[str, int, int, int]]:
    """``letter, cost, turns read, what came last`` for each way to go on before the turn ``code``: the
    first letter of its role (``x`` for others), a capital if the turn breaks off, or ``-`` if it must
    go. At the end ``code`` is empty."""
    out = [("I", INSERT, 0, _next(state))]
    if code:
        out.append(("D", DROP, 1, state))
    if code not in ("", "-"):
        extra = BROKEN_OFF if code.isupper() else 0
        fits = {"s": SYSTEM if state == START else None, "u": USER, "a": ASSISTANT}.get(code.lower())
        if fits is not None and fits in (SYSTEM, _next(state)):
            out.append(("K", KEEP + extra, 1, fits))
        out.append(("R", NEW_ROLE + extra, 1, _next(state)))
    return sorted(out)


_edits = lru_cache(maxsize=None)(edits)


def cheapest_edits(codes: str) -> str:
    """The alphabetically least of the cheapest edits; ``codes`` has a letter for each turn."""
    n = len(codes)
    price = array("q", bytes(8 * (4 * n + 4)))  # of node 4 * turns read + what came last
    exact = bytearray(4 * n + 4)
    exact[4 * n + START] = exact[4 * n + ASSISTANT] = 1
    for origin in range(4 * n + 3, -1, -1):
        if origin % 4 == 3 and origin < 4 * n:  # no way is cheaper than from the next turn on
            price[origin - 3:origin + 1] = array("q", [min(price[origin + 1:origin + 5])] * 4)
        path = [] if exact[origin] else [origin]
        while path:
            turns, state = divmod(path[-1], 4)
            least, node = min((cost + price[4 * (turns + read) + then], 4 * (turns + read) + then)
                              for _, cost, read, then in _edits(codes[turns:turns + 1], state))
            if price[path[-1]] < least:
                price[path[-1]] = least
                if len(path) > 1:
                    path.pop()
            elif exact[node]:
                for passed in path:
                    exact[passed] = 1
                path = []
            else:
                path.append(node)
    turns, state, letters = 0, START, []
    while turns < n or state not in (START, ASSISTANT):
        left = price[4 * turns + state]
        for letter, cost, read, then in _edits(codes[turns:turns + 1], state):
            if left == cost + price[4 * (turns + read) + then]:
                break
        letters.append(letter)
        turns, state = turns + read, then
    return "".join(letters)


_short_edits = lru_cache(maxsize=10_000)(cheapest_edits)


def _codes(turns: DataFrame) -> DataFrame:
    """``conv_id, codes`` for every conversation, from ``turns`` with their ``order`` and ``code``."""
    span = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-1 << 62)).alias("span")
    place = F.row_number().over(Window.partitionBy("conv_id", "span").orderBy(F.asc_nulls_first("turn"), "role", "digest"))
    placed = settled(turns.select("*", span).withColumn("place", place))
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("span", "place")).alias("at")).select(
        F.col("conv_id").alias("conv"), "at.*", F.lit(True).alias("first"))
    known = placed["conv_id"].eqNullSafe(first["conv"]) & (placed["span"] == first["span"]) \
        & (placed["place"] == first["place"])
    code = F.when(F.col("first"), F.col("code")).otherwise("-")
    marked = placed.join(first, known, "left").select("conv_id", placed["span"], placed["place"], code.alias("code"))

    def joined(order, text):
        return F.array_join(F.array_sort(F.collect_list(F.struct(order, text)))[text], "")

    parts = marked.groupBy("conv_id", "span", F.floor(F.col("place") / SPAN).alias("part")).agg(
        joined("place", "code").alias("codes")).withColumn("order", F.struct("span", "part"))
    return parts.groupBy("conv_id").agg(joined("order", "codes").alias("codes"))


class _Repair:
    """Turns the turns of one conversation into edits, as they come."""

    def __init__(self, conv_id, codes: str):
        self.conv_id, self.codes, self.read, self.state, self.step = conv_id, codes, 0, START, 0
        self.letters = (_short_edits if len(codes) < 100 else cheapest_edits)(codes)

    def _edit(self, turn: dict | None) -> dict:
        letter, code = self.letters[self.step], self.codes[self.read:self.read + 1]
        _, cost, read, self.state = next(e for e in _edits(code, self.state) if e[0] == letter)
        out = {"conv_id": self.conv_id, "step": self.step, "edit": letter, "cost": cost}
        self.step, self.read = self.step + 1, self.read + read
        if letter in "RI":
            out["new_role"] = "user" if self.state == USER else "assistant"
        if letter == "I":
            return out | {"text": ""}
        fault = None if code.islower() else "truncated" if code != "-" else \
            "duplicate" if (turn["text"] or "").strip(BLANKS) else "blank"
        kept = {"new_role": turn["role"]} if letter == "K" else {}
        return out | kept | {"turn": turn["turn"], "role": turn["role"], "text": turn["text"], "fault": fault}

    def turn(self, turn: dict | None) -> list[dict]:
        """The edits up to that of ``turn``, or all that are left."""
        out = []
        while self.step < len(self.letters):
            out.append(self._edit(turn))
            if out[-1]["edit"] != "I":
                break
        return out


def repair(conversations: DataFrame) -> DataFrame:
    """One row for each edit of a conversation (``conv_id, turn, role, text``): ``conv_id, step, edit, cost,
    turn, role, new_role, text, fault``. The repaired conversation is the rows with a ``new_role``, by ``step``;
    ``fault`` is ``blank``, ``duplicate``, ``truncated`` or null. A conversation's rows come together and in
    order."""
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
                                 F.md5("text").alias("digest"))
    trimmed, initial = F.rtrim("text", F.lit(BLANKS)), F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.coalesce(trimmed, F.lit("")) == "", "-").when(
        F.right(trimmed, F.lit(1)).isin(".", "!", "?"), initial).otherwise(F.upper(initial))
    heads = _codes(turns.select("conv_id", "turn", "role", "digest", code.alias("code")))
    order = ["conv_id", F.col("codes").isNull(), F.asc_nulls_first("turn"), "role", "digest"]
    stream = heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, step long, edit string, cost long, turn long, role string, new_role string, "
              "text string, fault string")

    def run(batches):
        now = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["codes"] is not None:
                    out += now.turn(None) if now else []
                    now = _Repair(row["conv_id"], row["codes"])
                else:
                    out += now.turn(row)
            yield _batch(out, batch.schema.field("conv_id").type)
        if now:
            yield _batch(now.turn(None), batch.schema.field("conv_id").type)

    return stream.mapInArrow(run, schema)


def _batch(rows: list[dict], conv_id: pa.DataType) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    return pa.RecordBatch.from_pylist(rows, pa.schema({
        "conv_id": conv_id, "step": number, "edit": text, "cost": number, "turn": number, "role": text,
        "new_role": text, "text": text, "fault": text}))


class _Report:
    """Sums up the edits of one conversation, as they come."""

    def __init__(self, conv_id):
        self.row = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        self.letters, self.digest, self.turn, self.initial, self.kept = [], hashlib.sha256(), None, None, 0

    def add(self, edit: dict) -> None:
        self.letters.append(edit["edit"])
        self.row["cost"] += edit["cost"]
        if edit["fault"]:
            self.row[edit["fault"]] += 1
        if edit["new_role"] is not None:
            line = f"{edit['new_role']}:{edit['text']}"
            self.digest.update(f"\n{line}".encode() if self.kept else line.encode())
            self.kept += 1
        if edit["edit"] == "I":
            return
        initial = (edit["role"] or " ")[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.row["illegal"] += 1
        self.initial = initial
        if edit["turn"] is not None:
            if self.turn is not None:
                self.row["gaps"] += max(edit["turn"] - self.turn - 1, 0)
            self.turn = edit["turn"]

    def done(self) -> dict:
        return self.row | {"audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}


def reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation, from its edits as ``repair`` returns them: missing turn numbers
    (``gaps``), faults, neighbours whose roles can't follow each other (``illegal``), the cost, the edits'
    letters (``audit``) and a hash of the repaired turns, as lines of ``role:text``."""
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kind = edits.schema["conv_id"].dataType.simpleString()

    def run(batches):
        now = None
        for batch in batches:
            out, conv_id = [], batch.schema.field("conv_id").type
            schema = pa.schema({"conv_id": conv_id} | {c: pa.int64() for c in counts}
                               | {"audit": pa.string(), "repaired_sha256": pa.string()})
            for edit in batch.to_pylist():
                if edit["step"] == 0:
                    out += [now.done()] if now else []
                    now = _Report(edit["conv_id"])
                now.add(edit)
            yield pa.RecordBatch.from_pylist(out, schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.done()], schema)

    return edits.mapInArrow(run, f"conv_id {kind}, " + "".join(f"{c} long, " for c in counts)
                            + "audit string, repaired_sha256 string")
