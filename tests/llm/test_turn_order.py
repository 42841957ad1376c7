"""Repair of conversations; all turns are made up for the test."""

import hashlib
import itertools
import random
import re
import time

from gavel.llm.turn_order import cheapest_edits, repair, reports


def brute_force(codes):
    """The least (cost, edits) over all ways, by dynamic programming over roles written so far."""
    best = {"": (0, "")}  # the last roles written: "", "s", "u" or "a"

    def add(into, key, value):
        into[key] = min(into.get(key, value), value)

    def write(last, role):
        return role if role == {"u": "a"}.get(last, "u") or (role == "s" and last == "") else None

    def insert(ways):
        for _ in range(4):
            for last, (cost, edits) in list(ways.items()):
                add(ways, "a" if last == "u" else "u", (cost + 2, edits + "I"))
        return ways

    for code in codes:
        after = {}
        for last, (cost, edits) in insert(best).items():
            add(after, last, (cost + 3, edits + "D"))
            if code != "-":
                late = code.isupper()
                if write(last, code.lower()):
                    add(after, code.lower(), (cost + late, edits + "K"))
                add(after, "a" if last == "u" else "u", (cost + 2 + late, edits + "R"))
        best = after
    return min(v for k, v in insert(best).items() if k in ("", "a"))[1]


def test_edits_are_the_least_of_all():
    for n in range(5):
        for codes in itertools.product("suaxSUAX-", repeat=n):
            assert cheapest_edits("".join(codes)) == brute_force(codes)
    rng = random.Random(1)
    for _ in range(200):
        codes = "".join(rng.choices("uasUAx-", k=rng.randrange(60)))
        assert cheapest_edits(codes) == brute_force(codes)


def test_long_conversations_take_linear_time():
    codes = "".join(random.Random(2).choices("uuas-A", k=40_000))
    start = time.time()
    cheapest_edits(codes[:4_000])
    short = time.time() - start
    assert cheapest_edits(codes) and time.time() - start < 40 * short + 1


def test_repair_and_report(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, "user", " \t"),
            (1, 6, "user", "And"), (2, 3, "assistant", "Well."), (2, None, "system", "Be kind."),
            (None, 1, "user", "Alone?"), (None, 2, None, None), (3, 1, "tool", "x."), (4, 0, "user", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    got = {r.conv_id: r for r in reports(repair(df)).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == \
        (3, 1, 1, 1, 2, 9, "KKDDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest()
    assert got[2].audit == "KIK" and got[2].gaps == 0
    assert got[2].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:\nassistant:Well.").hexdigest()
    assert got[None].audit == "KDI" or got[None].cost == 5
    assert got[3].cost == 3 and got[4].audit == "D" and len(got) == 5
    assert repair(df.where("false")).count() == 0


def test_a_conversation_of_many_turns(spark):
    rng = random.Random(5)
    rows = [(7, i if i % 9 else None, rng.choice(["user", "assistant"]), f"{rng.randrange(9000)}" + rng.choice(".x"))
            for i in range(20_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    edits = repair(df)
    written = [r for r in edits.orderBy("step").collect()]
    assert [r.step for r in written] == list(range(len(written)))
    roles = "".join(r.new_role[0] for r in written if r.new_role)
    assert re.fullmatch("s?(ua)+", roles)
    assert len([r for r in written if r.edit != "I"]) == len(rows)
    assert len({(r.role, r.text) for r in written if r.text and r.fault != "duplicate"}) == len({x[2:] for x in rows})
    assert reports(edits).first().cost == sum(r.cost for r in written)
