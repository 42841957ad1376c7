"""Finding personal data with DataFrame operations alone.

A regular expression proposes the spans of each kind; a validator confirms them (octets of an
address, Luhn's sum of a card number, the mod-97 remainder of an IBAN, the number of digits of a
phone number); words that stand near a span then raise its score. Spark's functions give the
matched strings but not their places, so a text is also split by the same pattern: the lengths of
the pieces between matches, added up, are the places.

An IBAN has the length that its country code sets, so words that follow it are not taken for a part
of it. Codes that are not in ``IBAN_LENGTHS`` may have any length.

The patterns are possessive and start only where a match can start, which finds the same spans as
the plain form in time that is linear in the text, and without recursion for long runs of digits.

Null texts have no spans. Places are code points from 0, ends exclusive; equal spans of two kinds
are both kept, in the order of ``KINDS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.base import read_documents

KINDS = ("email", "ip", "card", "phone", "iban")
BASE = 4  # the first kinds, which are counted and digested
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _iban() -> str:
    rest = r"[0-9]{2}(?:\x20?[A-Z0-9])"
    codes = {n: f"(?:{c.replace(' ', '|')})" for n, c in IBAN_LENGTHS.items()}
    known = [f"{c}{rest}{{{n - 4}}}" for n, c in codes.items()]
    other = f"(?!{'|'.join(codes.values())})[A-Z]{{2}}{rest}{{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _iban(),
}
#: A character that every match holds: texts without it aren't searched.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]",
         "iban": r"[A-Z]{2}[0-9]{2}"}
CONTEXT = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|address|host|server|adresse|servidor",
    "card": "card|visa|credit|payment|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon|anruf",
    "iban": "iban|bank|account|konto|compte|cuenta",
}
NEAR = 40


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def _mod97(s: Column) -> Column:
    """Whether an IBAN's remainder is 1: its first four characters go last, letters count from 10."""
    plain = F.replace(s, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1


def _confirmed(kind: str, s: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(s, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        digits = _digits(s)
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(s)).between(9, 15)
    return _mod97(s) if kind == "iban" else F.lit(True)


def spans(text: Column, kind: str) -> Column:
    """``array<struct<start, kind, end>>`` of a kind's confirmed spans; ``kind`` by number."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("cast(array() as array<struct<start:int,end:int,s:string>>)")
    steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                       lambda s, gap: F.struct(F.length(gap).alias("gap"), s.alias("s")))

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["s"])
        one = F.struct(start.alias("start"), end.alias("end"), x["s"].alias("s"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    placed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("out")), place)["out"]
    good = F.transform(F.filter(placed, lambda x: _confirmed(kind, x["s"])), lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")))
    return F.when(text.rlike(NEEDS[kind]), good).otherwise(
        F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)"))


def _score(text: Column, span: Column) -> Column:
    """0.5 for a pattern alone, 0.8 with a checksum; 0.2 more if a context word is near."""
    near = F.lower(F.substring(text, F.greatest(span["start"] - NEAR, F.lit(0)) + 1,
                               span["end"] - span["start"] + 2 * NEAR))
    words = F.lit(False)
    for i, kind in enumerate(KINDS):
        words = F.when(span["kind"] == i, near.rlike(rf"\b(?:{CONTEXT[kind]})")).otherwise(words)
    return F.when(span["kind"].isin(2, 4), 0.8).otherwise(0.5) + F.when(words, 0.2).otherwise(0.0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, found, scores``: every span of a document in order, and its score."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    each = texts.select("*", *[spans(F.col("text"), kind).alias(kind) for kind in KINDS])
    return each.select("doc_id", "text", F.array_sort(F.concat(*KINDS)).alias("found")).select(
        "doc_id", "found", F.transform("found", lambda s: _score(F.col("text"), s)).alias("scores"))


def _count(found: Column, kind: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def _listed(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and scores of the personal data in every document."""
    found = find_personal_data(read_documents(spark, root))
    counts = [_count(F.col("found"), i).alias(f"n_{k}") for i, k in enumerate(KINDS[:BASE])]
    base = F.filter("found", lambda s: s["kind"] < BASE)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), "scores")
