"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

E-mail addresses, IP addresses, payment cards and international phone numbers are reported
wherever their pattern and checks hold. Bank accounts (IBAN, modulo 97) are confirmed by their
checksum. National phone numbers and social-security numbers look like many harmless numbers, so
they count only when a word close before them says what they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpwatch.llm.text import whole_text


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def small_parts(value: Column) -> Column:
    """All dot-separated numbers are at most 255, however many zeros lead them."""
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        "^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def luhn(value: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(F.split(digits_of(value), ""))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    total = F.aggregate(worth, F.lit(0), lambda a, b: a + b)
    return F.length(digits_of(value)).between(14, 19) & (total % 10 == 0)


def phone_length(value: Column) -> Column:
    return F.length(digits_of(value)).between(10, 15)


def mod_97(value: Column) -> Column:
    """An IBAN: moved round by four characters, letters as 10 to 35, it leaves 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + c.try_cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return F.length(compact).between(15, 34) & (rest == 1)


# Characters of an account number by country, all of them.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}+" for length, codes in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``sign`` is a pattern without which ``pattern`` cannot match, cheap to look for. A span counts
    when ``check`` holds and ``score``, raised by 0.4 by a ``context`` word just before it, reaches 0.5.
    Patterns never start inside a run of their own characters and never give characters back, so
    the search takes linear time on any text.
    """

    name: str
    sign: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str


BASE = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", "[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", small_parts, 0.6, "ip|host|address|server"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", luhn, 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", phone_length, 0.7, "phone|call|tel|mobile"),
)
ADDED = (
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", mod_97,
         0.8, "iban|account|bank"),
    Kind("ssn", "[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(000|666|9)"), 0.2,
         "ssn|social security"),
    Kind("local_phone", "[0-9]-[0-9]", r"(?<![0-9+] ?)\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])", lambda v: F.lit(True),
         0.2, "phone|call|tel|mobile"),
)
THRESHOLD = 0.5
BETWEEN = r"(?i)^[\s,;/&]+((and|or)\s+)?$"  # entries of a list
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def find_spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, in code points, end exclusive.

    Matches alternate with the gaps between them, so one walk over both gives all positions. It carries the
    last characters before each match along, and whether the entry before it in a list had a context word.
    """
    nearby = rf"(?i)\b({kind.context})[^.\n]{{0,24}}$"
    steps = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.lit(False).alias("near"), F.array().cast(
        "array<struct<start:int,end:int,match:string,near:boolean>>").alias("seen"))

    def walk(done: Column, step: Column) -> Column:
        begins = done.at + F.length(step.gap)
        ends = begins + F.coalesce(F.length(step.match), F.lit(0))
        before = F.right(F.concat(done.tail, F.right(step.gap, F.lit(40))), F.lit(40))
        near = before.rlike(nearby) | (done.near & (F.length(step.gap) <= 8) & step.gap.rlike(BETWEEN))
        tail = F.right(F.concat(before, F.right(F.coalesce(step.match, F.lit("")), F.lit(40))), F.lit(40))
        return F.struct(ends.alias("at"), tail.alias("tail"), near.alias("near"), F.array_append(done.seen, F.struct(
            begins.alias("start"), ends.alias("end"), step.match.alias("match"), near.alias("near"))).alias("seen"))

    seen = F.aggregate(steps, start, walk, lambda done: done.seen)
    scored = F.transform(F.filter(seen, lambda s: s.match.isNotNull() & kind.check(s.match)), lambda s: F.struct(
        s.start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), s.end.alias("end"),
        (F.lit(kind.score) + F.when(s.near, 0.4).otherwise(0.0)).alias("score")))
    none = F.array().cast(SPANS)
    return F.when(text.rlike(kind.sign), F.filter(scored, lambda s: s.score >= THRESHOLD).cast(SPANS)).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the personal data in its whole text.

    ``base`` holds e-mail, IP, card and phone spans, ``spans`` also the added kinds where they do not
    overlap those. Both are ordered by start, then kind as listed in this module; each span has
    ``start``, ``end`` (code points, end exclusive), ``kind`` and ``score``. A null or empty text has none.
    Rows are handled one by one: repeated rows repeat, an empty table gives no rows.
    """
    text = F.col("content")
    found = docs.select("doc_id", whole_text().alias("content")).select(
        "doc_id",
        F.array_sort(F.concat(*(find_spans(text, k, i) for i, k in enumerate(BASE)))).alias("base"),
        F.concat(*(find_spans(text, k, i) for i, k in enumerate(ADDED, len(BASE)))).alias("added"))
    apart = F.filter("added", lambda a: ~F.exists("base", lambda b: (a.start < b.end) & (b.start < a.end)))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def count_kind(spans: str, kind: Kind) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind.name)).cast("long")
