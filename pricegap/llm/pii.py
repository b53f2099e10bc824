"""Find and redact personal data with built-in functions only.

Regular expressions propose spans, checksum and range validators confirm them
(Luhn for cards, mod 97 for IBANs), and words near a span raise or lower its
score.  Email addresses, IP addresses, cards and international phone numbers
stand on their own once valid.  Weaker kinds (national phone numbers, social
security numbers) need a telling word nearby to be kept.

Every proposal pattern starts at one definite place of a run of characters and
uses possessive repeats, so long runs cost linear time.  Positions are code
points from 0, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
NEARBY = 48  # characters before and after a span that count as its context
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it is proposed, confirmed and scored."""
    name: str
    needs: str          # a cheap test of the whole text: it must match this pattern
    pattern: str
    valid: Callable[[Column], Column] | None
    score: float
    context: str        # words that raise the score by 0.4
    certain: bool       # kept whatever the score


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    value = F.split(F.reverse(digits(match)), "")
    # A doubled digit d counts 2d, less 9 if that has two digits.
    parts = F.transform(value, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                        .otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether an IBAN's remainder by 97 is 1, its first four characters moved to the end."""
    text = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(text, 5, 64), F.substring(text, 1, 4))
    value = F.transform(F.split(moved, ""), lambda c: F.when(c <= "9", F.ascii(c) - 48)
                        .otherwise(F.ascii(c) - 55))
    return F.aggregate(value, F.lit(0), lambda a, v: F.when(v < 10, a * 10 + v)
                       .otherwise(a * 100 + v) % 97) == 1


KINDS = (
    Kind("email", "@",
         # Starts where a run of local characters starts, or where the last match ended.
         rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         None, 0.9, "mail|contact|write", True),
    Kind("ip", r"[0-9]\.[0-9]", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}+",
         lambda m: F.regexp_like(m, F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}\z")),
         0.6, "address|host|server|login", True),
    Kind("card", "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]",
         r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
         luhn, 0.8, "card|visa|credit|pay", True),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(10, 15), 0.7, "phone|call|tel|mobile|fax", True),
    Kind("iban", "[A-Z][A-Z][0-9][0-9]",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [0-9]{1,3})?+)"
         r"(?![A-Za-z0-9])", mod_97, 0.6, "iban|account|bank|konto|compte|cuenta", False),
    Kind("ssn", "[0-9]-[0-9][0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         None, 0.3, "ssn|social security|taxpayer", False),
    Kind("national_phone", r"[0-9]\)?[ -][0-9]{3}-[0-9]{4}",
         r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])",
         None, 0.3, "phone|call|tel|mobile|fax", False),
)
CERTAIN = tuple(k.name for k in KINDS if k.certain)
SPAN = "struct<start:int,place:int,end:int,kind:string,score:double>"


def _proposals(text: Column, kind: Kind) -> Column:
    return F.when(F.regexp_like(text, F.lit(kind.needs)),
                  F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))


def _located(text: Column, found: Column, place: int, kind: Kind) -> Column:
    """Spans of one kind: the text between the matches gives their positions."""
    none = F.array().cast(f"array<{SPAN}>")
    between = F.transform(F.split(text, kind.pattern), F.length)
    steps = F.zip_with(found, between, lambda m, gap: F.struct(m.alias("match"), gap.alias("gap")))
    steps = F.filter(steps, lambda s: s["match"].isNotNull())  # the rest after the last match

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        end = start + F.length(s["match"])
        near = F.lower(F.substring(text, F.greatest(start - NEARBY, F.lit(0)) + 1,
                                   F.length(s["match"]) + 2 * NEARBY))
        score = F.lit(kind.score) + F.when(F.regexp_like(near, F.lit(kind.context)), 0.4).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))
        keep = F.lit(True) if kind.valid is None else kind.valid(s["match"])
        if not kind.certain:
            keep = keep & (score >= LEAST_SCORE)
        return F.struct(
            end.cast("int").alias("at"),
            F.when(keep, F.concat(state["spans"], F.array(span).cast(f"array<{SPAN}>")))
            .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(steps, start, step, lambda s: s["spans"])
                  ).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per input row: ``document`` and ``spans``, ordered by start, then kind.

    A null text counts as empty and has no spans.  Kinds that are not certain
    give way to certain spans they overlap; certain spans may overlap each other.
    """
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *(_proposals(F.col("text"), k).alias(f"found_{k.name}") for k in KINDS))
    rows = rows.select("document", *(
        _located(F.col("text"), F.col(f"found_{k.name}"), i, k).alias(f"spans_{k.name}")
        for i, k in enumerate(KINDS)))
    certain = F.concat(*(F.col(f"spans_{k.name}") for k in KINDS if k.certain))
    others = F.concat(*(F.col(f"spans_{k.name}") for k in KINDS if not k.certain))
    rows = rows.select("document", certain.alias("certain"), others.alias("others"))
    free = F.filter("others", lambda o: ~F.exists(
        "certain", lambda c: (c["start"] < o["end"]) & (o["start"] < c["end"])))
    return rows.select("document", F.array_sort(F.concat("certain", free)).alias("spans"))


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(found: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets.

    Of overlapping spans the first gives the label, and all of them go.  A
    null text stays null; other columns are unchanged.
    """
    text = F.col("document.text")

    def step(state: Column, s: Column) -> Column:
        # What lies between the spans so far and this one, then the label.
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        more = F.when(s["start"] >= state["at"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">")))
                      ).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["parts"], more).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans", start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    changed = F.when(F.size("spans") > 0, clean).otherwise(text)
    return found.select(F.col("document").withField("text", changed).alias("document")).select("document.*")
