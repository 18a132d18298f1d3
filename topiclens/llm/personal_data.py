"""Find personal data in texts and tell where it stands.

Regular expressions propose spans, check digits confirm them (Luhn for payment
cards, remainder by 97 for bank accounts), and words just before a span raise
its score. Spans below the threshold are dropped. All of it is column
expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how to propose spans, and the score that a
    confirmed span has without help from its context."""

    name: str
    pattern: str
    hint: str  # a cheap test that every text with a match passes
    score: float
    context: str


# The patterns are written with possessive quantifiers and look-behinds. These
# change no match but keep long runs of letters or digits from being retried
# from every position. \G admits a match right after the previous one.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9,
         r"(?i)mail|contact|write|courriel|correo"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"(?i)\bip\b|address|host|server|adresse"),
    Kind("card", r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?+[0-9])++", r"[0-9]", 0.8, r"(?i)card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"(?i)phone|tel|call|mobil|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", r"[A-Z]{2}[0-9]{2}", 0.9,
         r"(?i)iban|account|konto|compte|cuenta"),
    # Nine digits are no proof by themselves; only the context makes them one.
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-", 0.3, r"(?i)\bssn\b|social security"),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (IBAN) leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return mod97(value)
    return F.lit(True)


def _found(text: Column, kind: Kind) -> Column:
    """Spans (``start``, ``stop``, ``score``) of one kind; code points, end exclusive.

    Spark has no function for match positions. The lengths of the pieces
    between matches and of the matches themselves add up to them.
    """
    values, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    parts = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")))
    none = F.expr("struct(0 as at, cast(array() as array<struct<start:int,stop:int,value:string>>) as spans)")

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        stop = start + F.char_length(part["value"])
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(
            F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value")))).alias("spans"))

    placed = F.aggregate(parts, none, place, lambda done: done["spans"])
    confirmed = F.filter(placed, lambda s: _confirmed(kind.name, s["value"]))

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.substring(text, first + 1, s["start"] - first).rlike(kind.context)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0))
        return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), score.alias("score"))

    empty = F.expr("cast(array() as array<struct<start:int,stop:int,score:double>>)")
    possible = F.contains(text, F.lit("@")) if kind.hint == "@" else text.rlike(kind.hint)
    return F.when(possible, F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= THRESHOLD)).otherwise(empty)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with an array of spans for each kind in ``KINDS``.

    A NULL text counts as empty and has no spans; repeated rows each come back.
    """
    own = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return own.select(id_col, *[_found(F.col("_text"), k).alias(k.name) for k in KINDS])


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per kind and the spans as text, ``kind:start:end`` joined by commas.

    ``base_sha256`` is the digest of the spans of the first four kinds, whose
    rules are fixed, so that runs can be compared. ``confidence`` has the score
    of every span, in the order of ``spans``.
    """
    found = personal_data(docs, id_col, text_col)

    def named_spans(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat(F.lit(kind + ":"), s["start"], F.lit(":"), s["stop"]))

    named = [named_spans(k.name) for k in KINDS]
    return found.select(
        id_col, *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS[:4]],
        F.sha2(F.array_join(F.concat(*named[:4]), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*named), ",").alias("spans"),
        *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS[4:]],
        F.concat(*[F.transform(k.name, lambda s: s["score"]) for k in KINDS]).alias("confidence"))
