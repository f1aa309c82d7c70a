"""Finding and masking personal data with column expressions only.

For each kind a regular expression proposes spans, a validator confirms them (digit counts, Luhn,
mod 97), and words near a span raise its score.  Kinds whose form is distinctive are reported as
soon as they are valid; the others need a context word.

Patterns use possessive quantifiers where giving back characters cannot help a match, so long runs
of digits or letters take linear time and no recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count, and the score from which a span is reported.
NEARBY, REPORTED = 40, 0.5


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits' last one is the Luhn check digit."""
    back = F.reverse(digits(match))
    digit = lambda i: F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.length(back)), F.lit(0), lambda sum_, i: sum_ + F.when(digit(i) > 9, digit(i) - 9).otherwise(digit(i)))
    return total % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether an account number leaves 1 modulo 97 once its first four characters stand last and letters count from 10."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    step = lambda rest, c: F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97
    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


def digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(digits(match)).between(low, high)


@dataclass(frozen=True)
class Kind:
    name: str
    #: A quick test for texts that can hold the kind at all.
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    #: Score of a valid span without context words.
    score: float
    context: str


LOCAL = "[A-Za-z0-9._%+-]"
KINDS = [
    Kind("email", "@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write|reply"),
    Kind("ip", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)(?:\.|$)){4}$"), 0.6, "ip|address|host|server|client"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15}", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: digit_count(16, 19)(m) & luhn(m), 0.7, "card|visa|mastercard|credit|debit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", digit_count(8, 15), 0.6, "phone|tel|call|mobile|fax|whatsapp"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod_97, 0.9, "iban|account|bank|transfer|konto|cuenta|compte"),
    Kind("national_id", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|0000$"), 0.3, "ssn|social security|national id|tax id"),
]
BASE = ["email", "ip", "card", "phone"]
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def spans_of(text: Column, kind: Kind) -> Column:
    """The kind's reported spans in order; offsets count code points, the end is exclusive."""
    # Matches and the texts between them alternate, so running lengths give the offsets.
    between = F.split(text, kind.pattern, -1)
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"), between.alias("before"),
                         F.slice(between, 2, 2**31 - 1).alias("after"))
    words = rf"(?i)\b(?:{kind.context})"

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        near = F.right(part["before"], F.lit(NEARBY)).rlike(words) | F.left(part["after"], F.lit(NEARBY)).rlike(words)
        score = F.lit(kind.score) + F.when(near, 0.3 if kind.score < 0.7 else 0.1).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        reported = part["match"].isNotNull() & kind.valid(part["match"]) & (score >= REPORTED)
        return F.struct(end.alias("at"), F.when(reported, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda x: x["spans"])
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text: ``doc_id`` and ``spans`` (kind, start, end, score), by kind, then start.

    Null and empty texts have no spans.  Rows are returned as they come, repeated ones and those
    without id too; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.concat(*[spans_of(text, kind) for kind in KINDS]).alias("spans"))


def span_digest(found: DataFrame) -> DataFrame:
    """Counts of the four base kinds, the hash of their spans and all spans as text, one row per document."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in BASE]
    return found.select("doc_id", *counts, F.sha2(text(of(*BASE)), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The same rows and columns with each span replaced by its kind in brackets; overlapping spans are replaced as one, by the longest one's kind."""
    text = F.col(text_col)
    spans = F.array_sort(F.transform(F.concat(*[spans_of(text, kind) for kind in KINDS]), lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def closed(so_far: Column) -> Column:
        """The text so far with the mask of its last, still open span."""
        return F.concat(so_far["text"], F.when(so_far["size"] > 0, F.concat(F.lit("["), F.upper(so_far["kind"]), F.lit("]"))).otherwise(""))

    def state(text: Column, end: Column, kind: Column, size: Column) -> Column:
        return F.struct(text.alias("text"), end.alias("end"), kind.alias("kind"), size.alias("size"))

    def step(so_far: Column, span: Column) -> Column:
        size = span["end"] - span["start"]
        kept = F.substring(text, so_far["end"] + 1, span["start"] - so_far["end"])
        kind = F.when(size > so_far["size"], span["kind"]).otherwise(so_far["kind"])
        return F.when(span["start"] < so_far["end"], state(so_far["text"], F.greatest(so_far["end"], span["end"]), kind, F.greatest(so_far["size"], size))).otherwise(
            state(F.concat(closed(so_far), kept), span["end"], span["kind"], size))

    masked = F.aggregate(spans, state(F.lit(""), F.lit(0), F.lit(""), F.lit(0)), step,
                         lambda x: F.concat(closed(x), F.substring(text, x["end"] + 1, F.length(text))))
    return docs.withColumn(text_col, masked)
