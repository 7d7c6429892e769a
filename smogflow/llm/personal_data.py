"""Personal data: patterns propose spans, checks confirm them, nearby words adjust the score.

Everything is a column expression over the text, so the scan needs no shuffle
and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import span_list
from smogflow.sources.tables import read_table

NEARBY_CHARS = 40
REPORTED_SCORE = 0.5
CONTEXT_SCORE = 0.3


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use).getItem(0)


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_mod_97(found: Column) -> Column:
    """IBAN check: moved by four places, with letters as 10 to 35, the number leaves 1 divided by 97."""
    code = F.translate(found, " ", "")
    moved = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    step = lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``hint`` is a text without which the pattern cannot match."""

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    hint: str = "[0-9]"


# Each pattern starts only where a longer run cannot have begun earlier (or at the end of the
# previous match, \G), and runs are possessive, so a long run is read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])"
SOCIAL_SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

BASE_KINDS = [
    Kind("email", EMAIL, lambda m: F.lit(True), 0.9, "mail|contact|write", "@"),
    Kind("ip", IP, lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.6, "ip|address|host|server", r"[0-9]\.[0-9]"),
    Kind("card", CARD, lambda m: F.call_function("luhn_check", digits_of(m)), 0.9, "card|visa|credit|carte|tarjeta"),
    Kind("phone", PHONE, lambda m: F.length(digits_of(m)).between(8, 15), 0.6, "phone|tel|call|mobile|fax", r"\+[0-9]"),
]
FURTHER_KINDS = [
    Kind("iban", IBAN, passes_mod_97, 0.9, "iban|account|bank|konto", "[A-Z]{2}[0-9]{2}"),
    Kind("social_security", SOCIAL_SECURITY, lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3,
         r"ssn|social\s+security", "[0-9]-[0-9]{2}-[0-9]"),
]
KINDS = BASE_KINDS + FURTHER_KINDS
BASE_NAMES = [k.name for k in BASE_KINDS]


def running_sums(values: Column) -> Column:
    """The sums of an array's first 1, 2, 3, ... numbers, added up by blocks so that long arrays stay cheap."""
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x)
    numbers = lambda last: F.sequence(F.lit(1), last)

    def by_block(width: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda at: F.slice(values, at, width))
        return let(blocks, lambda bs: let(F.transform(bs, total), lambda sums: F.flatten(F.transform(
            bs, lambda b, i: let(total(F.slice(sums, F.lit(1), i)), lambda before: F.transform(
                numbers(F.size(b)), lambda n: before + total(F.slice(b, F.lit(1), n))))))))

    return let(F.ceil(F.sqrt(F.size(values))).cast("int"), by_block)


def edges(found: Column, gaps: Column) -> Column:
    """The gaps and matches of a text in turn, from the first gap on, without the middle of long ones."""
    short = lambda part: F.when(F.length(part) > 2 * NEARBY_CHARS, F.concat(
        F.left(part, F.lit(NEARBY_CHARS)), F.right(part, F.lit(NEARBY_CHARS)))).otherwise(part)
    return F.flatten(F.transform(gaps, lambda gap, i: F.array(short(gap), short(F.coalesce(F.get(found, i), F.lit(""))))))


def score(kind: Kind, found: Column, parts: Column, i: Column) -> Column:
    """0 if the kind's check fails; else its score, more with one of its context words nearby.

    ``found`` is match ``i`` (from 0) of the text with these ``edges``. What
    lies nearby may hold other matches; as each has four characters at least,
    a few parts on either side are enough, however many the text has.
    """
    most = 2 * (NEARBY_CHARS // 4) + 1
    first = F.greatest(F.lit(1), 2 * i + 2 - most)
    before = F.array_join(F.slice(parts, first, 2 * i + 2 - first), "")
    after = F.array_join(F.slice(parts, 2 * i + 3, F.lit(most)), "")
    nearby = F.concat_ws(" ", F.right(before, F.lit(NEARBY_CHARS)), F.left(after, F.lit(NEARBY_CHARS)))
    near = nearby.rlike(rf"(?i)\b(?:{kind.context})")
    return F.when(~kind.confirms(found), 0.0).when(near, min(1.0, kind.score + CONTEXT_SCORE)).otherwise(kind.score)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: array of (kind, start, end, score), in code points, end exclusive."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def located(found: Column, gaps: Column) -> Column:
        moves = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0))
        return let(moves, lambda ms: let(running_sums(ms), lambda starts: let(edges(found, gaps), lambda parts: F.transform(
            found, lambda m, i: F.struct(
                F.lit(kind.name).alias("kind"), F.get(starts, i).alias("start"), (F.get(starts, i) + F.length(m)).alias("end"),
                score(kind, m, parts, i).alias("score"))))))

    all_found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, kind.pattern, -1), lambda gaps: located(found, gaps))))
    return F.coalesce(F.when(text.rlike(kind.hint), F.filter(all_found, lambda s: s["score"] >= REPORTED_SCORE)), none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the ``spans`` of every document, by kind, then start; none for null or empty texts."""
    return docs.select("doc_id", F.concat(*[spans_of(F.col("text"), k) for k in KINDS]).alias("spans"))


def redacted(text: Column, kind: Kind) -> Column:
    """The text with every confirmed span of one kind replaced by the kind's name in angle brackets."""
    mask = lambda found, parts, i: F.when(
        score(kind, F.get(found, i - 1), parts, i - 1) >= REPORTED_SCORE, f"<{kind.name.upper()}>").otherwise(F.get(found, i - 1))
    joined = lambda found, gaps: let(edges(found, gaps), lambda parts: F.array_join(F.transform(gaps, lambda gap, i: F.when(
        i > 0, F.concat(mask(found, parts, i), gap)).otherwise(gap)), ""))
    return F.when(text.rlike(kind.hint), let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, kind.pattern, -1), lambda gaps: joined(found, gaps))).otherwise(text))).otherwise(text)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; null texts stay null, other columns as they are."""
    for kind in KINDS:
        docs = docs.withColumn("text", redacted(F.col("text"), kind))
    return docs


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document: counts by kind, all spans, and a digest of the basic kinds' spans."""
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_NAMES))
    return find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id", *map(count, BASE_NAMES), F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
