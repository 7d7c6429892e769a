"""Column expressions for typing the text fields of exports and messages.

Every function returns a Spark ``Column`` built from built-in expressions, so
typing stays inside whole-stage code generation and works the same on batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no measurement" in the exports and messages.
MISSING_MARKERS = ("", "nan", "NaN")

# A decimal number: optional sign, digits with an optional '.' fraction (or a
# bare fraction), optional exponent. Decimal commas and words such as
# 'Infinity' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer: optional sign and digits; leading zeros are allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

DIGITS_PATTERN = r"^[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: str | Column) -> Column:
    """The text without surrounding spaces."""
    return F.trim(col_of(c))


def is_decimal(c: str | Column) -> Column:
    return stripped(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: str | Column) -> Column:
    """The double written in the text, or null for anything else."""
    s = stripped(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def decimal_ok(c: str | Column, markers=MISSING_MARKERS) -> Column:
    """True when the text is null, a missing marker or a decimal number."""
    s = stripped(c)
    return F.coalesce(s.isin(*markers) | s.rlike(DECIMAL_PATTERN), F.lit(True))


def integer_value(c: str | Column) -> Column:
    """The 32-bit integer written as sign and digits, or null."""
    s = stripped(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def integer_ok(c: str | Column, markers=MISSING_MARKERS) -> Column:
    """True when the text is null, a missing marker or an in-range integer."""
    s = stripped(c)
    return F.coalesce(s.isin(*markers) | integer_value(c).isNotNull(), F.lit(True))


def digits_value(c: str | Column) -> Column:
    """The integer written with digits only (no sign), or null."""
    s = stripped(c)
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast("int"))


def normalized_pollutant(c: str | Column = "nom_poll") -> Column:
    """Pollutant name without surrounding spaces, in upper case."""
    return F.upper(F.trim(col_of(c)))


def is_validated(c: str | Column = "statut_valid") -> Column:
    """True when the validation status is '1' (spaces ignored)."""
    return F.coalesce(F.trim(col_of(c)) == F.lit("1"), F.lit(False))


def utf8_text(c: str | Column = "value") -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def comma_fields(c: str | Column) -> Column:
    """Split on every comma, keeping empty fields, with no quoting."""
    return F.split(col_of(c), ",", -1)


def field(arr: Column, index: int) -> Column:
    """0-based element of an array, null when out of range."""
    return F.get(arr, index)


def csv_field(c: str | Column) -> Column:
    """One field of a comma-joined message.

    Fields holding a comma, a double quote or a line break, or starting or
    ending with a space, are enclosed in double quotes with inner quotes
    doubled; null becomes an empty field.
    """
    s = col_of(c)
    needs_quotes = s.rlike('[,"\\r\\n]') | s.startswith(" ") | s.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(s), F.lit(""))


def plain_number(c: str | Column) -> Column:
    """A double as decimal text without exponent ('5.0E-4' becomes '0.0005', 45.0 becomes '45').

    Spark's text form of a double already uses the fewest digits that read
    back to the same value; only its exponent notation is expanded here.
    """
    x = col_of(c)
    s = x.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", "")
    return F.regexp_replace(F.when(s.contains("E"), expanded).otherwise(s), r"\.0$", "")
