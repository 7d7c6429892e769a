"""Date and time expressions that do not depend on the session time zone.

Instants are carried as ``TIMESTAMP_NTZ`` values holding UTC wall-clock time,
so formatting them never shifts with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogflow.functions.text import col_of

# ISO-8601 local time with a numeric offset, as the station exports write it.
OFFSET_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


# Epoch seconds of the years 1 to 9999, the range that timestamps and their texts can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_utc_ntz(seconds: str | Column) -> Column:
    """Epoch seconds (integral) as a UTC wall-clock TIMESTAMP_NTZ; null outside the years 1 to 9999."""
    whole = col_of(seconds).try_cast("long")
    return F.timestamp_add("SECOND", F.when(whole.between(FIRST_SECOND, LAST_SECOND), whole), _epoch_ntz())


def epoch_micros_to_utc_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros.cast("long"), _epoch_ntz())


def utc_ntz_to_epoch(ts: str | Column) -> Column:
    """Epoch seconds of a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), col_of(ts))


def has_offset_timestamp(c: str | Column = "date_debut") -> Column:
    return F.coalesce(col_of(c).rlike(OFFSET_TIMESTAMP_PATTERN), F.lit(False))


def offset_timestamp_to_utc(c: str | Column = "date_debut") -> Column:
    """'yyyy-MM-ddTHH:mm:ss+HH:MM' as the UTC instant, TIMESTAMP_NTZ.

    The local part is read as wall-clock time and the written offset is
    subtracted, so the session time zone plays no part. Texts of another form
    or with an impossible date give null.
    """
    s = col_of(c)
    wall = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"), F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int"), F.substring(s, 18, 2).cast("decimal(8,6)"))
    sign = F.when(F.substring(s, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = sign * (F.substring(s, 21, 2).cast("int") * 3600 + F.substring(s, 24, 2).cast("int") * 60)
    valid = has_offset_timestamp(s) & wall.isNotNull()
    return F.when(valid, F.timestamp_add("SECOND", -offset_seconds, wall))


def start_date_epoch(c: str | Column = "date_debut") -> Column:
    """Epoch seconds of UTC midnight of the yyyy-MM-dd date in the first 10 characters.

    Null when the text is null, shorter, or not a valid date; the time of day
    and offset that follow are ignored. Computed in 64 bits, so dates after
    2038 are right.
    """
    head = F.substring(col_of(c), 1, 10)
    day = F.when(head.rlike(ISO_DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))
    return F.unix_date(day).cast("long") * F.lit(86400)


def legacy_start_date_epoch(c: str | Column = "date_debut") -> Column:
    """The period-start conversion that reads the month digits as minutes.

    A 'yyyy-mm-dd' pattern (lower-case mm means minutes) parses '2022-05-14'
    as 2022-01-14 00:05:00 UTC. Months 00-59 and January days 01-31 are read
    this way; other texts give null.
    """
    head = F.substring(col_of(c), 1, 10)
    year = F.substring(head, 1, 4).cast("int")
    minute = F.substring(head, 6, 2).cast("int")
    day = F.substring(head, 9, 2).cast("int")
    ok = head.rlike(ISO_DATE_PATTERN) & (minute <= 59) & (day >= 1) & (day <= 31) & (year >= 1)
    jan_first = F.unix_date(F.make_date(F.when(ok, year), F.lit(1), F.lit(1))).cast("long")
    return F.when(ok, (jan_first + day - 1) * 86400 + minute * 60)


def epoch_utc_string(c: str | Column = "dt") -> Column:
    """Epoch seconds as UTC 'yyyy-MM-dd HH:mm:ss' text."""
    return F.date_format(epoch_to_utc_ntz(c), "yyyy-MM-dd HH:mm:ss")


def utc_date_string(ts: str | Column) -> Column:
    """'yyyy-MM-dd' of a UTC wall-clock TIMESTAMP_NTZ."""
    return F.date_format(col_of(ts), "yyyy-MM-dd")


def day_key(ts: str | Column) -> Column:
    """'yyyyMMdd' run-day key of a UTC wall-clock TIMESTAMP_NTZ."""
    return F.date_format(col_of(ts), "yyyyMMdd")
