"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date_from_epoch(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds: 1970-01-01 plus floor(seconds / 86400) days.

    Pure integer arithmetic, so the answer is the same in any session time zone.
    """
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(col / SECONDS_PER_DAY).cast("int"))


def epoch_second_of(day: str | _dt.date) -> int:
    """First epoch second of a UTC calendar day given as ``yyyy-MM-dd`` or a date."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return (day - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def epoch_range_of_days(start: str, end: str) -> tuple[int, int]:
    """Half-open epoch-second range covering the UTC days in ``[start, end)``.

    Filtering raw epoch seconds by this range selects the same rows as filtering their
    UTC date, and it is a plain comparison that Parquet scans can push down.
    """
    return epoch_second_of(start), epoch_second_of(end)


def ntz(text: str) -> Column:
    """A wall-clock timestamp literal without a zone (``yyyy-MM-dd HH:mm:ss``).

    Cast from text, so neither the session nor the Python process time zone shifts it.
    """
    _dt.datetime.fromisoformat(text)
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds, with their fraction, from one wall-clock timestamp without a zone to another."""
    def since_1970(at: Column) -> Column:
        return (F.unix_date(at.cast("date")).cast("bigint") * SECONDS_PER_DAY + F.hour(at) * 3600 + F.minute(at) * 60
                + F.extract(F.lit("SECOND"), at))

    first, last = (F.col(at) if isinstance(at, str) else at for at in (start, end))
    return since_1970(last) - since_1970(first)
