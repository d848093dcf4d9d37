"""Expressions that cut web-log lines into records and records into fields.

A line holds records separated by single blanks; a record holds comma-separated fields.
Empty tokens are kept (an empty line is one empty record), absent fields are NULL, and
fields past the seventh are ignored.  There is no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.schemas import LOG_RECORD_FIELDS

RECORD_SEPARATOR = " "
FIELD_SEPARATOR = ","
# A byte count is a base-10 integer with an optional sign; '-' means "not recorded".
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def line_records(value: Column | str) -> Column:
    """Array of the records on a line, empty tokens included (``limit=-1``)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(c, RECORD_SEPARATOR, -1)


def record_fields(record: Column | str) -> Column:
    """Array of the comma-separated fields of one record."""
    c = F.col(record) if isinstance(record, str) else record
    return F.split(c, FIELD_SEPARATOR, -1)


def field(fields: Column, position: int) -> Column:
    """Field at a zero-based position, NULL when the record is shorter."""
    return F.get(fields, position)


def base10_integer(text: Column | str) -> Column:
    """``text`` read as a base-10 integer, else NULL (also on overflow)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def named_fields(record: Column | str) -> list[Column]:
    """The seven named text fields of a record, in position order."""
    fields = record_fields(record)
    return [field(fields, i).alias(name) for i, name in enumerate(LOG_RECORD_FIELDS)]
