"""Text, JSON and time expressions, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date at the start of the text; keeps a bare number from being read as a year.
_ISO_DATE_PREFIX = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_timestamp(text: Column) -> Column:
    """Read ISO-8601 text as a timestamp; zone-less text is read in the session zone (UTC).

    Unreadable text and null give null instead of failing the job.
    """
    return F.when(text.rlike(_ISO_DATE_PREFIX), text.try_cast("timestamp"))


def json_literal(value: Column) -> Column:
    """``value`` as a JSON string literal.

    Quotes, backslashes and control characters are escaped, non-ASCII stays
    UTF-8, and null gives the text ``null``.
    """
    wrapped = F.to_json(F.struct(value.cast("string").alias("v")))
    # to_json gives {"v":<literal>}; cut the literal out of the wrapper.
    literal = wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6))
    return F.when(value.isNull(), F.lit("null")).otherwise(literal)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_ms_between(start: Column, end: Column) -> Column:
    """Elapsed milliseconds from ``start`` to ``end``, truncated toward zero."""
    return (micros_between(start, end) / F.lit(1000)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def _one_json_value(text: Column, opening: str) -> Column:
    # JSON functions read the first value and ignore what follows; inside brackets, text
    # after the value or a second one makes the whole unreadable.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(text.rlike(rf"^\s*\{opening}") & alone, text)


def json_object(text: Column) -> Column:
    """``text`` if it is exactly one JSON object, else null."""
    return _one_json_value(text, "{")


def json_array(text: Column) -> Column:
    """``text`` if it is exactly one JSON array, else null."""
    return _one_json_value(text, "[")


def is_blank(text: Column) -> Column:
    """Empty or only white space."""
    return text.rlike(r"^\s*$")


def least_first(*cols: Column) -> Column:
    """A struct that sorts by ``cols`` ascending with nulls last in each position.

    ``min`` over it picks the least row by those columns, null values losing
    ties, as a mergeable (partially aggregated) expression.
    """
    parts = []
    for i, c in enumerate(cols):
        parts.append(c.isNull().alias(f"n{i}"))
        parts.append(c.alias(f"v{i}"))
    return F.struct(*parts)
