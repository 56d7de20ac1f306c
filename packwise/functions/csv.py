"""CSV line parsing with built-in expressions.

Sales files are stored one text line per row, so a file's fields are split
inside the JVM: commas outside double quotes separate fields, a quoted field
loses its quotes and ``""`` inside it stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of quotes up to the end of the line,
# i.e. a comma that is not inside a quoted field.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """The line without a trailing carriage return."""
    text = _col(line)
    return F.when(text.contains("\r"), F.regexp_replace(text, "\r$", "")).otherwise(text)


def csv_fields(line: Column | str) -> Column:
    """The fields of one CSV line as ``array<string>``, quotes removed.

    Empty fields are kept as empty strings, so ``a,,b`` has three fields.
    """
    text = _col(line)
    # The quote-aware pattern scans ahead to the end of the line at every
    # comma, and unquoting runs per field, so both are used only on lines
    # that contain a quote; other lines take a plain split.
    quoted = F.transform(
        F.split(text, _SEPARATOR, -1),
        lambda f: F.when(
            f.rlike(r'^".*"$') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def field_place(header: Column | str, name: str) -> Column:
    """The place of column ``name`` in a header, from 0; null when the header lacks it."""
    pos = F.array_position(_col(header), F.lit(name))
    return F.when(pos > 0, (pos - 1).cast("int"))


def field_at(fields: Column | str, place: Column | str) -> Column:
    """The field at a place: null when the place is null, empty text when the
    line is shorter."""
    at = _col(place)
    return F.when(at.isNotNull(), F.coalesce(F.get(_col(fields), at), F.lit("")))


def field_by_name(fields: Column | str, header: Column | str, name: str) -> Column:
    """The field under header column ``name``: null when the header lacks it,
    empty text when the line is shorter than the header."""
    return field_at(fields, field_place(header, name))
