"""Text helpers: keys, labels, country codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a missing key or label part, as a spreadsheet export shows it.
MISSING_TEXT = "nan"

# Country codes recoded when read from a sales file name: El Salvador files
# carry SV but feed the ES market.
DEFAULT_COUNTRY_ALIASES = {"SV": "ES"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: Column | str) -> Column:
    """A key as text, with null read as 'nan' so such rows still group."""
    return F.coalesce(_col(c).cast("string"), F.lit(MISSING_TEXT))


def country_from_filename(name: Column | str) -> Column:
    """The second '_'-separated token of a file name, up to its first '-'.

    ``ventas_GT-2025.csv`` gives ``GT``; ``ventas_GT.7.csv`` gives
    ``GT.7.csv``; a name without '_' gives null.
    """
    n = _col(name)
    token = F.get(F.split(n, "_"), 1)
    return F.when(n.contains("_"), F.substring_index(token, "-", 1))


def alias_country(code: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Recode country codes by exact text (``SV`` to ``ES`` by default)."""
    c = _col(code)
    mapping = DEFAULT_COUNTRY_ALIASES if aliases is None else aliases
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst)))
    return c if out is None else out.otherwise(c)


def division_gender(division: Column | str, gender: Column | str) -> Column:
    """Sales label: division and gender joined by a space, blanks as 'nan'."""
    def part(c: Column) -> Column:
        return F.when(c.isNull() | (c == ""), F.lit(MISSING_TEXT)).otherwise(c)

    return F.concat_ws(" ", part(_col(division)), part(_col(gender)))


def product_key(division: Column | str, sku: Column | str, group: Column | str) -> Column:
    """Listing key ``division_sku_group``, a null part written as 'nan'."""
    return F.concat_ws("_", key_text(division), key_text(sku), key_text(group))


def progress_label(graded: Column | str, remaining: Column | str) -> Column:
    """Grading progress cell text: '<graded> calificados, faltan <remaining>'."""
    return F.format_string("%d calificados, faltan %d", _col(graded), _col(remaining))


def year_month(d: Column | str) -> Column:
    """Calendar month of a date as 'YYYY-MM'."""
    return F.date_format(_col(d), "yyyy-MM")
