"""Score text parsing as Column expressions.

Scores arrive as text typed into a spreadsheet or a form.  A text counts as a
number only when, trimmed of white space, it is an ASCII decimal with an
optional sign, decimal point and exponent (``+6``, ``6.``, ``.5``, ``1e1``).
Spark's own string-to-double cast is more lenient (it takes ``5d``, ``0x1p2``,
``NaN``, ``Infinity``), so every cast sits behind this pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed ASCII decimal: optional sign, digits with optional point, or a point
# and digits, then an optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

SCORE_MIN = 0.0
SCORE_MAX = 10.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str) -> Column:
    """True when the text is a trimmed ASCII decimal; null text gives null."""
    return _col(text).rlike(NUMBER_PATTERN)


def number_value(text: Column | str) -> Column:
    """The value of a number text as double, null for anything else."""
    t = _col(text)
    trimmed = F.regexp_replace(t, r"^\s+|\s+$", "")
    return F.when(t.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def coerce_score(text: Column | str) -> Column:
    """A stored catalog score as a number, or null when it is not one.

    No range check: values above 10 stay and count as weights.
    """
    return number_value(text)


def is_cleared(text: Column | str) -> Column:
    """True when a submitted text clears the score (null or empty)."""
    t = _col(text)
    return t.isNull() | (t == F.lit(""))


def parse_score(text: Column | str) -> Column:
    """Validate a submitted score text.

    Returns ``struct<valid boolean, cleared boolean, score double>``: empty or
    null text is valid and clears; a number in [0, 10] is valid with that
    value; anything else (a lone space, ``7,5``, ``-1``, ``10.01``) is invalid
    and its score is null.
    """
    t = _col(text)
    value = number_value(t)
    in_range = value.between(SCORE_MIN, SCORE_MAX)
    cleared = is_cleared(t)
    valid = cleared | F.coalesce(in_range, F.lit(False))
    score = F.when(F.coalesce(in_range, F.lit(False)), value)
    return F.struct(valid.alias("valid"), cleared.alias("cleared"), score.alias("score"))


def score_issue(text: Column | str) -> Column:
    """Why a stored score is unusable: 'not_a_number', 'out_of_range' or null.

    Null and empty text are simply ungraded and give null.
    """
    t = _col(text)
    value = number_value(t)
    return (
        F.when(is_cleared(t), F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("not_a_number"))
        .when(~value.between(SCORE_MIN, SCORE_MAX), F.lit("out_of_range"))
    )


def score_weight_micros(score: Column | str) -> Column:
    """Integer weight of a score as ``long``: rounded half up to six
    decimals, times 10^6.

    Null counts as 0.  The cast to decimal(38,6) rounds half up on the
    score's shortest decimal form, so the weight is exact; a score too large
    for a long weight (above about 9.2e12) fails the job rather than wrap.
    Products and remainders built from weights are computed in
    decimal(38,0).
    """
    s = _col(score)
    micros = (s.cast("decimal(38,6)") * F.lit(1000000)).cast("decimal(38,0)").cast("long")
    return F.coalesce(micros, F.lit(0).cast("long"))
