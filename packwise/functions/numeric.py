"""Numeric helpers: pack rounding, row totals, min-max scaling."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

DEFAULT_PACK = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_up_to_pack(units: Column | str, pack: int = DEFAULT_PACK) -> Column:
    """Round units up to a whole number of packs (100 -> 108); null gives 0.

    A negative budget cell is an input error and fails the job.
    """
    if pack <= 0:
        raise ValueError("pack must be a positive number of units")
    u = _col(units)
    rounded = (F.ceil(u / F.lit(float(pack))) * F.lit(pack)).cast("long")
    return (
        F.when(u < 0, F.raise_error(F.concat(F.lit("negative budget cell: "), u.cast("string"))).cast("long"))
        .otherwise(F.coalesce(rounded, F.lit(0).cast("long")))
    )


def row_total(columns: list[str]) -> Column:
    """Sum of the given columns, nulls counted as 0."""
    total = None
    for c in columns:
        term = F.coalesce(F.col(c), F.lit(0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0)


def min_max_scale(value: Column | str, partition_cols: list[str]) -> Column:
    """Scale a value to 0..1 within its partition; a constant range gives 0."""
    v = _col(value)
    w = Window.partitionBy(*partition_cols)
    lo = F.min(v).over(w)
    hi = F.max(v).over(w)
    return F.coalesce(F.try_divide((v - lo).cast("double"), (hi - lo).cast("double")), F.lit(0.0))
