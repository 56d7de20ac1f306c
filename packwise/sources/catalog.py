"""Catalog: read the wide pre-order catalog, clean it, and turn it long.

The catalog arrives one row per SKU with one score column and one units column
per market.  Cleaning makes the keys text (a null key reads 'nan'), coerces
score text to numbers, defaults missing units to 0 and sets aside rows whose
SKU repeats an earlier row, so that SKU is a key from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packwise.functions.scores import coerce_score
from packwise.functions.text import key_text
from packwise.sources.markets import DEFAULT_MARKETS, Market

KEY_COLUMNS = ("sku", "style", "color")
REQUIRED_COLUMNS = ("row_ord", "sku", "style", "color", "division")
DESCRIPTIVE_COLUMNS = ("catalog_group", "price", "outsole", "key_item", "features", "description")


def named(column: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw catalog table with all its columns.

    CSV input is read with every column as text, so keys keep leading zeros.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return reader.load(path)


def check_catalog_columns(raw: DataFrame) -> None:
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"catalog lacks required columns: {', '.join(missing)}")


def normalize_catalog(raw: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    """Typed, wide catalog with text keys, coerced scores and defaulted units.

    A missing market score column is added as null (ungraded), a missing
    units column as 0.  A negative score fails the job.  Columns that planning
    doesn't know are kept as they are, after the others.
    """
    check_catalog_columns(raw)
    cols = set(raw.columns)
    out = [F.col("row_ord").cast("long").alias("row_ord")]
    out += [key_text(c).alias(c) for c in KEY_COLUMNS]
    out.append(F.col("division").cast("string").alias("division"))
    for c in DESCRIPTIVE_COLUMNS:
        kind = "double" if c == "price" else "string"
        out.append((F.col(c).cast(kind) if c in cols else F.lit(None).cast(kind)).alias(c))
    for m in markets:
        if m.score_column in cols:
            raw_score = F.col(m.score_column).cast("string")
            value = coerce_score(raw_score)
            score = F.when(
                value < 0,
                F.raise_error(F.concat(F.lit(f"negative score in {m.score_column}: "), raw_score)).cast("double"),
            ).otherwise(value)
        else:
            score = F.lit(None).cast("double")
        out.append(score.alias(m.score_column))
    for m in markets:
        units = F.col(m.units_column) if m.units_column in cols else F.lit(None)
        out.append(F.coalesce(units.cast("long"), F.lit(0).cast("long")).alias(m.units_column))
    known = {*REQUIRED_COLUMNS, *DESCRIPTIVE_COLUMNS}.union(*((m.score_column, m.units_column) for m in markets))
    return raw.select(*out, *(named(c) for c in raw.columns if c not in known))


def first_rows_per_sku(catalog: DataFrame) -> DataFrame:
    """(sku, kept_row_ord): the lowest row_ord of every SKU text."""
    return catalog.groupBy("sku").agg(F.min("row_ord").alias("kept_row_ord"))


def split_repeated_skus(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a normalized catalog into (clean, quarantine).

    clean keeps each SKU's first row; quarantine lists the other rows with the
    row they lost to.  The kept rows are found with a semi-join on
    (sku, row_ord), which is unique, so a SKU repeated very often does not
    pile up in one task.
    """
    firsts = first_rows_per_sku(catalog)
    kept_keys = firsts.select("sku", F.col("kept_row_ord").alias("row_ord"))
    clean = catalog.join(kept_keys, ["sku", "row_ord"], "left_semi").select(*map(named, catalog.columns))
    quarantine = (
        catalog.select("row_ord", "sku")
        .join(kept_keys, ["sku", "row_ord"], "left_anti")
        .join(firsts, "sku")
        .select("row_ord", "sku", "kept_row_ord", F.lit("repeated_sku").alias("reason"))
    )
    return clean, quarantine


def clean_catalog(raw: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    """The clean catalog: normalized, one row per SKU."""
    return split_repeated_skus(normalize_catalog(raw, markets))[0]


def catalog_quarantine(raw: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    """Catalog rows set aside because their SKU repeats an earlier row."""
    return split_repeated_skus(normalize_catalog(raw, markets))[1]


def scores_long(clean: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    """One row per SKU and market: row_ord, sku, style, catalog_group, division,
    market, market_ord, score, units.  A narrow transformation, no shuffle."""
    entries = [
        F.struct(
            F.lit(m.market).alias("market"),
            F.lit(m.market_ord).cast("int").alias("market_ord"),
            F.col(m.score_column).alias("score"),
            F.col(m.units_column).alias("units"),
        )
        for m in markets
    ]
    return clean.select("row_ord", "sku", "style", "catalog_group", "division", F.inline(F.array(*entries)))


def catalog_from_long(plan: DataFrame, clean: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    """Write long (sku, market, score, units) rows back into the wide catalog.

    The long rows are pivoted by SKU with a fixed market list (one partial
    aggregation, no pivot-value discovery job) and joined to the catalog by
    SKU, which is unique in a clean catalog.
    """
    aggs = []
    for m in markets:
        hit = F.col("market") == m.market
        aggs.append(F.max(F.when(hit, F.col("score"))).alias(m.score_column))
        aggs.append(F.max(F.when(hit, F.col("units"))).alias(m.units_column))
    wide = plan.groupBy("sku").agg(*aggs)
    base_cols = [c for c in clean.columns if not any(c in (m.score_column, m.units_column) for m in markets)]
    ordered = base_cols + [m.score_column for m in markets] + [m.units_column for m in markets]
    units = {m.units_column for m in markets}
    joined = clean.select(*map(named, base_cols)).join(wide, "sku", "left")
    return joined.select(
        *[
            (F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c in units else named(c))
            for c in ordered
        ]
    )
