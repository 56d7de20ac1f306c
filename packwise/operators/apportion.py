"""Apportionment over many groups at once, by largest remainder (Hamilton) or
by divisor (Sainte-Lague).

Within a group with P packs and integer weights w_i (T = sum of w_i), row i
first gets floor(w_i * P / T) packs; the P - sum(floors) spare packs go one
each to the rows with the largest remainders (w_i * P mod T), ties to the
lower order key.  All arithmetic is exact (decimal(38,0)), so the result does
not depend on partitioning.

The work is arranged so that no group, however large, has to be sorted or
held in one task:

1. group totals come from a map-side-combined aggregate;
2. rows collapse into weight classes (group, weight) -- every row of a class
   has the same floor and remainder -- and the cut-off remainder of each group
   is found from the class counts;
3. only rows tied at the cut-off remainder need an order among themselves.
   Order keys fall into ranges of ``RANGE`` values; the class counts per range
   tell which range holds the last row to get a pack, and only that one is
   sorted.  Keys are unique in a group, so a range never has more rows than that.

With a divisor, packs go out one at a time, each to the row with the largest
w_i / (2 * packs it has + 1).  More packs in a group then never take one away from
any row.  Steps 1 to 3 are the same; only how classes get their packs differs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packwise.session import materialize

DEC = "decimal(38,0)"

# Width of a range of order keys, as a power of two: 65,536 keys.
RANGE_BITS = 16
# Ungraded rows match no class in a join; they are spread over so many keys.
SPREAD = 1024


def key_range(order_col: str, bits: int = RANGE_BITS) -> Column:
    """The range an order key falls into."""
    return F.shiftright(F.col(order_col).cast("long"), bits)


def rows_before(counts: DataFrame, part_cols: list[str]) -> DataFrame:
    """Add ``_before``: rows in earlier ranges of the same partition, from one
    row per (partition, ``_range``) with its row count ``_n``."""
    earlier = Window.partitionBy(*part_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def counts_per_range(rows: DataFrame, group_cols: list[str], order_col: str, range_bits: int = RANGE_BITS) -> DataFrame:
    """group_cols + wt, ``_range`` of order keys and ``_n``, its number of rows."""
    return rows.groupBy(*group_cols, "wt", key_range(order_col, range_bits).alias("_range")).agg(
        F.count(F.lit(1)).alias("_n")
    )


def _counted_classes(counts: DataFrame, packs: DataFrame, group_cols: list[str]) -> DataFrame:
    """group_cols + wt, n, ranges (row count per range of order keys), packs and
    total_weight: one row per distinct weight of a group."""
    classes = counts.groupBy(*group_cols, "wt").agg(
        F.sum("_n").alias("n"), F.collect_list(F.struct("_range", "_n")).alias("ranges")
    )
    g = Window.partitionBy(*group_cols)
    return (
        classes.join(packs.select(*group_cols, "packs"), group_cols, "left")
        .withColumn("packs", F.coalesce(F.col("packs"), F.lit(0)).cast("long"))
        .withColumn("total_weight", F.sum(F.col("wt").cast(DEC) * F.col("n").cast(DEC)).over(g).cast(DEC))
    )


def weight_classes(counts: DataFrame, packs: DataFrame, group_cols: list[str]) -> DataFrame:
    """The (group, weight) classes of counted rows with their floor, remainder
    and cut-off status.

    ``counts`` come from :func:`counts_per_range`.  ``packs``: group_cols + ``packs`` (long).  Groups without a packs row get 0 packs.

    Returns group_cols + wt, n, ranges (row count per range of order keys), total_weight, packs, base, rem, spare,
    rem_before (rows of the group with a larger remainder), rem_rows (rows
    sharing this remainder) and status: 'win' (every row gets a spare pack),
    'cut' (only the first ``k_cut`` rows by order key do), 'lose', or null
    when the group's total weight is 0.

    The class table has one row per distinct weight of a group, so the
    group-wide sums below are windows over that small table, not over rows.
    """
    g = Window.partitionBy(*group_cols)
    c = _counted_classes(counts, packs, group_cols)
    positive = F.col("total_weight") > 0
    # Exact integer floor and remainder of wt * packs / total_weight.
    c = (
        c.withColumn("_num", (F.col("wt").cast(DEC) * F.col("packs").cast(DEC)).cast(DEC))
        .withColumn("base", F.when(positive, F.expr("_num div total_weight")).otherwise(F.lit(0)).cast("long"))
        .withColumn("rem", F.when(positive, F.col("_num") % F.col("total_weight")).otherwise(F.lit(0)).cast(DEC))
        .drop("_num")
        .withColumn("spare", (F.col("packs") - F.sum(F.col("base") * F.col("n")).over(g)).cast("long"))
    )
    # Remainders are integers, so "a larger remainder" is the range frame
    # ending one below the current value in descending order.
    by_rem = g.orderBy(F.col("rem").desc())
    incl = F.sum("n").over(by_rem.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.sum("n").over(by_rem.rangeBetween(Window.unboundedPreceding, -1))
    c = (
        c.withColumn("rem_before", F.coalesce(before, F.lit(0)).cast("long"))
        .withColumn("rem_rows", (incl - F.col("rem_before")).cast("long"))
    )
    status = (
        F.when(~positive, F.lit(None).cast("string"))
        .when(F.col("rem_before") + F.col("rem_rows") <= F.col("spare"), F.lit("win"))
        .when(F.col("rem_before") < F.col("spare"), F.lit("cut"))
        .otherwise(F.lit("lose"))
    )
    return c.withColumn("status", status).withColumn(
        "k_cut", F.when(F.col("status") == "cut", F.col("spare") - F.col("rem_before"))
    )


def divisor_classes(counts: DataFrame, packs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Like :func:`weight_classes`, with packs shared out by divisor.

    base counts the packs that every row of a class gets.  status is 'cut' where
    the first ``k_cut`` rows by order key, of all classes so marked, get one more.

    In a group of N weighted rows, the last pack goes out at a quotient between
    T / (2P + N) and T / (2P - N).  What a class gets above the upper one is a
    division; only packs between the two are listed and put in order, no more
    than twice as many as there are rows.  Quotients are compared with 24
    decimals, enough to tell any two apart for up to 5 * 10^11 packs.
    """
    g = Window.partitionBy(*group_cols)
    c = _counted_classes(counts, packs, group_cols).where(F.col("wt") > 0)
    weighted, doubled = F.sum("n").over(g), F.col("packs") * 2

    def packs_at(quotient_of: Column) -> Column:
        return (F.col("wt").cast(DEC) * quotient_of.cast(DEC) + F.col("total_weight")).cast(DEC)

    c = (
        c.withColumns({"_above": packs_at(doubled - weighted), "_below": packs_at(doubled + weighted)})
        .withColumn("_twice", (F.col("total_weight") * 2).cast(DEC))
        .withColumn("_sure", F.greatest(F.lit(0), F.expr("_above div _twice")))
        .withColumn("_most", F.least("packs", F.expr("_below div _twice")))
        .withColumn("_left", F.col("packs") - F.sum(F.col("n") * F.col("_sure")).over(g))
    )
    quotient = (F.col("wt").cast(DEC) * F.lit(10**18).cast(DEC)).cast(DEC) / (F.col("_pack") * 2 + 1).cast("decimal(20,0)")
    some = F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_most") - 1))
    offers = c.select(*group_cols, "wt", "n", "_left", F.explode(some).alias("_pack")).withColumn("_quotient", quotient)
    taken = F.sum("n").over(g.orderBy(F.desc("_quotient")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    equal = F.sum("n").over(Window.partitionBy(*group_cols, "_quotient"))
    more = (
        offers.withColumns({"_taken": taken, "_before": taken - equal})
        .groupBy(*group_cols, "wt")
        .agg(
            F.count_if(F.col("_taken") <= F.col("_left")).alias("_more"),
            F.max(
                F.when((F.col("_before") < F.col("_left")) & (F.col("_taken") > F.col("_left")), F.col("_left") - F.col("_before"))
            ).alias("k_cut"),
        )
    )
    return c.join(more, [*group_cols, "wt"], "left").select(
        *group_cols,
        "wt",
        "n",
        "ranges",
        (F.col("_sure") + F.coalesce("_more", F.lit(0))).alias("base"),
        F.when(F.col("k_cut").isNotNull(), "cut").otherwise("lose").alias("status"),
        "k_cut",
    )


def tied_ranges(classes: DataFrame, group_cols: list[str]) -> DataFrame:
    """group_cols + wt, ``_range`` and ``_k``: where a group's spare packs run out within
    a tie, the ``_k``-th tied row of that range is the last to get one."""
    tied = classes.where(F.col("status") == "cut")
    counts = (
        tied.select(*group_cols, "k_cut", F.inline("ranges"))
        .groupBy(*group_cols, "_range")
        .agg(F.sum("_n").alias("_n"), F.max("k_cut").alias("k_cut"))
    )
    holds_last = (F.col("_before") < F.col("k_cut")) & (F.col("_before") + F.col("_n") >= F.col("k_cut"))
    target = (
        rows_before(counts, group_cols)
        .where(holds_last)
        .select(*group_cols, "_range", (F.col("k_cut") - F.col("_before")).cast("int").alias("_k"))
    )
    return tied.select(*group_cols, "wt").join(target, group_cols)


def last_of_ties(tied_rows: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    """group_cols + ``_cut_ord``: the order key of the last tied row to get a
    spare pack, from the rows of the tied ranges with their ``_k``."""
    return tied_rows.groupBy(*group_cols).agg(
        F.element_at(F.sort_array(F.collect_list(order_col)), F.max("_k")).alias("_cut_ord")
    )


def spare_pack(order_col: str, share: str = "") -> Column:
    """1 for rows that get a spare pack, from their class's status and the group's
    ``_cut_ord``, which may be fields of a struct ``share``."""
    status, last = (F.col(f"{share}.{c}" if share else c) for c in ("status", "_cut_ord"))
    return F.when((status == "win") | ((status == "cut") & (F.col(order_col) <= last)), F.lit(1)).otherwise(F.lit(0))


def apportion(
    rows: DataFrame,
    packs: DataFrame,
    group_cols: list[str],
    order_col: str = "row_ord",
    pack: int = 12,
    range_bits: int = RANGE_BITS,
    method: Callable[..., DataFrame] = weight_classes,
) -> DataFrame:
    """Split each group's packs across its rows, by largest remainder unless
    ``method`` is :func:`divisor_classes`.

    ``rows`` must carry group_cols, ``wt`` (long integer weight, 0 for
    ungraded) and ``order_col`` (unique within a group; ties go to the lower
    value).  ``packs`` carries group_cols + ``packs``.  Returns ``rows`` plus
    ``units`` = pack * (floor + spare pack), 0 when the group's weight is 0.

    The class table is small and read several times, so it is written once
    under the checkpoint folder.
    """
    classes = materialize(method(counts_per_range(rows, group_cols, order_col, range_bits), packs, group_cols), "weight-classes")
    placed = rows.select(*group_cols, "wt", order_col, key_range(order_col, range_bits).alias("_range"))
    tied = placed.join(tied_ranges(classes, group_cols), [*group_cols, "wt", "_range"])
    cut = last_of_ties(tied, group_cols, order_col)
    info = (
        classes.where(F.col("wt") > 0)
        .select(*group_cols, F.col("wt").alias("_class"), "base", "status")
        .join(cut, group_cols, "left")
    )
    # Rows without weight get nothing: their remainder is 0, and there are
    # never more spare packs than rows with a remainder.
    spread = -1 - F.pmod(F.col(order_col), F.lit(SPREAD))
    return (
        rows.withColumn("_class", F.when(F.col("wt") > 0, F.col("wt")).otherwise(spread).cast("long"))
        .join(info, [*group_cols, "_class"], "left")
        .withColumn("units", F.coalesce(F.lit(pack) * (F.col("base") + spare_pack(order_col)), F.lit(0)).cast("long"))
        .select(*rows.columns, "units")
    )


def apportion_breakdown(
    rows: DataFrame,
    packs: DataFrame,
    group_cols: list[str],
    order_col: str = "row_ord",
    pack: int = 12,
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Like :func:`apportion`, with every step shown per row.

    Adds total_weight, packs, quota (exact quota as double, 0 when the total
    is 0), base, rank (by remainder descending, then order key; null when the
    total is 0), extra and units.  A rank is the number of rows in earlier
    ranges plus the position within the range, so no task sorts a whole group.
    """
    counts = counts_per_range(rows, group_cols, order_col, range_bits)
    classes = materialize(weight_classes(counts, packs, group_cols), "weight-classes")
    same_rem = [*group_cols, "rem"]
    counts = classes.select(*same_rem, F.inline("ranges")).groupBy(*same_rem, "_range").agg(F.sum("_n").alias("_n"))
    within = Window.partitionBy(*same_rem, "_range").orderBy(order_col)
    # Ungraded rows share one class, so that one comes once for every deal of them.
    deals = F.when(F.col("wt") > 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    deal = F.when(F.col("wt") > 0, 0).otherwise(F.pmod(F.col(order_col), F.lit(SPREAD))).cast("int")
    ranked = (
        rows.withColumns({"_range": key_range(order_col, range_bits), "_deal": deal})
        .join(
            classes.select(
                *group_cols, "wt", "total_weight", "packs", "base", "rem", "spare", "rem_before", F.explode(deals).alias("_deal")
            ),
            [*group_cols, "wt", "_deal"],
        )
        .join(rows_before(counts, same_rem).drop("_n"), [*same_rem, "_range"])
        .withColumn("_position", F.col("rem_before") + F.col("_before") + F.row_number().over(within))
    )
    positive = F.col("total_weight") > 0
    rank = F.when(positive, F.col("_position")).cast("long")
    quota = F.when(
        positive,
        (F.col("wt").cast(DEC) * F.col("packs").cast(DEC)).cast("double") / F.col("total_weight").cast("double"),
    ).otherwise(F.lit(0.0))
    extra = F.when(positive & (rank <= F.col("spare")), F.lit(1)).otherwise(F.lit(0))
    return (
        ranked.withColumn("rank", rank)
        .withColumn("quota", quota)
        .withColumn("extra", extra.cast("int"))
        .withColumn("units", (F.lit(pack) * (F.col("base") + F.col("extra"))).cast("long"))
        .drop("_position", "_range", "_deal", "_before", "rem", "spare", "rem_before")
    )
