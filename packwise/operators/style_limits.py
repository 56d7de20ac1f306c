"""The purchase plan when no style may exceed a maximum over all markets.

A division's budgets and its styles' limits hold together if units are scaled
twice: each market by a factor that spends its budget, each style by one
that keeps its limit.  Of all plans that fit, this one stays closest to
the buyers' scores (it has the lowest sum of quota * ln(quota / weight)).

A style's factor follows from the market factors, so only those are searched for: a few
numbers per division.  Every round sums up all styles under several trial
factors in one aggregate and continues from the best, by Newton's method or, where
that leads astray, by scaling the markets in proportion.

Whole packs come from the quotas by rounding each one up or down so that budgets and
limits still hold.  Two styles with fractions in the same two markets can trade
them until one is whole.  Each task does that for its own styles; the few
left over, less than one per market and task, meet in one group per division.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packwise.functions.numeric import DEFAULT_PACK
from packwise.functions.text import key_text
from packwise.operators.allocation import budget_packs, weighted_rows
from packwise.operators.apportion import SPREAD
from packwise.session import materialize

DEFAULT_LIMIT = 240
# Relative error at which budgets count as spent, and the rounds allowed for it.
PRECISION = 1e-11
ROUNDS = 200
_STEPS = (1.0, 0.5, 0.2, 0.05, 0.01)
# Fractions this close to a whole number are one.
_WHOLE = 1e-6
# The same for single SKUs, of which a style may have many.
_WHOLE_SKU = 1e-9


def allowed_markets(counts: dict[int, int], packs: list[int], limit: int) -> dict[int, int] | None:
    """Which markets the styles of a division can serve, or None if no plan fits.

    Sets of markets are bit masks.  ``counts`` tells how many styles are scored in
    exactly the markets of a mask.  A plan fits if every set of markets asks for no
    more than its styles may give.  Where it asks for just as much, these
    styles have nothing left for other markets.
    """
    now = {mask: mask for mask in counts}
    markets = range(len(packs))
    for size in range(1, len(packs) + 1):
        for chosen in combinations(markets, size):
            asked = sum(1 << m for m in chosen)
            need = sum(packs[m] for m in chosen)
            room = limit * sum(n for mask, n in counts.items() if now[mask] & asked)
            if need > room:
                return None
            if need == room:
                now = {mask: (left & asked or left) for mask, left in now.items()}
    return now


def _sums(styles: DataFrame, trials: DataFrame, markets: int, limit: int) -> DataFrame:
    """Per division and trial: the cost, what each market gets, and how that
    changes with the markets' factors."""
    given = [F.col("weights")[m] * F.col("factors")[m] for m in range(markets)]
    total = F.col("total")
    kept = F.least(F.lit(1.0), F.lit(float(limit)) / total)
    over = F.when(total > limit, kept / total).otherwise(0.0)
    used = (
        styles.join(F.broadcast(trials), "division")
        .select("division", "trial", *(g.alias(f"g{m}") for m, g in enumerate(given)))
        .withColumn("total", sum((F.col(f"g{m}") for m in range(markets)), F.lit(0.0)))
        .filter("total > 0")
    )
    cost = F.when(total > limit, limit + limit * F.log(total / limit)).otherwise(total)
    pairs = [(a, b) for a in range(markets) for b in range(a, markets)]
    return used.groupBy("division", "trial").agg(
        F.sum(cost).alias("cost"),
        F.array(*(F.sum(F.col(f"g{m}") * kept) for m in range(markets))).alias("spent"),
        F.array(*(F.sum(F.col(f"g{a}") * F.col(f"g{b}") * over) for a, b in pairs)).alias("shared"),
    )


def _next_trials(log_factors: np.ndarray, spent: np.ndarray, shared: np.ndarray, packs: np.ndarray) -> list[np.ndarray]:
    """Market factors to try next: Newton's step in several lengths, and the
    proportional one."""
    size = len(packs)
    bend = np.zeros((size, size))
    bend[np.triu_indices(size)] = shared
    bend = np.diag(spent) - (bend + np.triu(bend, 1).T)
    step = -np.linalg.pinv(bend, rcond=1e-13, hermitian=True) @ (spent - packs)
    step *= min(1.0, 5 / max(np.abs(step).max(), 1e-300))
    return [log_factors + s * step for s in _STEPS] + [log_factors + np.log(packs / spent)]


def market_factors(
    styles: DataFrame, packs: dict[str, np.ndarray], start: dict[str, np.ndarray], limit: int
) -> dict[str, np.ndarray]:
    """The factor of each market, by division, that spends its packs within the limit.

    ``styles`` holds division, style and weights, an array by market; markets with
    0 packs have no weights.  ``packs`` is as small as the budget sheet it comes from.
    """
    spark = styles.sparkSession
    markets = len(next(iter(packs.values()))) if packs else 0
    trials = {d: [np.log(np.where(p > 0, start[d], 1.0))] for d, p in packs.items()}
    found: dict[str, np.ndarray] = {}
    cost_before = dict.fromkeys(packs, np.inf)
    for _ in range(ROUNDS):
        if not trials:
            return found
        rows = [(d, i, np.exp(t).tolist()) for d, ts in trials.items() for i, t in enumerate(ts)]
        sums = _sums(styles, spark.createDataFrame(rows, "division string, trial int, factors array<double>"), markets, limit)
        best: dict[str, tuple] = {}
        for row in sums.collect():  # a few rows per division
            d, spent, p = row.division, np.array(row.spent), packs[row.division]
            at = trials[d][row.trial]
            error = np.abs(spent - p).max() / p.max()
            cost = row.cost - float(at @ p)
            # Near the end costs no longer differ, but errors do.
            rank = (cost if cost < cost_before[d] - 1e-9 * abs(cost) else np.inf, error)
            if error <= PRECISION:
                rank = (-np.inf, error)
            if d not in best or rank < best[d][0]:
                best[d] = (rank, error, cost, at, spent, np.array(row.shared))
        trials = {}
        for d, (_, error, cost, at, spent, shared) in best.items():
            if error <= PRECISION:
                found[d] = np.where(packs[d] > 0, np.exp(at), 0.0)
                continue
            active = packs[d] > 0
            keep = np.ix_(active, active)
            full = np.zeros((markets, markets))
            full[np.triu_indices(markets)] = shared
            part = full[keep][np.triu_indices(active.sum())]
            cost_before[d] = cost
            trials[d] = []
            for t in _next_trials(at[active], spent[active], part, packs[d][active]):
                trial = np.zeros(markets)
                trial[active] = t
                trials[d].append(trial)
    raise ArithmeticError(f"budgets of {sorted(trials)} are not spent after {ROUNDS} rounds")


def _cycle(parts: dict[int, np.ndarray]) -> list[tuple[int, int]] | None:
    """Cells (row, market) that form a closed path through fractions, or None."""
    edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
    for row, values in parts.items():
        for m in np.flatnonzero((values > _WHOLE) & (values < 1 - _WHOLE)).tolist():
            edges.setdefault(("row", row), []).append(("market", m))
            edges.setdefault(("market", m), []).append(("row", row))
    seen: set[tuple[str, int]] = set()
    for first in edges:
        if first in seen:
            continue
        seen.add(first)
        path, ways = [first], [iter(edges[first])]
        while path:
            for node in ways[-1]:
                if len(path) > 1 and node == path[-2]:
                    continue
                if node in path:
                    ring = path[path.index(node) :]
                    pairs = zip(ring, ring[1:] + ring[:1], strict=True)
                    return [(a[1], b[1]) if a[0] == "row" else (b[1], a[1]) for a, b in pairs]
                seen.add(node)
                path.append(node)
                ways.append(iter(edges[node]))
                break
            else:
                path.pop()
                ways.pop()
    return None


class FractionTrade:
    """Rounds rows of numbers up or down while rows and columns keep their sums."""

    def __init__(self) -> None:
        self.rows: dict[int, np.ndarray] = {}
        self.whole: dict[int, np.ndarray] = {}
        self.names: dict[int, str] = {}

    def add(self, name: str, values: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Take in a row; give back those that are whole now."""
        number = max(self.rows, default=-1) + 1
        floor = np.floor(values + _WHOLE)
        self.rows[number], self.whole[number], self.names[number] = np.clip(values - floor, 0, 1), floor, name
        while ring := _cycle(self.rows):
            up, down = ring[::2], ring[1::2]
            move = min(min(1 - self.rows[r][m] for r, m in up), min(self.rows[r][m] for r, m in down))
            for r, m in up:
                self.rows[r][m] += move
            for r, m in down:
                self.rows[r][m] -= move
        for number, parts in list(self.rows.items()):
            if np.all((parts <= _WHOLE) | (parts >= 1 - _WHOLE)):
                del self.rows[number]
                yield self.names.pop(number), self.whole.pop(number) + np.rint(parts)

    def rest(self) -> Iterator[tuple[str, np.ndarray]]:
        for number, parts in self.rows.items():
            yield self.names[number], self.whole[number] + parts


_ROUNDED = "division string, style string, packs array<double>, open boolean"


def whole_packs(quotas: DataFrame) -> DataFrame:
    """division, style and packs: the quotas (division, style, quotas), an array that
    ends with what the style leaves of its limit, in whole packs."""

    def trade(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trades: dict[str, FractionTrade] = {}
        for frame in frames:
            done = []
            for division, style, values in frame.itertuples(index=False):
                trade = trades.setdefault(division, FractionTrade())
                done += [(division, name, packs, False) for name, packs in trade.add(style, np.array(values))]
            yield pd.DataFrame(done, columns=["division", "style", "packs", "open"])
        left = [(d, name, packs, True) for d, trade in trades.items() for name, packs in trade.rest()]
        yield pd.DataFrame(left, columns=["division", "style", "packs", "open"])

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        trade = FractionTrade()
        done = [pair for r in frame.itertuples() for pair in trade.add(r.style, np.array(r.packs))]
        # All sums are whole, so what is left differs from a whole number by rounding errors only.
        done += [(name, np.rint(packs)) for name, packs in trade.rest()]
        return pd.DataFrame([(frame["division"].iloc[0], *pair, False) for pair in done], columns=["division", "style", "packs", "open"])

    first = materialize(quotas.select("division", "style", "quotas").mapInPandas(trade, _ROUNDED), "style-packs")
    rest = first.filter("open").groupBy("division").applyInPandas(finish, _ROUNDED)
    return materialize(first.filter("not open").unionByName(rest).drop("open"), "style-packs")


def allocate_with_style_limits(
    scores_long: DataFrame,
    budget_long: DataFrame,
    markets: list[str],
    limit: int = DEFAULT_LIMIT,
    pack: int = DEFAULT_PACK,
) -> DataFrame:
    """division, sku, market, row_ord, score, fits, quota (packs) and units.

    ``scores_long`` carries each SKU's style; a null one counts as the style 'nan'.  ``limit`` is in
    units over all markets, per style and division, and a multiple of ``pack``.  Divisions that
    no plan fits have fits false, and null quotas and units.
    """
    if limit % pack:
        raise ValueError(f"the limit of {limit} units is no multiple of a pack of {pack}")
    most = limit // pack
    rows = weighted_rows(scores_long.withColumn("style", key_text("style")), carry=("style",))
    budget = {(r.division, r.market): r.packs for r in budget_packs(budget_long, pack).collect()}  # a small sheet
    budgeted = scores_long.sparkSession.createDataFrame(
        [(d, [budget.get((d, m), 0) for m in markets]) for d in sorted({d for d, _ in budget})],
        "division string, budget array<long>",
    )
    weights = [F.sum(F.when(F.col("market") == m, F.col("wt")).otherwise(0)) / 1e6 for m in markets]
    mask = sum((F.when((F.col("weights")[i] > 0) & (F.col("budget")[i] > 0), 1 << i).otherwise(0) for i in range(len(markets))), F.lit(0))
    styles = materialize(
        rows.filter("wt > 0")
        .join(F.broadcast(budgeted), "division")
        .groupBy("division", "style", "budget")
        .agg(F.array(*weights).alias("weights"))
        .withColumn("mask", mask)
        .drop("budget"),
        "style-weights",
    )

    counts: dict[str, dict[int, int]] = {}
    sums: dict[str, np.ndarray] = {}
    totals = [F.sum(F.col("weights")[i]) for i in range(len(markets))]
    for r in styles.groupBy("division", "mask").agg(F.count(F.lit(1)).alias("n"), F.array(*totals).alias("sums")).collect():
        counts.setdefault(r.division, {})[r.mask] = r.n
        sums[r.division] = sums.get(r.division, 0) + np.array(r.sums)
    packs = {
        d: np.array([budget.get((d, m), 0) if w > 0 else 0 for m, w in zip(markets, sums[d], strict=True)]) for d in counts
    }
    allowed = {d: allowed_markets(counts[d], packs[d].tolist(), most) for d in counts}
    failing = sorted(d for d, served in allowed.items() if served is None)
    served = [(d, mask, left) for d, by_mask in allowed.items() for mask, left in (by_mask or {}).items()]
    spark = scores_long.sparkSession
    served = F.broadcast(spark.createDataFrame(served, "division string, mask int, served int"))
    usable = [F.when(F.col("served").bitwiseAND(1 << i) > 0, F.col("weights")[i]).otherwise(0.0) for i in range(len(markets))]
    styles = styles.join(served, ["division", "mask"]).select("division", "style", F.array(*usable).alias("weights"))
    wanted = {d: p for d, p in packs.items() if allowed[d] is not None and p.any()}
    start = {d: np.divide(p, sums[d], out=np.zeros(len(p)), where=p > 0) for d, p in wanted.items()}
    factors = market_factors(styles, wanted, start, most)

    found = [(d, f.tolist()) for d, f in factors.items()]
    found = F.broadcast(spark.createDataFrame(found, "division string, factors array<double>"))
    total = F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x)
    scaled = (
        styles.join(found, "division")
        .withColumn("scaled", F.zip_with("weights", "factors", lambda w, f: w * f))
        .withColumn("share", F.least(F.lit(1.0), F.lit(float(most)) / F.greatest(total, F.lit(1e-300))))
    )
    quotas = materialize(
        scaled.select(
            "division",
            "style",
            F.zip_with("weights", "factors", lambda w, f: F.when(w > 0, f * F.col("share")).otherwise(0.0)).alias("factors"),
            F.concat(F.transform("scaled", lambda x: x * F.col("share")), F.array(most - total * F.col("share"))).alias("quotas"),
        ),
        "style-quotas",
    )
    by_style = quotas.join(whole_packs(quotas), ["division", "style"]).select("division", F.col("style").alias("_key"), "factors", "packs")
    return _to_skus(rows, by_style, markets, failing, pack)


def _to_skus(rows: DataFrame, by_style: DataFrame, markets: list[str], failing: list[str], pack: int) -> DataFrame:
    """Each SKU's quota, and its share of the style's whole packs."""
    place = F.array_position(F.array(*map(F.lit, markets)), F.col("market")).cast("int")
    # Ungraded rows match no style; they are dealt to many keys.
    apart = F.concat(F.lit("\n"), F.pmod("row_ord", F.lit(SPREAD)).cast("string"))
    quota = F.coalesce(F.col("wt") / 1e6 * F.get("factors", place - 1), F.lit(0.0))
    given = F.coalesce(F.get("packs", place - 1), F.lit(0.0))
    floor = F.floor(F.col("quota") + _WHOLE_SKU)
    fits = ~F.col("division").isin(failing) if failing else F.lit(True)
    group = "partition by division, _key, market"
    extra = F.expr(f"given - sum(floor) over ({group})")
    rank = F.expr(f"row_number() over ({group} order by quota - floor desc, row_ord)")

    def if_fits(value: Column) -> Column:
        return F.when(F.col("fits"), value)

    return (
        rows.withColumn("_key", F.when(F.col("wt") > 0, F.col("style")).otherwise(apart))
        .join(by_style, ["division", "_key"], "left")
        .withColumns({"quota": quota, "given": given, "fits": fits})
        .withColumn("floor", floor)
        .withColumn("more", (rank <= extra).cast("int"))
        .select(
            "division",
            "sku",
            "market",
            "row_ord",
            "score",
            "fits",
            if_fits(F.col("quota")).alias("quota"),
            if_fits(F.lit(pack) * (F.col("floor") + F.col("more"))).cast("long").alias("units"),
        )
    )


def divisions_without_plan(plan: DataFrame) -> DataFrame:
    """The divisions whose budgets and style limits can't hold together."""
    return plan.filter(~F.col("fits")).select("division").distinct()
