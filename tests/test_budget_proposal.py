"""The budget proposed from sales, compared with sharing out packs by hand."""

from fractions import Fraction

from packwise.operators.budget_proposal import budget_sheet, propose_budget, recent_sales
from packwise.plans import queries
from packwise.sources.budget import load_budget_long
from packwise.sources.markets import DEFAULT_MARKETS

MARKETS = DEFAULT_MARKETS[:3]


def shared_out(weights, packs):
    """Packs by largest remainder, ties to the lower name."""
    total = sum(weights.values())
    exact = {k: Fraction(w) * packs / Fraction(total) for k, w in weights.items()}
    got = {k: int(x) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: (got[k] - exact[k], k))[: packs - sum(got.values())]:
        got[k] += 1
    return got


def check_laws(rows):
    for market in {r.market for r in rows}:
        cells = [r for r in rows if r.market == market]
        packs = sum(r.budget for r in cells) // 12
        weights = {r.division: max(r.recent_sales, 0) for r in cells}
        want = {r.division: r.budget for r in cells}
        if any(weights.values()):
            want = {k: 12 * n for k, n in shared_out(weights, packs).items()}
        assert {r.division: r.proposed for r in cells} == want


def test_small_budget(spark):
    """Made-up sales: returns, a tie, an old month, a country without sales."""
    divisions = spark.createDataFrame([(d,) for d in ("B", "A", "NIÑOS", "C", "A")], "division string")
    budget = spark.createDataFrame(
        [("A", "GT", 24), ("B", "GT", 36), ("Z", "GT", 120), ("C", "RD", 12)], "division string, market string, units long"
    )
    monthly = spark.createDataFrame(
        [
            ("2024-02", "GT", "A", 5.0),
            ("2023-03", "GT", "B", 5.0),
            ("2023-02", "GT", "B", 900.0),
            ("2024-01", "GT", "C", -7.0),
            ("2024-01", "ES", "A", 3.0),
        ],
        "year_month string, country string, division_gender string, sales double",
    )
    proposal = propose_budget(divisions, budget, monthly, MARKETS).cache()
    rows = proposal.collect()
    got = {(r.division, r.market): (r.budget, r.recent_sales, r.proposed) for r in rows}
    assert len(rows) == len(got) == 12
    assert got["A", "GT"] == (24, 5.0, 36) and got["B", "GT"] == (36, 5.0, 24)
    assert got["C", "GT"] == (0, -7.0, 0) and got["C", "RD"] == (12, 0.0, 12)
    check_laws(rows)
    sheet = load_budget_long(budget_sheet(proposal, MARKETS), MARKETS).collect()
    assert {(r.division, r.market): r.units for r in sheet} == {k: v[2] for k, v in got.items()}


def test_history_is_read_once(spark, tmp_path):
    rows = [("2024-02", "GT", "A", 5.0), ("2022-02", "GT", "A", 9.0)]
    path = str(tmp_path / "monthly")
    spark.createDataFrame(rows, "year_month string, country string, division_gender string, sales double").write.parquet(path)
    recent = recent_sales(spark.read.parquet(path))
    assert [tuple(r) for r in recent.collect()] == [("A", "GT", 5.0)]
    assert recent.inputFiles() and not any(path in name for name in recent.inputFiles())
