"""Risk and balance-sheet figures against their DuckDB statements and small cases."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from folders import table_folder

from marketlake import jobs
from marketlake.operators import analysis

STATEMENTS = {
    "stock_risk_report": (analysis.STOCK_RISK_REPORT_SQL, 1),
    "balance_sheet_trends": (analysis.BALANCE_SHEET_TRENDS_SQL, 3),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for t in ("stock_registry", "price_history", "price_archive", "balance_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_folder(folder)}/{t}.parquet')")
    sql, keys = STATEMENTS[name]
    want = {r[:keys]: r[keys:] for r in con.execute(sql).fetchall()}
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in getattr(jobs, name)(spark, table_folder(folder)).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        for a, b in zip(row, want[key], strict=True):
            # Sums of floating-point numbers depend on their order.
            assert a == pytest.approx(b, rel=1e-6, abs=1e-9) if isinstance(b, float) else a == b, (key, row, want[key])


def test_risk_of_few_and_equal_days(spark):
    days = [dt.date(2024, 6, d) for d in (3, 4, 5, 6)]
    closes = {1: [10, 5, 5, 20], 2: [10, 10, 10, 10], 3: [7]}
    rows = [(s, day, float(c)) for s, values in closes.items() for day, c in zip(days, values)]
    prices = spark.createDataFrame(rows, "stock_id long, price_date date, close double").selectExpr(
        "stock_id", "price_date", *[f"cast(close AS decimal(12,4)) AS {c}_price" for c in ("close", "high", "low")]
    )
    registry = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "stock_id long, ticker string")
    got = {r.ticker: r for r in analysis.stock_risk_report(prices, prices.limit(0), registry).collect()}
    assert set(got) == {"A", "B", "C"}
    assert (got["A"].max_drawdown, got["A"].trough_date, got["A"].beta) == (-0.5, days[1], pytest.approx(2.0))
    assert (got["B"].volatility, got["B"].beta, got["B"].max_drawdown, got["B"].trough_date) == (0.0, 0.0, 0.0, None)
    assert tuple(got["C"])[1:] == (0, None, None, 0.0, None)
