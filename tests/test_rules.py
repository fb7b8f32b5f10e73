"""Hand-built payloads for each validation rule, classification case and merge law.

All tickers, prices and balance-sheet figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.functions import jsontext
from marketlake.operators import balances as bal
from marketlake.operators import merge, payloads, quality, registry, views
from marketlake.operators import prices as px
from marketlake.schemas import API_RESPONSES, PRICES, REGISTRY, REGISTRY_REQUESTS

T0 = dt.datetime(2024, 6, 3, 12, 0, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    """rows: (response_id, api_called, ticker, extracted_at, body)."""
    return spark.createDataFrame(rows, API_RESPONSES)


def price_body(days: dict) -> str:
    entries = ", ".join(f'"{d}": {v if isinstance(v, str) and v.startswith("{") else json.dumps(v)}' for d, v in days.items())
    return '{"Meta Data": {"1. Information": "made up", "2. Symbol": "TST"}, "Time Series (Daily)": {' + entries + "}}"


def day(o, h, low, c, v) -> str:
    fields = {"1. open": o, "2. high": h, "3. low": low, "4. close": c, "5. volume": v}
    return json.dumps({k: x for k, x in fields.items() if x is not None})


PRICE_CASES = [
    ("2024-01-01", day("10", "12", "9", "11", "100"), None),
    ("2024-01-02", day("10", "10", "10", "10", "0"), None),
    ("2024-01-03", day("50", "12", "9", "1", "100"), None),
    ("2024-01-04", day("0.00004", "12", "9", "11", "100"), None),
    ("2024-01-05", day("10", "12", "9", "11", "12.0"), None),
    ("2024-01-06", day("NOT_A_NUMBER", "12", "9", "11", "100"), "bad_type"),
    ("2024-01-07", day("10", "12", "9", None, "100"), "bad_type"),
    ("2024-01-08", day("10", "12", "9", "11", "12.5"), "bad_type"),
    ("2024-02-30", day("10", "12", "9", "11", "100"), "bad_type"),
    ("2024-6-3", day("10", "12", "9", "11", "100"), "bad_type"),
    ("2024-01-09", day("10", "12", "0", "11", "-1"), "non_positive_price"),
    ("2024-01-10", day("10", "9", "12", "11", "-1"), "negative_volume"),
    ("2024-01-11", day("10", "10.00001", "10.00002", "10", "100"), "low_above_high"),
    ("2024-01-12", day("10", "100000000", "9", "11", "100"), "out_of_range"),
    ("2024-01-13", day(" 10", "12", "9", "11", "100"), "bad_type"),
    ("2024-01-14", day("1e1", "12", "9", "11", "100"), "bad_type"),
    ("2024-01-15", day("10", "12", "9", "11", "1_000"), "bad_type"),
    ("2024-01-16", day("10", "12", "9", "11", "9223372036854775808"), "bad_type"),
    ("2024-01-17", day("10", "1" * 22, "9", "11", "100"), "out_of_range"),
    ("2024-01-18", day("10", "12", "-" + "1" * 22, "11", "100"), "non_positive_price"),
    ("2024-01-19", day("10\n", "12", "9", "11", "100"), "bad_type"),
]


def test_price_rules(spark):
    body = price_body({d: e for d, e, _ in PRICE_CASES})
    bronze = payloads.bronze_rows(responses(spark, [(1, "TIME_SERIES_DAILY", "tst", T0, body)]))
    got = {r.position: r.reject_reason for r in px.validate_prices(bronze).collect()}
    assert got == {i: reason for i, (_, _, reason) in enumerate(PRICE_CASES)}


def test_tiny_price_is_stored_rounded(spark):
    body = price_body({"2024-01-04": day("0.00004", "12.00005", "9", "11", "100")})
    bronze = payloads.bronze_rows(responses(spark, [(1, "TIME_SERIES_DAILY", "tst", T0, body)]))
    row = px.type_prices(bronze).first()
    assert row.open_price == Decimal("0.0000") and row.high_price == Decimal("12.0001") and row.volume == 100


def test_repeated_date_last_wins_and_not_object_entry(spark):
    body = price_body({"2024-01-02": day("1", "2", "1", "1", "5")})[:-2] + (
        ', "2024-01-02": ' + day("3", "4", "3", "3", "6") + ', "2024-01-03": "text", "2024-01-04": null}}'
    )
    bronze = payloads.bronze_rows(responses(spark, [(1, "TIME_SERIES_DAILY", "tst", T0, body)]))
    flat = {r.position: (r.raw_date, r.raw_open) for r in px.flatten_prices(bronze).collect()}
    assert flat == {0: ("2024-01-02", "1"), 1: ("2024-01-02", "3"), 2: ("2024-01-03", None), 3: ("2024-01-04", None)}
    kept = {r.position: r.reject_reason for r in px.validate_prices(bronze).collect()}
    assert kept == {1: None, 2: "bad_type", 3: "bad_type"}
    rejects = {r.position for r in quality.price_rejects(px.validated_price_entries(bronze)).collect()}
    assert rejects == {2, 3}


@pytest.mark.parametrize(
    "body, status",
    [
        ('{"Error Message": "made up"}', "ERROR"),
        ('{"Information": "made up"}', "ERROR"),
        ('{"Note": null}', "ERROR"),
        ('{"Meta Data": {"1. Information": "x"}, "Time Series (Daily)": {}}', "SUCCESS"),
        ("{}", "SUCCESS"),
        ("", "ERROR"),
        ("null", "ERROR"),
        ("[]", "ERROR"),
        ("<html><body>502</body></html>", "ERROR"),
        ('{"Time Series (Daily)": {"2024-01-01": {', "ERROR"),
        ('{"a": 1} trailing', "ERROR"),
        ('{"a": 1}{"b": 2}', "ERROR"),
        ('{"a": 1}, {"b": 2}', "ERROR"),
        ('{"a": 1} junk }', "ERROR"),
        ('{"a": 1}} junk }', "ERROR"),
        ('{"note": 1}', "SUCCESS"),
        ('\n  {"symbol": "TST"}\n', "SUCCESS"),
    ],
)
def test_classification(spark, body, status):
    got = payloads.classify_payloads(responses(spark, [(1, "BALANCE_SHEET", "TST", T0, body)])).first()
    assert got.status == status


def report(currency="USD", assets="100", liabilities="60", equity="40", date="2023-12-31", **extra):
    fields = {"fiscalDateEnding": date, "reportedCurrency": currency, "totalAssets": assets,
              "totalLiabilities": liabilities, "totalShareholderEquity": equity, **extra}
    return {k: v for k, v in fields.items() if v is not ...}


BALANCE_CASES = [
    (report(), None),
    (report(liabilities="120", equity="-20"), None),
    (report(equity="0"), None),
    (report(assets="0"), None),
    (report(liabilities="None"), None),
    (report(liabilities="none"), "bad_type"),
    (report(currency="None"), "bad_type"),
    (report(assets="-100", equity="-160"), "negative_total"),
    (report(liabilities="-60", equity="160"), "negative_total"),
    (report(equity="41"), "unbalanced"),
    (report(liabilities="9223372036854775807", equity="1"), "unbalanced"),
    (report(currency="DOLLARS_US_X"), "out_of_range"),
    (report(goodwill="1_000"), "bad_type"),
    (report(goodwill="12.5"), "bad_type"),
    (report(goodwill="12.0"), None),
    (report(date="2023-02-30"), "bad_type"),
    (report(currency=""), None),
]


def test_balance_rules(spark):
    body = json.dumps({"symbol": "TST", "annualReports": [r for r, _ in BALANCE_CASES]})
    bronze = payloads.bronze_rows(responses(spark, [(1, "BALANCE_SHEET", "TST", T0, body)]))
    got = {r.position: r.reject_reason for r in bal.validate_balance_sheets(bronze).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BALANCE_CASES)}


def test_report_arrays_and_positions(spark):
    body = json.dumps({"symbol": "TST", "annualReports": "not an array",
                       "quarterlyReports": [report(), report(date="2023-09-30"), "text"]})
    bronze = payloads.bronze_rows(responses(spark, [(1, "BALANCE_SHEET", "TST", T0, body)]))
    got = sorted((r.position, r.period_type, r.raw_fiscal_date_ending) for r in bal.flatten_balance_sheets(bronze).collect())
    assert got == [(0, "Quarterly", "2023-12-31"), (1, "Quarterly", "2023-09-30"), (2, "Quarterly", None)]
    both = json.dumps({"symbol": "TST", "annualReports": [report()], "quarterlyReports": [report()]})
    bronze = payloads.bronze_rows(responses(spark, [(2, "BALANCE_SHEET", "TST", T0, both)]))
    got = sorted((r.position, r.period_type) for r in bal.flatten_balance_sheets(bronze).collect())
    assert got == [(0, "Annual"), (1, "Quarterly")]


def test_scrub_is_exact(spark):
    body = json.dumps({"symbol": "TST", "annualReports": [report(goodwill="None", inventory="none", intangibleAssets=" None")]})
    bronze = payloads.bronze_rows(responses(spark, [(1, "BALANCE_SHEET", "TST", T0, body)]))
    row = bal.scrub_none_strings(bronze).first()
    assert (row.raw_goodwill, row.raw_inventory, row.raw_intangible_assets) == (None, "none", " None")


def test_load_reports_and_strict_parse(spark):
    rows = [
        (1, "TIME_SERIES_DAILY", "AAA", T0, price_body({"2024-01-01": day("10", "12", "9", "11", "1")})),
        (2, "TIME_SERIES_DAILY", "AAA", T0, '{"Time Series (Daily)": {}}'),
        (3, "TIME_SERIES_DAILY", "AAA", T0, price_body({"2024-01-01": day("NOT_A_NUMBER", None, None, None, None)})),
        (4, "TIME_SERIES_DAILY", "AAA", T0, '{"Note": "made up"}'),
        (5, "BALANCE_SHEET", "AAA", T0, '{"symbol": "AAA"}'),
        (6, "BALANCE_SHEET", "AAA", T0, json.dumps({"annualReports": [report()], "quarterlyReports": [report(), report(equity="1")]})),
        (7, "TIME_SERIES_DAILY", "MUCH_TOO_LONG", T0, "{}"),
    ]
    bronze = payloads.bronze_rows(responses(spark, rows))
    vp, vb = px.validated_price_entries(bronze), bal.validated_report_rows(bronze)
    prices = {r.response_id: (r.rows_loaded, r.rows_rejected, r.outcome) for r in quality.price_load_report(bronze, vp).collect()}
    assert prices == {1: (1, 0, "LOADED"), 2: (0, 0, "NO_VALID_ROWS"), 3: (0, 1, "NO_VALID_ROWS"), 4: (0, 0, "API_ERROR")}
    balances = {r.response_id: (r.annual_loaded, r.quarterly_loaded, r.rows_rejected, r.outcome)
                for r in quality.balance_load_report(bronze, vb).collect()}
    assert balances == {5: (0, 0, 0, "LOADED"), 6: (1, 1, 1, "LOADED")}
    strict = {r.response_id: r.strict_ok for r in quality.strict_parse(bronze, vp, vb).collect()}
    assert strict == {1: True, 2: True, 3: False, 5: True, 6: False}


def registry_df(spark, rows):
    return spark.createDataFrame(rows, REGISTRY)


def test_get_or_create_and_ids(spark):
    reg = registry_df(spark, [
        (10, "AAA", "Alpha made up", False, None, None, T0),
        (20, "BBB", "Beta made up", None, T0, None, T0),
    ])
    resolved = spark.createDataFrame([("AAA",), ("ZZZ",), ("CCC",), (" CCC",)], "ticker string")
    out = {r.ticker: (r.stock_id, r.company_name, r.should_fetch) for r in registry.stock_get_or_create(reg, resolved).collect()}
    assert out == {
        "AAA": (10, "Alpha made up", True), "BBB": (20, "Beta made up", None),
        " CCC": (21, " CCC Inc", True), "CCC": (22, "CCC Inc", True), "ZZZ": (23, "ZZZ Inc", True),
    }


def test_request_replay(spark):
    reg = registry_df(spark, [(1, "AAA", "Alpha", True, None, None, T0), (2, "BBB", "Beta", True, None, None, T0)])
    t = [T0 + dt.timedelta(hours=h) for h in range(8)]
    requests = spark.createDataFrame([
        (1, t[0], "untrack", "aaa", None),
        (2, t[1], "add", "Aaa", "Alpha renamed"),
        (3, t[2], "untrack", "NEW1", None),      # unknown yet: ignored
        (4, t[3], "add", "new1", "New one"),
        (5, t[4], "add", "new2", "New two"),
        (6, t[5], "untrack", "NEW2", None),      # after its add: counts
        (7, t[6], "untrack", "bbb", None),
        (8, t[6], "add", "bbb", "Beta again"),   # same time, later id wins
        (9, t[7], "untrack", "nobody", None),
    ], REGISTRY_REQUESTS)
    out = {r.ticker: (r.stock_id, r.company_name, r.should_fetch) for r in registry.apply_registry_requests(reg, requests).collect()}
    assert out == {
        "AAA": (1, "Alpha renamed", True), "BBB": (2, "Beta again", True),
        "NEW1": (3, "New one", True), "NEW2": (4, "New two", False),
    }


def price_rows(spark, rows):
    return spark.createDataFrame(rows, PRICES)


def test_peak_tie_takes_later_day_and_untracked_excluded(spark):
    reg = registry_df(spark, [(1, "AAA", "A", True, None, None, T0), (2, "BBB", "B", False, None, None, T0)])
    d = dt.date(2024, 1, 1)
    prices = price_rows(spark, [
        (1, d, Decimal("1"), Decimal("5"), Decimal("1"), Decimal("2"), 10),
        (1, d + dt.timedelta(days=1), Decimal("1"), Decimal("5"), Decimal("1"), Decimal("3"), 11),
        (2, d, Decimal("1"), Decimal("9"), Decimal("1"), Decimal("2"), 10),
        (3, d, Decimal("1"), Decimal("9"), Decimal("1"), Decimal("2"), 10),
    ])
    got = [tuple(r) for r in views.peak_price_days(prices, reg).collect()]
    assert got == [("AAA", d + dt.timedelta(days=1), Decimal("5.0000"), Decimal("3.0000"), 11)]
    latest = {r.ticker: r.price_date for r in views.gold_latest_prices(prices, reg).collect()}
    assert latest == {"AAA": d + dt.timedelta(days=1), "BBB": d}


def test_period_normalisation(spark):
    from marketlake.functions.tickers import accepted_period

    assert accepted_period("annual") == "Annual" and accepted_period("QUARTERLY") == "Quarterly"
    assert accepted_period(" annual") is None and accepted_period("monthly") is None


def _versioned(spark, rows):
    """rows: (ticker, price_date, close, volume, extracted_at, response_id)."""
    df = spark.createDataFrame(rows, "ticker string, price_date date, close_price decimal(12,4), volume bigint, "
                                     "extracted_at timestamp, response_id bigint")
    return df.select(
        "ticker", "price_date", F.col("close_price").alias("open_price"), F.col("close_price").alias("high_price"),
        F.col("close_price").alias("low_price"), "close_price", "volume", "extracted_at", "response_id",
        F.lit(0).alias("position"),
    )


def test_merge_laws(spark):
    reg = registry_df(spark, [(1, "AAA", "A", True, None, None, T0)])
    d = dt.date(2024, 1, 2)
    stored = price_rows(spark, [(1, d, Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"), 1)])
    a = _versioned(spark, [("AAA", d, Decimal("2"), 2, T0, 10)])
    b = _versioned(spark, [("AAA", d, Decimal("3"), 3, T0 + dt.timedelta(days=1), 11),
                           ("AAA", d + dt.timedelta(days=1), Decimal("4"), 4, None, 12)])

    def run(base, batch):
        return merge.merge_prices(base, batch, reg)

    def values(df):
        return sorted((r.stock_id, r.price_date, r.close_price, r.volume) for r in df.collect())

    once = run(stored, a.unionByName(b))
    assert values(once) == [(1, d, Decimal("3.0000"), 3), (1, d + dt.timedelta(days=1), Decimal("4.0000"), 4)]
    assert values(run(once, a.unionByName(b))) == values(once)
    assert values(run(run(stored, b), a)) == values(once)
    assert values(run(run(stored, a), b)) == values(once)
    changes = merge.changes(
        merge.merge_with_changes(stored, merge.incoming_rows(a, reg, ["stock_id", "price_date"], ["open_price", "high_price", "low_price", "close_price", "volume"]),
                                 ["stock_id", "price_date"], ["open_price", "high_price", "low_price", "close_price", "volume"]),
        ["stock_id", "price_date"],
    )
    assert [tuple(r) for r in changes.collect()] == [(1, d, "updated")]


def test_quarantine_summary(spark):
    rows = [("P", "abc", "bad_type", 1), ("P", "ABC", "bad_type", 1), ("P", "ABC", "bad_type", 2), ("P", "ABC ", "bad_type", 3)]
    quarantine = spark.createDataFrame(rows, "api_called string, ticker string, reject_reason string, bronze_id long")
    found = {tuple(row) for row in quality.quarantine_summary(quarantine).collect()}
    assert found == {("P", "ABC", "bad_type", 3, 2), ("P", "ABC ", "bad_type", 1, 1)}


def test_vendor_message(spark):
    # Bodies made up for this test.
    cases = {
        '{"Note": "slow down"}': "slow down",
        '{"Note": null}': None,
        '{"Information": 5}': None,
        '{"Note": "later", "Error Message": "no such stock"}': "no such stock",
        '{"Note": "later", "Error Message": null}': None,
        '{"Meta Data": {"Note": "inside"}}': None,
        "<html>": None,
        "": None,
        "[]": None,
    }
    bodies = spark.createDataFrame([(b,) for b in cases], "body string")
    got = bodies.select("body", jsontext.vendor_message(F.col("body")).alias("message")).collect()
    assert {r.body: r.message for r in got} == cases


def test_new_ids_stay_above_stored_rows(spark):
    now = "timestamp'2024-01-01' AS created_at"
    known = spark.sql(f"SELECT 5L stock_id, 'AA' ticker, 'A' company_name, true should_fetch, null::timestamp last_price_sync_at, null::timestamp last_balance_sheet_sync_at, {now}")
    tickers = spark.createDataFrame([("CC",), ("BB",)], "ticker string")
    used = spark.createDataFrame([(9,), (None,)], "stock_id long")
    out = registry.stock_get_or_create(known, tickers, used_ids=used)
    assert {r.ticker: r.stock_id for r in out.collect()} == {"AA": 5, "BB": 10, "CC": 11}
