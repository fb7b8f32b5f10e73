"""A plain-Python statement of the payload rules, row by row, for checking the
Spark jobs on small tables. It is deliberately naive: parse every body with
the standard json module (keeping number text and duplicate keys), walk the
entries, and apply each rule in order.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

ERROR_KEYS = {"Error Message", "Information", "Note"}
PRICE_KEYS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
MEASURE_KEYS = [
    ("totalAssets", "total_assets"),
    ("totalCurrentAssets", "total_current_assets"),
    ("cashAndCashEquivalentsAtCarryingValue", "cash_and_cash_equivalents"),
    ("cashAndShortTermInvestments", "cash_and_short_term_investments"),
    ("inventory", "inventory"),
    ("currentNetReceivables", "current_net_receivables"),
    ("totalNonCurrentAssets", "total_non_current_assets"),
    ("propertyPlantEquipment", "property_plant_equipment"),
    ("accumulatedDepreciationAmortizationPPE", "accumulated_depreciation"),
    ("intangibleAssets", "intangible_assets"),
    ("goodwill", "goodwill"),
    ("shortTermInvestments", "short_term_investments"),
    ("totalLiabilities", "total_liabilities"),
    ("totalCurrentLiabilities", "total_current_liabilities"),
    ("currentAccountsPayable", "current_accounts_payable"),
    ("shortTermDebt", "short_term_debt"),
    ("totalNonCurrentLiabilities", "total_non_current_liabilities"),
    ("longTermDebt", "long_term_debt"),
    ("totalShareholderEquity", "total_shareholder_equity"),
    ("retainedEarnings", "retained_earnings"),
    ("commonStock", "common_stock"),
    ("commonStockSharesOutstanding", "shares_outstanding"),
]


class Obj(list):
    """A JSON object as its (key, value) pairs, in text order, duplicates kept."""

    def get_last(self, key):
        found = None
        for k, v in self:
            if k == key:
                found = (v,)
        return found


def parse(body: str):
    try:
        return json.loads(body, object_pairs_hook=Obj, parse_float=str, parse_int=str)
    except (ValueError, TypeError):
        return None


def as_text(value):
    """A JSON value as the text a string field holds: strings and number text as is."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if value is True:
        return "true"
    if value is False:
        return "false"
    return None  # nested containers: not compared


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_responses(folder: str) -> list[dict]:
    seen, out = set(), []
    for row in load(folder, "api_responses"):
        if row["response_id"] not in seen:
            seen.add(row["response_id"])
            out.append(row)
    return out


def status(body: str) -> str:
    doc = parse(body)
    if not isinstance(doc, Obj):
        return "ERROR"
    return "ERROR" if any(k in ERROR_KEYS for k, _ in doc) else "SUCCESS"


def bronze(folder: str) -> list[dict]:
    out = []
    for row in distinct_responses(folder):
        ticker = row["ticker"].upper()
        if len(ticker) <= 10:
            out.append({**row, "ticker": ticker, "status": status(row["response_json"])})
    return out


DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
DECIMAL = re.compile(r"^[+-]?\d+(\.\d+)?$")
WHOLE = re.compile(r"^[+-]?\d+(\.0*)?$")


def to_date(text):
    if text is None or not DATE.match(text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def to_decimal(text):
    if text is None or not DECIMAL.match(text):
        return None
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def to_whole(text):
    if text is None or not WHOLE.match(text):
        return None
    value = int(text.split(".")[0])
    return value if -(2**63) <= value < 2**63 else None


def rounded(value):
    if value is None:
        return None
    r = value.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return r if abs(r) < Decimal(10) ** 8 else None


def price_entries(folder: str) -> list[dict]:
    """flatten_prices rows plus the kept flag."""
    out = []
    for row in bronze(folder):
        if row["api_called"] != "TIME_SERIES_DAILY" or row["status"] != "SUCCESS":
            continue
        series = parse(row["response_json"]).get_last("Time Series (Daily)")
        if series is None or not isinstance(series[0], Obj):
            continue
        entries = list(series[0])
        last_position = {date: i for i, (date, _) in enumerate(entries)}
        for i, (date, entry) in enumerate(entries):
            raw = {}
            for key, column in zip(PRICE_KEYS, ["raw_open", "raw_high", "raw_low", "raw_close", "raw_volume"]):
                found = entry.get_last(key) if isinstance(entry, Obj) else None
                raw[column] = as_text(found[0]) if found else None
            out.append({
                "response_id": row["response_id"], "ticker": row["ticker"], "position": i, "raw_date": date,
                **raw, "kept": last_position[date] == i, "extracted_at": row["extracted_at"],
            })
    return out


def validated_prices(folder: str) -> list[dict]:
    out = []
    for e in price_entries(folder):
        if not e["kept"]:
            continue
        exact = [to_decimal(e[c]) for c in ("raw_open", "raw_high", "raw_low", "raw_close")]
        volume = to_whole(e["raw_volume"])
        date = to_date(e["raw_date"])
        type_ok = date is not None and volume is not None and all(x is not None for x in exact)
        stored = [rounded(x) for x in exact]
        if not type_ok:
            reason = "bad_type"
        elif any(x <= 0 for x in exact):
            reason = "non_positive_price"
        elif volume < 0:
            reason = "negative_volume"
        elif exact[2] > exact[1]:
            reason = "low_above_high"
        elif any(x is None for x in stored):
            reason = "out_of_range"
        else:
            reason = None
        out.append({
            **e, "price_date": date, "open_price": stored[0], "high_price": stored[1], "low_price": stored[2],
            "close_price": stored[3], "volume": volume, "type_ok": type_ok, "reject_reason": reason,
        })
    return out


def report_rows(folder: str) -> list[dict]:
    out = []
    for row in bronze(folder):
        if row["api_called"] != "BALANCE_SHEET" or row["status"] != "SUCCESS":
            continue
        doc = parse(row["response_json"])
        position = 0
        for key, period in (("annualReports", "Annual"), ("quarterlyReports", "Quarterly")):
            found = doc.get_last(key)
            if found is None or not isinstance(found[0], list) or isinstance(found[0], Obj):
                continue
            for report in found[0]:
                raw = {}
                for vendor, column in [("fiscalDateEnding", "fiscal_date_ending"), ("reportedCurrency", "reported_currency")] + MEASURE_KEYS:
                    value = report.get_last(vendor) if isinstance(report, Obj) else None
                    raw["raw_" + column] = as_text(value[0]) if value else None
                out.append({
                    "response_id": row["response_id"], "ticker": row["ticker"], "period_type": period,
                    "position": position, **raw, "extracted_at": row["extracted_at"],
                })
                position += 1
    return out


def validated_balances(folder: str) -> list[dict]:
    out = []
    for r in report_rows(folder):
        scrubbed = {k: (None if v == "None" else v) for k, v in r.items() if k.startswith("raw_")}
        date = to_date(scrubbed["raw_fiscal_date_ending"])
        currency = scrubbed["raw_reported_currency"]
        measures = {c: to_whole(scrubbed["raw_" + c]) for _, c in MEASURE_KEYS}
        type_ok = date is not None and currency is not None and all(
            scrubbed["raw_" + c] is None or measures[c] is not None for _, c in MEASURE_KEYS
        )
        a, liab, eq = measures["total_assets"], measures["total_liabilities"], measures["total_shareholder_equity"]
        if not type_ok:
            reason = "bad_type"
        elif (a is not None and a < 0) or (liab is not None and liab < 0):
            reason = "negative_total"
        elif a and liab and eq and a != liab + eq:
            reason = "unbalanced"
        elif len(currency) > 10:
            reason = "out_of_range"
        else:
            reason = None
        out.append({**r, "scrubbed": scrubbed, "fiscal_date_ending": date, "reported_currency": currency,
                    **measures, "type_ok": type_ok, "reject_reason": reason})
    return out


def price_load_report(folder: str) -> dict[int, tuple]:
    counts: dict[int, list[int]] = {}
    for v in validated_prices(folder):
        c = counts.setdefault(v["response_id"], [0, 0])
        c[0 if v["reject_reason"] is None else 1] += 1
    out = {}
    for row in bronze(folder):
        if row["api_called"] != "TIME_SERIES_DAILY":
            continue
        loaded, rejected = counts.get(row["response_id"], [0, 0])
        outcome = "API_ERROR" if row["status"] == "ERROR" else ("NO_VALID_ROWS" if loaded == 0 else "LOADED")
        out[row["response_id"]] = (row["ticker"], row["status"], loaded, rejected, outcome)
    return out


def merged_prices(folder: str) -> dict[tuple, tuple]:
    """upsert_prices: stored rows, replaced per key by the newest valid entry."""
    registry = {r["ticker"]: r["stock_id"] for r in load(folder, "stock_registry")}
    valid = [v for v in validated_prices(folder) if v["reject_reason"] is None]
    used = [r["stock_id"] for t in ("price_history", "balance_history") for r in load(folder, t) if r["stock_id"] is not None]
    next_id = max([*registry.values(), *used], default=0)
    # Both endpoints create stocks, in ascending ticker order.
    resolved = [*valid, *(v for v in validated_balances(folder) if v["reject_reason"] is None)]
    for ticker in sorted({v["ticker"] for v in resolved} - set(registry)):
        next_id += 1
        registry[ticker] = next_id
    table = {(p["stock_id"], p["price_date"]): (p["open_price"], p["high_price"], p["low_price"], p["close_price"], p["volume"], (0,))
             for p in load(folder, "price_history")}
    for v in valid:
        ts = v["extracted_at"]
        version = (2, ts, v["response_id"]) if ts is not None else (1, v["response_id"])
        key = (registry[v["ticker"]], v["price_date"])
        current = table.get(key)
        if current is None or version > current[5]:
            table[key] = (v["open_price"], v["high_price"], v["low_price"], v["close_price"], v["volume"], version)
    return {k: v[:5] for k, v in table.items()}
