"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: tickers such as ``000488`` must stay text, prices stay
``decimal(12,4)`` and every timestamp is a UTC instant.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Endpoint names as the vendor spells them.
PRICES_ENDPOINT = "TIME_SERIES_DAILY"
BALANCE_ENDPOINT = "BALANCE_SHEET"

# Top-level members that mark a vendor error payload, whatever their value.
ERROR_MARKERS = ["Error Message", "Information", "Note"]

# Member that holds the daily series, and the five keys of one day's entry.
SERIES_KEY = "Time Series (Daily)"
PRICE_ENTRY_KEYS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]

PERIODS = ["Annual", "Quarterly"]
# Balance-sheet payload arrays, in the order their positions are counted.
REPORT_ARRAYS = [("annualReports", "Annual"), ("quarterlyReports", "Quarterly")]

# Vendor report key -> stored column, for the 22 balance-sheet measures.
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
MEASURES = [column for _, column in MEASURE_KEYS]

# Column length limits of the stored tables.
TICKER_MAX_LEN = 10
COMPANY_NAME_MAX_LEN = 255
PERIOD_MAX_LEN = 20
CURRENCY_MAX_LEN = 10
API_CALLED_MAX_LEN = 50

# Largest price magnitude that fits decimal(12,4), exclusive.
PRICE_LIMIT = 10**8

PRICE_TYPE = T.DecimalType(12, 4)

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("api_called", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("response_json", T.StringType()),
])

BRONZE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("api_called", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("response_json", T.StringType()),
])
BRONZE_COLUMNS = BRONZE.fieldNames()

REGISTRY = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("should_fetch", T.BooleanType()),
    T.StructField("last_price_sync_at", T.TimestampType()),
    T.StructField("last_balance_sheet_sync_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])
REGISTRY_COLUMNS = REGISTRY.fieldNames()

PRICES = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open_price", PRICE_TYPE),
    T.StructField("high_price", PRICE_TYPE),
    T.StructField("low_price", PRICE_TYPE),
    T.StructField("close_price", PRICE_TYPE),
    T.StructField("volume", T.LongType()),
])
PRICE_KEY = ["stock_id", "price_date"]
PRICE_VALUES = PRICE_COLUMNS + ["volume"]
PRICES_COLUMNS = PRICES.fieldNames()

BALANCES = T.StructType(
    [
        T.StructField("stock_id", T.LongType()),
        T.StructField("fiscal_date_ending", T.DateType()),
        T.StructField("period_type", T.StringType()),
        T.StructField("reported_currency", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
)
BALANCE_KEY = ["stock_id", "fiscal_date_ending", "period_type"]
BALANCE_VALUES = ["reported_currency"] + MEASURES
BALANCES_COLUMNS = BALANCES.fieldNames()

REGISTRY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("bronze_id", T.LongType()),
    T.StructField("api_called", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("raw_date", T.StringType()),
    T.StructField("raw_record", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])
QUARANTINE_COLUMNS = QUARANTINE.fieldNames()

GOLD_PRICES_COLUMNS = ["ticker", "company_name", "price_date"] + PRICE_VALUES
GOLD_BALANCES_COLUMNS = [
    "ticker",
    "company_name",
    "fiscal_date_ending",
    "period_type",
    "reported_currency",
    "total_assets",
    "total_liabilities",
    "total_shareholder_equity",
    "retained_earnings",
    "shares_outstanding",
]

# The input tables of one store, by name.
# What became of a loaded response.
OUTCOMES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("api_called", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
])

TABLES = {
    "api_responses": API_RESPONSES,
    "stock_registry": REGISTRY,
    "price_history": PRICES,
    "price_archive": PRICES,
    "balance_history": BALANCES,
    "registry_requests": REGISTRY_REQUESTS,
}
