"""Daily-price payloads: flatten, type and validate.

One SUCCESS price response holds a JSON object of date -> entry. It is parsed
twice, both times with ``from_json`` inside the JVM: first the series as a
``map<string,string>`` (keys in text order, repeated dates kept, each entry's
JSON text as the value), then each entry into a struct of five strings. Which
repeated date wins is decided inside the row, before the explode, so no
shuffle is needed for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import PARSE_WHOLE
from marketlake.functions.parsing import (
    parse_exact_decimal,
    parse_iso_date,
    parse_whole_number,
    round_price,
)
from marketlake.schemas import (
    PRICE_COLUMNS,
    PRICE_ENTRY_KEYS,
    PRICES_ENDPOINT,
    SERIES_KEY,
)

RAW_PRICE_COLUMNS = ["raw_open", "raw_high", "raw_low", "raw_close", "raw_volume"]
SERIES_SCHEMA = f"struct<`{SERIES_KEY}`: map<string,string>>"
ENTRY_SCHEMA = "struct<" + ", ".join(f"`{k}`: string" for k in PRICE_ENTRY_KEYS) + ">"

REJECT_REASONS = ["bad_type", "non_positive_price", "negative_volume", "low_above_high", "out_of_range"]


def _exact(name: str) -> str:
    return "exact_" + name.removesuffix("_price")


def price_entries(bronze: DataFrame) -> DataFrame:
    """Every dated entry of the SUCCESS price responses in ``bronze``.

    Columns: response_id, ticker, extracted_at, position (from 0, text order),
    raw_date, entry (the entry's JSON text), the five raw_ values and
    ``is_last``, false for an entry whose date appears again later in the same
    series (the later one wins).
    """
    series = F.from_json(F.col("response_json"), SERIES_SCHEMA)[SERIES_KEY]
    with_series = bronze.where(
        (F.col("api_called") == PRICES_ENDPOINT) & (F.col("status") == "SUCCESS")
    ).select("response_id", "ticker", "extracted_at", series.alias("series"))

    # Sort each series' entries by (date text, position): an entry is the last
    # of its date exactly when the next sorted entry has another date. This is
    # O(n log n) inside the row and needs no shuffle.
    numbered = F.transform(
        F.map_entries(F.col("series")),
        lambda e, i: F.struct(e["key"].alias("raw_date"), i.alias("position"), e["value"].alias("entry")),
    )
    sorted_entries = with_series.select(
        "response_id", "ticker", "extracted_at", F.array_sort(numbered).alias("sorted")
    )
    flagged = F.transform(
        F.col("sorted"),
        lambda e, j: F.struct(
            e["raw_date"].alias("raw_date"),
            e["position"].alias("position"),
            e["entry"].alias("entry"),
            F.coalesce(F.get(F.col("sorted"), j + 1)["raw_date"] != e["raw_date"], F.lit(True)).alias("is_last"),
        ),
    )
    exploded = sorted_entries.select(
        "response_id", "ticker", "extracted_at", F.explode(flagged).alias("item")
    ).select(
        "response_id",
        "ticker",
        "extracted_at",
        F.col("item.position").cast("int").alias("position"),
        "item.raw_date",
        "item.entry",
        "item.is_last",
    )
    fields = F.from_json(F.col("entry"), ENTRY_SCHEMA, PARSE_WHOLE)
    return exploded.select(
        "*",
        *[fields[k].alias(raw) for k, raw in zip(PRICE_ENTRY_KEYS, RAW_PRICE_COLUMNS)],
    )


def flatten_prices(bronze: DataFrame) -> DataFrame:
    """One raw row per dated entry: response_id, ticker, position, raw_date, raw_open … raw_volume."""
    return price_entries(bronze).select(
        "response_id", "ticker", "position", "raw_date", *RAW_PRICE_COLUMNS
    )


def typed_price_entries(bronze: DataFrame) -> DataFrame:
    """The kept entries (last of each repeated date) with typed values.

    Adds price_date, exact_* (unrounded decimals used by the rules), the four
    prices rounded half up to decimal(12,4) (NULL when out of range), volume
    and type_ok.
    """
    kept = price_entries(bronze).where(F.col("is_last"))
    exact = {name: parse_exact_decimal(F.col(raw)) for name, raw in zip(PRICE_COLUMNS, RAW_PRICE_COLUMNS)}
    typed = kept.select(
        "response_id",
        "ticker",
        "extracted_at",
        "position",
        "raw_date",
        "entry",
        parse_iso_date(F.col("raw_date")).alias("price_date"),
        *[value.alias(_exact(name)) for name, value in exact.items()],
        parse_whole_number(F.col("raw_volume")).alias("volume"),
    )
    parsed = [F.col("price_date").isNotNull(), F.col("volume").isNotNull()] + [
        F.col(_exact(name)).isNotNull() for name in PRICE_COLUMNS
    ]
    type_ok = parsed[0]
    for check in parsed[1:]:
        type_ok = type_ok & check
    return typed.select(
        "*",
        *[round_price(F.col(_exact(name))).alias(name) for name in PRICE_COLUMNS],
        type_ok.alias("type_ok"),
    )


def type_prices(bronze: DataFrame) -> DataFrame:
    """Kept entries coerced to a date, four 4-decimal prices and a volume, with type_ok."""
    return typed_price_entries(bronze).select(
        "response_id", "ticker", "position", "price_date", *PRICE_COLUMNS, "volume", "type_ok"
    )


def price_reject_reason() -> Column:
    """The first failing rule of a typed entry, NULL when it may be loaded.

    Positivity and the low/high order are judged on the unrounded values; the
    range rule on the value rounded to 4 decimals. Open and close need not lie
    within [low, high].
    """
    exact = [F.col(_exact(name)) for name in PRICE_COLUMNS]
    non_positive = exact[0] <= 0
    for value in exact[1:]:
        non_positive = non_positive | (value <= 0)
    out_of_range = F.col(PRICE_COLUMNS[0]).isNull()
    for name in PRICE_COLUMNS[1:]:
        out_of_range = out_of_range | F.col(name).isNull()
    return (
        F.when(~F.col("type_ok"), F.lit("bad_type"))
        .when(non_positive, F.lit("non_positive_price"))
        .when(F.col("volume") < 0, F.lit("negative_volume"))
        .when(F.col(_exact("low_price")) > F.col(_exact("high_price")), F.lit("low_above_high"))
        .when(out_of_range, F.lit("out_of_range"))
    )


def validated_price_entries(bronze: DataFrame) -> DataFrame:
    """Typed kept entries with their ``reject_reason``."""
    return typed_price_entries(bronze).withColumn("reject_reason", price_reject_reason())


def validate_prices(bronze: DataFrame) -> DataFrame:
    """response_id, ticker, position, price_date, reject_reason for every kept entry."""
    return validated_price_entries(bronze).select(
        "response_id", "ticker", "position", "price_date", "reject_reason"
    )


def valid_price_rows(validated: DataFrame) -> DataFrame:
    """Loadable rows with the version columns the merge orders by."""
    return validated.where(F.col("reject_reason").isNull()).select(
        "response_id", "extracted_at", "position", "ticker", "price_date", *PRICE_COLUMNS, "volume"
    )

