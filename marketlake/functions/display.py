"""Display formats for prices, volumes and balance-sheet totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars_two_decimals(value: Column) -> Column:
    """'$' and two decimals without grouping, rounded as the nearest binary double
    rounds half to even (2.675 gives '$2.67', 0.125 gives '$0.12')."""
    return F.concat(F.lit("$"), F.call_function("format_number", value.cast("double"), F.lit("0.00")))


def grouped_integer(value: Column) -> Column:
    """An integer with ',' every three digits ('38,784,789', '0')."""
    return F.format_number(value, 0)


def dollars_or_na(value: Column) -> Column:
    """'$' and the grouped integer, minus sign after the '$'; NULL or 0 gives '$N/A'."""
    shown = F.when(value.isNotNull() & (value != 0), grouped_integer(value))
    return F.concat(F.lit("$"), F.coalesce(shown, F.lit("N/A")))
