"""Monetary expressions that use exact decimals, so sums and ties do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, when

from orderflow.functions.text import padded

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(38,2)"
CURRENCY_SYMBOL = "$"

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"


def strip_currency(text: Column, symbol: str = CURRENCY_SYMBOL) -> Column:
    """Remove all occurrences of the currency symbol."""
    return replace(text, lit(symbol), lit(""))


def parse_money(text: Column, symbol: str = CURRENCY_SYMBOL) -> Column:
    """Parse a price, rounding half away from zero to cents. Return null on malformed input or overflow."""
    numeric_text = strip_currency(text, symbol)
    price = numeric_text.try_cast(PRICE_TYPE)
    # Detect near-zero values as doubles: rounding a value like 1e-99999999 as a decimal would stall the task.
    is_near_zero = F.abs(numeric_text.try_cast("double")) < 0.001
    return when(numeric_text.rlike(padded(_NUMBER_PATTERN)), price).when(
        numeric_text.rlike(padded(_NUMBER_PATTERN + _EXPONENT_PATTERN)),
        when(is_near_zero, lit(0).cast(PRICE_TYPE)).otherwise(price),
    )


def net_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Compute line revenue after discount. The result can be negative, and is null if any input is null."""
    return (quantity * unit_price - discount).cast(AMOUNT_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0)).cast(AMOUNT_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of an amount column, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))
