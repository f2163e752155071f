"""Parsing, discounting and formatting of free-text prices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    regexp_substr,
    translate,
    when,
)

from shelfwise.config import DEFAULT_RULES

# Matches a number with optional thousands separators and an optional fractional part.
_PLAIN_PRICE_PATTERN = "[0-9]+(?:,[0-9]{3})*(?:[.][0-9]+)?|[.][0-9]+"


def extract_price_token(
    text: Column, pattern: str = DEFAULT_RULES.price_pattern
) -> Column:
    """Return the first match of the price pattern as a string, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def extract_price(text: Column, pattern: str = DEFAULT_RULES.price_pattern) -> Column:
    """Extract the wholesale price from free text; 0 for null text, null if no price is found."""
    return when(text.isNull(), 0.0).otherwise(
        extract_price_token(text, pattern).try_cast("double")
    )


def plain_price(text: Column) -> Column:
    """Parse the first number in free text, allowing separators: ``$1,250.00`` gives 1250."""
    return translate(extract_price_token(text, _PLAIN_PRICE_PATTERN), ",", "").cast(
        "double"
    )


def bale_price(price: Column, factor: float = DEFAULT_RULES.bale_factor) -> Column:
    """Apply the bale discount and round the exact binary value to cents: 10.02 gives 7.51.

    ``round`` and ``bround`` use the shortest decimal representation of a double instead, which
    changes about one price in twelve by a cent.
    """
    return _format_number(price * factor, "0.00").cast("double")


def currency_text(price: Column) -> Column:
    """Format a price without padding or scientific notation, e.g. ``$12.5`` or ``$0.0``."""
    return concat(lit("$"), _format_number(price, "0.0#########"))


def _format_number(number: Column, pattern: str) -> Column:
    return call_function("format_number", number, lit(pattern))
