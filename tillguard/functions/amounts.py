"""Column expressions for parsing amount strings that use a decimal comma or point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid amount: optional sign, up to 15 digits and optional decimals. No thousands separators or currency symbols.
AMOUNT_PATTERN = r"\A[+-]?[0-9]{1,15}([.,][0-9]+)?\z"
# As above, but limited to the 18 decimal places that can be stored without losing precision.
EXACT_AMOUNT_PATTERN = r"\A[+-]?[0-9]{1,15}([.,][0-9]{1,18})?\z"


def is_valid_amount(col: Column | str) -> Column:
    """Return whether the trimmed string is a valid amount."""
    return F.trim(col).rlike(AMOUNT_PATTERN)


def amount_value(col: Column | str = "amount") -> Column:
    """Parse an amount to two decimal places, rounding half away from zero. Return null if malformed."""
    return F.when(
        is_valid_amount(col),
        _normalize_decimal_separator(col).try_cast("decimal(18,2)"),
    )


def parse_exact_amount(col: Column | str = "amount") -> Column:
    """Parse an amount without rounding. Return null if malformed."""
    return F.when(
        F.trim(col).rlike(EXACT_AMOUNT_PATTERN),
        _normalize_decimal_separator(col).try_cast("decimal(33,18)"),
    )


def sum_amounts(col: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(28,2)")


def _normalize_decimal_separator(col: Column | str) -> Column:
    return F.replace(F.trim(col), F.lit(","), F.lit("."))
