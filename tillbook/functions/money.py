"""Exact, order-independent monetary sums that are rounded only once.

A double is interpreted as its printed decimal value, so 1.005 is exactly half a cent above 1.
During aggregation, an amount is a struct of that decimal (``exact``) and the double (``rough``).
The double is only a fallback for magnitudes of about 1e20 and above, where the decimal overflows
and cent precision is irrelevant. As a result, no finite value is dropped or raises an error.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38, 18)"

# Doubles that overflow the decimal type are spaced at least twice this far apart, so a decimal
# sum within this tolerance of the double sum has lost nothing to overflow.
OVERFLOW_TOLERANCE = 8192


def amount(value: Column | str) -> Column:
    """Convert a double to an amount struct. Both fields are null if the value is null."""
    approx = _to_column(value)
    return _amount_struct(approx.try_cast(DECIMAL_TYPE), approx)


def total(amounts: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window. Both fields are null if all values are null."""
    amounts = _to_column(amounts)
    sums = F.try_sum(amounts["exact"]), F.sum(amounts["rough"])
    return _amount_struct(
        *(expr if window is None else expr.over(window) for expr in sums)
    )


def negate(amounts: Column) -> Column:
    """Negate an amount so that ``total`` subtracts it."""
    return _amount_struct(-amounts["exact"], -amounts["rough"])


def to_dollars(amounts: Column) -> Column:
    """Convert an amount to the nearest double."""
    return _exact_unless_overflowed(amounts["exact"], amounts["rough"])


def to_cents(amounts: Column | str) -> Column:
    """Convert an amount to a double with 2 decimal places, rounding half away from zero."""
    amounts = _to_column(amounts)
    return _exact_unless_overflowed(
        F.round(amounts["exact"], 2), F.round(amounts["rough"], 2)
    )


def sum_to_cents(value: Column | str) -> Column:
    """Sum a group's doubles and round to 2 decimal places; return null if all values are null."""
    return to_cents(total(amount(value)))


def _amount_struct(exact: Column, approx: Column) -> Column:
    return F.struct(exact.alias("exact"), approx.alias("rough"))


def _exact_unless_overflowed(exact: Column, approx: Column) -> Column:
    exact_double = exact.cast("double")
    return F.when(
        F.abs(exact_double - approx) < OVERFLOW_TOLERANCE, exact_double
    ).otherwise(approx)


def _to_column(col_or_name: Column | str) -> Column:
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name
