"""Exact integer arithmetic and small numeric helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    get,
    lit,
    nanvl,
    pmod,
    rint,
    shiftright,
    sort_array,
    split,
    when,
)

from duebook.functions import ColumnOrName, as_column

# At or above this magnitude, a double cannot distinguish consecutive integers.
_EXACT_DOUBLE_LIMIT = float(2**53)


def floor_divide(number: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity with full 64-bit precision."""
    number = as_column(number)
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN, which DataFrame libraries use for missing numbers, with null."""
    return nanvl(as_column(number), lit(None).cast("double"))


def exact_integer(number: ColumnOrName) -> Column:
    """Cast a double to a long; return null if it is fractional or too large to be exact."""
    number = as_column(number)
    return when(
        (F.abs(number) < _EXACT_DOUBLE_LIMIT) & (number == rint(number)),
        number.cast("long"),
    )


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a short, non-empty array, averaging the middle two values if its size is even."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def integer_array_literal(
    values: Sequence[int], element_type: str = "bigint"
) -> Column:
    """Build a constant array from a single string literal, so planning cost does not grow with its length."""
    elements = split(lit(",".join(map(str, values))), ",") if values else array()
    return elements.cast(f"array<{element_type}>")


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum `amount` over the rows matching `condition`; return 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(amount))), lit(0))
