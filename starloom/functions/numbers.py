"""Strict parsing and exact rounding of numbers. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, replace, when
from pyspark.sql.types import DataType, DecimalType, IntegralType

_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"
_COUNT = r"\A(?:[0-9]{1,18}|[0-9]{1,3}(?:,[0-9]{3}){1,5})\z"
_WIDEST_DECIMAL = 38


def is_integer(text: Column) -> Column:
    """Check that text is an integer of any size: ASCII digits with an optional sign and surrounding whitespace."""
    return text.rlike(_INTEGER)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Forms such as ``4.0`` and ``1e3`` return null."""
    return when(is_integer(text), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse an unsigned count of up to 18 digits, formatted as ``1200`` or ``1,200``."""
    return when(text.rlike(_COUNT), replace(text, lit(",")).try_cast("bigint"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, avoiding the precision loss of floating-point division."""
    return call_function("div", dividend, lit(divisor))


def assignment_cast(value: Column, target_type: DataType) -> Column:
    """Cast a value for storage in a column of ``target_type``, returning null if it does not fit.

    Numbers are rounded half away from zero, using their exact decimal value. A plain cast to an
    integer type would truncate instead.
    """
    if not isinstance(target_type, (DecimalType, IntegralType)):
        return value.try_cast(target_type)
    scale = target_type.scale if isinstance(target_type, DecimalType) else 0
    # Handle extreme exponents as doubles: rounding 1e-999999999 exactly would expand all of its digits.
    magnitude = F.abs(value.try_cast("double"))
    decimal_type = DecimalType(_WIDEST_DECIMAL, scale)
    rounded = when(magnitude < 10.0 ** -(scale + 1), lit(0).cast(decimal_type)).when(
        magnitude < 10.0**_WIDEST_DECIMAL, value.try_cast(decimal_type)
    )
    return rounded.try_cast(target_type)


def engagement_score(transactions: Column, clicks: Column, events: Column) -> Column:
    """Average the three activity totals using decimal arithmetic, rounded to two places."""
    return ((transactions.cast("decimal(20,0)") + clicks + events) / 3).cast(
        "decimal(20,2)"
    )
