"""Column expressions for numeric parsing and report percentages."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, expr, lit, nanvl, when

# A string limited to these characters casts successfully if and only if it is an ASCII decimal
# number. An unrestricted cast would also accept "7d", "0x1p3", "NaN" and "inf".
_DECIMAL_CHARS_PATTERN = r"\A[0123456789.eE+\- \t\n\x0b\f\r]+\z"
_NON_FINITE_PATTERN = r"(?i)\A\s*[+-]?(?:nan|inf|infinity)\s*\z"
_BLANK_PATTERN = r"\A\s*\z"


def finite(number: Column, number_type: str) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity leaves finite values unchanged and turns the rest into NaN. Unlike ``when``, it
    references ``number`` only once, so Spark does not evaluate the expression twice.
    """
    return nanvl(number % expr(f"{number_type}('inf')"), expr(f"{number_type}(NULL)"))


def _parse_decimal(text: Column, number_type: str) -> Column:
    return when(text.rlike(_DECIMAL_CHARS_PATTERN), text).try_cast(number_type)


def finite_number(text: Column, number_type: str = "float") -> Column:
    """Parse ``text`` as a decimal number, returning null if it is invalid or overflows the type."""
    return finite(_parse_decimal(text, number_type), number_type)


def cell_kind(text: Column) -> Column:
    """Classify a raw value as 'zero', 'number', 'non_finite', 'blank' or 'other_text'."""
    magnitude = F.abs(_parse_decimal(text, "double"))
    return (
        when(magnitude == 0, "zero")
        .when(magnitude < math.inf, "number")
        .when(magnitude.isNotNull() | text.rlike(_NON_FINITE_PATTERN), "non_finite")
        .when(text.rlike(_BLANK_PATTERN), "blank")
        .otherwise("other_text")
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0.

    The result is rounded half to even at one decimal place. Rounding uses integer arithmetic
    because a double cannot distinguish an exact tie from a near tie.
    """
    numerator = part * 2000 + whole
    half_up = integer_divide(numerator, whole * 2)
    is_tie_rounded_to_odd = numerator % (whole * 4) == whole * 2
    return when(whole != 0, (half_up - is_tie_rounded_to_odd.cast("long")) / 10)


def percent_text(part: Column, whole: Column) -> Column:
    """Format ``part`` as a percentage of ``whole``, e.g. '97.0%'."""
    return concat(percent(part, whole).cast("string"), lit("%"))
