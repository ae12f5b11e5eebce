"""Exact integer division, decimal means and decimal formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    call_function,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    try_divide,
    try_sum,
    when,
)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal from one SQL expression to avoid a JVM call per element."""
    return expr(f"array({', '.join(map(str, values))})").cast("array<bigint>")


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def decimal_mean(col_name: str, scale: int) -> Column:
    """Aggregate a column to its mean using decimal arithmetic, rounded half to even.

    Decimal sums are independent of row order, so ties round deterministically. Falls back to the
    floating-point mean if the values do not fit a decimal (NaN, infinity, magnitude >= 1e20).
    """
    decimal_col = col(col_name).try_cast("decimal(38,18)")
    mean = when(
        count(decimal_col) == count(col_name),
        try_divide(try_sum(decimal_col), count(col_name)),
    )
    return coalesce(bround(mean, scale).cast("double"), bround(avg(col_name), scale))


def format_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest round-trip string without an exponent, e.g. 48.0, 0.0005."""
    candidates = [format_string(f"%.{precision}e", value) for precision in (14, 15, 16)]
    scientific = coalesce(
        *(when(text.cast("double") == value, text) for text in candidates)
    )
    sign = regexp_extract(scientific, "^-?", 0)
    digits = regexp_replace(scientific, r"^-|\.|0*e.*", "")
    exponent = substring_index(scientific, "e", -1).cast("int")
    zero = lit("0")
    padded = concat(repeat(zero, -exponent), digits)
    num_integer_digits = greatest(exponent + 1, lit(1))
    fraction = substr(padded, num_integer_digits + 1)
    text = concat(
        sign,
        rpad(padded, num_integer_digits, zero),
        lit("."),
        regexp_replace(fraction, "^$", "0"),
    )
    return when(is_finite(value), text).otherwise(
        regexp_replace(lower(value.cast("string")), "inity", "")
    )
