"""Parsing, dividing and rounding numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers in ASCII digits. Spark's casts alone would also accept 'NaN', '1f' or '0x1p3'.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def decimal_comma_to_point(text: Column | str) -> Column:
    """Replace every comma in ``text`` with a decimal point."""
    return F.replace(text, F.lit(","), F.lit("."))


def is_float(text: Column) -> Column:
    """Check whether ``text`` parses as a finite 32-bit float, ignoring surrounding spaces."""
    is_finite = F.abs(text.try_cast("float")) < float("inf")
    return text.rlike(rf"^ *+{DECIMAL_PATTERN} *\z") & is_finite


def format_plain_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    default_str = value.cast("string")
    # Java's default format may use an exponent or, for long strings, more digits than needed.
    candidates = F.array(
        *(F.format_string(f"%.{places}e", F.abs(value)) for places in range(17))
    )
    lossless = F.filter(candidates, lambda text: text.cast("double") == F.abs(value))
    shortest = F.get(
        F.transform(F.slice(lossless, 1, 1), _expand_scientific_notation), 0
    )
    sign = F.when(value < 0, "-").otherwise("")
    needs_reformat = (F.length(default_str) > 16) | default_str.contains("E")
    return F.when(needs_reformat, F.concat(sign, shortest)).otherwise(default_str)


def round_half_up(value: Column, scale: int) -> Column:
    """Round ``value`` to ``decimal(18, scale)``, with ties rounded away from zero.

    Rounding to six places first stops floating-point error, which varies with summation order,
    from deciding a tie. Values that overflow the type become null so that a single outlier does
    not fail a whole mart; the jobs count and report these values.
    """
    return value.try_cast("decimal(38,6)").try_cast(f"decimal(18,{scale})")


def exact_ratio(numerator: str, denominator: str, decimal_type: str) -> Column:
    """Divide two integer columns using decimal arithmetic, with ties rounded away from zero.

    Returns null if the denominator is 0 or the result overflows ``decimal_type``.
    """
    quotient = f"try_divide(CAST({numerator} AS decimal(19,0)), {denominator})"
    return F.expr(f"try_cast({quotient} AS {decimal_type})")


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base``, or null if either input is null or ``base`` is 0."""
    return F.try_divide(value.cast("double") - base, base) * 100


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    point = F.substring_index(scientific, "e", -1).cast("int") + 1
    leading, trailing = (
        F.repeat(F.lit("0"), n) for n in (1 - point, point + 1 - F.length(digits))
    )
    padded = F.concat(leading, digits, trailing)
    return F.overlay(padded, F.lit("."), F.greatest(point, F.lit(1)) + 1, 0)
