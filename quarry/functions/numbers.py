"""Rounding the project's ways, on exact decimals rather than binary floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision for a double's decimal text.
TEXT_DECIMAL = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c) -> Column:
    """A double as the decimal of its shortest text (2.675 stays 2.675)."""
    return _col(c).cast("string").try_cast(TEXT_DECIMAL)


def round_half_up(c, places: int = 0, result_type: str | None = None) -> Column:
    """Round the decimal text of a number, halves away from zero."""
    out = F.round(decimal_text(c), places)
    return out.cast(result_type) if result_type else out


def decimal_product(a, b, result_type: str = "decimal(30,0)") -> Column:
    """Multiply as decimals and round half up to an integer.

    Whole part and fraction are multiplied apart, so neither product loses digits.
    """
    value, times = decimal_text(a), _col(b).cast("decimal(18,0)")
    whole = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).cast("decimal(20,0)")
    part = (value - whole).cast("decimal(18,18)")
    return (whole * times + F.round(part * times, 0)).cast(result_type)


def compact_number(c, places: int = 1) -> Column:
    """Round half to even; whole results print without a fraction ('3', '2.4')."""
    r = F.bround(decimal_text(c), places)
    whole = r == F.floor(r)
    return F.when(whole, F.floor(r).cast("decimal(38,0)").cast("string")) \
        .otherwise(r.cast(f"decimal(38,{places})").cast("string"))
