"""Display formatting of summary numbers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with halves away from zero (``round`` is half-up)."""
    return F.round(x, digits)


def signif(x: Column, digits: int = 3) -> Column:
    """Round to ``digits`` significant digits (0.012345 -> 0.0123, 98765 -> 98800).

    Formatting in scientific notation rounds the decimal mantissa exactly, so
    the result equals decimal rounding of the printed value.
    """
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x == 0, F.lit(0.0)).otherwise(
        F.format_string(f"%.{digits - 1}e", x).cast("double"))


def percent_text(share: Column) -> Column:
    """A share as a percentage with one decimal, e.g. 0.125 -> '12.5'."""
    return F.format_string("%.1f", F.round(share * 100, 1))


def percent_label(below: Column, above: Column, comp_val: float) -> Column:
    """``'<below>% < c < <above>%'`` as on a posterior plot."""
    c = format(comp_val, "g")
    return F.concat(percent_text(below), F.lit(f"% < {c} < "), percent_text(above), F.lit("%"))
