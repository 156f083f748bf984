"""Report text formats for money and percentages.

Money text follows the reports' ``FM$999,999.00`` mask: round half up to
cents, then ``$``, a minus sign when negative, the integer part with comma
thousands separators (a lone ``0`` is left out), a point and two decimals.
Magnitudes of a million or more do not fit the mask and print as
``$###,###.##``. Examples: 0 -> ``$.00``, -0.5 -> ``$-.50``, 1234.5 ->
``$1,234.50``, 999999.995 -> ``$###,###.##``. Null stays null.

Percent text prints a share with at least one integer digit and exactly two
decimals, then ``%``: 1/11 -> ``9.09%``, 1/1 -> ``100.00%``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printed in place of a value too wide for the money mask.
MONEY_OVERFLOW = "$###,###.##"


def money_text(value: Column) -> Column:
    """Format a numeric Column as money text (see the module docstring)."""
    cents = F.round(value.cast("decimal(38,6)"), 2)
    magnitude = F.abs(cents)
    whole = F.floor(magnitude).cast("bigint")
    fraction = ((magnitude - F.floor(magnitude)) * 100).cast("int")
    whole_text = F.when(whole == 0, F.lit("")).otherwise(F.format_number(whole, 0))
    text = F.concat(
        F.lit("$"),
        F.when(cents < 0, F.lit("-")).otherwise(F.lit("")),
        whole_text,
        F.lit("."),
        F.lpad(fraction.cast("string"), 2, "0"),
    )
    return F.when(magnitude >= 1000000, F.lit(MONEY_OVERFLOW)).otherwise(text)


def percent_text(part: Column, whole: Column) -> Column:
    """``part / whole x 100`` rounded half up to two decimals, then ``%``.

    Computed exactly on integers: hundredths of a percent are
    ``floor((20000 * part + whole) / (2 * whole))`` for non-negative counts.
    Null when ``whole`` is null or 0.
    """
    p = part.cast("decimal(38,0)")
    n = whole.cast("decimal(38,0)")
    numerator = p * 20000 + n
    denominator = n * 2
    hundredths = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    text = F.concat(
        (F.floor(hundredths / 100)).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return F.when(n > 0, text)
