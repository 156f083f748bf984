"""The rental measures, as Column expressions over typed listing rows.

- active: ``has_availability`` is true; null is not active.
- stays: ``30 - availability_30``, not clamped.
- estimated revenue: sum of stays x price over active rows, null when no
  active row has both values.
- active listings: count of active rows.
- total stays: sum of stays over all rows, active or not.
- revenue per active listing: revenue / active listings, rounded half up to
  cents, null when either side is null or the count is 0.

The ``*_parts`` helpers give partial sums that can be weighted and summed
again; reports that pair each scrape with several matching rows use them to
aggregate before joining instead of materialising every pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def is_active(col: str = "has_availability") -> Column:
    """True only for rows whose availability flag is true."""
    return F.coalesce(F.col(col), F.lit(False))


def stays(col: str = "availability_30") -> Column:
    """Booked nights of the next 30: ``30 - availability_30``."""
    return F.lit(30) - F.col(col)


def row_revenue() -> Column:
    """Stays x price on an active row, null otherwise."""
    return F.when(is_active(), stays() * F.col("price"))


def estimated_revenue() -> Column:
    return F.sum(row_revenue()).cast(MONEY)


def active_listings() -> Column:
    return F.count(F.when(is_active(), F.lit(1)))


def total_stays() -> Column:
    return F.sum(stays()).cast("bigint")


def revenue_parts() -> list[Column]:
    """Partial sums ``_rev``, ``_act``, ``_stays`` for later weighting."""
    return [
        F.sum(row_revenue()).cast(MONEY).alias("_rev"),
        active_listings().alias("_act"),
        F.sum(stays()).cast("bigint").alias("_stays"),
    ]


def weighted_revenue_parts(weight: Column) -> list[Column]:
    """Sums of the partial sums, each row counting ``weight`` times."""
    return [
        F.sum(F.col("_rev") * weight).cast(MONEY).alias("estimated_revenue"),
        F.sum(F.col("_act") * weight).cast("bigint").alias("active_listings"),
        F.sum(F.col("_stays") * weight).cast("bigint").alias("total_stays"),
    ]


def per_active_listing(revenue: Column, count: Column) -> Column:
    """``revenue / count`` rounded half up to cents, computed exactly.

    Revenue has two decimal places, so ``revenue * 100`` is a whole number of
    cents ``c``. Half-up rounding of ``c / n`` is ``floor((2|c| + n) / 2n)``
    with the sign of ``c``; integer arithmetic on decimals keeps it exact for
    any count, where dividing first would round twice.
    """
    cents = (revenue * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(cents) * 2 + n
    denominator = n * 2
    whole = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when(n > 0, (signed / 100).cast(MONEY))


def measure_columns() -> list[Column]:
    """Revenue, active rows, stays and the per-active ratio over plain rows."""
    return [
        estimated_revenue().alias("estimated_revenue"),
        active_listings().cast("bigint").alias("active_listings"),
        total_stays().alias("total_stays"),
    ]


def with_ratio(df, revenue: str = "estimated_revenue", count: str = "active_listings"):
    """Add ``revenue_per_active_listing`` to a frame holding revenue and count."""
    return df.withColumn(
        "revenue_per_active_listing", per_active_listing(F.col(revenue), F.col(count))
    )


def scrape_month(col: str = "scraped_date") -> Column:
    """First day of the scrape's month."""
    return F.trunc(F.col(col), "month")
