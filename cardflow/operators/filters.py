"""Amount rules.

The high-value rule keeps amounts strictly above its threshold; the
low-value exclusion drops amounts strictly below its own. They overlap and
are not complements: 25000 passes the exclusion but is not high value. NaN
is never high value (a JVM comparison with NaN is false) and is not below
any threshold, so the exclusion keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.schema import HIGH_VALUE_THRESHOLD, LOW_VALUE_THRESHOLD


def is_high_value(amount: Column, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Strictly above ``threshold``; NaN is never high value."""
    return (amount > F.lit(threshold)) & ~F.isnan(amount)


def is_low_value(amount: Column, threshold: float = LOW_VALUE_THRESHOLD) -> Column:
    """Strictly below ``threshold``; NaN is not below it."""
    return F.coalesce((amount < F.lit(threshold)) & ~F.isnan(amount), F.lit(False))


def high_value_filter(df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Transactions whose amount is strictly above ``threshold``."""
    return df.filter(is_high_value(F.col("amount"), threshold))


def exclude_low_value(df: DataFrame, threshold: float = LOW_VALUE_THRESHOLD) -> DataFrame:
    """Drop transactions whose amount is strictly below ``threshold``."""
    return df.filter(~is_low_value(F.col("amount"), threshold))
