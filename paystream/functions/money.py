"""Money arithmetic.

Amounts arrive as doubles. Sums are taken over whole cents so that totals do
not depend on row order: each amount is cast to DECIMAL(18,2), which rounds
half away from zero on the shortest decimal text of the double (1.005 gives
1.01) and yields null for NaN, infinities and magnitudes of 10^16 or more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(18,2)"


def cents(amount: Column | str) -> Column:
    """The usable amount in whole cents, or null when it cannot be used."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.try_cast(CENTS_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum of usable amounts as a double; null when no amount is usable."""
    return F.sum(cents(amount)).cast("double")


def money_sum_or_zero(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum of usable amounts (of rows meeting ``condition``), 0 when none."""
    value = cents(amount)
    if condition is not None:
        value = F.when(condition, value)
    return F.coalesce(F.sum(value), F.lit(0).cast(CENTS_TYPE)).cast("double")
