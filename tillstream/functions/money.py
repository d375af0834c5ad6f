"""Money arithmetic of the sales totals.

Amounts are doubles.  A running total is rounded to cents after every addition,
``floor(100 * (total + amount) + 0.5) / 100``, and a key's first amount is kept as
sent.  For amounts in whole cents that equals summing integer cents, which is
associative, so grouped totals use a plain ``sum`` of ``cents`` and let Spark
aggregate partially before the shuffle.  Currencies are never converted: USD,
GBP and EUR amounts of one key are added as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """``floor(100 * x + 0.5)`` as a bigint: an amount rounded to cents, ties upward."""
    x = F.col(amount) if isinstance(amount, str) else amount
    return F.floor(x * F.lit(100.0) + F.lit(0.5))


def cent_total(amount: Column | str) -> Column:
    """Aggregate: a group's total of ``amount`` summed in whole cents.

    A group with a single row keeps that row's amount unrounded, as the first record
    of a key is never passed through the rounding step.
    """
    x = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.count(F.lit(1)) == 1, F.max(x)).otherwise(F.sum(cents(x)) / F.lit(100.0))
