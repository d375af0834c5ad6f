"""Which log rows count.

The typed log holds exact copies from a double load; those count once.  A revision
of a transaction (same id, other values) is a separate row and counts again, as the
totals count every record they receive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def counted_rows(records: DataFrame) -> DataFrame:
    """Rows equal in all columns kept once (a hash aggregate over every column)."""
    return records.distinct()
