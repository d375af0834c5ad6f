"""Transaction ids: UUID text, compared and stored lower-cased."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, any letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def normalized_id(c: Column | str) -> Column:
    """The id as it is compared: lower-cased."""
    return F.lower(F.col(c) if isinstance(c, str) else c)
