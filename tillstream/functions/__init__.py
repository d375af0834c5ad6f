"""Column expressions shared by the jobs: money in cents, calendar keys, ids and time text."""

from tillstream.functions.money import cents, cent_total
from tillstream.functions.calendar import (
    calendar_date,
    iso_local_text,
    micros_since_epoch_ntz,
    utc_date,
    utc_hour,
)
from tillstream.functions.ids import UUID_PATTERN, normalized_id

__all__ = [
    "cents",
    "cent_total",
    "calendar_date",
    "iso_local_text",
    "micros_since_epoch_ntz",
    "utc_date",
    "utc_hour",
    "UUID_PATTERN",
    "normalized_id",
]
