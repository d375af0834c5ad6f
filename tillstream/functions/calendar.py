"""Calendar keys and time text.

Transaction times are shop wall-clock times without a zone (``timestamp_ntz``), so
days, months and hours are read straight from them with no zone conversion and no
daylight-saving shift.  Broker and loader times are instants; their UTC hour and
day are computed from epoch microseconds so they do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp: 2023-12-31T23:59:59.999999 stays 2023-12-31."""
    return _col(ts).cast("date")


def utc_hour(instant: Column | str) -> Column:
    """An instant truncated to its full UTC hour, as a timestamp."""
    micros = F.unix_micros(_col(instant))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(instant))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def micros_since_epoch_ntz(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01T00:00:00 to a wall-clock timestamp, reading it as UTC."""
    ts = _col(ts)
    days = F.unix_date(ts.cast("date")).cast("long")
    minutes = F.hour(ts) * 60 + F.minute(ts)
    seconds = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * F.lit(_MICROS_PER_DAY) + minutes.cast("long") * 60_000_000 + seconds


def iso_local_text(ts: Column | str) -> Column:
    """ISO-8601 text of a wall-clock timestamp: ``yyyy-MM-ddTHH:mm:ss``, then a dot and the
    microsecond fraction without trailing zeros when it is not zero.

    Casting ``timestamp_ntz`` to string already drops trailing zeros of the fraction and
    uses no zone, so only the separator changes.  ``date_format`` is avoided: it goes
    through the session zone and moves times that fall into a daylight-saving gap.
    """
    return F.regexp_replace(_col(ts).cast("string"), " ", "T")
