"""Time expressions on ``timestamp_ntz`` values.

They are built from calendar parts and interval arithmetic, which do not
depend on the session time zone, so a slot is the same wherever a job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_hour_slot(ts) -> Column:
    """Floor a time to its half hour: minutes 0-29 give :00, 30-59 give :30.

    Seconds and below are dropped; a null time stays null.
    """
    ts = _col(ts)
    minute = F.minute(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute - minute % 30, F.lit(0)
    )


def on_half_hour(ts) -> Column:
    """True when a time lies exactly on a half hour (minute 0 or 30, no seconds)."""
    ts = _col(ts)
    return F.minute(ts).isin(0, 30) & (F.extract(F.lit("SECOND"), ts) == 0)


def hour_start(ts) -> Column:
    """The start of a time's hour."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_start(ts) -> Column:
    """Midnight at the start of a time's day, as ``timestamp_ntz``."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0), F.lit(0), F.lit(0))


def epoch_to_timestamp(seconds) -> Column:
    """Whole or fractional epoch seconds as a UTC ``timestamp_ntz`` (microseconds kept).

    NULL outside the years 1 to 9999, for example for milliseconds taken as seconds.
    """
    seconds = _col(seconds)
    seconds = F.when(seconds.between(-62135596800, 253402300799), seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.try_cast("decimal(18,6)"))


def day_of_week(ts) -> Column:
    """Day of week counting Sunday as 0 up to Saturday as 6."""
    return F.dayofweek(_col(ts)) - 1


def is_weekend(ts) -> Column:
    """1 on Saturday or Sunday, else 0 (also 0 for a null time)."""
    return F.when(day_of_week(ts).isin(0, 6), 1).otherwise(0)


def ntz_literal(value) -> Column:
    """A fixed wall-clock time as a ``timestamp_ntz`` literal.

    Built from its text, so it means the same wall-clock time whatever the
    time zone of the Python process or the session (a plain ``lit`` of a
    naive ``datetime`` would be read in the Python process's local zone).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
