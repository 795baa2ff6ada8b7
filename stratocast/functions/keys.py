"""Text keys built from ids and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(first, second) -> Column:
    """``"<first>_<second>"`` from two ids as decimal text; null if either is null."""
    return F.concat(_col(first).cast("string"), F.lit("_"), _col(second).cast("string"))


def date_key(location_id, date) -> Column:
    """``"<location_id>_<yyyy-MM-dd HH:mm:ss>"`` for a location and a day."""
    return F.concat(
        _col(location_id).cast("string"), F.lit("_"), F.date_format(_col(date), "yyyy-MM-dd HH:mm:ss")
    )
