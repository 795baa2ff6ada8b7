"""High-water marks: pick up only what arrived after the newest stored row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ntz_literal


def after_mark(rows: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Rows whose ``column`` is strictly greater than the target's largest value.

    There is one mark for the whole target.  It is fetched first, so the scan
    of ``rows`` gets it as a plain value and skips files and row groups that
    are older.  Rows stamped exactly at the mark are not picked up.  A missing
    or empty target has no mark, and then every row is picked up.
    """
    if target is None:
        return rows
    mark = target.agg(F.max(column)).first()[0]
    if mark is None:
        return rows
    return rows.where(F.col(column) > (ntz_literal(mark) if isinstance(mark, dt.datetime) else F.lit(mark)))
