"""Numeric expressions: decimal rounding, forecast error scores and units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(value, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero, as ``decimal(18,2)``.

    The value is first cast to a wide decimal, so a double such as the mean
    of 0.01 and 0.06 (0.034999... in binary) rounds as its decimal reading,
    0.035, to 0.04.
    """
    return F.round(_col(value).cast("decimal(38,10)"), places).cast(f"decimal(18,{places})")


def absolute_error(actual, forecast) -> Column:
    """``|actual - forecast|`` as a double; null when either side is null."""
    return F.abs(_col(actual) - _col(forecast))


def relative_accuracy(actual, forecast) -> Column:
    """``1 - |actual - forecast| / actual``: a signed fraction, null when actual is 0."""
    actual = _col(actual)
    return F.lit(1.0) - F.try_divide(absolute_error(actual, forecast), F.when(actual != 0, actual))


def fahrenheit_to_celsius(value) -> Column:
    """``(f - 32) * 5 / 9`` in double arithmetic; null stays null."""
    return (_col(value).cast("double") - 32.0) * 5.0 / 9.0


def register_sql_functions(spark) -> None:
    """Make ``fahrenheit_to_celsius(temp)`` callable from Spark SQL in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fahrenheit_to_celsius(temp DOUBLE) "
        "RETURNS DOUBLE RETURN (temp - 32) * 5 / 9"
    )
