"""Column expressions: time slots, calendar parts, rounding, keys and units.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from .keys import composite_key, date_key
from .numeric import absolute_error, fahrenheit_to_celsius, relative_accuracy, round_money
from .time import (
    day_of_week,
    day_start,
    epoch_to_timestamp,
    half_hour_slot,
    hour_start,
    is_weekend,
    ntz_literal,
    on_half_hour,
)

__all__ = [
    "absolute_error",
    "composite_key",
    "date_key",
    "day_of_week",
    "day_start",
    "epoch_to_timestamp",
    "fahrenheit_to_celsius",
    "half_hour_slot",
    "hour_start",
    "is_weekend",
    "ntz_literal",
    "on_half_hour",
    "relative_accuracy",
    "round_money",
]
