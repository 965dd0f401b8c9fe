"""Column expressions used by the jobs; all are built-in Spark expressions."""

from starmart.functions.dates import (
    count_hour_time,
    epoch_seconds,
    leading_iso_date,
    seconds_between,
    valid_hour,
)
from starmart.functions.weather_text import WEATHER_LINE_PATTERN, parse_weather_line

__all__ = [
    "WEATHER_LINE_PATTERN",
    "count_hour_time",
    "epoch_seconds",
    "leading_iso_date",
    "parse_weather_line",
    "seconds_between",
    "valid_hour",
]
