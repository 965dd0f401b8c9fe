"""Date and time expressions.

All times are wall-clock ``timestamp_ntz`` values, so results never depend on the
session time zone or on clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_iso_date(text: str | Column) -> Column:
    """The date a text begins with when written ``yyyy-MM-dd``, else NULL.

    Anything after the first ten characters (such as a time of day) is ignored.
    Day-first dates, empty texts, ``N/A`` and impossible dates such as
    ``2011-02-30`` give NULL instead of an error.
    """
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
    )


def day_first_date(text: str | Column) -> Column:
    """A ``dd/MM/yyyy`` text as a date; NULL when it is not a real date."""
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy")
    )


def valid_hour(hour: str | Column) -> Column:
    """True for an hour of day 0-23 (NULL hours are not valid)."""
    h = _col(hour)
    return h.isNotNull() & h.between(0, 23)


def count_hour_time(date: str | Column, hour: str | Column) -> Column:
    """The wall-clock start of an hour: ``date`` at ``hour``:00."""
    return F.timestamp_add("HOUR", _col(hour), _col(date).cast("timestamp_ntz"))


def at_hour_minute(date: str | Column, hour: str | Column, minute: str | Column) -> Column:
    """``date`` at ``hour``:``minute``; a NULL minute counts as 0."""
    base = count_hour_time(date, hour)
    return F.timestamp_add("MINUTE", F.coalesce(_col(minute), F.lit(0)), base)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp (bigint).

    Put together from the date and the time of day, so a clock change in the
    session's time zone neither adds nor drops an hour.
    """
    t = _col(ts)
    day = F.unix_date(t.cast("date")).cast("bigint")
    second = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    minutes = (day * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + second


def _whole_seconds(micros: Column) -> Column:
    return ((micros - micros % 1_000_000) / 1_000_000).cast("bigint")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock timestamp (bigint)."""
    return _whole_seconds(epoch_micros(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, the exact difference truncated
    toward zero (negative when ``end`` is earlier)."""
    return _whole_seconds(epoch_micros(end) - epoch_micros(start))


def start_of_hour(ts: str | Column) -> Column:
    """The wall-clock hour that a timestamp falls in."""
    return count_hour_time(_col(ts).cast("date"), F.hour(_col(ts)))
