"""Parsing of weather log lines with built-in regular expressions.

A well-formed line reads::

    <prefix> of <code> on <dd/MM/yyyy> at <HH>:<mm> the following weather conditions were reported: <conditions>

The prefix is free text and may itself contain `` of ``; the code is the text after
the last `` of `` that is followed by `` on `` and `` at ``. Every part must be
non-empty and the time must hold a colon with text after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import day_first_date

# The sentence every report line follows. Greedy groups put the split points at the
# last " of ", " on " and " at " that still let the rest of the line match.
WEATHER_LINE_PATTERN = (
    r"^(.+) of (.+) on (.+) at (.+) the following weather conditions were reported: (.+)$"
)

# Hour: the one or two digits before the first colon of the time.
HOUR_PATTERN = r"^([0-9]{1,2}):"
# Minute: the two digits right after the first colon of the time.
MINUTE_PATTERN = r"^[^:]*:([0-9]{2})"


# Marker and separator of the one-pass split: the line is rewritten into
# "<marker>code<sep>date<sep>time<sep>conditions" by a single regex replacement.
_MARK = "\u0000"
_SEP = "\u0001"


def rewrite_line(value: str | Column = "value") -> Column:
    """The line rewritten as ``<marker>code<sep>date<sep>time<sep>conditions`` by
    one evaluation of the sentence pattern; unchanged when it does not match."""
    v = F.col(value) if isinstance(value, str) else value
    template = _MARK + "$2" + _SEP + "$3" + _SEP + "$4" + _SEP + "$5"
    return F.regexp_replace(v, WEATHER_LINE_PATTERN, template)


def _groups(v: Column, rewritten: Column) -> tuple[Column, list[Column]]:
    """Whether the line matches the sentence, and its groups 2-5.

    The groups are cut from ``rewritten`` (see :func:`rewrite_line`) instead of
    one ``regexp_extract`` per group. Lines for which that split could be
    ambiguous (the line starts with the marker, or a group contains the
    separator) take the exact per-group extraction, so the result always
    equals ``regexp_extract``.
    """
    plain = ~v.startswith(_MARK)
    pieces = F.split(F.substring(rewritten, 2, 1 << 30), _SEP, -1)
    fast = plain & rewritten.startswith(_MARK) & (F.size(pieces) == 4)
    slow = ~plain | (rewritten.startswith(_MARK) & (F.size(pieces) != 4))
    matched = fast | (slow & v.rlike(WEATHER_LINE_PATTERN))
    groups = [
        F.when(fast, pieces[i - 2])
        .when(slow, F.regexp_extract(v, WEATHER_LINE_PATTERN, i))
        .otherwise(F.lit(""))
        for i in (2, 3, 4, 5)
    ]
    return matched, groups


PART_NAMES = (
    "well_formed",
    "local_authority_ons_code",
    "date_text",
    "time_text",
    "conditions",
    "report_date",
    "hour",
    "minute",
)


def parse_weather_line(
    value: str | Column = "value", rewritten: Column | None = None
) -> dict[str, Column]:
    """Expressions that split a log line into its parts.

    ``rewritten`` is the line's :func:`rewrite_line`, when a job has computed it
    already (see :func:`with_line_parts`). Returns a dict of named columns:

    * ``well_formed`` - the line follows the sentence and its time has a colon
      followed by text;
    * ``local_authority_ons_code``, ``date_text``, ``time_text``, ``conditions`` -
      the raw parts (empty when the line does not match; conditions are untrimmed);
    * ``report_date`` - the day-first date, NULL when it is not a real date;
    * ``hour`` - NULL unless the time starts with one or two digits and a colon;
    * ``minute`` - the two digits after the first colon, else NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    r = rewritten if rewritten is not None else rewrite_line(v)
    matched, (code, date_text, time_text, conditions) = _groups(v, r)
    well_formed = matched & time_text.rlike(":.")
    return {
        "well_formed": F.coalesce(well_formed, F.lit(False)),
        "local_authority_ons_code": code,
        "date_text": date_text,
        "time_text": time_text,
        "conditions": conditions,
        **_derived_parts(date_text, time_text),
    }


def _derived_parts(date_text: Column, time_text: Column) -> dict[str, Column]:
    hour_text = F.regexp_extract(time_text, HOUR_PATTERN, 1)
    minute_text = F.regexp_extract(time_text, MINUTE_PATTERN, 1)
    return {
        "report_date": day_first_date(date_text),
        "hour": F.when(hour_text != "", hour_text.cast("int")),
        "minute": F.when(minute_text != "", minute_text.cast("int")),
    }


def with_line_parts(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` with the parts of :func:`parse_weather_line` added as columns.

    The sentence pattern runs once per line: its rewrite is computed in a
    generator step over a one-element array, which the optimizer does not
    inline into later filters. The text parts are then cut in one projection
    and the date, hour and minute derived from them in a second generator step,
    so a filter on any part reads computed values instead of re-running the
    expressions behind it.
    """
    rewritten = df.select(
        "*", F.inline(F.array(F.struct(rewrite_line(F.col(value)).alias("__rewritten"))))
    )
    parts = parse_weather_line(value, F.col("__rewritten"))
    texts = ("well_formed", "local_authority_ons_code", "date_text", "time_text", "conditions")
    cut = rewritten.select(*[F.col(c) for c in df.columns], *[parts[k].alias(k) for k in texts])
    derived = _derived_parts(F.col("date_text"), F.col("time_text"))
    return cut.select(
        *[F.col(c) for c in df.columns],
        *texts,
        F.inline(F.array(F.struct(*[derived[k].alias(k) for k in ("report_date", "hour", "minute")]))),
    )
