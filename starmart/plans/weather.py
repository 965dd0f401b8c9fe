"""Weather log jobs: parsing, the weather dimension and the hourly measurements.

The log is parsed with built-in regular expressions in one projection (no Python
per line). Every job here is a pure ``DataFrame -> DataFrame`` function, so the
parse is planned once per query and its columns are pruned to what a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import at_hour_minute, count_hour_time, seconds_between, valid_hour
from starmart.functions.weather_text import with_line_parts
from starmart.operators.keys import with_dense_ids
from starmart.operators.reshape import consecutive_runs
from starmart.schema import RAIN_DESCRIPTIONS, WEATHER_PLACEHOLDERS

PARSED_COLUMNS = (
    "log_offset",
    "received_at",
    "local_authority_ons_code",
    "report_date",
    "hour",
    "minute",
    "conditions",
)


def _with_parts(log: DataFrame) -> DataFrame:
    parts = with_line_parts(log.select("log_offset", "received_at", "value"))
    return parts.drop("date_text", "time_text")


def parse_weather_log(log: DataFrame) -> DataFrame:
    """One row per well-formed line: authority code, date, hour, minute, conditions.

    Placeholders and repeated lines are kept; malformed lines give nothing. The
    date is NULL when it is not a real ``dd/MM/yyyy`` date and the hour is NULL
    when the time does not start with one or two digits.
    """
    return _with_parts(log).where(F.col("well_formed")).select(*PARSED_COLUMNS)


def is_placeholder(conditions: str | Column = "conditions") -> Column:
    c = F.col(conditions) if isinstance(conditions, str) else conditions
    return c.isin(*WEATHER_PLACEHOLDERS)


def timed_reports(parsed: DataFrame) -> DataFrame:
    """Parsed lines with a real date and an hour 0-23, with their report time.

    ``report_time`` is the date at hour:minute (a missing minute counts as 0) and
    ``delay_seconds`` is how long after it the line arrived (negative if before).
    """
    ok = parsed.where(F.col("report_date").isNotNull() & valid_hour("hour"))
    report_time = at_hour_minute("report_date", "hour", "minute")
    return ok.withColumn("report_time", report_time).withColumn(
        "delay_seconds", seconds_between(F.col("report_time"), F.col("received_at"))
    )


def measurement_candidates(log: DataFrame) -> DataFrame:
    """Lines that compete for their authority hour: well formed, not a
    placeholder, a real date and an hour 0-23. ``time`` is the date at hour:00."""
    parsed = parse_weather_log(log)
    return parsed.where(
        ~is_placeholder()
        & F.col("report_date").isNotNull()
        & valid_hour("hour")
    ).withColumn("time", count_hour_time("report_date", "hour"))


def chosen_report() -> Column:
    """Aggregate: the report an authority hour keeps - the earliest minute (a
    missing minute last), then the smallest description by code point."""
    minute_key = F.coalesce(F.col("minute"), F.lit(99))
    return F.min(F.struct(minute_key.alias("m"), F.col("conditions").alias("d")))["d"]


def weather_dimension(log: DataFrame) -> DataFrame:
    """Every distinct reported condition text, placeholders removed, with dense ids
    in code-point order. Lines with an impossible date or hour still count."""
    descriptions = (
        parse_weather_log(log)
        .where(~is_placeholder())
        .select(F.col("conditions").alias("description"))
        .distinct()
    )
    return with_dense_ids(descriptions, ["description"], "weather_id")


def chosen_descriptions(log: DataFrame) -> DataFrame:
    """One row per (authority code, hour): the kept report's description."""
    return (
        measurement_candidates(log)
        .groupBy("local_authority_ons_code", "time")
        .agg(chosen_report().alias("description"))
    )


def weather_measurements(log: DataFrame, weather: DataFrame | None = None) -> DataFrame:
    """The staged measurements: one keyed report per authority and hour.

    ``weather`` is the weather dimension whose ids the rows carry (built from
    the same log when not given). Columns: weather_id, local_authority_ons_code,
    time, description.
    """
    weather = weather if weather is not None else weather_dimension(log)
    chosen = chosen_descriptions(log)
    return chosen.join(weather, "description", "inner").select(
        "weather_id", "local_authority_ons_code", "time", "description"
    )


def quarantined_weather_lines(log: DataFrame) -> DataFrame:
    """Every line that gives no measurement candidate, with the first reason:
    ``malformed``, ``placeholder`` or ``bad_time``."""
    parts = _with_parts(log)
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(is_placeholder(), F.lit("placeholder"))
        .when(F.col("report_date").isNull() | ~valid_hour("hour"), F.lit("bad_time"))
    )
    return parts.select("log_offset", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def conflicting_reports(log: DataFrame) -> DataFrame:
    """Authority hours whose candidate reports disagree on the conditions."""
    return (
        measurement_candidates(log)
        .groupBy("local_authority_ons_code", "time")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("conditions").alias("descriptions"),
            chosen_report().alias("chosen"),
        )
        .where(F.col("descriptions") >= 2)
    )


def late_reports_per_day(log: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per report day: parsed lines, lines later than the limit, largest delay."""
    t = timed_reports(parse_weather_log(log))
    return t.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay_seconds") > late_after_seconds, 1)).alias("late_lines"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )


def rain_spells(measurements: DataFrame) -> DataFrame:
    """Runs of consecutive rainy hours per authority from the staged measurements."""
    rainy = measurements.where(F.col("description").isin(*RAIN_DESCRIPTIONS)).select(
        "local_authority_ons_code", "time"
    )
    return consecutive_runs(rainy, ["local_authority_ons_code"], "time", 3600).select(
        "local_authority_ons_code",
        "start_time",
        "end_time",
        F.col("rows").alias("hours"),
    )


def weather_condition_frequency(measurements: DataFrame) -> DataFrame:
    """Per description and year of the measurement: number of staged
    measurements and their share of that year's measurements."""
    per = measurements.groupBy("description", F.year("time").alias("year")).agg(
        F.count(F.lit(1)).alias("measurements")
    )
    w = Window.partitionBy("year")
    return per.withColumn(
        "share", F.col("measurements") / F.sum("measurements").over(w)
    )


def weather_condition_by_region(measurements: DataFrame, authorities_dim: DataFrame) -> DataFrame:
    """Share of each description among the staged measurements of each region.

    A measurement counts once in every distinct region of its authority code,
    or once in region NULL when the code has none."""
    regions = authorities_dim.select(F.col("ons_code").alias("__code"), "region_name").distinct()
    placed = measurements.join(
        regions, measurements["local_authority_ons_code"] == regions["__code"], "left"
    )
    per = placed.groupBy("region_name", "description").agg(
        F.count(F.lit(1)).alias("measurements")
    )
    w = Window.partitionBy("region_name")
    return per.withColumn("share", F.col("measurements") / F.sum("measurements").over(w))
