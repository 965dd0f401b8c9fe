"""Parsing of weather log lines and the choice of one report per hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import distinct
from starmart.plans import neighbours, weather
from starmart.schema import WEATHER_LOG_SCHEMA
from tests.inputs import weather_line

T0 = dt.datetime(2011, 3, 5, 9, 0)


def _log(spark, values):
    rows = [(i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, WEATHER_LOG_SCHEMA)


def test_parse_fields(spark):
    log = _log(
        spark,
        [
            weather_line("E06000001", "05/03/2011", "07:15", "Fine without high winds"),
            # a prefix that itself contains " of "
            weather_line("E2", "05/03/2011", "7:05", "Other", prefix="Station of the north"),
            weather_line("E3", "05/03/2011", "07:15:30", "Fog or mist"),
            weather_line("E4", "31/02/2018", "10:00", "Other"),
            weather_line("E5", "05/03/2011", "10:00", "Raining with high winds "),
            "sensor offline",
            "",
            "Report of E6 on 05/03/2011 at  the following weather conditions were reported: Other",
            weather_line("E7", "05/03/2011", "xx:10", "Other"),
        ],
    )
    got = {r["log_offset"]: r for r in weather.parse_weather_log(log).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 8}
    assert (got[0]["local_authority_ons_code"], got[0]["hour"], got[0]["minute"]) == (
        "E06000001",
        7,
        15,
    )
    assert got[0]["report_date"] == dt.date(2011, 3, 5)
    assert (got[1]["local_authority_ons_code"], got[1]["hour"], got[1]["minute"]) == ("E2", 7, 5)
    assert (got[2]["hour"], got[2]["minute"]) == (7, 15)
    assert got[3]["report_date"] is None
    assert got[4]["conditions"] == "Raining with high winds "
    assert got[8]["hour"] is None


def test_quarantine_reasons(spark):
    log = _log(
        spark,
        [
            "sensor offline",
            weather_line("E1", "05/03/2011", "07:15", "Unknown"),
            weather_line("E1", "05/03/2011", "07:15", "unknown"),
            weather_line("E1", "31/02/2011", "07:15", "Other"),
            weather_line("E1", "05/03/2011", "25:15", "Other"),
            weather_line("E1", "05/03/2011", "07:15", "Other"),
        ],
    )
    got = {r["log_offset"]: r["reason"] for r in weather.quarantined_weather_lines(log).collect()}
    assert got == {0: "malformed", 1: "placeholder", 3: "bad_time", 4: "bad_time"}


def test_one_report_per_hour(spark):
    log = _log(
        spark,
        [
            weather_line("E1", "05/03/2011", "07:30", "Fine without high winds"),
            weather_line("E1", "05/03/2011", "07:10", "Raining with high winds"),
            weather_line("E1", "05/03/2011", "08:20", "Other"),
            weather_line("E1", "05/03/2011", "08:20", "Fog or mist"),
            weather_line("E1", "05/03/2011", "09:00", "null"),
        ],
    )
    chosen = {
        r["time"].hour: r["description"] for r in weather.chosen_descriptions(log).collect()
    }
    assert chosen == {7: "Raining with high winds", 8: "Fog or mist"}
    dim = [r["description"] for r in weather.weather_dimension(log).orderBy("weather_id").collect()]
    assert dim == sorted(
        ["Fine without high winds", "Raining with high winds", "Other", "Fog or mist"]
    )


def test_rain_spells(spark):
    log = _log(
        spark,
        [weather_line("E1", "05/03/2011", f"{h:02d}:00", "Raining without high winds") for h in (1, 2, 3, 5)]
        + [weather_line("E1", "05/03/2011", "04:00", "Other")],
    )
    spells = weather.rain_spells(weather.chosen_descriptions(log)).orderBy("start_time").collect()
    assert [(r["start_time"].hour, r["end_time"].hour, r["hours"]) for r in spells] == [
        (1, 3, 3),
        (5, 5, 1),
    ]
    assert weather.parse_weather_log(log).where(F.col("hour").isNull()).count() == 0


def test_tasks_for_reports_of_neighbours_follow_the_measurements(spark, monkeypatch):
    """Measurements read from one file are spread before they are copied and sorted."""
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 10)
    measurements = spark.range(0, 400, 1, 1).selectExpr(
        "concat('E', id % 4) as local_authority_ons_code",
        "timestamp_ntz'2011-03-05 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int)) as time",
        "'Other' as description",
    )
    positions = spark.range(4).selectExpr(
        "concat('E', id) as local_authority_ons_code", "double(id) as x", "double(id) as y"
    )
    around = neighbours.reports_around_hours(measurements, positions)
    assert "hashpartitioning(local_authority_ons_code" in around._jdf.queryExecution().toString()
    assert ", 40), REPARTITION_BY_NUM" in around._jdf.queryExecution().toString()
    assert around.where("size(reports) = 4").count() > 390
