"""Writers of small input folders for tests (tables the tests build row by row)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starmart.schema import (
    COUNT_COLUMNS,
    LOCAL_AUTHORITIES_SCHEMA,
    ONS_REGIONS_SCHEMA,
    TRAFFIC_COUNTS_SCHEMA,
    WEATHER_LOG_SCHEMA,
)


def count_row(**kw) -> tuple:
    """A count row with sensible defaults; keyword arguments override columns."""
    row = {
        "count_point_id": 1,
        "direction_of_travel": "N",
        "year": 2011,
        "count_date": "2011-03-04 00:00:00",
        "hour": 8,
        "local_authority_ons_code": "E1",
        "road_name": "A1",
        "road_category": "PA",
        "road_type": "Major",
        "start_junction_road_name": None,
        "end_junction_road_name": None,
        "easting": 1,
        "northing": 1,
        "latitude": 51.0,
        "longitude": -1.0,
        "link_length_km": 1.5,
        "link_length_miles": 0.93,
        "source": "NorthEngland",
    }
    for c in COUNT_COLUMNS:
        row[c] = 0
    row.update(kw)
    return tuple(row[f.name] for f in TRAFFIC_COUNTS_SCHEMA.fields)


def weather_line(code: str, day: str, time: str, conditions: str, prefix: str = "Report") -> str:
    return (
        f"{prefix} of {code} on {day} at {time} the following weather conditions were "
        f"reported: {conditions}"
    )


def write_inputs(
    spark: SparkSession,
    folder: str,
    counts: list[tuple],
    lines: list[tuple[int, dt.datetime, str]] | None = None,
    authorities: list[tuple] | None = None,
    regions: list[tuple] | None = None,
) -> str:
    """Write the four input tables of a warehouse build into ``folder``."""
    tables = {
        "traffic_counts": (counts, TRAFFIC_COUNTS_SCHEMA),
        "weather_log": (lines or [], WEATHER_LOG_SCHEMA),
        "local_authorities": (
            authorities or [("E1", "Somewhere", "R1", "NorthEngland")],
            LOCAL_AUTHORITIES_SCHEMA,
        ),
        "ons_regions": (regions or [("R1", "North", "NorthEngland")], ONS_REGIONS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
