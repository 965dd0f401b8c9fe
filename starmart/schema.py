"""Names, constants and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The regional files every input comes in, in the order they are loaded.
SOURCES = ("NorthEngland", "SouthEngland", "Scotland")

# The vehicle dimension: (vehicle_id, type, category). The type is the name of the
# count column; the ids follow the column order 1-11 of the count files.
VEHICLES = (
    (1, "pedal_cycles", "pedal_cycles"),
    (2, "two_wheeled_motor_vehicles", "two_wheeled_motor_vehicles"),
    (3, "cars_and_taxis", "smaller_cars"),
    (4, "buses_and_coaches", "smaller_cars"),
    (5, "lgvs", "lgvs"),
    (6, "hgvs_2_rigid_axle", "hgvs"),
    (7, "hgvs_3_rigid_axle", "hgvs"),
    (8, "hgvs_4_or_more_rigid_axle", "hgvs"),
    (9, "hgvs_3_or_4_articulated_axle", "hgvs"),
    (10, "hgvs_5_articulated_axle", "hgvs"),
    (11, "hgvs_6_articulated_axle", "hgvs"),
)

# The eleven count columns, in file order (positions 17-27 of a count file).
COUNT_COLUMNS = tuple(v[1] for v in VEHICLES)

# Counts that make up a row's motor-vehicle total: every count but pedal cycles.
MOTOR_COLUMNS = COUNT_COLUMNS[1:]

# Vehicle categories in name order, used as cross-tab columns.
CATEGORIES = tuple(sorted({v[2] for v in VEHICLES}))

# English three-letter weekday names in name order, the cross-tab columns of the
# weekday report.
WEEKDAYS_BY_NAME = ("Fri", "Mon", "Sat", "Sun", "Thu", "Tue", "Wed")

# Condition texts the log uses when no weather was observed; they are not weather.
WEATHER_PLACEHOLDERS = ("Unknown", "null")

# Weather descriptions grouped for the rain and fine comparisons.
RAIN_DESCRIPTIONS = ("Raining without high winds", "Raining with high winds")
FINE_DESCRIPTIONS = ("Fine without high winds", "Fine with high winds")
FINE_CALM = "Fine without high winds"

# A weather report is attached to a count only when it is less than five hours away.
WEATHER_TOLERANCE_SECONDS = 5 * 3600

# Standard counting hours of a count day.
STANDARD_HOURS = tuple(range(7, 19))

# Columns of the raw count rows, in file order, with their declared types.
TRAFFIC_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("count_point_id", T.LongType()),
        T.StructField("direction_of_travel", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("count_date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("local_authority_ons_code", T.StringType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("road_category", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("start_junction_road_name", T.StringType()),
        T.StructField("end_junction_road_name", T.StringType()),
        T.StructField("easting", T.IntegerType()),
        T.StructField("northing", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("link_length_km", T.DoubleType()),
        T.StructField("link_length_miles", T.DoubleType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS]
    + [T.StructField("source", T.StringType())]
)

WEATHER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

LOCAL_AUTHORITIES_SCHEMA = T.StructType(
    [
        T.StructField("local_authority_ons_code", T.StringType()),
        T.StructField("local_authority_name", T.StringType()),
        T.StructField("region_ons_code", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

ONS_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("region_ons_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# Warehouse tables, with their columns in order.
TIME_SCHEMA = T.StructType(
    [
        T.StructField("time_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("week_day", T.StringType()),
    ]
)

VEHICLES_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

AUTHORITIES_SCHEMA = T.StructType(
    [
        T.StructField("ons_code", T.StringType()),
        T.StructField("authority_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
    ]
)

ROADS_SCHEMA = T.StructType(
    [
        T.StructField("road_id", T.LongType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("road_category", T.StringType()),
        T.StructField("road_type", T.StringType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("weather_id", T.LongType()),
        T.StructField("description", T.StringType()),
    ]
)

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.IntegerType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("weather_id", T.LongType()),
        T.StructField("road_id", T.LongType()),
        T.StructField("authority_ons_code", T.StringType()),
        T.StructField("vehicle_count", T.IntegerType()),
    ]
)

MEASUREMENTS_SCHEMA = T.StructType(
    [
        T.StructField("weather_id", T.LongType()),
        T.StructField("local_authority_ons_code", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
)

WAREHOUSE_SCHEMAS = {
    "time": TIME_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "authorities": AUTHORITIES_SCHEMA,
    "roads": ROADS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "facts": FACTS_SCHEMA,
}

# Order in which a full build fills the warehouse tables.
WAREHOUSE_TABLES = ("time", "vehicles", "authorities", "roads", "weather", "facts")
