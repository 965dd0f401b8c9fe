"""The four inputs of a warehouse build.

An input folder holds ``traffic_counts``, ``weather_log``, ``local_authorities`` and
``ons_regions`` as Parquet tables (one folder or file each, ``<name>.parquet``).
Every read declares its schema, so no inference pass runs over the data, and
Catalyst pushes column pruning and filters down into the Parquet scans.

The original regional delivery format is also readable: three CSV count files
and a plain-text weather log (:func:`read_count_csv`, :func:`read_weather_text`).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import (
    COUNT_COLUMNS,
    LOCAL_AUTHORITIES_SCHEMA,
    ONS_REGIONS_SCHEMA,
    SOURCES,
    TRAFFIC_COUNTS_SCHEMA,
    WEATHER_LOG_SCHEMA,
)

_SCHEMAS = {
    "traffic_counts": TRAFFIC_COUNTS_SCHEMA,
    "weather_log": WEATHER_LOG_SCHEMA,
    "local_authorities": LOCAL_AUTHORITIES_SCHEMA,
    "ons_regions": ONS_REGIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """Lazy readers of the input tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        schema = _SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(table_path(self.folder, name))

    @property
    def traffic_counts(self) -> DataFrame:
        return self.table("traffic_counts")

    @property
    def weather_log(self) -> DataFrame:
        return self.table("weather_log")

    @property
    def local_authorities(self) -> DataFrame:
        return self.table("local_authorities")

    @property
    def ons_regions(self) -> DataFrame:
        return self.table("ons_regions")

    @property
    def events(self) -> DataFrame:
        return self.table("events")


@dataclass(frozen=True)
class TableInputs:
    """The four input tables, from wherever they were read."""

    traffic_counts: DataFrame
    weather_log: DataFrame
    local_authorities: DataFrame
    ons_regions: DataFrame


# How delivered CSV files are read: quotes are doubled inside quoted fields, which may hold
# line breaks; white space counts; an empty field is NULL and a quoted empty one a text.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The column with the text of a record that can't be read as declared.
UNREADABLE = "unreadable"

# Column layout of a regional count file: 28 typed fields addressed by position,
# the eleven counts at positions 17-27. The names of positions 0-16 are the ones
# the warehouse uses; files may carry other header names.
COUNT_FILE_SCHEMA = T.StructType([f for f in TRAFFIC_COUNTS_SCHEMA.fields if f.name != "source"])


def read_count_csv(
    spark: SparkSession, folder: str, sources: tuple[str, ...] = SOURCES
) -> DataFrame:
    """Read the regional count files ``mainData<Source>.csv`` into typed rows.

    Columns are bound by position to a declared schema (no inference pass), the
    header line is skipped, and each row is tagged with the source it came from.
    All sources are read in one scan of their files. ``unreadable`` holds the text of a
    record with a number that can't be read or a wrong number of fields, else NULL; read
    all columns together with it, since only columns that are read are checked.

    Fields may hold line breaks, so a file is read by one task: deliver large sources as a
    folder ``mainData<Source>.csv`` of part files.
    """
    paths = [os.path.join(folder, f"mainData{s}.csv") for s in sources]
    df = (
        spark.read.schema(T.StructType([*COUNT_FILE_SCHEMA.fields, T.StructField(UNREADABLE, T.StringType())]))
        .options(**CSV_OPTIONS, columnNameOfCorruptRecord=UNREADABLE)
        .csv(paths)
    )
    # The source is in the name of the file, or of the folder of part files.
    file_source = F.regexp_extract(F.input_file_name(), r"mainData([^/]+?)\.csv(?:/[^/]*)?$", 1)
    return df.withColumn("source", file_source).select(
        *[f.name for f in TRAFFIC_COUNTS_SCHEMA.fields], UNREADABLE
    )


def read_weather_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text weather log into the ``weather_log`` layout.

    Each line becomes one row in ``value``. ``log_offset`` numbers the lines
    uniquely, growing with their position in the file, and ``received_at`` is
    NULL: a plain log does not record arrival times.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("log_offset"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        "value",
    )


def _read_regional_csv(
    spark: SparkSession, folder: str, prefix: str, schema: T.StructType, sources: tuple[str, ...]
) -> DataFrame:
    """Read ``<prefix><Source>.csv`` for every source in one scan, with a header,
    the declared columns and each row tagged with its source."""
    file_schema = T.StructType([f for f in schema.fields if f.name != "source"])
    paths = [os.path.join(folder, f"{prefix}{s}.csv") for s in sources]
    df = spark.read.schema(file_schema).options(**CSV_OPTIONS).csv(paths)
    file_source = F.regexp_extract(
        F.input_file_name(), prefix + r"([^/]+?)\.csv(?:/[^/]*)?$", 1
    )
    return df.withColumn("source", file_source).select(*[f.name for f in schema.fields])


@dataclass(frozen=True)
class DeliveryInputs:
    """The inputs as the regional files are delivered: ``mainData<Source>.csv``,
    ``authorities<Source>.csv``, ``regions<Source>.csv`` and ``weather.txt`` in
    one folder. Offers the same tables as :class:`Inputs`, so every build step
    accepts either."""

    spark: SparkSession
    folder: str
    sources: tuple[str, ...] = SOURCES

    @property
    def count_records(self) -> DataFrame:
        """All count records, with the text of those that can't be read."""
        return read_count_csv(self.spark, self.folder, self.sources)

    @property
    def traffic_counts(self) -> DataFrame:
        return self.count_records.drop(UNREADABLE)

    @property
    def weather_log(self) -> DataFrame:
        return read_weather_text(self.spark, os.path.join(self.folder, "weather.txt"))

    @property
    def local_authorities(self) -> DataFrame:
        return _read_regional_csv(
            self.spark, self.folder, "authorities", LOCAL_AUTHORITIES_SCHEMA, self.sources
        )

    @property
    def ons_regions(self) -> DataFrame:
        return _read_regional_csv(
            self.spark, self.folder, "regions", ONS_REGIONS_SCHEMA, self.sources
        )
