"""Delivered count lines and CSV files by hand-made examples: what can be read, what is kept
as unreadable, and which rows a delivery replaces. All lines here are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.schema import SOURCES
from starmart.sources.inputs import COUNT_FILE_SCHEMA, CSV_OPTIONS, UNREADABLE, DeliveryInputs
from tests.helpers import normalized

NAMES = [f.name for f in COUNT_FILE_SCHEMA.fields]


def _line(**fields) -> str:
    base = {"count_point_id": "7", "direction_of_travel": "N", "year": "2011", "count_date": "2011-03-04",
            "hour": "8", "road_name": "A1", "cars_and_taxis": "10"}
    return ",".join((base | fields).get(n, "") for n in NAMES)


def _lines(spark, values):
    rows = [(n, "mainDataScotland.csv", n, v) for n, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_number int, value string")


def test_refresh_twice_changes_nothing(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    first = normalized(jobs.refresh_warehouse_with_delivery(spark, folder, f"{scratch}/wh").collect())
    again = normalized(jobs.refresh_warehouse_with_delivery(spark, folder, f"{scratch}/wh").collect())
    assert first and first == again


def test_csv_keeps_every_text(spark, scratch):
    texts = ["a,b", 'say "x"', '"', "", None, " a ", "l1\nl2", "l1\r\nl2", "l1\rl2", "é", "\\", '\\"', "#1", "\t"]
    rows = spark.createDataFrame([(f"E{n}", t, "R1") for n, t in enumerate(texts)], "code string, name string, region string")
    write = {k: v for k, v in CSV_OPTIONS.items() if k not in ("nullValue", "multiLine")}
    for source in SOURCES:
        rows.write.options(**write).csv(f"{scratch}/authorities{source}.csv")
    read = DeliveryInputs(spark, scratch).local_authorities.where(F.col("source") == "Scotland")
    got = {r[0]: r[1] for r in read.collect()}
    assert got == {f"E{n}": t for n, t in enumerate(texts)}


def test_csv_records_that_cannot_be_read_are_kept(spark, scratch):
    bad = [_line(cars_and_taxis="n/a"), _line() + ",1"]
    for source in SOURCES:
        with open(f"{scratch}/mainData{source}.csv", "w") as f:
            f.write("\n".join([",".join(NAMES), _line(), *bad]) + "\n")
    records = DeliveryInputs(spark, scratch).count_records.collect()
    assert len(records) == 9
    assert sorted(r[UNREADABLE].strip() for r in records if r[UNREADABLE]) == sorted(bad * 3)
