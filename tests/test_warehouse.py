"""Warehouse build behaviour on small hand-built inputs and on the small scale."""

from __future__ import annotations

import datetime as dt
import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.keys import with_dense_ids
from starmart.plans.quality import read_checked_rows, write_checked_rows
from starmart.schema import WAREHOUSE_TABLES
from starmart.sources.inputs import Inputs
from starmart.sources.warehouse import Warehouse
from tests.inputs import count_row, weather_line, write_inputs


def test_report_examples(spark, scratch):
    """One count row with 100 cars, 10 buses and the rest 0: smaller_cars is 55.0
    on its weekday and the busiest road's mean is 10.0."""
    folder = write_inputs(
        spark, scratch, [count_row(cars_and_taxis=100, buses_and_coaches=10)]
    )
    q1 = jobs.category_by_weekday(spark, folder).collect()
    by_cat = {r["category"]: r for r in q1}
    # 2011-03-04 was a Friday.
    assert by_cat["smaller_cars"]["Fri"] == 55.0
    assert by_cat["smaller_cars"]["Mon"] is None
    assert len(q1) == 5
    q3 = jobs.busiest_road_per_year(spark, folder).collect()
    assert [(r["year"], r["road_name"], r["vehicles"]) for r in q3] == [(2011, "A1", 10.0)]


def test_facts_are_parted_by_source_without_sorting_them(spark, scratch):
    """Tasks may keep a file open for every source, in a first load and when appending; the
    session's own setting comes back."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    open_files = F.udf(lambda _: int(TaskContext.get().getLocalProperty(key) or 0), "int")
    facts = spark.range(6).select(
        F.lit(1).alias("vehicle_id"), F.col("id").alias("time_id"), F.col("id").alias("weather_id"),
        F.col("id").alias("road_id"), F.lit("E1").alias("authority_ons_code"),
        open_files("id").alias("vehicle_count"), F.concat(F.lit("S"), F.col("id") % 3).alias("source"),
    )
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.write_facts(facts)
    wh.write_facts(facts, mode="append")
    found = wh.read("facts").groupBy("source").agg(F.count("*"), F.min("vehicle_count")).collect()
    assert sorted(r[:2] for r in found) == [("S0", 4), ("S1", 4), ("S2", 4)]
    assert all(r[2] >= 3 for r in found)
    assert spark.conf.get(key) == before


def test_road_with_two_types_doubles_facts(spark, scratch):
    rows = [count_row(road_type="Major"), count_row(road_type="Minor", hour=9)]
    folder = write_inputs(spark, scratch, rows)
    facts = jobs.load_traffic_facts(spark, folder)
    # Each row joins both road rows of (A1, PA): 2 rows x 2 roads x 11 types.
    assert facts.count() == 44


def test_facts_attach_nearest_weather(spark, scratch):
    t = dt.datetime(2011, 3, 4, 12, 0)
    lines = [
        (1, t, weather_line("E1", "04/03/2011", "04:00", "Fog or mist")),
        (2, t, weather_line("E1", "04/03/2011", "11:00", "Other")),
        (3, t, weather_line("E2", "04/03/2011", "08:00", "Raining with high winds")),
    ]
    rows = [
        # 08:00: the E1 reports are 4 h (04:00) and 3 h (11:00) away; 11:00 wins.
        count_row(hour=8),
        # 16:00: the nearest E1 report is 5 h away, so there is no weather.
        count_row(hour=16, count_point_id=2),
        # No authority code: gives no facts.
        count_row(hour=0, count_point_id=3, local_authority_ons_code=None),
    ]
    folder = write_inputs(spark, scratch, rows, lines)
    wh_facts = jobs.load_traffic_facts(spark, folder)
    weather_ids = {r["weather_id"] for r in wh_facts.select("weather_id").distinct().collect()}
    dim = {
        r["description"]: r["weather_id"]
        for r in jobs.load_weather_dimension(spark, folder).collect()
    }
    assert weather_ids == {dim["Other"], None}
    assert wh_facts.count() == 22


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(
        [(n, s) for n in range(40) for s in ("x", None)], "n int, s string"
    )
    one = with_dense_ids(df.repartition(1), ["s", "n"], "id").collect()
    many = with_dense_ids(df.repartition(7, "n"), ["s", "n"], "id").collect()

    def as_map(rows):
        return {(r["s"], r["n"]): r["id"] for r in rows}

    assert as_map(one) == as_map(many)
    assert sorted(r["id"] for r in one) == list(range(1, 81))
    assert as_map(one)[(None, 0)] == 1


def test_unpivot_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = Inputs(spark, folder).traffic_counts
    long = jobs.unpivot_vehicle_counts(spark, folder)
    assert long.count() == 11 * counts.count()
    sums = {r["vehicle_type"]: r["s"] for r in long.groupBy("vehicle_type").agg(
        F.sum("vehicle_count").alias("s")).collect()}
    wide = counts.agg(*[F.sum(c).alias(c) for c in sums]).first().asDict()
    assert sums == wide


def test_report_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    q2 = [r["motorcycle_count"] for r in jobs.motorcycles_by_weather(spark, folder).collect()]
    assert q2 == sorted(q2, reverse=True)
    q3 = [r["year"] for r in jobs.busiest_road_per_year(spark, folder).collect()]
    assert q3 == sorted(q3)


def _tables(wh: Warehouse) -> dict[str, list]:
    out = {}
    for t in WAREHOUSE_TABLES:
        df = wh.facts() if t == "facts" else wh.read(t)
        out[t] = sorted(map(tuple, df.collect()), key=str)
    return out


def test_changed_delivery_leaves_no_stale_facts(spark, data_dir, scratch):
    """A restart loads changed sources only, and clears one that now gives no facts."""
    src, folder, root = os.path.join(data_dir, "sf0.001"), f"{scratch}/in", f"{scratch}/wh"
    for name in ("traffic_counts", "weather_log", "local_authorities", "ons_regions"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    counts = spark.read.parquet(f"{src}/traffic_counts.parquet")
    before = {r["source"]: r["fact_rows"] for r in jobs.resume_build_after_stop(spark, folder, root).collect()}
    assert all(before.values())
    undated = F.when(F.col("source") != "Scotland", F.col("count_date")).otherwise("N/A")
    counts.withColumn("count_date", undated).write.mode("overwrite").parquet(
        f"{folder}/traffic_counts.parquet"
    )
    after = {r["source"]: r["fact_rows"] for r in jobs.resume_build_after_stop(spark, folder, root).collect()}
    full = jobs.load_traffic_facts(spark, folder)
    assert after["Scotland"] == 0
    assert sorted(map(tuple, Warehouse(spark, root).facts().collect()), key=str) == sorted(
        map(tuple, full.collect()), key=str
    )


def test_checked_rows_are_parted_without_sorting_them(spark, scratch):
    """Passed and quarantined rows may be written side by side by one task."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    open_files = F.udf(lambda _: int(TaskContext.get().getLocalProperty(key) or 0), "int")
    checked = spark.range(4).select(
        open_files("id").alias("files"), F.when(F.col("id") == 1, F.lit("no_date")).alias("reason")
    )
    write_checked_rows(checked, f"{scratch}/checked")
    passed = read_checked_rows(spark, f"{scratch}/checked", passed=True).collect()
    stopped = read_checked_rows(spark, f"{scratch}/checked", passed=False).collect()
    assert len(passed) == 3 and len(stopped) == 1
    assert all(r["files"] >= 2 for r in passed + stopped)
