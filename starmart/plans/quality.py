"""Data quality checks on the inputs: repeats, conflicts, unknown codes and
rows the warehouse cannot load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import leading_iso_date, valid_hour
from starmart.operators.distinct import distinct_rows
from starmart.plans.weather import parse_weather_log
from starmart.session import write_partitioned

CODE = "local_authority_ons_code"


def distinct_count_rows(counts: DataFrame) -> DataFrame:
    """One row per distinct count row, all columns compared (NULL equals NULL
    and NaN equals NaN), columns unchanged."""
    return distinct_rows(counts)


def repeated_count_rows(counts: DataFrame) -> DataFrame:
    """Count rows delivered more than once, with their number of copies."""
    return (
        counts.groupBy(*counts.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("count_point_id", "direction_of_travel", "count_date", "hour", "source", "copies")
    )


def road_type_conflicts(counts: DataFrame) -> DataFrame:
    """(road name, category) pairs recorded with more than one road type."""
    return (
        counts.where(F.col("road_name").isNotNull() & F.col("road_category").isNotNull())
        .groupBy("road_name", "road_category")
        .agg(
            F.count_distinct("road_type").alias("type_count"),
            F.count(F.lit(1)).alias("count_rows"),
        )
        .where(F.col("type_count") >= 2)
    )


def year_date_conflicts(counts: DataFrame) -> DataFrame:
    """Rows whose year column differs from the year of their count date."""
    d = leading_iso_date("count_date")
    return (
        counts.withColumn("count_date_day", d)
        .where(F.col("count_date_day").isNotNull() & (F.col("year") != F.year("count_date_day")))
        .groupBy("source", "count_point_id", "count_date_day", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


VALIDATION_REASONS = (
    "bad_date",
    "bad_hour",
    "missing_authority",
    "unknown_authority",
    "year_mismatch",
    "missing_road",
)


def checked_count_rows(counts: DataFrame, authorities: DataFrame) -> DataFrame:
    """Every count row with ``reason``: the first failing check, NULL when it passes.

    Checks in order: bad_date, bad_hour, missing_authority, unknown_authority
    (code not exactly equal to any listed authority code), year_mismatch,
    missing_road. The list of known codes is a distinct set of the authority
    file's codes; the rows keep their partitioning and the codes are joined
    with a left semi-style lookup.
    """
    known = authorities.select(F.col(CODE).alias("__known")).distinct()
    d = leading_iso_date("count_date")
    rows = counts.withColumn("__date", d).join(
        known, F.col(CODE) == F.col("__known"), "left"
    )
    reason = (
        F.when(F.col("__date").isNull(), F.lit("bad_date"))
        .when(~valid_hour("hour"), F.lit("bad_hour"))
        .when(F.col(CODE).isNull(), F.lit("missing_authority"))
        .when(F.col("__known").isNull(), F.lit("unknown_authority"))
        .when(
            F.col("year").isNull() | (F.col("year") != F.year("__date")), F.lit("year_mismatch")
        )
        .when(
            F.col("road_name").isNull() | F.col("road_category").isNull(), F.lit("missing_road")
        )
    )
    return rows.withColumn("reason", reason).drop("__date", "__known")


def failed_count_rows(checked: DataFrame) -> DataFrame:
    """The quarantine view of checked rows: identifying columns and the reason."""
    return checked.where(F.col("reason").isNotNull()).select(
        "count_point_id",
        "direction_of_travel",
        "count_date",
        "hour",
        CODE,
        "source",
        "reason",
    )


def passed_count_rows(checked: DataFrame) -> DataFrame:
    """Rows that pass every check, unchanged."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def write_checked_rows(checked: DataFrame, folder: str) -> None:
    """Write checked rows in one pass, split by outcome into ``outcome=passed``
    and ``outcome=quarantine`` partitions of ``folder``."""
    outcome = F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantine"))
    write_partitioned(checked.withColumn("outcome", outcome), "outcome", folder, "overwrite", "parquet")


def read_checked_rows(spark, folder: str, passed: bool) -> DataFrame:
    """Read back one side of :func:`write_checked_rows` (partition pruned)."""
    side = "passed" if passed else "quarantine"
    rows = spark.read.parquet(folder).where(F.col("outcome") == side).drop("outcome")
    return passed_count_rows(rows) if passed else rows


def orphan_authority_codes(
    counts: DataFrame, log: DataFrame, authorities_dim: DataFrame
) -> DataFrame:
    """Authority codes used by count rows or parsed weather lines that the
    authority dimension does not know, with how often each source uses them."""
    known = authorities_dim.select(F.col("ons_code").alias("code")).distinct()
    from_counts = (
        counts.where(F.col(CODE).isNotNull())
        .groupBy(F.col(CODE).alias("code"))
        .agg(F.count(F.lit(1)).alias("count_rows"))
    )
    from_log = (
        parse_weather_log(log)
        .groupBy(F.col(CODE).alias("code"))
        .agg(F.count(F.lit(1)).alias("weather_lines"))
    )
    used = from_counts.join(from_log, "code", "full")
    return used.join(known, "code", "left_anti").select(
        "code",
        F.coalesce("count_rows", F.lit(0)).cast("bigint").alias("count_rows"),
        F.coalesce("weather_lines", F.lit(0)).cast("bigint").alias("weather_lines"),
    )
