"""Shuffles and distinct rows with a bounded share of the rows in each task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000


def tasks_for(rows: DataFrame) -> int:
    """The number of tasks that gives each about :data:`ROWS_PER_TASK` of ``rows``."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` over as many tasks as the number of rows asks for.

    Where few rows repeat, a plain ``distinct`` holds nearly all rows of a task in memory,
    first where they are read and again after the shuffle, and spills what doesn't fit. Here
    rows are shuffled first, by all columns but floating-point ones, whose equal values can
    differ in their bits. A task then holds about :data:`ROWS_PER_TASK` rows at any size.
    """
    exact = [name for name, kind in rows.dtypes if kind not in ("double", "float")]
    return rows.repartition(tasks_for(rows), *exact).distinct()


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that are equal for rows with equal values in ``columns``.

    Together they tell all other rows apart. NULLs are hashed, too, so that a value does not
    equal the same value in the next column.
    """
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"__digest_{seed}") for seed in (1, 2)]


def one_of_each(rows: DataFrame, by: str, columns: list[str] | None = None) -> DataFrame:
    """One row of each set of ``rows`` that are equal in ``columns`` (all, if not given).

    For jobs that go on with a few columns: rows are compared by their digest, so only these
    few columns move. The result is dealt to tasks by ``by``, about :data:`ROWS_PER_TASK` rows
    to each, and needs no further shuffle to be grouped by it. So ``by`` must be a key of many
    small groups. Columns outside ``columns`` must follow from these.
    """
    digest = row_digest(columns or rows.columns)
    names = [f"__digest_{seed}" for seed in (1, 2)]
    spread = rows.select("*", *digest).repartition(tasks_for(rows), by)
    return spread.dropDuplicates([by, *names]).drop(*names)
