"""Help for operators on documents: Python functions over texts in Arrow batches, and
parts of a table by doc_id that leave most texts in place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ID_BITS = 1 << 25  # 4 MB
MAP_BITS = 1 << 15  # bits in one of Spark's bitmaps


def map_texts(
    docs: DataFrame, columns: list[str], process: Callable[[dict[str, list]], dict[str, list]],
    schema: str,
) -> DataFrame:
    """Apply ``process`` to batches of ``columns``, given as lists by column name.

    ``process`` returns lists by output column name, all of one length. Rows stay
    in their tasks, so there is no shuffle and a lost task is simply run again.
    """
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)
        for batch in batches:
            if batch.num_rows:
                out = process({c: batch.column(c).to_pylist() for c in columns})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow
                )

    return docs.select(*columns).mapInArrow(run, fields)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def marked_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` with helper columns, and whether a row's doc_id is in ``ids``.

    Hashed ids are marked in a map of :data:`ID_BITS` bits, which every task gets, so the
    texts stay where they are. A few other rows are marked as well, never too few.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    bit = place % MAP_BITS
    number, bits = free_name(docs, "map_number"), free_name(docs, "map_bits")
    marks = ids.groupBy(F.floor(place / MAP_BITS).alias(number)).agg(
        F.bitmap_construct_agg(bit).alias(bits)
    )
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    joined = docs.withColumn(number, F.floor(place / MAP_BITS)).join(F.broadcast(marks), number, "left")
    return joined, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as two parts: rows whose doc_id is not in ``ids``, and all others with a
    few more. Both have the columns of ``docs``; ``ids`` needs a column ``doc_id``.
    """
    joined, marked = marked_by_ids(docs, ids)
    columns = [f"`{c}`" for c in docs.columns]
    return joined.where(~marked).select(*columns), joined.where(marked).select(*columns)
