"""A path-based warehouse of ORC tables.

Each table is a folder ``<root>/<name>`` of ORC files, written with Spark's file
commit protocol, so a failed write leaves no partial table behind. Tables can be
exposed to SQL as temporary views (:meth:`Warehouse.register_views`).

The fact table is stored partitioned by the source of its count rows
(``facts/source=<Source>``), so one source can be appended, replaced or
resumed without touching the others. Its public columns stay those of the
warehouse schema; the ``source`` column is available to jobs that need it.

The staging table of a load lies outside the warehouse, in a folder of its own for every
:class:`Warehouse` object. A load that was stopped therefore leaves none behind in the
warehouse, and the one that goes on stages its own.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schema import FACTS_SCHEMA, MEASUREMENTS_SCHEMA, WAREHOUSE_SCHEMAS
from starmart.session import new_run_folder, write_partitioned

STAGING = "weather_measurements"

_SCHEMAS: dict[str, T.StructType] = dict(WAREHOUSE_SCHEMAS)
_SCHEMAS[STAGING] = MEASUREMENTS_SCHEMA

FACTS_PARTITION = "source"


class Warehouse:
    """Tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        self._staging: str | None = None

    def path(self, name: str) -> str:
        if name == STAGING:
            self._staging = self._staging or new_run_folder(self.spark, "staging")
            return f"{self._staging}/{name}"
        return f"{self.root}/{name}"

    # -- file system -------------------------------------------------------

    def _fs_path(self, name: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(name)
        return bool(fs.exists(p))

    def clear(self, name: str, schema: T.StructType | None = None, fmt: str = "orc") -> None:
        """Empty a table the warehouse jobs write, by overwriting it with no rows.

        Nothing is deleted outright: the table keeps its folder and schema and
        reads as empty. ``schema`` and ``fmt`` are needed for tables outside the
        warehouse schema (such as the JSON commit records).
        """
        schema = schema if schema is not None else _SCHEMAS.get(name)
        if schema is None:
            raise ValueError(f"not a warehouse table: {name}")
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("overwrite").format(fmt).save(self.path(name))

    def drop(self, name: str) -> None:
        """Remove a table that this object created; one that was there before is emptied."""
        if name in self._made:
            fs, p = self._fs_path(name)
            fs.delete(p, True)
            self._made.discard(name)
        elif self.exists(name):
            self.clear(name)

    # -- reads and writes --------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """Read a table. The fact table keeps its ``source`` partition column."""
        if name == "facts":
            schema = T.StructType(
                FACTS_SCHEMA.fields + [T.StructField(FACTS_PARTITION, T.StringType())]
            )
            return self.spark.read.schema(schema).orc(self.path(name))
        schema = _SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.orc(self.path(name))

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Write a table, columns ordered and typed as its schema declares."""
        schema = _SCHEMAS.get(name)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if not self.exists(name):
            self._made.add(name)
        df.write.mode(mode).orc(self.path(name))

    def write_facts(self, facts: DataFrame, mode: str = "overwrite") -> None:
        """Write fact rows carrying a ``source`` column into per-source folders.

        ``mode="overwrite"`` replaces the whole table; ``mode="append"`` adds rows
        and leaves existing ones untouched.
        """
        cols = [facts[f.name].cast(f.dataType).alias(f.name) for f in FACTS_SCHEMA.fields]
        out = facts.select(*cols, facts[FACTS_PARTITION])
        write_partitioned(out, FACTS_PARTITION, self.path("facts"), mode, "orc")

    def replace_source_facts(self, source: str, facts: DataFrame) -> None:
        """Replace the facts of one source, also when there are none now."""
        cols = [facts[f.name].cast(f.dataType).alias(f.name) for f in FACTS_SCHEMA.fields]
        folder = f"{FACTS_PARTITION}={quote(source, safe=' ')}"
        facts.select(*cols).write.mode("overwrite").orc(f"{self.path('facts')}/{folder}")

    def facts(self) -> DataFrame:
        """The fact table with its public columns only."""
        return self.read("facts").select(*[f.name for f in FACTS_SCHEMA.fields])

    def register_views(self, prefix: str = "") -> None:
        """Expose every existing table as a temporary view for SQL."""
        for name in list(WAREHOUSE_SCHEMAS) + [STAGING]:
            if self.exists(name):
                df = self.facts() if name == "facts" else self.read(name)
                df.createOrReplaceTempView(prefix + name)

    def publish(self, database: str) -> list[str]:
        """Register every existing table as an external ORC table
        ``<database>.<name>`` in the session catalog, pointing at its folder, so
        it can be queried by name (``spark.table``, SQL). Existing entries of the
        same name are replaced; the data stays where it is. Returns the names."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        names = []
        for name in list(WAREHOUSE_SCHEMAS) + [STAGING]:
            if not self.exists(name):
                continue
            table = f"`{database}`.`{name}`"
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _SCHEMAS[name].fields)
            partitioned = ""
            if name == "facts":
                ddl += f", `{FACTS_PARTITION}` string"
                partitioned = f" PARTITIONED BY (`{FACTS_PARTITION}`)"
            self.spark.sql(
                f"CREATE TABLE {table} ({ddl}) USING orc{partitioned} LOCATION '{self.path(name)}'"
            )
            if partitioned:
                self.spark.sql(f"MSCK REPAIR TABLE {table}")
            names.append(f"{database}.{name}")
        return names
