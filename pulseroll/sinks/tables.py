"""Day-partitioned output tables with append and replace-a-day writes.

Tables are catalog tables stored as Parquet and partitioned by ``event_date``.
Writes select columns by name in the table's own order (a partitioned table
keeps its partition column last), and every value is checked to be non-null
as it is written, since Parquet tables do not enforce NOT NULL themselves.

* :func:`append` adds rows (plain loads); a rerun duplicates.
* :func:`replace_days` writes the rows of some days to a new folder and then switches the
  partition of each day to it, in one catalog statement. So whoever reads the table finds
  a day as it was or as it is, never half of it, reruns leave one copy, days without rows
  become empty, and loads of other days may run at the same time. Files of replaced days
  stay in the table's folder ``_days`` for readers that have begun; they may be removed once
  no partition names them. No write changes or depends on a session setting.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll import schemas

PARTITION = schemas.PARTITION


@dataclass(frozen=True)
class TableSpec:
    """A day-partitioned output table: catalog name, declared schema, optional location."""

    name: str
    schema: T.StructType
    location: str | None = None

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != PARTITION]


def wide_table(name: str = "segment_daily", location: str | None = None) -> TableSpec:
    """The wide summary table (output 1)."""
    return TableSpec(name, schemas.SEGMENT_DAILY, location)


def long_table(name: str = "dimension_daily", location: str | None = None) -> TableSpec:
    """The long summary table (output 2)."""
    return TableSpec(name, schemas.DIMENSION_DAILY, location)


def create_if_missing(spark: SparkSession, spec: TableSpec) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the declared columns; an existing table is kept.

    An existing table whose columns differ from the declared ones raises
    :class:`~pulseroll.schemas.SchemaError` rather than being altered.
    """
    cols = [f for f in spec.schema.fields if f.name != PARTITION]
    part = next(f for f in spec.schema.fields if f.name == PARTITION)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in [*cols, part])
    location = f" LOCATION '{spec.location}'" if spec.location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.name} ({ddl}) USING parquet "
              f"PARTITIONED BY (`{PARTITION}`){location}")
    stored = {f.name: f.dataType for f in spark.table(spec.name).schema.fields}
    declared = {f.name: f.dataType for f in spec.schema.fields}
    if stored != declared:
        raise schemas.SchemaError(f"table {spec.name} has columns {stored}, expected {declared}")


def _checked(df: DataFrame, spec: TableSpec, order: list[str]) -> DataFrame:
    """Select ``order`` by name, cast to declared types, failing the write on a NULL
    in any column the schema declares non-nullable."""
    fields = {f.name: f for f in spec.schema.fields}
    cols = []
    for name in order:
        dtype = fields[name].dataType
        c = F.col(name).cast(dtype)
        if not fields[name].nullable:
            msg = f"NULL in {spec.name}.{name}"
            c = F.when(c.isNull(), F.raise_error(F.lit(msg)).cast(dtype)).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def read(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The table's rows with columns in declared order."""
    return spark.table(spec.name).select(*spec.schema.fieldNames())


def append(spark: SparkSession, spec: TableSpec, df: DataFrame) -> None:
    """Append ``df`` to the table: stored rows are never changed."""
    order = spark.table(spec.name).columns
    _checked(df, spec, order).write.insertInto(spec.name)


def replace_day(spark: SparkSession, spec: TableSpec, df: DataFrame, day: dt.date) -> None:
    """Leave exactly ``df``'s rows of ``day`` in the table; other days are untouched."""
    replace_days(spark, spec, df, [day])


def _location(spark: SparkSession, spec: TableSpec) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {spec.name}")
    return details.where("col_name = 'Location'").first()["data_type"]


def replace_days(spark: SparkSession, spec: TableSpec, df: DataFrame,
                 days: Iterable[dt.date]) -> None:
    """Replace every day of ``days`` with ``df``'s rows of that day (empty days are cleared)."""
    names = {f"{PARTITION}={day.isoformat()}": day for day in sorted(set(days))}
    if not names:
        return
    folder = f"{_location(spark, spec).rstrip('/')}/_days/{uuid.uuid4().hex}"
    write_partitioned(_checked(df.where(F.col(PARTITION).isin(list(names.values()))), spec,
                               [*spec.data_columns, PARTITION]), folder)
    stored = {row[0] for row in spark.sql(f"SHOW PARTITIONS {spec.name}").collect()}
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    added = []
    for name, day in names.items():
        place = f"PARTITION (`{PARTITION}` = DATE '{day.isoformat()}')"
        filled = files.exists(path(f"{folder}/{name}"))
        if name in stored:
            if not filled:
                files.mkdirs(path(f"{folder}/{name}"))
            spark.sql(f"ALTER TABLE {spec.name} {place} SET LOCATION '{folder}/{name}'")
        elif filled:
            added.append(f"{place} LOCATION '{folder}/{name}'")
    if added:
        spark.sql(f"ALTER TABLE {spec.name} ADD {' '.join(added)}")
    spark.catalog.refreshTable(spec.name)


def copies(df: DataFrame) -> DataFrame:
    """One row per distinct stored row with ``copies``, the number of times it is stored."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def rebalanced(df: DataFrame, *by: str) -> DataFrame:
    """``df`` dealt out so that each partition value ``by`` is written by one task, or by
    several if it is large; without ``by``, in parts of even size."""
    return df.hint("rebalance", *[F.col(c) for c in by])


def append_one_file(df: DataFrame, path: str) -> None:
    """Append ``df`` as one Parquet file under ``path``. Its rows are computed by many tasks, and
    the one that writes gets only finished rows."""
    rebalanced(df).coalesce(1).write.mode("append").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str] = PARTITION
                      ) -> None:
    """Write ``df`` as Parquet under ``path`` partitioned by ``partition_by``.

    Dynamic partition overwrite: exactly the partitions present in ``df`` are
    replaced, every other partition already stored is kept. The number of files depends on
    the size of the partitions, not on the number of tasks.
    """
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (rebalanced(df, *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partitions: T.StructType | None = None) -> DataFrame:
    """Read a folder written by :func:`write_partitioned` with the given data schema.

    ``partitions`` declares the partition columns (default: ``event_date DATE``).
    """
    parts = partitions or T.StructType([T.StructField(PARTITION, T.DateType(), True)])
    full = T.StructType([*schema.fields, *parts.fields])
    return spark.read.schema(full).parquet(path)
