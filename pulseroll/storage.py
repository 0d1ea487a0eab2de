"""Where jobs put the tables and intermediate results they create for themselves.

Scratch data goes under the shared folder named by ``spark.checkpoint.dir``,
which on a cluster is a distributed file system every executor can reach. A
job never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pulseroll.sinks.tables import TableSpec, long_table, wide_table

#: Whether Spark removes the shuffle files of a query as soon as it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the staged tables that are still referred to.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return base.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's own tables."""
    return f"{shared_dir(spark)}/pulseroll/{label}-{uuid.uuid4().hex}"


def staged(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to a folder of its own and read back, so that every later use sees
    the same rows, also when the tables it was read from are written meanwhile. The shuffle
    files behind it are removed, since later uses read the folder."""
    spark, path = frame.sparkSession, fresh_location(frame.sparkSession, label)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``staged`` returned and that nothing will read again."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create and return a new, empty catalog database stored under the shared folder."""
    name = f"pulseroll_{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_location(spark, label)}'")
    return name


def fresh_summary_tables(spark: SparkSession, label: str) -> tuple[TableSpec, TableSpec]:
    """Specs of a wide and a long summary table in a new database (not yet created)."""
    db = fresh_database(spark, label)
    return wide_table(f"{db}.segment_daily"), long_table(f"{db}.dimension_daily")
