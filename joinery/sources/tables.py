"""Typed Parquet scans and sinks for shop tables.

Sinks always write to a folder of their own and never delete anything: a
job's outputs live under a fresh run folder, so a rerun after a lost
executor or a failed attempt rewrites its own folder and leaves every other
run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.model import DATED_TABLES, SCHEMAS, SORT_KEYS, table_path


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write a table as typed Parquet under ``root``.

    Dated tables are partitioned by the year of their date so date filters
    prune whole folders, and a large year is written by several tasks; the others are sorted within files on the key their
    lookups use, which tightens Parquet min/max statistics for row-group
    skipping. Returns the written path.
    """
    path = table_path(root, name)
    writer_df = df
    if name in DATED_TABLES:
        writer_df = df.withColumn("year", F.year(F.col(DATED_TABLES[name])))
        (writer_df.hint("rebalance", "year").sortWithinPartitions("year", DATED_TABLES[name])
         .write.mode("errorifexists").partitionBy("year").parquet(path))
        return path
    keys = SORT_KEYS.get(name)
    if keys:
        writer_df = writer_df.sortWithinPartitions(*keys)
    writer_df.write.mode("errorifexists").parquet(path)
    return path


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read back a table written by ``write_table``, in its declared column order."""
    df = spark.read.parquet(table_path(root, name))
    if name in SCHEMAS:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
    return df


def write_result(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a job result as Parquet and return it read back from the files."""
    path = table_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_snapshot(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write every table of a snapshot under ``root``, a folder that must not exist yet.

    Returns the path written for each table.
    """
    return {name: write_table(df, root, name) for name, df in tables.items()}


def read_snapshot(spark: SparkSession, root: str):
    """A lazily read, typed snapshot of the shop tables under ``root``."""
    from joinery.model import Snapshot
    return Snapshot(spark, root)
