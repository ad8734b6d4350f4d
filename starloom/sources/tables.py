"""Reading a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import apply_job_settings


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the raw tables of one folder.

    Each attribute is a fresh scan, so Catalyst prunes columns and pushes
    filters into every use separately.  Opening a folder pins the session to
    UTC and ANSI semantics, which the jobs' time decoding and casts assume.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        apply_job_settings(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.tables_dir, name)
