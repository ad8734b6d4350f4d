"""Writing tables: overwrite, partition replacement, appends, clustered and
versioned layouts, quoted CSV, and catalog lifecycle.

Partitioned writes go through a ``rebalance`` hint on the partition columns:
adaptive execution then splits an oversized partition value over several
tasks and merges small ones, so one hot day or port neither becomes a
straggler task nor leaves thousands of tiny files.  Other writes take the rows
where they are: a further shuffle would move the whole table once more.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path


def _balanced(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *cols) if cols else df


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet") -> None:
    """Replaces the whole dataset at ``path``."""
    writer = _balanced(df, list(partition_by)).write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").save(path)


def write_counted(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """``write_overwrite`` that also counts the rows on their way to storage."""
    seen = Observation()
    write_overwrite(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(seen.get.get("rows", 0))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def append_new(rows: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str]) -> None:
    """Adds the rows whose ``key`` the dataset lacks, each key once.

    Equal keys must name copies of one record, which thus lie in one
    partition.  Only partitions that ``rows`` falls into are read, and only
    those that get a new row are written to; their files stay and new ones
    join them.  Running it again with the same rows, finished or not the first
    time, adds nothing twice.
    """
    spark = rows.sparkSession
    staged = scratch_path(spark, "delivery")
    rows.dropDuplicates(list(key)).write.parquet(staged)
    new = read_back(spark, staged, rows.schema)
    if path_exists(spark, path):
        # One entry for each partition of the delivery; the scan prunes by them.
        place = F.concat_ws("/", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partition_by))
        places = [r[0] for r in new.select(place).distinct().collect()]
        there = read_back(spark, path, rows.schema).where(place.isin(places))
        there = there.select(*(F.col(c).alias(f"_{c}") for c in key))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        new = new.join(there, same, "left_anti")
    _balanced(new, list(partition_by)).write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       fmt: str = "parquet") -> None:
    """Replaces only the partitions that ``df`` holds rows for.

    Rerunning a load for one day rewrites that day and leaves the other days
    untouched (dynamic partition overwrite).
    """
    (_balanced(df, list(partition_by)).write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes only when nothing exists at ``path``; fails otherwise."""
    writer = _balanced(df, list(partition_by)).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType | None = None,
                partition_by: Sequence[str] = ()) -> None:
    """Appends rows, aligned by name to ``schema`` when given; no conflict checks."""
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header line and every field quoted, text kept verbatim."""
    (df.write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str],
                    sort_by: Sequence[str] = (), files: int | None = None) -> None:
    """Stores rows grouped by ``cluster_by`` and ordered by ``sort_by``.

    Rows are range-partitioned on ``(cluster_by, sort_by)``: each file holds
    a contiguous key range in order, so Parquet min/max statistics let a key
    lookup skip every other file and row group, and a key too large for one
    file continues in the next one instead of overloading a single task.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*cluster_by, *sort_by]
    (df.repartitionByRange(n, *keys)
     .sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(path))


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Reads a written dataset, typing partition columns by ``schema`` when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


class VersionedTable:
    """A table whose every load writes a complete new version.

    Readers always see the newest committed version; a load that stops
    midway leaves only an uncommitted folder behind, so the table stays
    readable.  Versions are ``<root>/v=<n>`` folders; Spark's commit marker
    ``_SUCCESS`` tells a finished version from an interrupted one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self, committed: bool = True) -> list[int]:
        """Version numbers, oldest first; interrupted ones only if ``committed`` is off."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and (not committed or fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_path(self) -> str | None:
        committed = self.versions()
        return f"{self.root}/v={committed[-1]}" if committed else None

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.latest_path()
        return read_back(self.spark, path, schema) if path else None

    def commit(self, df: DataFrame) -> str:
        """Writes ``df`` as the next version and returns its path.

        The new version is fully written before it becomes visible, so the
        input may read the previous version of this same table.  Numbers of
        interrupted loads are not used again.
        """
        nxt = max(self.versions(committed=False), default=0) + 1
        path = f"{self.root}/v={nxt}"
        df.write.mode("errorifexists").parquet(path)
        return path


def create_tables(spark: SparkSession, specs: dict[str, T.StructType], location: str,
                  if_not_exists: bool = True, database: str | None = None) -> None:
    """Creates typed, empty Parquet tables ``<location>/<name>`` in the catalog."""
    for name, schema in specs.items():
        qualified = f"{database}.{name}" if database else name
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        guard = "IF NOT EXISTS " if if_not_exists else ""
        spark.sql(f"CREATE TABLE {guard}{qualified} ({cols}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")


def drop_tables(spark: SparkSession, names: Iterable[str], if_exists: bool = True,
                database: str | None = None) -> None:
    for name in names:
        qualified = f"{database}.{name}" if database else name
        spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{qualified}")


def reset_namespace(spark: SparkSession, name: str) -> None:
    """Drops, recreates and selects a database."""
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    spark.sql(f"CREATE DATABASE {name}")
    spark.catalog.setCurrentDatabase(name)


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Appends (or replaces) rows of a catalog table, aligning columns by name."""
    target_cols = df.sparkSession.table(table).columns
    df.select(*target_cols).write.insertInto(table, overwrite=overwrite)


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Runs SQL over DataFrames registered under the given names."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
