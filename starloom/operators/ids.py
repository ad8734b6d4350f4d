"""Generated keys: dense sequential IDs without a single-task global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def sequential_id(df: DataFrame, name: str, start: int = 0,
                  order: Sequence[str] | None = None) -> DataFrame:
    """Adds a dense ID ``start .. start + n - 1`` as the first column.

    A global ``row_number`` would pull every row into one task.  Instead:

    1. with ``order`` given, rows are range-partitioned and sorted on it
       (a sampled, distributed sort), so IDs follow that order and a rerun
       on the same input yields the same IDs;
    2. the result is written to shared storage as Parquet, each row with its
       partition and position; sorted columns take little room there;
    3. rows are counted per partition -- one row per partition, so the
       table is bounded by the partition count -- and turned into running
       offsets, which are broadcast;
    4. each row gets ``start`` + its partition's offset + its position
       inside the partition.  The data itself is never shuffled again.
    """
    data = df
    if order:
        keys = [F.col(c).asc_nulls_first() for c in order]
        parts = max(df.sparkSession.sparkContext.defaultParallelism,
                    int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        data = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    placed = data.withColumn("_mid", F.monotonically_increasing_id())
    path = scratch_path(df.sparkSession, "numbered")
    placed.write.parquet(path)
    tagged = df.sparkSession.read.schema(placed.schema).parquet(path)
    pid = F.shiftright("_mid", _ROW_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    low_bits = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = tagged.join(F.broadcast(offsets.select("_pid", "_offset")),
                         pid == F.col("_pid"))
    return joined.select(
        (F.lit(start) + F.col("_offset") + low_bits).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns])
