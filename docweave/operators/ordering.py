"""Global positions in a total order, computed without a single-task sort.

A `row_number()` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the order columns and
sorted within partitions; each row gets a partition-local index from
`monotonically_increasing_id`, and a partition's start offset is the running
sum of the row counts of the partitions before it. The per-partition count
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

The ranged rows are checkpointed (reliably, to the session's checkpoint
directory) so that both the counting pass and the numbering pass see the
same partition assignment, also when executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; one under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written_once(df: DataFrame) -> DataFrame:
    """`df` written to the checkpoint directory, for a narrow table that several steps read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows per range partition when numbering. Rows of several hundred bytes take
# a few hundred MB while a task sorts them.
ROWS_PER_PARTITION = 500_000
MAX_PARTITIONS = 100_000


def _target_partitions(df: DataFrame) -> int:
    """Range partitions for numbering, from the row count of the input."""
    rows = df.count()
    return max(1, min(MAX_PARTITIONS, -(-rows // ROWS_PER_PARTITION)))


def with_positions(
    df: DataFrame, order: list[Column], position_col: str = "_pos", partitions: int | None = None
) -> DataFrame:
    """`df` plus `position_col`, the 0-based position of each row in `order`.

    `order` must be a total order (ties would be numbered arbitrarily). Keep
    `df` narrow: only the columns later steps need.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or _target_partitions(df)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mono"), _LOCAL_BITS)
    local = F.col("_mono") - F.shiftleft(part, _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    numbered = ranged.join(F.broadcast(starts), part == F.col("_part"), "inner")
    return numbered.withColumn(position_col, F.col("_start") + local).drop("_mono", "_part", "_start")
