"""Distributed row numbering for arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ratelake.llm.corpus import materialize


def with_positions(
    df: DataFrame,
    group_col: str,
    order_by: list[Column | str],
    size_col: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, sorted by ``order_by``, and the ``group_size``.

    Each row occupies one position, or the number given in ``size_col``. Rows are range-partitioned, sorted and
    numbered within each partition, so only a group's per-partition totals are shuffled to a single task.
    ``group_col`` must not contain nulls, but a struct with null fields is allowed.
    """
    partitioned = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    index_cols = {
        "range": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(index_cols), "ranges")
    if size_col:
        running_total = F.sum(size_col).over(
            Window.partitionBy("range").orderBy("number")
        )
        partitioned = partitioned.withColumn("number", running_total - col(size_col))
    partition_totals = partitioned.groupBy(group_col, "range").agg(
        F.sum(size_col or lit(1)).alias("n"), F.min("number").alias("first")
    )
    group_window = Window.partitionBy(group_col)
    offset = F.sum("n").over(group_window.orderBy("range")) - col("n") - col("first")
    partition_offsets = partition_totals.select(
        group_col,
        "range",
        offset.alias("shift"),
        F.sum("n").over(group_window).alias("group_size"),
    )
    with_offsets = partitioned.join(
        materialize(partition_offsets, "range-shifts"), [group_col, "range"]
    )
    return with_offsets.select(
        *df.columns, (col("number") + col("shift")).alias("position"), "group_size"
    )
