"""Positions in a sorted order, computed without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygraph.operators.joins import bounded_broadcast
from citygraph.session import checkpoint_root


def positions(spark: SparkSession, df: DataFrame, group: str, order: str, name: str = "rank",
              keep_order: bool = True) -> DataFrame:
    """The 1-based position of each row's ``order`` value within its ``group``, in ascending binary
    order. ``order`` must be unique within a group. A wide ``order`` that is of no further use can be left out of the result.

    Rows are range-partitioned on ``(group, order)``, so one large group spans many tasks. Each task
    numbers its rows; a small table of per-task counts (tasks x groups) gives every task its offset.
    The numbered rows are checkpointed so the range bounds and ids are fixed before they are used
    twice."""
    checkpoint_root(spark)
    ranged = df.repartitionByRange(group, order).sortWithinPartitions(group, order)
    columns = [c for c in df.columns if keep_order or c != order]
    numbered = ranged.select(
        *columns, F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_id"),
    ).checkpoint()
    spans = numbered.groupBy("_task", group).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_task") \
        .rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_task", group, "_first",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    pos = (F.col("_id") - F.col("_first") + F.lit(1) + F.col("_before")).cast("bigint")
    return numbered.join(bounded_broadcast(spans), ["_task", group]).select(*columns, pos.alias(name))
