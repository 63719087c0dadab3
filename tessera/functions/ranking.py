"""Positions in a total order without gathering every row into one task.

A window with ``orderBy`` and no ``partitionBy`` sorts all rows in a single
task. Instead rows are range-partitioned and sorted within partitions, each
partition is counted, and a row's position is its partition's offset plus
its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import cut_lineage


def global_positions(df: DataFrame, order: list[str], out: str = "position", n_parts: int | None = None) -> DataFrame:
    """Adds ``out``: the 0-based position of each row in ascending ``order`` (which should be unique)."""
    ranged = df.repartitionByRange(*([n_parts] if n_parts else []), *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(
        out, (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("bigint")).drop("_pid", "_mid", "_m0", "_off")


def group_positions(df: DataFrame, keys: list[str], order: list[str], out: str, overall: str = "_position") -> DataFrame:
    """Adds ``out``: the 0-based position of each row among those with equal ``keys``, by ``order``.

    A group may be larger than a task: its rows are numbered as part of the order of all rows, which
    ``overall`` keeps if it is given, and the number of the group's first row is taken off.
    """
    placed = global_positions(df, [*keys, *order], overall)
    first = placed.groupBy(*keys).agg(F.min(overall).alias("_first"))
    placed = placed.join(first, keys).withColumn(out, (F.col(overall) - F.col("_first")).cast("int")).drop("_first")
    return placed.drop("_position")
