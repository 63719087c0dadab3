"""Compare many pairs of graphs by packing the graphs of either side into blocks.

Pairs travel as two ids. All pairs between two blocks form one row that also holds both blocks, so whatever is known of a
graph is sent once for many pairs, and a task works on many pairs at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.sizes import broadcast_small
from tessera.session import cut_lineage

BLOCK_TASKS = 2000  # most tasks that the block pairs are dealt out to


def meet_in_blocks(pairs: DataFrame, graphs: DataFrame, compare: Callable, found: str, size: int,
                   asked: dict[str, DataFrame] | None = None) -> DataFrame:
    """``pairs`` (i, j and other columns) with the columns ``found`` (a schema) that ``compare`` adds.

    ``graphs`` has gid and other columns, in one or more rows per graph. ``compare`` gets rows with ``pairs``, ``graphs_i``
    and ``graphs_j``, the latter two sorted by gid or null. A block holds about ``size`` graphs. ``asked`` has the distinct
    ids of either side as gid; without it all pairs are formed once more for each side to find them.
    """
    graphs = cut_lineage(graphs)
    row = F.struct("gid", *[c for c in graphs.columns if c != "gid"])
    met, number = pairs.select(F.struct(*pairs.columns).alias("pair")), {}
    packed = {}
    for side in "ij":
        ids = cut_lineage(asked[side] if asked else pairs.select(F.col(side).alias("gid")).distinct())
        number[side] = max(1, -(-ids.count() // size))
        block = F.pmod(F.xxhash64("gid"), F.lit(number[side])).alias(f"block_{side}")
        packed[side] = broadcast_small(graphs.join(ids, "gid", "left_semi").groupBy(block).agg(F.array_sort(F.collect_list(row)).alias(f"graphs_{side}")))
        met = met.withColumn(f"block_{side}", F.pmod(F.xxhash64(f"pair.{side}"), F.lit(number[side])))
    tasks = max(pairs.sparkSession.sparkContext.defaultParallelism, min(number["i"] * number["j"], BLOCK_TASKS))
    met = met.repartition(tasks, "block_i", "block_j").groupBy("block_i", "block_j").agg(F.collect_list("pair").alias("pairs"))
    for side in "ij":
        met = met.join(packed[side], f"block_{side}", "left")
    kept = ", ".join(f"{name} {kind}" for name, kind in pairs.dtypes)
    return met.drop("block_i", "block_j").mapInArrow(compare, f"{kept}, {found}")


def rows_of(batch: pa.RecordBatch, name: str, k: int) -> pa.StructArray:
    """The structs that row ``k`` lists in a column, or none."""
    column = batch.column(name)
    return column[k].values if column[k].is_valid else pa.array([], column.type.value_type)


def places(ids: pa.Array, known: np.ndarray) -> np.ndarray:
    """Where each of some ids stands among the sorted ``known`` ones; their number if it is null or not there."""
    asked = ids.fill_null(0).to_numpy()
    found = np.isin(asked, known) & ids.is_valid().to_numpy(zero_copy_only=False)
    return np.where(found, np.searchsorted(known, asked), len(known))
