"""Broadcasts and numbers of tasks that depend on the measured size of a table, never on a guess about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import cut_lineage

# Largest table, in bytes of its values, that is sent whole to every executor.
BROADCAST_BYTES = 64 * 1024 * 1024


def _value_bytes(value: F.Column, kind: T.DataType) -> F.Column:
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, T.StructType):
        return sum((_value_bytes(value[f.name], f.dataType) for f in kind), F.lit(0))
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.ArrayType)):
            total = F.aggregate(value, F.lit(0).cast("bigint"), lambda n, x: n + _value_bytes(x, kind.elementType))
            return F.coalesce(total, F.lit(0))
        return 8 * F.coalesce(F.greatest(F.size(value), F.lit(0)), F.lit(0))
    return F.lit(8)


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether the values of ``df`` take at most ``limit`` bytes."""
    row = sum((_value_bytes(F.col(f.name), f.dataType) for f in df.schema), F.lit(16))
    return (df.agg(F.sum(row)).first()[0] or 0) <= limit


def broadcast_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` computed once and written down; marked for broadcast if it is small."""
    held = cut_lineage(df)
    return F.broadcast(held) if fits_broadcast(held, limit) else held


def spread(df: DataFrame, keys: list[str], task_rows: int) -> DataFrame:
    """``df`` dealt out by ``keys`` to a task for every ``task_rows`` rows, and to one per core at least.

    For rows that take little space but much time: left alone, Spark joins them into few tasks.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.count() // task_rows), *keys)
