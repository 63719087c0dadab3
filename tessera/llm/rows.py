"""Tell the rows of a document table apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(*columns: str) -> Column:
    """``doc_id`` with a hash of the given columns. Equal for equal rows only, also where doc_ids repeat or are null."""
    return F.struct("doc_id", F.xxhash64(*columns).alias("content"))
