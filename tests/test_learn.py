import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.ranking import global_positions


def test_global_positions(spark):
    df = spark.range(0, 1000).withColumn("k", F.xxhash64("id"))
    got = sorted((r.k, r.position) for r in global_positions(df, ["k", "id"], n_parts=7).collect())
    assert [p for _, p in got] == list(range(1000))
