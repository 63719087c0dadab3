"""Replace redirecting resources of a knowledge graph by those they finally lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.sizes import broadcast_small
from tessera.session import cut_lineage

REDIRECT = "/wikiPageRedirects"


def final_resources(triples: DataFrame) -> DataFrame:
    """(uri, final): where each redirecting resource leads in the end.

    A resource with several redirects follows the smallest. A way that runs into a circle ends at the circle's
    smallest value. Each round doubles the steps known from every resource, so long ways need few rounds.
    """
    ways = triples.where(F.endswith("predicate", F.lit(REDIRECT))).groupBy(F.col("subject").alias("uri")).agg(F.min("object").alias("far"))
    ways = cut_lineage(ways.withColumn("least", F.col("uri")))  # the smallest value on the way to far, that one excluded
    steps, enough = 1, None
    while True:
        onward = ways.select(F.col("uri").alias("far"), F.col("far").alias("further"), F.col("least").alias("then"))
        met = cut_lineage(ways.join(onward, "far", "left"))
        moving = met.where("further is not null").count()
        # a way that ends has at most as many steps left as there are resources that still move
        enough = steps + moving if enough is None else min(enough, steps + moving)
        if not moving or steps >= enough:
            return met.select("uri", F.coalesce("then", "far").alias("final"))
        ways = met.select("uri", F.coalesce("further", "far").alias("far"), F.least("least", "then").alias("least"))
        steps *= 2


def canonical_triples(triples: DataFrame) -> DataFrame:
    """The distinct triples without redirects, with subjects and objects replaced by their final resources."""
    final = broadcast_small(final_resources(triples))
    out = triples.where(~F.endswith("predicate", F.lit(REDIRECT))).select("subject", "predicate", "object")
    for end in ("subject", "object"):
        out = out.join(final.select(F.col("uri").alias(end), "final"), end, "left").withColumn(end, F.coalesce("final", end)).drop("final")
    return out.select("subject", "predicate", "object").distinct()
