"""Deal documents into equally large shards so that linked ones stay together, by balanced label propagation.

Documents with equal texts are linked. Every document starts with a shard drawn from its id. In each round, linked
documents move to the shard that most of their neighbours are in, among those with room for all of them. Each shard
lets the largest groups in first, until its quota is used up, and smaller groups wait as long as a larger one was turned
away. Who was turned away looks for another shard in the next round. Rounds end when no group that waits fits anywhere.
If some group is left over, the rounds are run again from other labels, and the outcome that tears fewest groups counts.
What is left, documents without links and groups that are too large, then fills the shards up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.ranking import global_positions
from tessera.functions.sizes import broadcast_small
from tessera.session import cut_lineage

SHARDS = 16
ATTEMPTS = 5  # at finding a shard for every group
LOTS = 64  # groups of one size are let in by so many lots in the first round, and by smaller ones later


def _choice(rooms: list[int], turn: int, attempt: int) -> Column:
    """The shard with room for the whole group that holds most of its documents; null if there is none.

    From the second attempt on, a group starts in a shard of its own choice.
    """
    choices = F.transform("labels", lambda n, s: F.struct(
        (n if attempt == 0 else F.lit(0)).alias("n"), F.xxhash64("group", s, F.lit(turn), F.lit(attempt)).alias("tie"), s.alias("shard")))
    return F.array_max(F.filter(choices, lambda c: F.get(F.lit(rooms), c["shard"]) >= F.col("members")))["shard"]


def propagate_labels(groups: DataFrame, rooms: list[int], attempt: int = 0) -> tuple[DataFrame, list[int]]:
    """(group, shard) of every group that ends up whole in one shard, and the rooms that are left.

    ``groups`` has group, members and labels (how many members each shard has at the start).
    """
    rooms, lots, turn, settled = list(rooms), LOTS, 0, None
    waiting = groups
    while True:
        lot = F.pmod(F.xxhash64("group", F.lit(turn), F.lit("lot")), F.lit(lots))
        asking = waiting.withColumns({"shard": _choice(rooms, turn, attempt), "lot": lot}).where("shard is not null")
        asked = asking.groupBy("shard", "members", "lot").agg((F.count("*") * F.col("members")).alias("rows"))
        largest_first = Window.partitionBy("shard").orderBy(F.desc("members"), "lot")
        asked = cut_lineage(asked.withColumn("fits", F.sum("rows").over(largest_first) <= F.get(F.lit(rooms), F.col("shard"))))
        turned_away = asked.where("NOT fits").agg(F.max("members")).first()[0] or 0
        moves = asked.where("fits").where(F.col("members") >= turned_away).select("shard", "members", "lot", F.lit(True).alias("moves"))
        after = cut_lineage(asking.join(F.broadcast(moves), ["shard", "members", "lot"], "left"))
        moved = after.where("moves").select("group", "shard", "members")
        settled = moved if settled is None else settled.union(moved)
        for row in moved.groupBy("shard").agg(F.sum("members").alias("n")).collect():  # one row per shard
            rooms[row.shard] -= row.n
        waiting = after.where("moves is null").select("group", "members", "labels")
        if waiting.isEmpty():
            return settled.select("group", "shard"), rooms
        lots, turn = min(8 * lots, 2**40), turn + 1


def _cut(members: list[int], rooms: list[int]) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """Ranges of rows (begin, end, shard, first slot) for groups that no shard can hold, and the rooms that are left."""
    ranges, rooms, full, at = [], list(rooms), list(rooms), 0
    for left in members:
        while left:
            wide = [s for s in range(len(rooms)) if rooms[s] >= left]
            s = min(wide, key=rooms.__getitem__) if wide else max(range(len(rooms)), key=rooms.__getitem__)
            n = min(left, rooms[s])
            ranges.append((at, at + n, s, full[s] - rooms[s]))
            at, left, rooms[s] = at + n, left - n, rooms[s] - n
    return ranges, rooms


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard, slot.

    Row counts of the shards differ by one at most, and ``slot`` numbers each shard's rows from 0 without a
    gap. ``size`` is the text's length in UTF-8 plus 1. A null text counts as empty, and empty texts are linked like other
    equal ones. A group larger than a shard fills several. Repeated rows are linked like other equal texts, and a null
    doc_id is one more id. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    label = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards))
    groups = rows.groupBy("group").agg(F.count("*").alias("members"), F.array(*[F.count_if(label == s) for s in range(shards)]).alias("labels"))
    groups = cut_lineage(groups.where("members > 1"))
    total = rows.count()
    sizes = [(total + s) // shards for s in range(shards)]
    vast = groups.where(F.col("members") > max(sizes)).select("members", "group").collect()  # fewer than there are shards
    vast.sort(reverse=True)
    ranges, free = _cut([g.members for g in vast], sizes)
    groups = groups.where(F.col("members") <= max(sizes))
    n_groups, outcomes = groups.count(), []
    for attempt in range(ATTEMPTS):
        settled, rooms = propagate_labels(groups, free, attempt)
        outcomes.append((n_groups - settled.count(), attempt, settled, rooms))
        if not outcomes[-1][0]:
            break
    _, _, settled, rooms = min(outcomes, key=lambda outcome: outcome[:2])
    placed = cut_lineage(rows.join(broadcast_small(settled), "group", "left"))

    first, moved, at = [], 0, sum(g.members for g in vast)
    for s in range(shards):
        cut, together = sizes[s] - free[s], free[s] - rooms[s]
        first.append((s, cut - moved))
        ranges.append((at, at + rooms[s], s, cut + together))
        moved, at = moved + together, at + rooms[s]
    spark, parts = docs.sparkSession, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["doc_id", "size", "text_crc32", "shard"]
    whole = global_positions(placed.where("shard is not null"), ["shard", "group", "doc_id"], n_parts=parts).join(
        F.broadcast(spark.createDataFrame(first, "shard int, shift long")), "shard").select(*columns, (F.col("position") + F.col("shift")).alias("slot"))
    rank = F.lit(len(vast))
    for k, g in enumerate(vast):
        rank = F.when(F.col("group") == g.group, k).otherwise(rank)
    rest = global_positions(placed.where("shard is null").drop("shard").withColumn("rank", rank), ["rank", "group", "doc_id"], n_parts=parts)
    fill = F.broadcast(spark.createDataFrame(ranges, "begin long, end long, shard int, slot long"))
    return whole.union(rest.join(fill, (rest["position"] >= fill["begin"]) & (rest["position"] < fill["end"])).select(
        *columns, (F.col("slot") + F.col("position") - F.col("begin")).alias("slot")))
