"""The trie of shared conversation beginnings: one row per distinct sequence of first turns.

Conversations are sorted by their turns, so those with a common beginning lie side by side, and the lengths of
the beginnings that neighbours share (LCPs) describe the whole trie. A sparse table answers "smallest LCP between
two places" at once. Each candidate beginning searches it for the left and the right end of its members on its
own. Everything else follows from running sums over the sorted conversations.

Tasks work through blocks of the sorted conversations. What a beginning has in several blocks adds up
afterwards, so neither a first turn nor a whole conversation that very many share has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.sizes import broadcast_small
from tessera.llm.words import mix
from tessera.session import cut_lineage

BLOCK_TURNS = 200_000  # turns that are worked on at once; a longer conversation is a block of its own

_NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string")
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _sequences(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation the hashes and the byte lengths of its turns, in order."""
    turn = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("key"),
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("size"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["turn"].dataType)))
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))


def _common(a: Column, b: Column) -> Column:
    """How many turns two conversations share from the first on; -1 without a second conversation."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(a.isNull() | b.isNull(), -1).when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _sorted(sequences: DataFrame) -> DataFrame:
    """Conversations sorted over all partitions, with what each partition's ends share with its neighbours."""
    order = ["keys", "conv_id"]
    placed = cut_lineage(sequences.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}))
    ends = placed.groupBy("part").agg(F.min_by("keys", "place").alias("first"), F.max_by("keys", "place").alias("last"))
    by_part = Window.orderBy("part")  # one row per partition
    borders = ends.select("part", _common(F.lag("last").over(by_part), F.col("first")).alias("before"),
                          _common(F.col("last"), F.lead("first").over(by_part)).alias("after"))
    return placed.join(F.broadcast(borders), "part").select("conv_id", "keys", "sizes", "before", "after")


def neighbour_lcps(keys: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Of each conversation but the first, how many turns it shares with the one before it."""
    most = np.minimum(length[:-1], length[1:])
    pair = np.repeat(np.arange(len(most)), most)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(most) - most, most)
    differs = keys[start[:-1][pair] + turn] != keys[start[1:][pair] + turn]
    np.minimum.at(most, pair[differs], turn[differs])
    return most


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Level k has the smallest of each 2**k values in a row."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def extents(levels: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share at least ``depth`` turns with ``row``.

    ``levels`` is the sparse table of the LCPs, where value i belongs to rows i-1 and i and both ends are -1.
    """
    left, right = row.copy(), row.copy()
    for k in range(len(levels) - 1, -1, -1):
        step, level = 2**k, levels[k]
        at = left - step + 1
        left -= step * ((at >= 0) & (level[np.maximum(at, 0)] >= depth))
        at = right + 1
        right += step * ((at < len(level)) & (level[np.minimum(at, len(level) - 1)] >= depth))
    return left, right


def _smallest(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    k = np.log2(last - first + 1).astype(int)
    out = np.empty(len(first), levels[0].dtype)
    for level in np.unique(k):
        own = k == level
        out[own] = np.minimum(levels[level][first[own]], levels[level][last[own] - 2**level + 1])
    return out


def _block_nodes(block: pa.Table, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """What the conversations of one block add to each node of the trie.

    Nodes that also have members in another block get a ``key``, by which their parts are put together. For each
    conversation that ends at such a node there is a further row, with ``n_convs`` 0.
    """
    ids = block.column("conv_id").to_numpy()
    listed = block.column("keys").combine_chunks()
    length = listed.value_lengths().to_numpy().astype(np.int64)
    start = np.cumsum(length) - length
    keys = listed.flatten().to_numpy()
    upto = np.concatenate([[0], np.cumsum(block.column("sizes").combine_chunks().flatten().to_numpy())])
    last = len(ids) - 1

    inner = neighbour_lcps(keys, start, length)
    walls = np.concatenate([[-1], inner, [-1]])
    shared = np.concatenate([[before], inner, [after]])
    levels = sparse_table(walls)

    # candidates: every whole conversation, and what each two neighbours share
    row = np.concatenate([np.arange(len(ids)), np.arange(1, len(ids))])
    first, end = extents(levels, row, np.concatenate([length, inner]))
    spans = np.unique(first * (last + 1) + end)
    first, end = spans // (last + 1), spans % (last + 1)
    # members that share more than the next wider group stand for one node per turn in between
    outer = np.maximum(walls[first], walls[end + 1])
    deepest = np.where(first == end, length[first], _smallest(levels, np.minimum(first + 1, end), end))
    count = deepest - outer
    node_end = np.cumsum(count)
    group = np.repeat(np.arange(len(first)), count)
    depth = np.arange(len(group)) - np.repeat(node_end - count, count) + outer[group] + 1
    left, right = extents(levels, first, np.maximum(outer, 0))
    wider = np.searchsorted(spans, left * (last + 1) + right)
    parent = np.where(depth == outer[group] + 1, node_end[wider][group] - 1, np.arange(len(group)) - 1)
    parent[depth == 0] = -1

    l, r = first[group], end[group]
    continued, goes_on = (l == 0) & (before >= depth), (r == last) & (after >= depth)
    open_node = continued | goes_on
    leaf = np.concatenate([[0], np.cumsum(shared[1:] < length)])
    seen = upto[start + np.maximum(shared[:-1], 0)] - upto[start]  # bytes that a conversation shares with the one before
    seen_upto = np.cumsum(seen)
    above = upto[start[l] + np.maximum(depth - 1, 0)] - upto[start[l]]
    saved = seen_upto[r] - seen_upto[l] - (r - l) * above + continued * (seen[l] - above)
    children = np.bincount(parent[(parent >= 0) & ~continued], minlength=len(group))
    conv_id = _smallest(sparse_table(ids), first, end)[group]

    new = np.concatenate([[True], (inner != length[1:]) | (length[:-1] != length[1:])])
    copies_end = np.append(np.flatnonzero(new)[1:], last + 1)[np.cumsum(new) - 1]
    ends = (depth == deepest[group]) & (length[l] == depth)
    digests = np.full(len(group), _NO_ENDS, object)
    for k in np.flatnonzero(ends & ~open_node):
        digests[k] = hashlib.sha256(",".join(map(str, ids[l[k] : copies_end[l[k]]].tolist())).encode()).hexdigest()

    def prefix_keys(row: int) -> np.ndarray:
        own = keys[start[row] : start[row] + length[row]].view(np.uint64)
        place = np.arange(len(own), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        return np.concatenate([[np.uint64(0)], np.cumsum(mix(own + mix(place)), dtype=np.uint64)]).view(np.int64)

    key = np.zeros(len(group), np.int64)
    for row, own in ((0, l == 0), (last, l > 0)):
        of_row = prefix_keys(row)
        key[open_node & own] = of_row[depth[open_node & own]]
    open_parent = (parent >= 0) & open_node[parent]
    of_parent = pa.array(conv_id[parent], mask=(parent < 0) | open_parent)
    yield pa.RecordBatch.from_arrays([
        pa.array(conv_id), pa.array(depth), of_parent, pa.array(r - l + 1), pa.array(children), pa.array(leaf[r + 1] - leaf[l]),
        pa.array(saved), pa.array(digests, pa.string()), pa.array(key, mask=~open_node), pa.array(key[parent], mask=~open_parent),
    ], names=_FOUND)
    split = np.flatnonzero(ends & open_node)
    members = np.concatenate([np.arange(l[k], copies_end[l[k]]) for k in split]) if len(split) else np.zeros(0, np.int64)
    of = np.repeat(split, copies_end[l[split]] - l[split])
    none = pa.nulls(len(of), pa.int64())
    zero = pa.array(np.zeros(len(of), np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(ids[members]), pa.array(depth[of]), none, zero, zero, zero, zero,
                                      pa.nulls(len(of), pa.string()), pa.array(key[of]), none], names=_FOUND)


_FOUND = [*(column.split()[0] for column in _NODE.split(", ")), "key", "parent_key"]


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    turns, before = 0, None
    for batch in batches:
        if not len(batch):
            continue
        if before is None:
            before = batch.column("before")[0].as_py()
        if turns >= BLOCK_TURNS:
            two = [held[-1].column("keys")[-1].as_py(), batch.column("keys")[0].as_py()]
            length = np.array([len(x) for x in two])
            after = int(neighbour_lcps(np.array(sum(two, []), np.int64), np.array([0, length[0]]), length)[0])
            yield from _block_nodes(pa.Table.from_batches(held), before, after)
            held, turns, before = [], 0, after
        held.append(batch)
        turns += len(batch) + len(batch.column("keys").flatten())
    if held:
        yield from _block_nodes(pa.Table.from_batches(held), before, held[-1].column("after")[-1].as_py())


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come sorted, without holding more than one batch of them."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=["key", "depth", "digest"])

    for batch in batches:
        key, depth, ids = (batch.column(c).to_numpy() for c in ("key", "depth", "conv_id"))
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (depth[1:] != depth[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            if a == b:
                continue
            text = ",".join(map(str, ids[a:b].tolist())).encode()
            if node == (key[a], depth[a]):
                digest.update(b"," + text)
                continue
            if node:
                yield done()
            node, digest = (key[a], depth[a]), hashlib.sha256(text)
    if node:
        yield done()


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    A node's members are the conversations that begin with its turns; the root has no turn and all members.
    Columns: conv_id (smallest member), depth (turns), parent_conv_id (smallest member of the parent; null for the
    root), n_convs (members), n_children, n_leaves (nodes without children below it, or itself), saved_tokens
    (bytes of text that need not be stored or processed again below it, its own last turn included),
    ends_sha256 (SHA-256 of the ids of members without further turns, ascending, joined by commas).

    Turns are ordered by ``turn``, a null first, and equal ones by content. Null roles and texts count as empty, and
    a repeated row is a further turn. Rows without conv_id are left out. ``ids`` (conv_id) names conversations
    that count even if they have no turn. Without any conversation there is no row, not even a root. Other columns are
    ignored. Turns are compared by 64-bit hashes, and those of one conversation must fit into a task.
    """
    found = cut_lineage(_sorted(_sequences(turns, ids)).mapInArrow(_nodes, f"{_NODE}, key bigint, parent_key bigint"))
    parts = found.where("key is not null")
    ended = (parts.where("n_convs = 0").select("key", "depth", "conv_id").repartition("key", "depth")
             .sortWithinPartitions("key", "depth", "conv_id").mapInArrow(_digests, "key bigint, depth bigint, digest string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    split = broadcast_small(
        parts.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *sums)
        .join(ended, ["key", "depth"], "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(_NO_ENDS))).drop("digest"))
    columns = [c for c in _FOUND if c not in ("key", "parent_conv_id")]
    nodes = found.where("key is null").select(*columns, "parent_conv_id").union(
        split.select(*columns, F.lit(None).cast("bigint")))
    parents = split.select(F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("of_split"))
    return nodes.join(parents, ["parent_key", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "of_split").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256")
