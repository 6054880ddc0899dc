"""The prefix tree of conversations: which turns conversations share from their start, and what keeping them once saves.

Conversations are cut into shards by the order of their turns. A shard sorts its conversations as rows of a padded matrix
of turn numbers; where a row differs from the one above in any column so far, a node starts. Shards also get the last row
before them and the first one after them, so they know which of their nodes go on next door. Only those few are put
together afterwards; their sums add up, since every node and leaf is counted in one shard alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import staged

WIDTH = 16  # columns of the matrix sorted at once; deeper turns follow for the conversations that have them
NOBODY = np.iinfo(np.int64).max
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART = "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>, shard int"


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turns in order, as 128-bit digests of role and text, and text bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("item"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["item"].dataType)))
    items = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return items.select("conv_id", F.col("items.id").alias("path"), F.col("items.size").alias("sizes"))


def _digests(path: list[bytes], depth: int) -> list[bytes]:
    """A name for the node at every depth of a path, down to ``depth``."""
    found = hashlib.sha256()
    names = [found.digest()]
    for turn in path[:depth]:
        found.update(turn)
        names.append(found.digest())
    return names


class Level:
    """The nodes of one depth of a shard: row stretches of the sorted matrix, reduced."""

    def __init__(self, depth: int, members: np.ndarray, starts: np.ndarray, parent: np.ndarray, table: dict[str, np.ndarray], sizes: np.ndarray) -> None:
        side, conv, length = (table[c][members] for c in ("side", "conv", "length"))
        real = (side == 0).astype(np.int64)
        self.depth, self.parent = depth, parent
        self.n_convs = np.add.reduceat(real, starts)
        self.conv_id = np.minimum.reduceat(np.where(side == 0, conv, NOBODY), starts)
        self.begins = np.minimum.reduceat(side, starts) >= 0
        self.goes_on = np.maximum.reduceat(side, starts) > 0
        self.saved_tokens = (self.n_convs - self.begins * (self.n_convs > 0)) * sizes
        self.n_children, self.n_leaves, self.grows = (np.zeros(len(starts), np.int64) for _ in range(3))
        ended = ((length == depth) & (side == 0)).astype(np.int64)
        self.ends = pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.add.reduceat(ended, starts))].astype(np.int32), conv[ended > 0])
        self.borders = {int(side[at]): int(np.searchsorted(starts, at, "right")) - 1 for at in np.flatnonzero(side)}


def _levels(table: dict[str, np.ndarray], turns: np.ndarray, sizes: np.ndarray) -> list[Level]:
    first, length, side, conv = (table[c] for c in ("first", "length", "side", "conv"))
    rows = np.lexsort((conv, side))
    group = np.zeros(len(rows), np.int64)
    levels = [Level(0, rows, np.array([0]), np.array([0]), table, np.array([0]))]
    for left in range(0, int(length.max()), WIDTH):
        deep = length[rows] > left
        rows, group = rows[deep], group[deep]
        matrix = np.zeros((len(rows), WIDTH), np.int64)
        filled = np.arange(left, left + WIDTH) < length[rows, None]
        matrix[filled] = turns[(first[rows, None] + np.arange(left, left + WIDTH))[filled]]
        order = np.lexsort((conv[rows], side[rows], *matrix.T[::-1], group))
        rows, group, matrix = rows[order], group[order], matrix[order]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= group[1:] != group[:-1]
        begun = np.logical_or.accumulate(changed, axis=1)
        for column in range(min(WIDTH, int(length.max()) - left)):
            live = np.flatnonzero(matrix[:, column])
            starts = np.flatnonzero(begun[live, column])
            depth = left + column + 1
            levels.append(Level(depth, rows[live], starts, group[live][starts], table, sizes[first[rows[live][starts]] + depth - 1]))
            group[live] = np.cumsum(begun[live, column]) - 1
    return levels


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of one shard, and its share of those that neighbouring shards have too (these carry a name)."""
    path = shard["path"].combine_chunks()
    flat = path.flatten()
    names = np.frombuffer(b"".join(flat.to_pylist()), "S16")
    turns = np.unique(names, return_inverse=True)[1] + 1
    length = np.diff(path.offsets.to_numpy())
    table = {"first": np.cumsum(length) - length, "length": length, "side": shard["side"].to_numpy(), "conv": shard["conv_id"].to_numpy()}
    levels = _levels(table, turns, shard["sizes"].combine_chunks().flatten().to_numpy())
    for above, level in zip(levels[-2::-1], levels[:0:-1], strict=True):
        _count_leaves(level)
        np.add.at(above.n_children, level.parent, level.begins & (level.n_convs > 0))
        np.add.at(above.grows, level.parent, 1)
        np.add.at(above.n_leaves, level.parent, level.n_leaves)
        np.add.at(above.saved_tokens, level.parent, level.saved_tokens)
    _count_leaves(levels[0])
    borders = {int(side): _digests(path[int(row)].as_py(), len(levels)) for row, side in enumerate(table["side"]) if side}
    number, parts, above, above_names = shard["shard"][0], [], None, {}
    for level in levels:
        shared = {node: borders[side][level.depth] for side, node in level.borders.items()}
        kept = np.flatnonzero(level.n_convs)
        parent = level.parent[kept].tolist()
        split = [above_names.get(node) for node in parent]
        convs = [None if above is None or name else int(above.conv_id[node]) for node, name in zip(parent, split, strict=True)]
        columns = [pa.array([shared.get(node) for node in kept.tolist()], pa.binary()), pa.array(split, pa.binary()), pa.array(np.full(len(kept), level.depth)),
                   pa.array(level.conv_id[kept]), pa.array(convs, pa.int64()), *[pa.array(getattr(level, c)[kept]) for c in SUMS], level.ends.take(pa.array(kept)),
                   pa.array([number.as_py()] * len(kept), pa.int32())]
        parts.append(pa.table(columns, ["node", "parent", "depth", "conv_id", "parent_conv_id", *SUMS, "ends", "shard"]))
        above, above_names = level, shared
    return pa.concat_tables(parts)


def _count_leaves(level: Level) -> None:
    level.n_leaves += (level.grows == 0) & ~level.goes_on & (level.n_convs > 0)


def _ends_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, taken in piece by piece."""
    node, found, empty = None, hashlib.sha256(), True
    for batch in batches:
        for name, ends in zip(batch.column(0), batch.column(1), strict=True):
            if name.as_py() != node:
                if node is not None:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [found.hexdigest()]})
                node, found, empty = name.as_py(), hashlib.sha256(), True
            if len(ends):
                found.update(("" if empty else ",").encode() + ",".join(map(str, ends.as_py())).encode())
                empty = False
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [found.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (role and text of the first turns), from the empty one at depth 0.

    Columns: conv_id (smallest member), depth, parent_conv_id (that of the beginning one turn shorter), n_convs (members),
    n_children, n_leaves (beginnings below it, itself included, that no conversation continues), saved_tokens (bytes of
    last turns not kept again, summed over all beginnings below and itself) and ends_sha256 (checksum of the ids, in
    ascending order and joined by commas, of the conversations that end there).

    ``turns`` has conv_id, turn, role and text; turns go by number, null first, and equal numbers by content. A null role
    or text counts as empty; rows without conv_id are left out. ``conversations`` names ids that count even without turns.
    """
    paths = turn_paths(turns, conversations).filter("conv_id is not null")
    shards = staged(paths.repartitionByRange("path", "conv_id").withColumn("shard", F.spark_partition_id()), "conversations")
    place = F.struct("path", "conv_id", "sizes")
    edges = shards.groupBy("shard").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    ordered = Window.orderBy("shard")  # two rows per shard, whatever the shards hold
    near = edges.select("shard", F.lag("high").over(ordered).alias("before"), F.lead("low").over(ordered).alias("after"))
    borders = [near.filter(f"{row} is not null").select("shard", F.lit(side).alias("side"), f"{row}.conv_id", f"{row}.path", f"{row}.sizes")
               for side, row in ((-1, "before"), (1, "after"))]
    rows = shards.select("shard", F.lit(0).alias("side"), "conv_id", "path", "sizes").union(borders[0]).union(borders[1])
    nodes = staged(rows.groupBy("shard").applyInArrow(_shard_nodes, _PART), "trie")

    parts = nodes.filter("node is not null")
    hashed = parts.select("node", "ends", "shard").repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_ends_digest, "node binary, ends_sha256 string")
    shared = parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    whole = nodes.filter("node is null").withColumn("ends_sha256", F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256))
    below = whole.drop("node", "ends", "shard", "parent_conv_id").filter("parent is not null").unionByName(shared.join(hashed, "node").drop("node"))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.filter("parent is null").select(columns).union(below.join(above, "parent", "left").select(columns))
