"""The trie of all conversations' openings: who shares how much, and what sharing would save.

A node stands for an opening, that is a sequence of turns with which at least one
conversation starts. Conversations are sorted by their turns into shards, so the
members of a node lie next to each other. A node whose members all lie in one
shard is finished there. Only openings shared by the last conversation of a shard
and the first of the next can have members in several: they are the skeleton, as
deep as neighbouring shards agree. Every task is told those depths and counts a
skeleton node, as a child or a saving, only where its members begin. All figures
of its parts can then simply be added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turns that one task holds, on average.
SHARD_TURNS = 250_000
# Copies of a conversation come in lots of this many ids, in the order of ids.
LOT_IDS = 512
NO_ID = (1 << 63) - 1

NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
SUMMED = ("n_convs", "n_children", "n_leaves", "saved_tokens")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def gather(messages: DataFrame) -> DataFrame:
    """Conversations ``conv_id, turns`` from rows ``conv_id, turn, role, text``.

    Turns are in order, those without a number first, equal ones by role and
    text. Null roles and texts are empty. A conversation has to fit a row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def sorted_shards(conversations: DataFrame) -> DataFrame:
    """Distinct sequences of turns with their members' ids, range-partitioned and sorted.

    Equal conversations are brought together in lots before anything is sorted,
    and all lots of a sequence lie in one shard.
    """
    turn = lambda t: F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    lots = (conversations
            .select("conv_id", F.transform("turns", turn).alias("path"),
                    F.transform("turns", lambda t: F.length(t["text"])).alias("chars"))
            .groupBy("path", "chars", F.floor(F.col("conv_id") / LOT_IDS).alias("lot"))
            .agg(F.count(F.lit(1)).alias("members"), F.coalesce(F.min("conv_id"), F.lit(NO_ID)).alias("least"),
                 F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .checkpoint())
    turns = lots.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    return (lots.repartitionByRange(turns // SHARD_TURNS + 1, "path").sortWithinPartitions("path", "lot")
            .withColumn("shard", F.spark_partition_id()).checkpoint())


def shared_depths(shards: DataFrame) -> dict[int, int]:
    """How many turns the first conversation of each shard shares with the last one before the shard.

    -1 for the first shard. One number per shard, whatever its size.
    """
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = F.lag("last").over(Window.orderBy("shard"))
    differs = F.zip_with("first", "before", lambda a, b: ~a.eqNullSafe(b))
    depth = F.array_position(F.concat(differs, F.array(F.lit(True))), True) - 1
    rows = ends.withColumn("before", before).select("shard", F.coalesce(depth, F.lit(-1)).alias("depth")).collect()
    return {r["shard"]: r["depth"] for r in rows}


class Shard:
    """The nodes that one shard's sorted conversations pass through, parents before children."""

    def __init__(self, shared_before: int, shared_after: int):
        self.shared_before, self.shared_after = shared_before, shared_after
        self.up, self.depth, self.digest, self.chars = [-1], [0], [b""], [0]
        self.members, self.least, self.ends = [0], [NO_ID], {}
        self.path, self.branch = None, [0]

    def add(self, path: list[bytes], chars: list[int], members: int, least: int, ids: str) -> None:
        if self.path is None:
            self.first_path = path
        if path != self.path:
            shared = next((i for i, (a, b) in enumerate(zip(path, self.path or [])) if a != b),
                          min(len(path), len(self.path or [])))
            del self.branch[shared + 1:]
            for depth in range(shared, len(path)):
                self.up.append(self.branch[-1])
                self.branch.append(len(self.depth))
                self.depth.append(depth + 1)
                self.digest.append(path[depth])
                self.chars.append(chars[depth])
                self.members.append(0)
                self.least.append(NO_ID)
            self.path = path
        end = self.branch[-1]
        self.members[end] += members
        self.least[end] = min(self.least[end], least)
        if ids:
            if end in self.ends:
                self.ends[end].update(b",")
            self.ends.setdefault(end, hashlib.sha256()).update(ids.encode())

    def nodes(self) -> pa.RecordBatch:
        """All nodes with their subtrees' figures; ``node`` is filled for those of the skeleton."""
        size = len(self.depth)
        begun_before = set(range(min(len(self.first_path), self.shared_before) + 1))  # the first branch is made first
        skeleton = begun_before | set(self.branch[:self.shared_after + 1])
        children, leaves, saved, inner = [0] * size, [0] * size, [0] * size, [False] * size
        for node in range(size - 1, -1, -1):
            begins = node not in begun_before
            if not inner[node] and node not in skeleton:
                leaves[node] = 1
            saved[node] += self.chars[node] * (self.members[node] - begins)
            if (up := self.up[node]) >= 0:
                inner[up] = True
                self.members[up] += self.members[node]
                self.least[up] = min(self.least[up], self.least[node])
                children[up] += begins
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        names = {}
        for node in sorted(skeleton):  # a skeleton node's parent is one too, and comes first
            names[node] = hashlib.sha256(names.get(self.up[node], b"") + self.digest[node]).digest()
        known = lambda ids: [None if i == NO_ID else i for i in ids]
        return pa.RecordBatch.from_arrays([
            pa.array([names.get(node) for node in range(size)], pa.binary()),
            pa.array([names.get(up) for up in self.up], pa.binary()),
            pa.array(known(self.least), pa.int64()), pa.array(self.depth, pa.int64()),
            pa.array(known(NO_ID if up < 0 or up in names else self.least[up] for up in self.up), pa.int64()),
            *[pa.array(column, pa.int64()) for column in (self.members, children, leaves, saved)],
            pa.array([self.ends[node].hexdigest() if node in self.ends else None for node in range(size)], pa.string()),
        ], [field.split()[0] for field in NODES.split(", ")])


def build(conversations: DataFrame) -> DataFrame:
    """One row per node, from the root, which has no turns and every conversation as a member.

    ``conversations`` has ``conv_id`` (long) and ``turns``, an array of structs
    ``role, text`` without nulls; a conversation without turns ends at the root.
    A node is named by its least member ``conv_id`` and its ``depth`` in turns.
    ``parent_conv_id`` is its parent's ``conv_id``, null for the root; ``n_convs``
    counts members, ``n_children`` the next turns, ``n_leaves`` the nodes of its
    subtree without a next turn. ``saved_tokens`` is what storing the subtree's
    turns once would save: for each node its last text's characters, times its
    members but one. ``ends_sha256`` hashes the ids of the conversations that end
    there, ascending, joined by commas. Repeated ids count as often as they
    occur; members without an id are counted, but listed nowhere. No
    conversations give no nodes.
    """
    shards = sorted_shards(conversations)
    depths = shared_depths(shards)
    order = sorted(depths)
    after = {shard: depths[following] for shard, following in zip(order, order[1:])}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("shard", "path", "chars", "members", "least", "ids")]):
                shard = shard or Shard(depths[row[0]], after.get(row[0], -1))
                shard.add(*row[1:])
        if shard:
            yield shard.nodes()

    nodes = shards.mapInArrow(walk, NODES).checkpoint()
    skeleton = (nodes.filter("node IS NOT NULL").groupBy("node", "parent", "depth")
                .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMMED],
                     F.max("ends_sha256").alias("ends_sha256")))
    finished = nodes.filter("node IS NULL")
    # Nodes below the skeleton learn their parent's name only now; the others do not need the join.
    below = finished.filter("parent IS NOT NULL").drop("parent_conv_id").unionByName(skeleton)
    named = below.join(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")),
                       "parent", "left")
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return finished.filter("parent IS NULL").select(*RESULT[:-1], ends).unionByName(named.select(*RESULT[:-1], ends))
