"""A prefix trie of conversations: which openings are shared, by how many.

Conversations are sorted by their turns and dealt to shards at splitters, which
are conversations themselves. All that begin alike stand side by side, so a
shard finishes every trie node on its own except those on the path of one of its
two splitters. These nodes, prefixes of splitters, form the skeleton: each shard
adds up its part of them, and the parts are added up across shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.sources.files import stored

TURN = 16  # bytes of a turn in a path
NO_ENDS = hashlib.sha256().hexdigest()
IDS_PER_ROW = 50_000

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
# ``skeleton`` is set for parts of a skeleton node, ``above`` for nodes below one;
# ``ids`` rows list conversations that end at a skeleton node
PART = NODE + ", skeleton int, above int, shard int, ids string"


@dataclass
class Skeleton:
    """The trie of all splitters' paths. ``nodes[i][d]`` numbers the node at
    depth ``d`` of splitter ``i``."""

    splitters: list[tuple[bytes, int]]
    nodes: list[list[int]] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)

    def add(self, path: bytes, sizes: list[int]) -> None:
        before = self.nodes[-1] if self.nodes else []
        shared = shared_turns(self.splitters[len(self.nodes) - 1][0], path) if self.nodes else -1
        own = before[: shared + 1]
        for depth in range(len(own), len(path) // TURN + 1):
            self.parents.append(own[-1] if own else -1)
            self.sizes.append(sizes[depth - 1] if depth else 0)
            self.depths.append(depth)
            own.append(len(self.parents) - 1)
        self.nodes.append(own)


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN: middle * TURN] == b[low * TURN: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass(slots=True)
class Node:
    size: int  # characters of the last text
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None
    waiting: list = field(default_factory=list)  # children that lack this node's id


class Shard:
    """Turns the sorted conversations between two splitters into nodes."""

    def __init__(self, number: int, skeleton: Skeleton):
        self.number, self.rows = number, []
        sides = [i for i in (number - 1, number) if 0 <= i < len(skeleton.splitters)]
        self.sides = [(skeleton.splitters[i][0], skeleton.nodes[i]) for i in sides]
        self.open: list[Node] = []
        self.path = b""

    def add(self, path: bytes, conv_id: int, sizes: list[int]) -> None:
        shared = shared_turns(self.path, path) if self.open else -1
        self.close(shared + 1)
        if len(self.open) <= len(path) // TURN:
            known = [(shared_turns(p, path), nodes) for p, nodes in self.sides]
            for depth in range(len(self.open), len(path) // TURN + 1):
                number = next((nodes[depth] for last, nodes in known if depth <= last), None)
                self.open.append(Node(sizes[depth - 1] if depth else 0, number))
        self.path, node = path, self.open[-1]
        node.n_convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(conv_id, node.conv_id)
        self.end_at(node, conv_id)

    def end_at(self, node: Node, conv_id: int) -> None:
        """Note that a conversation ends here; they come in order of their ids."""
        if node.skeleton is None:
            if node.ends is None:
                node.ends = hashlib.sha256(str(conv_id).encode())
            else:
                node.ends.update(f",{conv_id}".encode())
            return
        node.ends = node.ends or []
        node.ends.append(conv_id)
        if len(node.ends) == IDS_PER_ROW:
            self.list_ends(node)

    def list_ends(self, node: Node) -> None:
        if node.ends:
            self.rows.append((node.ends[0], *[None] * 7, node.skeleton, None, self.number,
                              ",".join(map(str, node.ends))))
            node.ends = []

    def close(self, depth: int) -> None:
        """Finish all open nodes from ``depth`` on."""
        while len(self.open) > depth:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            if above:
                above.n_convs += node.n_convs
                above.conv_id = (node.conv_id if above.conv_id is None
                                 else min(above.conv_id, node.conv_id))
            if node.skeleton is not None:
                self.list_ends(node)
                self.rows.append((node.conv_id, len(self.open), None, node.n_convs, node.n_children,
                                  node.n_leaves, node.saved, None, node.skeleton, None, self.number, None))
                continue
            leaves = node.n_leaves or 1
            saved = node.saved + (node.n_convs - 1) * node.size
            row = [node.conv_id, len(self.open), None, node.n_convs, node.n_children, leaves, saved,
                   node.ends.hexdigest() if node.ends else NO_ENDS, None, None, self.number, None]
            for child in node.waiting:
                child[2] = node.conv_id
                self.rows.append(child)
            if above:
                above.n_children += 1
                above.n_leaves += leaves
                above.saved += saved
            if above and above.skeleton is None:
                above.waiting.append(row)
            else:
                row[9] = above.skeleton if above else None
                self.rows.append(row)


def conversation_paths(conversations: DataFrame, conv_id: str, turns: str) -> DataFrame:
    """``conv_id``, ``path`` (a digest of role and text for each turn, one after
    the other) and ``sizes`` (characters of each text)."""
    def digest(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))

    said = F.coalesce(F.col(turns), F.array())
    return conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("bigint").alias("conv_id"),
        F.unhex(F.array_join(F.transform(said, digest), "")).alias("path"),
        F.transform(said, lambda t: F.coalesce(F.length(t["text"]), F.lit(0))).alias("sizes"))


def choose_splitters(paths: DataFrame, per_shard: int, max_shards: int, max_bytes: int) -> Skeleton:
    """Splitters at about equal distances, judged by some 32 conversations a
    shard; fewer of them if their paths would pass ``max_bytes``."""
    rows = paths.count()
    shards = min(max_shards, -(-rows // per_shard))
    if shards < 2:
        return Skeleton([])
    step = max(1, rows // (32 * shards))
    some = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(step)) == 0)
    sample = sorted((bytes(r["path"]), r["conv_id"], r["sizes"]) for r in some.collect())
    every = max(1, len(sample) // shards)
    chosen = sample[every - 1:: every][: shards - 1]
    while sum(len(path) for path, _, _ in chosen) > max_bytes:
        chosen = chosen[1::2]
    skeleton = Skeleton([(path, conv_id) for path, conv_id, _ in chosen])
    for path, _, sizes in chosen:
        skeleton.add(path, sizes)
    return skeleton


def _shard_parts(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Nodes and parts of skeleton nodes from every shard."""
    held = paths.sparkSession.sparkContext.broadcast(skeleton)
    fields = [f.strip().split()[0] for f in PART.split(",")]
    types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in PART.split(",")])

    def place(batches):
        splitters = held.value.splitters
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            shards = pa.array([bisect_left(splitters, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], [*batch.schema.names, "shard"])

    def build(batches):
        shard = None
        for batch in batches:
            for number, path, conv_id, sizes in zip(*(batch[c].to_pylist() for c in (
                    "shard", "path", "conv_id", "sizes")), strict=True):
                if shard is None or shard.number != number:
                    done, shard = shard, Shard(number, held.value)
                    if done:
                        done.close(0)
                        shard.rows = done.rows
                shard.add(path, conv_id, sizes)
            yield from flush(shard)
        if shard:
            shard.close(0)
            yield from flush(shard)

    def flush(shard):
        if shard and shard.rows:
            columns = zip(*shard.rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], fields)
            shard.rows = []

    placed = paths.mapInArrow(place, "conv_id bigint, path binary, sizes array<int>, shard int")
    dealt = placed.repartitionById(len(skeleton.splitters) + 1, "shard")
    return dealt.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(build, PART)


def _digest_of_ids(parts: DataFrame) -> dict[int, str]:
    """SHA-256 of all ids that end at each skeleton node. A digest must read its
    ids in order, so each node's lists stream through one task, a row at a time."""
    def run(batches):
        node, digest = None, None
        for batch in batches:
            for number, ids in zip(batch["skeleton"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if number == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    yield row(node, digest)
                node, digest = number, hashlib.sha256(ids.encode())
        if digest:
            yield row(node, digest)

    def row(node, digest):
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "digest": [digest.hexdigest()]})

    lists = parts.where("ids IS NOT NULL").select("skeleton", "shard", "conv_id", "ids")
    ordered = lists.repartition("skeleton").sortWithinPartitions("skeleton", "shard", "conv_id")
    return {r["node"]: r["digest"]
            for r in ordered.select("skeleton", "ids").mapInArrow(run, "node int, digest string").collect()}


def _finished_skeleton(parts: DataFrame, skeleton: Skeleton) -> pd.DataFrame:
    """Whole skeleton nodes from the parts of all shards, deepest first, so that
    each hands its totals up."""
    sums = parts.where("skeleton IS NOT NULL AND ids IS NULL").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    ).toPandas().set_index("skeleton").sort_index()
    conv_id, n_convs, children, leaves, saved = (sums[c].tolist() for c in sums.columns)
    for node in sorted(range(len(conv_id)), key=skeleton.depths.__getitem__, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (n_convs[node] - 1) * skeleton.sizes[node]
        above = skeleton.parents[node]
        if above >= 0:
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    ends = _digest_of_ids(parts)
    parents = [conv_id[p] if p >= 0 else None for p in skeleton.parents]
    return pd.DataFrame({
        "conv_id": conv_id, "depth": skeleton.depths, "parent_conv_id": pd.array(parents, "Int64"),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [ends.get(i, NO_ENDS) for i in range(len(conv_id))]})


def conversation_trie(conversations: DataFrame, *, conv_id: str = "conv_id", turns: str = "turns",
                      per_shard: int = 20_000, max_shards: int = 4096,
                      max_skeleton_bytes: int = 64_000_000) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0).

    ``turns`` is an array of (role, text) in order; null arrays, roles and texts
    count as empty. Rows with a null id are left out; a repeated id counts once
    for each row. ``conv_id`` is the smallest id of the conversations that start
    this way and names the node together with ``depth``; ``n_convs`` counts
    them, ``n_children`` the different next turns, ``n_leaves`` the nodes
    without one from here on down. ``saved_tokens`` is the characters that
    storing shared turns once saves from here on down, ``ends_sha256`` a digest
    of the ids that end here, ascending and joined by commas. No rows for no
    conversations.

    Shards hold about ``per_shard`` conversations each, even if all are alike, as
    splitters tell equal conversations apart by their ids. Only the skeleton is
    broadcast and reaches the driver; its size is bounded by
    ``max_skeleton_bytes`` of splitter paths.
    """
    paths = stored(conversation_paths(conversations, conv_id, turns), "conversation-paths")
    skeleton = choose_splitters(paths, per_shard, max_shards, max_skeleton_bytes)
    parts = stored(_shard_parts(paths, skeleton), "conversation-nodes")
    names = [f.strip().split()[0] for f in NODE.split(",")]
    nodes = parts.where("skeleton IS NULL")
    if not skeleton.splitters:
        return nodes.select(*names)
    finished = _finished_skeleton(parts, skeleton)
    spark = conversations.sparkSession
    above = spark.createDataFrame(
        [(i, int(c)) for i, c in enumerate(finished["conv_id"])], "above int, above_conv_id bigint")
    named = nodes.join(F.broadcast(above), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    rows = [tuple(None if v is pd.NA else v for v in r) for r in finished.astype(object).itertuples(index=False)]
    return named.select(*names).union(spark.createDataFrame(rows, NODE))
