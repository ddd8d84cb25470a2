"""The trie of conversations that begin alike.

A conversation is the path of its turns, and every sequence of first turns is a
node.  Paths are sorted over shards by splitters, a sample of the paths
themselves.  A node whose conversations lie in several shards is a prefix of a
splitter, so the trie of the splitters, the skeleton, is all that shards need to
know of each other: it goes to every task, each sorted shard finishes all of its
other nodes alone, and partial sums of the skeleton's nodes are added up.

Turns travel as 16-byte digests with their length, never as text.  A task holds
the open path and the nodes that wait for their parent, however many
conversations are the same.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, scratch_tables

DIGEST = 16
TURNS_PER_SHARD = 200_000
SAMPLES_PER_SHARD = 8
SPLITTER_TURNS = 64  # longer splitters are cut; any path can split
IDS_PER_BLOCK = 4096

_NODE = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved long"
# Finished nodes have a parent_conv_id or, below the skeleton, a parent; nodes of
# the skeleton have a key, and blocks of the ids that end there.
_SHARD = f"key binary, parent binary, parent_conv_id long, {_NODE}, length long, shard long, block long, ends string"
_SCHEMA = pa.schema([
    ("key", pa.binary()), ("parent", pa.binary()), ("parent_conv_id", pa.int64()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved", pa.int64()), ("length", pa.int64()), ("shard", pa.int64()), ("block", pa.int64()), ("ends", pa.string()),
])


class _Node:
    """A node on the open path of a shard."""

    def __init__(self, length: int, key: bytes | None):
        self.length, self.key = length, key
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = self.block = 0
        self.waiting: list[tuple] = []
        self.ids: list[str] = []
        self.ends = hashlib.sha256()
        self.any_ends = False

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def take_ids(self) -> str:
        text, self.ids = ",".join(self.ids), []
        return text


class _Shard:
    """Finishes the nodes of one shard, whose paths arrive in order."""

    def __init__(self, shard: int, skeleton: set[bytes]):
        self.shard, self.skeleton = shard, skeleton
        self.path, self.open = b"", [_Node(0, b"")]

    def insert(self, path: bytes, conv_id: int, lengths: list[int]) -> Iterator[tuple]:
        shared = 0
        while shared < min(len(path), len(self.path)) and path[shared : shared + DIGEST] == self.path[shared : shared + DIGEST]:
            shared += DIGEST
        yield from self.close(shared // DIGEST)
        for depth in range(len(self.open), len(path) // DIGEST + 1):
            # Beyond the skeleton no node can return to it.
            inside = self.open[-1].key is not None and path[: depth * DIGEST] in self.skeleton
            self.open.append(_Node(lengths[depth - 1], path[: depth * DIGEST] if inside else None))
        self.path, node = path, self.open[-1]
        node.add(conv_id, 1)
        node.ids.append(str(conv_id))
        if len(node.ids) == IDS_PER_BLOCK:
            yield from self._end_block(node)

    def _end_block(self, node: _Node) -> Iterator[tuple]:
        if node.ids and node.key is not None:
            yield (node.key, *[None] * 9, self.shard, node.block, node.take_ids())
            node.block += 1
        elif node.ids:
            node.ends.update((("," if node.any_ends else "") + node.take_ids()).encode())
            node.any_ends = True

    def close(self, depth: int) -> Iterator[tuple]:
        """Finishes the open nodes below a depth."""
        while len(self.open) > depth + 1:
            node = self.open.pop()
            yield from self._finish(node, len(self.open), self.open[-1])

    def close_all(self) -> Iterator[tuple]:
        yield from self.close(0)
        yield from self._finish(self.open[0], 0, None)

    def _finish(self, node: _Node, depth: int, parent: _Node | None) -> Iterator[tuple]:
        yield from self._end_block(node)
        if parent is not None:
            parent.add(node.conv_id, node.n_convs)
        sums = (node.n_convs, node.n_children)
        if node.key is not None:
            yield (node.key, None, None, depth, node.conv_id, *sums, node.n_leaves, node.saved, node.length, None, None, None)
            return
        leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.length
        for child in node.waiting:
            yield (None, None, node.conv_id, *child)
        done = (depth, node.conv_id, *sums, leaves, saved, None, None, None, node.ends.hexdigest())
        parent.n_children += 1
        parent.n_leaves += leaves
        parent.saved += saved
        if parent.key is None:
            parent.waiting.append(done)
        else:
            yield (None, parent.key, None, *done)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest per key over its blocks of ids, which arrive in order."""
    current, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends"])

    for batch in batches:
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if key != current:
                if current is not None:
                    yield row()
                current, digest = key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if current is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, shards: int | None = None) -> DataFrame:
    """Every node of the trie.

    ``turns`` has ``conv_id``, ``turn`` (NULL first; equal ones in the order of
    a digest), ``role`` and ``text``, where NULL is empty.  ``conversations``
    names further ``conv_id``, which may have no turns: they belong to the root.
    Rows without a ``conv_id`` are left out, repeated turns count as turns, and
    other columns are ignored.  Without conversations there are no nodes.

    A row per node: ``conv_id``, the smallest of its conversations, ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes of its subtree), ``saved_tokens`` (over its subtree, code points of a
    node's last text times its conversations but one) and ``ends_sha256``, a
    digest of the ascending ids of conversations that end there, joined with
    commas.  One task hashes all ids that end at one node, a block at a time."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    entry = F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("length"))
    paths = turns.select(F.col("conv_id").cast("long").alias("conv_id"), entry.alias("entry"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        paths = paths.unionByName(ids, allowMissingColumns=True)
    paths = paths.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    paths = paths.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("path"),
        F.transform("turns", lambda t: t["length"]).alias("lengths"),
    )
    with scratch_tables(spark, "prefix-trie") as scratch:
        paths = scratch.store(paths, "paths")
        size, convs = paths.agg(F.coalesce(F.sum(F.size("lengths")), F.lit(0)), F.count(F.lit(1))).first()
        shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TURNS_PER_SHARD))
        # A sample of the paths, a few for each shard; its choice changes no result.
        share = min(1.0, SAMPLES_PER_SHARD * shards / max(convs, 1))
        sample = paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
        cut = F.substring("path", 1, DIGEST * SPLITTER_TURNS)
        keys = sorted((bytes(r[0]), r[1]) for r in sample.select(cut, "conv_id").collect())
        splitters = [keys[k * len(keys) // shards] for k in range(1, shards)] if keys else []
        skeleton = {path[:end] for path, _ in splitters for end in range(0, len(path) + 1, DIGEST)} | {b""}
        known = spark.sparkContext.broadcast((splitters, skeleton))

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = [bisect_right(known.value[0], k) for k in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int64())], [*batch.schema.names, "shard"])

        def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def rows() -> Iterator[tuple]:
                shard = None
                for batch in batches:
                    columns = [batch[c].to_pylist() for c in ("shard", "path", "conv_id")]
                    for k, (number, path, conv_id) in enumerate(zip(*columns)):
                        if shard is None or shard.shard != number:
                            if shard is not None:
                                yield from shard.close_all()
                            shard = _Shard(number, known.value[1])
                        yield from shard.insert(path, conv_id, batch["lengths"][k].as_py())
                if shard is not None:
                    yield from shard.close_all()

            return _batches(rows())

        dealt = paths.mapInArrow(deal, "conv_id long, path binary, lengths array<long>, shard long")
        nodes = scratch.store(
            dealt.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(finish, _SHARD),
            "nodes",
        )
        top = _skeleton_nodes(nodes)
        top = scratch.store(top, "skeleton")
        columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
        parents = top.select(F.col("key").alias("parent"), F.col("conv_id").alias("_above"))
        finished = nodes.filter("key IS NULL").join(parents, "parent", "left")
        finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(*columns)
        top = top.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("_above")).select(*columns)
        return reliable_checkpoint(
            finished.union(top).withColumnsRenamed({"saved": "saved_tokens", "ends": "ends_sha256"})
        )


def _skeleton_nodes(nodes: DataFrame) -> DataFrame:
    """The skeleton's nodes from their partial sums in all shards."""
    parts = nodes.filter("key IS NOT NULL AND ends IS NULL").groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("length").alias("length"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
    )
    parent = F.when(F.col("depth") > 0, F.substring("key", F.lit(1), ((F.col("depth") - 1) * DIGEST).cast("int")))
    parts = parts.withColumn("parent", parent)
    inner = parts.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("inner"))
    parts = parts.join(inner, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    # What a node adds to its own subtree counts for every node above it too.
    above = F.transform(
        F.sequence(F.lit(0).cast("long"), "depth"), lambda d: F.substring("key", F.lit(1), (d * DIGEST).cast("int"))
    )
    subtree = parts.select(
        F.explode(above).alias("key"),
        (F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("length")).alias("saved"),
    ).groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    ends = (
        nodes.filter("key IS NOT NULL AND ends IS NOT NULL").select("key", "shard", "block", "ends")
        .repartition("key").sortWithinPartitions("key", "shard", "block").mapInArrow(_hash_ends, "key binary, ends string")
    )
    return (
        parts.drop("n_leaves", "saved").join(subtree, "key").join(ends, "key", "left")
        .withColumn("ends", F.coalesce("ends", F.lit(hashlib.sha256(b"").hexdigest())))
    )
