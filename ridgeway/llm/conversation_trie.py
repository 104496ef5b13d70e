"""Merge conversations into a trie of shared beginnings and sum up its subtrees.

The trie is cut into bands of ``HEIGHT`` depths.  Each node adds its values to its ancestors
in its own band only, so a turn is copied at most ``HEIGHT`` times however long its
conversation is.  The tops of the bands form a smaller trie, which is summed up the same
way; each completed top then adds its total to its ancestors in the band above.  A trie of
depth ``d`` takes about ``log(d) / log(HEIGHT)`` such rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.llm.hot_keys import join_unique
from ridgeway.llm.storage import written

HEIGHT = 16
ROOT = bytes(16)
# One row for each beginning of each conversation.  ``above`` holds the keys of the ancestors
# in the band that the node hangs from, highest first, and then the same for bands of bands.
PREFIXES = pa.schema([
    ("conv_id", pa.int64()), ("key", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()),
    ("above", pa.list_(pa.list_(pa.binary()))), ("ends", pa.bool_()),
])
VALUES = ["n_leaves", "saved_tokens"]


class _Path:
    """The beginnings of one conversation, as far as it has been read."""

    def __init__(self, height: int) -> None:
        self._height = height
        self._bands = [[ROOT]]
        self.key, self.depth = ROOT, 0

    def step(self, turn: bytes) -> list[list[bytes]]:
        """Go one turn on and return the ancestors of the new node, band by band."""
        self.key = hashlib.sha256(self.key + turn).digest()[: len(ROOT)]
        self.depth += 1
        above, level, unit = [], 0, 1
        while self.depth % unit == 0:
            if level == len(self._bands):
                self._bands.append([ROOT])
            above.append(list(self._bands[level]))
            if self.depth % (unit * self._height) == 0:
                self._bands[level] = []
            self._bands[level].append(self.key)
            level, unit = level + 1, unit * self._height
        return above


def _prefixes(turns: DataFrame, height: int) -> DataFrame:
    """Every beginning of every conversation; ``turns`` without ``digest`` only name one."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, path, last = None, None, None
        for batch in batches:
            rows = []
            for conv, digest, chars in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "chars"))):
                if path is None or conv != conv_id:
                    if last:
                        rows.append((*last, True))
                    conv_id, path, last = conv, _Path(height), (conv, ROOT, 0, 0, [])
                if digest is not None:
                    rows.append((*last, False))
                    above = path.step(digest)
                    last = (conv, path.key, path.depth, chars, above)
            yield pa.RecordBatch.from_pylist([dict(zip(PREFIXES.names, r)) for r in rows], PREFIXES)
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip(PREFIXES.names, (*last, True)))], PREFIXES)

    schema = "conv_id long, key binary, depth long, chars long, above array<array<binary>>, ends boolean"
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.isnotnull("digest"), F.asc_nulls_first("turn"), "digest")
    return ordered.select("conv_id", "digest", "chars").mapInArrow(walk, schema)


def _added(rows: DataFrame, to: Column) -> DataFrame:
    """Sum the values of ``rows`` over the keys that ``to`` lists."""
    return rows.select(F.explode(to).alias("key"), *VALUES).groupBy("key").agg(*[F.sum(v).alias(v) for v in VALUES])


def _subtree_sums(nodes: DataFrame, height: int, deepest: int, level: int = 0) -> DataFrame:
    """``key`` and the sums of ``VALUES`` over its subtree, for nodes at multiples of ``height ** level``."""
    band = height ** (level + 1)
    above = F.col("above")[level]
    own = F.array("key")
    is_top = F.col("depth") % band == 0
    within = written(_added(nodes, F.when(is_top, own).otherwise(F.concat(above, own))), "band-sums")
    if deepest < band:
        return within
    tops = nodes.where(is_top).drop(*VALUES)
    complete = _subtree_sums(tops.join(within, "key"), height, deepest, level + 1)
    carried = _added(tops.where("depth > 0").join(complete, "key"), above)
    return within.union(carried).groupBy("key").agg(*[F.sum(v).alias(v) for v in VALUES])


def _end_hashes(prefixes: DataFrame) -> DataFrame:
    """For each node that conversations end with, a hash of their ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
                if key != node:
                    if node is not None:
                        done.append((node, hashed.hexdigest()))
                    node, hashed = key, hashlib.sha256(str(conv_id).encode())
                else:
                    hashed.update(b",%d" % conv_id)
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in ((0, pa.binary()), (1, pa.string()))], ["key", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([hashed.hexdigest()])], ["key", "ends_sha256"])

    ends = prefixes.where("ends").select("key", "conv_id")
    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """The trie of all beginnings of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ones (``conv_id``) that have no turns.  A node stands for each distinct sequence
    of first turns, equal in role and text, and the root for the empty one.  Conversations
    that begin with the sequence are its members.  Returned per node:

    * ``conv_id``, its smallest member, and ``depth``, which together identify it;
    * ``parent_conv_id``, that of the node above (null for the root);
    * ``n_convs`` members and ``n_children`` nodes below it;
    * ``n_leaves``, nodes without children in its subtree, itself included;
    * ``saved_tokens``, the characters that sharing saves in its subtree: each node's last
      text, once for every member but one;
    * ``ends_sha256``, a hash of the comma-joined ids of members that end here, in ascending order.

    Null roles and texts count as empty and null turns come first.  Turns with one number are
    put in a fixed order, repeated rows are repeated turns, and rows without a ``conv_id`` take no
    part.  Without conversations there is no node, not even a root.  Other columns are ignored.
    ``height`` changes only the cost.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    prefixes = written(_prefixes(rows.where("conv_id IS NOT NULL"), height), "prefixes")

    nodes = prefixes.groupBy("key", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("above").alias("above")
    ).withColumn("parent", F.element_at(F.get("above", F.lit(0)), -1))
    nodes = written(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, "key", "left").fillna(0, "n_children"), "trie-nodes")

    values = nodes.select(
        "key", "depth", "above", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(values, height, deepest)
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    named = join_unique(nodes.where("depth > 0").drop("n_children").select("key", "parent"), parents, ["parent"], "n_children")
    return (
        nodes.join(named.select("key", "parent_conv_id"), "key", "left")
        .join(sums, "key")
        .join(_end_hashes(prefixes), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *VALUES,
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
