"""How conversations share their beginnings, as a trie over turns.

Conversations are sorted by their sequences of turns and cut into range shards of bounded
size. Each shard encodes its turns with a dictionary and builds a ternary search tree: a
node has a turn, the lower and higher turns beside it, and the turns that follow it.
Inserting the middle sequence first, then the middles of both halves, keeps it balanced.

A node whose conversations all lie in one shard is finished there. Others lie on the way
to the shard's first or last sequence, its two edges. Nodes of all edges are few; they are
merged by a digest of their turns, and what they add to the nodes above them is summed
along the edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.batches import map_batches, map_text, stored

# A turn in a sequence: 128 bits of a digest of role and text, and the text's length in bytes.
_TURN_BYTES = 20
# Bytes of sequences in one tree, which bounds what a task holds.
SHARD_BYTES = 2_000_000
# The ids of equal sequences are joined by ranges of 4096 ids, then hashed one range after another.
_PIECE_BITS = 12
_NO_MEMBERS = sha256(b"").hexdigest()

_NODES = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string, edge long, key binary, parent_key binary, text_bytes long"
)


class TernaryTree:
    """A trie over integer turns; the followers of each node form a binary search tree.

    Node 0 is the root, and every node comes after its parent, so a sweep from the last
    node to the first visits all descendants of a node before it.
    """

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.follower, self.parent, self.depth = [-1], [0], [0], [0], [-1], [0]

    def _new(self, turn: int, parent: int) -> int:
        for column, value in zip(
            (self.turn, self.lower, self.higher, self.follower, self.parent, self.depth),
            (turn, 0, 0, 0, parent, self.depth[parent] + 1),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node at the end of a sequence, which is added where it is missing."""
        node = 0
        for turn in turns:
            links, at = self.follower, node
            while (found := links[at]) and self.turn[found] != turn:
                links, at = (self.lower if turn < self.turn[found] else self.higher), found
            if not found:
                found = links[at] = self._new(turn, node)
            node = found
        return node


def median_order(count: int) -> Iterator[int]:
    """The numbers below ``count``, the middle one first, then the middles of both halves."""
    open_ranges = [(0, count)]
    while open_ranges:
        begin, end = open_ranges.pop()
        if begin < end:
            middle = (begin + end) // 2
            yield middle
            open_ranges += [(middle + 1, end), (begin, middle)]


def _edge_keys(sequence: bytes) -> list[bytes]:
    """A digest of every beginning of a sequence, the empty one first."""
    keys = [b""]
    for at in range(0, len(sequence), _TURN_BYTES):
        keys.append(blake2b(keys[-1] + sequence[at:at + _TURN_BYTES], digest_size=16).digest())
    return keys


def shard_nodes(sequences: list[bytes], members: list[int], firsts: list[int | None], ends: list[str], edge: int) -> pa.RecordBatch:
    """The nodes of one shard of sorted, distinct sequences.

    Nodes on an edge have the numbers of the shard alone, without what they count for
    themselves; ``edge`` numbers the first edge, and the last one comes after it.
    """
    lengths = [len(sequence) // _TURN_BYTES for sequence in sequences]
    units = np.frombuffer(b"".join(sequences), f"S{_TURN_BYTES}")
    _, at, encoded = np.unique(units, return_index=True, return_inverse=True)
    sizes = np.ndarray(len(units), ">u4", b"".join(sequences), 16, _TURN_BYTES)[at].tolist() if len(units) else []
    encoded, starts = encoded.tolist(), np.cumsum([0, *lengths]).tolist()

    tree, last_nodes = TernaryTree(), [0] * len(sequences)
    for row in median_order(len(sequences)):
        last_nodes[row] = tree.insert(encoded[starts[row]:starts[row + 1]])
    count = len(tree.turn)
    convs, children, leaves, saved = [0] * count, [0] * count, [0] * count, [0] * count
    first: list[int | None] = [None] * count
    ending: list[str | None] = [None] * count
    for row, node in enumerate(last_nodes):
        convs[node], first[node], ending[node] = members[row], firsts[row], ends[row]

    edges: list[list[int]] = []
    for row in (0, len(sequences) - 1)[:len(sequences)]:
        node, way = last_nodes[row], []
        while node >= 0:
            way.append(node)
            node = tree.parent[node]
        edges.append(way[::-1])
    on_edge = set(edges[0]) | set(edges[-1])
    text_bytes = [0, *(sizes[turn] for turn in tree.turn[1:])]
    for node in range(count - 1, -1, -1):
        above, inner = tree.parent[node], node not in on_edge
        if inner:
            leaves[node] += not children[node]
            saved[node] += (convs[node] - 1) * text_bytes[node]
        if above >= 0:
            convs[above] += convs[node]
            children[above] += inner
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            if first[above] is None or (first[node] is not None and first[node] < first[above]):
                first[above] = first[node]

    edge_of = {node: edge + number for number, way in reversed([*enumerate(edges)]) for node in way}
    inner = [node for node in range(count) if node not in on_edge]
    rows = []
    for node in inner:
        above = tree.parent[node]
        outside = above in on_edge
        rows.append((
            first[node], tree.depth[node], None if outside else first[above], convs[node], children[node], leaves[node], saved[node],
            ending[node] or _NO_MEMBERS, edge_of[above] if outside else None, None, None, None,
        ))
    for number, (way, row) in enumerate(zip(edges, (0, -1))):
        keys = _edge_keys(sequences[row])
        for depth, node in enumerate(way):
            own = edge_of[node] == edge + number  # what both edges share counts once
            values = (convs[node], children[node], leaves[node], saved[node]) if own else (0, 0, 0, 0)
            rows.append((
                first[node], depth, None, *values, ending[node], edge + number, keys[depth], keys[depth - 1] if depth else None, text_bytes[node],
            ))
    schema = pa.schema([
        ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
        ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("edge", pa.int64()), ("key", pa.binary()),
        ("parent_key", pa.binary()), ("text_bytes", pa.int64()),
    ])
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _shard_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(batches):
        columns = [batch.column(name).to_pylist() for name in ("sequence", "members", "first", "ends")]
        yield shard_nodes(*columns, edge + 2 * number)


def _joined_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up sorted pieces of equal sequences, hashing the ids of one piece after another."""
    held = None

    def row() -> pa.RecordBatch:
        sequence, members, first, digest, _ = held
        return pa.record_batch({
            "sequence": pa.array([sequence], pa.binary()), "members": pa.array([members], pa.int64()),
            "first": pa.array([first], pa.int64()), "ends": [digest.hexdigest()],
        })

    for batch in batches:
        done = []
        for sequence, members, first, ids in zip(*(batch.column(name).to_pylist() for name in ("sequence", "members", "first", "ids"))):
            if held is None or held[0] != sequence:
                if held is not None:
                    done.append(row())
                held = [sequence, 0, None, sha256(), b""]
            held[1] += members
            if ids:
                held[2] = first if held[2] is None else held[2]
                held[3].update(held[4] + ids.encode())
                held[4] = b","
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if held is not None:
        yield row()


def _distinct_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each sequence of turns with its number of conversations, the smallest id and a digest of all ids."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turn = F.concat(F.substring(content, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), turn.alias("unit")).alias("placed"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("placed", F.lit(None).cast(rows.schema["placed"].dataType)))
    ordered = F.transform(F.array_sort(F.collect_list("placed")), lambda placed: placed["unit"])
    sequences = rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("sequence"))
    pieces = sequences.groupBy("sequence", F.shiftright("conv_id", _PIECE_BITS).alias("piece")).agg(
        F.count("*").alias("members"), F.min("conv_id").alias("first"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    pieces = pieces.repartition("sequence").sortWithinPartitions("sequence", "piece")
    return map_batches(pieces, _joined_members, "sequence binary, members long, first long, ends string")


def _merged_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all edges, each once and complete, and the conv_id at every place of an edge."""
    nodes = edges.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        F.first("text_bytes").alias("text_bytes"), F.min("edge").alias("owner"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    nodes = stored(nodes, "edge-nodes")
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more")).where("key is not null")
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # What a node counts for itself goes to all nodes above it, along the one edge that owns it.
    own = F.col("edge") == F.col("owner")
    upwards = Window.partitionBy("edge").orderBy(F.desc("depth"))
    places = edges.select("edge", "key").join(nodes, "key").select(
        "edge", "depth", "key", "conv_id",
        F.sum(F.when(own & (F.col("n_children") == 0), 1).otherwise(0)).over(upwards).alias("leaves"),
        F.sum(F.when(own, (F.col("n_convs") - 1) * F.col("text_bytes")).otherwise(0)).over(upwards).alias("saved"),
    )
    places = stored(places, "edge-places")
    added = places.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    complete = nodes.join(added, "key").select(
        "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NO_MEMBERS)).alias("ends_sha256"), F.col("owner").alias("edge"),
    )
    return complete, places.select("edge", "depth", F.col("conv_id").alias("above"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken
    in order of turn, nulls first; equal places are ordered by content, and repeated rows
    are repeated turns. A null role or text is empty. ``conversations`` (conv_id) may name
    conversations that have no turns. Rows with a null conv_id are one conversation, which
    counts but has no id. A conversation's turns must fit into one row, with 20 bytes each.

    Returns conv_id (the smallest of the conversations that begin so), depth (the number of
    turns), parent_conv_id (null for the root), n_convs, n_children, n_leaves (beginnings
    below this one, or itself, that nothing follows), saved_tokens (over the same nodes, the
    bytes of a node's last text times its conversations but one) and ends_sha256 (the digest
    of the ids of the conversations that end here, ascending, with commas between them).
    An empty table gives no rows.
    """
    sequences = stored(_distinct_sequences(turns, conversations), "sequences")
    shards = sequences.repartitionByRange("sequence").sortWithinPartitions("sequence")
    found = stored(map_text(shards, "sequence", _shard_trees, _NODES, SHARD_BYTES), "trie")
    merged, places = _merged_edges(found.where("key is not null"))
    inner = found.where("key is null").drop("key", "parent_key", "text_bytes")
    finished = inner.where("edge is null").drop("edge")
    # Each place of an edge has at most the followers that one shard holds.
    open_nodes = inner.where("edge is not null").unionByName(merged).withColumn("up", F.col("depth") - 1)
    places = places.withColumnsRenamed({"edge": "e", "depth": "d"})
    joined = open_nodes.join(places, (F.col("edge") == F.col("e")) & (F.col("up") == F.col("d")), "left")
    named = joined.withColumn("parent_conv_id", F.col("above")).select(*finished.columns)
    return finished.unionByName(named).withColumn("depth", F.col("depth").cast("long"))
