"""A Merkle manifest of a document table: one root hash, and a proof for every row.

Every row has a digest, its leaf. The leaves of a language are ordered by doc_id, and every
:data:`FAN_OUT` neighbours are hashed into a parent until one node, the subroot, is left.
The subroots, ordered by language, lead to the root in the same way.

The trees are stored as blocks: aligned subtrees with up to :data:`BLOCK_LEAVES` leaves.
The roots of a level of blocks are the leaves of the next level, so a tree of any size
takes a few levels, and no task holds more than one block at a time. Inside a block the
nodes lie in van Emde Boas order: the upper half of the tree first, then each subtree
below it, all laid out by the same rule. A node's address follows from its depth and
index alone, and the way from a leaf to the root touches few stretches of memory,
whatever the size of a cache line or page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.batches import map_batches, stored
from runlens.session import shared_scratch

FAN_OUT = 8
BLOCK_HEIGHT = 4
BLOCK_LEAVES = FAN_OUT**BLOCK_HEIGHT
DIGESTED = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST, _HEX = 32, 64
_STEPS = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))
_PATH = "path array<struct<left: binary, right: binary>>"


# ------------------------------------------------------------ blocks in memory


def tree_size(levels: int) -> int:
    """The number of nodes of a complete tree with this many levels of nodes."""
    return (FAN_OUT**levels - 1) // (FAN_OUT - 1)


def addresses(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where nodes of one depth lie in a complete tree of ``levels`` levels in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    lower = levels - upper
    if depth < upper:
        return addresses(upper, depth, index)
    width = FAN_OUT ** (depth - upper)
    return tree_size(upper) + index // width * tree_size(lower) + addresses(lower, depth - upper, index % width)


def height_of(leaves: int) -> int:
    """How often the leaves are hashed together until one node is left."""
    height = 0
    while FAN_OUT**height < leaves:
        height += 1
    return height


class Block:
    """An aligned subtree: its nodes by depth, read from and written to one run of bytes."""

    def __init__(self, height: int, by_depth: list[str]):
        self.height = height
        self._by_depth = by_depth

    @classmethod
    def grown(cls, leaves: str, height: int) -> Block:
        """The block over these digests, given as one hexadecimal text."""
        by_depth = [leaves]
        for _ in range(height):
            below, run = by_depth[0].encode(), FAN_OUT * _HEX
            by_depth.insert(0, "".join(sha256(below[at:at + run]).hexdigest() for at in range(0, len(below), run)))
        return cls(height, by_depth)

    @classmethod
    def read(cls, nodes: bytes, leaves: int, height: int) -> Block:
        table = np.frombuffer(nodes, np.uint8).reshape(-1, _DIGEST)
        by_depth = []
        for depth in range(height + 1):
            width = -(-leaves // FAN_OUT ** (height - depth))
            by_depth.append(table[addresses(height + 1, depth, np.arange(width))].tobytes().hex())
        return cls(height, by_depth)

    def to_bytes(self) -> bytes:
        """All nodes in van Emde Boas order; places without a node are zero."""
        table = np.zeros((tree_size(self.height + 1), _DIGEST), np.uint8)
        for depth, digests in enumerate(self._by_depth):
            own = np.frombuffer(bytes.fromhex(digests), np.uint8).reshape(-1, _DIGEST)
            table[addresses(self.height + 1, depth, np.arange(len(own)))] = own
        return table.tobytes()

    @property
    def root(self) -> str:
        return self._by_depth[0]

    def siblings(self, leaf: int) -> list[tuple[bytes, bytes]]:
        """From a leaf upwards, the digests left and right of it in each run, in hexadecimal."""
        steps = []
        for depth in range(self.height, 0, -1):
            run, at = leaf // FAN_OUT * FAN_OUT, leaf
            level = self._by_depth[depth]
            steps.append((level[run * _HEX:at * _HEX].encode(), level[(at + 1) * _HEX:(run + FAN_OUT) * _HEX].encode()))
            leaf //= FAN_OUT
        return steps


# --------------------------------------------------------------- blocks in Spark


def row_digest(columns: tuple[str, ...] = DIGESTED) -> Column:
    """The SHA-256 of a row, in which each value has its length in bytes before it and null is ``-``."""
    texts = [F.col(name).cast("string") for name in columns]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*marked).cast("binary"), 256))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in this order, and count them as ``total``.

    Rows are sorted over all tasks, so a tree may hold any share of them.
    """
    keys = ["tree", *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stored(sorted_rows.withColumn("row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("row", 33)
    counts = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")
    )
    placed = ordered.withColumn("part", part).join(counts, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _grow_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            leaves = batch.column("leaves").slice(row, 1).flatten().field("digest")
            total = batch.column("total")[row].as_py()
            height = BLOCK_HEIGHT if total > BLOCK_LEAVES else height_of(total)
            block = Block.grown(b"".join(leaves.to_pylist()).hex(), height)
            yield pa.record_batch({
                "tree": batch.column("tree").slice(row, 1), "block": batch.column("block").slice(row, 1),
                "total": pa.array([total]), "leaves": pa.array([len(leaves)], pa.int32()), "height": pa.array([height], pa.int32()),
                "root": [bytes.fromhex(block.root)], "nodes": [block.to_bytes()],
            })


def _grow(leaves: DataFrame, path: str) -> None:
    """Write the blocks over ``leaves`` (tree, place, total, digest), one folder for each level."""
    most, level = leaves.agg(F.max("total")).first()[0] or 0, 0
    while True:
        block = (F.expr(f"place div {BLOCK_LEAVES}")).alias("block")
        # A group is one block, so its size is bounded.
        groups = leaves.groupBy("tree", block).agg(
            F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("leaves")
        )
        blocks = map_batches(groups, _grow_blocks, "tree long, block long, total long, leaves int, height int, root binary, nodes binary")
        blocks.write.parquet(f"{path}/level={level}")
        if most <= BLOCK_LEAVES:
            return
        higher = leaves.sparkSession.read.parquet(f"{path}/level={level}").where(F.col("total") > BLOCK_LEAVES)
        total = F.expr(f"(total + {BLOCK_LEAVES - 1}) div {BLOCK_LEAVES}").alias("total")
        leaves = higher.select("tree", F.col("block").alias("place"), total, F.col("root").alias("digest"))
        most, level = -(-most // BLOCK_LEAVES), level + 1


@dataclass
class Manifest:
    """The stored tables of a manifest.

    ``rows`` has one row per document: doc_id, tree, place and digest. ``languages`` has
    each language's tree. ``document_blocks`` and ``language_blocks`` hold the trees over
    both; a block with ``total`` up to :data:`BLOCK_LEAVES` is the top of its tree.
    """

    rows: DataFrame
    languages: DataFrame
    document_blocks: DataFrame
    language_blocks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in ("rows", "languages", "document_blocks", "language_blocks")])

    def root(self) -> str | None:
        """The root hash in hexadecimal; None for an empty table."""
        top = self.language_blocks.where(F.col("total") <= BLOCK_LEAVES).select(F.lower(F.hex("root"))).first()
        return top and top[0]


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.where(F.col("total") <= BLOCK_LEAVES).select("tree", "root")


def write_manifest(docs: DataFrame, path: str) -> Manifest:
    """Write the manifest of ``docs`` (the columns :data:`DIGESTED`) into the new folder ``path``.

    Other columns are ignored. Rows that repeat a doc_id are all leaves, ordered by
    digest; a null doc_id or language comes first. An empty table has no root.
    """
    spark = docs.sparkSession
    own_language = docs.select(F.col("lang").cast("string").alias("lang")).distinct()
    languages = _placed(own_language.withColumn("tree", F.lit(0).cast("long")), ["lang"])
    languages.select("lang", F.col("place").alias("tree")).write.parquet(f"{path}/languages")
    trees = spark.read.parquet(f"{path}/languages").withColumnRenamed("lang", "own")
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), row_digest().alias("digest"))
    leaves = leaves.join(trees, F.col("lang").eqNullSafe(F.col("own"))).select("tree", "doc_id", "digest")
    _placed(leaves, ["doc_id", "digest"]).write.parquet(f"{path}/rows")
    _grow(spark.read.parquet(f"{path}/rows"), f"{path}/document_blocks")
    subroots = _tops(spark.read.parquet(f"{path}/document_blocks"))
    count = F.count("*").over(Window.partitionBy("top"))
    subroots = subroots.select(F.lit(0).cast("long").alias("top"), F.col("tree").alias("place"), F.col("root").alias("digest"))
    _grow(subroots.withColumn("total", count).withColumnRenamed("top", "tree"), f"{path}/language_blocks")
    return Manifest.read(spark, path)


# ------------------------------------------------------------------- proofs


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Block, list[tuple[bytes, bytes]]]]:
    """Each block row with its block and the siblings on the way from its root upwards."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            nodes, leaves, height, path = (row.column(name)[0].as_py() for name in ("nodes", "leaves", "height", "path"))
            yield row, Block.read(nodes, leaves, height), [(step["left"], step["right"]) for step in path]


def _paths_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, block, above in _pieces(batches):
        leaves = row.column("leaves")[0].as_py()
        first = row.column("block")[0].as_py() * BLOCK_LEAVES
        for at in range(leaves):
            steps = [{"left": left, "right": right} for left, right in block.siblings(at) + above]
            yield pa.record_batch({
                "tree": row.column("tree"), "place": pa.array([first + at]), "path": pa.array([steps], _STEPS),
            })


def _with_paths(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """The lowest level of ``blocks``, each with the siblings on the way to the root of all.

    ``tops`` has the path of every tree's own root.
    """
    levels = (blocks.agg(F.max("level")).first()[0] or 0) + 1
    below = None
    for level in reversed(range(levels)):
        own = blocks.where(F.col("level") == level)
        found = own.where(F.col("total") <= BLOCK_LEAVES).join(tops, "tree")
        if below is not None:
            inner = own.where(F.col("total") > BLOCK_LEAVES).join(below.withColumnRenamed("place", "block"), ["tree", "block"])
            found = found.unionByName(inner)
        if level:
            below = stored(map_batches(found, _paths_below, f"tree long, place long, {_PATH}"), "paths")
    return found


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, block, above in _pieces(batches):
        found = row.column("found").flatten()
        # What lies above a run of leaves is the same for all of them.
        run, upper, upper_text = -1, [], b""
        proofs, folded = [], []
        for place, received in zip(found.field("place").to_pylist(), found.field("received").to_pylist()):
            steps = block.siblings(place % BLOCK_LEAVES) + above
            if place // FAN_OUT != run:
                run, upper = place // FAN_OUT, steps[1:]
                upper_text = b"".join(part for step in upper for part in step)
            own = b"".join(steps[0]) if steps else b""
            proofs.append(sha256(own + upper_text).hexdigest())
            if received is None:
                folded.append(None)
                continue
            digest = received.hex().encode()
            for left, right in steps:
                digest = sha256(left + digest + right).hexdigest().encode()
            folded.append(digest.decode())
        yield pa.record_batch({
            "tree": pa.array(np.repeat(row.column("tree").to_numpy(), len(found))),
            "doc_id": found.field("doc_id"), "leaf": found.field("digest"),
            "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
        })


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check received ``docs`` (the columns :data:`DIGESTED`) against a manifest, row by row.

    Returns one row per row of the manifest: doc_id, leaf, subroot and root as recorded,
    proof_sha256 (the digest of all siblings on the way to the root), folded_root (what the
    received row and these siblings lead to), and verified, whether that is the root. A
    document that was not received has no folded_root and is not verified. Received rows
    that are not in the manifest are ignored. If a doc_id repeats, a received row with the
    recorded digest counts before others.
    """
    received = docs.select(F.col("doc_id").cast("long").alias("id"), row_digest().alias("received"))
    received = stored(received.groupBy("id", "received").agg(F.count("*").alias("copies")), "received")
    same, other = received.withColumn("same", F.lit(True)), received.groupBy("id").agg(F.min("received").alias("other"))
    rows = manifest.rows.join(same, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("received")), "left").drop("id")
    rows = rows.join(other, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    leaf = F.struct("place", "doc_id", "digest", F.coalesce("received", "other").alias("received"))
    groups = rows.groupBy("tree", F.expr(f"place div {BLOCK_LEAVES}").alias("block")).agg(F.array_sort(F.collect_list(leaf)).alias("found"))

    spark = docs.sparkSession
    start = spark.range(1).select(F.col("id").alias("tree"), F.expr("cast(array() as array<struct<left: binary, right: binary>>)").alias("path"))
    tops = map_batches(_with_paths(manifest.language_blocks, start), _paths_below, f"tree long, place long, {_PATH}")
    tops = stored(tops.select(F.col("place").alias("tree"), "path"), "language-paths")
    blocks = _with_paths(manifest.document_blocks, tops).join(groups, ["tree", "block"])
    schema = "tree long, doc_id long, leaf binary, proof_sha256 string, folded_root string"
    proven = map_batches(blocks.select("tree", "leaves", "height", "nodes", "path", "found"), _prove, schema)
    root = F.lit(manifest.root())
    # One row for each language; stored, so that its size is known and rows of a common language stay where they are.
    return proven.join(stored(_tops(manifest.document_blocks), "subroots"), "tree").select(
        "doc_id", F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex("root")).alias("subroot"), root.alias("root"),
        "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )


def manifest_report(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Write a manifest of ``docs`` into the shared folder and verify ``received`` with it."""
    path = shared_scratch(docs.sparkSession, "manifest")
    return verify_documents(received, write_manifest(docs, path))
