"""Divides a corpus into shards of near-equal bytes with a k-d tree over document metadata.

The tree starts with all documents and splits again and again along the dimension in
which a node is widest, at the weighted median that gives each side its share of the
shards, until every leaf is one shard. Medians are found by narrowing histograms that
Spark adds up over all documents; only the histograms reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.batches import sample_table, stored

SHARDS = 40
ROW_BYTES = 16
# Buckets per histogram, and the share of a shard by which a cut may miss its place.
BUCKETS = 1024
TOLERANCE = 0.001
# Groups in which the documents of one shard are numbered side by side.
NUMBERING_GROUPS = 128


@dataclass
class _Node:
    """A part of the tree: the shards it will hold and, once it is split, where its right side begins."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    sides: list[_Node] = field(default_factory=list)

    def leaves(self) -> list[_Node]:
        return [leaf for side in self.sides for leaf in side.leaves()] if self.sides else [self]

    def leaf(self) -> Column:
        """The first shard of the leaf that holds a row."""
        if not self.sides:
            return F.lit(self.first)
        left, right = self.sides
        return F.when(F.col(f"key{self.dimension}") < self.cut, left.leaf()).otherwise(right.leaf())


def _keys(dimensions: list[Column]) -> list[Column]:
    """Each dimension (an integer below 2**24) with hashes of text and document below it, so that
    equal texts lie side by side and any group of them can be cut."""
    text = F.xxhash64("text").bitwiseAND(F.lit((1 << 22) - 1))
    document = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 16) - 1))
    return [d.cast("long") * (1 << 38) + text * (1 << 16) + document for d in dimensions]


def _split(places: DataFrame, nodes: list[_Node], extent: list[int] | None) -> list[int]:
    """Split every node at its weighted median; ``extent`` is the whole corpus's in each dimension."""
    names = [name for name in places.columns if name.startswith("key")]
    ends = [f(name).alias(f"{f.__name__}_{name}") for name in names for f in (F.min, F.max)]
    held = {row["node"]: row for row in places.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect()}

    def width(row, name: str) -> int:
        return (row[f"max_{name}"] >> 38) - (row[f"min_{name}"] >> 38)

    extent = extent or [max([1, *(width(row, name) for row in held.values())]) for name in names]
    low, high, before = {}, {}, {}
    for node in nodes:
        if row := held.get(node.first):
            node.dimension = max(range(len(names)), key=lambda i: width(row, names[i]) / extent[i])
            low[node.first], high[node.first] = (row[f"{end}_{names[node.dimension]}"] for end in ("min", "max"))
            before[node.first] = 0
    narrowing = [node for node in nodes if node.first in held]
    own_key = F.element_at(F.array(*names), F.col("dimension") + 1)
    while narrowing:
        step = {node.first: (high[node.first] - low[node.first]) // BUCKETS + 1 for node in narrowing}
        # One row for each node that is being split, so fewer rows than shards.
        ranges = places.sparkSession.createDataFrame(
            [(n.first, n.dimension, low[n.first], high[n.first], step[n.first]) for n in narrowing],
            "node int, dimension int, low long, high long, step long",
        )
        inside = places.join(F.broadcast(ranges), "node").withColumn("key", own_key).where("key between low and high")
        bucket = F.expr("(key - low) div step")
        histogram: dict[int, list[tuple[int, int]]] = {}
        for row in inside.groupBy("node", bucket.alias("bucket")).agg(F.sum("size").alias("bytes")).collect():
            histogram.setdefault(row["node"], []).append((row["bucket"], row["bytes"]))
        for node in list(narrowing):
            at, row = node.first, held[node.first]
            share = row["bytes"] * (node.shards // 2) / node.shards
            for number, weight in sorted(histogram[at]):
                if before[at] + weight > share:
                    break
                before[at] += weight
            low[at] += number * step[at]
            high[at] = low[at] + step[at] - 1
            if step[at] == 1 or weight <= TOLERANCE * row["bytes"] / node.shards:
                nearer_after = before[at] + weight / 2 < share
                node.cut = low[at] + step[at] * nearer_after
                narrowing.remove(node)
    for node in nodes:
        left = node.shards // 2
        node.sides = [_Node(node.first, left), _Node(node.first + left, node.shards - left)]
    return extent


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards that hold nearly the same number of bytes.

    ``docs`` has doc_id, text and lang; other columns are ignored. A document's
    size is its text's UTF-8 bytes plus :data:`ROW_BYTES`; a null text has no bytes.
    The tree's dimensions are language and size. Equal texts of one language lie
    side by side, so a group of them is divided only where a cut must pass through
    it. Returns one row per input row: doc_id, size, text_crc32, shard, and slot,
    which numbers the rows of a shard from 0 without gaps, in no particular order.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    language = F.shiftright(F.crc32(F.coalesce(F.col("lang").cast("string"), F.lit("")).cast("binary")), 8)
    keys = _keys([language, F.least(size, F.lit((1 << 24) - 1))])
    places = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"),
            F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
            *[key.alias(f"key{i}") for i, key in enumerate(keys)],
        ),
        "places",
    )
    tree, extent = _Node(0, shards), None
    while nodes := [node for node in tree.leaves() if node.shards > 1]:
        extent = _split(places.withColumn("node", tree.leaf()), nodes, extent)

    # Rows are numbered within groups of a shard, and each group starts where the one before it ends.
    group = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(NUMBERING_GROUPS))
    placed = places.withColumns({"shard": tree.leaf().cast("int"), "numbered": group})
    before = Window.partitionBy("shard").orderBy("numbered").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "numbered").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "numbered", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "numbered").orderBy("doc_id", "text_crc32"))
    numbered = placed.withColumn("within", within).join(starts, ["shard", "numbered"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))


def shard_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document; shards are balanced by bytes."""
    return assign_shards(sample_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
