"""Near-duplicate documents by SimHash, found through an index of positional bytes.

Two 64-bit fingerprints that differ in at most four bits have at least four of
their eight bytes in common, each at its place. The index keys each distinct
fingerprint by its bytes at every four places, so that even among billions of
fingerprints only few share a key. Pairs that meet there are tallied: those with
enough equal bytes stay, and their differing bits are counted.

Documents with equal fingerprints form one class beforehand, so copies are never
paired with each other.

Tables with a row per fingerprint or document grow with the corpus, so their joins
ask for a merge: sent to every executor, they would first have to fit into the
driver's memory.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.batches import sample_table, stored
from runlens.llm.components import connected_components
from runlens.llm.fingerprints import text_key, with_fingerprints

WORDS_PER_SHINGLE = 4
MAX_BITS = 4

# Every choice of four of the eight byte places.
PLACES = [*combinations(range(8), 4)]


def _first_choice(equal_bytes: int) -> int:
    """The first choice of places that are all set in this mask; -1 if there is none."""
    return next((i for i, places in enumerate(PLACES) if all(equal_bytes >> place & 1 for place in places)), -1)


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b), a < b, of the ``fingerprint`` column that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees matches for up to 4 differing bits")

    def byte(column: F.Column, place: int) -> F.Column:
        return F.shiftrightunsigned(column, 8 * place).bitwiseAND(F.lit(255))

    value = F.col("fingerprint")
    keys = F.array(*[
        sum((byte(value, place) * (1 << 8 * at) for at, place in enumerate(places)), F.lit(i << 32))
        for i, places in enumerate(PLACES)
    ])
    # Fingerprints are small but have 70 keys each: spread them, or a few tasks would write the whole index.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark would skip a repartition by the fingerprint itself, by which they lie together already.
    index = distinct.repartition(parts, F.xxhash64("fingerprint")).select("fingerprint", F.explode(keys).alias("key"))
    left, right = index.alias("left"), index.alias("right")
    a, b = F.col("left.fingerprint"), F.col("right.fingerprint")
    differing = a.bitwiseXOR(b)
    equal = [F.when(byte(differing, place) == 0, 1).otherwise(0) for place in range(8)]
    tally = sum(equal[1:], equal[0])
    mask = sum((bit * (1 << place) for place, bit in enumerate(equal) if place), equal[0])
    first_choice = F.array(*[F.lit(_first_choice(m)) for m in range(256)])
    return left.join(
        right.hint("merge"),
        (F.col("left.key") == F.col("right.key"))
        & (a < b)
        & (tally >= 8 - max_bits)
        & (F.bit_count(differing) <= max_bits)
        # A pair meets under every four bytes it shares; it counts under the first.
        & (F.get(first_choice, mask) == F.shiftright(F.col("left.key"), 32)),
    ).select(a.alias("a"), b.alias("b"))


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = WORDS_PER_SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group ``docs`` (doc_id, text; other columns are ignored) by chains of near-equal fingerprints.

    Returns one row per input row: doc_id, fingerprint (a signed integer) and
    component_id, the smallest doc_id reachable over links, itself included;
    then text_key (tells rows with a repeated doc_id apart) and group_key, the
    same for all rows of a group and for no others. Null, empty and blank texts have fingerprint 0 and are linked like any
    other. A null doc_id joins its group but never names it, unless the group
    has no other; then component_id is null.
    """
    marked = stored(with_fingerprints(docs, words_per_shingle), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(linked_fingerprints(classes.select("fingerprint"), max_bits))
    # Every member of a component, its root included, with the class's first document.
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct()
    members = members.join(classes.hint("merge"), members["node"] == classes["fingerprint"]).select("node", "root", "first_doc")
    smallest = members.groupBy("root").agg(F.min("first_doc").alias("smallest"))
    linked = members.join(smallest.hint("merge"), "root").select(F.col("node").alias("fingerprint"), "root", "smallest")
    named = classes.join(linked.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_doc").alias("component_id"), F.coalesce("root", "fingerprint").alias("group_key")
    )
    return marked.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id", "text_key", "group_key")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    It is the one with the smallest doc_id, a null doc_id last; of different texts under
    that doc_id one stays, and repeated rows count once.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = near_duplicates(docs).groupBy("group_key").agg(first).select("first.doc_id", "first.text_key")
    kept = kept.toDF("kept_doc", "kept_text")
    same_row = docs["doc_id"].eqNullSafe(kept["kept_doc"]) & (text_key(docs["text"]) == kept["kept_text"])
    return docs.join(kept.hint("merge"), same_row, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(sample_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
