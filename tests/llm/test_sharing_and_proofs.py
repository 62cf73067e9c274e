"""Language identification, the trie of conversation beginnings and the Merkle manifest."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from runlens.llm import prefix_trie as trie
from runlens.llm.languages import UNKNOWN, predict_languages, train_language_model
from runlens.llm.manifest import BLOCK_LEAVES, Manifest, addresses, tree_size, verify_documents, write_manifest

# ---------------------------------------------------------------- languages

WORDS = {
    "en": "the of and that with this have from they which would there their been when where".split(),
    "de": "der die und nicht eine auch sich mit über wenn werden können müssen schön größer straße".split(),
    "fr": "les des une dans pour avec être très même où déjà leurs cette aussi après français".split(),
}


def sentence(language: str, seed: int) -> str:
    """Made-up text of common words."""
    draw = random.Random(f"{language}{seed}")
    return " ".join(draw.choices(WORDS[language], k=draw.randint(4, 30))).capitalize() + ". 123"


def test_languages_of_unseen_texts(spark):
    columns = "doc_id long, text string, lang string, score double"
    rows = [(i, sentence(lang, i), lang, 0.0) for at, lang in enumerate(WORDS) for i in range(1000 * at, 1000 * at + 90)]
    odd = [(9000, None, "en", 0.0), (9001, "", "de", 0.0), (9002, "12 %% 3", "fr", 0.0), (9003, "und", None, 0.0), (None, "THE AND", "en", 0.0)]
    model = train_language_model(spark.createDataFrame(rows + odd, columns))
    assert model.languages == ["de", "en", "fr"]
    unseen = [(i, sentence(lang, i), lang, 0.0) for at, lang in enumerate(WORDS) for i in range(1000 * at + 500, 1000 * at + 600)]
    found = {row["doc_id"]: row for row in predict_languages(spark.createDataFrame(unseen + odd, columns), model).collect()}
    assert len(found) == len(unseen) + len(odd) and all(0 <= row["score"] <= 1 for row in found.values())
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in unseen) >= 0.99 * len(unseen)
    assert [found[i]["lang_pred"] for i in (9000, 9001, 9002, 9003, None)] == [UNKNOWN] * 3 + ["de", "en"]

    # A text's result does not depend on the texts beside it, and no labels mean no language.
    alone = model.predict([unseen[0][1]])
    assert alone[0][0] == "en" and alone[1][0] == pytest.approx(found[unseen[0][0]]["score"])
    nothing = train_language_model(spark.createDataFrame([(1, "x", None, 0.0)], columns))
    assert [row["lang_pred"] for row in predict_languages(spark.createDataFrame(unseen[:2], columns), nothing).collect()] == [UNKNOWN] * 2


def test_learning_from_a_sample(spark):
    rows = [(i, sentence(lang, i), lang) for at, lang in enumerate(WORDS) for i in range(1000 * at, 1000 * at + 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predicted = predict_languages(docs, train_language_model(docs, texts_per_language=40)).join(docs, "doc_id")
    assert predicted.where("lang = lang_pred").count() >= 0.98 * len(rows)


# --------------------------------------------------------------- conversations


def expected_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    """Every beginning of these sequences of (role, text), from the definition."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    rows = []
    for start, own in members.items():
        below = [other for other in members if other[:len(start)] == start]
        children = [other for other in below if len(other) == len(start) + 1]
        leaves = [other for other in below if not any(o[:-1] == other for o in members if o)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(map(str, sorted(c for c in own if conversations[c] == start)))
        parent = min(members[start[:-1]]) if start else None
        rows.append((min(own), len(start), parent, len(own), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(map(str, rows))


@pytest.mark.parametrize("shard_bytes", [60, 1000, 2_000_000])
def test_trie_of_beginnings(spark, monkeypatch, shard_bytes):
    # Made-up conversations: shared openings, copies, one that starts another, and one without turns.
    monkeypatch.setattr(trie, "SHARD_BYTES", shard_bytes)
    draw, turns = random.Random(7), [("user", "hi"), ("assistant", "héllo"), ("user", ""), ("user", "more"), ("", "x")]
    made = {i: tuple(draw.choices(turns[:2 + i % 4], k=draw.randint(1, 6))) for i in range(10, 70)}
    made |= {i: made[10] for i in range(5000, 5040)} | {3: made[10][:1], 4: ()}
    rows = [(c, n if n else None, role or None, text or None, 0) for c, own in made.items() for n, (role, text) in enumerate(own)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    found = trie.prefix_trie(frame, spark.createDataFrame([(c,) for c in made], "conv_id long")).collect()
    assert sorted(str(tuple(row)) for row in found) == expected_nodes(made)


def test_trie_of_odd_tables(spark):
    columns = "conv_id long, turn long, role string, text string"
    assert trie.prefix_trie(spark.createDataFrame([], columns)).count() == 0
    # Rows without an id are one conversation; repeated rows are repeated turns.
    rows = spark.createDataFrame([(None, 1, "user", "a"), (None, 1, "user", "a"), (7, 1, "user", "a")], columns)
    found = {row["depth"]: (row["conv_id"], row["n_convs"]) for row in trie.prefix_trie(rows).collect()}
    assert found == {0: (7, 2), 1: (7, 2), 2: (None, 1)}


def test_ternary_tree_is_balanced():
    tree = trie.TernaryTree()
    for turn in trie.median_order(1000):
        tree.insert([turn])

    def height(node: int) -> int:
        return 0 if not node else 1 + max(height(tree.lower[node]), height(tree.higher[node]))

    assert sorted(trie.median_order(1000)) == [*range(1000)] and height(tree.follower[0]) == 10


# ------------------------------------------------------------------- manifest


def test_addresses_fill_a_tree_without_gaps():
    import numpy as np

    for levels in range(1, 6):
        places = np.concatenate([addresses(levels, depth, np.arange(8**depth)) for depth in range(levels)])
        assert sorted(places.tolist()) == [*range(tree_size(levels))]
    # The lowest two levels of one subtree lie together.
    leaf = addresses(4, 3, np.arange(8))
    assert leaf.max() - addresses(4, 2, np.arange(1))[0] == 8


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def folded(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[at:at + 8]) for at in range(0, len(nodes), 8)]
    return nodes[0]


DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, tree int, place int"


def test_manifest_detects_changed_rows(spark, scratch):
    # Enough German rows for two levels of blocks, a language with one row, and rows without a language.
    rows = [(i, "s", "de", 1, f"Text {i}") for i in range(BLOCK_LEAVES + 70)] + [(90_000, None, "é", None, ""), (90_001, "s", None, 2, None), (90_002, "", None, 0, "日本")]
    docs = spark.createDataFrame([(*row, 0, 1) for row in rows], DOCUMENTS)
    manifest = write_manifest(docs, scratch)
    groups = [[row for row in rows if row[2] == lang] for lang in (None, "de", "é")]
    subroots = [folded([leaf_of(row) for row in group]) for group in groups]
    assert manifest.root() == folded(subroots)

    changed = {5, BLOCK_LEAVES + 3, 90_000}
    received = docs.where("doc_id <> 17").withColumn("text", F.when(F.col("doc_id").isin(*changed), "altered").otherwise(F.col("text")))
    found = {row["doc_id"]: row for row in verify_documents(received, Manifest.read(spark, scratch)).collect()}
    assert set(found) == {row[0] for row in rows}
    assert {i for i, row in found.items() if not row["verified"]} == changed | {17} and found[17]["folded_root"] is None
    assert all(found[row[0]]["leaf"] == leaf_of(row) for row in rows) and found[3]["subroot"] == subroots[1]
    # The only row of its language has the other languages as siblings.
    assert found[90_000]["proof_sha256"] == digest(*subroots[:2])


def test_manifest_of_odd_tables(spark, scratch):
    empty = write_manifest(spark.createDataFrame([], DOCUMENTS), f"{scratch}/empty")
    assert empty.root() is None and verify_documents(spark.createDataFrame([], DOCUMENTS), empty).count() == 0
    rows = [(1, "s", "en", 1, "a", 0, 0)] * 2 + [(1, "s", "en", 1, "b", 0, 0), (None, "s", "en", 1, "c", 0, 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = verify_documents(docs, write_manifest(docs, f"{scratch}/repeated")).collect()
    assert len(found) == 4 and all(row["verified"] for row in found)
