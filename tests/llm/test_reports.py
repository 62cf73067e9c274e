"""The ready-made corpus reports and the pipeline, with all their columns, against plain re-computations."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from runlens.llm.chat import conversation_digests
from runlens.llm.licences import licence_report
from runlens.llm.near_duplicates import linked_fingerprints, near_duplicate_groups
from runlens.llm.quality import quality_report
from runlens.llm.shards import shard_report

WORDS = "the of and water house river never seven green over under light stone paper".split()
SPACE = "[^\x20\x09-\x0D]+"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + draw.choice(["", "s", "ed", "é"]) + str(draw.randint(0, 40)) for _ in range(words)]


def texts() -> dict[int, str | None]:
    """Made-up documents: nearly equal texts, copies, symbols, repeated lines, notices, and odd ones."""
    made: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "ONE", 5: "a b\n" * 60, 6: "x " * 200}
    for group in range(12):
        words = prose(group, 300)
        made[100 + group] = " ".join(words)
        made[200 + group] = " ".join(words[:150] + ["changed"] + words[151:])
        made[300 + group] = "\n".join(" ".join(words[at:at + 9]) + "#$%"[:at % 4] for at in range(0, 300, 9))
    made[400] = made[100]
    made[401] = f"{made[101]}\nAll rights reserved. CC BY 4.0; GENERAL public-license; cc by"
    return made


@pytest.fixture(scope="module")
def source(spark) -> str:
    from runlens.session import shared_scratch

    folder = shared_scratch(spark, "corpus")
    rows = [(i, text, ["en", "de", None][i % 3], "s", len(text or "")) for i, text in texts().items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in texts()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    benchmark = [("b1", " ".join(prose(3, 300)[40:60])), ("b2", None)]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def fingerprint(text: str | None) -> int:
    words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, source):
    marks = {i: fingerprint(text) for i, text in texts().items()}
    group = dict(zip(marks, marks))
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in near_duplicate_groups(spark, source).collect()}
    assert found == {i: (f"{marks[i]:016x}", group[i]) for i in marks}


def test_fingerprints_link_up_to_four_bits(spark):
    draw, made, expected = random.Random(1), [], set()
    for at in range(60):
        first = draw.getrandbits(64)
        bits = at % 6 + 1
        second = first ^ sum(1 << bit for bit in draw.sample(range(64), bits))
        made += [first, second]
        if bits <= 4:
            expected.add(frozenset((first, second)))
    signed = [(value - (value >> 63 << 64),) for value in made]
    rows = linked_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert len(rows) == len(expected)
    assert {frozenset((row["a"] % 2**64, row["b"] % 2**64)) for row in rows} == expected


def test_quality_counts(spark, source):
    found = {row["doc_id"]: row for row in quality_report(spark, source).collect()}
    for i, text in texts().items():
        words = re.findall(SPACE, text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + n for at, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for n in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        row, failed = found[i], len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        counted = (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"])
        assert counted == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed), i
        assert not (failed and row["kept"])


def test_shard_sizes_and_slots(spark, source):
    slots: dict[int, list[int]] = {}
    rows = shard_report(spark, source).collect()
    for row in rows:
        text = (texts()[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(text) + 16, zlib.crc32(text), "bytes")
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(rows) == len(texts()) and set(slots) <= set(range(40))
    assert all(sorted(own) == [*range(len(own))] for own in slots.values())


def test_licence_phrases(spark, source):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for row in licence_report(spark, source).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts()[row["doc_id"]] or ""))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if tuple(words[at:at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        counted = (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"])
        assert counted == (len(words), len(places), min(starts, default=None), max(starts, default=None), labels)
        assert set(filter(None, labels.split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_conversation_digests(spark):
    # Made-up turns with control strings, white space and characters of several bytes.
    draw, parts = random.Random(2), ["</s>", "[INST]", "[/INST]", "␛", " ", "\n", "é", "日本", "ok", "<s>", "[INST", "😀"]
    made = {c: [(draw.choice(["user", "assistant"]), "".join(draw.choices(parts, k=draw.randint(0, 12)))) for _ in range(draw.randint(1, 5))] for c in range(80)}
    rows = [(c, at, role, text or None) for c, turns in made.items() for at, (role, text) in enumerate(turns)]
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == len(made)
    for row in found:
        turns = made[row["conv_id"]]
        learnt = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learnt))
        assert (row["turns_sha256"], row["loss_sha256"]) == (sha256(whole.encode()).hexdigest(), sha256(learnt.encode()).hexdigest())


def test_pipeline_keeps_one_clean_copy(spark, source):
    rows = {row["doc_id"]: row for row in corpus_pipeline.run(spark, source).collect()}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_rules", "line_dedup", "near_duplicates", "decontamination", "sentencepiece"]
    assert {0, 1, 2, 3, 4, 5, 6} & set(rows) == set(), "texts without enough words, or of repeated ones"
    assert 400 not in rows, "an exact copy"
    assert 103 not in rows and 203 not in rows, "they hold a benchmark passage"
    clean = {100 + group for group in range(12)} - {103}
    assert clean <= set(rows) and all(rows[i]["text"] == texts()[i] for i in clean)
    assert all(rows[i]["n_tokens"] == len(rows[i]["ids"]) for i in clean)
