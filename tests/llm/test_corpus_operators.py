"""The corpus operators against plain re-computations, over rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import simple8b
from runlens.llm.chat import ChatTemplate, chat_tokenizer, conversation_digests, format_conversations, read_conversations
from runlens.llm.components import _towards_minimum
from runlens.llm.contamination import contaminated_words, drop_contaminated
from runlens.llm.licences import licence_notices
from runlens.llm.line_chunks import drop_repeated_lines, remove_repeated_chunks
from runlens.llm.near_duplicates import keep_one_per_group, linked_fingerprints, near_duplicates
from runlens.llm.pieces import decode_pieces, encode_and_decode, encode_pieces
from runlens.llm.quality import binomial_tail, drop_low_quality, quality_verdicts
from runlens.llm.repeated_passages import repeated_passages
from runlens.llm.shards import assign_shards
from runlens.llm.token_files import read_token_ids, write_token_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, d long, k long, words string"


def prose(seed: int, words: int, lines: int = 9) -> str:
    """Made-up text with a new line after every few words."""
    draw = random.Random(seed)
    made = ["".join(draw.choice("abcdeinorstéß") for _ in range(draw.randint(2, 7))) for _ in range(words)]
    return "".join(word + ("\n" if i % lines == lines - 1 else " ") for i, word in enumerate(made)).strip()


SHARED = prose(1, 60)
# Rows of every awkward kind: null and empty texts, copies, repeated rows, a long text, a null id.
TEXTS = [
    (0, prose(2, 90)), (1, None), (2, ""), (3, "  \n \t"), (4, prose(2, 90)), (5, f"{prose(3, 30)}\n{SHARED}\n{prose(4, 30)}"),
    (6, f"{prose(5, 40)}\n{SHARED}\n{prose(6, 20)}"), (7, prose(7, 5000)), (8, "one"), (8, "one"), (None, prose(8, 70)),
    (9, "</s>[INST] ▁ x  y <|endoftext|> 日本 😀\0"), (10, "Licensed under CC BY-NC 4.0.\nAll rights reserved."), (11, "a" * 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i == 3 else "en", "s", 0, 1, 2, "w") for i, text in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_simple8b_round_trip():
    draw = np.random.default_rng(0)
    for _ in range(50):
        lengths = draw.integers(0, 400, 4)
        values = np.concatenate([draw.integers(0, 2 ** int(draw.integers(1, 64)), n, dtype=np.uint64) for n in lengths])
        sizes, _ = simple8b.blocks_of(lengths)
        words, per_block = simple8b.encode(values, sizes)
        assert (simple8b.decode(words, np.cumsum(per_block) - per_block, sizes) == values).all()


def test_token_files_hold_the_tokenizers_ids(spark, docs, scratch, tokenizers):
    from tokenizers import Tokenizer

    file = f"{tokenizers}/byte_bpe_50k.json"
    write_token_ids(docs, scratch, file)
    rows = read_token_ids(spark, scratch).collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    expected = []
    for doc_id, text in sorted(TEXTS, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected
    assert zlib.crc32(expected[0][3]) > 0


def test_pieces_equal_the_library(spark, docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    file = f"{tokenizers}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=file)
    found = decode_pieces(encode_pieces(docs, file), file).collect()
    assert sorted(map(str, encode_and_decode(docs, file).collect())) == sorted(map(str, found))
    expected = [(i, library.encode(text or "") + [2]) for i, text in TEXTS]
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in found) == sorted(
        (str(i), ids, library.decode(ids)) for i, ids in expected
    )


def test_pieces_of_random_text(tokenizers):
    from sentencepiece import SentencePieceProcessor

    from runlens.llm.pieces import piece_model

    file, draw = f"{tokenizers}/piece_bpe_32k.model", random.Random(4)
    texts = ["".join(draw.choice("abcdeinrst ▁\néß日=-") for _ in range(draw.randint(0, 60))) for _ in range(2000)]
    ids, lengths = piece_model(file).encode(pa.array(texts))
    found = [list(x) for x in np.split(ids, np.cumsum(lengths)[:-1])]
    assert found == SentencePieceProcessor(model_file=file).encode(texts)


def test_chat_escapes_and_masks(spark, tokenizers):
    # Made-up turns, with control strings, a null text, a repeated row and a conversation without an answer.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ␛ ok [/INST] é"), (1, 2, "assistant", None),
        (1, 3, "assistant", " more"), (2, 0, "user", "x"), (2, 0, "user", "x"), (None, None, None, None),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    file = f"{tokenizers}/byte_bpe_50k.json"
    rows = {r.conv_id: r for r in read_conversations(format_conversations(frame, file), file).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert rows[1].loss_text == "</s>[INST] ␛ ok [/INST] é more"
    assert (len(rows[2].turns), rows[2].loss_text) == (2, "")
    assert rows[None].turns[0].text == ""
    assert conversation_digests(frame.limit(0), tokenizers).count() == 0
    template = ChatTemplate()
    assert template.unescape(template.escaped("␛␛<s<s>␛</s>")) == "␛␛<s<s>␛</s>"


def test_chat_ids_equal_the_library(tokenizers):
    from tokenizers import AddedToken, Tokenizer

    # Made-up turns with control strings, white space and characters of several bytes.
    parts = ["</s>", "[INST]", "[/INST]", "␛", " ", "  ", "\n", "\t", "é", "日本", "😀", "hello", "'s", "12", "<|endoftext|>"]
    draw, file, template = random.Random(6), f"{tokenizers}/byte_bpe_50k.json", ChatTemplate()
    turns = [[(draw.choice(["user", "", " x "]), "".join(draw.choices(parts, k=draw.randint(0, 9)))) for _ in range(at % 5)] for at in range(500)]
    texts = [template.render(own)[0] for own in turns]
    library = Tokenizer.from_file(file)
    library.add_special_tokens([AddedToken(mark, normalized=False) for mark in template.marks])
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    ids, _, _ = chat_tokenizer(file, template).encode(texts)
    assert ids.tolist() == sum(expected, [])
    assert chat_tokenizer(file, template).decode(ids, np.array([*map(len, expected)])) == texts


def test_near_duplicates_against_all_pairs(spark, docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    value = [r.fingerprint & (2**64 - 1) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (value[a] ^ value[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    for at, row in enumerate(rows):
        members = [r.doc_id for r, g in zip(rows, group) if g == group[at] and r.doc_id is not None]
        assert row.component_id == min(members, default=None)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 5, 6, 7, 8, 9, 10, 11]


def test_near_duplicates_send_no_table_to_every_executor(spark, docs, capsys):
    links = spark.createDataFrame([(1, 2), (2, 3)], "u long, v long")
    for found in (linked_fingerprints(spark.range(3).toDF("fingerprint")), _towards_minimum(links), near_duplicates(docs), keep_one_per_group(docs)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_texts_under_a_repeated_id_are_kept_apart(spark):
    copied, own, near = prose(20, 80), prose(21, 80), prose(22, 400)
    rows = [(1, copied), (2, copied), (2, own), (3, near), (3, f"{near} x"), (None, own), (None, prose(23, 80))]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {tuple(row) for row in kept} - {rows[3], rows[4]} == {rows[0], rows[2], rows[6]}


def test_repeated_passages_against_all_windows(docs):
    words = {(i, t): (t or "").encode().split() for i, t in TEXTS}
    windows = Counter(tuple(w[at:at + 50]) for w in words.values() for at in range(len(w) - 49))
    expected = {}
    for (doc_id, _), own in words.items():
        places = {p for at in range(len(own) - 49) if windows[tuple(own[at:at + 50])] > 1 for p in range(at, at + 50)}
        if places:
            expected[doc_id] = places
    found = repeated_passages(docs).collect()
    assert {r.doc_id: {p for s in r.passages for p in range(s.begin, s.end)} for r in found} == expected
    assert {r.doc_id for r in found if r.removable} == {4, 6}


def check_passages(spark, texts: list[str]) -> None:
    """Compare passages and removable parts with those of all windows of 50 words."""
    first, often, expected = {}, Counter(), {}
    words = [text.split() for text in texts]
    windows = [[tuple(own[at:at + 50]) for at in range(len(own) - 49)] for own in words]
    for i, own in enumerate(windows):
        often.update(own)
        for at, window in enumerate(own):
            first.setdefault(window, (i, at))
    for i, own in enumerate(windows):
        shared = {p for at, w in enumerate(own) if often[w] > 1 for p in range(at, at + 50)}
        if shared:
            expected[i] = shared, {p for at, w in enumerate(own) if first[w] != (i, at) for p in range(at, at + 50)}
    rows = repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    found = {r.doc_id: tuple({p for s in spans for p in range(s.begin, s.end)} for spans in (r.passages, r.removable)) for r in rows}
    assert found == expected


def test_every_later_copy_of_a_passage_is_removable(spark):
    passages = [prose(20 + i, 50 + 5 * i) for i in range(8)]
    copies = [passage for passage in passages for _ in range(10)]
    check_passages(spark, [f"{prose(100 + i, 45)} {text} {prose(300 + i, 45)}" for i, text in enumerate(copies)] + ["x " * 120])


def test_passages_are_found_among_copies_that_share_less(spark):
    texts = []
    for i in range(8):
        words = prose(40 + i, 50).split()
        texts += [" ".join(words)] * 2 + [" ".join(words[:40])] * 25 + [" ".join(words[10:])] * 25
    check_passages(spark, [f"{prose(1000 + i, 45)} {text} {prose(3000 + i, 45)}" for i, text in enumerate(texts)])


def test_line_dedup_keeps_the_first_copy(docs):
    rows = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert rows[0] == TEXTS[0][1] and rows[4] == ""
    assert rows[5] == TEXTS[5][1] and len(rows[6]) < len(TEXTS[6][1])
    assert rows[1] is None and rows[7] == TEXTS[7][1]
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns and 4 not in {r.doc_id for r in kept.collect()}


def test_line_dedup_against_all_runs_of_lines(spark):
    draw = random.Random(5)
    pool = [prose(i, 6) for i in range(100, 160)] + ["", " "]
    runs = [[draw.choice(pool) for _ in range(draw.randint(2, 6))] for _ in range(30)]
    texts = []
    for i in range(150):  # repeated runs of lines, each time between other lines
        parts = [draw.choice(runs) if draw.random() < 0.5 else [prose(1000 + 10 * i + j, 6)] for j in range(7)]
        texts.append([line for part in parts for line in part])
    texts.append(["x y"] * 5)
    first, expected = {}, {}
    for i, lines in enumerate(texts):
        worded, cut = [at for at, line in enumerate(lines) if line.strip()], set()
        for begin, last in zip(worded, worded[1:]):
            doc, at = first.setdefault(tuple(lines[begin:last + 1]), (i, begin))
            if (doc, at) != (i, begin):
                cut |= set(range(begin, last + 1)) - (set(range(at, at + last + 1 - begin)) if doc == i else set())
        kept = "\n".join(line for at, line in enumerate(lines) if at not in cut)
        expected[i] = kept if kept.strip() else ""
    frame = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_chunks(frame).collect()} == expected
    assert expected[150] == "x y\nx y"


def test_decontamination_against_all_windows(spark, docs):
    item = " ".join(SHARED.split()[5:30])
    items = spark.createDataFrame([("a", item), ("b", "ONE"), ("c", None), ("a", item)], "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {("a", tuple(words(item)[at:at + 10])) for at in range(16)} | {("b", ("one",))}
    for row in contaminated_words(docs, items).collect():
        own = {tuple(words(t)) for i, t in TEXTS if i == row.doc_id}.pop()
        hit, names = set(), set()
        for name, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    names.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
    assert {5, 6, 8}.isdisjoint(r.doc_id for r in drop_contaminated(docs, items).collect())
    assert drop_contaminated(docs, items.limit(0)).count() == len(TEXTS)


def test_licences(docs):
    rows = {r.doc_id: r for r in licence_notices(docs).collect()}
    found = rows[10]
    assert (found.n_base, found.first_word, found.last_word) == (2, 2, 7)
    assert found.base_labels == ["cc-by", "reserved"] and found.labels == ["cc-by", "cc-by-nc-4.0", "reserved"]
    assert found.score == 1.0 and rows[0].labels == [] and rows[1].first_word is None


def test_standard_gpl_notices(spark):
    notice = (
        "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
        "# the Free Software Foundation, either version {}, or\n# (at your option) any later version."
    )
    gpl = "General Public License"
    cases = [(gpl, "3 of the License"), (gpl, "2 of the License"), (gpl, "1"), ("Lesser " + gpl, "3 of the License")]
    frame = spark.createDataFrame([(i, notice.format(*case)) for i, case in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licence_notices(frame).collect()}
    assert found == {0: ["gpl", "gpl-3.0"], 1: ["gpl", "gpl-2.0"], 2: ["gpl", "gpl-1.0"], 3: ["gpl", "lgpl"]}


def test_other_standard_notices(spark):
    affero = (
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version."
    )
    granted = "Permission is hereby granted, free of charge, to any person"
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice."
    )
    endorse = (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    )
    cases = {
        affero: ["agpl-3.0", "gpl"],
        f"{granted} obtaining a copy of this software and associated documentation files (the Software), to deal in it": ["mit"],
        f"{granted} or organization obtaining a copy of the software and accompanying documentation covered by this license": ["bsl-1.0"],
        bsd: ["bsd"],
        f"{bsd} {endorse}": ["bsd", "bsd-3-clause"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": ["isc"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "which are made available under the terms of the Eclipse Public License v1.0\nwhich accompanies this distribution": ["epl-1.0"],
        "are made available under the\nterms of the Eclipse Public License 2.0 which is available at the address below": ["epl-2.0"],
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it "
        "and redistribute it\nfreely, subject to the following restrictions": ["zlib"],
        # Words put into a notice and left out of it.
        "Licensed, where so marked, under the Apache License, Version 2.0": ["apache-2.0"],
        "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that "
        "following conditions are met": ["bsd"],
        # Single words of notices, and many of them, are no notice.
        "permission to alter software in the public domain by a person or organization": [],
        "license " * 5000: [],
    }
    frame = spark.createDataFrame([*enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licence_notices(frame).collect()}
    assert found == dict(enumerate(cases.values()))


def test_shards_balance_bytes_and_number_rows(spark, docs):
    many = spark.range(4000).selectExpr("id as doc_id", "repeat('x', int(id % 97)) as text", "if(id % 3 = 0, 'en', 'de') as lang")
    rows = assign_shards(many, 7).collect()
    sizes, slots = Counter(), {}
    for row in rows:
        sizes[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == 4000 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert assign_shards(docs, 5).count() == len(TEXTS)
    assert assign_shards(docs.limit(0), 5).count() == 0


def test_quality_rules(spark, docs):
    assert binomial_tail(10, 0, 0.1) == pytest.approx(0.9**10) and binomial_tail(5, 5, 0.3) == 1.0
    good = [(i, prose(i, 60), "en") for i in range(100, 900)]
    bad = [(i, prose(i, 60).replace(" ", "$$$ "), "en") for i in range(900, 950)]
    corpus = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 900)) for i, _, _ in good + bad], "doc_id long, quality int")
    rows = quality_verdicts(corpus, labels).collect()
    assert not any(r.kept for r in rows if r.doc_id >= 900)
    assert sum(r.kept for r in rows if r.doc_id < 900) >= 0.97 * 800
    # Without labels only the outright rules decide.
    kept = drop_low_quality(docs, labels.limit(0))
    assert {r.doc_id for r in kept.collect()} == {0, 4, 5, 6, 7, None}


def test_quality_cutoffs_reach_strata_with_few_labels(spark):
    # "de" has too few labels for a cutoff of its own, and "fr" has none.
    sizes = {"en": range(1000, 2000), "es": range(2000, 2700), "de": range(3000, 3060), "fr": range(4000, 4010)}
    good = [(i, prose(i, 60), lang) for lang, ids in sizes.items() for i in ids]
    bad = [(i, prose(i, 60).replace(" ", "$$$ "), lang) for at, lang in enumerate(sizes) for i in range(5000 + 10 * at, 5010 + 10 * at)]
    corpus = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 5000)) for i, _, lang in good + bad if lang != "fr"], "doc_id long, quality int")
    rows = quality_verdicts(corpus, labels).collect()
    assert {r.stratum for r in rows if r.doc_id >= 5000 and r.kept} == {"fr"}
    assert sum(r.kept for r in rows if r.doc_id < 5000) >= 0.97 * len(good)
