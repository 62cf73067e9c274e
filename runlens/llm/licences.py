"""Licence notices in documents, found through a positional index of rare words.

Every notice template is known by its rarest words over the whole corpus. Where a
document holds such a word, the template's postings say where the notice would
begin; places that agree on the beginning, give or take a few words, are intersected,
the template's words are compared there in order, and a label is given only if all its
key phrases stand in the notice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.batches import map_text, sample_table
from runlens.llm.words import corpus_counts, folded_words

# Phrases that give a label wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Notice:
    """A licence notice: its usual wording, and the phrases without which it is not that licence."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Usual wordings of licence notices, each with its SPDX-like label.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        ("permission is hereby granted", "free of charge", "this software"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use", "source and binary forms"),
    ),
    # Only the three-clause form has this sentence; both forms get the label above.
    Notice(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        ("endorse or promote products", "prior written permission"),
    ),
    Notice("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    Notice("gpl-2.0", "This work is licensed under the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    Notice(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    Notice(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    Notice(
        "gpl-1.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 1, or (at your option) any later version",
        ("gnu general public license", "version 1"),
    ),
    Notice("lgpl", "licensed under the GNU Lesser General Public License", ("lesser general public license",)),
    Notice(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        ("lesser general public license",),
    ),
    Notice(
        "agpl-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("affero general public license", "version 3"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify", "with or without fee"),
    ),
    Notice(
        "epl-1.0",
        "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
        ("eclipse public license v1 0",),
    ),
    Notice(
        "epl-2.0",
        "made available under the terms of the Eclipse Public License 2.0 which is available at",
        ("eclipse public license 2 0",),
    ),
    Notice(
        "bsl-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
        ("person or organization", "accompanying documentation"),
    ),
    Notice(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
        ("permission is granted to anyone", "alter it and redistribute it freely"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc", "4 0")),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa", "4 0")),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc0-1.0", "dedicated to the public domain under CC0 1.0", ("cc0", "public domain")),
)
# Rare words looked up for each notice, and the share of its words that must be found in its order.
RARE_WORDS = 3
LEAST_SHARE = 0.6
# Words that may be put into a notice, or left out of it, between two of its rare words.
MOST_SHIFT = 3


def _places(words: list[bytes], joined: bytes, phrase: bytes) -> list[int]:
    """Where the phrase's words stand one after another; ``joined`` has a space before and after each word."""
    if b" " + phrase + b" " not in joined:
        return []
    wanted = phrase.split()
    return [i for i, word in enumerate(words) if word == wanted[0] and words[i:i + len(wanted)] == wanted]


class NoticeIndex:
    """Postings of each notice's rarest words: word to (notice, place in the notice)."""

    def __init__(self, notices: tuple[Notice, ...], documents_with: Mapping[str, int]) -> None:
        self.notices = [(n.label, folded_words(n.text.encode()), [p.encode() for p in n.key_phrases]) for n in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, words, _) in enumerate(self.notices):
            rarest = sorted(set(words), key=lambda word: (documents_with.get(word.decode(), 0), word))[:RARE_WORDS]
            for place, word in enumerate(words):
                if word in rarest:
                    self.postings.setdefault(word, []).append((number, place))

    def find(self, words: list[bytes]) -> tuple[set[str], float]:
        """Labels of the notices in a text, and the largest share of a notice's words found in its order."""
        begins: Counter[tuple[int, int]] = Counter()
        for at, word in enumerate(words):
            for number, place in self.postings.get(word, ()):
                begins[number, at - place] += 1
        labels, best = set(), 0.0
        for number, begin in begins:
            label, wording, phrases = self.notices[number]
            # A word more or less inside the notice moves where its later words say that it begins.
            votes = sum(begins.get((number, begin + shift), 0) for shift in range(MOST_SHIFT + 1))
            if votes < min(2, len(wording)):
                continue
            found = words[max(0, begin):begin + len(wording) + MOST_SHIFT]
            text = b" " + b" ".join(found) + b" "
            if not all(b" " + phrase + b" " in text for phrase in phrases):
                continue
            blocks = SequenceMatcher(None, wording, found, autojunk=False).get_matching_blocks()
            share = sum(block.size for block in blocks) / len(wording)
            if share >= LEAST_SHARE:
                labels.add(label)
                best = max(best, share)
        return labels, best


def licence_notices(
    docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Find licence phrases and notices in whole texts.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start; null without any), base_labels
    (of phrases), labels (of phrases and notices), both sorted, and score: the
    largest share of a notice's words that are found in its order, 0 without a
    notice. A null or empty text has no words and no labels.
    """
    spark = docs.sparkSession
    vocabulary = sorted({word.decode() for notice in notices for word in folded_words(notice.text.encode())})
    words = spark.createDataFrame([(word,) for word in vocabulary], "word string")
    # As many rows as the notices have distinct words.
    documents_with = {row["word"]: row["documents"] for row in corpus_counts(docs, words).collect()}
    base = [(phrase.encode(), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, documents_with)
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = folded_words(text)
                joined = b" " + b" ".join(found) + b" "
                places = [(at, label) for phrase, label in base for at in _places(found, joined, phrase)]
                own, score = index.find(found)
                starts, given = [at for at, _ in places], {label for _, label in places}
                rows.append((
                    len(found), len(places), min(starts, default=None), max(starts, default=None),
                    sorted(given), sorted(given | own), score,
                ))
            columns = [*zip(*rows)]
            kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id")} | {n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)}
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels array<string>, labels array<string>, score double"
    )
    return map_text(texts, "text", scan, schema)


def licence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with labels as comma-separated text."""
    found = licence_notices(sample_table(spark, source_dir, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
