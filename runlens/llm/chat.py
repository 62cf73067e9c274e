"""Chat conversations as training examples with a loss mask aligned by offsets.

Each conversation is rendered to one text and encoded once. The span of every turn to
learn from is intersected with the sorted token offsets by binary search, so the mask
covers exactly those turns' texts. Spans and offsets count UTF-8 bytes, the unit of
byte-level tokenizers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import map_batches
from runlens.llm.chunks import ranges
from runlens.llm.token_files import byte_bpe

ROWS_PER_STEP = 200


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked: ``open`` role ``close`` text ``end``.

    A control string inside a role or text gets ``escape`` after its first
    character and so loses its meaning; an ``escape`` of the text itself is
    doubled. :meth:`unescape` undoes both. ``reserved`` names further strings
    that must not reach the tokenizer whole.
    """

    open: str = "[INST]"
    close: str = "[/INST]"
    end: str = "</s>"
    escape: str = "␛"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.open, self.close, self.end

    def escaped(self, text: str) -> str:
        doubled = text.replace(self.escape, self.escape * 2)
        if not any(control in doubled for control in (*self.marks, *self.reserved)):
            return doubled
        control = "|".join(map(re.escape, (*self.marks, *self.reserved)))
        return re.sub(f"(?=(?:{control}))(.)", lambda m: m[1] + self.escape, doubled, flags=re.DOTALL)

    def unescape(self, text: str) -> str:
        if self.escape not in text:
            return text
        mark = re.escape(self.escape)
        return re.sub(f"{mark}({mark}?)", r"\1", text)

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The whole conversation, and where each turn's text stands in its UTF-8 bytes."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{self.open}{self.escaped(role)}{self.close}", self.escaped(text)
            begin = at + len(head.encode())
            end = begin + len(body.encode())
            spans.append((begin, end))
            parts += [head, body, self.end]
            at = end + len(self.end.encode())
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """The turns of a rendered conversation."""
        turns = []
        for turn in rendered.split(self.end)[:-1]:
            role, _, text = turn.removeprefix(self.open).partition(self.close)
            turns.append((self.unescape(role), self.unescape(text)))
        return turns


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for their own code; the other bytes follow in order from 256.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted({*range(256)} - {*visible})
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(others)}


class ChatTokenizer:
    """A byte-level BPE tokenizer file with the template's marks as tokens of their own."""

    def __init__(self, path: str, template: ChatTemplate) -> None:
        from tokenizers import AddedToken, Tokenizer

        self._bpe = byte_bpe(path)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in template.marks])
        added = {number: token.content.encode() for number, token in tokenizer.get_added_tokens_decoder().items()}
        alphabet, size = _byte_alphabet(), tokenizer.get_vocab_size(with_added_tokens=True)
        surface = [added[i] if i in added else bytes(map(alphabet.get, tokenizer.id_to_token(i) or "")) for i in range(size)]
        self._surface = np.frombuffer(b"".join(surface), np.uint8)
        self._sizes = np.array([*map(len, surface)], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._marks = {mark: np.array([tokenizer.token_to_id(mark)]) for mark in template.marks}
        self._split = re.compile(f"({'|'.join(map(re.escape, template.marks))})").split

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, where each begins in the bytes of all texts, and the bytes of each text."""
        parts = [part for text in texts for part in self._split(text) if part]
        plain = iter(self._bpe.encode(pa.array([part for part in parts if part not in self._marks], pa.string())))
        ids = np.concatenate([np.zeros(0, np.int64), *(self._marks[part] if part in self._marks else next(plain) for part in parts)])
        sizes = self._sizes[ids]
        return ids, np.cumsum(sizes) - sizes, np.array([len(text.encode()) for text in texts], np.int64)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts of id sequences that lie one after another and have these lengths."""
        data = self._surface[ranges(self._starts[ids], self._sizes[ids])].tobytes()
        bounds = np.append(0, np.cumsum(self._sizes[ids]))[np.append(0, np.cumsum(lengths))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]


@cache
def chat_tokenizer(path: str, template: ChatTemplate) -> ChatTokenizer:
    """The tokenizer of a file and template, loaded once per worker process."""
    return ChatTokenizer(path, template)


def token_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens, by their sorted start offsets, begin inside one of the sorted spans."""
    edges = np.searchsorted(offsets, spans.reshape(-1), side="left")
    change = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(change, edges[0::2], 1)
    np.add.at(change, edges[1::2], -1)
    return np.cumsum(change)[:-1] > 0


def format_conversations(
    turns: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate(), learn_from: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render and encode conversations, one row each.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken in order of turn, then role, then text, nulls first; repeated rows
    are repeated turns. A null role or text is empty, and rows with a null conv_id
    form one conversation. ``tokenizer_file`` holds a byte-level BPE. Returns conv_id, formatted (the text), ids, and
    loss_mask (true for the tokens of turns whose role is in ``learn_from``).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_file, template)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_STEP):
                batch = whole.slice(start, ROWS_PER_STEP)
                turns = batch.column("turns").flatten()
                roles, bodies = (pc.fill_null(pc.struct_field(turns, name), "").to_pylist() for name in ("role", "text"))
                ends = np.cumsum(pc.list_value_length(batch.column("turns")).to_numpy()).tolist()
                rendered = [template.render([*zip(roles[a:b], bodies[a:b])]) for a, b in zip([0, *ends], ends)]
                texts = [text for text, _ in rendered]
                ids, offsets, sizes = tokenizer.encode(texts)
                text_starts = np.cumsum(sizes) - sizes
                spans = np.array([span for _, own in rendered for span in own], np.int64).reshape(-1, 2)
                spans += np.repeat(text_starts, np.diff(ends, prepend=0))[:, None]
                learnt = spans[np.isin(np.array(roles, object), [*learn_from])]
                bounds = pa.array(np.append(np.searchsorted(offsets, text_starts), len(ids)), pa.int32())
                yield pa.record_batch({
                    "conv_id": batch.column("conv_id"),
                    "formatted": texts,
                    "ids": pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32())),
                    "loss_mask": pa.ListArray.from_arrays(bounds, pa.array(token_mask(offsets, learnt))),
                })

    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    columns = [F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string"), F.col("text").cast("string")]
    grouped = turns.select(*columns).groupBy("conv_id").agg(ordered)
    return map_batches(grouped, encode, "conv_id long, formatted string, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Take formatted conversations apart again.

    Returns conv_id, turns (role and text of each, from the rendered text),
    loss_text (the unescaped text of the masked tokens, from their ids) and
    formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_file, template)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_STEP):
                batch = whole.slice(start, ROWS_PER_STEP)
                texts = batch.column("formatted").to_pylist()
                masked = batch.column("loss_mask").flatten().to_numpy(zero_copy_only=False)
                ids = batch.column("ids").flatten().to_numpy()[masked]
                ends = np.cumsum(pc.list_value_length(batch.column("ids")).to_numpy())
                lengths = np.diff(np.append(0, np.cumsum(masked))[ends], prepend=0)
                yield pa.record_batch({
                    "conv_id": batch.column("conv_id"),
                    "turns": pa.array([[{"role": r, "text": t} for r, t in template.parse(x)] for x in texts], kind),
                    "loss_text": [*map(template.unescape, tokenizer.decode(ids, lengths))],
                    "formatted_chars": pa.array([*map(len, texts)], pa.int64()),
                })

    schema = "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
    return map_batches(formatted, read, schema)


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and digest what their formatted form gives back."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    back = read_conversations(format_conversations(turns, tokenizer_file), tokenizer_file)
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
