"""SentencePiece BPE encoding and decoding with array operations.

A word's symbols are merged as the sentencepiece library merges them: again and
again the adjacent pair whose merged piece has the best score, leftmost first.
Here all distinct words of a batch merge at once. Their symbols lie in one flat
array; each round finds the best pair of every word (a segmented minimum of pair
ranks), merges it, and compacts the array, until no word has a pair left.

Only pieces made of spaces have a space after another character's place, so no
merge crosses the start of a word and each distinct word is encoded once per task.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.batches import BatchMapper, map_batches, map_text, sample_table
from runlens.llm.chunks import ChunkEncoder, cut_at_spaces, ranges

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
_CUT = re.compile("(?<=[^ ]) ")


def _cut(text: str) -> list[str]:
    """Pieces of a text with the space that goes before it, cut at each space after another character."""
    first, *rest = _CUT.split(" " + text) if text else [" "]
    return [first[1:], *rest] if text else []


def _invalid_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each-invalid-byte", _invalid_byte)


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback, as lookup arrays."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.end_id = model.eos_id()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(size)]
        pieces = {name: i for i, name in enumerate(names) if not special[i]}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the model has pieces that span words")
        self._byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)

        # Symbols: the pieces, then characters that occur only inside pieces, then other code points.
        inner = sorted({c for piece in pieces for c in piece} - pieces.keys())
        symbols = pieces | {c: size + i for i, c in enumerate(inner)}
        self._size, self._other = size, size + len(inner)
        self._code_points = np.array([*map(ord, inner)], np.int64)
        self._symbol_of = np.arange(0x110000, dtype=np.int32) + self._other
        for c, symbol in symbols.items():
            if len(c) == 1:
                self._symbol_of[ord(c)] = symbol
        self._symbol_of[ord(" ")] = self._symbol_of[ord(SPACE)]

        # Rank of a piece: 0 for the best score. A pair merges into the piece that its texts spell.
        order = sorted(pieces, key=lambda piece: (-model.get_score(pieces[piece]), pieces[piece]))
        rank = {piece: r for r, piece in enumerate(order)}
        self._merged = np.array([pieces[piece] for piece in order], np.int32)
        rows: dict[int, list[tuple[int, int]]] = {}
        # A merge may come before other places of its pair only if no better pair can follow from it.
        self._repeatable = np.ones(len(order), bool)
        for piece, r in rank.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    rows.setdefault(symbols[left], []).append((symbols[right], r))
                for part in (left, right):
                    if rank.get(part, -1) > r:
                        self._repeatable[rank[part]] = False
        self._table(rows)

        surfaces = [b"" if model.is_control(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        surfaces[model.unk_id()] = " ⁇ ".encode()
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        self._surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self._surface_lengths = np.array([*map(len, surfaces)], np.int64)
        self._surface_starts = np.cumsum(self._surface_lengths) - self._surface_lengths
        self._spaced = np.array([name.startswith(SPACE) for name in names])
        self._silent = np.array([model.is_control(i) for i in range(size)])
        self._chunks = ChunkEncoder(self._encode_words)

    def _table(self, rows: dict[int, list[tuple[int, int]]]) -> None:
        """Lay the sparse table of pairs in one array, each left symbol's row shifted to free places."""
        slots = 1 << 21
        self._owner = np.full(slots + self._other + 1, -1, np.int32)
        self._rank = np.full(slots + self._other + 1, NO_PAIR, np.int32)
        self._shift = np.zeros(self._other + 1, np.int64)
        random = np.random.default_rng(0)
        for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
            rights, ranks = np.array(row).T
            shift = 0
            while (self._owner[shift + rights] >= 0).any():
                shift = int(random.integers(slots))
            self._owner[shift + rights] = left
            self._rank[shift + rights] = ranks
            self._shift[left] = shift

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = np.minimum(left, self._other), np.minimum(right, self._other)
        at = self._shift[left] + right
        return np.where(self._owner[at] == left, self._rank[at], NO_PAIR)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, each after its space; where each word's ids start, and how many."""
        symbols = self._symbol_of[np.frombuffer((" " + " ".join(words)).encode("utf-32-le"), np.uint32)]
        lengths = np.array([len(word) + 1 for word in words], np.int64)
        word = np.arange(len(words))
        starts = np.cumsum(lengths) - lengths
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        ranks[:-1] = self._pair_ranks(symbols[:-1], symbols[1:])
        ranks[starts[1:] - 1] = NO_PAIR
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word):
            best = np.minimum.reduceat(ranks, starts)
            ended = best == NO_PAIR
            if ended.any():
                of_ended = np.repeat(ended, lengths)
                done.append((word[ended], lengths[ended], symbols[of_ended]))
                symbols, ranks = symbols[~of_ended], ranks[~of_ended]
                word, lengths, best = word[~ended], lengths[~ended], best[~ended]
                starts = np.cumsum(lengths) - lengths
                if not len(word):
                    break
            segment = np.repeat(np.arange(len(word)), lengths)
            at = np.flatnonzero(ranks == best[segment])
            of = segment[at]
            first = np.concatenate([[True], of[1:] != of[:-1]])
            # In a run such as aaaa, every second place overlaps the one before it.
            run_start = np.concatenate([[True], (at[1:] != at[:-1] + 1) | first[1:]])
            place_in_run = np.arange(len(at)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
            at = at[first | (self._repeatable[best[of]] & (place_in_run % 2 == 0))]

            symbols[at] = self._merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            ranks[at] = ranks[at + 1]  # a word's last symbol has no pair, now as before
            lengths = lengths - np.bincount(segment[at], minlength=len(word))
            starts = np.cumsum(lengths) - lengths
            at = at - np.arange(len(at))
            symbols, ranks = symbols[keep], ranks[keep]
            last = np.zeros(len(symbols), bool)
            last[starts + lengths - 1] = True
            touched = np.concatenate([at, at[at > 0] - 1])
            touched = touched[~last[touched]]
            ranks[touched] = self._pair_ranks(symbols[touched], symbols[touched + 1])
            ranks[last] = NO_PAIR
        word, lengths = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
        ids, counts = self._with_bytes(np.concatenate([d[2] for d in done]))
        total = np.concatenate([[0], np.cumsum(counts)])
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[word] = total[bounds[:-1]]
        sizes[word] = total[bounds[1:]] - total[bounds[:-1]]
        return ids, starts, sizes

    def _with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by the ids of their UTF-8 bytes."""
        counts = np.ones(len(symbols), np.int64)
        unknown = np.flatnonzero(symbols >= self._size)
        code = symbols[unknown].astype(np.int64)
        inner = code < self._other
        code[inner] = self._code_points[code[inner] - self._size]
        code[~inner] -= self._other
        counts[unknown] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        ids = np.repeat(symbols, counts)
        width = np.repeat(counts[unknown], counts[unknown])
        place = ranges(np.zeros(len(unknown), np.int64), counts[unknown])
        code = np.repeat(code, counts[unknown]) >> (6 * (width - 1 - place))
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[width]
        byte = np.where(place == 0, lead | code, 0x80 | (code & 0x3F))
        ids[ranges((np.cumsum(counts) - counts)[unknown], counts[unknown])] = self._byte_ids[byte]
        return ids, counts

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each; no start or end ids."""
        texts = pc.replace_substring(texts, SPACE, " ")
        return self._chunks.encode(*cut_at_spaces(texts, pc.match_substring_regex(texts, "^ |  |^$"), _cut))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts of id sequences that lie one after another and have these lengths."""
        sizes = self._surface_lengths[ids]
        data = self._surface[ranges(self._surface_starts[ids], sizes)].tobytes()
        total = np.concatenate([[0], np.cumsum(sizes)])
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        texts = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            begin = a
            while begin < b and self._silent[ids[begin]]:
                begin += 1
            # The space put before every text on encoding goes.
            skip = int(begin < b and self._spaced[ids[begin]])
            texts.append(data[total[a] + skip:total[b]].decode("utf-8", "each-invalid-byte"))
        return texts


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per worker process."""
    return PieceModel(path)


def _encoder(model_file: str) -> BatchMapper:
    """Maps batches of doc_id and text to doc_id and ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            ids, lengths = model.encode(batch.column("text").fill_null(""))
            ids = np.insert(ids, np.cumsum(lengths), model.end_id)
            offsets = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.int32)
            values = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": values})

    return encode


def _decoder(model_file: str) -> BatchMapper:
    """Maps batches of doc_id and ids to the same with the decoded text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = batch.column("ids")
                lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                texts = model.decode(ids.flatten().to_numpy(zero_copy_only=False), lengths)
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": ids, "decoded": texts})

    return decode


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode whole texts: doc_id and ids, the end id last.

    ``docs`` has doc_id and text; other columns are ignored. A null or empty
    text gives the end id alone. Repeated rows give repeated rows.
    """
    return map_text(_texts(docs), "text", _encoder(model_file), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the text of each row's ids (doc_id, ids) as ``decoded``; a null list gives an empty text."""
    return map_batches(encoded.select("doc_id", "ids"), _decoder(model_file), "doc_id long, ids array<int>, decoded string")


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """:func:`encode_pieces`, then :func:`decode_pieces`, in one pass that loads the model once per core."""
    encode, decode = _encoder(model_file), _decoder(model_file)
    return map_text(_texts(docs), "text", lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return the number of ids and digests of ids and decoded text."""
    model_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return encode_and_decode(sample_table(spark, source_dir, "documents"), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
