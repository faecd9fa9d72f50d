"""Byte-pair encoding and decoding with a given vocabulary file."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatlake.llm.columns import with_fields

#: Unicode white space. No piece of a word-split vocabulary crosses it.
SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
#: Latin text, which is cut into pieces by PIECES; other text goes through the vocabulary file's own rules.
NOT_LATIN = re.compile("[^\0-\u024f]")
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Pieces whose ids a worker remembers in each of two generations, and the longest it remembers.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 60

_coders: dict[int, "WordCoder"] = {}


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordCoder:
    """Encodes text with a lower-case BPE vocabulary over bytes whose words end in a suffix."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.rules = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = re.compile("|".join(sorted(map(re.escape, self.special), key=len, reverse=True)) or "(?!)")
        model = model["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.symbols = byte_symbols()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[int]:
        """Merge a piece's symbols, best rank first and leftmost among equals.

        Symbols form a doubly linked list. The queue keeps entries whose symbols
        have changed since; they are recognized and skipped when they come up.
        """
        ids, merges = self.ids, self.merges.get
        symbols = [ids[s] for s in [*piece[:-1], piece[-1] + self.suffix] if s in ids]
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(found[0], i, pair, found[1]) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := merges(pair))]
        heapq.heapify(queue)
        while queue:
            _, left, pair, merged = heapq.heappop(queue)
            right = after[left]
            if right >= size or (symbols[left], symbols[right]) != pair:
                continue
            symbols[left], symbols[right] = merged, -1
            after[left] = end = after[right]
            if end < size:
                before[end] = left
                if found := merges(pair := (merged, symbols[end])):
                    heapq.heappush(queue, (found[0], left, pair, found[1]))
            if (start := before[left]) >= 0 and (found := merges(pair := (symbols[start], merged))):
                heapq.heappush(queue, (found[0], start, pair, found[1]))
        return [s for s in symbols if s >= 0]

    def pieces(self, text: str) -> list[str]:
        """Cut a text without special tokens as the vocabulary's rules do, bytes as symbols."""
        return [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]

    def remember(self, key: str, ids: list[int] | bytes) -> bytes:
        ids = ids if isinstance(ids, bytes) else np.array(ids, np.int32).tobytes()
        if len(key) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[key] = ids
        return ids

    def encode_plain(self, text: str) -> list[bytes]:
        """Ids of each piece or word of a text without special tokens, as 32-bit integers."""
        latin = not NOT_LATIN.search(text)
        parts = []
        for word in PIECES.findall(text.lower()) if latin else SPACES.split(text):
            ids = self.known.get(word if latin else " " + word)
            if ids is None:
                key = word if latin else " " + word
                if (ids := self.older.get(key)) is None:
                    pieces = ["".join(map(self.symbols.__getitem__, word.encode()))] if latin else self.pieces(word) if word else []
                    ids = [i for piece in pieces for i in self.merge(piece)]
                ids = self.remember(key, ids)
            parts.append(ids)
        return parts

    def encode(self, text: str) -> np.ndarray:
        parts: list[bytes] = []
        start = 0
        for found in self.special_pattern.finditer(text):
            parts += self.encode_plain(text[start : found.start()])
            parts.append(np.array([self.special[found[0]]], np.int32).tobytes())
            start = found.end()
        return np.frombuffer(b"".join(parts + self.encode_plain(text[start:])), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary strings joined by a space, word-end marks included."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def with_tokens(documents: DataFrame, vocabulary: str | Path, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Add each text's token ids and the text that they decode to.

    vocabulary: a BPE model file of the `tokenizers` library whose words end in a
    suffix and whose white space is dropped. The file is read here, not on executors.
    A null or empty text has no ids and decodes to "". Rows, repeated or not, stay
    as they are; columns already named `ids` or `decoded` are replaced.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(definition.value)
        if key not in _coders:
            _coders[key] = WordCoder(definition.value)
        coder = _coders[key]
        for texts in batches:
            found = [coder.encode(t.as_py() or "") for t in texts]
            starts = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([*found, np.empty(0, np.int32)]))), pa.array(map(coder.decode, found), pa.string())],
                ["ids", "decoded"],
            )

    return with_fields(documents, F.arrow_udf(code, "struct<ids:array<int>,decoded:string>")(F.col(text)), {ids: "ids", decoded: "decoded"})
