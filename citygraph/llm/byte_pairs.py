"""Byte-pair encoding and decoding of whole texts with the vocabulary file of a tokenizer.

A text is split into words, and each word into its bytes. While two neighbours form a known pair, the
pair of lowest rank is merged. A short word is two lists: the boundaries of its parts and the rank of every
pair of neighbours. The lowest rank is found by a scan; its boundary goes, and the ranks beside it are looked
up anew. Words longer than ``SHORT`` bytes keep their pairs in a heap instead, as repeated scans of a
word take time with the square of its length. Both ways merge the same pairs in the same order."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
SHORT = 256
# Parts of texts whose ids each worker remembers, and the length up to which it does.
REMEMBERED, REMEMBERED_LENGTH = 250_000, 64
CHUNK_BYTES = 8_000_000
# Ranks hold the length of a pair's first part in their low half.
_NEVER, _FIRST = 1 << 60, (1 << 32) - 1

# A space followed by anything but white space always starts a new word.
_NEW_WORD = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" \s|\s \Z")
# The words of ASCII texts, as the vocabulary's splitting rule has them; other texts are left to that rule itself.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a letter: visible Latin-1 characters as themselves, the others
    as the letters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _read(path: str) -> tuple[list, dict[bytes, int], dict[str, int]]:
    """The pairs of a vocabulary file in order of rank, the ids of its tokens, and those of its control strings."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, model = _byte_of_letter(), content["model"]
    as_bytes = lambda token: bytes(letters[c] for c in token)
    pairs = [tuple(map(as_bytes, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    return pairs, {as_bytes(t): i for t, i in model["vocab"].items() if i not in added.values()}, added


class BytePairs:
    """Encodes texts with a vocabulary file of byte-level pairs."""

    def __init__(self, path: str):
        pairs, tokens, self.added = _read(path)
        # By a pair's joined bytes, its rank, with the length of its first part in the low half: no other split is a pair.
        self.pairs = {first + second: rank << 32 | len(first) for rank, (first, second) in enumerate(pairs)}
        if len(self.pairs) < len(pairs):
            raise ValueError(f"two pairs of {path} give the same token")
        self.ids = {token: i.to_bytes(4, "little") for token, i in tokens.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        tokenizer = Tokenizer.from_file(path)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.after_space = lru_cache(REMEMBERED)(lambda part: self._part(" " + part))
        self.word = lru_cache(REMEMBERED)(self._word)

    @staticmethod
    @lru_cache(maxsize=2)
    def of(path: str) -> BytePairs:
        return BytePairs(path)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if not self.added or not self.added_pattern.search(text):
            return self._plain(text)
        return b"".join(self.added[part].to_bytes(4, "little") if part in self.added else self._plain(part)
                        for part in self.added_pattern.split(text))

    def _plain(self, text: str) -> bytes:
        first, *parts = _NEW_WORD.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        if parts and len(max(parts, key=len)) > REMEMBERED_LENGTH:
            rest = (self.after_space(p) if len(p) <= REMEMBERED_LENGTH else self._part(" " + p) for p in parts)
        else:
            rest = map(self.after_space, parts)
        return self._part(first) + b"".join(rest)

    def _part(self, part: str) -> bytes:
        words = _ASCII_WORDS.findall(part) if part.isascii() else [part[a:b] for _, (a, b) in self.split(part)]
        if len(part) > REMEMBERED_LENGTH:
            return b"".join(self.word(w) if len(w) <= REMEMBERED_LENGTH else self._word(w) for w in words)
        return self.word(words[0]) if len(words) == 1 else b"".join(map(self.word, words))

    def _word(self, word: str) -> bytes:
        data = word.encode()
        cuts = self.merge(data) if len(data) <= SHORT else self.merge_long(data)
        return b"".join([self.ids[data[a:b]] for a, b in zip(cuts, cuts[1:])])

    def merge(self, word: bytes) -> list[int]:
        """The boundaries of a word's tokens, its start and end included."""
        cuts, known = list(range(len(word) + 1)), self.pairs.get
        ranks = [known(word[i:i + 2], _NEVER) for i in range(len(word) - 1)]
        while ranks and (least := min(ranks)) != _NEVER:
            at = ranks.index(least)
            del cuts[at + 1], ranks[at]
            for i in (at - 1, at) if at else (0,):
                if i < len(ranks):
                    start, middle, end = cuts[i:i + 3]
                    rank = known(word[start:end], _NEVER)
                    ranks[i] = rank if rank & _FIRST == middle - start else _NEVER
        return cuts

    def merge_long(self, word: bytes) -> list[int]:
        """As :meth:`merge`, in time that grows with the length times its logarithm."""
        size = len(word)
        before, after = list(range(-1, size)), list(range(1, size + 2))

        def pair(a: int) -> tuple[int, int, int] | None:
            """Rank, start and end of the pair that starts at ``a``."""
            b = after[a]
            rank = self.pairs.get(word[a:after[b]], _NEVER) if b < size else _NEVER
            return (rank, a, after[b]) if rank & _FIRST == b - a else None

        heap = [p for p in map(pair, range(size)) if p]
        heapify(heap)
        gone = bytearray(size + 1)
        while heap:
            entry = heappop(heap)
            _, a, end = entry
            if gone[a] or pair(a) != entry:
                continue
            gone[after[a]] = 1
            after[a], before[end] = end, a
            for start in (before[a], a):
                if start >= 0 and (new := pair(start)):
                    heappush(heap, new)
        return [i for i in range(size + 1) if not gone[i]]


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token of a vocabulary file, by id."""
    _, tokens, added = _read(path)
    every = [(i, token) for token, i in tokens.items()] + [(i, token.encode()) for token, i in added.items()]
    found = [b""] * (1 + max(i for i, _ in every))
    for i, token in every:
        found[i] = token
    return found


def decoded(ids: list[int], tokens: list[bytes]) -> str:
    """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


def _replace(column: str, values: Callable[[list], Iterator[tuple[int, pa.Array]]]):
    """A task function that puts other values in the place of a column, some rows at a time."""
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, start = batch.schema.names.index(column), 0
            for end, array in values(batch.column(at)):
                columns = [c[start:end] for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns[:at], array, *columns[at + 1:]], batch.schema.names)
                start = end
    return replace


def _runs(column: pa.Array, convert: Callable[[pa.Scalar], bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Converted values in runs of about ``CHUNK_BYTES``, each with the number of the row after it."""
    found, size = [], 0
    for row, value in enumerate(column, 1):
        found.append(convert(value))
        size += len(found[-1])
        if size > CHUNK_BYTES or row == len(column):
            yield row, found
            found, size = [], 0


def vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``: the token ids of its whole text.

    A null or empty text has no ids. Each row is encoded on its own, so repeated rows give equal ids and ids may
    be null; an empty table gives an empty result, and other columns are not read. ``path`` names a vocabulary
    file of byte-level pairs, by default ``byte_bpe_50k.json`` in the folder of ``TOKENIZER_DIR``; tasks open it, so
    each machine needs it under the same path."""
    path = vocabulary(path)

    def ids(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        pairs = BytePairs.of(path)
        for end, found in _runs(texts, lambda t: pairs.encode(t.as_py() or "")):
            starts = np.cumsum([0, *map(len, found)]) // 4
            yield end, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return docs.select("doc_id", F.col("text").cast("string").alias("ids")).mapInArrow(
        _replace("ids", ids), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``tokens`` with a column ``text`` in the place of ``ids``, an array of token ids. A null array is an empty text."""
    path = vocabulary(path)

    def texts(ids: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        tokens = token_bytes(path)
        for end, found in _runs(ids, lambda i: decoded(i.values.to_numpy().tolist() if i.is_valid else [], tokens).encode()):
            yield end, pa.array(found, pa.binary()).cast(pa.string())

    kept = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "ids string" for f in tokens.schema]
    return tokens.mapInArrow(_replace("ids", texts), ", ".join(kept)).withColumnRenamed("ids", "text")
