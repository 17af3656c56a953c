"""Fast token ids for a lower-casing word-piece vocabulary, equal to those of the tokenizer itself.

The tokenizer treats each run of letters, digit or run of signs on its own, and marks the last token
of each. So ids are looked up per word, and only parts that were not seen before go through the
tokenizer, many at a time. The caches are bounded: when the words fill one, it becomes the older of
two, and words that still occur move on to the new one."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_MAX_WORDS = 800_000
_WORD_END = "</w>"


class WordTokenizer:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    @staticmethod
    @lru_cache(maxsize=2)
    def of(path: str) -> WordTokenizer:
        return WordTokenizer(path)

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._direct(text.decode())
        words = text.split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            new = {w for w in words if w not in self.words}
            if len(self.words) + len(new) > _MAX_WORDS:
                self.words, self.older, new = {}, self.words, set(words)
            known = {w: self.older[w] for w in new if w in self.older}
            self.words.update(known)
            self._learn([w for w in new if w not in known])
            return b"".join(map(self.words.__getitem__, words))

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: list[bytes]) -> None:
        plain = [(w, s) for w in new if len((s := w.decode()).split()) == 1]
        lowered = self.tokenizer.normalizer.normalize_str(" ".join(s for _, s in plain)).split(" ")
        if len(lowered) == len(plain):
            if len(self.parts) > _MAX_WORDS:
                self.parts.clear()
            split = [_PARTS.findall(s) for s in lowered]
            self._learn_parts(list({p for parts in split for p in parts if p not in self.parts}))
            for (word, _), parts in zip(plain, split):
                self.words[word] = b"".join(map(self.parts.__getitem__, parts))
        for word in new:
            if word not in self.words:
                self.words[word] = self._direct(word.decode())

    def _learn_parts(self, new: list[str]) -> None:
        ids = np.array(self.tokenizer.encode(" ".join(new), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1 if new else []
        if len(ends) != len(new):
            self.parts.update((part, self._direct(part)) for part in new)
            return
        data, start = ids.tobytes(), 0
        for part, end in zip(new, ends.tolist() if new else []):
            self.parts[part] = data[4 * start:4 * end]
            start = end
