"""Token ids of texts, worked out once per distinct word."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Entries that a worker keeps; it then starts afresh.
_KEPT = 500_000
#: White space for Python but not for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: How the tokenizer splits a lower-case ASCII word.
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds(dict):
    """Ids of words of a tokenizer that lower-cases texts and drops white space, as packed 32-bit numbers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            word_lower = word.lower()
            split = [word_lower] if word.isalpha() else _ASCII_PIECES.findall(word_lower)
        else:
            split = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))]
        found = []
        for piece in split:
            if piece not in self.pieces:
                self.pieces[piece] = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(piece)])
            found.append(self.pieces[piece])
        self[word] = b"".join(found)
        return self[word]

    def of(self, text: str) -> bytes:
        """All ids of a text.  Special tokens' strings count as these tokens, as in the tokenizer itself."""
        if "<|" in text or _SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) > _KEPT:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """A worker's tokenizer, kept from task to task."""
    return WordIds(path)
