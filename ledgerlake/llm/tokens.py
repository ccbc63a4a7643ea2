"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# A word or a run of signs and digits, with the white space before it and, for a
# word, an apostrophe.  Vocabularies that split texts into words always cut here.
PIECE = re.compile(rf"[ \n]*'?[{LETTERS}]+|[ \n]*[^{LETTERS} \n]+|[ \n]+")
# What could tie neighbouring pieces together: characters of other scripts, other white
# space, letters and digits among the signs, special tokens, "'s" behind a digit, and a
# capital that becomes two characters in lower case.
TIED = re.compile(r"[^\n -~¡-©«-±´¶-¸»¿-įı-ɏ‐-‧‰-›€]|<\||[0-9]'")


class WordEncoder(dict):
    """Encodes texts as a tokenizer file does, remembering the ids of up to ``max_words`` words.

    The result equals encoding the whole text at once: a text in which neighbouring words
    could be tied together is passed to the tokenizer undivided.  When the memory is full
    it starts anew, so it stays bounded however many words a corpus has.
    """

    def __init__(self, path: str, max_words: int = 900_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; nothing for null."""
        if not text:
            return b""
        if TIED.search(text):
            return self._ids(text)
        if len(self) > self.max_words:
            self.clear()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self._ids(piece)
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path)
