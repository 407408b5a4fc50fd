"""Fast exact encoding with a lower-casing, word-end BPE tokenizer.

Its tokens never span a space, so a text has the tokens of its
space-separated chunks, one after another. Each worker encodes a chunk once and
looks it up afterwards.
"""

from __future__ import annotations

import unicodedata
from array import array
from functools import lru_cache

# Chunks kept per worker process, about 100 MB; the memory is emptied when full.
KEPT_CHUNKS = 500_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte-level vocabularies write every byte as one visible character: printable Latin-1 as itself, the rest from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in VISIBLE)}


class WordEncoder:
    """Token ids of whole texts as packed little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._pieces = self._tokenizer.model.tokenize
        self._known = {"": b""}

    def encode(self, text: str | None) -> bytes:
        """The packed ids of ``text``; NULL has none."""
        chunks = (text or "").replace("\n", " ").split(" ")
        known = self._known
        try:
            return b"".join([known[x] for x in chunks])
        except KeyError:
            pass
        if len(known) > KEPT_CHUNKS:
            known.clear()
        for chunk in dict.fromkeys(chunks):
            if chunk not in known:
                known[chunk] = array("I", self._encode_chunk(chunk)).tobytes()
        return b"".join([known[x] for x in chunks])

    def _encode_chunk(self, chunk: str) -> list[int]:
        """Ids of one chunk. A word with closing marks, the usual case, goes straight to the merges."""
        word = chunk.rstrip(MARKS)
        plain = word.isascii() or unicodedata.is_normalized("NFC", word) and not set(word) & {"İ", "Σ"}
        if not (plain and word.isalpha()):
            return self._tokenizer.encode(chunk, add_special_tokens=False).ids
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = [x.id for x in self._pieces(word)]
        return ids + [x.id for x in self._pieces(chunk[len(chunk.rstrip(MARKS)):])]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return WordEncoder(path)
