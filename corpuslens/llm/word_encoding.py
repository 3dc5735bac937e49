"""Token ids of whole texts, encoded word by word with a cache.

A subword tokenizer never merges across the place where a single space or line
break is followed by a visible character, so a text can be cut there and each
piece looked up in a cache.  Only pieces not seen before reach the tokenizer.
"""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from collections.abc import Iterable

# A cut before one blank that a visible character follows is safe whatever
# stands before it: the tokenizers' patterns give that blank to the next word
# or drop it, and end any longer run of white space just before it.
_LINE = re.compile(r"\n(?=\S)")
_WORD = re.compile(r" (?=\S)")

CACHE_ENTRIES = 375_000  # of either half of a cache; both take about 100 MB


# Marks after a letter are tokens of their own; an apostrophe can start a contraction.
MARKS = string.punctuation.replace("'", "")


class _Letters(dict):
    """What the steps before the tokenizer's model make of single Latin-1 letters."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def before_model(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, code: int) -> str:
        self[code] = letter = self.before_model(chr(code))
        return letter


class _Pieces(dict):
    """Token ids (little-endian unsigned 32-bit) of a prefix plus the key."""

    def __init__(self, tokenizer, prefix: str, letters: _Letters, marks: _Pieces | None = None):
        super().__init__()
        self.tokenizer, self.prefix, self.letters = tokenizer, prefix, letters
        self.marks = self if marks is None else marks
        self.start = letters.before_model(prefix + "a")[:-1]
        self.older: dict[str, bytes] = {}  # what was known before this half began

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.older = dict(self)
            self.clear()
        if piece in self.older:
            self[piece] = packed = self.older.pop(piece)
            return packed
        if piece.isalpha():
            packed = self._letters(piece) if piece.isascii() or max(piece) < "\u0100" else self._whole(piece)
        else:
            word = piece.rstrip(MARKS)
            if len(word) < len(piece) and word[-1:].isalpha() and word[-1] < "\u0100":
                packed = self[word] + self.marks[piece[len(word):]]
            else:
                packed = self._whole(piece)
        if len(piece) < 64:
            self[piece] = packed
        return packed

    def _letters(self, piece: str) -> bytes:
        """A run of letters reaches the model whole, but for one after a line break."""
        if self.prefix == "\n":
            return self._whole(piece)
        return pack([token.id for token in self.tokenizer.model.tokenize(self.start + piece.translate(self.letters))])

    def _whole(self, piece: str) -> bytes:
        return pack(self.tokenizer.encode(self.prefix + piece, add_special_tokens=False).ids)


def pack(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else b"".join(i.to_bytes(4, "little") for i in ids)


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, exactly as ``encode`` does."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        letters = _Letters(tokenizer)
        self.first = _Pieces(tokenizer, "", letters)
        self.after_break = _Pieces(tokenizer, "\n", letters, self.first)
        self.after_space = _Pieces(tokenizer, " ", letters, self.first)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: none) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(token in text for token in self.special):  # these cut a text by rules of their own
            return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        ids, heads = [], self.first
        for line in _LINE.split(text):
            head, *words = line.split(" ")
            if "" in words or not line.isprintable():  # there may be longer runs of white space
                head, *words = _WORD.split(line)
            ids.append(heads[head])
            ids += map(self.after_space.__getitem__, words)
            heads = self.after_break
        return b"".join(ids)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, kept with its cache for later tasks of a Python worker."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
