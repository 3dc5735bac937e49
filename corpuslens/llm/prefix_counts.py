"""Exact token counts at every prefix of a text.

The count at a prefix follows from a shorter one: the last token of a prefix is
the one vocabulary piece ending there that stands beside the last token before
it, and the count is one more than at its start.  One pass over a word thus
gives the count at each of its characters.  Words are independent, as no piece
of the vocabulary crosses from a visible character to a blank, so their steps
are cached and put together per text.  Truncation and budget questions are then
answered from the stored steps, without encoding anything again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import repeat
from operator import add, sub

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from corpuslens.llm.batches import record_batch

BLANK = "▁"  # stands for a space in the vocabulary
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
CACHE_ENTRIES = 1_000_000
BATCH_BYTES = 8 << 20


class PrefixCounter(dict):
    """Word -> signed bytes: how the token count changes at each of its characters."""

    def __init__(self, model: str):
        super().__init__()
        import ahocorasick
        import sentencepiece

        spm = sentencepiece.SentencePieceProcessor(model_file=model)
        normal = (i for i in range(spm.get_piece_size())
                  if not (spm.is_control(i) or spm.is_unknown(i) or spm.is_byte(i) or spm.is_unused(i)))
        self.scores = {spm.id_to_piece(i): spm.get_score(i) for i in normal}
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.scores):
            raise ValueError("the vocabulary has pieces that cross from a word to the next")
        # a piece is known by its number; 0 stands for no piece
        self.pieces = ["", *self.scores]
        self.ends = ahocorasick.Automaton()
        for number, piece in enumerate(self.pieces[1:], 1):
            self.ends.add_word(piece, (number, len(piece)))
        self.ends.make_automaton()
        self.neighbours: dict[int, bool] = {}

    def steps(self, text: str) -> np.ndarray:
        """For each character of ``text``, the tokens up to it less those before it."""
        if not text:
            return np.empty(0, np.int8)
        # the library puts a blank before every text that isn't empty
        found = np.frombuffer(b"".join(map(self.__getitem__, _WORD.findall(BLANK + text.replace(" ", BLANK)))), np.int8)
        steps = found[1:].copy()
        steps[0] += found[0]
        return steps

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        counts, last, done = [0], [0], 0
        beside, size = self.neighbours.get, len(self.pieces)
        for at, (piece, length) in self.ends.iter(word):  # by end, the longest piece first
            if at < done:
                continue
            if at > done:
                self._as_bytes(word[done:at], counts, last)
                done = at
            start = at + 1 - length
            pair = last[start] * size + piece
            fits = beside(pair)
            if fits or fits is None and self._beside(pair):
                counts.append(counts[start] + 1)
                last.append(piece)
                done += 1
        self._as_bytes(word[done:], counts, last)
        steps = array("b", map(sub, counts[1:], counts)).tobytes()
        if len(word) < 64:
            self[word] = steps
        return steps

    @staticmethod
    def _as_bytes(characters: str, counts: list[int], last: list[int]) -> None:
        """Characters without a piece become their bytes and join nothing."""
        for character in characters:
            counts.append(counts[-1] + len(character.encode()))
            last.append(0)

    def _beside(self, pair: int) -> bool:
        """Whether the two pieces stay as they are when encoded together."""
        if len(self.neighbours) >= CACHE_ENTRIES:
            self.neighbours.clear()
        left, right = (self.pieces[number] for number in divmod(pair, len(self.pieces)))
        self.neighbours[pair] = fits = self._merge(left + right) == ([left, right] if left else [right])
        return fits

    def _merge(self, text: str) -> list[str]:
        """Byte-pair merging: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            found = [*map(self.scores.get, map(add, parts, parts[1:]), repeat(-np.inf))]
            best = max(found)
            if best == -np.inf:
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


_counters: dict[str, PrefixCounter] = {}


def prefix_counter(model: str) -> PrefixCounter:
    """The counter of a model file, kept with its cache for later tasks of a Python worker."""
    if model not in _counters:
        _counters.clear()
        _counters[model] = PrefixCounter(model)
    return _counters[model]


def _count(model: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model)
        for batch in batches:
            schema = pa.schema([("key", batch.schema.field(0).type), ("n_bytes", pa.int64()),
                                ("n_tokens", pa.int64()), ("token_steps", pa.binary())])
            rows, size = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                steps = counter.steps(text)
                rows.append((key, len(text.encode()), int(steps.sum(dtype=np.int64)), steps.tobytes()))
                size += len(steps)
                if size >= BATCH_BYTES:
                    yield record_batch(rows, schema)
                    rows, size = [], 0
            if rows:
                yield record_batch(rows, schema)

    return count


def prefix_token_counts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts of every prefix of every whole text, as the sentencepiece file ``model`` gives them.

    Returns one row per input row: ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` of
    the whole text and ``token_steps``, one signed byte per character: their sum
    over the first ``n`` characters is the token count of that prefix.  No begin
    or end tokens are counted.  A null or empty text has no steps and no tokens.
    Other columns are ignored; repeated rows and null keys are kept.
    """
    out = (StructType().add("key", docs.schema[key].dataType).add("n_bytes", LongType())
           .add("n_tokens", LongType()).add("token_steps", BinaryType()))
    return docs.select(key, text).mapInArrow(_count(model), out).withColumnRenamed("key", key)


@F.pandas_udf(LongType())
def tokens_in_prefix(token_steps: pd.Series, characters: pd.Series) -> pd.Series:
    """Tokens of the first ``characters`` characters of a text."""
    return pd.Series([int(np.frombuffer(s, np.int8)[:max(n, 0)].sum(dtype=np.int64))
                      for s, n in zip(token_steps, characters)], dtype="int64")


@F.pandas_udf(LongType())
def longest_prefix(token_steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Characters of the longest prefix of a text that has at most ``budget`` tokens."""
    def fit(steps: bytes, most: int) -> int:
        fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= most)
        return int(fits[-1]) + 1 if len(fits) else 0

    return pd.Series([fit(s, n) for s, n in zip(token_steps, budget)], dtype="int64")
