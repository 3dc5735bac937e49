"""Aligns the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so each text is a merge of two rising
lists of end offsets.  All texts of a batch are merged in lockstep: one NumPy
vector holds a pointer pair per text, each step advances every text by a token,
and finished texts leave the vector.  Where both tokens end together the step
emits a link, which is also a cut between two groups of tokens.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from corpuslens.llm.batches import record_batch
from corpuslens.llm.word_encoding import WordEncoder, pack
from corpuslens.session import materialize

BATCH_BYTES = 1 << 20   # text that is merged together
STRETCH = 256           # tokens of the first tokenizer after which a long text goes on as another entry
CACHE_ENTRIES = 250_000  # of either half of a cache
LINKS_HELD = 1_000_000  # links that are counted together
BLANK = "▁"


class ByteLevelTokens(WordEncoder):
    """Tokens of a byte-level ``tokenizers`` file; names of special tokens in a text are plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        if self.tokenizer.normalizer:
            raise ValueError("the tokenizer alters texts, so its tokens do not cover their bytes")
        self.tokenizer.encode_special_tokens = True
        self.special = []
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        # the format writes hidden bytes as letters from 256 on
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        size = self.tokenizer.get_vocab_size()
        self.bytes = [bytes(byte[c] for c in (self.tokenizer.id_to_token(i) or "") if c in byte) for i in range(size)]

    def tokens(self, text: str) -> bytes:
        return self.encode(" " + text)


class PieceTokens(dict):
    """Tokens of a ``sentencepiece`` file, word by word, as no piece crosses from a visible character to a blank.

    What the library alters has no tokens, so those of its text are too short.
    """

    def __init__(self, path: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("the vocabulary has pieces that cross from a word to the next")
        # A mark after a letter begins a token if no piece joins the two.
        joined = {b for i, piece in enumerate(pieces) if not (self.model.is_control(i) or self.model.is_unknown(i))
                  for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.marks = "".join(set(string.punctuation) - joined)
        self.tails: dict[str, bytes] = {}  # marks after a letter
        self.older: dict[str, bytes] = {}  # what was known before this half of the cache began
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(BLANK, " ").encode()
                      for i, piece in enumerate(pieces)]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.older = dict(self)
            self.clear()
        if word in self.older:
            ids = self.older.pop(word)
        else:
            letters = word.rstrip(self.marks)
            if len(letters) < len(word) and letters[-1:].isalpha():
                return self[letters] + self._tail(word[len(letters):])
            ids = self._whole(word)
        if len(word) < 64:
            self[word] = ids
        return ids

    def _tail(self, marks: str) -> bytes:
        if marks not in self.tails:
            if len(self.tails) >= CACHE_ENTRIES:
                self.tails.clear()
            self.tails[marks] = self._whole("a" + marks)[len(self._whole("a")):]
        return self.tails[marks]

    def _whole(self, text: str) -> bytes:
        ids = self.model.encode(text, num_threads=1)
        return pack(ids) if b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode() else b""

    def tokens(self, text: str) -> bytes:
        words = text.split(" ")  # the library puts a blank before every word
        return self._whole(text) if "" in words else b"".join(map(self.__getitem__, words))


_pairs: dict[tuple[str, str], tuple[ByteLevelTokens, PieceTokens]] = {}


def _tokenizers(first: str, second: str) -> tuple[ByteLevelTokens, PieceTokens]:
    """Both tokenizers, kept with their caches for later tasks of a Python worker."""
    if (first, second) not in _pairs:
        _pairs.clear()
        _pairs[first, second] = ByteLevelTokens(first), PieceTokens(second)
    return _pairs[first, second]


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens that end together in two tokenizations of several texts.

    ``a_ends`` and ``b_ends`` are rising end offsets over all texts, ``a_starts``
    and ``b_starts`` the first token of each text and, last, the number of all.
    """
    # A long text is merged in stretches, each from the first tokens that end after the one before it.
    a = np.concatenate([np.arange(s, e, STRETCH) for s, e in zip(a_starts, a_starts[1:])] or [np.empty(0, int)]).astype(np.int64)
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), side="right")
    a_last, b_last = np.r_[a[1:], len(a_ends)][:len(a)], np.r_[b[1:], len(b_ends)][:len(b)]
    linked = []
    while len(a):
        ends_a, ends_b = a_ends[a], b_ends[b]
        together = ends_a == ends_b
        linked.append((a[together], b[together]))
        a = a + (ends_a <= ends_b)
        b = b + (ends_b <= ends_a)
        going = (a < a_last) & (b < b_last)
        if not going.all():
            a, b, a_last, b_last = a[going], b[going], a_last[going], b_last[going]
    if not linked:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(side) for side in zip(*linked))
    order = np.argsort(a)
    return a[order], b[order]


def _by_group(a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, b_from: int) -> np.ndarray:
    """All tokens group by group, those of the first tokenizer before those of the second.

    A token is twice its id, plus 1 if it ends its part of the group; ``b_from``
    is added to those of the second tokenizer.
    """
    a_at = np.arange(len(a_ids)) + np.r_[0, b_cuts + 1][np.searchsorted(a_cuts, np.arange(len(a_ids)))]
    b_at = np.arange(len(b_ids)) + (a_cuts + 1)[np.searchsorted(b_cuts, np.arange(len(b_ids)))]
    a_code, b_code = 2 * a_ids.astype(np.int64), 2 * b_ids.astype(np.int64)
    a_code[a_cuts] += 1
    b_code[b_cuts] += 1
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    codes[a_at], codes[b_at] = a_code, b_code + b_from
    return codes


def _align(first: str, second: str):
    schema_of = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.binary())]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _tokenizers(first, second)
        a_sizes, b_sizes = (np.array([len(b) for b in t.bytes]) for t in (one, two))
        # each token as text with the sign after it, the last of its part in the group second
        written = [b"%d%c" % (i, sign) for t, signs in ((one, b",|"), (two, b",;")) for i in range(len(t.bytes)) for sign in signs]

        def merged(keys: list, texts: list[str]) -> pa.RecordBatch:
            a, b = [], []
            for text in texts:
                ids_a, ids_b = (np.frombuffer(t.tokens(text), np.uint32) if text else np.empty(0, np.uint32) for t in (one, two))
                if text and not a_sizes[ids_a].sum() == b_sizes[ids_b].sum() == len(text.encode()) + 1:
                    ids_a = ids_b = np.empty(0, np.uint32)  # no common bytes to align by
                a.append(ids_a)
                b.append(ids_b)
            a_starts, b_starts = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
            a, b = np.concatenate(a), np.concatenate(b)
            cuts_a, cuts_b = merge_in_lockstep(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]), a_starts, b_starts)
            codes = _by_group(a, b, cuts_a, cuts_b, 2 * len(one.bytes)).tolist()
            links = np.stack([a[cuts_a], b[cuts_b]], axis=1).astype("<u2" if max(len(t.bytes) for t in (one, two)) <= 1 << 16 else "<u4")
            at = np.searchsorted(cuts_a, a_starts)
            rows = []
            for i, key in enumerate(keys):
                groups = b"".join(map(written.__getitem__, codes[a_starts[i] + b_starts[i]:a_starts[i + 1] + b_starts[i + 1]]))[:-1]
                rows.append((key, int(a_starts[i + 1] - a_starts[i]), int(b_starts[i + 1] - b_starts[i]), int(at[i + 1] - at[i]),
                             sha256(groups).hexdigest() if groups else "", links[at[i]:at[i + 1]].tobytes()))
            return record_batch(rows, schema)

        for batch in batches:
            schema = pa.schema([("key", batch.schema.field(0).type), *schema_of])
            keys, texts, size = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield merged(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield merged(keys, texts)

    return align


def _pair_numbers(links: bytes, n: int) -> np.ndarray:
    """``n`` links, each one number."""
    pairs = np.frombuffer(links, f"<u{len(links) // (2 * n)}" if n else "<u2").astype(np.int64).reshape(-1, 2)
    return pairs[:, 0] << 32 | pairs[:, 1]


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, counts, held, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

    def add() -> tuple[np.ndarray, np.ndarray]:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        every, at = np.unique(np.r_[pairs, found], return_inverse=True)
        return every, np.bincount(at, np.r_[counts, n], len(every)).astype(np.int64)

    for batch in batches:
        for links, n in zip(batch.column(0), batch.column(1).to_pylist()):
            held.append(_pair_numbers(links.as_buffer(), n))
            size += n
            if size > LINKS_HELD:
                pairs, counts = add()
                held, size = [], 0
    if held:
        pairs, counts = add()
    yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "n": pa.array(counts)})


def align_tokens(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of every whole text by a byte-level file ``first`` and a sentencepiece file ``second``.

    Byte offsets where tokens of both end cut a text into groups; the two tokens
    that end there are linked.  Returns one row per input row: ``key``, ``n_a``
    and ``n_b`` (tokens), ``n_groups``, ``groups_sha256`` (of the groups as text,
    ``a1,a2|b1;a3|b2``), ``links`` (pairs of ids, little-endian unsigned integers
    of 16 bits or, for larger vocabularies, 32), ``n_links``, ``n_best`` (links to the token that the whole corpus
    links most often with the second one) and ``count_sum`` (over the links, how
    often the corpus has them).  A null or empty text, or one that a tokenizer
    alters, has no tokens.  Repeated rows count again, null keys are kept, other
    columns are ignored, and an empty table gives no rows.
    """
    kind = (StructType().add("key", docs.schema[key].dataType).add("n_a", LongType()).add("n_b", LongType())
            .add("n_groups", LongType()).add("groups_sha256", StringType()).add("links", BinaryType()))
    aligned = materialize(docs.select(key, text).mapInArrow(_align(first, second), kind), "aligned-tokens")

    # One of two linked tokens always ends the other, so there are at most as many pairs as the vocabularies have bytes.
    counts = (aligned.select("links", "n_groups").mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .orderBy("pair").toPandas())
    pairs, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    second_id = pairs & 0xFFFFFFFF
    most = np.zeros(int(second_id.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second_id, n)
    best = n == most[second_id]

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def weigh(links: pd.Series, n_groups: pd.Series) -> pd.DataFrame:
        rows = []
        for document, size in zip(links, n_groups):
            at = np.searchsorted(pairs, _pair_numbers(document, size))
            rows.append((len(at), np.count_nonzero(best[at]), int(n[at].sum())))
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"], dtype="int64")

    return aligned.withColumn("weighed", weigh("links", "n_groups")).select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "groups_sha256", "links", "weighed.*")
