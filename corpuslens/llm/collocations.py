"""Phrases whose words occur together far more often than by chance.

Phrases are counted in suffix trees cut at a few words of depth, or before a word
or a pair of words that is too rare for any phrase.  The suffixes
are partitioned vertically: word prefixes share a group up to a memory budget,
and a prefix too frequent for one group is extended by its next word.  Every
group then builds its subtrees on its own, as sorted runs of suffixes, and reads
the counts of all phrases in it from the totals of their leaves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.batches import record_batch
from corpuslens.session import materialize, release

SPLITS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)  # what ends a piece of text, besides the dot
STOP = b"."                # stands between pieces; no word holds a dot
WORDS_HELD = 500_000     # distinct words or tokens that a task gathers before it passes them on
FILTER_BITS = 1 << 26      # size of the filters that frequent words and pairs pass
PAIRS_HELD = 2_000_000     # pairs of words that a task adds up, on average
GROUP_SUFFIXES = 500_000  # distinct suffixes of a group, on average
MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words, with a stop after each piece."""
    return ((text or "").encode().lower().translate(SPLITS) + STOP).replace(STOP, b" . ").split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, found = pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())]), defaultdict(Counter)

    def rows() -> pa.RecordBatch:
        return record_batch([(lang, word, n) for lang, words in found.items() for word, n in words.items() if word != STOP], schema)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found[lang].update(_words(text.as_py()))
        if sum(map(len, found.values())) > WORDS_HELD:
            yield rows()
            found.clear()
    yield rows()


class _Numbers(dict):
    """Numbers the frequent words of a language from 1; all others are 0."""

    def __init__(self, lang: str, seed: int, frequent: bytes, hashes: list[int]):
        from xxhash import xxh64_intdigest

        super().__init__({STOP: 0})
        self.hash, self.frequent, self.hashes = xxh64_intdigest, frequent, hashes
        self.seed = xxh64_intdigest(lang.encode(), xxh64_intdigest(seed.to_bytes(8, "little"), 42))

    def __missing__(self, word: bytes) -> int:
        value = self.hash(word, self.seed)
        at = value % FILTER_BITS
        self[word] = number = len(self.hashes) if self.frequent[at >> 3] >> (at & 7) & 1 else 0
        if number:
            self.hashes.append(value)
        return number


def _totals(columns: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of a table of numbers below ``size``, in order, and the sums of their counts ``n``."""
    bits = max(size.bit_length(), 1)
    at_once = 63 // bits  # so many words fit in one sort key
    keys = []
    for k in range(0, len(columns), at_once):
        key = np.zeros(len(n), np.int64)
        for column in columns[k:k + at_once]:
            key = key << bits | column
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.ones(len(n), bool)
    new[1:] = np.logical_or.reduce([np.diff(key[order]) != 0 for key in keys])
    starts = np.flatnonzero(new)
    return columns[:, order[starts]], np.add.reduceat(n[order], starts) if len(n) else n


def _chains(seed: int, frequent: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as chains of word numbers, 0 for rare words and ends of pieces, and the hash of each number."""
    hashes, numbers, held, size = [0], {}, [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if lang not in numbers:
                numbers[lang] = _Numbers(lang, seed, frequent, hashes)
            words = _words(text.as_py())
            held.append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size > WORDS_HELD:
                yield np.array(hashes, np.uint64), np.concatenate(held)
                held, size = [], 0
                if sum(map(len, numbers.values())) > WORDS_HELD:
                    hashes, numbers = [0], {}
    if held:
        yield np.array(hashes, np.uint64), np.concatenate(held)


def _pairs(hashes: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a chain has two words in a row, and a 32-bit key of each such pair."""
    starts = np.flatnonzero((chain[:-1] > 0) & (chain[1:] > 0))
    first = hashes[chain[starts]] * MIX
    return starts, ((first ^ first >> np.uint64(32) ^ hashes[chain[starts + 1]]) * MIX >> np.uint64(32)).astype(np.uint32)


def _count_pairs(seed: int, frequent: bytes, bits: int):
    """Pairs of words by their keys, dealt to groups by the first ``bits`` of these."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack, schema = zstandard.ZstdCompressor(level=1).compress, pa.schema([("group", pa.int64()), ("data", pa.binary())])
        for hashes, chain in _chains(seed, frequent, batches):
            keys, n = np.unique(_pairs(hashes, chain)[1], return_counts=True)
            ends = np.searchsorted(keys, np.arange(1, (1 << bits) + 1, dtype=np.uint64) << np.uint64(32 - bits))
            yield record_batch([(group, pack(np.stack([keys[a:b], n[a:b].astype(np.uint32)]).tobytes()))
                                for group, (a, b) in enumerate(zip([0, *ends], ends)) if a < b], schema)

    return count


def _pair_filter(bits: int, least: int):
    """The part of the filter that belongs to one group of pairs, and how often its frequent pairs occur."""

    def build(parts: pa.Table) -> pa.Table:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        keys, n = np.concatenate([np.frombuffer(unpack(d.as_buffer()), np.uint32).reshape(2, -1) for d in parts["data"]], axis=1)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        total = np.add.reduceat(n[order].astype(np.int64), starts)
        size, kept = FILTER_BITS >> bits, np.zeros(FILTER_BITS >> bits, bool)
        kept[keys[starts[total >= least]] // (2**32 // FILTER_BITS) % size] = True
        return pa.table({"group": parts["group"][:1], "filter": [np.packbits(kept, bitorder="little").tobytes()],
                         "n": [int(total[total >= least].sum())]})

    return build


def _frequent_pairs(docs: DataFrame, frequent: bytes, seed: int, tokens: int, least: int) -> tuple[bytes, int]:
    """A filter that every pair of words with ``least`` occurrences passes, and how often such pairs occur."""
    bits = min((tokens // PAIRS_HELD).bit_length(), 20)
    found, total, part = bytearray(FILTER_BITS // 8), 0, FILTER_BITS // 8 >> bits
    parts = docs.mapInArrow(_count_pairs(seed, frequent, bits), "group long, data binary")
    for r in parts.groupBy("group").applyInArrow(_pair_filter(bits, least), "group long, filter binary, n long").toLocalIterator():
        found[part * r["group"]:part * (r["group"] + 1)] = r["filter"]
        total += r["n"]
    return bytes(found), total


def _leaves(hashes: np.ndarray, chain: np.ndarray, pairs: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of a chain, cut at ``depth`` words or before a rare pair, and their counts."""
    starts, keys = _pairs(hashes, chain)
    at = keys // (2**32 // FILTER_BITS)
    starts = starts[pairs[at >> 3] >> (at & 7) & 1 > 0]  # single words are counted already
    linked = np.zeros(len(chain) + depth, bool)
    linked[starts] = True
    columns, reached = [chain[starts]], np.ones(len(starts), bool)
    for k in range(1, depth):
        reached = reached & linked[starts + k - 1]
        columns.append(np.where(reached, chain[np.minimum(starts + k, len(chain) - 1)], 0))
    return _totals(np.stack(columns), np.ones(len(starts), np.int64), len(hashes))


PART = pa.schema([("group", pa.int64()), ("suffixes", pa.int64()), ("words", pa.binary()), ("data", pa.binary())])
PART_KIND = "group long, suffixes long, words binary, data binary"


def _parts(hashes: np.ndarray, columns: np.ndarray, n: np.ndarray, prefix: int, groups: int) -> pa.RecordBatch:
    """Suffixes, as numbers of word hashes, dealt to groups by the hashes of their first ``prefix`` words."""
    import zstandard

    mixed = np.zeros(len(n), np.uint64)
    for column in columns[:prefix]:
        mixed = (mixed ^ hashes[column]) * MIX
        mixed ^= mixed >> np.uint64(32)
    group = (mixed % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    columns, n, group = columns[:, order], n[order], group[order]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(n) else []
    pack, rows = zstandard.ZstdCompressor(level=1).compress, []
    for a, b in zip(starts, [*starts[1:], len(n)]):
        used, own = np.unique(columns[:, a:b], return_inverse=True)  # a part numbers its own words
        rows.append((int(group[a]), int(b - a), hashes[used].tobytes(),
                     pack(own.astype(np.uint32).tobytes() + n[a:b].astype(np.int64).tobytes())))
    return record_batch(rows, PART)


def _open(parts: pa.Table | pa.RecordBatch, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes in order, the suffixes as numbers of these, and their counts."""
    import zstandard

    unpack, words = zstandard.ZstdDecompressor().decompress, [np.frombuffer(w.as_buffer(), np.uint64) for w in parts["words"]]
    hashes = np.unique(np.concatenate([np.zeros(1, np.uint64), *words]))  # 0, no word, comes first
    columns, counts = [], []
    for own, size, data in zip(words, parts["suffixes"].to_pylist(), parts["data"]):
        data = unpack(data.as_buffer())
        columns.append(np.searchsorted(hashes, own).astype(np.int32)[np.frombuffer(data, np.uint32, depth * size).reshape(depth, size)])
        counts.append(np.frombuffer(data, np.int64, size, 4 * depth * size))
    return hashes, np.concatenate(columns, axis=1), np.concatenate(counts)


def _suffixes(seed: int, frequent: bytes, pairs: bytes, depth: int, groups: int):
    """Suffixes of texts, counted over blocks of texts and dealt to groups by their first two words."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(pairs, np.uint8)
        for hashes, chain in _chains(seed, frequent, batches):
            yield _parts(hashes, *_leaves(hashes, chain, known, depth), 2, groups)

    return deal


def _extend(depth: int, prefix: int, groups: int):
    """Deal suffixes anew by one more word than ``prefix``; those without that word are done."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(len(batch)):
                hashes, columns, n = _open(batch[part:part + 1], depth)
                longer = columns[prefix] > 0
                yield _parts(hashes, columns[:, longer], n[longer], prefix + 1, groups)

    return extend


def _prefixes(depth: int, prefix: int):
    """How often each prefix of ``prefix`` words occurs in each part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(len(batch)):
                hashes, columns, n = _open(batch[part:part + 1], depth)
                whole = columns[prefix - 1] > 0
                yield _phrases(hashes, *_totals(columns[:prefix, whole], n[whole], len(hashes)))

    return count


def _phrases(hashes: np.ndarray, columns: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    words = hashes[columns.T.ravel()].astype(np.int64)
    ends = np.arange(0, len(words) + 1, len(columns), dtype=np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(words)), pa.array(n, pa.int64())],
                                      names=["words", "n"])


def _subtrees(depth: int, prefix: int, least: int):
    """All phrases of at least ``prefix`` words below the prefixes of one group that occur ``least`` times."""

    def build(parts: pa.Table) -> pa.Table:
        hashes, columns, n = _open(parts, depth)
        columns, n = _totals(columns, n, len(hashes))
        found, node = [], np.zeros(len(n), bool)
        node[:1] = True
        for length, column in enumerate(columns, 1):
            node[1:] |= column[1:] != column[:-1]  # where a subtree of this depth begins
            if length >= prefix:
                starts = np.flatnonzero(node)
                total = np.add.reduceat(n, starts)
                kept = (total >= least) & (column[starts] > 0)
                found.append(_phrases(hashes, columns[:length, starts[kept]], total[kept]))
        return pa.Table.from_batches(found)

    return build


def _frequent_phrases(docs: DataFrame, frequent: bytes, seed: int, tokens: int, longest: int, least: int) -> DataFrame:
    """``words`` (hashes) and ``n`` of all phrases of 2 to ``longest`` words that occur at least ``least`` times."""
    pairs, occurrences = _frequent_pairs(docs, frequent, seed, tokens, least)
    groups = occurrences // GROUP_SUFFIXES + 1
    parts = materialize(docs.mapInArrow(_suffixes(seed, frequent, pairs, longest, groups), PART_KIND), "suffixes")
    kind, found, tables = "words array<long>, n long", [], [parts]
    for prefix in range(2, longest + 1):
        # At most one group in so many suffixes is too large, so the list stays as short as that of the tasks.
        large = [] if prefix == longest else [
            r["group"] for r in parts.groupBy("group").agg(F.sum("suffixes").alias("n")).where(F.col("n") > 4 * GROUP_SUFFIXES).collect()]
        found.append(parts.where(~F.col("group").isin(large)).groupBy("group").applyInArrow(_subtrees(longest, prefix, least), kind))
        if not large:
            break
        parts = parts.where(F.col("group").isin(large))
        found.append(parts.mapInArrow(_prefixes(longest, prefix), kind).groupBy("words").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= least))
        parts = materialize(parts.mapInArrow(_extend(longest, prefix, groups), PART_KIND), "suffixes")
        tables.append(parts)
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    phrases = materialize(phrases, "frequent-phrases")
    for table in tables:
        release(table)
    return phrases


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, least: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how their parts attract each other.

    Words are separated by blanks and tabs, A-Z count as a-z, and no phrase
    crosses a line end or one of ``. , ; : ! ?``.  With ``n`` words in the
    language, a phrase that occurs ``a`` times and is cut into parts that occur
    ``l`` and ``r`` times scores ``floor(1000 * a * n / (l * r))``; its lowest
    scoring cut counts, the first of equals.  Phrases need ``least`` occurrences
    and are dropped if a longer one that holds them occurs as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score, count and
    phrase.  A null language is ``und``, a null text is empty, repeated rows
    count again, other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    vocabulary = materialize(rows.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word")
                             .agg(F.sum("n").alias("n")), "phrase-words")
    seed = 0
    while (hashed := vocabulary.withColumn("id", F.xxhash64(F.lit(seed).cast("long"), "lang", "word"))).groupBy("id").count().where(
            "count > 1 or id = 0").limit(1).count():
        seed += 1  # two words share a hash: take another
    words = materialize(hashed.where(F.col("n") >= least), "frequent-words")

    at = F.col("id").bitwiseAND(FILTER_BITS - 1)
    frequent = bytearray(FILTER_BITS // 8)
    for r in (words.select((at / 32768).cast("long").alias("block"), (at % 32768).alias("bit")).groupBy("block")
              .agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator()):
        frequent[4096 * r["block"]:4096 * (r["block"] + 1)] = r["bits"]
    tokens = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    phrases = _frequent_phrases(rows, bytes(frequent), seed, tokens, longest, least)

    counts = phrases.union(words.select(F.array("id"), "n"))
    longer = phrases.where(F.size("words") > 2).select("n", F.explode(_inner_phrases(F.col("words"))).alias("words"))
    candidates = phrases.join(longer.groupBy("words").agg(F.max("n").alias("n_longer")), "words", "left").where(
        F.coalesce(F.col("n_longer") < F.col("n"), F.lit(True)))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.select("id", "lang").join(totals, "lang")
    cuts = (candidates.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("first", F.slice("words", 1, F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words"))))
    scored = (cuts.join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
              .join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
              .withColumn("id", F.get("words", 0)).join(known, "id").withColumn("score", attraction("a", "total", "l", "r"))
              .groupBy("lang", "total", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    leading = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    spelled = (leading.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
               .groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))),
                                                              lambda w: w["word"].cast("string")), " ").alias("phrase")))
    ranked = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (leading.join(spelled, "words").withColumn("rank", F.row_number().over(ranked).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def attraction(a: str, n: str, l: str, r: str) -> Column:
    """``floor(1000 * a * n / (l * r))`` of counts below 10**15, exact although products pass 64 bits."""
    return F.expr(f"(1000 * cast({a} as decimal(15)) * cast({n} as decimal(15))) div (cast({l} as decimal(15)) * cast({r} as decimal(15)))")


def _inner_phrases(words: Column) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    size = F.size(words)
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice(words, start, length))))
