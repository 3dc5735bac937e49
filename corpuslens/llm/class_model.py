"""Language-model scores from a class-based word n-gram model.

Exchange clustering puts every word into one of a few classes so that classes
predict their successors well.  A text's probability is then the product of
class transitions and of words within their classes.

Words that make up at least ``LEAST_SHARE`` of the training tokens are clustered
on the driver, the others at first by their last two bytes: at most
``1 / LEAST_SHARE + 65,536`` units at any corpus size.  Then every other word joins
the class where it fits best by its own neighbours.  That takes one row per word,
and these rows stay in Spark.  Only words never seen in training keep the class
of their ending.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructType

from corpuslens.llm.batches import record_batch
from corpuslens.session import materialize, release

END = b""                # closes every text; no word is empty
LEAST_SHARE = 1 / 50_000
CLASSES = 64
ROUNDS = 4
WORDS_HELD = 1_000_000   # distinct words or tokens that a task gathers before it passes them on
BLOCK_TOKENS = 2_000_000  # tokens of texts that look up their words together
RARE = 128               # marks the class of a word's ending, until the word's own is known
UNIT_BLOCK = 1024
PARTS = 64               # partial sums added up by one task


def _words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text and its end."""
    return [*(text or "").encode().lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, found = pa.schema([("word", pa.binary()), ("n", pa.int64())]), Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(_words(text.as_py()))
            if len(found) > WORDS_HELD:
                yield record_batch(list(found.items()), schema)
                found.clear()
    yield record_batch(list(found.items()), schema)


class Units(dict):
    """Unit numbers of words: frequent words first, then word endings."""

    def __init__(self, words: list[bytes], endings: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.frequent = len(words)
        self.endings = dict(zip(endings, range(len(words), len(words) + len(endings))))
        self.unknown = len(words) + len(endings)  # an ending never seen
        self.size = self.unknown + 1

    def __missing__(self, word: bytes) -> int:
        return self.endings.get(word[-2:], self.unknown)

    def __reduce__(self):
        return Units, (list(self), list(self.endings))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _encode(units: Units):
    """Texts as one chain of unit numbers, an end before the first and after each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [units.numbers([END])], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(units.numbers(_words(text.as_py())))
                size += len(held[-1])
                if size > WORDS_HELD:
                    yield pa.RecordBatch.from_pydict({"chain": pa.array([np.concatenate(held).tobytes()], pa.binary())})
                    held, size = [units.numbers([END])], 0
        if size:
            yield pa.RecordBatch.from_pydict({"chain": pa.array([np.concatenate(held).tobytes()], pa.binary())})

    return encode


def _neighbours(classes: np.ndarray):
    """How often each unit follows and precedes each class, in blocks of units."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = len(classes) * CLASSES
        before, after = np.zeros(cells, np.int64), np.zeros(cells, np.int64)
        for batch in batches:
            for chain in batch.column(0):
                units = np.frombuffer(chain.as_buffer(), np.int32)
                of = classes[units]
                before += np.bincount(units[1:].astype(np.int64) * CLASSES + of[:-1], minlength=cells)
                after += np.bincount(units[:-1].astype(np.int64) * CLASSES + of[1:], minlength=cells)
        both = np.stack([before.reshape(-1, CLASSES), after.reshape(-1, CLASSES)], axis=1)
        part = TaskContext.get().partitionId()
        blocks = [(part, at, both[at:at + UNIT_BLOCK].tobytes()) for at in range(0, len(both), UNIT_BLOCK)] if both.any() else []
        yield record_batch(blocks, pa.schema([("part", pa.int64()), ("block", pa.int64()), ("counts", pa.binary())]))

    return count


def _add(blocks: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in blocks["counts"])
    return pa.table({"part": blocks["part"][:1], "block": blocks["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _class_neighbours(chains: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Array (unit, before or after, class) of counts over the whole corpus, added up in a tree."""
    kind = "part long, block long, counts binary"
    blocks, parts = chains.mapInArrow(_neighbours(classes), kind), chains.rdd.getNumPartitions()
    while parts > 1:
        blocks = (blocks.withColumn("part", F.floor(F.col("part") / PARTS))
                  .groupBy("part", "block").applyInArrow(_add, kind))
        parts = -(-parts // PARTS)
    found = np.zeros((len(classes), 2, CLASSES), np.int64)
    for row in blocks.toLocalIterator():
        counts = np.frombuffer(row["counts"], np.int64).reshape(-1, 2, CLASSES)
        found[row["block"]:row["block"] + len(counts)] = counts
    return found


def _xlogx(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def _exchange(classes: np.ndarray, near: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Move each unit, the most frequent first, to the class where the likelihood is highest."""
    classes, near = classes.copy(), near.astype(float)
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, classes, near[:, 0])  # pairs[class before, class]
    sizes = np.bincount(classes, weights=counts, minlength=CLASSES)
    for unit in np.argsort(-counts, kind="stable"):
        if not counts[unit]:
            break
        old, (before, after) = classes[unit], near[unit]
        pairs[:, old] = np.maximum(pairs[:, old] - before, 0)
        pairs[old] = np.maximum(pairs[old] - after, 0)
        sizes[old] -= counts[unit]
        to, since = np.flatnonzero(before), np.flatnonzero(after)
        gain = ((_xlogx(pairs[to] + before[to, None]) - _xlogx(pairs[to])).sum(axis=0)
                + (_xlogx(pairs[:, since] + after[since]) - _xlogx(pairs[:, since])).sum(axis=1)
                - 2 * (_xlogx(sizes + counts[unit]) - _xlogx(sizes)))
        new = classes[unit] = int(np.argmax(gain))
        pairs[:, new] += before
        pairs[new] += after
        sizes[new] += counts[unit]
    return classes


def _blocks(units: Units, classes: np.ndarray, log_counts: np.ndarray):
    """Texts as classes, and the rare words of each block of texts with the classes beside them in training."""
    end = np.uint8(classes[units[END]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, rows, numbers, beside = TaskContext.get().partitionId() << 32, 0, [], _numbering(), []
        for batch in batches:
            schema = pa.schema([("block", pa.int64()), ("key", batch.schema.field(0).type), ("held_out", pa.bool_()),
                                ("log_count", pa.float64()), ("classes", pa.binary()), ("rare", pa.binary()),
                                ("number", pa.int32()), ("word", pa.binary()), ("near", pa.binary())])
            for key, held_out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = _words(text.as_py())
                found = units.numbers(words)
                of, rare = classes[found].astype(np.uint8), np.flatnonzero(found >= units.frequent)
                number = np.fromiter((numbers[words[at]] for at in rare.tolist()), np.int32, len(rare))
                if not held_out:  # an end, never rare, follows the last word
                    beside.append((number, np.r_[end, of[:-1]][rare], of[(rare + 1) % len(of)] + CLASSES))
                of[rare] += RARE
                rows.append((block, key, held_out, log_counts[found].sum(), of.tobytes(), number.tobytes(), None, None, None))
                size += len(words)
                if size > BLOCK_TOKENS:
                    yield record_batch(rows, schema)
                    yield _block_words(block, numbers, beside, schema)
                    block, size, rows, numbers, beside = block + 1, 0, [], _numbering(), []
        if rows:
            yield record_batch(rows, schema)
            yield _block_words(block, numbers, beside, schema)

    return encode


def _numbering() -> defaultdict[bytes, int]:
    """Numbers words in the order in which they are first asked for."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _block_words(block: int, numbers: dict[bytes, int], beside: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """One row per rare word; ``near`` has two bytes for each time it is in a training text."""
    number, before, after = (np.concatenate(side) for side in zip(*beside)) if beside else (np.empty(0, np.int32),) * 3
    near = np.stack([before, after], axis=1).astype(np.uint8)[np.argsort(number, kind="stable")]
    ends = np.r_[0, 2 * np.cumsum(np.bincount(number, minlength=len(numbers)))].astype(np.int32)
    known = {"block": pa.array(np.full(len(numbers), block)), "number": pa.array(np.arange(len(numbers), dtype=np.int32)),
             "word": pa.array(list(numbers), pa.binary()),
             "near": pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(ends), pa.py_buffer(near.tobytes())])}
    return pa.RecordBatch.from_arrays([known[f.name] if f.name in known else pa.nulls(len(numbers), f.type) for f in schema],
                                      schema=schema)


def _best_classes(near: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each word the class where the likelihood is highest, by the gain of ``_exchange``.

    ``near`` counts the classes before and, from ``CLASSES`` on, after each word;
    ``own`` are the classes in which ``pairs`` counts the words already.
    """
    links, sizes, count = np.vstack([pairs, pairs.T]), pairs.sum(axis=0), near.sum(axis=1, keepdims=True) // 2
    word, cell = np.nonzero(near)
    # Few pairs of class and count occur, so each is worked out once.
    kinds, kind = np.unique(near[word, cell] * len(links) + cell, return_inverse=True)
    times, link = kinds[:, None] // len(links), links[kinds % len(links)]
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    join = np.add.reduceat((_xlogx(link + times) - _xlogx(link))[kind], starts) - 2 * (_xlogx(sizes + count) - _xlogx(sizes))
    stay = np.add.reduceat((_xlogx(link) - _xlogx(np.maximum(link - times, 0)))[kind, own[word]], starts)
    stay -= 2 * (_xlogx(sizes[own]) - _xlogx(sizes[own] - count[:, 0]))
    join[:, sizes == 0] = -np.inf  # all words choose at once, and unlike ones would meet in an empty class
    join[np.arange(len(own)), own] = stay
    return np.argmax(join, axis=1)


def _place(units: Units, classes: np.ndarray, pairs: np.ndarray):
    """Count and class of every rare word for each block that has it, from rows in the order of the words."""

    def placed(words: list[bytes], near: np.ndarray, word: np.ndarray, block: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
        counts, best = near.sum(axis=1) // 2, np.zeros(len(words), np.int32)
        seen = np.flatnonzero(counts)  # the others are in held-out texts only
        own = classes[units.numbers([words[at] for at in seen])]
        for at in range(0, len(seen), UNIT_BLOCK):
            best[seen[at:at + UNIT_BLOCK]] = _best_classes(near[seen[at:at + UNIT_BLOCK]], own[at:at + UNIT_BLOCK], pairs)
        first = np.r_[True, word[1:] != word[:-1]][:len(word)] & (counts[word] > 0)
        return pa.RecordBatch.from_pydict({"block": block, "number": number, "n": counts[word], "class": best[word], "first": first})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last word may go on in the next batch, so its counts and rows wait
        last, held, blocks, numbers = [], np.zeros((0, 2 * CLASSES), np.int64), np.empty(0, np.int64), np.empty(0, np.int32)
        for batch in batches:
            if len(batch):
                rows = batch.column(0).dictionary_encode()
                words, beside, word = rows.dictionary.to_pylist(), batch.column(1).to_pylist(), rows.indices.to_numpy().astype(np.int64)
                cells = np.repeat(word, [len(b) for b in beside]) * 2 * CLASSES + np.frombuffer(b"".join(beside), np.uint8)
                near = np.bincount(cells, minlength=len(words) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
                if last == words[:1]:
                    near[0] += held[0]
                else:
                    words, near, word = last + words, np.concatenate([held, near]), word + len(last)
                word = np.r_[np.zeros(len(blocks), np.int64), word]
                blocks, numbers = np.r_[blocks, batch.column(2).to_numpy()], np.r_[numbers, batch.column(3).to_numpy()]
                done = np.searchsorted(word, len(words) - 1)
                yield placed(words[:-1], near[:-1], word[:done], blocks[:done], numbers[:done])
                last, held, blocks, numbers = words[-1:], near[-1:], blocks[done:], numbers[done:]
        yield placed(last, held, np.zeros(len(blocks), np.int64), blocks, numbers)

    return place


def _look_up(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Give the rare words of a block's texts their own classes."""
    counts, own = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint8)
    counts[words["number"].to_numpy()], own[words["number"].to_numpy()] = words["n"].to_numpy(), words["class"].to_numpy()
    log_counts, known, found, chains = np.log10(counts + 0.5), [], [], []
    for chain, rare in zip(texts["classes"].to_pylist(), texts["rare"].to_pylist()):
        of, number = np.frombuffer(chain, np.uint8).copy(), np.frombuffer(rare, np.int32)
        at = np.flatnonzero(of >= RARE)
        of[at] = np.where(counts[number] > 0, own[number], of[at] - RARE)
        known.append(len(of) - np.count_nonzero(counts[number] == 0))
        found.append(log_counts[number].sum())
        chains.append(of.tobytes())
    return pa.table({"key": texts["key"], "held_out": texts["held_out"], "n_known": pa.array(known, pa.int64()),
                     "log_count": texts["log_count"].to_numpy() + np.array(found, float), "classes": pa.array(chains, pa.binary())})


def _steps(chains: list[bytes], end: int) -> np.ndarray:
    """The class pairs of whole texts, the class before times ``CLASSES`` plus the class; each text closes with an end."""
    of = np.frombuffer(b"".join(chains), np.uint8).astype(np.int64)
    return np.r_[end, of[:-1]] * CLASSES + of


def _count_pairs(end: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(_steps(batch.column(0).to_pylist(), end), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"pair": np.flatnonzero(total), "n": total[total > 0]})

    return count


def class_model_scores(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a class model learned from the texts that are not ``held_out``.

    Words are separated by ASCII white space and A-Z count as a-z; every text
    closes with an end token.  Returns one row per input row: ``key``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the log10 probability under word
    frequencies alone, each count plus 0.5), ``score`` (that under the class
    model) and ``perplexity`` per token.  A null ``held_out`` counts as false and
    a null text as empty.  Repeated rows are scored one by one, other columns are
    ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    vocabulary = materialize(training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
                             "vocabulary")
    tokens, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # Both lists are bounded: by the least share and by the number of two-byte endings.
    is_frequent = (F.col("n") >= LEAST_SHARE * tokens) | (F.col("word") == F.lit(END))
    frequent = {bytes(r["word"]): r["n"] for r in vocabulary.where(is_frequent).orderBy("word").collect()} or {END: 0}
    endings = (vocabulary.where(~is_frequent).groupBy(F.expr("substring(word, -2)").alias("ending"))
               .agg(F.sum("n").alias("n"), F.count("*").alias("types")).orderBy("ending").collect())
    release(vocabulary)
    units = Units(list(frequent), [bytes(r["ending"]) for r in endings])
    counts = np.array([*frequent.values(), *(r["n"] for r in endings), 0])
    kinds = np.array([1] * len(frequent) + [r["types"] for r in endings] + [0])

    chains = materialize(training.mapInArrow(_encode(units), "chain binary"), "unit-chains")
    classes = np.empty(units.size, np.int64)
    classes[np.argsort(-counts, kind="stable")] = np.arange(units.size) % CLASSES
    for _ in range(ROUNDS):
        classes = _exchange(classes, _class_neighbours(chains, classes), counts)
    classes[units.unknown] = np.argmax(np.bincount(classes, weights=kinds, minlength=CLASSES))

    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, classes, _class_neighbours(chains, classes)[:, 0])
    release(chains)
    log_counts = np.where(np.arange(units.size) < units.frequent, np.log10(counts + 0.5), 0.0)
    kind = (StructType().add("block", LongType()).add("key", docs.schema[key].dataType).add("held_out", BooleanType())
            .add("log_count", DoubleType()).add("classes", BinaryType()).add("rare", BinaryType())
            .add("number", IntegerType()).add("word", BinaryType()).add("near", BinaryType()))
    blocks = materialize(rows.mapInArrow(_blocks(units, classes, log_counts), kind), "text-blocks")
    own = materialize(blocks.where("word is not null").select("word", "near", "block", "number").repartition("word").sortWithinPartitions("word")
                      .mapInArrow(_place(units, classes, pairs), "block long, number int, n long, class int, first boolean"), "word-classes")
    kind = (StructType().add("key", docs.schema[key].dataType).add("held_out", BooleanType()).add("n_known", LongType())
            .add("log_count", DoubleType()).add("classes", BinaryType()))
    texts = materialize(blocks.where("word is null").select("block", "key", "held_out", "log_count", "classes", "rare")
                        .groupBy("block").cogroup(own.select("block", "number", "n", "class").groupBy("block")).applyInArrow(_look_up, kind), "text-classes")
    release(blocks)

    end = int(classes[units[END]])
    pairs = np.zeros(CLASSES * CLASSES)
    for r in (texts.where(~F.col("held_out")).select("classes").mapInArrow(_count_pairs(end), "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        pairs[r["pair"]] = r["n"]
    pairs = pairs.reshape(CLASSES, CLASSES)
    kinds = np.bincount(classes[:units.frequent], minlength=CLASSES)
    for r in own.where("first").groupBy("class").count().collect():
        kinds[r["class"]] += r["count"]
    sizes = pairs.sum(axis=0)
    expected = (sizes + 0.5) / (sizes + 0.5).sum()
    transitions = np.log10((pairs + expected) / (pairs.sum(axis=1, keepdims=True) + 1))
    steps = (transitions - np.log10(sizes + 0.5 * (kinds + 1))).ravel()

    def class_part(chains: pd.Series) -> pd.Series:
        starts = np.cumsum([0, *map(len, chains)])[:-1]
        return pd.Series(np.add.reduceat(steps[_steps(list(chains), end)], starts) if len(chains) else [], dtype=float)

    score = F.col("log_count") + F.col("class_part")
    return texts.withColumn("class_part", F.pandas_udf(class_part, DoubleType())("classes")).select(
        F.col("key").alias(key), "held_out", F.octet_length("classes").cast("long").alias("n_tokens"), "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.octet_length("classes") * float(np.log10(tokens + 0.5 * (types + 1)))).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / F.octet_length("classes")).alias("perplexity"))
