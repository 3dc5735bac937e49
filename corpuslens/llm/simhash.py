"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within ``r`` bits of one another have a value halfway between
them.  So each fingerprint emits all variants within half the radius, and
fingerprints that share a variant are candidates.  For an odd ``r`` one side must
reach one bit further; as fingerprints at an odd distance differ in parity, only
those with an odd number of set bits do.

The variants are never stored.  They are shuffled by their leading bits: a
fingerprint is sent to each bucket that holds some of its variants, and the
bucket makes them there.  Within a bucket, links are reduced to one per
fingerprint, so a group of near copies costs no more than its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from corpuslens.llm.batches import record_batch
from corpuslens.session import materialize

BITS = 64
SLICE = 1 << 15          # shingles hashed at once
BUCKET_FINGERPRINTS = 2048
MOST_VARIANTS = 1 << 22  # variants that a bucket holds in memory at once


def simhash(text: str | None, words: int = 3) -> int:
    """The fingerprint of a whole text, as a signed 64-bit integer."""
    from xxhash import xxh64_digest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = list(map(b" ".join, zip(*(found[i:] for i in range(words))))) or [b" ".join(found)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(shingles), SLICE):
        digests = b"".join(map(xxh64_digest, shingles[at:at + SLICE], repeat(42)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(value.as_py(), words) for value in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["key", "fingerprint"])

    out = StructType().add("key", docs.schema[key].dataType).add("fingerprint", LongType())
    return docs.select(key, text).mapInArrow(hashed, out).withColumnRenamed("key", key)


def _reach(values: np.ndarray, distance: int) -> np.ndarray:
    """How many bits each fingerprint's variants may differ."""
    return distance // 2 + (distance % 2) * (np.bitwise_count(values) % 2)


def _split(values: np.ndarray, flips: np.ndarray, source: np.ndarray, reach: np.ndarray, bit: int):
    """The variants on either side of a bit: those that have it and those that flip it."""
    mask = np.uint64(1 << bit)
    for side in (np.uint64(0), mask):
        there = (values & mask) == side
        flip = ~there & (flips < reach[source])
        yield (np.concatenate([values[there], values[flip] ^ mask]), np.concatenate([flips[there], flips[flip] + 1]),
               np.concatenate([source[there], source[flip]]))


def _to_buckets(bits: int, distance: int):
    """Sends each fingerprint to every bucket (leading ``bits``) that holds a variant of it."""
    schema = pa.schema([("bucket", pa.int64()), ("fingerprint", pa.int64())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            reach = _reach(values, distance)
            parts = [(values, np.zeros(len(values), np.uint8), np.arange(len(values)))]
            for bit in range(BITS - 1, BITS - 1 - bits, -1):
                parts = [side for part in parts for side in _split(*part, reach, bit) if len(side[0])]
            for variants, _, source in parts:
                bucket = int(variants[0]) >> (BITS - bits)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(source), bucket)), pa.array(values[source].view(np.int64))],
                                                 schema=schema)

    return send


def _collisions(values: np.ndarray, flips: np.ndarray, source: np.ndarray, reach: np.ndarray, bit: int, near: int):
    """Pairs (fingerprint, centre) that share a variant which the centre reaches with ``near`` flips.

    ``bit`` counts the free low bits.  A set with too many variants is split on
    the next bit, so memory stays bounded whatever a bucket holds.
    """
    left = int((reach[source] - flips).max(initial=0))
    if bit and len(values) * math.comb(bit, left) > MOST_VARIANTS:
        for side in _split(values, flips, source, reach, bit - 1):
            if len(side[0]) > 1:
                yield from _collisions(*side, reach, bit - 1, near)
        return
    keys, owners, used = [], [], []
    for more in range(left + 1):
        masks = np.array([sum(1 << b for b in flipped) for flipped in combinations(range(bit), more)], np.uint64)
        able = flips + more <= reach[source]
        keys.append((values[able, None] ^ masks).ravel())
        owners.append(np.repeat(source[able], len(masks)))
        used.append(np.repeat(flips[able] + more, len(masks)))
    keys, owners, used = map(np.concatenate, (keys, owners, used))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    shared = np.repeat(sizes > 1, sizes)
    order, group = order[shared], np.repeat(np.arange(np.count_nonzero(sizes > 1)), sizes[sizes > 1])
    owners, used = owners[order], used[order]
    # all that share a variant are linked through one that is near it; two far ones alone are not
    centre = np.full(group[-1] + 1 if len(group) else 0, -1)
    centre[group[used <= near]] = owners[used <= near]
    linked = centre[group] >= 0
    yield owners[linked], centre[group][linked]


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each item's component."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def _links(bits: int, distance: int):
    """Links each fingerprint of a bucket to the first one of its component there."""

    def link(bucket: pa.Table) -> pa.Table:
        values = np.unique(bucket["fingerprint"].to_numpy()).view(np.uint64)
        top = np.uint64(((1 << bits) - 1) << (BITS - bits))
        prefix = np.uint64(bucket["bucket"][0].as_py() << (BITS - bits))
        flips = np.bitwise_count((values ^ prefix) & top)
        variants, reach = (values & ~top) | prefix, _reach(values, distance)
        found = list(_collisions(variants, flips, np.arange(len(values)), reach, BITS - bits, distance // 2))
        left, right = (np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, int),) * 2
        close = np.bitwise_count(values[left] ^ values[right]) <= distance
        root = _roots(len(values), left[close], right[close])
        moved = root != np.arange(len(values))
        return pa.table({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})

    return link


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all nodes of the links ``a, b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then itself and its smaller ones, to the smallest node it knows.
    """
    edges, before = links, None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        for larger in (True, False):
            near = both if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            lowest = near.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
            joined = near.join(lowest, "a")
            edges = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else (
                joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b"))))
            edges = edges.where("a <> b").distinct()
        edges = materialize(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``key``, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest key that can be reached, its own included.  A
    text with fewer than ``words`` words is one shingle; a null or empty text has
    fingerprint 0, linked like any other.  Rows that repeat a key are grouped by
    their own texts.  Other columns are ignored; an empty table gives no rows.
    """
    found = materialize(fingerprints(docs, key, text, words).select(F.col(key).alias("key"), "fingerprint"), "fingerprints")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    bits = max(0, math.ceil(math.log2(max(1, distinct.count()) / BUCKET_FINGERPRINTS)))
    links = materialize(
        distinct.select("fingerprint").mapInArrow(_to_buckets(bits, distance), "bucket long, fingerprint long")
        .groupBy("bucket").applyInArrow(_links(bits, distance), "a long, b long").distinct(), "fingerprint-links")
    roots = connected_components(links)
    labelled = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(labelled.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id")
