"""Token archives: one independent zstandard frame per document.

An archive is a folder of files.  A file holds the frames of consecutive
documents in ascending key order, then a seek table, so that a reader
decompresses only the documents it was asked for.  All numbers are little-endian:

* per document, a zstandard frame of its token ids (unsigned 32-bit integers);
* the seek table: per document its key (signed 64-bit), the bytes of its frame,
  its number of ids and the crc32 of the ids (three unsigned 32-bit integers),
  wrapped as a zstandard skippable frame;
* the footer: magic ``CLTA``, the file's number in the archive, its number of
  documents (unsigned 64-bit) and of ids (unsigned 64-bit), wrapped likewise.

Every part ends with an empty skippable frame (``PART_END``), which any
zstandard reader passes over; so a file is also a plain zstandard stream.
Files are written by Spark's own writer: the folder may be in any store that
Spark reaches, and a failed or repeated task leaves no part of a file behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.llm.batches import record_batch
from corpuslens.llm.word_encoding import word_encoder

SKIPPABLE = 0x184D2A50  # magic number of a zstandard skippable frame
PART_END = struct.pack("<II", SKIPPABLE, 0)
ENTRY = "<qIII"
FOOTER = "<4sIQQ"
TAIL_BYTES = 8 + struct.calcsize(FOOTER) + len(PART_END)
BATCH_BYTES = 8 << 20


def _skippable(content: bytes) -> bytes:
    return struct.pack("<II", SKIPPABLE, len(content)) + content


def _frames(tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        pack = zstandard.ZstdCompressor(level=3).compress
        parts, size, table, total = [], 0, [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                frame = pack(ids)
                table.append(struct.pack(ENTRY, key, len(frame), len(ids) // 4, zlib.crc32(ids)))
                total += len(ids) // 4
                parts.append(frame)
                size += len(frame)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.binary())})
                    parts, size = [], 0
        if table:
            parts.append(_skippable(b"".join(table)))
            parts.append(_skippable(struct.pack(FOOTER, b"CLTA", TaskContext.get().partitionId(), len(table), total)))
            yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.binary())})

    return write


def write_token_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                        text: str = "text", file_text_bytes: int = 16 << 20) -> None:
    """Encode every whole text, append ``end_id`` and write the archive to the new folder ``path``.

    ``file_text_bytes`` is about how much text goes into one file; a reader holds a
    file in memory.  A null or empty text is the end id alone.  Keys are integers; rows without a key have
    no place in the order and raise an error.  Rows that repeat a key are all
    written, ordered by their text.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size, missing = rows.agg(F.sum(F.octet_length("text")), F.count_if(F.col("key").isNull())).first()
    if missing:
        raise ValueError(f"{missing} rows have no {key}")
    files = max(1, -(-(size or 0) // file_text_bytes))
    (rows.repartitionByRange(files, "key").sortWithinPartitions("key", "text")
     .mapInArrow(_frames(tokenizer, end_id), "part binary")
     .select(F.col("part").cast("string"))
     .write.text(path, lineSep=PART_END.decode()))


def _read(keys: frozenset[int] | None):
    schema = pa.schema([("file", pa.int32()), ("position", pa.int32()), ("key", pa.int64()),
                        ("ids_before", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack, entry_size = zstandard.ZstdDecompressor().decompress, struct.calcsize(ENTRY)
        for batch in batches:
            for content in batch.column(0):
                data = memoryview(content.as_buffer())
                _, file, documents, _ = struct.unpack_from(FOOTER, data, len(data) - TAIL_BYTES + 8)
                table = len(data) - TAIL_BYTES - len(PART_END) - documents * entry_size
                at = before = size = 0
                rows = []
                for position in range(documents):
                    key, frame, count, checksum = struct.unpack_from(ENTRY, data, table + position * entry_size)
                    if keys is None or key in keys:
                        ids = unpack(data[at:at + frame])
                        if len(ids) != 4 * count or zlib.crc32(ids) != checksum:
                            raise ValueError(f"document {key} in file {file} is damaged")
                        rows.append((file, position, key, before, ids))
                        size += len(ids)
                    at += frame + len(PART_END)
                    before += count
                    if size >= BATCH_BYTES:
                        yield record_batch(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield record_batch(rows, schema)

    return read


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [struct.unpack_from(FOOTER, tail, 8) for tail in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_pydict({"file": pa.array([f[1] for f in found], pa.int32()),
                                          "n": pa.array([f[3] for f in found], pa.int64())})


def read_token_archive(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """The documents of an archive, or only those of a few ``keys``.

    Returns ``key``, ``start`` (ids of all documents before it in the archive)
    and ``ids`` (little-endian unsigned 32-bit integers).  Frames of other
    documents are not decompressed.  A frame that fails its checksum raises an
    error.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .where(F.col("length") > 0).select("content"))
    tail = F.substring("content", -TAIL_BYTES, TAIL_BYTES)
    # One small row per file: where its first id stands in the archive.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.select(tail.alias("tail")).mapInArrow(_totals, "file int, n long")
              .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start")))
    rows = files.mapInArrow(_read(None if keys is None else frozenset(keys)),
                            "file int, position int, key long, ids_before long, ids binary")
    # broadcast: 12 bytes for each file of many megabytes
    return rows.join(F.broadcast(starts), "file").select("key", (F.col("file_start") + F.col("ids_before")).alias("start"), "ids")
