"""Token ids of documents in length-delimited binary records, with an index of offsets.

A file is a run of frames in ascending ``doc_id`` order::

    length    8 bytes  of the payload, little-endian
    checksum  4 bytes  masked CRC-32 of the length field
    payload            doc_id (8 bytes), then the ids as little-endian 16-bit or 32-bit numbers
    checksum  4 bytes  masked CRC-32 of the payload
    end       1 byte   a line feed

Checksums are masked (rotated, plus a constant), so that a checksum over data that itself holds checksums
stays meaningful. Spark writes and reads the files, so they can lie on any file system it knows. The index
holds every record's file and offset, so readers can fetch records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.byte_tokens import byte_tokenizer, vocabulary_path
from blotter.llm.staging import rows_per_file, shuffle_width
from blotter.llm.word_cache import text_batches

END_ID = 0
HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")
MASK_DELTA = 0xA282EAD8
INDEX_SCHEMA = ("file string, offset long, length long, doc_id long, before long, n_tokens long, ids_crc32 long")


def masked_checksum(data: bytes) -> int:
    checksum = zlib.crc32(data)
    return ((checksum >> 15 | checksum << 17) + MASK_DELTA) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """The frame of a payload without its closing line feed."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, FOOTER.pack(masked_checksum(length)), payload, FOOTER.pack(masked_checksum(payload))))


def payload_at(content: bytes | memoryview, offset: int) -> memoryview:
    """The checked payload of the frame that starts at ``offset``; a damaged frame raises ``ValueError``."""
    content = memoryview(content)
    length, check = HEADER.unpack_from(content, offset)
    start = offset + HEADER.size
    payload = content[start:start + length]
    if (masked_checksum(content[offset:offset + 8]) != check or len(payload) != length
            or masked_checksum(payload) != FOOTER.unpack_from(content, start + length)[0]):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


def frame_size(payload: memoryview) -> int:
    return HEADER.size + len(payload) + FOOTER.size + 1


def _framing(path: str, end_id: int, number: str):
    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path, special=True)
        end = np.array([end_id], number).tobytes()
        for batch, texts in text_batches(batches):
            frames = [framed(struct.pack("<q", doc_id) + np.frombuffer(ids, "<u4").astype(number).tobytes() + end)
                      for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts))]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["value"])

    return frame


def id_format(vocabulary: str) -> str:
    """16-bit ids if the vocabulary fits, else 32-bit ones."""
    return "<u2" if byte_tokenizer(vocabulary, special=True).tokenizer.get_vocab_size() <= 2**16 else "<u4"


def write_records(documents: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` and write the records to ``folder``, ordered by ``doc_id``.

    The name of a special token in a text becomes that token. Takes ``doc_id`` and ``text``. Files hold about
    256 MB of text. Empty and NULL texts are records of the end id alone. Rows without a
    ``doc_id`` are left out; repeated rows are written each.
    """
    vocabulary = vocabulary or vocabulary_path()
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange(shuffle_width(documents.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(_framing(vocabulary, end_id, id_format(vocabulary)), "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\n")
     .option("maxRecordsPerFile", rows_per_file(texts, "text")).text(folder))


def _record_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def _indexing(number: str):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
        types = [pa.string(), *[pa.int64()] * 6]
        for batch in batches:
            for file, content in zip(batch.column("file"), batch.column("content")):
                data, offset, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    payload = payload_at(data, offset)
                    ids = np.frombuffer(payload[8:], number)
                    rows.append((file.as_py(), offset, frame_size(payload), struct.unpack("<q", payload[:8])[0], before, len(ids),
                                 zlib.crc32(ids.astype("<u4").tobytes())))
                    offset, before = offset + rows[-1][2], before + len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return index


def record_index(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Read and check every record: ``file, offset, length, doc_id, before, n_tokens, ids_crc32``.

    ``before`` counts the ids of earlier records in the same file.
    """
    return _record_files(spark, folder).mapInArrow(_indexing(id_format(vocabulary or vocabulary_path())), INDEX_SCHEMA)


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``, the ids of all records before a record. One row per file meets in one task."""
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select(
        "file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    return index.join(files, "file").withColumn("start", F.col("first") + F.col("before")).drop("first")


def records_at(spark: SparkSession, folder: str, wanted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` of chosen rows of the index, each read at its offset."""
    number = id_format(vocabulary or vocabulary_path())

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offsets in zip(batch.column("content"), batch.column("offsets").to_pylist()):
                payloads = [payload_at(content.as_buffer(), offset) for offset in offsets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([struct.unpack("<q", p[:8])[0] for p in payloads], pa.int64()),
                     pa.array([np.frombuffer(p[8:], number).astype(np.int64) for p in payloads], pa.list_(pa.int64()))],
                    names=["doc_id", "ids"])

    offsets = wanted.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    return _record_files(spark, folder).join(offsets, "file").select("content", "offsets").mapInArrow(
        fetch, "doc_id long, ids array<long>")
