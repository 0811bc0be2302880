"""Web pages in WARC archives, and one capture index over all archives.

Writing: a payload of at least ``LEAST_REVISIT`` bytes is stored once, by the capture with the smallest
``page_id``; equal payloads become revisit records that refer to it. Spark writes the archives, so they can
lie on any file system it knows.

Reading: each archive is parsed by the lengths in its headers into a run of captures, sorted by URL key and
time. The runs are dealt out by key range and merged with a loser tree, so the index lists the capture history
of every URL, in order over all archives. A URL captured very often spans several ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.loser_tree import merge_runs
from blotter.llm.marks import rows_with_marks
from blotter.llm.staging import rows_per_file, shuffle_width, staged

LEAST_REVISIT = 100
UNDATED = "1970-01-01T00:00:00Z"
VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
                "payload_bytes long, payload_digest string, archive string, offset long")
NAMES = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]


def _payload() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")


def revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """``(page_id, digest, refers_to)`` of the pages whose payload an earlier page has stored, each once."""
    digests = staged(pages.select("page_id", _payload().alias("payload")).where(F.octet_length("payload") >= least)
                     .select("page_id", F.sha2("payload", 256).alias("digest")), "payload-digests")
    stored = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return digests.join(stored, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def record_text() -> Column:
    """A page's record without the last line feed, which ends the row in the file."""
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block_bytes = F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.octet_length("payload"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"{VERSION}\r\n"), _line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))), F.coalesce(_line("WARC-Target-URI", url), F.lit("")),
        _line("WARC-Date", F.col("captured_at")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))),
        F.coalesce(F.concat(_line("WARC-Profile", F.lit(PROFILE)), _line("WARC-Refers-To", _record_id(F.col("refers_to")))),
                   F.lit("")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", block_bytes.cast("string")), F.lit("\r\n"), http,
        F.when(is_revisit, "").otherwise(F.col("payload").cast("string")), F.lit("\r\n\r"))


def write_archives(pages: DataFrame, folder: str, captured_at: str | None = None) -> None:
    """Write one record per page to ``folder``.

    Takes ``page_id``, ``url``, ``html`` and, if named, the timestamp column ``captured_at``; without one, or where
    it is NULL, captures carry the date ``UNDATED``. A NULL ``html`` is an empty payload, a NULL ``url`` gives a record
    without a target. Rows without a ``page_id`` are left out; repeated rows are recorded each. Archives hold about
    256 MB of payloads.
    """
    date = F.date_format(F.col(captured_at), "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured_at else F.lit(None).cast("string")
    own = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html",
        F.coalesce(date, F.lit(UNDATED)).alias("captured_at"))
    later = staged(revisits(own), "revisits")
    # Only pages that may be revisits are matched, so most payloads are written where they are read.
    candidates = rows_with_marks(own, F.col("page_id"), later, "page_id")
    others = rows_with_marks(own, F.col("page_id"), later, "page_id", found=False)
    matched = candidates.withColumn("digest", F.sha2(_payload(), 256)).join(later, ["page_id", "digest"], "left").drop("digest")
    records = matched.unionByName(others.withColumn("refers_to", F.lit(None).cast("long"))).withColumn(
        "payload", _payload()).select(record_text().alias("value"))
    (records.write.option("lineSep", "\n").option("maxRecordsPerFile", rows_per_file(own, "html")).text(folder))


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, so that a site's captures sort together: ``com,example)/a?b``."""
    _, found, rest = url.partition("://")
    if not found:
        return url
    end = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def archive_records(content: memoryview, archive: str) -> Iterator[tuple]:
    """The index rows of one archive in file order. Payloads are checked against their digests."""
    offset = 0
    while offset < len(content):
        end = offset
        while (at := bytes(content[end:end + 4096]).find(b"\r\n\r\n")) < 0:
            end += 4093
            if end > len(content):
                raise ValueError(f"{archive}: no record at byte {offset}")
        start = end + at + 4
        version, *lines = bytes(content[offset:start - 4]).decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        if version != VERSION:
            raise ValueError(f"{archive}: no record at byte {offset}")
        block = bytes(content[start:start + int(fields["Content-Length"])])
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        kind = fields["WARC-Type"]
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{archive}: damaged payload at byte {offset}")
        page_id, refers_to = (int(x[len("<urn:page:"):-1]) if x else None
                              for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
        yield (url_key(fields.get("WARC-Target-URI", "")), fields["WARC-Date"], page_id, kind, refers_to,
               int(http.rpartition(b"Content-Length: ")[2]), digest, archive, offset)
        offset = start + len(block) + 4


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(column, types[part.split()[1]])
                                       for column, part in zip(zip(*rows), INDEX_SCHEMA.split(", "))], names=NAMES)


def _order(row: tuple) -> tuple:
    return row[:3]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = sorted(archive_records(memoryview(content.as_buffer()), path.as_py()), key=_order)
            if rows:
                yield _batch(rows)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(row[7], []).append(row)
    held: list[tuple] = []
    # Rows of a run arrive in order unless a fetch was repeated; sorting ordered rows costs one pass.
    for row in merge_runs([sorted(run, key=_order) for run in runs.values()], _order):
        held.append(row)
        if len(held) == 10_000:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, ordered by URL key, capture time and ``page_id``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of revisits, whose ``refers_to`` is the
    page that stores it.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    runs = staged(archives.mapInArrow(_runs, INDEX_SCHEMA), "capture-runs")
    return runs.repartitionByRange(shuffle_width(spark), *NAMES[:3]).mapInArrow(_merge, INDEX_SCHEMA)
