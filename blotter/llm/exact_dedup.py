"""Documents with equal texts, found by a 128-bit hash and proved by comparing the texts.

Only hashes are shuffled for all documents. The texts that share a hash then meet in one aggregation over hash and
text, which compares them byte by byte. Copies combine before that shuffle, so a group sends one text per task
however large it is. Texts that differ and still share a hash end up in groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.hot_keys import join_with_hot_keys
from blotter.llm.marks import rows_with_marks
from blotter.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER (PARTITION BY text) AS keep_id, count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY text) AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS text FROM documents)
"""


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and all else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(documents: DataFrame, keep: str = "smallest",
                     digest: Callable[[Column], Column] = hash128) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` per row of ``documents``.

    Texts are equal if they agree after lower-casing A-Z. Of each group the row with the smallest ``doc_id`` stays,
    or the ``"largest"``. ``text_sha256`` is over the lower-cased text in UTF-8. Takes ``doc_id`` and ``text``; other
    columns are ignored. NULL texts count as empty ones, which form a group like any other. Rows without a ``doc_id``
    stay only where no row of their group has one. Rows that repeat both ``doc_id`` and text come back repeated with
    the same marks. An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    hashed = staged(texts.select("doc_id", digest(F.col("text")).alias("digest"),
                                 F.unhex(F.sha2("text", 256)).alias("sha")), "text-hashes")
    repeated = hashed.groupBy("digest").count().where("count > 1")
    classes = staged(rows_with_marks(texts, digest(F.col("text")), repeated, "digest")
                     .groupBy(digest(F.col("text")).alias("digest"), "text")
                     .agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                     .select("digest", "keep_id", "group_size"), "text-groups")
    groups = classes.where("group_size > 1")
    collided = classes.groupBy("digest").count().where("count > 1").select("digest")
    if collided.isEmpty():
        found = join_with_hot_keys(hashed, groups, "digest", "group_size", hashed.count(), "left")
    else:
        alone, alone_groups = (frame.join(collided, "digest", "left_anti") for frame in (hashed, groups))
        found = join_with_hot_keys(alone, alone_groups, "digest", "group_size", hashed.count(), "left").unionByName(
            _by_text(texts, collided, digest, pick))
    return found.select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def _by_text(texts: DataFrame, collided: DataFrame, digest: Callable[[Column], Column], pick: Callable) -> DataFrame:
    """Rows whose hash stands for several texts, with the group of their own text."""
    rows = texts.withColumn("digest", digest(F.col("text"))).join(collided, "digest", "left_semi")
    groups = rows.groupBy("digest", "text").agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["digest", "text"]).select(
        "doc_id", "digest", F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")
