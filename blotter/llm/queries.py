"""The operators applied to whole tables, one ``(spark, folder)`` function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import staging
from blotter.llm.exact_dedup import COPIES_SQL, exact_duplicates
from blotter.llm.knn_join import top_by_inner_product
from blotter.llm.lexical_search import BEST_DOCUMENTS_SQL, best_documents
from blotter.llm.mixing import mix_sources
from blotter.llm.ngram_join import near_duplicates
from blotter.llm.quality_rules import judge_quality
from blotter.llm.section_tokens import section_token_counts
from blotter.llm.sentence_pieces import piece_digests
from blotter.llm.token_alignment import align_tokens
from blotter.llm.token_records import record_index, with_starts, write_records
from blotter.llm.url_filter import filter_urls
from blotter.llm.warc import capture_index, write_archives
from blotter.llm.weak_quality import classify_quality
from blotter.session import work_dir

__all__ = ["BEST_DOCUMENTS_SQL", "COPIES_SQL"]  # what two of the queries return, in DuckDB's SQL

QUERY_EVERY = 50


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per line of every document, from one encoding of the whole document."""
    return section_token_counts(staging.documents(spark, folder))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, storing equal payloads once, and read back the merged capture index."""
    archives = work_dir(spark, "archives")
    write_archives(staging.pages(spark, folder), archives)
    return capture_index(spark, archives)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary records and describe what the files hold."""
    records = work_dir(spark, "token-records")
    write_records(staging.documents(spark, folder), records)
    index = staging.staged(record_index(spark, records), "token-index")
    return with_starts(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with a SentencePiece model."""
    return piece_digests(staging.documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules on its URL, or by a character model where no rule fits."""
    return filter_urls(staging.pages(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier trained on weak labels."""
    return classify_quality(staging.documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix repeats every document so that sources meet their token targets."""
    return mix_sources(staging.documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return top_by_inner_product(staging.embeddings(spark, folder), F.col("vec_id") % QUERY_EVERY == 0)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shared four-word shingles."""
    return near_duplicates(staging.documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the repetition limits and the robust outlier test."""
    return judge_quality(staging.documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share the most telling words with each benchmark item."""
    return best_documents(staging.documents(spark, folder), staging.benchmark(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text; the latest of each group stays."""
    return exact_duplicates(staging.documents(spark, folder), keep="largest")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary divide every document, and how usual their matches are."""
    return align_tokens(staging.documents(spark, folder))
