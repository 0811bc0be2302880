"""Reading the shared tables and cutting lineage through tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import work_dir
from blotter.sources.tables import read_table

FILE_BYTES = 2**28

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
PAGES = "pages"
BENCHMARK = "benchmark"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DOCUMENTS)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGES)


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BENCHMARK)


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EMBEDDINGS)


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once under the shared checkpoint folder and read back.

    Later plans start from the files, so a lost executor costs one read, not the
    whole history, and the planner knows the table's true size when it chooses
    between a broadcast and a shuffle join.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's shuffle partition count, which deployments size to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_file(frame: DataFrame, column: str, file_bytes: int = FILE_BYTES) -> int:
    """How many rows of average length in ``column`` fill a file of ``file_bytes``; files are read back whole."""
    rows, total = frame.agg(F.count("*"), F.sum(F.octet_length(column))).first()
    return max(1, file_bytes * rows // max(total or 0, 1)) if rows else 1
