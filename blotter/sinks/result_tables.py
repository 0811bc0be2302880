"""Retry-safe result tables kept as append-only Parquet.

A micro-batch sink may see the same batch twice: after a task retry, or
when a job is killed after its write and restarted from its checkpoint. Each
table here is a ledger of delivered batches plus commit records:

``generations/``  one row per replacement or compaction of the table
``base/``         rows a generation starts with, by ``generation``
``folded/``       ranges of batch ids that a compaction has put into its base
``data/``         rows delivered by a batch, by ``contents``/``batch_id``/``attempt``
``commits/``      one row per committed many-file attempt
``binding/``      the streaming checkpoint the table belongs to

A delivery writes its rows under a fresh attempt. A small batch is written
as one file, which appears whole when its write job commits and so commits
itself; a large batch is written in parallel and then committed by a row in
``commits/``. Readers use only committed attempts, and the earliest committed
attempt of a batch id wins, so a batch is applied all or nothing, and a batch id already
committed changes nothing. Nothing is ever overwritten or deleted.

Replacing the table starts new contents and shuts out writers that were open before: their next
delivery raises ``TableReplaced``, so a stream stops and delivers that batch again once it is restarted. A compaction starts a new generation of
the same contents: writers that were open before go on delivering to them, and readers
add every batch that the compaction has not folded.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import merge
from blotter.operators.constraints import accepted, mark_anomalies, mark_monthly, rejected
from blotter.operators.stats import MONTHLY_KEY, monthly_first_day, monthly_from_daily

_COMMIT_SCHEMA = "contents STRING, batch_id LONG, attempt STRING, committed_at LONG"
_GENERATION_SCHEMA = "generation STRING, contents STRING, created_at LONG"
_FOLDED_SCHEMA = "generation STRING, first LONG, last LONG"
_BINDING_SCHEMA = "checkpoint STRING, bound_at LONG"

# Attempt name endings: written as one self-committing file, or as several files plus a commit row.
_SINGLE_FILE = "-file"
_MANY_FILES = "-parts"


# The batch of a rebuild; streams number theirs from 0.
REBUILD_BATCH = -1


class TableReplaced(RuntimeError):
    """The table's contents were replaced after this writer opened it."""


def id_ranges(ids: set[int]) -> list[tuple[int, int]]:
    """Consecutive ids as (first, last); a stream's batch ids make one range."""
    ranges: list[tuple[int, int]] = []
    for i in sorted(ids):
        if ranges and ranges[-1][1] == i - 1:
            ranges[-1] = (ranges[-1][0], i)
        else:
            ranges.append((i, i))
    return ranges


class BatchLedger:
    """Append-only Parquet ledger of delivered batches with commit records."""

    def __init__(self, spark: SparkSession, path: str, row_schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.row_schema = row_schema
        self._current: tuple[str, str] | None = None
        self._generations = 0
        self._committed: set[int] | None = None

    # -- small control tables ------------------------------------------------

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def _append(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.path}/{name}")

    def current(self) -> tuple[str, str]:
        """The generation and its contents; read once, then kept by this object."""
        if self._current is None:
            self._generations = self._count_generations()
            self._current = self._latest()
        return self._current

    def _latest(self) -> tuple[str, str]:
        latest = self._read("generations", _GENERATION_SCHEMA).orderBy(
            F.col("created_at").desc(), F.col("generation").desc()).limit(1).collect()
        if not latest:
            raise RuntimeError(f"table {self.path} has not been initialised")
        return latest[0]["generation"], latest[0]["contents"]

    def _count_generations(self) -> int:
        """Files of the generations table: one listing shows whether any generation is new, without a job."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"{self.path}/generations")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return len(files.listStatus(folder)) if files.exists(folder) else 0

    def _check_contents(self, contents: str) -> None:
        """Raise if the table no longer has these contents."""
        count = self._count_generations()
        if count != self._generations:
            if self._latest()[1] != contents:
                raise TableReplaced(f"table {self.path} was replaced; open it again to deliver to it")
            self._generations = count

    def initialised(self) -> bool:
        return not self._read("generations", _GENERATION_SCHEMA).isEmpty()

    def _write_base(self, base: DataFrame) -> str:
        gen = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (base.select(*[F.col(f.name).cast(f.dataType) for f in self.base_schema().fields])
         .withColumn("generation", F.lit(gen))
         .write.mode("append").partitionBy("generation").parquet(f"{self.path}/base"))
        return gen

    def start_generation(self, base: DataFrame, first_batch: tuple[DataFrame, int] | None = None) -> str:
        """Replace the table: ``base`` rows and, if given, one delivered batch (rows, batch id).

        The generation row is written last. Until then, also after a failure, readers see the
        former contents.
        """
        gen = self._write_base(base)
        if first_batch:
            self._write_batch(gen, *first_batch, single_file=False)
        self._append("generations", [(gen, gen, time.time_ns())], _GENERATION_SCHEMA)
        self._generations = self._count_generations()
        self._current, self._committed = (gen, gen), {int(first_batch[1])} if first_batch else set()
        return gen

    def compact(self) -> str:
        """Fold the batches delivered so far into a new generation's base.

        Reads then merge the table's size instead of the stream's history. Batches that arrive
        meanwhile or later, from any writer, stay outside the fold and are read in addition.
        """
        self._current = None
        _, contents = self.current()
        folded = {r["batch_id"] for r in self.commits().select("batch_id").collect()}
        gen = self._write_base(self.read(upto=folded))
        if folded:
            self._append("folded", [(gen, *span) for span in id_ranges(folded)], _FOLDED_SCHEMA)
        self._append("generations", [(gen, contents, time.time_ns())], _GENERATION_SCHEMA)
        self._current = gen, contents
        return gen

    def _unfolded(self) -> Column:
        """Whether a batch is still outside the current base."""
        spans = self._read("folded", _FOLDED_SCHEMA).where(F.col("generation") == self.current()[0]).collect()
        inside = F.lit(False)
        for span in spans:
            inside = inside | F.col("batch_id").between(span["first"], span["last"])
        return ~inside

    def base_schema(self) -> T.StructType:
        return self.row_schema

    def bind(self, checkpoint: str) -> None:
        """Bind the table to one streaming checkpoint; refuse any other."""
        first = self._read("binding", _BINDING_SCHEMA).orderBy("bound_at").limit(1).collect()
        if not first:
            self._append("binding", [(checkpoint, time.time_ns())], _BINDING_SCHEMA)
        elif first[0]["checkpoint"] != checkpoint:
            raise RuntimeError(
                f"table {self.path} belongs to checkpoint {first[0]['checkpoint']}, not {checkpoint}")

    # -- batches -------------------------------------------------------------

    def _data(self, all_contents: bool = False) -> DataFrame:
        schema = T.StructType([*self.row_schema.fields,
                               T.StructField("contents", T.StringType()),
                               T.StructField("batch_id", T.LongType()),
                               T.StructField("attempt", T.StringType())])
        root = f"{self.path}/data"
        folder = root if all_contents else f"{root}/contents={self.current()[1]}"
        try:
            return self.spark.read.schema(schema).option("basePath", root).parquet(folder)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def commits(self, all_contents: bool = False) -> DataFrame:
        """The winning attempt per (contents, batch_id): the earliest committed one.

        An attempt written as one file commits itself: the file becomes
        visible whole when its write job commits. An attempt written as
        several files commits with its row in ``commits/``.
        """
        single = (self._data(all_contents).select("contents", "batch_id", "attempt").distinct()
                  .where(F.col("attempt").endswith(_SINGLE_FILE)))
        recorded = self._read("commits", _COMMIT_SCHEMA).select("contents", "batch_id", "attempt")
        if not all_contents:
            recorded = recorded.where(F.col("contents") == self.current()[1])
        return single.unionByName(recorded).groupBy("contents", "batch_id").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        """Whether the batch id is applied; committed attempts are read once per writer."""
        if self._committed is None:
            self._committed = {r["batch_id"] for r in self.commits().select("batch_id").collect()}
        return int(batch_id) in self._committed

    def deliver(self, rows: DataFrame, batch_id: int, single_file: bool = False) -> bool:
        """Apply one batch once. Returns False when the batch id was already applied.

        ``single_file`` suits small batches such as one micro-batch's final
        windows: the rows go to one file, which is its own commit, so the
        batch costs one Spark job. Large batches are written in parallel and
        committed by a record appended after the write. Raises ``TableReplaced`` instead of
        delivering to contents that no reader sees.
        """
        _, contents = self.current()
        self._check_contents(contents)
        if self.is_committed(batch_id):
            return False
        self._write_batch(contents, rows, batch_id, single_file)
        self._check_contents(contents)
        self._committed.add(int(batch_id))
        return True

    def _write_batch(self, contents: str, rows: DataFrame, batch_id: int, single_file: bool) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (_SINGLE_FILE if single_file else _MANY_FILES)
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.row_schema.fields])
        if single_file:
            out = out.repartition(1)
        target = f"{self.path}/data/contents={contents}/batch_id={int(batch_id)}/attempt={attempt}"
        out.write.mode("errorifexists").parquet(target)
        if not single_file:
            self._append("commits", [(contents, int(batch_id), attempt, time.time_ns())], _COMMIT_SCHEMA)

    def base(self) -> DataFrame:
        schema = T.StructType([*self.base_schema().fields, T.StructField("generation", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/base").where(
            F.col("generation") == F.lit(self.current()[0])).drop("generation")

    def delivered(self, all_contents: bool = False, upto: set[int] | None = None) -> DataFrame:
        """Committed rows outside the current base (or of all contents), with their ``batch_id``.

        ``upto`` limits them to these batch ids.
        """
        d = self._data(all_contents)
        if not all_contents:
            d = d.where(self._unfolded())
        if upto is not None:
            spans = [F.col("batch_id").between(first, last) for first, last in id_ranges(upto)]
            d = d.where(reduce(or_, spans, F.lit(False)))
        # One row per batch goes to every task; a shuffle would bring all rows of a batch into one task.
        return d.join(F.broadcast(self.commits(all_contents)), ["contents", "batch_id", "attempt"], "left_semi").drop(
            "contents", "attempt")


class RowTable(BatchLedger):
    """Rows kept just as they are delivered, each batch once. Opening it at a new path makes an empty table."""

    def __init__(self, spark: SparkSession, path: str, columns: str | T.StructType):
        super().__init__(spark, path, columns if isinstance(columns, T.StructType) else T.StructType.fromDDL(columns))
        if not self.initialised():
            self.start_generation(spark.createDataFrame([], self.row_schema))

    def next_batch(self) -> int:
        """A batch id above all that are committed."""
        last = self.commits().agg(F.max("batch_id")).first()[0]
        return 0 if last is None else last + 1

    def read(self, upto: set[int] | None = None) -> DataFrame:
        return self._with_base(self.delivered(upto=upto))

    def read_before(self, batch_id: int) -> DataFrame:
        """Rows of the batches with a smaller id."""
        return self._with_base(self.delivered().where(F.col("batch_id") < batch_id))

    def _with_base(self, delivered: DataFrame) -> DataFrame:
        return self.base().unionByName(delivered.select(*self.row_schema.fieldNames()))


class CheckedTable(RowTable):
    """Rows marked ``accepted`` or not, written in one pass: a result table and its table of rejects."""

    def accepted(self) -> DataFrame:
        return accepted(self.read())

    def rejects(self) -> DataFrame:
        return rejected(self.read())


_MONTHLY_BASE = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("district", T.StringType()), T.StructField("category", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in ("total", "domestic", "arrested", "fbi")],
])

_DAILY_ROWS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("district", T.StringType()), T.StructField("category", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("total", "domestic", "arrested", "fbi")],
    T.StructField("accepted", T.BooleanType()),
])

_ANOMALY_BASE = T.StructType([
    T.StructField("day_start", T.DateType()), T.StructField("day_end", T.DateType()),
    T.StructField("district", T.StringType()),
    T.StructField("total", T.IntegerType()), T.StructField("fbi", T.IntegerType()),
    T.StructField("percent", T.FloatType()),
])

_ANOMALY_ROWS = T.StructType([*_ANOMALY_BASE.fields, T.StructField("accepted", T.BooleanType())])


class MonthlyTable(BatchLedger):
    """Monthly statistics: base rows merged with every delivered daily row.

    ``total_only`` is the compat merge: a key's domestic, arrested
    and fbi come from the stored row, else from its first delivered daily
    row (by batch, then day); later rows add only to total. Otherwise all four
    counts add up.
    """

    def __init__(self, spark: SparkSession, path: str, total_only: bool = False):
        super().__init__(spark, path, _DAILY_ROWS)
        self.total_only = total_only

    def base_schema(self) -> T.StructType:
        return _MONTHLY_BASE

    def deliver_daily(self, daily: DataFrame, batch_id: int, single_file: bool = False) -> bool:
        """Check daily rows against the table's constraints and deliver them as one batch."""
        return self.deliver(mark_monthly(daily), batch_id, single_file)

    def replace_with(self, daily: DataFrame, batch_id: int = REBUILD_BATCH) -> None:
        """Replace the whole table with the statistics of daily rows, in one step for readers."""
        self.start_generation(self.spark.createDataFrame([], self.base_schema()), (mark_monthly(daily), batch_id))

    def rejects(self) -> DataFrame:
        """Rejected rows of all contents, verbatim."""
        return self.delivered(all_contents=True).where(~F.col("accepted")).drop("accepted")

    def read(self, upto: set[int] | None = None) -> DataFrame:
        rows = self.delivered(upto=upto).where(F.col("accepted")).drop("accepted")
        if self.total_only:
            new = monthly_first_day(rows, order=F.struct("batch_id", "day"))
            merged = merge.merge_monthly_total_only(self.base(), new)
        else:
            merged = merge.merge_monthly_add(self.base(), monthly_from_daily(rows))
        return merged.select(*MONTHLY_KEY, "total", "domestic", "arrested", "fbi")


class AnomalyTable(BatchLedger):
    """Anomaly windows: insert if absent. A stored or earlier-delivered key is never updated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _ANOMALY_ROWS)

    def base_schema(self) -> T.StructType:
        return _ANOMALY_BASE

    def deliver_anomalies(self, anomalies: DataFrame, batch_id: int, single_file: bool = False) -> bool:
        """Check rows against the table's constraints and deliver them as one batch."""
        return self.deliver(mark_anomalies(merge.as_stored_anomalies(anomalies)), batch_id, single_file)

    def replace_with(self, anomalies: DataFrame, batch_id: int = REBUILD_BATCH) -> None:
        """Replace the whole table with these anomaly windows, in one step for readers."""
        self.start_generation(self.spark.createDataFrame([], self.base_schema()),
                              (mark_anomalies(merge.as_stored_anomalies(anomalies)), batch_id))

    def rejects(self) -> DataFrame:
        """Rejected rows of all contents, verbatim."""
        return self.delivered(all_contents=True).where(~F.col("accepted")).drop("accepted")

    def read(self, upto: set[int] | None = None) -> DataFrame:
        rows = self.delivered(upto=upto).where(F.col("accepted"))
        first = rows.groupBy(*merge.ANOMALY_KEY).agg(
            F.min_by(F.struct("total", "fbi", "percent"), F.col("batch_id")).alias("_r"))
        new = first.select(*merge.ANOMALY_KEY, "_r.total", "_r.fbi", "_r.percent")
        return merge.insert_if_absent(self.base(), new)
