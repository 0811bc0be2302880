"""Mixing sources to target token counts by entropy balancing.

Every document gets a rate between 0 and 2: how often the mix repeats it on average. Of all rates that meet
the source's token target, the job takes those closest to 1 in relative entropy. They are exponentially
tilted by document size, ``rate / (2 - rate) = exp(tilt * size)``, with one tilt per source that Newton's
method finds on the convex dual. A rate depends on the size alone, so each step runs over the table of
distinct (source, size) pairs rather than over documents.

Rates become whole copies by a threshold: a document gets its extra copy if its hash, less the fraction of
its rate, lies below its source's threshold. The threshold is refined over histograms until the tokens
taken are as near to the target as whole documents allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2

# Rounding to whole copies settles the rest.
TOLERANCE = 1e-4
MOST_STEPS = 40
# Sums run over whole numbers of 1/1024, so they don't depend on the order of rows.
UNIT = 1024
HASH_BITS = 30
DIGIT_BITS = 10


def _exact_sum(value: Column) -> Column:
    return F.sum(F.round(value * UNIT).cast("decimal(38,0)")).cast("double") / UNIT


def _with(frame: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    """The frame with columns of its source; a NULL source matches the NULL source."""
    own = sources.select(F.col("source").alias("own_source"), *columns)
    return frame.join(own, F.col("source").eqNullSafe(F.col("own_source")), "left").drop("own_source")


def document_sizes(documents: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: words of the whole text, 0 for NULL."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Target tokens per source, from rows of ``(source, size, documents)``.

    Sources in code-point order, NULL last, take the weights in turn and divide ``share`` times all tokens
    by weight. A target stops at ``MOST_COPIES`` times the source's size and the excess goes to the others.
    That is one water level for all: sources fill up in the order of capacity per weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", "number")
    everything = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1
    return (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
            .withColumn("number", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
            .withColumn("room", MOST_COPIES * F.col("source_size") / F.col("weight"))
            .withColumn("filled", MOST_COPIES * (F.sum("source_size").over(by_room) - F.col("source_size")))
            .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything) - F.col("filled")) / F.col("open"))
            .withColumn("level", F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "number", "level")))
                        .over(everything)["level"])
            .select("source", "source_size", F.least(MOST_COPIES * F.col("source_size").cast("double"),
                                                     F.col("weight") * F.col("level")).alias("target")))


def _rate() -> Column:
    """Copies of a document on average; sources that must be taken whole have no tilt."""
    return F.when(F.col("tilt").isNull(), F.lit(float(MOST_COPIES))).otherwise(
        MOST_COPIES / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale"))))


def balanced_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The sources with the ``tilt`` that makes rated tokens meet the target, by Newton steps from 0.

    Tokens taken rise with the tilt, bending towards the start on either side of it, so no step overshoots.
    """
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    scales = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("documents")) / F.sum("documents")).alias("scale"))
    current = staged(_with(targets, scales, "scale").withColumn("tilt", F.when(~full, F.lit(0.0))), "source-tilts")
    for _ in range(MOST_STEPS):
        tokens, rate = F.col("size") * F.col("documents"), F.col("rate")
        slope = tokens * F.col("size") / F.col("scale") * rate * (MOST_COPIES - rate) / MOST_COPIES
        sums = (_with(sizes, current.where("tilt is not null"), "scale", "tilt").where("tilt is not null")
                .withColumn("rate", _rate()).groupBy("source")
                .agg(_exact_sum(tokens * rate).alias("taken"), _exact_sum(slope).alias("slope")))
        current = staged(_with(current.drop("taken", "slope"), sums, "taken", "slope").withColumn(
            "tilt", F.col("tilt") + F.coalesce(F.try_divide(F.col("target") - F.col("taken"), F.col("slope")), F.lit(0.0))),
            "source-tilts")
        worst = current.agg(F.max(F.abs(F.try_divide("taken", "target") - 1))).first()[0]
        if worst is None or worst < TOLERANCE:
            break
    return current.drop("taken", "slope")


def _thresholds(rated: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, the ``threshold`` below which a document's ``place`` earns the extra copy.

    Reads the places as numbers of three digits and settles one digit per pass.
    """
    base = rated.groupBy("source").agg(F.sum(F.col("base") * F.col("size")).alias("base_tokens"))
    state = staged(_with(sources, base, "base_tokens").select(
        "source", (F.col("target") - F.col("base_tokens")).alias("missing"), F.lit(None).cast("long").alias("threshold")),
        "copy-thresholds")
    upwards = Window.partitionBy("source").orderBy("digit")
    for shift in range(HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        open_rows = _with(rated.where("rate < 2"), state, "missing", "threshold").where(
            F.col("threshold").isNull() | (F.shiftright("place", shift + DIGIT_BITS) == F.col("threshold")))
        bins = (open_rows.groupBy("source", F.shiftright("place", shift).alias("digit"))
                .agg(F.sum("size").alias("tokens"), F.max("missing").alias("missing"))
                .withColumn("upto", F.sum("tokens").over(upwards)))
        # The digit at which the missing tokens run out; past the last one if they don't. The last document
        # is taken too if that comes nearer.
        crossed = F.col("upto") - (F.col("tokens") / 2 if shift == 0 else 0) > F.col("missing")
        step = bins.groupBy("source").agg(
            F.coalesce(F.min(F.when(crossed, F.col("digit"))), F.max("digit") + 1).alias("digit"),
            F.coalesce(F.max(F.when(~crossed, F.col("upto"))), F.lit(0)).alias("passed"))
        state = staged(_with(state, step, "digit", "passed").select(
            "source", (F.col("missing") - F.coalesce("passed", F.lit(0))).alias("missing"),
            F.coalesce("digit", F.shiftleft("threshold", DIGIT_BITS)).alias("threshold")), "copy-thresholds")
    return state


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, rate, copies, taken``.

    ``copies`` is 0, 1 or 2 and ``taken`` is ``copies * size``. Per source, the sum of ``taken`` is within one
    document of ``target``. Takes ``doc_id``, ``source`` and ``text``. Empty and NULL texts have size 0 and one
    copy; documents without a source form a source of their own; repeated rows count each and share their fate.
    Reruns give the same copies. An empty table gives an empty result.
    """
    sizes = staged(document_sizes(documents), "document-sizes")
    distinct = staged(sizes.groupBy("source", "size").agg(F.count("*").alias("documents")), "distinct-sizes")
    sources = balanced_tilts(distinct, staged(source_targets(distinct, weights, share), "source-targets"))
    rated = (_with(sizes, sources, "source_size", "target", "scale", "tilt")
             .withColumn("rate", F.when(F.col("size") == 0, F.lit(1.0)).otherwise(_rate()))
             .withColumn("base", F.floor("rate"))
             .withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(2**HASH_BITS))
                         - F.floor((F.col("rate") - F.col("base")) * 2**HASH_BITS)))
    extra = F.when((F.col("rate") < MOST_COPIES) & (F.col("size") > 0) & (F.col("place") < F.col("threshold")), 1).otherwise(0)
    return (_with(rated, _thresholds(rated.where("size > 0"), sources), "threshold")
            .withColumn("copies", (F.col("base") + extra).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "rate", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
