"""URL filter: rules by host and path, and a character language model where no rule applies.

URLs that a rule allows or blocks are the examples of two classes. For each class, a variable-order Markov
model gives the probability of a character after the ones before it: counts of the longest context are mixed
with the next shorter one by the share of new characters that the context has produced (Witten-Bell). A URL's
score is the mean log-ratio of the two models over its characters. The cut lies where the rules' own URLs are
told apart best. Counts cover all pages; everything is DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import staged

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 5
START, END = "\u0002", "\u0003"
SCORE_BINS = 200


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit("")), F.coalesce(path, F.lit("")))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else NULL."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _grams(texts: DataFrame, order: int) -> DataFrame:
    """Every character of a text with the ``order - 1`` before it."""
    characters = F.split(F.concat(F.lit(START * (order - 1)), "text", F.lit(END)), "")
    return texts.withColumn("characters", characters).withColumn("gram", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("characters") - order + 1),
        lambda i: F.array_join(F.slice("characters", i, order), "")))).drop("characters")


def log_ratios(grams: DataFrame, order: int) -> DataFrame:
    """``(gram, ratio)``: log of the gram's last character under the allowed model over the blocked one.

    Takes the distinct grams with the counts ``allow`` and ``block``. Shorter contexts come first.
    """
    shorter = None
    for size in range(1, order + 1):
        same_context = Window.partitionBy("context")
        counts = (grams.groupBy(F.substring("gram", -size, size).alias("gram"))
                  .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
                  .withColumn("context", F.expr(f"substring(gram, 1, {size - 1})"))
                  .withColumn("tail", F.expr("substring(gram, 2)")))
        if shorter is None:
            even = F.lit(1.0) / F.count("*").over(same_context)
            counts = counts.withColumns({"allow_p": even, "block_p": even})
        else:
            counts = counts.join(shorter, "tail")
        mixed = {}
        for side in ("allow", "block"):
            total, kinds = F.sum(side).over(same_context), F.sum((F.col(side) > 0).cast("int")).over(same_context)
            mixed[f"{side}_p"] = F.when(total > 0, (F.col(side) + kinds * F.col(f"{side}_p")) / (total + kinds)).otherwise(
                F.col(f"{side}_p"))
        shorter = counts.select(F.col("gram").alias("tail"), *(p.alias(name) for name, p in mixed.items()))
    return shorter.select(F.col("tail").alias("gram"), (F.log("allow_p") - F.log("block_p")).alias("ratio"))


def best_cut(scores: DataFrame) -> float | None:
    """The score that divides allowed from blocked URLs with the fewest errors, both sides weighing alike.

    Of a run of equally good cuts, the middle one. None without URLs on either side.
    """
    upwards, everything = Window.orderBy("bin"), Window.partitionBy(F.lit(0))
    sides = (scores.groupBy(F.floor(F.col("score") * SCORE_BINS).alias("bin"))
             .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    wrong = (F.sum("allow").over(upwards) / F.sum("allow").over(everything)
             + 1 - F.sum("block").over(upwards) / F.sum("block").over(everything))
    errors = sides.where("allow + block > 0").withColumn("wrong", F.round(F.when(
        (F.sum("allow").over(everything) > 0) & (F.sum("block").over(everything) > 0), wrong), 9))
    next_bin = F.lead("bin", 1).over(upwards)
    best = errors.withColumn("next", F.coalesce(next_bin, F.col("bin") + 1)).where("wrong is not null").agg(
        F.min(F.struct("wrong", ((F.col("bin") + 1 + F.col("next")) / 2 / SCORE_BINS).alias("cut")))).first()[0]
    return best["cut"] if best else None


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, order: int = ORDER) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, score``.

    The longest fitting rule decides; elsewhere a URL is blocked if its ``score`` lies below the cut. Without
    examples of both classes there is no model, and such URLs are allowed. Takes ``page_id`` and ``url``. A NULL ``url``
    or one without ``://`` has an empty host and path and is judged by the model. Repeated rows are judged alike. An
    empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    digits = F.translate(F.concat("host", "path"), "123456789", "0" * 9)
    judged = staged(parsed.withColumn("chosen", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "chosen.rule", "chosen.verdict", digits.alias("text")), "parsed-urls")

    texts = staged(judged.groupBy("text").agg(*(F.count_if(F.col("verdict") == side).alias(side) for side in ("allow", "block"))),
                   "url-texts")
    grams = _grams(texts, order)
    model = staged(log_ratios(staged(grams.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")),
                                     "url-grams"), order), "url-model")
    scores = staged(grams.join(model, "gram").groupBy("text").agg(
        F.round(F.avg("ratio"), 9).alias("score"), F.first("allow").alias("allow"), F.first("block").alias("block")), "url-scores")
    cut = best_cut(scores)
    by_model = F.lit("allow") if cut is None else F.when(F.col("score") < cut, "block").otherwise("allow")
    return judged.join(scores.select("text", "score"), "text", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
