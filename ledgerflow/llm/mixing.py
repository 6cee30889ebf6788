"""Mixing documents to target shares of source, language and topic.

Tokens are summed per combination of the three. Iterative proportional fitting rakes these sums to
the target share of every source, language and topic in turn, never above what a combination has.
A document is then drawn with its combination's calibrated probability, by a hash of its id. As many
tokens are drawn as the targets allow; without targets every document stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored

SIDES = ["source", "lang", "topic"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Settings:
    """``keep``: the share of all tokens to draw, by default the largest at which every source, language and
    topic has enough for its target. ``evenness``: without given targets, a value's share is its observed
    share to this power, so that 1 changes nothing and 0 makes all equal."""

    keep: float | None = None
    evenness: float = 1.0
    rounds: int = 12
    seed: int = 11


def form(text: Column) -> Column:
    """A topic for documents that name none: what kind of text they are."""
    lines = F.regexp_count(text, F.lit("\n")) + 1
    return (F.when(F.regexp_count(text, F.lit(r" \| ")) > lines, "table")
            .when(F.length(text) < 400, "note").when(F.length(text) < 4000, "article").otherwise("long read"))


def _fitted(cells: DataFrame, targets: DataFrame | None, how: Settings) -> DataFrame:
    """Adds ``weight``: the tokens to draw from every cell."""
    every = cells.agg(F.sum("tokens")).first()[0] or 0
    keep = 1.0 if how.keep is None else how.keep
    for side in SIDES:
        given = None if targets is None else targets.where(F.col("side") == side).select(
            F.col("value").alias(side), F.col("share").alias(f"{side}_share"))
        if given is None:
            seen = F.pow(F.sum("tokens"), F.lit(how.evenness))
            given = cells.groupBy(side).agg(seen.alias(f"{side}_share"))
        total = given.agg(F.sum(f"{side}_share")).first()[0] or 1.0
        if how.keep is None and every:
            has = cells.groupBy(side).agg(F.sum("tokens").alias("has")).join(given, side)
            enough = F.min(F.col("has") / every / F.when(F.col(f"{side}_share") > 0, F.col(f"{side}_share") / total))
            keep = min(keep, has.where("has > 0").agg(enough).first()[0] or 0.0)
        cells = cells.join(given.withColumn(f"{side}_share", F.col(f"{side}_share") / total), side, "left").fillna(
            0.0, [f"{side}_share"])
    goal = F.lit(float(every * keep))
    cells = stored(cells.withColumn("weight", F.col("tokens") * keep), "cells")
    for turn in range(how.rounds):
        for side in SIDES:
            now = F.sum("weight").over(Window.partitionBy(side))
            scaled = F.col("weight") * goal * F.col(f"{side}_share") / F.when(now > 0, now)
            cells = cells.withColumn("weight", F.least(F.coalesce(scaled, F.lit(0.0)), F.col("tokens").cast("double")))
        if turn % 4 == 3 or turn == how.rounds - 1:
            cells = stored(cells, "cells")
    return cells.withColumn("kept_share", F.lit(keep))


def mixed(docs: DataFrame, targets: DataFrame | None = None, how: Settings = Settings()) -> DataFrame:
    """Adds ``mix``: a struct of topic, n_tokens, weight, probability and drawn.

    ``targets`` has side (source, lang or topic), value and share; a value that it leaves out gets
    nothing, and shares are scaled to sum to 1. A missing source, language or topic is a value of its
    own, ``unknown``. Tokens are words between white space; a null or empty text has none and is
    drawn like the others of its combination. Rows are drawn by doc_id, or by text where that is null, so
    repeated rows share their fate. All rows and columns of ``docs`` stay, except an earlier ``mix``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    topic = F.coalesce(F.col("topic").cast("string"), F.lit(UNKNOWN)) if "topic" in docs.columns else form(text)
    sides = F.struct(F.coalesce(F.col("source").cast("string"), F.lit(UNKNOWN)).alias("source"),
                     F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), topic.alias("topic"),
                     F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("n_tokens"))
    docs = docs.drop("mix").withColumn("mix", sides)
    cells = stored(docs.select("mix.*").groupBy(*SIDES).agg(F.sum("n_tokens").alias("tokens")), "cells")
    rates = _fitted(cells, targets, how).select(
        F.struct(*SIDES).alias("_cell"), "weight",
        F.coalesce(F.col("weight") / F.when(F.col("tokens") > 0, F.col("tokens")), F.col("kept_share")).alias("probability"))
    named = F.coalesce(F.col("doc_id").cast("string"), text)
    # Just under 1, so that a probability of 1 that was rounded down draws everything.
    place = F.pmod(F.xxhash64(F.lit(how.seed), named), F.lit(1 << 30)) / float(1 << 30)
    m = F.col("mix")
    return (docs.join(rates, F.struct(*(m[s].alias(s) for s in SIDES)) == F.col("_cell"), "left")
            .withColumn("mix", F.struct(m["topic"].alias("topic"), m["n_tokens"].alias("n_tokens"), F.col("weight").alias("weight"),
                                        F.col("probability").alias("probability"), (place < F.col("probability")).alias("drawn")))
            .drop("_cell", "weight", "probability"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calibrated probability of every document, and whether it is drawn, when large sources, languages and topics lose weight."""
    return mixed(read(spark, source_dir, "documents"), how=Settings(evenness=0.7)).select("doc_id", "source", "lang", "mix.*")
