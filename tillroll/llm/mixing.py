"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it.  Among all
rates between 0 and the most copies allowed whose words add up to each source's
target, entropy balancing picks those nearest to one: exponentially tilted in the
document's size.  The tilt of each source is the solution of a convex dual
problem.  Newton steps find it; each step is one aggregation over the table of
document sizes.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sequence import with_row_number
from tillroll.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 40
# Relative distance from a target at which the steps end.
NEAR = 1e-4
# Tilts beyond which every rate is 0 or the most copies.
FARTHEST = 1e6
# Documents of one source and size that are put in order together.
GROUP = 4096


def source_key(source: str):
    """A join key for a source: code-point order, null last, never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("~"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   volume: float = 1.5, most: int = 2) -> DataFrame:
    """(key, source_size, target) for the sources of ``sizes`` (key, size).

    Sources in the order of their keys take the weights in turn and share
    ``volume`` times all words.  A target stops at ``most`` times its source; the
    excess goes to the others by weight.
    """
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = cut_lineage(with_row_number(totals, ["key"], "rank")
                         .select("key", "source_size", weight.alias("weight")), "sources")
    cap = F.col("source_size") * most
    everything = ranked.agg(F.sum("source_size")).first()[0] or 0
    # Targets are weight times one level, which rises until no excess is left.
    level, before = 0.0, None
    while level != before:
        full = cap <= F.col("weight") * level
        held, open_weight = ranked.agg(F.sum(F.when(full, cap).otherwise(0)),
                                       F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        before = level
        if open_weight:
            level = max(level, (volume * everything - held) / open_weight)
    return ranked.select("key", "source_size",
                         F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def size_tilts(cells: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(key, mean, tilt) such that the tilted rates meet every target.

    ``cells`` counts documents (n) by source key and size.  Words grow with the
    tilt, from none to ``most`` times the source, so each target has a solution.
    A Newton step that leaves the interval known to hold it gives way to the
    interval's middle.
    """
    means = cells.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    start = F.when(F.col("target") < most * F.col("source_size"), 0.0).otherwise(FARTHEST)
    state = cut_lineage(means.join(targets, "key").select(
        "key", "mean", "target", start.alias("tilt"), F.lit(-FARTHEST).alias("low"),
        F.lit(FARTHEST).alias("high")), "tilts")
    for _ in range(NEWTON_STEPS):
        rate, x = tilted_rate(most), F.col("size") / F.col("mean")
        words = F.col("n") * F.col("size") * rate
        sums = cells.join(state, "key").groupBy(*state.columns).agg(
            F.sum(words).alias("words"), F.sum(words * x * (1 - rate / most)).alias("slope"))
        gap = F.col("words") - F.col("target")
        far = F.abs(gap) > NEAR * F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        # While one side is open, a step at most doubles the tilt.
        bounded = F.greatest(F.col("tilt") - 1 - F.abs("tilt"), F.least(F.col("tilt") + 1 + F.abs("tilt"), newton))
        closed = (low > -FARTHEST) & (high < FARTHEST)
        step = (F.when(~far, F.col("tilt")).when((newton > low) & (newton < high) & closed, newton)
                 .when(closed, (low + high) / 2)
                 .otherwise(F.coalesce(bounded, F.col("tilt") - F.signum(gap) * (1 + F.abs("tilt")))))
        state = cut_lineage(sums.select("key", "mean", "target", step.alias("tilt"), low.alias("low"),
                                        high.alias("high"), far.alias("far")), "tilts")
        if not state.where("far").head(1):
            break
        state = state.drop("far")
    return state.select("key", "mean", "tilt")


def tilted_rate(most: int):
    """Expected copies of a document: ``most * s / (s + most - 1)``.

    ``s`` is the exponential of tilt times relative size, so a tilt of 0 takes
    each document once.
    """
    power = F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), F.col("tilt") * F.col("size") / F.col("mean"))))
    return most / (1 + (most - 1) * power)


def _round_copies(most: int):
    """Whole copies per size of one source, largest documents first.

    The words still missing are carried on, so smaller documents make up for what
    the larger ones leave.  The table has one row per size, not per document.
    """
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False, ignore_index=True)
        expected = np.cumsum(cells["size"] * cells["n"] * cells["rate"]).tolist()
        taken, copies = 0, []
        for size, n, goal in zip(cells["size"].tolist(), cells["n"].tolist(), expected):
            copies.append(min(most * n, max(0, round((goal - taken) / size))))
            taken += copies[-1] * size
        return cells.assign(copies=np.array(copies, np.int64))[["key", "size", "n", "copies"]]
    return run


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5,
                most: int = 2, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """How often a mix of the sources takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words,
    ``source_size`` and ``target`` of its source, ``copies`` (0 to ``most``) and
    ``taken``, copies times size.  :func:`source_targets` states the targets.
    Which of several documents of one source and size get a copy more is decided
    by a hash of their id, so reruns agree.

    A null source is a source of its own.  A document without words has size 0
    and is taken once.  Repeated rows count as documents of their own.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = cut_lineage(documents.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), source_key(source).alias("key"),
        size.alias("size")), "sizes")
    targets = cut_lineage(source_targets(sizes, weights, volume, most), "targets")
    cells = cut_lineage(sizes.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")), "cells")
    rates = cells.join(size_tilts(cells, targets, most), "key").select(
        "key", "size", "n", tilted_rate(most).alias("rate"))
    rounded = rates.groupBy("key").applyInPandas(
        _round_copies(most), "key string, size long, n long, copies long")
    return (deal_copies(sizes, rounded).join(targets, "key")
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def deal_copies(sizes: DataFrame, rounded: DataFrame) -> DataFrame:
    """Deal the copies of each source and size to its documents."""
    dealt = (sizes.join(rounded, ["key", "size"], "left")
                  .withColumn("groups", F.ceil(F.col("n") / GROUP))
                  .withColumn("order", F.xxhash64("doc_id"))
                  .withColumn("group", F.pmod("order", "groups")))
    place = F.row_number().over(Window.partitionBy("key", "size", "group").orderBy("order", "doc_id"))
    # The copies left over after an even share are spread over the groups.
    upto = lambda k: F.floor(F.expr("copies % n") * k / F.col("groups"))
    more = place <= upto(F.col("group") + 1) - upto(F.col("group"))
    return dealt.withColumn("copies", F.coalesce(F.expr("copies div n") + more.cast("long"), F.lit(1)))


def take_copies(documents: DataFrame, mix: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` as often as ``mix`` takes them.

    Every row needs an id of its own; where ids repeat, number the rows first and
    pass that column as ``doc_id`` here and to :func:`mix_sources`.
    """
    copies = mix.select(F.col("doc_id").alias("_mixed_id"), F.col("copies").alias("_copies")).where("_copies > 0")
    return (documents.join(copies, F.col(doc_id).eqNullSafe(F.col("_mixed_id")))
                     .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
                     .select(*documents.columns))
