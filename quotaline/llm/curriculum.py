"""Mixing sources to target weights over the course of a training run.

Each source has a weight that changes linearly over training time. Its integral
gives the source's share of all words; the share is met by passing over the
source's documents, in a fixed random order, as often as needed. Inverting the
integral turns a document's place in that stream into the time at which it is
trained on, and sorting by time gives the curriculum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline.llm.text import word_count
from quotaline.sources.publish import kept

#: Weight at the start and at the end of training, for the first, second and third
#: source in name order, the fourth like the first and so on. Averages: 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: Passes over a source's documents at most.
MOST_PASSES = 3
#: Documents per block of the running word counts.
BLOCK = 2000


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """Words to take from each source of ``sizes(source, docs, source_size)``.

    The words of all sources are shared out by average weight. No source gives more
    than MOST_PASSES times its size; what is cut off there is shared by weight among
    the others, until none is above. The result has one row per source; ``number`` is its
    place by name, NULL last.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    kind = (F.col("number") - 1) % len(schedules)
    pick = lambda side: F.element_at(F.array(*[F.lit(float(s[side])) for s in schedules]), (kind + 1).cast("int"))
    ranked = sizes.withColumn("number", F.row_number().over(by_name)).withColumns({"early": pick(0), "late": pick(1)}).withColumn("weight", (F.col("early") + F.col("late")) / 2)
    # Sources reach their limit in the order of limit / weight: with the first k at
    # their limits, the others share the rest.
    limit = F.lit(MOST_PASSES) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    rate = ranked.withColumns({"rate": left / F.sum("weight").over(onward), "turn": F.row_number().over(order)})
    full = F.col("rate") * F.col("weight") > limit
    # The rate falls to no source after the first below its limit.
    rate = rate.withColumn("shared", F.min(F.when(~full, F.struct("turn", "rate"))).over(whole)["rate"])
    return rate.withColumn("target", F.when(full, limit.cast("double")).otherwise(F.col("shared") * F.col("weight"))).select(
        "source", "number", "docs", "source_size", "early", "late", "target"
    )


def _time(share: Column, early: Column, late: Column) -> Column:
    """When a source with a linear weight has given ``share`` of its words."""
    total = early + late
    return share * total / (early + F.sqrt(early * early + (late * late - early * early) * share))


def mix(docs: DataFrame, sizes: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` (with ``source`` and ``size`` in words) plus what the curriculum takes of them.

    Adds ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``positions``, the training times between 0 and 1 of a document's passes, in
    order. ``sizes`` holds ``(source, docs, source_size)`` of the same rows. A pass
    ends with the document that brings the source nearest to its target. Documents
    without words are at their place in the first pass if the source has any target.
    Repeated rows are documents of their own. Columns of ``docs`` with the names that
    are added are replaced.
    """
    added = ("source_size", "target", "taken", "positions")
    docs = docs.drop(*added, "_number", "_order", "_block", "_before", "_docs", "_early", "_late")
    # Sources and blocks are stored first: while they are known to be small, joining them moves no document.
    targets = kept(source_targets(sizes), "source-targets").select(
        F.col("source").alias("_source"), F.col("number").alias("_number"), F.col("docs").alias("_docs"), "source_size", "target",
        F.col("early").alias("_early"), F.col("late").alias("_late"),
    )
    order = F.pmod(F.xxhash64(F.lit("curriculum"), key), F.lit(1 << 40))
    block = F.floor(order / F.lit(1 << 40) * F.ceil(F.col("_docs") / BLOCK))
    placed = docs.join(targets, docs["source"].eqNullSafe(targets["_source"]), "left").withColumns({"_order": order, "_block": block})
    # A running sum per source in two steps: over its blocks, then inside each block.
    blocks = placed.groupBy("_number", "_block").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_number").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = kept(blocks.select("_number", "_block", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before")), "blocks")
    placed = placed.join(blocks, ["_number", "_block"], "left")
    inside = Window.partitionBy("_number", "_block").orderBy("_order", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    placed = placed.withColumn("_middle", middle)
    # Pass p takes the document if its middle lies within the target.
    passes = F.when(F.col("source_size") > 0, F.floor((F.col("target") - F.col("_middle")) / F.col("source_size")) + 1).otherwise(0)
    passes = F.greatest(F.lit(0), F.least(F.lit(MOST_PASSES), passes)).cast("int")
    share = lambda turn: (F.col("_middle") + turn * F.col("source_size")) / F.col("target")
    times = F.transform(F.sequence(F.lit(0), passes - 1), lambda turn: _time(share(turn), F.col("_early"), F.col("_late")))
    placed = placed.withColumn("taken", passes * F.col("size"))
    placed = placed.withColumn("positions", F.when(passes > 0, times).otherwise(F.array().cast("array<double>")))
    return placed.select(*docs.columns, *added)


def source_sizes(sized: DataFrame) -> DataFrame:
    """``(source, docs, source_size)`` of rows with ``source`` and ``size``."""
    return sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))


def curriculum(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The training stream: the columns of ``docs``, one row per pass over a document, sorted by training time.

    Needs the columns ``doc_id`` and ``source``. An empty table gives an empty stream.
    """
    # The input's columns get other names on the way, so that those which mixing adds meet none of them.
    own = {name: f"own_{i}" for i, name in enumerate(docs.columns)}
    added = [F.col(own["doc_id"]).alias("doc_id"), F.col(own["source"]).alias("source"), word_count(F.col(own[text_column])).alias("size")]
    sized = docs.toDF(*own.values()).select("*", *added)
    mixed = mix(sized, source_sizes(sized.select("source", "size")))
    stream = mixed.select(*own.values(), "doc_id", F.explode("positions").alias("position"))
    ordered = stream.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
    return ordered.select(*own.values()).toDF(*docs.columns)
