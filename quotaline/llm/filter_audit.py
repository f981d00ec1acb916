"""How quality filters interact when they are applied one after another.

Which document a filter removes depends on the filters before it. The removal game
gives every set of filters (a coalition) the number of documents that fail any of
them. Its Hart-Mas-Colell potential follows from those of the smaller coalitions:

    potential(S) = (removed by S + sum of potential(S without i) over i in S) / size of S

What a filter removes on average over all orders, its Shapley value, is the grand
potential less the potential without that filter. The difference between two
coalitions is what one step of one order removes.

Documents are counted per part and pattern of failures, at most 32 rows a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.sources.publish import kept
from quotaline.llm.text import let, word_array

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits: A counts 1, B 2, C 4 and D 8.

    A: too few words. B: too few different words. C: too many capitals A-Z. D: any symbol.
    """

    def failed(words: Column) -> Column:
        few = F.size(words) < LEAST_WORDS
        same = 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words)
        loud = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text)
        return sum((c.cast("int") * (1 << i) for i, c in enumerate((few, same, loud, text.rlike(SYMBOLS)))), F.lit(0))

    return let(word_array(text), failed)


def potentials(removed: np.ndarray, filters: int) -> np.ndarray:
    """For each coalition (a bit set) its potential times the factorial of its size, from the documents it removes.

    Scaled like this, all potentials are whole numbers.
    """
    out = np.zeros(1 << filters, np.int64)
    for coalition in range(1, 1 << filters):
        members = [i for i in range(filters) if coalition >> i & 1]
        out[coalition] = factorial(len(members) - 1) * removed[coalition] + sum(out[coalition ^ (1 << i)] for i in members)
    return out


def removals(patterns: np.ndarray) -> np.ndarray:
    """How many documents each coalition removes, from the number of documents per pattern of failures."""
    every = np.arange(len(patterns))
    return np.array([patterns[(every & coalition) != 0].sum() for coalition in every])


def steps(documents: np.ndarray, good: np.ndarray, toxic: np.ndarray, filters: str = FILTERS) -> list[tuple]:
    """``(order, step, *COUNTS)`` for each filter in each order, from the documents per pattern of failures."""
    n, everything = len(filters), (1 << len(filters)) - 1
    lost, good_lost, toxic_lost = map(removals, (documents, good, toxic))
    potential = potentials(lost, n)
    shapley = [int(potential[everything] - n * potential[everything ^ (1 << i)]) for i in range(n)]
    out = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = int(lost[after] - lost[before])
            out.append((
                "".join(filters[j] for j in order), step, int(documents.sum() - lost[after]), removed, int(lost[1 << i]) - removed,
                int(lost[everything] - lost[everything ^ (1 << i)]), int(good_lost[after] - good_lost[before]),
                int(toxic_lost[after] - toxic_lost[before]), shapley[i],
            ))
            before = after
    return out


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["part", "filter_order", "step", *COUNTS]
    for batch in batches:
        for row in batch.to_pylist():
            patterns = np.zeros((3, 1 << len(FILTERS)), np.int64)
            for p in row["patterns"]:
                patterns[:, p["failed"]] += (p["documents"], p["good"], p["toxic"])
            columns = [[row["part"]] * factorial(len(FILTERS)) * len(FILTERS), *zip(*steps(*patterns), strict=True)]
            kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes at each step of all 120 orders, per source.

    ``docs(doc_id, text, source)`` are judged by :func:`text_failures` and by filter E:
    a text equal to that of a smaller id anywhere in the table. ``labels(doc_id,
    quality, toxic)`` marks good (quality 1) and toxic (1) documents. Returns ``part`` (the
    source), ``filter_order``, ``step`` and per step the documents ``kept``, ``removed``,
    ``redundant`` (failing this filter but removed before), ``unique_fails`` (failing no
    other filter), ``good_lost``, ``toxic_lost`` and ``shapley``, the filter's removals summed
    over all orders.

    NULL texts count as empty, and so do NULL sources. An id that occurs twice with the
    same text counts as a copy of itself. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    marked = lambda name: F.coalesce(F.max((F.col(name) == 1).cast("int")), F.lit(0))
    marks = labels.groupBy("doc_id").agg(marked("quality").alias("good"), marked("toxic").alias("toxic"))
    judged = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("failed"), F.sha2(text, 256).alias("sha256")
    )
    judged = judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    judged = kept(judged, "judged")
    count = [F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    everything = judged.groupBy("part", "failed").agg(*count)
    # Equal texts fail the same of the filters A to D, so E only moves all but the first of them to another pattern.
    first = F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first")
    firsts = judged.groupBy("sha256").agg(first).select("first.*").groupBy("part", "failed").agg(*count)
    repeated = 1 << FILTERS.index("E")
    less = firsts.select("part", (F.col("failed") + repeated).alias("failed"), *[(-F.col(c)).alias(c) for c in ("documents", "good", "toxic")])
    patterns = everything.withColumn("failed", F.col("failed") + repeated).unionByName(less).unionByName(firsts)
    parts = patterns.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("patterns"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return parts.mapInArrow(_audit, f"part string, filter_order string, step int, {counts}")
