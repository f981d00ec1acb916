"""Quality rules for documents and for the hosts they come from, as Spark expressions.

A document fails by its own text: too few words, or too many repeated words,
repeated lines or symbols. Failures are counted per host and the host's rate is
shrunk towards that of all hosts, so a few bad pages do not condemn a small site.
The further a host's rate lies above the common one, the less repetition and the
fewer symbols its documents may have. Where most of them fail, all of them go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.shrinkage import beta_prior, shrunk
from quotaline.sources.publish import kept
from quotaline.llm.text import let, word_array

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of a text's lines that may repeat an earlier one.
MOST_DUPLICATE_LINES = 0.35
MOST_SYMBOLS_PER_WORD = 0.1
#: Share of bad documents from which a host is rejected as a whole.
MOST_FAILING = 0.5
SYMBOLS = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many of ``words`` lie in a window of ``width`` words that occurs at least twice."""

    def covered(hashes: Column) -> Column:
        # Equal windows meet when hashes are sorted; their places then tell the words covered.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda e, at: F.coalesce(F.get(s, at)["h"] == e["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"]))

        step = lambda s, i: F.struct((i + width).alias("end"), (s["n"] + i + width - F.greatest(s["end"], i)).alias("n"))
        return F.aggregate(let(placed, places), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda s: s["n"])

    def counted(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0)))
        hashes = F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return let(words, counted)


def text_measures(text: Column) -> Column:
    """``struct(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, dup_line_share)`` of a text; zeros for NULL."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    counted = let(lines, lambda ls: F.struct(F.size(ls).alias("all"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("repeated")))
    repeated_lines = F.when(text.contains("\n"), counted)
    count = lambda value: F.coalesce(value, F.lit(0)).cast("long")
    measures = lambda w, ls: F.struct(
        count(F.size(w)).alias("n_words"),
        count(F.length(F.array_join(w, ""))).alias("word_chars"),
        count(F.regexp_count(text, F.lit(SYMBOLS))).alias("n_symbols"),
        count(ls["repeated"]).alias("n_dup_lines"),
        count(repeated_words(w)).alias("n_repeat_words"),
        F.coalesce(ls["repeated"] / F.greatest(ls["all"], F.lit(1)), F.lit(0.0)).alias("dup_line_share"),
    )
    return let(repeated_lines, lambda ls: let(word_array(text), lambda w: measures(w, ls)))


def host_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per row of ``docs``: its measures, whether it fails by itself, and whether it is kept.

    Columns: the id, the counts of :func:`text_measures`, ``base_failed`` (too few words
    or too many repeated), ``kept`` and ``host_failing``, the host's shrunk share of
    documents that fail any rule. A document is kept if it fails none and stays within
    the limits that its host's rate leaves. NULL and empty texts have no words and fail.
    Rows without a host form one host.
    """
    measured = docs.select(F.col(id_column), F.col(host_column).alias("_host"), text_measures(F.col(text_column)).alias("_m"))
    measured = measured.select(id_column, "_host", "_m.*")
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    measured = measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
    # Each measure as a share of its limit; the greatest tells how near the document is to failing.
    words = F.greatest(F.col("n_words"), F.lit(1))
    strain = F.greatest(
        100 * F.col("n_repeat_words") / (MOST_REPEATED_PERCENT * words),
        F.col("dup_line_share") / MOST_DUPLICATE_LINES,
        F.col("n_symbols") / (MOST_SYMBOLS_PER_WORD * words),
    )
    measured = kept(measured.withColumn("_strain", strain).drop("dup_line_share"), "measures")
    failed = F.col("base_failed") | (F.col("_strain") > 1)
    hosts = measured.groupBy("_host").agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("hits"))
    hosts = kept(hosts, "hosts").withColumn("prior", beta_prior(hosts))
    rate = shrunk(F.col("hits"), F.col("n"), F.col("prior.rate"), F.col("prior.strength"))
    # All of each limit up to the common rate, nothing of it at MOST_FAILING.
    left = (MOST_FAILING - rate) / F.greatest(MOST_FAILING - F.col("prior.rate"), F.lit(1e-9))
    hosts = hosts.select(F.col("_host").alias("_site"), rate.alias("host_failing"), F.least(F.lit(1.0), left).alias("_left"))
    judged = measured.join(hosts, measured["_host"].eqNullSafe(hosts["_site"]), "left")
    judged = judged.withColumn("kept", ~failed & (F.col("_strain") <= F.col("_left")))
    return judged.select(*[c for c in measured.columns if c not in ("_host", "_strain")], "kept", "host_failing")
