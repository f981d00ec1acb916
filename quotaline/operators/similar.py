"""A similarity join by edit distance that does not compare every text with every other.

Only texts of one block are compared. In a block of few texts all pairs are looked at,
so each text is shuffled once. In a crowded block texts must have a piece in common: if
a text is cut into one piece more than the edits allowed, at least one piece survives in
every text that near, at almost the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.sources.publish import kept

# Up to this many texts in a block, comparing all pairs costs less than cutting the texts into pieces.
FEW_TEXTS = 100


def similar_pairs(texts: DataFrame, id_column: str, block: str, text: str, chars_per_edit: int = 10, few_texts: int = FEW_TEXTS) -> DataFrame:
    """``(a, b)``: ids, each pair once, of different texts of one ``block`` that are at most a few edits apart.

    One single-character edit (insert, delete, replace) is allowed for every full
    ``chars_per_edit`` characters of the longer text. Rows with a NULL match nothing.
    Blocks of more than ``few_texts`` rows are joined on pieces: a text of n characters
    gives about (n / chars_per_edit) cubed of them, so this suits names and titles, not
    documents.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(block).alias("block"), F.col(text).alias("text"), F.length(text).alias("n"))
    rows = rows.where((F.col("n") >= chars_per_edit - 1) & F.col("block").isNotNull())
    # Stored with a number each, which stands for the text wherever only candidates are looked for.
    rows = kept(rows.withColumn("number", F.monotonically_increasing_id()), "texts")
    crowded = kept(rows.groupBy("block").count().where(F.col("count") > few_texts).select("block"), "crowded")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("block", *[F.col(c).alias(f"{name}_{c}") for c in ("number", "id", "text", "n")])

    few = rows.join(crowded, "block", "left_anti")
    pairs = side(few, "a").join(side(few, "b"), "block").where("a_number < b_number")
    many = rows.join(crowded, "block", "left_semi")
    if not crowded.isEmpty():
        found = _sharing_a_piece(many, chars_per_edit).join(side(many, "a").drop("block"), "a_number").join(side(many, "b"), "b_number")
        pairs = pairs.unionByName(found)
    edits = F.floor(F.greatest("a_n", "b_n") / chars_per_edit).cast("int")
    pairs = pairs.where((F.abs(F.col("a_n") - F.col("b_n")) <= edits) & (F.col("a_text") != F.col("b_text")))
    pairs = pairs.where(F.levenshtein("a_text", "b_text") <= edits)
    return pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()


def _sharing_a_piece(rows: DataFrame, chars_per_edit: int) -> DataFrame:
    """``(a_number, b_number)``: the pairs that can be near enough, each once, and some that are not."""
    cut = lambda i, size: F.floor(F.col(i) * F.col(size) / (F.col("edits") + 1)).cast("int")
    piece = lambda start, size: F.substring(F.col("text"), start + 1, size)
    # The shorter text of a pair, cut for every number of edits that a longer one can bring.
    short = rows.where(F.col("n") >= chars_per_edit - 1).withColumn(
        "edits", F.explode(F.sequence(F.greatest(F.lit(1), F.floor(F.col("n") / chars_per_edit)), F.floor(F.col("n") / (chars_per_edit - 1))).cast("array<int>"))
    )
    short = short.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("edits")))).withColumn("next", F.col("i") + 1)
    # A piece and its place are joined on as one hash; a collision only adds a pair to look at.
    short = short.select(
        F.xxhash64("block", "edits", F.col("n").alias("size"), "i", piece(cut("i", "n"), cut("next", "n") - cut("i", "n"))).alias("piece"),
        F.col("number").alias("a_number"),
    )
    # The longer text, with each place to which the edits can have moved a piece.
    long = rows.where(F.col("n") >= chars_per_edit).withColumn("edits", F.floor(F.col("n") / chars_per_edit).cast("int"))
    long = long.withColumn("size", F.explode(F.sequence(F.col("n") - F.col("edits"), F.col("n"))))
    long = long.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("edits")))).withColumn("next", F.col("i") + 1)
    long = long.withColumns({"start": cut("i", "size"), "length": cut("next", "size") - cut("i", "size"), "more": F.col("n") - F.col("size")})
    back, forth = (F.floor((F.col("edits") + sign * F.col("more")) / 2) for sign in (-1, 1))
    first = F.greatest(F.lit(0), F.col("start") - back).cast("int")
    last = F.least(F.col("n") - F.col("length"), F.col("start") + forth).cast("int")
    long = long.withColumn("at", F.explode(F.sequence(first, last)))
    long = long.select(F.xxhash64("block", "edits", "size", "i", piece(F.col("at"), F.col("length"))).alias("piece"), F.col("number").alias("b_number"))
    pairs = short.join(long, "piece").where("a_number <> b_number")
    return pairs.select(F.least("a_number", "b_number").alias("a_number"), F.greatest("a_number", "b_number").alias("b_number")).distinct()
