"""A left join of a long table to a lookup that stays balanced when a few keys hold most rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys carrying at least this share of all rows are salted; at most 1 / share keys qualify.
HOT_KEY_SHARE = 0.001
# Rows of a hot key that one join partition takes; the key is spread over as many as it needs.
ROWS_PER_BUCKET = 250_000


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    hot_share: float = HOT_KEY_SHARE,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    count_matches: bool = False,
) -> DataFrame:
    """``rows`` left-joined to ``lookup`` on ``keys``, safe when one key carries most rows.

    A narrow pre-pass over the key columns finds the keys that carry at least
    ``hot_share`` of all rows (one small job when the plan is built); there are
    at most ``1 / hot_share`` of them, so they are collected and broadcast to
    both sides. Rows of hot keys, and rows with a NULL key (which can never
    match but would otherwise hash into one partition), get a salt from a hash
    of ``spread_by``, deterministic across task retries. Only the lookup rows of
    hot keys are replicated once per salt, so the rows are those of a plain join.

    A hot key with several lookup rows gives as many copies of each of its rows.
    ``count_matches`` counts those copies when it sizes the buckets, so that none of
    them outgrows its task. It reads the keys of ``lookup`` once more, which pays for
    a stored table.
    """
    keys = list(keys)
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    # One job: key counts, and the threshold as a scalar subquery over the same
    # counts (their shuffle is reused).
    counts = rows.select(*keys).where(has_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    threshold = F.greatest(F.lit(1.0), counts.agg(F.sum("n") * F.lit(hot_share)).scalar())
    hot = rows.sparkSession.createDataFrame(counts.where(F.col("n") >= threshold).collect(), counts.schema)
    if count_matches:
        matches = lookup.join(F.broadcast(hot), keys, "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("_matches"))
        joined = hot.join(matches, keys, "left").select(*keys, (F.col("n") * F.coalesce("_matches", F.lit(1))).alias("n"))
        hot = rows.sparkSession.createDataFrame(joined.collect(), counts.schema)
    hot = F.broadcast(hot.select(*keys, F.ceil(F.col("n") / rows_per_bucket).cast("long").alias("_buckets")))
    buckets = F.coalesce("_buckets", F.lit(1))
    # A row without a key matches nothing, so its salt needs no counterpart in the lookup.
    salt = F.when(has_key, F.pmod(F.xxhash64(spread_by), buckets)).otherwise(F.xxhash64(spread_by))
    salted = rows.join(hot, keys, "left").withColumn("_salt", salt).drop("_buckets")
    # One pass over the lookup: hot keys' rows once per salt, all others with salt 0.
    salts = F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1))
    salted_lookup = lookup.join(hot, keys, "left").withColumn("_salt", salts).drop("_buckets")
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")
