"""Empirical-Bayes shrinkage of rates per group towards a common rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that the prior counts for, at least and at most.
WEAKEST, STRONGEST = 1.0, 1e6


def beta_prior(groups: DataFrame, rows: str = "n", hits: str = "hits") -> Column:
    """``struct(rate, strength)`` of the beta distribution that the groups' true rates follow.

    Found by the method of moments: what the observed rates of ``groups`` (one row
    each) vary beyond the noise of counting is the variance of the true rates. The
    result is a scalar subquery, for use in any select. Without rows it is NULL.
    """
    n, f = F.col(rows), F.col(hits)
    sums = groups.agg(
        F.sum(n).alias("n"), F.sum(f).alias("f"), F.sum(f * f / n).alias("ff"), F.sum(n * n).cast("double").alias("nn"), F.count("*").alias("k")
    )
    rate = F.col("f") / F.col("n")
    noise = rate * (1 - rate)
    spread = (F.col("ff") - F.col("n") * rate * rate - (F.col("k") - 1) * noise) / F.nullif(F.col("n") - F.col("nn") / F.col("n"), F.lit(0.0))
    strength = F.when(spread > 0, noise / spread - 1).otherwise(STRONGEST)
    strength = F.greatest(F.lit(WEAKEST), F.least(F.lit(STRONGEST), strength))
    return sums.select(F.struct(rate.alias("rate"), strength.alias("strength"))).scalar()


def shrunk(hits: Column, rows: Column, rate: Column, strength: Column) -> Column:
    """The posterior mean rate of a group."""
    return (hits + strength * rate) / (rows + strength)
