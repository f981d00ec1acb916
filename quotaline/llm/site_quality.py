"""Quality of documents from their text and from the site and section they stand in.

A logistic classifier scores each text by simple measures. The scores are summed
per section and per site in one grouped aggregation each. Sparse sections are
shrunk towards their site and sparse sites towards the whole corpus, and a
document's own evidence is combined with its section's posterior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.shrinkage import beta_prior, shrunk
from quotaline.sources.publish import kept
from quotaline.llm.text import let, word_array


@dataclass(frozen=True)
class QualityModel:
    """Logistic weights of standardised measures, written as one weight each and a bias."""

    weights: tuple[float, ...]
    bias: float


def measures(text: Column) -> Column:
    """What the classifier looks at, as an array of numbers; zeros for a text without words."""
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))

    def measured(w: Column) -> Column:
        n, size = F.size(w), F.length(text)
        again = F.size(F.filter(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False))))
        marks = F.regexp_count(text, F.lit(r"[#*$%&|<>!]"))
        capitals = F.regexp_count(text, F.lit(r"\p{Lu}"))
        values = [
            F.log1p(n.cast("double")),
            share(again, n),
            F.least(share(marks, n), F.lit(1.0)),
            share(capitals, size),
            share(F.size(F.array_distinct(w)), n),
            share(size, n) / 10,
        ]
        return F.array(*[F.coalesce(v.cast("double"), F.lit(0.0)) for v in values])

    return let(word_array(text), measured)


def train(labelled: DataFrame, sample: int = 20000, steps: int = 800) -> QualityModel:
    """A model from ``labelled(measures, label)`` with labels 0 and 1.

    ``sample`` bounds the expected number of rows that reach the driver, as a few
    numbers each. Without both labels the model scores every text 0.5.
    """
    labelled = labelled.where("label is not null")
    rate = min(1.0, sample / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("measures"), F.lit(1 << 20)) < int(rate * (1 << 20)))
    rows = sorted((tuple(r["measures"]), r["label"]) for r in drawn.toLocalIterator())
    y = np.array([label for _, label in rows], float)
    if not 0 < y.sum() < len(y):
        return QualityModel((), 0.0)
    x = np.array([m for m, _ in rows])
    middle, spread = x.mean(0), x.std(0) + 1e-9
    x = np.c_[(x - middle) / spread, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton steps with a little ridge would do too; this needs no inverse
        w -= 2.0 * (x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y) / len(y) + 1e-4 * np.r_[w[:-1], 0])
    weights = w[:-1] / spread
    return QualityModel(tuple(map(float, weights)), float(w[-1] - weights @ middle))


def text_score(model: QualityModel, values: Column) -> Column:
    """The classifier's chance that a document with these measures is good."""
    logit = F.lit(model.bias)
    for i, weight in enumerate(model.weights):
        logit = logit + F.lit(weight) * F.get(values, F.lit(i))
    return 1 / (1 + F.exp(-logit))


def _logit(chance: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return F.log(safe / (1 - safe))


def site_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", site: str = "source", section: str = "lang") -> DataFrame:
    """One row per row of ``docs``: ``text_score``, ``site_rate``, ``section_rate``, ``score`` and ``kept``.

    ``labels(key, label)`` marks some documents as good (1) or bad (0). ``score`` is
    the text's evidence moved by how its section differs from the whole corpus;
    documents from 0.5 on are kept. Rows without a site or section form one of
    their own. NULL and empty texts are scored by their measures, all zero.
    """
    seen = docs.select(F.col(key).alias("id"), F.col(site).alias("site"), F.col(section).alias("section"), measures(F.col("text")).alias("measures"))
    seen = kept(seen, "quality-measures")
    labels = labels.select(F.col(key).alias("id"), "label").dropDuplicates(["id"])
    model = train(seen.join(labels, "id").select("measures", "label"))
    scored = seen.withColumn("text_score", text_score(model, F.col("measures"))).drop("measures")
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_score").alias("hits"))
    sections = kept(sections, "sections")
    sites = kept(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")), "sites")
    top = sites.withColumn("prior", beta_prior(sites))
    top = top.select(
        F.col("site").alias("_site"), F.col("prior.rate").alias("overall"),
        shrunk(F.col("hits"), F.col("n"), F.col("prior.rate"), F.col("prior.strength")).alias("site_rate"),
    )
    inner = sections.withColumn("prior", beta_prior(sections))
    inner = inner.join(top, inner["site"].eqNullSafe(top["_site"]))
    rate = shrunk(F.col("hits"), F.col("n"), F.col("site_rate"), F.col("prior.strength"))
    inner = inner.select("_site", F.col("section").alias("_section"), "overall", "site_rate", rate.alias("section_rate"))
    same = scored["site"].eqNullSafe(inner["_site"]) & scored["section"].eqNullSafe(inner["_section"])
    logit = _logit(F.col("text_score")) + _logit(F.col("section_rate")) - _logit(F.col("overall"))
    out = scored.join(inner, same, "left").withColumn("score", 1 / (1 + F.exp(-logit)))
    return out.select(F.col("id").alias(key), "text_score", "site_rate", "section_rate", "score", (F.col("score") >= 0.5).alias("kept"))
