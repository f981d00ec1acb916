"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: texts that nobody marked are a mixture
of toxic and clean ones, so they are not used as negatives. The risk of calling
clean text toxic is estimated from all texts less what the toxic ones among them
contribute, given their share (the class prior), and is kept from going below
zero, which would reward fitting the examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.words import Texts, lowered, slices, words

BITS = 20
#: Word buckets that the classifier looks at, and toxic examples that must hold one.
MOST_WORDS, LEAST_EXAMPLES = 512, 5
#: How much more often toxic examples must hold a word than the mixture does.
LEAST_LIFT = 3.0
#: Class prior at most: where every marked text is toxic, some unmarked ones may still be clean.
MOST_TOXIC = 0.99
#: Pull of the weights towards zero.
RIDGE = 3e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for every word bucket (zero for most) and the logit of a text without any."""

    weights: np.ndarray
    bias: float


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of the different words of each text, A-Z in lower case, without marks around them."""
    found = words(_without_marks(lowered(texts)))
    pair = np.unique((found.row.astype(np.int64) << BITS) | (found.key >> np.uint64(64 - BITS)).astype(np.int64))
    return pair >> BITS, pair & ((1 << BITS) - 1)


_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def _without_marks(texts: Texts) -> Texts:
    return texts._replace(data=_SPACED[texts.data])


def _bucket_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(0)):
            row, bucket = word_buckets(texts)
            ends = np.searchsorted(row, np.arange(texts.rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([lists], names=["buckets"])


def _sample(texts: DataFrame, size: int) -> list[np.ndarray]:
    """Word buckets of about ``size`` different texts at most, chosen by a hash of the text."""
    rate = min(1.0, size / max(1, texts.count()))
    drawn = texts.where(F.pmod(F.xxhash64("text", F.lit("toxicity")), F.lit(1 << 20)) < int(rate * (1 << 20))).dropDuplicates()
    return [np.array(r["buckets"], np.int64) for r in drawn.mapInArrow(_bucket_lists, "buckets array<int>").toLocalIterator()]


def _presence(examples: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    out = np.zeros((len(examples), len(chosen)), np.float32)
    for i, buckets in enumerate(examples):
        at = np.searchsorted(chosen, buckets)
        out[i, at[(at < len(chosen)) & (chosen[np.minimum(at, len(chosen) - 1)] == buckets)]] = 1
    return out


def _frequencies(examples: list[np.ndarray]) -> np.ndarray:
    return np.bincount(np.concatenate([*examples, np.zeros(0, np.int64)]), minlength=1 << BITS)


def train(toxic: DataFrame, unlabelled: DataFrame, prior: float, positives: int = 5000, others: int = 10000, steps: int = 600) -> ToxicityModel:
    """A model from ``toxic(text)`` examples, ``unlabelled(text)`` and the share of toxic texts among the latter.

    ``positives`` and ``others`` bound the expected number of texts drawn from each;
    only their word buckets reach the driver. Without toxic examples every text
    scores 0.
    """
    examples = _sample(toxic.where("text is not null"), positives)
    mixture = _sample(unlabelled.where("text is not null"), others)
    weights = np.zeros(1 << BITS, np.float32)
    prior = min(prior, MOST_TOXIC)
    if not examples or not mixture or not prior:
        return ToxicityModel(weights, -50.0)
    held, seen = _frequencies(examples), _frequencies(mixture)
    # Words that toxic examples hold more often than the mixture does.
    lift = (held / len(examples)) / ((seen + 1) / len(mixture))
    worth = np.where((held >= LEAST_EXAMPLES) & (lift > LEAST_LIFT), held * np.log(np.maximum(lift, 1e-9)), 0)
    chosen = np.sort(np.argsort(-worth)[: min(MOST_WORDS, int((worth > 0).sum()))])
    if not len(chosen):
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    p, u = (np.c_[_presence(x, chosen), np.ones(len(x), np.float32)] for x in (examples, mixture))
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p_chance, u_chance = 1 / (1 + np.exp(-(p @ w))), 1 / (1 + np.exp(-(u @ w)))
        # Risk of calling toxic text clean, and clean text toxic (the mixture's less its toxic part).
        p_slope, u_slope = p_chance * (1 - p_chance), u_chance * (1 - u_chance)
        missed = -prior * (p.T @ p_slope) / len(p)
        wronged = u.T @ u_slope / len(u) - prior * (p.T @ p_slope) / len(p)
        risk = u_chance.mean() - prior * p_chance.mean()
        gradient = missed + wronged if risk >= 0 else -wronged
        gradient = gradient + RIDGE * np.r_[w[:-1], 0]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The chance, 0 to 1, that a text is toxic; NULL and empty texts score as texts without any telling word."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for texts in slices(column):
            row, bucket = word_buckets(texts)
            out.append(np.bincount(row, model.weights[bucket], texts.rows) + model.bias)
        return pa.array(1 / (1 + np.exp(-np.concatenate(out))))

    return score(text)
